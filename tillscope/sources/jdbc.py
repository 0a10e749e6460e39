"""Reading report input columns of a fact table held in a relational database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.filters import select_not_null


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: Sequence[str],
              required: Sequence[str] = (), *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict[str, str] | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Columns ``columns`` of ``table`` over JDBC, without rows where a ``required`` column is NULL.

    Connection details (``url``, user, password, driver in ``properties``) come
    from the caller. With ``partition_column`` and its bounds the read is split
    into ``num_partitions`` range queries that run in parallel; the bounds only
    decide the split, so every row is read whatever they are. The projection
    and the NOT NULL filter are pushed into the database's SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return select_not_null(reader.load(), list(columns), list(required))
