"""Mixing sources to target weights by Poisson replication.

A source whose documents should appear ``rate`` times on average keeps that
rate exactly in expectation when every document is repeated a Poisson number
of times. The number is the inverse of the Poisson distribution at a uniform
value hashed from the seed and the document's id, so reruns and other machines
draw the same copies, and no document's draw depends on another's.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillscope.llm.texts import packed_rows, table_path
from tillscope.operators.joins import materialize_small

# Without explicit weights a source's weight is its size to this power: small sources gain, large ones shrink.
SMOOTHING = 0.7
SEED = 20
# A higher mean is drawn as the sum of several equal ones: sums of Poisson numbers are Poisson numbers.
HIGHEST_MEAN = 500


def poisson_cumulative(rate: Column) -> Column:
    """P(count <= 0), P(count <= 1), ... for a Poisson mean, to far beyond where double precision reaches 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("sums"))
    step = lambda acc, k: F.struct(
        (acc["log_p"] + F.log(rate) - F.log(k)).alias("log_p"),
        F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + F.exp(acc["log_p"] + F.log(rate) - F.log(k))).alias("sums"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["sums"])) \
        .otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
                 total: float | None = None) -> DataFrame:
    """Mean repetitions ``rate`` of each source's documents (``source``; a missing one counts as the empty name).

    ``total`` is the expected number of documents of the mixture (default: as
    many as there are). Sources that ``weights`` does not name get none.
    """
    sizes = docs.groupBy(F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")).agg(
        F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow(F.col("n"), SMOOTHING)
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
        weight = F.coalesce(given[F.col("source")], F.lit(0.0))
    weighed = sizes.withColumn("weight", weight).checkpoint()
    sums = weighed.agg(F.sum("weight"), F.sum("n")).first()
    share = F.col("weight") / F.lit(sums[0] or 1.0)
    return weighed.select("source", (share * F.lit(float(total if total is not None else sums[1] or 0)) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, doc_id: str = "doc_id",
                source: str = "source", total: float | None = None, seed: int = SEED) -> DataFrame:
    """``docs`` with every row repeated by its draw, in a random global order; columns as given.

    Rows that repeat an id are repeated alike, as are those without one. The order
    is a range-partitioned sort by a hash of id and copy number, which spreads every
    source, and the copies of one document, over all partitions.
    """
    draws = F.greatest(F.ceil(F.col("rate") / HIGHEST_MEAN), F.lit(1)).cast("int")
    rates = materialize_small(source_rates(docs, weights, source, total).select(
        "source", draws.alias("draws"), poisson_cumulative(F.col("rate") / draws).alias("cumulative")))
    rows, row_id = packed_rows(docs), F.col("row")[doc_id]

    def drawn(number: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id, number), 11) * F.lit(2.0 ** -53)
        return F.size(F.filter("cumulative", lambda c: c <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, number: total + drawn(number))
    repeated = rows.join(rates, F.coalesce(F.col("row")[source].cast("string"), F.lit("")) == F.col("source")).select(
        "row", copies.alias("copies")).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return repeated.orderBy(F.xxhash64(F.lit(seed), F.col("copy"), row_id)).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` mixed to smoothed source weights, shuffled."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
