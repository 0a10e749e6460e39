"""Dense 0-based positions within a group, without sending a group to one task.

A global ``row_number`` over a group puts the whole group in one task, and a
single upload may hold a large share of all lines. Instead the ordering
value is cut into fixed-size blocks. A small table of per-block counts gives
each block's offset within its group (a running sum over blocks). Inside a
block whose values are contiguous (the usual case for line numbers) the
position is arithmetic. A block with gaps gets a bitmap of the values it
holds, and a row's position is the number of bits before its own. Either way the
rows themselves are read once, by a join with the small table of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillscope.operators.joins import materialize_small

# The bits of one bitmap, and so the largest block.
BLOCK_SIZE = 1 << 15


def _bits_before(bitmap: Column, place: Column) -> Column:
    """How many of the first ``place`` bits are set, the lowest bit of each byte first."""
    whole = F.floor(place / 8).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap, whole + 1, F.lit(1))), 16, 10).cast("int")
    below = F.pow(F.lit(2), place % 8).cast("int") - 1
    return F.bitmap_count(F.substring(bitmap, F.lit(1), whole)) + F.bit_count(byte.bitwiseAND(below))


def position_in_group(df: DataFrame, group: str, order: str, name: str = "position",
                      block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``name``: the row's 0-based place within ``group`` in ascending integer ``order``.

    ``order`` must be an integer column, unique within each group.
    """
    blk, size = "_block", min(block_size, BLOCK_SIZE)
    keyed = df.withColumn(blk, F.floor(F.col(order) / F.lit(size)))
    stats = keyed.groupBy(group, blk).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    before = Window.partitionBy(group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.withColumn("_dense", (F.col("_hi") - F.col("_lo") + 1) == F.col("_n"))
    stats = materialize_small(stats.select(group, blk, "_offset", "_lo", "_dense"))

    place = F.col(order) - F.col("_lo")
    gaps = stats.where(~F.col("_dense"))
    if not gaps.isEmpty():
        bits = keyed.select(group, order, blk).join(gaps.select(group, blk, "_lo"), [group, blk]).groupBy(group, blk).agg(
            F.bitmap_construct_agg(place).alias("_bits"))
        stats = materialize_small(stats.join(bits, [group, blk], "left"))
        place = F.when(F.col("_dense"), place).otherwise(_bits_before(F.col("_bits"), place))
    joined = keyed.join(stats, [group, blk]).withColumn(name, (F.col("_offset") + place).cast("bigint"))
    return joined.select(*df.columns, name)


def sorted_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                     partition: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the 1-based row number in ``order`` within each ``partition`` group.

    ``order`` must be a total order (ties broken by a key), so the numbers are
    unique and repeatable. A window without partitioning, or with a few large
    groups, would number all rows in one task. Here a range-partitioned sort
    spreads the rows; the sorted rows are checkpointed, because the sampled
    range boundaries may differ if the sort is recomputed. A small table of
    per-(group, sort partition) counts then gives each sort partition its
    offset within the group, and the row number is that offset plus the
    row's place in its sort partition.
    """
    groups = list(partition)
    ranked = df.orderBy(*[F.col(g) for g in groups], *order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq"))
    ranked = ranked.checkpoint(eager=True)
    counts = ranked.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_seq").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize_small(counts.select(
        *groups, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    joined = ranked.join(offsets, [*groups, "_part"])
    return joined.withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1)
                             .cast("bigint")).drop("_part", "_seq", "_first", "_offset")
