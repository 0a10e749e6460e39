"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest side, in bytes of its rows as text, that is broadcast to every task.
MAX_BROADCAST_BYTES = 64 << 20


def materialize_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Checkpoint a side table and broadcast it only if it takes at most ``max_bytes``.

    The checkpoint writes the table to the shared checkpoint folder, so later
    plans reuse it without rescanning its input and a lost executor does not
    force a recomputation. Beyond the bound the table is returned as is and
    Spark joins it with a shuffle (adaptive execution splits skewed keys).
    """
    kept = df.checkpoint(eager=True)
    size = kept.agg(F.sum(F.octet_length(F.to_json(F.struct(*kept.columns))).cast("long"))).first()[0]
    if (size or 0) <= max_bytes:
        return F.broadcast(kept)
    return kept
