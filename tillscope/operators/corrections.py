"""Reports kept right after the purchase log is corrected, by adding and subtracting changed rows.

All six reports are sums and counts per key. So a row that left the log can be subtracted
from its keys and a new one added, without reading the rest of the log. That needs two
things the published reports lack: sales before rounding, and the number of rows behind each
key, which tells when a key has no rows left. ``report_totals`` keeps both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tillscope.functions import age_band, day_key, round_money
from tillscope.schema import FACT_COLUMNS, REPORTS

TIMES = "times"
# What the six reports read of a row.
REPORT_COLUMNS = ("event_time", "category_code", "brand", "price", "age", "sex", "local")


def row_changes(old: DataFrame, new: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """What must happen to ``old`` to give ``new``: distinct rows with ``times``, how many more of them ``new`` has.

    Negative ``times`` are rows to take away. Rows compare exactly and NULL equals NULL. Rows
    that recur are summed before the shuffle, so copies of one row weigh no more than others. With
    ``REPORT_COLUMNS`` as ``columns``, only what the reports read is compared and shuffled.
    """
    signed = [log.select(*columns, F.lit(sign).cast("long").alias(TIMES)) for log, sign in ((old, -1), (new, 1))]
    return signed[0].unionByName(signed[1]).groupBy(*columns).agg(F.sum(TIMES).alias(TIMES)).where(f"{TIMES} != 0")


def _keys() -> dict[str, Column]:
    """The key under which each report counts a row; NULL where it leaves the row out."""
    text = lambda name: F.when(F.col(name) != "", F.col(name))
    return {
        "daily": F.when(F.col("price").isNotNull(), day_key(F.col("event_time"))),
        "category": F.when(F.col("price").isNotNull(), F.col("category_code")),
        "brand": F.col("brand"),
        "province": text("local"),
        "gender": text("sex"),
        "age": F.when(F.col("age").isNotNull(), age_band(F.col("age"))),
    }


def report_totals(rows: DataFrame) -> DataFrame:
    """``report``, ``key``, exact ``sales`` and number of ``rows`` behind every row of the six reports, in one scan.

    A ``times`` column, as ``row_changes`` gives it, weighs the rows; without one each counts once.
    """
    times = F.col(TIMES) if TIMES in rows.columns else F.lit(1).cast("long")
    counted = F.filter(F.array(*(F.struct(F.lit(report).alias("report"), key.alias("key")) for report, key in _keys().items())),
                       lambda row: row["key"].isNotNull())
    return rows.select(F.coalesce("price", F.lit(0)).alias("price"), times.alias(TIMES), F.inline(counted)).groupBy("report", "key").agg(
        F.sum((F.col("price") * F.col(TIMES)).cast("decimal(38,4)")).alias("sales"), F.sum(TIMES).alias("rows"))


def corrected_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """``totals`` before and after ``changes``, for the keys that the changed rows touch.

    ``old_rows`` or ``new_rows`` is 0 where the key did not exist before or no longer exists.
    """
    moved = report_totals(changes).select("report", "key", F.col("sales").alias("more_sales"), F.col("rows").alias("more_rows"))
    sales, rows = (F.coalesce(name, F.lit(0)) for name in ("sales", "rows"))
    return moved.join(totals, ["report", "key"], "left").select(
        "report", "key", sales.alias("old_sales"), (sales + F.col("more_sales")).cast("decimal(38,4)").alias("new_sales"),
        rows.alias("old_rows"), (rows + F.col("more_rows")).alias("new_rows"))


def published_changes(corrected: DataFrame) -> DataFrame:
    """The report rows that change: sales to cents and counts, before and after.

    A measure is NULL where the key is absent or its report lacks the measure. Keys whose published
    measures stay the same are left out.
    """
    measures = []
    for side in ("old", "new"):
        exists = F.col(f"{side}_rows") > 0
        with_sales, with_count = ([r for r, spec in REPORTS.items() if getattr(spec, kind)] for kind in ("money", "count"))
        measures += [F.when(exists & F.col("report").isin(with_sales), round_money(F.col(f"{side}_sales"))).alias(f"{side}_sales"),
                     F.when(exists & F.col("report").isin(with_count), F.col(f"{side}_rows")).alias(f"{side}_count")]
    old_sales, old_count, new_sales, new_count = (F.col(f"{side}_{measure}") for side in ("old", "new") for measure in ("sales", "count"))
    return corrected.select("report", "key", *measures).where(
        ~(old_sales.eqNullSafe(new_sales) & old_count.eqNullSafe(new_count))).select(
        "report", "key", "old_sales", "new_sales", "old_count", "new_count")
