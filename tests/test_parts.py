"""Tasks keep a bounded number of rows in memory, however long the log is."""

from __future__ import annotations

import re

from tillscope.operators import cube
from tillscope.operators.parts import in_parts
from tillscope.plans.customers import remove_resent_rows
from tillscope.sources.tables import purchases

NUMBERS = r"hashpartitioning\(.*, (\d+)\)"


def shuffle_parts(rows) -> int:
    """The most parts that any shuffle by key in the plan of ``rows`` makes."""
    return max(map(int, re.findall(NUMBERS, rows._jdf.queryExecution().executedPlan().toString())))


def test_parts_grow_with_the_rows(spark):
    rows = spark.range(10_000)
    assert in_parts(rows, "id", part_rows=100).rdd.getNumPartitions() == 100
    assert in_parts(rows, "id", count=50_000, part_rows=1000).rdd.getNumPartitions() == 50


def test_sales_cube_cuts_the_log_into_parts_of_bounded_size(spark, sf0001, monkeypatch):
    monkeypatch.setattr(cube, "CUBE_PART_ROWS", 50)
    log = purchases(spark, sf0001).where("event_time is not null and price is not null")
    assert shuffle_parts(cube.sales_cube(log)) == -(-log.count() // 50)


def test_removing_resent_rows_writes_parts_of_bounded_size(spark, sf0001, monkeypatch):
    monkeypatch.setitem(in_parts.__kwdefaults__, "part_rows", 50)
    written = remove_resent_rows(spark, sf0001)
    assert len(written.inputFiles()) > purchases(spark, sf0001).count() / 50 * 0.9
