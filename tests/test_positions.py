"""Positions within a group stay exact whatever the block size, gaps or skew."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillscope.operators.positions import position_in_group, sorted_positions


def test_positions_are_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = []
    for f, n in (("big", 3000), ("small", 5), ("one", 1)):
        line_nos = sorted(rng.sample(range(2, 10 * n + 2), n)) if f == "big" else list(range(2, n + 2))
        rows += [(f, ln) for ln in line_nos]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint").repartition(5)
    for block in (7, 64, 1 << 16):
        got = position_in_group(df, "file_name", "line_no", "id", block_size=block).collect()
        by_file = {}
        for r in got:
            by_file.setdefault(r.file_name, []).append((r.line_no, r.id))
        for f, pairs in by_file.items():
            pairs.sort()
            assert [i for _, i in pairs] == list(range(len(pairs))), (f, block)
        assert len(got) == len(rows)


def test_contiguous_positions_are_arithmetic(spark):
    rows = [("big", n) for n in range(2, 5002)] + [("small", n) for n in range(2, 9)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint").repartition(4)
    got = position_in_group(df, "file_name", "line_no", "id", block_size=512)
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.file_name, r.line_no, r.id) for r in got.collect()) == sorted(
        (f, n, n - 2) for f, n in rows)


def test_gaps_do_not_make_the_rows_be_read_twice(spark):
    numbers = [n for n in range(2, 40000) if n % 1000 and n != 32768]
    df = spark.createDataFrame([("f", n, "text") for n in numbers], "file_name string, line_no bigint, body string")
    got = position_in_group(df, "file_name", "line_no", "id")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Union" not in plan
    assert [r.line_no for r in got.orderBy("id").collect()] == numbers
    assert got.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()[:] == (0, len(numbers) - 1, len(numbers))


def _python_positions(rows, groups: bool):
    def key(r):
        # measure descending, NULL measures last; then key ascending, NULL keys first
        g, k, m = r
        return (g if groups else "", m is None, -(m or 0), k is not None, k or "")
    out, last_group, n = {}, None, 0
    for r in sorted(rows, key=key):
        g = r[0] if groups else ""
        n = n + 1 if g == last_group else 1
        last_group = g
        out[(r[0], r[1])] = n
    return out


def test_sorted_positions_match_a_python_sort(spark):
    rng = random.Random(11)
    rows = [("hot", f"k{i:05d}", rng.randint(0, 50)) for i in range(4000)]
    rows += [("cold", f"c{i}", rng.choice([None, 1, 2])) for i in range(30)]
    rows += [("hot", None, 7), ("lone", "x", None)]
    df = spark.createDataFrame(rows, "g string, k string, m int").repartition(9)
    order = [F.col("m").desc_nulls_last(), F.col("k").asc_nulls_first()]
    for groups in (False, True):
        got = sorted_positions(df, order, name="pos", partition=["g"] if groups else [])
        found = {(r.g, r.k): r.pos for r in got.collect()}
        assert len(found) == len(rows)
        assert found == _python_positions(rows, groups)
