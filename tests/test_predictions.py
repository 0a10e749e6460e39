"""Forecasts and recommendations: held-out accuracy, and a brute-force ranking of every product."""

from __future__ import annotations

import datetime
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillscope.operators.forecast import family_days
from tillscope.operators.recommendations import TOP, buyer_products, free_places, latest_day_split, learn_taste, recommend
from tillscope.plans import predictions
from tillscope.sources.tables import purchases


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_forecast_covers_four_weeks_and_is_accurate(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    days = family_days(purchases(spark, data_dir)).checkpoint()
    last = days.agg(F.max("date")).first()[0]
    rows = predictions.demand_forecast(spark, data_dir).collect()
    families = {r.top_category for r in days.collect()}
    assert {(r.top_category, r.date) for r in rows} == {(f, last + datetime.timedelta(n)) for f in families for n in range(1, 29)}
    assert len(rows) == 28 * len(families) and all(r.expected_rows >= 0 for r in rows)
    errors = {r.method: r.error for r in predictions.forecast_check(days, last).collect()}
    assert errors["weekdays"] <= 1.2 * errors["average"]


def test_forecast_learns_weekdays(spark):
    first = datetime.date(2024, 1, 1)
    log = spark.createDataFrame([("toys.cars", first + datetime.timedelta(n)) for n in range(140) for _ in range(60 if n % 7 == 5 else 10)],
                                "category_code string, event_time date")
    errors = {r.method: r.error for r in predictions.forecast_check(family_days(log), first + datetime.timedelta(139)).collect()}
    assert errors["weekdays"] < 0.5 * errors["average"]


def _brute_force(rows: set, taste: float) -> dict:
    """Score every product for every buyer and keep the best ten that it lacks."""
    buyers, category = Counter(p for _, p, _ in rows), {p: c for _, p, c in rows}
    in_category = Counter(c for _, _, c in rows)
    lists = {}
    for user in {u for u, _, _ in rows}:
        own = {p for u, p, _ in rows if u == user}
        liking = Counter(category[p] for p in own)
        score = {p: (1 - taste) * n / len(rows) + taste * liking[category[p]] / len(own) * n / in_category[category[p]]
                 for p, n in buyers.items() if p not in own}
        lists[user] = sorted(score.values(), reverse=True)[:TOP]
    return lists


@pytest.mark.parametrize("taste", [0.0, 0.3, 0.9])
def test_recommendations_are_the_best_of_all_products(spark, taste):
    rng = random.Random(5)
    rows = {(f"u{rng.randrange(12)}", f"p{p}", f"c{p % 4}") for p in (int(rng.paretovariate(0.7)) % 40 for _ in range(300))}
    rows |= {("all but two", f"p{p}", f"c{p % 4}") for p in range(40) if p not in (3, 7)} | {("u1", "p3", "c3"), ("u1", "p7", "c3")}
    log = spark.createDataFrame([r for r in sorted(rows) for _ in range(2)] + [(None, "p1", "c1"), ("u1", None, "c1")],
                                "user_id string, product_id string, category_id string")
    found = {}
    for r in recommend(buyer_products(log), taste).orderBy("user_id", "rank").collect():
        assert (r.user_id, r.product_id) not in {(u, p) for u, p, _ in rows}
        found.setdefault(r.user_id, []).append(r.score)
        assert r["rank"] == len(found[r.user_id])
    expected = _brute_force(rows, taste)
    assert found.keys() == expected.keys() and len(found["all but two"]) == 2
    assert all(found[u] == pytest.approx(expected[u]) for u in expected)


def test_only_the_first_free_places_are_looked_up(spark):
    rng = random.Random(8)
    held = {"many": range(1, 2001), "from two on": range(2, 500), "late": [50], "odd": range(1, 99, 2)}
    held |= {f"u{n}": rng.sample(range(1, 60), n) for n in range(1, 59, 3)}
    found = {}
    for r in free_places(spark.createDataFrame([(u, p) for u, places in held.items() for p in places], "user_id string, place long"),
                         ["user_id"], "place").collect():
        found.setdefault(r.user_id, []).append(r.place)
    assert {u: sorted(places) for u, places in found.items()} == {
        u: [p for p in range(1, 2020) if p not in set(places)][:TOP] for u, places in held.items()}


def test_split_at_the_latest_day(spark):
    first, last = datetime.date(2024, 1, 1), datetime.date(2024, 1, 2)
    rows = [("a", "p1", "c2", first), ("a", "p1", "c1", last), ("a", "p2", "c1", last), ("a", "p3", "c1", None), ("a", "p3", "c1", last),
            ("one day", "p1", "c3", first), ("no day", "p1", None, None), ("unknown product", "p1", "c1", first),
            ("unknown product", None, "c1", last), (None, "p1", "c1", first)]
    before, after = latest_day_split(spark.createDataFrame(rows, "user_id string, product_id string, category_id string, event_time date"))
    assert {tuple(r) for r in before.collect()} == {("a", "p1", "c2"), ("a", "p3", "c1"), ("one day", "p1", "c3"), ("no day", "p1", None),
                                                    ("unknown product", "p1", "c1")}
    assert [tuple(r) for r in after.collect()] == [("a", "p2")]


def test_taste_is_learned_where_buyers_have_one(spark):
    rng = random.Random(6)
    day = datetime.date(2024, 1, 1)
    rows = [(f"u{u}", f"p{10 * (u % 5) + rng.randrange(10)}", f"c{u % 5}", day + datetime.timedelta(n)) for u in range(100) for n in range(4)]
    before, after = latest_day_split(spark.createDataFrame(rows, "user_id string, product_id string, category_id string, event_time date"))
    taste = learn_taste(before, after)
    assert taste >= 0.5
    hits = {r.taste: r.hits for r in predictions.recommendation_check(before, after, taste).collect()}
    assert hits[taste] > 2 * hits[0.0]
    assert learn_taste(before, after.limit(0)) == 0.0


def test_recommendations_beat_random_lists(spark, sf001):
    log = purchases(spark, sf001)
    before, after = (part.checkpoint() for part in latest_day_split(log))
    taste = learn_taste(before, after)
    hits = {r.taste: r.hits for r in predictions.recommendation_check(before, after, taste).collect()}[taste]
    assert hits > 2 * TOP * after.count() / before.select("product_id").distinct().count()
