"""The upload jobs against the row-by-row Python statement of the same rules."""

from __future__ import annotations

import os

import pytest

from tests.brute_force_uploads import FACT, Uploads, clean, split, truncate
from tests.oracle import rows_of
from pyspark.sql import Observation

from tillscope.plans import ingest
from tillscope.sources import uploads
from tillscope.sources.tables import csv_lines

FOLDERS = ["sf0.001", "odd", "sf0.1"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data_dir, Uploads(data_dir)


def same(df, expected):
    got = rows_of(df.collect())
    want = rows_of(expected)
    assert len(got) == len(want)
    assert got == want


def test_charset_ingest(spark, case):
    d, u = case
    same(ingest.charset_ingest(spark, d), [(f, u.charset[f], u.bom[f]) for f in u.files])


def test_csv_scan(spark, case):
    d, u = case
    same(ingest.csv_scan(spark, d), [(f, n, fields) for f, n, fields in u.data()])


def test_preview_rows(spark, case):
    d, u = case
    same(ingest.preview_rows(spark, d),
         [(f, n, t) for f in u.files for n, t in u.lines[f].items() if n <= 5])


def test_require_columns(spark, case):
    d, u = case
    same(ingest.require_columns(spark, d),
         [(f, u.missing(f), u.unknown(f), u.accepted(f)) for f in u.files])


def test_header_consistency_check(spark, case):
    d, u = case
    groups = {}
    for f in u.files:
        groups.setdefault(tuple(u.header[f]), []).append(f)
    same(ingest.header_consistency_check(spark, d),
         [(",".join(h), len(fs), list(h) == FACT, u.missing(fs[0]), u.unknown(fs[0]))
          for h, fs in groups.items()])


def test_drop_short_rows(spark, case):
    d, u = case
    same(ingest.drop_short_rows(spark, d),
         [(f, n, len(x), len(x) >= len(u.header[f])) for f, n, x in u.data()])


def test_normalize_nulls(spark, case):
    d, u = case
    same(ingest.normalize_nulls(spark, d),
         [(f, n, *[c[k] for k in FACT]) for f, n, c in u.normalized()])


def test_coerce_and_parse(spark, case):
    d, u = case
    typed = [(f, n, u.typed(c)) for f, n, c in u.normalized()]
    same(ingest.coerce_integers(spark, d), [(f, n, t["id"], t["age"]) for f, n, t in typed])
    same(ingest.coerce_price(spark, d), [(f, n, t["price"]) for f, n, t in typed])
    same(ingest.parse_event_dates(spark, d), [(f, n, t["event_time"]) for f, n, t in typed])


def test_truncate_event_dates(spark, case):
    d, u = case
    expected = []
    for f, n, x in u.data():
        h = u.header[f]
        if "event_time" in h and len(x) > h.index("event_time"):
            expected.append((f, n, truncate(x[h.index("event_time")])))
    same(ingest.truncate_event_dates(spark, d), expected)


def test_assign_row_ids(spark, case):
    d, u = case
    expected = []
    for f in u.files:
        for i, n in enumerate(sorted(k for k in u.files[f] if k > 1)):
            expected.append((f, n, i))
    same(ingest.assign_row_ids(spark, d), expected)


def test_ingest_sales(spark, case):
    d, u = case
    same(ingest.ingest_sales(spark, d), [tuple(t[k] for k in FACT) for _, _, _, t in u.loaded()])


def test_load_quality_profile(spark, case):
    d, u = case
    loaded = list(u.loaded())
    expected = []
    for k in FACT:
        nulls = sum(1 for _, _, _, t in loaded if t[k] is None)
        unparsed = sum(1 for _, _, c, t in loaded if c[k] is not None and t[k] is None)
        expected.append((k, len(loaded), nulls, unparsed))
    same(ingest.load_quality_profile(spark, d), expected)


def _expected_reasons(u):
    for f, n, x in u.data():
        reason = None
        if not u.accepted(f):
            reason = "rejected_file"
        elif len(x) < len(u.header[f]):
            reason = "short_row"
        else:
            c = {k: clean(v) for k, v in u.cells(f, x).items()}
            t = u.typed(c)
            if c["event_time"] is not None and t["event_time"] is None:
                reason = "bad_date"
            elif c["price"] is not None and t["price"] is None:
                reason = "bad_price"
            elif any(c[k] is not None and t[k] is None for k in ("id", "age")):
                reason = "bad_integer"
        yield f, n, reason


def test_quarantine_bad_rows(spark, case):
    d, u = case
    expected = [(f, n, r) for f, n, r in _expected_reasons(u) if r]
    same(ingest.quarantine_bad_rows(spark, d), expected)


def test_quarantine_observed_counts(spark, case, workdir):
    d, u = case
    reasons = [r for _, _, r in _expected_reasons(u)]
    observation = Observation("quarantine-test")
    bad = ingest.quarantine(csv_lines(spark, d), os.path.join(workdir, "q"), observation=observation)
    assert bad.count() == sum(1 for r in reasons if r)
    counts = observation.get
    assert counts["lines"] == len(reasons)
    for r in ingest.QUARANTINE_REASONS:
        assert counts[r] == reasons.count(r)
    # The bytes are kept as they came, undecodable ones included.
    kept = spark.read.parquet(os.path.join(workdir, "q"))
    assert kept.join(csv_lines(spark, d), ["file_name", "line_no", "line"]).count() == kept.count() == bad.count()


def test_load_observed_counts(spark, case):
    d, u = case
    reasons = [r for _, _, r in _expected_reasons(u)]
    observation = Observation("load-test")
    rows = ingest.loaded_rows(uploads.data_lines(csv_lines(spark, d)), observation=observation)
    assert rows.count() == len(list(u.loaded()))
    counts = observation.get
    assert counts["lines"] == len(reasons)
    assert counts["rejected_file"] == reasons.count("rejected_file")
    assert counts["short_row"] == reasons.count("short_row")


def test_normalize_log(spark, case):
    d, u = case
    expected = []
    for f in u.files:
        h = u.header[f]
        data = sorted(k for k in u.files[f] if k > 1)
        for i, n in enumerate(data):
            x = split(u.lines[f][n])
            if "event_time" in h and len(x) > h.index("event_time"):
                day = truncate(x[h.index("event_time")])
                x[h.index("event_time")] = day.isoformat() if day else ""
            if "id" in h and len(x) > h.index("id"):
                del x[h.index("id")]
            expected.append((f, n, i, x))
    same(ingest.normalize_log(spark, d), expected)
