"""Reading CSV uploads from files gives back the line table they were written from."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tillscope.sources.csv_files import csv_file_lines

BOM = b"\xef\xbb\xbf"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_round_trip_to_lines(spark, folder, workdir):
    table = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], folder,
                                       "purchase_csv_lines.parquet")).to_pylist()
    by_file: dict[str, list] = {}
    for r in table:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    expected = set()
    os.makedirs(os.path.join(workdir, "uploads"))
    for i, (_, lines) in enumerate(sorted(by_file.items())):
        lines.sort()
        path = os.path.join(workdir, "uploads", f"upload-{i:03d}.csv")
        with open(path, "wb") as out:
            for _, line in lines:
                out.write(line + b"\n")
        for n, line in lines:
            kept = line[len(BOM):] if n == 1 and line.startswith(BOM) else line
            expected.add((path, n, kept))
    # Small splits while the files are read; other splits once the result is computed.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = csv_file_lines(spark, os.path.join(workdir, "uploads"),
                               staging_dir=os.path.join(workdir, "staged"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = lines.collect()
    found = {(r.file_name.removeprefix("file:"), r.line_no, bytes(r.line)) for r in got}
    assert len(got) == len(table)
    assert found == expected
