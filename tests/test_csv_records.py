"""Whole CSV files with line breaks inside cells, loaded at once and as a stream, against a plain Python reading."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.brute_force_uploads import FACT, Uploads, charset_of, decode, split
from tests.oracle import rows_of
from tillscope.plans import ingest
from tillscope.sources.tables import csv_files
from tillscope.streaming.csv_ingest import StreamingLoad


def records(content: bytes) -> list[bytes] | None:
    """A file's records, read byte by byte; None if it ends inside quotes."""
    out, current, quoted = [], bytearray(), False
    for byte in content:
        if byte == ord('"'):
            quoted = not quoted
        if byte == ord("\n") and not quoted:
            out.append(bytes(current))
            current = bytearray()
            continue
        if byte == ord("\n") and current.endswith(b"\r"):
            current.pop()
        current.append(byte)
    return None if quoted else out + ([bytes(current)] if current else [])


class Files(Uploads):
    def __init__(self, contents: dict[str, bytes]):
        found = {name: records(content) for name, content in contents.items()}
        self.cut_off = {name for name, lines in found.items() if lines is None}
        self.files = {name: dict(enumerate(lines, 1)) for name, lines in found.items() if lines}
        self.charset = {name: charset_of(lines) for name, lines in self.files.items()}
        self.lines = {name: {n: decode(b, n, self.charset[name]) for n, b in lines.items()} for name, lines in self.files.items()}
        self.header = {name: split(lines[1]) for name, lines in self.lines.items()}

    def rows(self):
        return rows_of([tuple(typed[c] for c in FACT) for *_, typed in self.loaded()])


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def case(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    table = pq.read_table(os.path.join(folder, "purchase_csv_files.parquet")).to_pylist()
    return folder, {row["file_name"]: row["content"] for row in table}


def test_whole_files_load_with_line_breaks_in_cells(spark, case):
    folder, contents = case
    wanted = Files(contents)
    assert rows_of(ingest.multiline_csv_ingest(spark, folder).collect()) == wanted.rows()


def test_rejected_files_are_listed(spark, case, workdir):
    folder, contents = case
    wanted = Files(contents)
    database = "files_" + os.path.basename(folder).replace(".", "_")
    ingest.ingest_files(spark, csv_files(spark, folder), database, location=f"{workdir}/db")
    listed = {r.file_name: r.missing is None for r in spark.table(f"{database}.purchases_rejected").collect()}
    assert listed == {name: True for name in wanted.cut_off} | {
        name: False for name in wanted.files if not wanted.accepted(name)}


def test_csv_files_that_land_in_turn_load_once_each(spark, workdir):
    # Made up: a break inside a cell, a file that was cut off, and one with a strange column.
    head = b"id,event_time,order_id,product_id,brand\r\n"
    contents = {
        "a.csv": head + b'1,2020-01-02,o,p,"two\r\nlines"\r\n2,2020-01-03,o,p,\xc3\xa9\r\n',
        "b.csv": head + b'3,2020-01-02,o,p,"cut off\r\n',
        "c.csv": b"id,event_time,order_id,product_id,colour\n4,2020-01-02,o,p,red\n",
        "d.csv": head + "5,2020/1/4,o,p,\u54c1\u724c".encode("gbk"),
    }
    os.mkdir(f"{workdir}/landing")
    load = StreamingLoad(spark, f"{workdir}/table")
    for names in (["a.csv", "b.csv"], ["c.csv", "d.csv"], []):
        for name in names:
            with open(f"{workdir}/landing/{name}", "wb") as file:
                file.write(contents[name])
        got = load.run_until_caught_up(f"{workdir}/landing", f"{workdir}/state", max_files_per_trigger=1, csv_files=True)
    assert rows_of(got.collect()) == Files(contents).rows()
    rejected = {os.path.basename(r.file_name): (r.missing, r.unknown) for r in load.rejected.read().collect()}
    assert rejected == {"b.csv": (None, None), "c.csv": ([], ["colour"])}
