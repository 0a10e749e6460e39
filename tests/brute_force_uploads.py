"""Row-by-row Python statement of the upload rules, used to check the Spark jobs.

It reads ``purchase_csv_lines`` with pyarrow and applies each rule to each
line in plain Python: decoding by file charset, quote-aware splitting,
binding by header name, trimming, NULL tokens and typing.
"""

from __future__ import annotations

import datetime
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

FACT = ["id", "event_time", "order_id", "product_id", "category_id", "category_code",
        "brand", "price", "user_id", "age", "sex", "local"]
REQUIRED = ["id", "event_time", "order_id", "product_id"]
BOM = b"\xef\xbb\xbf"


def load_files(data_dir: str) -> dict[str, dict[int, bytes]]:
    t = pq.read_table(os.path.join(data_dir, "purchase_csv_lines.parquet")).to_pylist()
    files: dict[str, dict[int, bytes]] = defaultdict(dict)
    for r in t:
        files[r["file_name"]][r["line_no"]] = r["line"]
    return files


def charset_of(lines: dict[int, bytes]) -> str:
    for b in lines.values():
        try:
            b.decode("utf-8")
        except UnicodeDecodeError:
            return "GBK"
    return "UTF-8"


def decode(b: bytes, line_no: int, charset: str) -> str:
    if line_no == 1 and b.startswith(BOM):
        b = b[3:]
    text = b.decode("utf-8" if charset == "UTF-8" else "gbk", errors="replace")
    return text[:-1] if text.endswith("\r") else text


def split(text: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def clean(v):
    if v is None:
        return None
    t = v.strip("".join(chr(c) for c in range(0x21)))
    return None if t.lower() in ("", "nan") else t


def to_int(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -2**31 <= n < 2**31 else None


def to_price(v):
    if v is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?", v):
        return None
    s = v[:-1] if v[-1] in "dDfF" else v
    try:
        d = Decimal(s).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 14 else None


def _day(y, m, d):
    try:
        return datetime.date(int(y), int(m), int(d))
    except ValueError:
        return None


def to_date(v):
    if v is None:
        return None
    clock = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", v)
    if m:
        return _day(*m.groups())
    m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", v)
    if m:
        return _day(*m.groups())
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) " + clock, v)
    if m:
        return _day(*m.groups()[:3])
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T" + clock + r"(Z|[+-][0-9]{2}:[0-9]{2})", v)
    if m:
        return _day(*m.groups()[:3])
    return None


def truncate(v):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", v[:10]) if v is not None else None
    return _day(*m.groups()) if m else None


class Uploads:
    """All per-file and per-line facts of a data folder, computed in Python."""

    def __init__(self, data_dir: str):
        self.files = load_files(data_dir)
        self.charset, self.bom, self.header, self.lines = {}, {}, {}, {}
        for name, lines in self.files.items():
            cs = charset_of(lines)
            self.charset[name] = cs
            self.bom[name] = lines.get(1, b"").startswith(BOM)
            self.header[name] = split(decode(lines[1], 1, cs)) if 1 in lines else []
            self.lines[name] = {n: decode(b, n, cs) for n, b in lines.items()}

    def missing(self, name):
        return [c for c in REQUIRED if c not in self.header[name]]

    def unknown(self, name):
        return [c for c in self.header[name] if c not in FACT]

    def accepted(self, name):
        return not self.missing(name) and not self.unknown(name)

    def data(self):
        for name in sorted(self.files):
            for n in sorted(self.lines[name]):
                if n > 1:
                    yield name, n, split(self.lines[name][n])

    def cells(self, name, fields):
        h = self.header[name]
        return {c: (fields[h.index(c)] if c in h else None) for c in FACT}

    def normalized(self):
        """(file, line_no, cleaned cells) for lines the cleaning sees."""
        for name, n, fields in self.data():
            if self.missing(name) or len(fields) < len(self.header[name]):
                continue
            yield name, n, {c: clean(v) for c, v in self.cells(name, fields).items()}

    @staticmethod
    def typed(cells):
        out = dict(cells)
        out["id"] = to_int(cells["id"])
        out["age"] = to_int(cells["age"])
        out["price"] = to_price(cells["price"])
        out["event_time"] = to_date(cells["event_time"])
        return out

    def loaded(self):
        for name, n, cells in self.normalized():
            if self.accepted(name):
                yield name, n, cells, self.typed(cells)
