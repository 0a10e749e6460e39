"""Secret scans over an incremental ledger of text blobs.

Every version of every text is addressed by the SHA-256 of its content. The
ledger records which (blob, rule version) pairs were scanned and what was
found, so a scan reads only the texts of unseen pairs, however many documents
or historical versions share a blob; findings are then joined back to all of them.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope import session
from tillscope.llm.texts import map_texts, packed_rows, table_path

# Raise this with every change of the rules below: blobs are then scanned again.
RULE_VERSION = 1

# kind: (pattern, group whose length counts, least length), in the order findings are listed.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
    # With its body, if the closing line follows before any other line of dashes.
    "private_key": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----)?"), 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
# A text without any of these (lower case) holds no assignment.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
# Every sixth character of a long enough run of hex digits falls into such a stretch.
LONG_HEX = re.compile(r"[0-9a-f]{24}")

FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER_SCHEMA = f"blob string, rule_version int, findings {FINDINGS}"


def find_secrets(text: str) -> list[dict]:
    """All secrets in a text: kind, start and end in code points, by start and then by kind as listed."""
    possible = {"access": "AKIA" in text, "private_key": "PRIVATE KEY" in text, "hex": bool(LONG_HEX.search(text))}
    lower = text.lower()
    possible["assign"] = any(word in lower for word in ASSIGN_WORDS)
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        if possible[kind]:
            found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's rows; empty where nothing was written yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(folder)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_documents(docs: DataFrame, ledger: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Findings of every document's text (``findings``, empty if none), with its ``blob`` address.

    Scans the blobs that ``ledger`` lacks at the present rule version and appends
    them to it. A NULL text is the empty text. One document stands for all that
    share a blob, so a text held by a third of the rows is scanned once.
    """
    spark = docs.sparkSession
    versions = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "blob", F.sha2(F.col("text").cast("binary"), 256))
    addressed = versions.select("doc_id", "blob").checkpoint()
    seen = read_ledger(spark, ledger).where(F.col("rule_version") == RULE_VERSION)
    unseen = (addressed.groupBy("blob").agg(F.min(F.struct("doc_id")).getField("doc_id").alias("doc_id"))
              .join(seen.select("blob"), "blob", "left_anti"))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [find_secrets(t) for t in batch.column("text").to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, kind)], names=["blob", "findings"])

    # Rows without an id, or that repeat one, may hold other texts: the blob belongs to the key.
    texts = versions.join(unseen.hint("shuffle_hash"), (versions.blob == unseen.blob) & versions.doc_id.eqNullSafe(
        unseen.doc_id)).select(versions.blob, "text")
    scanned = map_texts(texts, "text", scan, f"blob string, findings {FINDINGS}")
    scanned.select("blob", F.lit(RULE_VERSION).alias("rule_version"), "findings").write.mode("append").parquet(ledger)

    known = read_ledger(spark, ledger).where((F.col("rule_version") == RULE_VERSION) & (F.size("findings") > 0))
    return addressed.join(known.select("blob", "findings").dropDuplicates(["blob"]), "blob", "left").select(
        F.col("doc_id").alias(doc_id), "blob",
        F.coalesce(F.col("findings"), F.array().cast(FINDINGS)).alias("findings"))


def redact_secrets(docs: DataFrame, ledger: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret's characters replaced by ``[SECRET]``; ``n_chars``, if present, is kept true."""
    found = scan_documents(docs, ledger, doc_id, text).where(F.size("findings") > 0)
    spans = found.select(F.col(doc_id).alias("id"), "blob", "findings").dropDuplicates(["id", "blob"])
    whole = F.col("row")[text]
    # Overlapping findings are cut once: each piece of text between two findings starts after all earlier ends.
    pieces = F.aggregate(
        "findings", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, f: F.struct(
            F.when(f["start"] >= acc["at"], F.concat(
                acc["done"], F.substring(whole, acc["at"] + 1, f["start"] - acc["at"]), F.lit("[SECRET]")))
            .otherwise(acc["done"]).alias("done"), F.greatest(acc["at"], f["end"]).alias("at")))
    rest = F.concat(pieces["done"], F.substring(whole, pieces["at"] + 1, F.length(whole)))
    blob = F.sha2(F.coalesce(whole, F.lit("")).cast("binary"), 256)
    # The id spreads the copies of one text over the tasks; the blob tells apart texts under one id.
    joined = packed_rows(docs).join(spans, F.col("row")[doc_id].eqNullSafe(F.col("id")) & (blob == F.col("blob")), "left")
    clean = joined.select("row", F.when(F.col("findings").isNull(), whole).otherwise(rest).alias("clean"), "findings")
    row = F.col("row").withField(text, F.col("clean"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("findings").isNull(), F.col("row.n_chars"))
                            .otherwise(F.length("clean").cast(docs.schema["n_chars"].dataType)))
    return clean.select(row.alias("row")).select("row.*")


def _joined(findings) -> F.Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the base kinds' spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = scan_documents(docs, session.new_run_folder(spark, "blob-ledger"))
    counts = [F.expr(f"cast(size(filter(findings, f -> f.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("findings")).alias("spans"))
