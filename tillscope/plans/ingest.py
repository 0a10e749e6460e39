"""Loading raw CSV uploads: checks, cleaning, typing, the fact-table load and its audits.

Each query takes a session and the folder holding ``purchase_csv_lines.parquet``.
The per-file work (charset, header, column positions) is one small table;
everything per line is column expressions, so lines are processed where
they are read and no upload is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from tillscope import session
from tillscope.functions import truncate_event_date
from tillscope.functions.csvtext import csv_line_from_array, unquote
from tillscope.operators import loading
from tillscope.operators.positions import position_in_group
from tillscope.operators.upload_copies import files_with_copies
from tillscope.schema import FACT_COLUMNS, FACT_SCHEMA
from tillscope.sinks.fact_table import load_fact_table, replace_table
from tillscope.sinks.files import write_lines_per_file
from tillscope.sources import uploads
from tillscope.sources.csv_records import csv_records, ends_inside_quotes
from tillscope.sources.tables import csv_files, csv_lines, purchases

PREVIEW_LINES = 5
PART_LINES = 1_000_000
FACT_TABLE = "purchases"


def charset_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload's charset (UTF-8 or GBK) and whether line 1 starts with a BOM."""
    return uploads.file_charsets(csv_lines(spark, data_dir)).select("file_name", "charset", "has_bom")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line decoded and split into its field texts."""
    return uploads.data_lines(csv_lines(spark, data_dir)).select("file_name", "line_no", "fields")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five lines of each upload, header included, decoded but not split."""
    return uploads.decoded_lines(csv_lines(spark, data_dir), max_line_no=PREVIEW_LINES)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: required names missing from the header, unknown names, and acceptance."""
    return uploads.file_profiles(csv_lines(spark, data_dir)).select(
        "file_name", "missing", "unknown", "accepted")


def header_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads grouped by header field list, flagging non-standard headers."""
    profiles = uploads.file_profiles(csv_lines(spark, data_dir))
    standard = F.array(*[F.lit(c) for c in FACT_COLUMNS])
    grouped = profiles.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"), F.first("missing").alias("missing_required"),
        F.first("unknown").alias("unknown"))
    return grouped.select(
        F.array_join("header", ",").alias("header"), "files",
        (F.col("header") == standard).alias("standard"), "missing_required", "unknown")


def drop_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line with its field count and whether the load keeps it."""
    lines = uploads.data_lines(csv_lines(spark, data_dir))
    return lines.select("file_name", "line_no", F.col("n_fields").cast("int").alias("n_fields"),
                        (~loading.is_short()).alias("kept"))


def _bound_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines the cleaning sees: long enough, in files holding the required names."""
    lines = uploads.data_lines(csv_lines(spark, data_dir))
    return loading.kept_lines(lines, loading.has_required() & ~loading.is_short())


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve fact cells of each kept line, trimmed, with empty and nan cells as NULL."""
    return loading.clean_cells(loading.raw_cells(_bound_lines(spark, data_dir)))


def _typed_subset(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    clean = normalize_nulls(spark, data_dir)
    return clean.select("file_name", "line_no",
                        *[loading.typed_column(c).alias(c) for c in columns])


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned id and age typed as integers; anything else is NULL."""
    return _typed_subset(spark, data_dir, ["id", "age"])


def coerce_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned price typed as decimal(18,4); unreadable or non-finite values are NULL."""
    return _typed_subset(spark, data_dir, ["price"])


def parse_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned event_time typed as a date by the four accepted forms."""
    return _typed_subset(spark, data_dir, ["event_time"])


def truncate_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event_time fields cut to a date by their first ten characters."""
    lines = uploads.data_lines(csv_lines(spark, data_dir))
    pos = F.col("pos_event_time")
    reachable = loading.kept_lines(lines, (pos > 0) & (F.col("n_fields") >= pos))
    return reachable.select("file_name", "line_no", truncate_event_date(
        unquote(F.element_at("raw_fields", pos))).alias("event_time"))


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh ids 0..n-1 for the data lines of each upload, in line order."""
    lines = csv_lines(spark, data_dir).where(F.col("line_no") > 1).select("file_name", "line_no")
    return position_in_group(lines, "file_name", "line_no", name="id")


def loaded_rows(lines: DataFrame, keep: tuple[str, ...] = (),
                observation: Observation | None = None) -> DataFrame:
    """Typed fact rows of the accepted files' long-enough lines (what the load writes).

    ``observation`` receives the counts of :func:`tillscope.operators.loading.line_counts`
    from the first action run on the result, so that action should read every row (a write
    or a count, not ``isEmpty`` or a limit).
    """
    kept = loading.kept_lines(lines, F.col("accepted") & ~loading.is_short(), observation)
    clean = loading.clean_cells(loading.raw_cells(kept, keep=keep), keep=keep)
    return loading.typed_cells(clean, keep=keep)


def ingest(spark: SparkSession, lines: DataFrame, database: str, table: str = FACT_TABLE,
           location: str | None = None, charset: str | None = None,
           cut_off: DataFrame | None = None) -> DataFrame | None:
    """Load raw upload lines into ``database.table``, replacing its content.

    Files whose header lacks a required name or holds an unknown one are
    rejected whole and listed, with those names, in ``database.<table>_rejected``;
    lines shorter than their header are dropped. When no row survives, the
    fact table is not written and None is returned. ``cut_off`` names files that were
    rejected before; they are listed as well, without header names.
    """
    profiles = uploads.profiles(lines, charset)
    rejected = profiles.where(~F.col("accepted")).select("file_name", "missing", "unknown")
    if cut_off is not None:
        rejected = rejected.unionByName(cut_off.select("file_name"), allowMissingColumns=True)
    replace_table(rejected, database, f"{table}_rejected", location)
    rows = loaded_rows(uploads.data_lines(lines, charset, profiles))
    if rows.isEmpty():
        return None
    return load_fact_table(rows, database, table, location)


def run_database(spark: SparkSession, label: str) -> tuple[str, str]:
    """A database name and location of its own below the checkpoint root."""
    run = session.new_run_folder(spark, label)
    return "tillscope_" + run.rsplit("-", 1)[-1], f"{run}/db"


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every upload of the data folder into a fresh fact table and return its rows."""
    database, location = run_database(spark, "ingest")
    loaded = ingest(spark, csv_lines(spark, data_dir), database, FACT_TABLE, location=location)
    if loaded is None:
        return spark.createDataFrame([], FACT_SCHEMA)
    return loaded


def staged_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of whole CSV files, written once and read back, and the names of files that end inside quotes."""
    cut_off = ends_inside_quotes(F.col("content"))
    folder = session.new_run_folder(files.sparkSession, "csv-records")
    csv_records(files.where(~cut_off)).write.parquet(folder)
    return files.sparkSession.read.parquet(folder), files.where(cut_off).select("file_name")


def ingest_files(spark: SparkSession, files: DataFrame, database: str, table: str = FACT_TABLE,
                 location: str | None = None, charset: str | None = None) -> DataFrame | None:
    """Load whole CSV files (``file_name``, ``content``) as :func:`ingest` does; quoted cells may hold line breaks.

    A file that ends inside a quoted cell was cut off and is rejected whole.
    """
    records, cut_off = staged_records(files)
    return ingest(spark, records, database, table, location, charset, cut_off)


def multiline_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every whole upload, cells with line breaks included, into a fresh fact table and return its rows."""
    database, location = run_database(spark, "ingest-files")
    loaded = ingest_files(spark, csv_files(spark, data_dir), database, location=location)
    return spark.createDataFrame([], FACT_SCHEMA) if loaded is None else loaded


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed purchase log into a named fact table (database created if absent)."""
    database, location = run_database(spark, "fact")
    return load_fact_table(purchases(spark, data_dir), database, FACT_TABLE, location)


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Uploads whose loaded rows another upload holds as well, whatever their names, encodings and order of lines or columns."""
    return files_with_copies(loaded_rows(uploads.data_lines(lines), keep=("file_name",)))


# Reasons a data line is quarantined, in the order they are checked.
QUARANTINE_REASONS = ("rejected_file", "short_row", "bad_date", "bad_price", "bad_integer")


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Every data line with the first problem the load finds in it, or NULL reason."""
    keep = ("file_name", "line_no", "accepted", "n_fields", "n_header", "text", "line")
    clean = loading.clean_cells(loading.raw_cells(lines, keep=keep), keep=keep)

    def failed(column: str):
        return F.col(column).isNotNull() & loading.typed_column(column).isNull()

    reason = (F.when(~F.col("accepted"), F.lit("rejected_file"))
              .when(loading.is_short(), F.lit("short_row"))
              .when(failed("event_time"), F.lit("bad_date"))
              .when(failed("price"), F.lit("bad_price"))
              .when(failed("id") | failed("age"), F.lit("bad_integer")))
    return clean.select("file_name", "line_no", reason.alias("reason"), "text", "line")


def reason_counts() -> list[Column]:
    """Observed totals of a quarantine run: data lines checked and lines per reason."""
    reason = F.col("reason")
    return [F.count(F.lit(1)).alias("lines"),
            *[F.count_if(reason == r).alias(r) for r in QUARANTINE_REASONS]]


def quarantine(lines: DataFrame, out_dir: str | None = None, charset: str | None = None,
               observation: Observation | None = None) -> DataFrame:
    """The lines the load drops or damages, with their reason, ``text`` and undecoded bytes (``line``), optionally kept as Parquet.

    ``observation`` (a fresh one when omitted) receives :func:`reason_counts`
    from the first action run on the result, which should read every row. The observation also keeps the reason filter
    above the point where the reason is computed: pushed further down, the
    filter would inline the cleaning and typing of every cell, which a
    filter evaluates without sharing common subexpressions.
    """
    checked = quarantine_reasons(uploads.data_lines(lines, charset)).observe(
        observation or Observation("quarantine"), *reason_counts())
    bad = checked.where(F.col("reason").isNotNull())
    if out_dir:
        bad = bad.checkpoint(eager=True)
        bad.write.parquet(out_dir)
    return bad


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the load drops or damages, with the first reason; the raw lines are kept aside."""
    out = session.new_run_folder(spark, "quarantine")
    return quarantine(csv_lines(spark, data_dir), out).select("file_name", "line_no", "reason")


def load_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact column: loaded rows, NULLs after typing, and present cells that failed to parse."""
    lines = uploads.data_lines(csv_lines(spark, data_dir))
    kept = loading.kept_lines(lines, F.col("accepted") & ~loading.is_short())
    clean = loading.clean_cells(loading.raw_cells(kept))
    measures = [F.count(F.lit(1)).alias("rows")]
    for c in FACT_COLUMNS:
        typed = loading.typed_column(c)
        measures.append(F.count_if(typed.isNull()).alias(f"n_{c}"))
        measures.append(F.count_if(F.col(c).isNotNull() & typed.isNull()).alias(f"u_{c}"))
    totals = clean.agg(*measures)
    stack = ", ".join(f"'{c}', n_{c}, u_{c}" for c in FACT_COLUMNS)
    return totals.selectExpr(f"stack({len(FACT_COLUMNS)}, {stack}) AS (column, nulls, unparsed)",
                             "rows").select("column", "rows", "nulls", "unparsed")


def normalized_lines(lines: DataFrame, charset: str | None = None,
                     profiles: DataFrame | None = None) -> DataFrame:
    """Every data line with a fresh 0-based id, its id field removed and event_time cut to a date.

    The event_time field (by header position) becomes the yyyy-MM-dd date of
    its first ten characters, or empty text; the field under the header name
    ``id`` is removed. Lines too short to reach a position are left as they are
    there. Other fields pass through untouched.
    """
    data = uploads.data_lines(lines, charset, profiles)
    with_id = position_in_group(data, "file_name", "line_no", name="id")
    et, idp = F.col("pos_event_time"), F.col("pos_id")
    day = F.date_format(truncate_event_date(F.element_at("fields", et)), "yyyy-MM-dd")
    fields = F.when((et > 0) & (F.col("n_fields") >= et),
                    F.transform("fields", lambda x, i: F.when(i + 1 == et, F.coalesce(day, F.lit("")))
                                .otherwise(x))).otherwise(F.col("fields"))
    fields = F.filter(fields, lambda x, i: (i + 1) != idp)
    return with_id.select("file_name", "line_no", "id", fields.alias("fields"))


def normalize(lines: DataFrame, out_dir: str | None = None, charset: str | None = None) -> DataFrame:
    """Normalised data lines; with ``out_dir``, also one UTF-8 CSV per upload.

    Each upload's CSV is written under ``out_dir/file_name=<upload>/``, a large one
    in parts of ``PART_LINES`` lines: a header ``id`` followed by the other header
    names, then one line per data line. Every part has the header, so reading
    an upload's folder as CSV with headers gives exactly its lines.
    """
    profiles = uploads.profiles(lines, charset)
    result = normalized_lines(lines, charset, profiles)
    if out_dir:
        result = result.checkpoint(eager=True)
        part = F.floor(F.col("id") / PART_LINES).cast("bigint").alias("part")
        body = result.select("file_name", part, "line_no", csv_line_from_array(
            F.concat(F.array(F.col("id").cast("string")), F.col("fields"))).alias("line"))
        names = F.concat(F.array(F.lit("id")), F.filter("header", lambda x: x != F.lit("id")))
        parts = result.select("file_name", part).distinct()
        heads = parts.unionByName(profiles.select("file_name", F.lit(0).cast("bigint").alias("part"))).distinct().join(
            profiles.select("file_name", csv_line_from_array(names).alias("line")), "file_name").withColumn(
            "line_no", F.lit(1).cast("bigint"))
        write_lines_per_file(heads.unionByName(body), out_dir)
    return result


def normalize_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode every upload as UTF-8 CSV with fresh ids first and plain event dates."""
    out = session.new_run_folder(spark, "normalized")
    return normalize(csv_lines(spark, data_dir), out)

