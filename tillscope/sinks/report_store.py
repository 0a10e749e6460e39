"""Keyed report tables stored as immutable versions with a commit log.

Layout of one report table under the store root::

    <root>/<table>/versions/<version id>/   Parquet files of one complete version
    <root>/<table>/commits/                 one Parquet row per committed version:
                                            seq, version, refresh_id, committed_at

A write puts the whole new version in a folder no reader uses, and only then
appends its commit row. A write that fails before the commit leaves the
previous version current and readable; nothing is ever overwritten or
deleted. A table with no commit yet may start from an existing Parquet table
(its *base*), so a store can be layered over tables exported earlier.

Report tables hold one row per key, so they are small next to the purchase
log; merging them is an anti-join of two report-sized tables.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql import types as T

from tillscope import session
from tillscope.schema import REPORTS, ReportSpec

_COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("refresh_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


class DuplicateKeyError(ValueError):
    """Raised when rows meant for a keyed table repeat a key."""


class ReportStore:
    """The six keyed report tables under one root folder.

    A store object is the single writer of its tables: it reads each commit
    log once and keeps it up to date as it commits.
    """

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})
        self._logs: dict[str, list] = {}

    # -- locations ---------------------------------------------------------------
    def _table_dir(self, report: str) -> str:
        return f"{self.root}/{REPORTS[report].table}"

    def _commits_dir(self, report: str) -> str:
        return f"{self._table_dir(report)}/commits"

    def _version_dir(self, report: str, version: str) -> str:
        return f"{self._table_dir(report)}/versions/{version}"

    # -- reading -----------------------------------------------------------------
    def commits(self, report: str) -> DataFrame | None:
        return session.read_if_present(self.spark, self._commits_dir(report), _COMMIT_SCHEMA)

    def _log(self, report: str) -> list:
        if report not in self._logs:
            log = self.commits(report)
            self._logs[report] = sorted(log.collect(), key=lambda r: r["seq"]) if log is not None else []
        return self._logs[report]

    def _last_commit(self, report: str):
        log = self._log(report)
        return log[-1] if log else None

    def _typed(self, spec: ReportSpec, df: DataFrame) -> DataFrame:
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def read(self, report: str) -> DataFrame | None:
        """The current version of a report table, or None when the table does not exist."""
        spec = REPORTS[report]
        last = self._last_commit(report)
        if last is not None:
            return self._typed(spec, self.spark.read.schema(spec.schema).parquet(
                self._version_dir(report, last["version"])))
        base = self.bases.get(report)
        table = session.read_if_present(self.spark, base) if base else None
        return None if table is None else self._typed(spec, table)

    def exists(self, report: str) -> bool:
        return self.read(report) is not None

    def applied(self, report: str, refresh_id: str) -> bool:
        """Whether a commit of ``refresh_id`` already exists for the report."""
        return any(r["refresh_id"] == refresh_id for r in self._log(report))

    # -- writing -----------------------------------------------------------------
    def _commit(self, report: str, version: str, refresh_id: str | None) -> None:
        last = self._last_commit(report)
        seq = 1 if last is None else last["seq"] + 1
        row = Row(seq=seq, version=version, refresh_id=refresh_id,
                  committed_at=datetime.datetime.now(datetime.timezone.utc))
        commit = self.spark.createDataFrame([row], _COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self._commits_dir(report))
        self._log(report).append(row)

    def write(self, report: str, rows: DataFrame, refresh_id: str | None = None) -> None:
        """Make ``rows`` the table's new version (a new folder, then a commit row)."""
        spec = REPORTS[report]
        version = uuid.uuid4().hex
        self._typed(spec, rows).write.mode("errorifexists").parquet(self._version_dir(report, version))
        self._commit(report, version, refresh_id)

    def ensure(self, report: str) -> bool:
        """Create the table empty when it does not exist; return True if it was created."""
        if self.exists(report):
            return False
        spec = REPORTS[report]
        self.write(report, self.spark.createDataFrame([], spec.schema))
        return True

    def upsert(self, report: str, fresh: DataFrame, refresh_id: str | None = None,
               check_keys: bool = True) -> DataFrame:
        """Merge fresh rows: new keys are inserted, existing keys get the fresh measures.

        Stored rows whose key is absent from ``fresh`` are kept unchanged;
        nothing is deleted. Keys compare exactly. Applying the same rows again
        gives the same table. Returns the merged table as written.
        ``check_keys`` refuses fresh rows that repeat a key; rows that come
        straight from a grouping by the key may skip the check.
        """
        spec = REPORTS[report]
        fresh = self._typed(spec, fresh)
        if check_keys:
            dup = fresh.groupBy(spec.key).count().where(F.col("count") > 1)
            if not dup.isEmpty():
                raise DuplicateKeyError(f"fresh rows for {spec.table} repeat keys")
        old = self.read(report)
        merged = fresh if old is None else fresh.unionByName(
            old.join(fresh.select(spec.key), spec.key, "left_anti"))
        self.write(report, merged, refresh_id)
        return self.read(report)


def as_report_rows(report: str, df: DataFrame) -> DataFrame:
    """A report table in the common (report, key, total_sales, count) shape."""
    spec = REPORTS[report]
    money = F.col(spec.money) if spec.money else F.lit(None)
    count = F.col(spec.count) if spec.count else F.lit(None)
    return df.select(F.lit(report).alias("report"), F.col(spec.key).alias("key"),
                     money.cast("decimal(18,2)").alias("total_sales"),
                     count.cast("bigint").alias("count"))
