"""Session settings the jobs rely on, and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job needs. GBK decoding needs the Java charset set, and a byte
# sequence that is not valid in the file's charset becomes a replacement
# character instead of failing the task. The JVM never compiles methods of more
# than 8000 bytes, so a stage whose generated code is longer (all cells of a CSV
# line, for one) has to run as several shorter methods. The rest keep adaptive
# execution on so shuffles are coalesced and skewed joins split.
REQUIRED_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to a running session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names this folder; it must be reachable from every executor.
    A job that needs durable intermediate data or a default output place
    writes below it, in a folder of its own.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs and checkpoints")
    return path.rstrip("/")


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other fault is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the stream when its checkpoint was created; restarts keep it, other streams differ."""
    return spark.read.schema("id string").json(f"{checkpoint_dir.rstrip('/')}/metadata").first()["id"]


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder path below the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/tillscope-{label}-{uuid.uuid4().hex[:12]}"
