"""From raw documents to sampled training tokens, in five stages.

Each stage reads the documents that the one before it kept. Their output is
written as Parquet and read again, so a stage can be rerun alone and a lost
executor never reaches back beyond the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope import session
from tillscope.llm import mixing, quality, sampling, secret_ledger, simhash
from tillscope.llm.bpe import vocabulary_path
from tillscope.llm.texts import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with too few words, much repetition, or statistics far outside their language and source."""
    return quality.drop_outliers(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens inside texts."""
    return secret_ledger.redact_secrets(docs, session.new_run_folder(spark, "blob-ledger"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their weights, and shuffle them."""
    return mixing.mix_sources(docs)


def segmentation(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample token sequences for every document, new ones for each repeat of it."""
    return sampling.sample_segmentations(docs, vocabulary_path("piece_bpe_32k.model"), repeat=F.monotonically_increasing_id())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
    ("segmentation", segmentation),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder, docs = session.new_run_folder(spark, "corpus"), spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
