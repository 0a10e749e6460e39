"""Quality rules: documents whose statistics are far outliers among their language and source.

Two plain rules reject a document outright: too few words, or too many words
inside five-word passages that the document repeats. The others are judged
by a vector of transformed statistics. Per language and source, the minimum
covariance determinant estimate gives a centre and covariance that outliers
cannot pull towards themselves; a document is rejected when its Mahalanobis
distance from that centre is beyond a far chi-square quantile.

The estimate follows the usual concentration steps: measure every document's
distance, keep the closest three quarters, take their mean and covariance,
repeat until the covariance's determinant stops falling. This is done from two starts at once,
the medians and quartiles and the plain mean and covariance, and the smaller determinant wins.
Each step is two grouped aggregations over all documents, so a source
with a third of the corpus is combined inside the tasks. A small floor on each
statistic's variance keeps the covariance invertible where most documents share one value.
"""

from __future__ import annotations

from collections import Counter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillscope.llm.texts import map_texts, packed_rows, table_path
from tillscope.operators.joins import materialize_small

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

# Share of a group that the covariance is estimated from, and the fall of its determinant's logarithm that ends the refining.
CORE_SHARE = 0.75
SETTLED = 0.01
# Groups with fewer documents are judged with the small ones of their language, then with all small ones, then
# by the whole corpus.
MIN_GROUP = 100
WHOLE_CORPUS = "*"
# A normally distributed document is rejected with this probability.
TAIL = 1e-9

# Each statistic's transformation, and the least standard deviation assumed for it.
VECTOR = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.5),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.1),
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_window_words(words: list, width: int = WINDOW) -> int:
    """Words that lie in a ``width``-word window found at least twice in ``words``."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def text_counts(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and repeated words of one text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words))


def document_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """The five counts of every document, with its language and source (missing: empty)."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.array([text_counts(t) for t in batch.column("text").to_pylist()], "int64")
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "lang", "source")),
             *(pa.array(column) for column in counts.reshape(-1, len(COUNTS)).T)],
            names=["doc_id", "lang", "source", *COUNTS])

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *(
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(groups, ("lang", "source"))))
    return map_texts(named, "text", count, f"doc_id {kind}, lang string, source string, "
                     + ", ".join(f"{c} long" for c in COUNTS))


def assign_groups(stats: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Name each (language, source) pair's group: itself, a pool of the small ones, or the whole corpus if that is small too."""
    pairs = stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < min_group
    in_lang, everywhere = Window.partitionBy("lang"), Window.partitionBy()
    pairs = pairs.withColumn("lang_n", F.sum(F.when(small, F.col("n"))).over(in_lang))
    rest = small & (F.col("lang_n") < min_group)
    pairs = pairs.withColumn("rest_n", F.sum(F.when(rest, F.col("n"))).over(everywhere))
    return pairs.select(
        "lang", "source",
        F.when(~small, F.to_json(F.struct("lang", "source"))).when(~rest, F.to_json(F.struct("lang")))
        .when(F.col("rest_n") >= min_group, F.lit("{}")).otherwise(F.lit(WHOLE_CORPUS)).alias("group"))


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Wilson and Hilferty's approximation of a chi-square quantile."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + NormalDist().inv_cdf(probability) * spread ** 0.5) ** 3


def _precision(moments: DataFrame) -> DataFrame:
    """Turn each covariance into its inverse and log determinant, each variance raised by its floor."""
    size, floors = len(VECTOR), np.diag([least ** 2 for _, least in VECTOR.values()])

    def invert(batches):
        for batch in batches:
            matrices = np.array(batch.column("covariance").to_pylist(), float).reshape(-1, size, size) + floors
            inverse = np.linalg.inv(matrices).reshape(-1, size * size)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("group", "start", "centre")), pa.array(list(inverse), pa.list_(pa.float64())),
                 pa.array(np.linalg.slogdet(matrices)[1])], names=["group", "start", "centre", "precision", "log_det"])

    return moments.mapInArrow(invert, "group string, start string, centre array<double>, precision array<double>, log_det double")


def _moments(points: DataFrame) -> DataFrame:
    """Mean and covariance of each group's points, per start."""
    return points.groupBy("group", "start").agg(
        F.array(*(F.avg(c) for c in VECTOR)).alias("centre"),
        F.array(*(F.covar_pop(a, b) for a in VECTOR for b in VECTOR)).alias("covariance"))


def _with_distance(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each point from its group's centre."""
    gap = [F.col(c) - F.col("centre")[i] for i, c in enumerate(VECTOR)]
    squared = sum((a * b * F.col("precision")[i * len(VECTOR) + j]
                   for i, a in enumerate(gap) for j, b in enumerate(gap)), F.lit(0.0))
    return points.join(estimates, "group").withColumn("squared", squared).drop("centre", "precision")


def robust_estimates(points: DataFrame) -> DataFrame:
    """Minimum covariance determinant centre and inverse covariance of each group of ``points``."""
    names = list(VECTOR)
    quartiles = points.groupBy("group").agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in names))
    spread = [F.pow((F.col(c)[2] - F.col(c)[0]) / 1.349, 2) for c in names]
    robust = quartiles.select(
        "group", F.lit("quartiles").alias("start"), F.array(*(F.col(c)[1] for c in names)).alias("centre"),
        F.array(*(spread[i] if i == j else F.lit(0.0) for i in range(len(names)) for j in range(len(names))))
        .alias("covariance"))
    estimates = materialize_small(_precision(robust.union(_moments(points.withColumn("start", F.lit("mean"))))))
    before = None
    while True:
        measured = _with_distance(points, estimates.drop("log_det"))
        core = materialize_small(measured.groupBy("group", "start").agg(
            F.percentile_approx("squared", CORE_SHARE, 2000).alias("limit")))
        estimates = materialize_small(_precision(_moments(measured.join(core, ["group", "start"]).where("squared <= limit"))))
        if before is not None and estimates.join(before, ["group", "start"]).where(F.col("before") - F.col("log_det") > SETTLED).isEmpty():
            break
        before = estimates.select("group", "start", F.col("log_det").alias("before"))
    best = estimates.groupBy("group").agg(F.min(F.struct("log_det", "start", "centre", "precision")).alias("best"))
    return materialize_small(best.select("group", "best.centre", "best.precision"))


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    groups: tuple[str, str] = ("lang", "source"), min_group: int = MIN_GROUP) -> DataFrame:
    """Judge every document: its counts, ``base_failed``, its ``distance`` and whether it is ``kept``.

    A NULL or blank text has no words and fails. Documents in groups that stay
    below ``min_group`` even when pooled are measured against the whole corpus.
    Repeated rows are judged alike, row by row.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = document_statistics(docs, doc_id, text, groups).withColumn("base_failed", failed).checkpoint()
    vectors = [F.when(~F.col("base_failed"), F.expr(value)).alias(name) for name, (value, _) in VECTOR.items()]
    named = materialize_small(assign_groups(stats.where("not base_failed"), min_group))
    grouped = stats.join(named, ["lang", "source"], "left")
    points = grouped.select("group", *vectors).where("not isnull(group) and not isnull(length)")
    alone = F.col("group") == WHOLE_CORPUS
    if not named.where(alone).isEmpty():
        points = points.where(~alone).union(points.withColumn("group", F.lit(WHOLE_CORPUS)))
    estimates = robust_estimates(points)
    # Half of normal data lies within the median; the estimate from a core is too narrow by this factor.
    widths = materialize_small(_with_distance(points, estimates).groupBy("group").agg(F.greatest(
        F.percentile_approx("squared", 0.5, 2000) / chi_square_quantile(0.5, len(VECTOR)), F.lit(1.0)).alias("width")))
    gap = [F.col(c) - F.col("centre")[i] for i, c in enumerate(VECTOR)]
    squared = sum((a * b * F.col("precision")[i * len(VECTOR) + j]
                   for i, a in enumerate(gap) for j, b in enumerate(gap)), F.lit(0.0))
    measured = grouped.select("*", *vectors).join(estimates, "group", "left").join(widths, "group", "left")
    far = F.sqrt(F.lit(chi_square_quantile(1 - TAIL, len(VECTOR))))
    return measured.withColumn("distance", F.sqrt(squared / F.col("width"))).select(
        F.col("doc_id").alias(doc_id), *COUNTS, "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= far, F.lit(True))).alias("kept"))


def drop_outliers(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents that pass the quality rules, with all their columns (rows without an id stay)."""
    rejected = judge_documents(docs, doc_id).where("not kept").select(doc_id).distinct()
    return packed_rows(docs).join(rejected, F.col("row")[doc_id] == F.col(doc_id), "left_anti").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document of ``documents``."""
    return judge_documents(spark.read.parquet(table_path(data_dir, "documents")))
