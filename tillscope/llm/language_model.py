"""A language model whose word-pair counts live in a log-frequency Bloom filter.

Counts are quantised to powers of two, rounded down. A word pair of level q is put into the filter
q times, once with each level from 1 to q; asking for level 1, 2, ... until one is
absent gives the level back. The counts of single words are exact.

A model is trained once, stored, and scores any number of corpora. It grows with its corpus, so it is cut by
hash into segments of bounded size: the words and pairs of a page of documents are sent to
the workers that hold their segments, which probe the filter and send the levels back.

A page is a run of documents, packed by the task that read it: its distinct
words (as 64-bit hashes, sorted) and the words of each text as numbers into that
list. What is shuffled is one count per page and distinct n-gram, never one row per word, and a frequent
word is no heavier than a rare one. Two words with equal 64-bit hashes count as one.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope import session
from tillscope.llm.bpe import GenerationCache, per_process
from tillscope.llm.texts import slices, table_path

END_HASH = 0x5EED
FOLDS, HELD_OUT = 7, 2
PAGE_BYTES = 8 << 20
# Share of a pair's own frequency in its probability; the rest comes from the word alone.
PAIR_SHARE = 0.4
SEGMENT_NGRAMS = 1 << 19
# Next words, of all words known, that the filter may wrongly find after any one word.
FALSE_NEXT_WORDS = 0.01


class WordHashes(GenerationCache):
    def __init__(self):
        super().__init__(lambda word: xxhash.xxh64_intdigest(word, 0))


def is_held_out(doc_id) -> bool:
    """Whether a document is kept out of training: by the CRC-32 of its id as text."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % FOLDS == HELD_OUT


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each two neighbouring words."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0x7F4A7C15) + (left >> np.uint64(7)))
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def pack_pages(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the documents as pages to the new ``folder``: ids, fold, words per text, word numbers, and the distinct words' hashes."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def pack(batches):
        hashes, task, page = per_process(WordHashes), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text", PAGE_BYTES):
                words = pc.ascii_split_whitespace(pc.ascii_lower(part.column("text")))
                coded = words.flatten().dictionary_encode()
                codes, ends = coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
                values = [hashes[w] for w in coded.dictionary.to_pylist()]
                blank = np.fromiter((w == "" for w in coded.dictionary.to_pylist()), bool, len(values))
                real = ~blank[codes] if len(codes) else np.zeros(0, bool)  # edges of a text may split off empty words
                ends = np.r_[0, np.cumsum(real)][ends]
                grams, numbers = np.unique(np.array([*values, END_HASH], "uint64"), return_inverse=True)
                flat = np.insert(numbers[:-1][codes[real]], ends[1:], numbers[-1]).astype("int32")
                ids = part.column("doc_id")
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{task}-{page}"]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([[is_held_out(i) for i in ids.to_pylist()]]),
                    *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in (
                        (np.diff(ends) + 1).astype("int64"), flat, grams.view("int64")))],
                    names=["page", "ids", "held_out", "sizes", "words", "grams"])
                page += 1

    named = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pages = named.mapInArrow(pack, f"page string, ids array<{kind}>, held_out array<boolean>, sizes array<long>, "
                             "words array<int>, grams array<long>")
    # Spark reads a row group's lists at once, so each page is one: a task then holds one page, however many its file has.
    pages.write.option("compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _flat(batch: pa.RecordBatch, column: str, row: int) -> np.ndarray:
    return batch.column(column)[row].values.to_numpy(zero_copy_only=False)


def page_pairs(sizes: np.ndarray, words: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a page's word pairs end, its distinct pairs' hashes in signed order, and each pair's place among them."""
    inner = np.ones(len(words), bool)
    inner[np.cumsum(sizes) - sizes] = False
    second, hashes = np.flatnonzero(inner), grams.view("uint64")
    pairs = pair_hashes(hashes[words[second - 1]], hashes[words[second]]).view("int64")
    return second, *np.unique(pairs, return_inverse=True)


def page_parts(pages: DataFrame, segments: int, pairs: bool) -> DataFrame:
    """Each page's distinct words, or word pairs, as one row per segment that holds any of them.

    ``grams`` are in signed order of their hashes, which ascends with the ``segment``; ``counts`` says how often
    each occurs in training documents.
    """
    bounds = np.linspace(-2.0 ** 63, 2.0 ** 63, segments + 1)[1:-1].astype("int64")

    def cut(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                words, grams, sizes = (_flat(batch, name, row) for name in ("words", "grams", "sizes"))
                trained = np.repeat(~_flat(batch, "held_out", row).astype(bool), sizes)
                if pairs:
                    second, grams, places = page_pairs(sizes, words, grams)
                    counts = np.bincount(places[trained[second]], minlength=len(grams))
                else:
                    counts, order = np.bincount(words[trained], minlength=len(grams)), np.argsort(grams)
                    grams, counts = grams[order], counts[order]
                cuts = np.r_[0, np.searchsorted(grams, bounds), len(grams)]
                filled = np.flatnonzero(np.diff(cuts)).astype("int32")
                offsets = pa.array(np.r_[cuts[filled], len(grams)], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(filled), pa.array([batch.column("page")[row].as_py()] * len(filled), pa.string()),
                    *(pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (grams, counts.astype("int32")))],
                    names=["segment", "page", "grams", "counts"])

    return pages.select("page", "held_out", "sizes", "words", "grams").mapInArrow(
        cut, "segment int, page string, grams array<long>, counts array<int>")


def _whole(column: pa.ChunkedArray) -> np.ndarray:
    """All numbers of a column of lists; none for a table without rows."""
    return column.combine_chunks().flatten().to_numpy() if len(column) else np.zeros(0, "int64")


def _totals(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A segment's distinct n-grams, ascending, their summed counts, and the place of each entry among them."""
    grams, counts = _whole(table.column("grams")), _whole(table.column("counts"))
    distinct, places = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(places, counts, len(distinct)).astype("int64"), places


def levels(counts: np.ndarray) -> np.ndarray:
    """The level that a count is stored with: 1 for one, and one more for each doubling."""
    return np.where(counts > 0, np.floor(np.log2(np.maximum(counts, 1))) + 1, 0).astype("int64")


def least_counts(level: np.ndarray) -> np.ndarray:
    """The smallest count of each level; 0 for level 0."""
    return np.where(level > 0, 2.0 ** (level.astype("int64") - 1), 0.0)


class CountFilter:
    """A log-frequency Bloom filter, read by asking for one level after another."""

    def __init__(self, bits: np.ndarray, probes: int):
        self.bits, self.probes = bits, probes

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray, probes: int) -> CountFilter:
        """The filter that holds these counts, half of its bits set."""
        level = levels(counts)
        size = max(64, math.ceil(int(level.sum()) * probes / math.log(2)) + 7 & ~7)
        made = cls(np.zeros(size, bool), probes)
        for step in range(1, int(level.max(initial=0)) + 1):
            for place in made.places(grams[level >= step], step):
                made.bits[place] = True
        return made

    def places(self, grams: np.ndarray, step: int):
        """The bits that stand for n-grams having at least the level ``step``, one array per probe."""
        value = grams.view("uint64") + np.uint64(step * 0x9E3779B97F4A7C15 % 2 ** 64)
        value = (value ^ value >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(29)
        first, stride = value >> np.uint64(32), value & np.uint64(0xFFFFFFFF) | np.uint64(1)
        for probe in range(self.probes):
            yield (first + np.uint64(probe) * stride) % np.uint64(len(self.bits))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Each n-gram's level; 0 if it was not stored."""
        level, active, step = np.zeros(len(grams), "uint8"), np.arange(len(grams)), 1
        while len(active):
            held = np.ones(len(active), bool)
            for place in self.places(grams[active], step):
                held &= self.bits[place]
            active = active[held]
            level[active] = step
            step += 1
        return level


def _answers(asked: pa.Table, values: np.ndarray) -> pa.Table:
    """One row per page part with the bytes of what was found for its n-grams."""
    offsets = np.r_[0, np.cumsum(pc.list_value_length(asked.column("grams")).to_numpy())] * values.itemsize
    found = pa.Array.from_buffers(pa.large_binary(), asked.num_rows, [None, pa.py_buffer(offsets.astype("int64")), pa.py_buffer(values)])
    return pa.table([asked.column("segment"), asked.column("page"), found.cast(pa.binary())], names=["segment", "page", "found"])


def train_model(pages: DataFrame, folder: str) -> None:
    """Learn from the pages' training documents and write the model to the new ``folder``.

    ``words`` holds each segment's word hashes and counts, ``pairs`` its part of the filter, ``totals`` one row of figures. The
    pages that the model learns from are looked up on the way, which saves sending all their pairs a second time: rows with
    a ``page`` hold what was ``found`` for it.
    """
    spark = pages.sparkSession
    tokens = F.expr("aggregate(zip_with(sizes, held_out, (n, h) -> if(h, 0L, n)), 0L, (a, b) -> a + b)")
    train = pages.agg(F.coalesce(F.sum(tokens), F.lit(0))).first()[0]
    segments = max(16, -(-train // SEGMENT_NGRAMS))

    def add_words(table: pa.Table) -> pa.Table:
        distinct, totals, places = _totals(table)
        known = totals > 0
        part = pa.table([table.column("segment")[:1], *(pa.array([v[known]]) for v in (distinct, totals))], names=["segment", "grams", "counts"])
        return pa.concat_tables([part, _answers(table, totals[places])], promote_options="default")

    page_parts(pages, segments, False).groupBy("segment").applyInArrow(
        add_words, "segment int, grams array<long>, counts array<long>, page string, found binary").write.parquet(f"{folder}/words")
    held = spark.read.parquet(f"{folder}/words").where("page is null")
    vocabulary = held.agg(F.coalesce(F.sum(F.size("grams").cast("long")), F.lit(0))).first()[0]
    # An absent pair is found if all of its bits happen to be set, each by one half.
    probes = max(4, math.ceil(math.log2(max(1, vocabulary) / FALSE_NEXT_WORDS)))

    def add_pairs(table: pa.Table) -> pa.Table:
        distinct, totals, places = _totals(table)
        made = CountFilter.of(distinct, totals, probes)
        part = pa.table([table.column("segment")[:1], pa.array([np.packbits(made.bits).tobytes()], pa.binary())], names=["segment", "bits"])
        return pa.concat_tables([part, _answers(table, made.levels(distinct)[places])], promote_options="default")

    page_parts(pages, segments, True).groupBy("segment").applyInArrow(
        add_pairs, "segment int, bits binary, page string, found binary").write.parquet(f"{folder}/pairs")
    spark.createDataFrame([(train, vocabulary, segments, probes)], "tokens long, words long, segments int, probes int").coalesce(
        1).write.parquet(f"{folder}/totals")


def look_up(pages: DataFrame, model: str, segments: int, probes: int) -> tuple[DataFrame, DataFrame]:
    """What the model holds for each page's distinct words (counts) and word pairs (levels), by segment."""
    def words(asked: pa.Table, held: pa.Table) -> pa.Table:
        grams, known, counts = _whole(asked.column("grams")), _whole(held.column("grams")), _whole(held.column("counts"))
        place = np.searchsorted(known, grams)
        place[place == len(known)] = 0
        found = counts[place] * (known[place] == grams) if len(known) else np.zeros(len(grams), "int64")
        return _answers(asked, found)

    def pairs(asked: pa.Table, held: pa.Table) -> pa.Table:
        grams = _whole(asked.column("grams"))
        if not held.num_rows:
            return _answers(asked, np.zeros(len(grams), "uint8"))
        bits = np.unpackbits(np.frombuffer(held.column("bits")[0].as_py(), "uint8")).view(bool)
        return _answers(asked, CountFilter(bits, probes).levels(grams))

    def ask(name: str, find) -> DataFrame:
        held = pages.sparkSession.read.parquet(f"{model}/{name}").where("page is null").withColumnRenamed("segment", "part")
        asked = page_parts(pages, segments, name == "pairs")
        return asked.groupBy("segment").cogroup(held.groupBy("part")).applyInArrow(find, "segment int, page string, found binary")

    return ask("words", words), ask("pairs", pairs)


def next_word_probability(before: np.ndarray, pair: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Probability of a word after one seen ``before`` times: the ``pair``'s frequency mixed with the word's own probability ``alone``.

    Over all next words it adds up to 1 at most, since stored pair counts are never above the true ones. After an unknown
    word only the word itself counts.
    """
    share = np.where(before > 0, PAIR_SHARE, 0.0)
    return share * np.minimum(pair / np.maximum(before, 1), 1) + (1 - share) * alone


def score_pages(pages: DataFrame, model: str, trained_with: bool = False) -> DataFrame:
    """Score every text of ``pages`` with the stored ``model``; ``trained_with`` says that it was made from these very pages.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (seen
    in training), ``train_tokens``, ``base_score`` (add-one word frequencies) and
    ``score`` (words and word pairs), both sums of log10 probabilities.
    """
    spark = pages.sparkSession
    train, vocabulary, segments, probes = spark.read.parquet(f"{model}/totals").first()
    if trained_with:
        words, pairs = (spark.read.parquet(f"{model}/{name}").where("page is not null") for name in ("words", "pairs"))
    else:
        words, pairs = look_up(pages, model, segments, probes)
    found = words.select("page", F.lit(0).alias("kind"), "segment", "found").unionByName(pairs.select("page", F.lit(1).alias("kind"), "segment", "found"))
    found = found.groupBy("page").agg(F.sort_array(F.collect_list(F.struct("kind", "segment", "found"))).alias("found"))

    def score(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, numbers, grams = (_flat(batch, c, row) for c in ("sizes", "words", "grams"))
                parts = batch.column("found")[row].values
                kinds, found = parts.field("kind").to_pylist(), parts.field("found").to_pylist()
                counts, level = (np.frombuffer(b"".join(f for k, f in zip(kinds, found) if k == kind), dtype)
                                 for kind, dtype in ((0, "int64"), (1, "uint8")))
                seen = np.empty(len(grams), "int64")
                seen[np.argsort(grams)] = counts  # parts come in signed order of the hashes
                seen, ends = seen[numbers], np.cumsum(sizes)
                alone = (seen + 1) / (train + vocabulary + 1)
                second, _, places = page_pairs(sizes, numbers, grams)
                both = alone.copy()
                both[second] = next_word_probability(seen[second - 1], least_counts(level)[places], alone[second])
                add = lambda values: np.add.reduceat(values, ends - sizes)
                yield pa.RecordBatch.from_arrays([
                    batch.column("ids")[row].values, batch.column("held_out")[row].values, pa.array(sizes),
                    pa.array(add((seen > 0).astype("int64"))), pa.array(np.full(len(sizes), train)),
                    pa.array(add(np.log10(alone))), pa.array(add(np.log10(both)))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = pages.schema["ids"].dataType.elementType.simpleString()
    return pages.join(found, "page").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the documents that are not held out and score all of them (see ``score_pages``).

    A NULL text is a lone end. ``folder`` must be new; it keeps the packed ``pages`` and the ``model``.
    """
    pages = pack_pages(docs, f"{folder}/pages", doc_id, text)
    train_model(pages, f"{folder}/model")
    return score_pages(pages, f"{folder}/model", trained_with=True).withColumnRenamed("doc_id", doc_id)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document of ``documents``."""
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")), session.new_run_folder(spark, "language-model"))
