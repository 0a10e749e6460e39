"""Aligns the tokens of two tokenizers over the same texts, by diagonal run skipping.

Both tokenizers cut the same bytes, so their tokens meet wherever both end. Most
stretches are one to one: from a place where they meet, token i of one ends with
token i + shift of the other for a while. Such a stretch is jumped by comparing
runs of 1, 2, 4, ... end offsets at the current shift. Where the comparison fails,
the two are walked until they meet again, which changes the shift.

A *group* is the shortest run of tokens between two meeting places, a *link* a
pair of overlapping tokens. How many documents link two ids tells which token of the
other vocabulary stands for an id. Those counts are made in pages of documents: what
is shuffled is one row per page and distinct pair, so a pair that every document
holds is no heavier than a rare one.
"""

from __future__ import annotations

import hashlib
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillscope import session
from tillscope.llm.bpe import per_process, vocabulary_path
from tillscope.llm.byte_vocabulary import ByteVocabulary, flat
from tillscope.llm.texts import slices, table_path

# Text in a page: what bounds a task's memory.
PAGE_BYTES = 1 << 20
# Blanks that do not stand alone between two words: they may share a token.
BLANKS = re.compile("^ |  | $")


def aligned_runs(a: list[int], b: list[int]) -> list[int]:
    """Links of two rising lists of end offsets, as runs along a diagonal: place in ``a``, place in ``b``, length, and so on.

    Both lists end with the same offset.
    """
    size, i, shift = len(a), 0, 0
    a, b = a + [-1], b + [-2]  # no comparison reaches beyond the ends
    runs = []
    while i < size:
        if a[i] == b[i + shift]:
            start, step = i, 2
            i += 1
            while a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
                step *= 2
            while step > 1:
                step //= 2
                if a[i:i + step] == b[i + shift:i + shift + step]:
                    i += step
            runs += start, start + shift, i - start
        if i < size:
            j = i + shift
            while True:
                runs += i, j, 1
                left, right = a[i], b[j]
                i += left <= right
                j += right <= left
                if left == right:
                    break
            shift = j - i
    return runs


def links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of every link in both token lists, in order, and whether the link ends its group."""
    in_a, in_b, lengths = np.array(aligned_runs(ends_a.tolist(), ends_b.tolist()), "int64").reshape(-1, 3).T
    along = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    in_a, in_b = np.repeat(in_a, lengths) + along, np.repeat(in_b, lengths) + along
    return in_a, in_b, ends_a[in_a] == ends_b[in_b]


class TokenBytes:
    """The bytes of every id of a vocabulary, to join or measure many tokens at once."""

    def __init__(self, tokens: dict[int, bytes]):
        spelt = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.tokens = pa.array(spelt, pa.binary())
        self.sizes = np.fromiter(map(len, spelt), "int64")
        self.begins_word = np.fromiter((token[:1] == b" " for token in spelt), bool)

    def joined(self, ids: np.ndarray) -> bytes:
        return joined(self.tokens, ids)


def joined(values: pa.Array, places: np.ndarray) -> bytes:
    """The chosen binary values of an array, one after another."""
    return b"" if not len(places) else values.take(pa.array(places)).buffers()[2].to_pybytes()


def spread(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of many parts in order, and how many each has, given where those of the distinct parts lie."""
    counts = sizes[codes]
    return ids[np.arange(counts.sum()) + np.repeat(starts[codes] - np.cumsum(counts) + counts, counts)], counts


class TokenizerPair:
    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.a = ByteVocabulary(byte_vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.bytes_a = TokenBytes(self.a.token_bytes)
        pieces = {i: self.piece_bytes(i) for i in range(self.b.get_piece_size())}
        self.bytes_b = TokenBytes(pieces)
        # No token of either vocabulary then joins two words, so a page's distinct words are enough to encode.
        self.by_word = not any(b" " in piece.lstrip(b" ") for piece in pieces.values())

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode_distinct(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The byte vocabulary's ids of distinct parts of texts, where each part's begin, and how many it has.

        Single words are encoded in one go, and told apart by the ids that begin with a blank.
        """
        single = np.fromiter((bool(part) and " " not in part for part in parts), bool, len(parts))
        starts, sizes = np.zeros((2, len(parts)), "int64")
        ids, _ = self.a.encode(["".join(f" {part}" for part, alone in zip(parts, single) if alone)])
        starts[single] = np.flatnonzero(self.bytes_a.begins_word[ids])
        sizes[single] = np.diff(starts[single], append=len(ids))
        whole, sizes[~single] = self.a.encode([part and " " + part for part, alone in zip(parts, single) if not alone])
        starts[~single] = len(ids) + np.cumsum(sizes[~single]) - sizes[~single]
        return np.r_[ids, whole], starts, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and counts per text in both vocabularies; none where a tokenizer changes the text."""
        parts = [text.split(" ") if self.by_word and text and not BLANKS.search(text) else [text] for text in texts]
        coded = pa.array(chain.from_iterable(parts), pa.string()).dictionary_encode()
        distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        document = np.repeat(np.arange(len(texts)), [len(part) for part in parts])
        ids_a, starts, sizes = self.encode_distinct(distinct)
        ids_a, counts_a = spread(ids_a, starts, sizes, codes)
        ids_b, sizes = flat(self.b.encode(distinct, num_threads=1))
        ids_b, counts_b = spread(ids_b, np.cumsum(sizes) - sizes, sizes, codes)
        sizes_a, sizes_b = (np.bincount(document, counts, len(texts)).astype("int64") for counts in (counts_a, counts_b))
        spelt = [" ".encode() + text.encode() if text else b"" for text in texts]
        whole = b"".join(spelt)
        if self.bytes_a.joined(ids_a) == whole and self.bytes_b.joined(ids_b) == whole:
            return ids_a, sizes_a, ids_b, sizes_b
        same = np.zeros(len(texts), bool)
        for k, (a, b) in enumerate(zip(np.split(ids_a, np.cumsum(sizes_a)[:-1]), np.split(ids_b, np.cumsum(sizes_b)[:-1]))):
            same[k] = self.bytes_a.joined(a) == spelt[k] == self.bytes_b.joined(b)
        return ids_a[np.repeat(same, sizes_a)], sizes_a * same, ids_b[np.repeat(same, sizes_b)], sizes_b * same


def listed(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values.astype("int32")))


def align_texts(texts: list[str], pair: TokenizerPair) -> tuple[list[pa.Array], tuple[np.ndarray, ...]]:
    """Columns ``tokens_a`` to ``pair_times`` of ``align_documents``, and the page's pairs: ids in a and b, and documents."""
    a, sizes_a, b, sizes_b = pair.encode(texts)
    in_a, in_b, last = links(np.cumsum(pair.bytes_a.sizes[a]), np.cumsum(pair.bytes_b.sizes[b]))
    document = np.repeat(np.arange(len(texts)), sizes_a)[in_a]
    # A group's tokens: those up to its last link, less those up to the last link before it.
    groups = np.bincount(document[last], minlength=len(texts))
    tokens_a, tokens_b = np.diff(in_a[last], prepend=-1), np.diff(in_b[last], prepend=-1)
    coded = pa.array(a[in_a].astype("int64") << 32 | b[in_b]).dictionary_encode()
    pairs = coded.dictionary.to_numpy()
    counted = pc.value_counts(pa.array(document << 32 | coded.indices.to_numpy()))  # in order of first appearance, so by document
    held, times = (counted.field(k).to_numpy() for k in (0, 1))
    holder, slot = held >> 32, held & 0xFFFFFFFF
    per_document = np.bincount(holder, minlength=len(texts))
    columns = [listed(a, sizes_a), listed(b, sizes_b), listed(tokens_a, groups), listed(tokens_b, groups),
               listed(slot, per_document), listed(times, per_document)]
    return columns, (pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(slot, minlength=len(pairs)))


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_model: str, doc_id: str = "doc_id",
                    text: str = "text", digest: bool = False) -> DataFrame:
    """Each document's tokens in both vocabularies and how they group.

    ``tokens_a`` and ``tokens_b`` are the ids; ``group_a`` and ``group_b`` say how many tokens of each
    the groups hold, in order. ``pair_slots`` and ``pair_times`` are the document's distinct linked id
    pairs, as places in the ``pairs`` of its page, with how often each is linked. The first document of a ``page``
    carries these ``pairs`` (ids, and the page's documents that hold the pair).
    Empty and NULL texts, and texts that a tokenizer would change, have no tokens. Write the result
    before using it twice: pages follow the task that made them. ``digest`` gives the groups' digest (see ``digested``) instead of tokens
    and groups, which then never leave the task.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    pair_type = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int32())])

    def align(batches):
        page = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", PAGE_BYTES):
                columns, (a, b, held) = align_texts(part.column("text").to_pylist(), per_process(TokenizerPair, byte_vocabulary, piece_model))
                pairs = pa.StructArray.from_arrays([pa.array(v.astype("int32")) for v in (a, b, held)], fields=list(pair_type))
                first = pa.ListArray.from_arrays(pa.array(np.r_[0, np.full(part.num_rows, len(a))], pa.int32()), pairs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(part.num_rows, page)), part.column("doc_id"), *columns, first],
                    names=["page", "doc_id", "tokens_a", "tokens_b", "group_a", "group_b", "pair_slots", "pair_times", "pairs"])
                page += 1

    tokens = "tokens_a array<int>, tokens_b array<int>, group_a array<int>, group_b array<int>, "
    schema = f"page long, doc_id {kind}, {'' if digest else tokens}pair_slots array<int>, pair_times array<int>, pairs array<struct<a:int,b:int,docs:int>>"
    named = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    if digest:
        aligned = named.mapInArrow(lambda batches: digested(align(batches), per_process(GroupWriter)),
                                   f"{schema}, n_a long, n_b long, n_groups long, groups_sha256 string")
    else:
        aligned = named.mapInArrow(align, schema)
    return aligned.withColumnRenamed("doc_id", doc_id)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, the ``count`` of documents that link them, and ``best``: whether no other ``b`` has more with this ``a``."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("docs").alias("count"))
    # A window holds the partners of one id, which the other vocabulary bounds.
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def score_links(aligned: DataFrame, kept: list[str]) -> DataFrame:
    """The ``kept`` columns of each aligned document, with ``n_links``, ``n_best`` and ``count_sum`` over its links."""
    pairs = aligned.select(F.col("page").alias("of_page"), F.posexplode("pairs").alias("slot", "pair"))
    known = (pairs.select("of_page", "slot", "pair.a", "pair.b").join(pair_counts(aligned), ["a", "b"])
             .select("of_page", "slot", "count", "best"))
    documents = aligned.select("page", "pair_slots", "pair_times", *kept)
    schema = documents.select(*kept).schema.simpleString()[len("struct<"):-1]

    def score(documents: pa.Table, known: pa.Table) -> pa.Table:
        slot = known.column("slot").to_numpy()
        count, best = np.zeros((2, len(slot)), "int64")
        count[slot], best[slot] = known.column("count").to_numpy(), known.column("best").to_numpy()
        slots, times = (documents.column(name).combine_chunks() for name in ("pair_slots", "pair_times"))
        ends = slots.offsets.to_numpy() - slots.offsets[0].as_py()
        slots, times = slots.flatten().to_numpy(), times.flatten().to_numpy().astype("int64")
        sums = [np.diff(np.r_[0, np.cumsum(v)][ends]) for v in (times, times * best[slots], times * count[slots])]
        return pa.table([documents.column(name) for name in kept] + [pa.array(v) for v in sums],
                        names=[*kept, "n_links", "n_best", "count_sum"])

    return documents.groupBy("page").cogroup(known.groupBy("of_page")).applyInArrow(
        score, f"{schema}, n_links long, n_best long, count_sum long")


class GroupWriter:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, ids: int = 0):
        self.grow(ids)

    def grow(self, ids: int) -> None:
        self.signs = pa.array([f"{i}{sign}".encode() for i in range(ids) for sign in ",|;"], pa.binary())

    def texts(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, groups: np.ndarray) -> list[bytes]:
        """One text per document, which has so many ``groups``."""
        top = int(max(a.max(initial=0), b.max(initial=0))) + 1
        if 3 * top > len(self.signs):
            self.grow(top)
        last_a, last_b = np.cumsum(group_a), np.cumsum(group_b)
        written = np.zeros(len(a) + len(b), "int64")
        written[np.arange(len(a)) + np.repeat(last_b - group_b, group_a)] = a * np.int64(3)
        written[np.arange(len(b)) + np.repeat(last_a, group_b)] = b * np.int64(3)
        written[last_a + last_b - group_b - 1] += 1
        written[last_a + last_b - 1] += 2
        signs = self.signs.take(pa.array(written))
        text, starts = signs.buffers()[2], np.frombuffer(signs.buffers()[1], "int32")
        ends = np.r_[0, (last_a + last_b)][np.r_[0, np.cumsum(groups)]]
        cuts = starts[ends].tolist()
        return [text[start:max(start, end - 1)].to_pybytes() for start, end in zip(cuts, cuts[1:])]


def digested(pages, writer: GroupWriter):
    """Aligned pages with ``n_a``, ``n_b``, ``n_groups`` and the SHA-256 of the groups' text ('' without any) in place of the tokens."""
    for page in pages:
        lists = [page.column(name) for name in ("tokens_a", "tokens_b", "group_a", "group_b")]
        sizes = [np.diff(column.offsets.to_numpy()) for column in lists]
        texts = writer.texts(*(column.flatten().to_numpy() for column in lists), sizes[2])
        kept = ["page", "doc_id", "pair_slots", "pair_times", "pairs"]
        yield pa.RecordBatch.from_arrays(
            [*(page.column(name) for name in kept), *(pa.array(sizes[k], pa.int64()) for k in (0, 1, 2)),
             pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in texts], pa.string())],
            names=[*kept, "n_a", "n_b", "n_groups", "groups_sha256"])


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual its links are in the whole corpus."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), session.new_run_folder(spark, "aligned")
    align_documents(docs, vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"), digest=True).write.parquet(folder)
    counted = score_links(spark.read.parquet(folder), ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
