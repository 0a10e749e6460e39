"""Near duplicates by SimHash, found with Golay-code fuzzy hashing.

A document's fingerprint has a bit for each of the 64 bits of its shingles'
hashes: 1 where over half of the hashes have it. Fingerprints that differ in
at most three bits are linked, and linked documents form one group.

Finding the links without comparing all pairs: cut the 64 bits into four
blocks of 16. Three differing bits leave at least one block equal, and of the
other 48 bits, read as two segments of 24, at least one holds no more than one
difference. The binary Golay code assigns every 23-bit word to the one codeword
within three bits. The codewords of a word and of its one-bit neighbours are
either one or six, and two words with at most one difference always share one.
So the equal block and a shared codeword index give a key that any two linked
fingerprints have in common; fingerprints that share a key are compared exactly.
(The 24th bit of a segment is left out of the code, which only adds candidates.)
"""

from __future__ import annotations

from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.llm.components import connected_components
from tillscope.llm.texts import map_texts, packed_rows, table_path
from tillscope.operators.joins import materialize_small

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints compared in one go; a key shared by more is compared block against block.
BLOCK = 4096

# Generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101
GOLAY_BITS = 23


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles (A-Z lower-cased, repeats counted); 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = b"".join([digest(join(shingle), HASH_SEED) for shingle in shingles])
    bits = np.zeros(64, "int64")
    for at in range(0, len(hashes), 1 << 16):  # 8,192 hashes at a time
        bits += np.unpackbits(np.frombuffer(hashes[at:at + (1 << 16)], "uint8")).reshape(-1, 64).sum(0, dtype="int64")
    return int.from_bytes(np.packbits(2 * bits > len(hashes) // 8).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its 64-bit ``fingerprint`` as a signed integer."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([text_fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], "uint64")
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view("int64"))],
                                          names=["doc_id", "fingerprint"])

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(named, "text", sign, f"doc_id {kind}, fingerprint long")


@cache
def golay_error_of_syndrome() -> np.ndarray:
    """For each remainder modulo the generator, the unique error of at most three bits that leaves it."""
    bits = [1 << i for i in range(GOLAY_BITS)]
    errors = [0, *bits, *(a | b for a in bits for b in bits if a < b),
              *(a | b | c for a in bits for b in bits if a < b for c in bits if b < c)]
    table = np.zeros(1 << 11, "int64")
    table[golay_syndrome(np.array(errors))] = errors
    return table


def golay_syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, as polynomials over two elements, modulo the generator."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices (the 12 leading bits) of the codewords nearest to each word and to its one-bit neighbours.

    One row per word; indices that repeat within a row are -1.
    """
    flips = np.array([0, *(1 << i for i in range(GOLAY_BITS))])
    rests = golay_syndrome(words)[:, None] ^ golay_syndrome(flips)  # the remainder is linear
    found = np.sort((words[:, None] ^ flips ^ golay_error_of_syndrome()[rests]) >> 11, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def link_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs such that values within three bits of each other share at least one key."""
    rows, keys = [], []
    blocks = [(values >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype("int64") for i in range(4)]
    for block, equal in enumerate(blocks):
        a, b, c = (blocks[i] for i in range(4) if i != block)
        rest = a << 32 | b << 16 | c
        for half in range(2):
            indices = codeword_indices(rest >> 24 * half & (1 << GOLAY_BITS) - 1)
            row, place = np.nonzero(indices >= 0)
            rows.append(row)
            keys.append((2 * block + half) << 28 | equal[row] << 12 | indices[row, place])
    return np.concatenate(rows), np.concatenate(keys)


def differing_bits(a: np.ndarray, b) -> np.ndarray:
    """Bits in which signed 64-bit fingerprints differ (numpy would count those of the absolute value)."""
    return np.bitwise_count((a ^ b).view("uint64"))


def nearest_links(values: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Link every value to the smallest one that it can reach by steps of at most ``max_bits`` bits."""
    links, unseen = [], np.ones(len(values), bool)
    for first in range(len(values)):
        if not unseen[first]:
            continue
        unseen[first], queue, group = False, [first], []
        while queue:
            at = queue.pop()
            group.append(int(values[at]))
            near = np.flatnonzero(unseen & (differing_bits(values, values[at]) <= max_bits))
            unseen[near] = False
            queue += near.tolist()
        least = min(group)
        links += [(value, least) for value in group if value != least]
    return links


def _links_of_runs(batches):
    """Links among the fingerprints that share a key; rows come sorted by (key, part)."""
    carried = np.empty((0, 3), "int64")
    for batch in chain(batches, [None]):
        rows = carried if batch is None else np.concatenate(
            (carried, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], 1)))
        starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)]) if len(rows) else np.array([], int)
        if batch is not None and len(starts):  # the last run may go on in the next batch
            rows, carried, starts = rows[:starts[-1]], rows[starts[-1]:], starts[:-1]
        sizes = np.diff(np.r_[starts, len(rows)]) if len(starts) else np.array([], int)
        at = starts[sizes == 2]
        a, b = rows[at, 2], rows[at + 1, 2]
        close = differing_bits(a, b) <= MAX_BITS
        links = [*zip(a[close].tolist(), b[close].tolist())]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            links += nearest_links(np.unique(rows[start:start + size, 2]))
        if links:
            left, right = zip(*set(links))
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all of ``distinct``'s fingerprints within three bits into the same components.

    A key shared by more than ``BLOCK`` fingerprints is cut into blocks, and every
    two blocks are compared in a task of their own: no task holds more than two
    blocks, no pair goes unseen, and at most one link per fingerprint comes out.
    """
    def keys(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 1 << 13):
                part = values[at:at + (1 << 13)]
                rows, key = link_keys(part.view("uint64"))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[rows])], names=["key", "value"])

    keyed = distinct.select("fingerprint").mapInArrow(keys, "key long, value long")
    crowded = materialize_small(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("value"), blocks)
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    parted = keyed.join(crowded, "key", "left").select(
        "key", F.explode(F.when(F.col("n").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("part"), "value")
    return parted.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(_links_of_runs, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``fingerprint`` and its group's smallest id, ``component_id``.

    A NULL text has no words, like an empty one; such documents share fingerprint 0 and one group.
    """
    signed = fingerprints(docs, doc_id, text).checkpoint()
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(distinct))
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows that repeat an id are one document and stay or go together. Rows without an id stay.
    """
    copies = near_duplicate_groups(docs, doc_id, text).where(F.col(doc_id) != F.col("component_id"))
    return packed_rows(docs).join(copies.select(doc_id).distinct(), F.col("row")[doc_id] == F.col(doc_id), "left_anti").select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document of ``documents``."""
    grouped = near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
