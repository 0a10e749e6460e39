"""Token files, prefix counts and sampled segmentations against the tokenizer libraries."""

from __future__ import annotations

import glob
import math
import random
import sys
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.llm import sampling, token_counts, token_files
from tillscope.llm.bpe import WordTokenizer, vocabulary_path

VOCABULARY = vocabulary_path("word_bpe_49k.json")
PIECES = vocabulary_path("piece_bpe_32k.model")

# Made up: texts with contractions, special strings, combining marks, control characters and long words.
TEXTS = ["", None, "The cat sat.\nThe cat sat.", "Don't I'll WE'RE x'd", "<|endoftext|>!!<|startoftext|> a<|endof", "a <|ENDOFTEXT|> b",
         "Ünïcödé ÀÉß İstanbul ΣΑΣ é x\x1cy\x85z 你好 🙂", "abc123 --->>>!!! ×÷ª²", "la" * 400 + " end", "  a \t b ▁x▁ "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_token_files_hold_the_librarys_ids(spark, docs, library, workdir):
    token_files.write_token_files(docs, f"{workdir}/tokens", VOCABULARY)
    got = {r.doc_id: r for r in token_files.token_checksums(spark, f"{workdir}/tokens").collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_are_encoded_and_indexed_for_selective_reads(spark, workdir):
    docs = spark.range(40).selectExpr("id as doc_id", "repeat('The cat sat on the mat. ', 2000) as text")
    token_files.write_token_files(docs, f"{workdir}/tokens", VOCABULARY)
    columns = [pq.ParquetFile(path).metadata.row_group(0).column(i) for path in glob.glob(f"{workdir}/tokens/part-*")
               for i in range(5) if pq.ParquetFile(path).metadata.num_row_groups]
    by_name = {c.path_in_schema: c for c in columns}
    assert "RLE_DICTIONARY" in by_name["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in by_name["n_tokens"].encodings
    assert all(c.has_offset_index for c in columns)
    plan = token_files.read_tokens(spark, f"{workdir}/tokens", ["n_tokens"], "doc_id = 3")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,3)" in plan and "ids" not in plan.split("ReadSchema")[-1]


def test_every_prefix_is_counted_exactly(docs, library):
    for row in token_counts.count_tokens(docs, VOCABULARY).collect():
        text = TEXTS[row.doc_id] or ""
        wanted = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert row.prefix_tokens == wanted
        assert row.n_bytes == len(text.encode())


def test_truncation_and_budget_are_look_ups(docs):
    counts = token_counts.count_tokens(docs, VOCABULARY)
    for row in counts.select("prefix_tokens", token_counts.tokens_of(5).alias("cut"),
                             token_counts.longest_within(3).alias("fits")).collect():
        held = row.prefix_tokens
        assert row.cut == held[min(5, len(held) - 1)]
        assert row.fits == max(k for k, n in enumerate(held) if n <= 3)


def test_samples_are_distinct_and_spell_their_text(docs):
    sampled = sampling.decode_segmentations(sampling.sample_segmentations(docs, PIECES, samples=3), PIECES).collect()
    assert {r.doc_id for r in sampled} == set(range(len(TEXTS)))
    assert all(r.text == (TEXTS[r.doc_id] or "") for r in sampled)
    assert len({(r.doc_id, tuple(r.ids)) for r in sampled}) == len(sampled)
    again = sampling.sample_segmentations(docs.repartition(1), PIECES, samples=3).collect()
    assert {(r.doc_id, r.sample, tuple(r.ids)) for r in again} == {(r.doc_id, r.sample, tuple(r.ids)) for r in sampled}


def test_samples_follow_the_lattices_probabilities():
    pieces, count = sampling.Pieces(PIECES), 20_000
    seeds = sampling.mix(np.arange(count).astype("uint64"))
    every = sampling.sample_texts(pa.array(["the"]), seeds[:1], pieces, 100)[0]
    truth = {tuple(pieces.ids(every.lattices.edges[p])): math.exp(s) for p, s in zip(every.paths, every.scores)}
    assert abs(sum(truth.values()) - 1) < 1e-4
    found = sampling.sample_texts(pa.array(["the"] * count), seeds, pieces, 2)
    for place in (0, 1):
        seen = Counter(tuple(pieces.ids(s.lattices.edges[s.paths[place]])) for s in found)
        for path, p in truth.items():
            wanted = p if place == 0 else sum(q * p / (1 - q) for other, q in truth.items() if other != path)
            assert abs(seen[path] / count - wanted) < 0.015
    # Weighted by one over its inclusion probability, a sample estimates sums over all segmentations.
    estimates = [sum(math.exp(s - search.log_inclusion(s)) for s in search.scores) for search in found]
    assert abs(np.mean(estimates) - 1) < 0.02


def test_prefixes_of_long_words_of_any_alphabet_are_counted():
    library, counter = Tokenizer.from_file(VOCABULARY), token_counts.PrefixCounter(VOCABULARY)
    draw = random.Random(4)
    signs = [*"abst're'lld'vm", "'S", "é", "漢", "字", "ß", "İ", "Σ", "ς", "3", "٣", "!", "<|", "<|endoftext|>", "e\u0301", "ก", "่", "ั", "각", "\u1161", "\u212B", "🎉", "_"]
    for _ in range(1500):
        word = "".join(draw.choices(signs, k=draw.randint(1, 14)))
        counts = np.cumsum(np.frombuffer(counter.steps(word.encode()), "int32")).tolist()
        assert counts == [len(library.encode(word[:k], add_special_tokens=False).ids) for k in range(1, len(word) + 1)], ascii(word)


def test_words_of_any_signs_have_the_librarys_ids_in_little_memory():
    library, words, draw = Tokenizer.from_file(VOCABULARY), WordTokenizer(VOCABULARY), random.Random(6)
    signs = [*"abst're'lld'vmXYZ", "'S", *"éÉßÿÀØ×÷ªµº²¼\xad\xa1", "Ÿ", "ĳ", "Σ", "3", "!", "|", "<|", "$$", "_", "\x7f", "e\u0301"]
    for _ in range(3000):
        word = "".join(draw.choices(signs, k=draw.randint(1, 12)))
        assert np.frombuffer(words.ids(word.encode()), "int32").tolist() == library.encode(word, add_special_tokens=False).ids, ascii(word)
    for part in ("".join(draw.choices("qxzjv", k=300)) for _ in range(10)):
        words.ids(part.encode())
        held = words.pieces[part]
        assert sys.getsizeof(held) < 4 * len(library.encode(part, add_special_tokens=False).ids) + 100


def test_prefix_counts_look_up_few_tokens_a_letter():
    class Counted(dict):
        asked = 0

        def get(self, *arguments):
            self.asked += 1
            return super().get(*arguments)

    counter, draw = token_counts.PrefixCounter(VOCABULARY), random.Random(7)
    counter.forms = Counted(counter.forms)
    word = "".join(draw.choices("aeinorst", k=5000))
    counter.steps(word.encode())
    assert counter.forms.asked < 8 * len(word)


def test_long_texts_without_blanks_take_seconds():
    counter, draw = token_counts.PrefixCounter(VOCABULARY), random.Random(5)
    for signs in ("".join(map(chr, range(0x4E00, 0x5200))), "don't'll", "กี่ขั้นคำ"):
        word, began = "".join(draw.choices(signs, k=100_000)), time.monotonic()
        assert len(counter.steps(word.encode())) == 4 * len(word)
        assert time.monotonic() - began < 60


def test_long_words_have_whole_lattices():
    pieces = sampling.Pieces(PIECES)
    words = ["international", "tokenization" * 4, "漢字x"]
    for linear, logarithmic in zip(pieces.build(words), pieces.build(words, by_logarithm=True)):
        assert np.allclose(np.frombuffer(linear, "float32"), np.frombuffer(logarithmic, "float32"), atol=1e-5)
    text = "the" * 40
    found = sampling.sample_texts(pa.array([text] * 300), sampling.mix(np.arange(300).astype("uint64")), pieces, 1)
    across = 0
    for search in found:
        ids = pieces.ids(search.lattices.edges[search.paths[0]])
        ends = np.cumsum([len(pieces.text[i]) for i in ids])
        assert pieces.decode(ids) == text
        across += 61 not in ends  # after the blank and 60 letters
    assert across > 100  # a piece may lie across any place
    assert len(sampling.sample_texts(pa.array(["x" * 20_000]), np.array([1], "uint64"), pieces, 2)[0].paths) == 2


def test_repeats_of_a_document_can_have_samples_of_their_own(spark):
    docs = spark.range(1).selectExpr("id as doc_id", "repeat('segmentation ', 20) as text").crossJoin(spark.range(3).withColumnRenamed("id", "copy"))
    same = sampling.sample_segmentations(docs, PIECES, 1).collect()
    other = sampling.sample_segmentations(docs, PIECES, 1, repeat=F.col("copy")).collect()
    assert len({tuple(r.ids) for r in same}) == 1 and len({tuple(r.ids) for r in other}) == 3
