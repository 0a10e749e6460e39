"""Packing: every token in one place, no gaps, little padding, on built tables and random histograms."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.llm import packing
from tillscope.llm.bpe import vocabulary_path
from tillscope.llm.packing_plan import best_pattern, choose_patterns, plan_packing


def filled(parts, capacity):
    """Check that each sequence's (offset, length) parts are gapless, and count its padding."""
    padding = 0
    for places in parts.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
        padding += 0 if end & (end - 1) == 0 else capacity - end
    return padding


def lay_out(histogram, capacity):
    lengths = np.concatenate([np.full(n, l) for l, n in sorted(histogram.items())] or [np.zeros(0, int)])
    rows = list(zip(*(c.tolist() for c in plan_packing(histogram, capacity).cut(lengths, np.arange(len(lengths))))))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for piece, start, length, sequence, offset in rows:
        sequences[sequence].append((offset, length))
        pieces[piece].append((start, length))
    for piece, cuts in pieces.items():
        assert sorted(cuts)[0][0] == 0 and sum(l for _, l in cuts) == lengths[piece]
        assert all(s + l == t for (s, l), (t, _) in zip(sorted(cuts), sorted(cuts)[1:]))
    assert len(pieces) == len(lengths)
    return filled(sequences, capacity), len(rows) - len(lengths), int(lengths.sum())


def test_random_histograms_are_packed_whole():
    draw = np.random.default_rng(5)
    for _ in range(300):
        capacity = int(draw.choice([8, 30, 64]))
        lengths = draw.integers(1, capacity + 1, draw.integers(0, 9))
        lay_out({int(l): int(draw.integers(1, 60)) for l in lengths}, capacity)


@pytest.mark.parametrize("hot, most_cuts", [(None, 1200), (600, 8000)])
def test_padding_and_cuts_are_few(hot, most_cuts):
    draw = np.random.default_rng(6)
    lengths = np.clip(np.exp(draw.normal(5.8, 1, 60_000)), 1, 1023).astype(int)
    histogram = dict(zip(*(v.tolist() for v in np.unique(lengths, return_counts=True))))
    if hot:
        histogram[hot] = 20_000  # too many of one length to share sequences without cuts
    padding, cuts, tokens = lay_out(histogram, 1024)
    assert padding < 0.001 * tokens and cuts < most_cuts


def test_patterns_reach_the_fewest_sequences():
    # Brute force over all patterns: the program's bound for these pieces is 12.5 + 20 / 3.
    lengths, counts = np.array([3, 5]), np.array([20, 25])
    patterns, times = choose_patterns(lengths, counts, 10)
    assert (patterns @ times <= counts).all() and times.sum() >= 18
    assert best_pattern(lengths, np.array([0.3, 0.55]), 10).tolist() == [0, 2]


def test_packed_documents_hold_every_token_once(spark, workdir):
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["the", "of", "漢字", "running", "<|endoftext|>", "\n\n"], k=int(draw.expovariate(0.004)))) for _ in range(200)]
    texts += [None, "", "one", "word " * 5000, texts[0], texts[0]]
    spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, piece int").repartition(4).write.parquet(
        f"{workdir}/documents.parquet")
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, workdir).collect():
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    tokens = 0
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        tokens, at = tokens + len(ids), 0
        for r in sorted(documents[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert filled(sequences, 1024) < 0.01 * tokens


def test_packing_an_empty_table_gives_nothing(spark, workdir):
    spark.range(0).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")).write.parquet(f"{workdir}/documents.parquet")
    assert packing.packed_documents(spark, workdir).collect() == []
