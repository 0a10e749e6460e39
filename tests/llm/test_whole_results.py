"""Whole results of the text operators against plain Python versions, and the pipeline over an awkward table."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillscope.llm import chat, mixing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversation_digests_equal_plain_ones(spark, workdir):
    # Made up: turns put together from control strings and their escapes.
    draw = random.Random(8)
    parts = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<|", "<", "|", "\\", "<\\|", "\n", "é😀", "assistant", " ok"]
    said = {c: [(draw.choice(["user", "assistant", "system", None]), draw.choice([None, "".join(draw.choices(parts, k=draw.randint(0, 8)))]))
                for _ in range(draw.randint(1, 9))] for c in range(200)}
    rows = [(c, turn, *pair) for c, turns in said.items() for turn, pair in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: tuple(r)[1:] for r in chat.conversation_digests(spark, table, f"{workdir}/chat").collect()}
    escaped = lambda text: text.replace("\\", "\\\\").replace("<|", "<\\|")
    for conversation, turns in said.items():
        turns = [(role or "", text or "") for role, text in turns]
        trained = "".join(text for role, text in turns if role == "assistant")
        written = "".join(f"<|im_start|>{escaped(role)}<|im_sep|>{escaped(text)}<|im_end|>\n" for role, text in turns)
        assert found[conversation] == (len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                                       len(trained), sha256(trained), len(written))


def test_every_document_is_repeated_by_its_own_draws(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(600)] + [(600, "tiny"), (601, "unnamed")]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights, total = {"a": 1.0, "b": 3.0, "tiny": 6.0}, 4000.0
    found = Counter(r.doc_id for r in mixing.mix_sources(docs, weights, total=total).collect())
    sizes = Counter(source for _, source in rows)
    numbers = docs.select("doc_id", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("n")).select(
        "doc_id", "n", F.xxhash64(F.lit(mixing.SEED), "doc_id", "n").alias("hash")).collect()
    uniform = {(r.doc_id, r.n): (r.hash % 2 ** 64 >> 11) * 2.0 ** -53 for r in numbers}
    for doc_id, source in rows:
        rate = weights.get(source, 0.0) / 10 * total / sizes[source]
        draws, copies = max(1, math.ceil(rate / mixing.HIGHEST_MEAN)), 0
        for n in range(1, draws + 1) if rate else ():
            k, mean = 0, rate / draws
            below = math.exp(-mean)
            while below <= uniform[doc_id, n]:
                k += 1
                below += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            copies += k
        assert found[doc_id] == copies
    assert abs(found[600] - 2400) < 5 * 2400 ** 0.5


@pytest.mark.parametrize("size, group", [(99, "*"), (100, '{"lang":"en","source":"s"}')])
def test_groups_are_judged_alone_from_the_least_size_on(spark, size, group):
    stats = spark.range(size).select(F.lit("en").alias("lang"), F.lit("s").alias("source"))
    assert [r.group for r in quality.assign_groups(stats).collect()] == [group]
    assert [r.group for r in quality.assign_groups(stats, min_group=99).collect()] == ['{"lang":"en","source":"s"}']
