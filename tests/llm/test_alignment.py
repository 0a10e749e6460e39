"""Token alignment against plain comparisons of byte ranges, on small built tables."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.llm import alignment
from tillscope.llm.bpe import vocabulary_path
from tillscope.llm.byte_vocabulary import ByteVocabulary

SIGNS = [*"aeinst  xyzé漢🎉,.\n\t'12", "the ", " and", "<|endoftext|>", "ization", "▁", "\x00"]


def odd_texts(count, seed=3, size=40):
    draw = random.Random(seed)
    texts = ["".join(draw.choices(SIGNS, k=draw.randint(0, size))) for _ in range(count)]
    return texts + [None, "", " ", "▁", texts[0], texts[0], "word " * 3000, "long" * 2000]


def test_runs_link_exactly_the_overlapping_tokens():
    for seed in range(500):
        draw = np.random.default_rng(seed)
        size = int(draw.integers(1, 60))
        share = draw.choice([0.2, 0.9])
        ends = [np.flatnonzero(np.r_[draw.random(size - 1) < share, True]) + 1 for _ in range(2)]
        in_a, in_b, last = alignment.links(*ends)
        spans = [list(zip(np.r_[0, e[:-1]], e)) for e in ends]
        brute = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        assert sorted(zip(in_a.tolist(), in_b.tolist())) == brute
        assert ends[0][in_a[last]].tolist() == sorted(set(ends[0]) & set(ends[1]))


@pytest.mark.parametrize("special", [True, False])
def test_byte_vocabulary_gives_the_ids_of_the_library(special):
    path = vocabulary_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = not special
    texts = [t or "" for t in odd_texts(2000)] + [" " * 300_000]
    ids, sizes = ByteVocabulary(path).encode(texts, special)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        ByteVocabulary(vocabulary_path("word_bpe_49k.json"))


def brute_force(texts):
    """The whole result by comparing every pair of tokens."""
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    all_links, written = [], []
    for text in texts:
        links, groups = [], []
        if text:
            ids, other = library.encode(" " + text).ids, pieces.encode(text)
            spelt = [len(pieces.id_to_piece(i).replace("▁", " ").encode()) if not pieces.is_byte(i) else 1 for i in other]
            if b"".join(pieces.id_to_piece(i).replace("▁", " ").encode() if not pieces.is_byte(i)
                        else bytes([int(pieces.id_to_piece(i)[3:5], 16)]) for i in other) == (" " + text).encode():
                ends_a = np.cumsum([len(library.id_to_token(i)) for i in ids]).tolist()  # one letter a byte
                ends_b = np.cumsum(spelt).tolist()
                j = 0
                for i, end in enumerate(ends_a):
                    while True:
                        links.append((ids[i], other[j]))
                        if ends_b[j] >= end:
                            break
                        j += 1
                    j += ends_b[j] == end
                start_a = start_b = 0
                for end in sorted(set(ends_a) & set(ends_b)):
                    a, b = ends_a.index(end) + 1, ends_b.index(end) + 1
                    groups.append(f"{','.join(map(str, ids[start_a:a]))}|{','.join(map(str, other[start_b:b]))}")
                    start_a, start_b = a, b
                written.append((len(ids), len(other), groups))
        if not links:
            written.append((0, 0, []))
        all_links.append(links)
    counts = Counter(pair for links in all_links for pair in set(links))
    best = defaultdict(int)
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for links, (n_a, n_b, groups) in zip(all_links, written)]


def test_aligned_documents_equal_a_brute_force_alignment(spark, workdir):
    texts = odd_texts(300)
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, page string").repartition(5)
    os.makedirs(workdir, exist_ok=True)
    docs.write.parquet(f"{workdir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.aligned_documents(spark, workdir).collect()}
    assert found == dict(enumerate(brute_force(texts)))


def test_aligned_tokens_and_groups_spell_the_text(spark):
    docs = spark.createDataFrame([(1, "tokenization of words"), (2, None)], "id long, said string")
    first, second = alignment.align_documents(docs, vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"),
                                              "id", "said").orderBy("id").collect()
    assert second.tokens_a == second.group_a == []
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    assert library.decode(first.tokens_a) == " tokenization of words" and pieces.decode(first.tokens_b) == "tokenization of words"
    assert (sum(first.group_a), sum(first.group_b)) == (len(first.tokens_a), len(first.tokens_b)) and len(first.group_a) == len(first.group_b)


def test_alignment_of_an_empty_table_is_empty(spark, workdir):
    spark.range(0).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")).write.parquet(f"{workdir}/documents.parquet")
    assert alignment.aligned_documents(spark, workdir).collect() == []
