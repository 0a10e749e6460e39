"""The conversation trie against one built from plain prefixes, with blocks small enough to share nodes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tillscope.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, block string"


def brute_force(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node] + [n for child in children[node] for n in below(child)]

    rows = []
    for node, held in members.items():
        subtree = below(node)
        rows.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children[node]),
                     sum(not children[n] for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtree if n),
                     hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=str)


def random_conversations(draw, count):
    """Made-up chats over few texts, so that many share their beginnings."""
    chosen = lambda: (draw.choice(["user", "assistant"]), draw.choice(["hello", "hello there", "", "a b  c", "漢字 x"]))
    conversations = {c: [chosen() for _ in range(draw.choice([0, 1, 1, 2, 3, 6]))] for c in range(-2, count)}
    for c in range(count // 3):
        conversations[c * 70_000 + 100_000] = conversations[0] + conversations[1]  # one path many times, over several id ranges
    return conversations


@pytest.mark.parametrize("seed, block_paths", [(1, 1), (2, 3), (3, 4), (4, 4096)])
def test_trie_equals_brute_force(spark, seed, block_paths):
    conversations = random_conversations(random.Random(seed), 60)
    turns = [(c, k or None, role, text or None, "x") for c, said in conversations.items() for k, (role, text) in enumerate(said)]
    random.Random(seed).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(turns, SCHEMA), ids, block_paths=block_paths)
    assert sorted((tuple(r) for r in trie.collect()), key=str) == brute_force(conversations)


def test_empty_tables_repeated_turns_and_missing_values(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    turns = [(1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (2, None, None, None, None), (3, 5, "", "", "x")]
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_leaves) for r in prefix_trie(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert found == {(1, 0): (3, 2), (1, 1): (1, 1), (1, 2): (1, 1), (2, 1): (2, 1)}
