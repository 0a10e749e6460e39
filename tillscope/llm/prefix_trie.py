"""The prefix trie of a set of conversations: what they share, turn by turn.

A conversation is a path of turn hashes. In sorted order, neighbouring paths share their longest
common prefix (LCP), and these LCPs are the edges of a forest: joining neighbours from the deepest
edge up, by union-find, makes a branching node wherever two components meet.

The sorted paths are dealt out in blocks of equal size, each with the last path before it and the
first one after it. A block's forest is complete but for the prefixes that it shares with these two
neighbours. For them it reports its own part, and the parts are merged by prefix.
All figures of a node add up over its parts: a node counts as a child, and its text as
kept, only in the first block that holds it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillscope.operators.positions import sorted_positions

HASH_CHARS = 32
BLOCK_PATHS = 4096
# Conversations whose ids are listed together before a path's list is hashed.
LISTED_IDS = 1 << 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

ENDS_SCHEMA = "path string, words array<int>, n_convs long, conv_id long, ends_sha256 string"
NODE_SCHEMA = ("block long, key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, conversation: str, turn: str, role: str,
                       text: str) -> DataFrame:
    """Per conversation, ``path`` (the joined hashes of its turns) and the ``words`` of each turn."""
    said = turns.select(
        F.col(conversation).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("said"))
    said = said.select("conv_id", F.struct(
        "turn", "role", F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "said").cast("binary")).alias("hash"),
        F.regexp_count("said", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("said"))
    if conversations is not None:
        silent = conversations.select(F.col(conversation).cast("long").alias("conv_id"))
        said = said.unionByName(silent, allowMissingColumns=True)  # a missing turn is not collected
    return said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.array_join("said.hash", "").alias("path"), F.col("said.words").alias("words"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Every distinct path with its number of conversations, the smallest of them, and the hash of their ids.

    Ids are listed in ranges of bounded length first; the lists of one path are then hashed as a stream.
    """
    listed = paths.groupBy("path", F.floor(F.col("conv_id") / LISTED_IDS).alias("range")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("words").alias("words"))
    listed = listed.select("path", "range", "words", F.size("ids").alias("n"), F.col("ids")[0].alias("least"),
                           F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def hash_ids(batches):
        path = held = None  # held: words, count, smallest id and running hash of the current path
        schema = pa.schema([("path", pa.string()), ("words", pa.list_(pa.int32())), ("n_convs", pa.int64()),
                            ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
        row = lambda: {"path": path, "words": held[0], "n_convs": held[1], "conv_id": held[2], "ends_sha256": held[3].hexdigest()}
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if r["path"] == path:
                    held[1] += r["n"]
                    held[3].update(b"," + r["ids"].encode())
                else:
                    done += [row()] if held else []
                    path, held = r["path"], [r["words"], r["n"], r["least"], hashlib.sha256(r["ids"].encode())]
            yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([row()], schema)

    return listed.repartition("path").sortWithinPartitions("path", "range").mapInArrow(hash_ids, ENDS_SCHEMA)


def shared_turns(left: str, right: str) -> int:
    """Turns that two paths have in common at their beginning."""
    at = 0
    while at < len(left) and left[at:at + HASH_CHARS] == right[at:at + HASH_CHARS]:
        at += HASH_CHARS
    return at // HASH_CHARS


def prefix_keys(path: str, depth: int) -> list[str]:
    """A key for each of the path's prefixes of 0 to ``depth`` turns."""
    running, keys = hashlib.md5(), []
    for at in range(0, (depth + 1) * HASH_CHARS, HASH_CHARS):
        keys.append(running.hexdigest())
        running.update(path[at:at + HASH_CHARS].encode())
    return keys


class Forest:
    """Nodes over a run of sorted distinct paths, built upwards from the deepest common prefixes."""

    def __init__(self, rows: list[dict], before: str | None, after: str | None):
        self.rows = rows
        self.shared_before = -1 if before is None else shared_turns(before, rows[0]["path"])
        self.shared_after = -1 if after is None else shared_turns(rows[-1]["path"], after)
        common = [shared_turns(a["path"], b["path"]) for a, b in zip(rows, rows[1:])]
        self.nodes, self.above = [], list(range(len(rows)))
        for i, (row, shared) in enumerate(zip(rows, [*common, self.shared_after])):
            depth = len(row["path"]) // HASH_CHARS
            self.nodes.append({"first": i, "last": i, "depth": depth, "conv_id": row["conv_id"], "n_convs": row["n_convs"],
                               "n_children": 0, "n_leaves": int(shared < depth), "saved_tokens": 0, "ends_sha256": row["ends_sha256"]})
        tops = list(range(len(rows)))  # by component: the node that has no parent yet
        for i in sorted(range(len(common)), key=lambda i: -common[i]):
            left, right = self.component(i), self.component(i + 1)
            tops[left] = self.raised(tops[left], common[i])
            self.attach(self.raised(tops[right], common[i] + 1), tops[left])
            self.above[right] = left
        self.close(self.nodes[self.raised(tops[self.component(0)], 0)])

    def component(self, i: int) -> int:
        """The first path of the component that holds path ``i``."""
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def is_first_part(self, node: dict) -> bool:
        return node["first"] > 0 or node["depth"] > self.shared_before

    def is_shared(self, node: dict) -> bool:
        return not self.is_first_part(node) or node["last"] == len(self.rows) - 1 and node["depth"] <= self.shared_after

    def close(self, node: dict) -> None:
        """Add what the node's own turn saves, once all of its conversations in this run are known."""
        if node["depth"]:
            words = self.rows[node["first"]]["words"][node["depth"] - 1]
            node["saved_tokens"] += (node["n_convs"] - self.is_first_part(node)) * words

    def attach(self, child: int, parent: int) -> None:
        below, node = self.nodes[child], self.nodes[parent]
        self.close(below)
        below["parent"] = parent
        node["last"] = max(node["last"], below["last"])
        node["conv_id"] = min(node["conv_id"], below["conv_id"])
        node["n_children"] += self.is_first_part(below)
        for figure in ("n_convs", "n_leaves", "saved_tokens"):
            node[figure] += below[figure]

    def raised(self, top: int, depth: int) -> int:
        """The ancestor of a component's top at ``depth``, making those in between."""
        while self.nodes[top]["depth"] > depth:
            node = self.nodes[top]
            self.nodes.append({"first": node["first"], "last": node["last"], "depth": node["depth"] - 1, "conv_id": node["conv_id"],
                               "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": None})
            self.attach(top, len(self.nodes) - 1)
            top = len(self.nodes) - 1
        return top

    def written(self, block: int) -> list[dict]:
        """All nodes; shared ones, and nodes below them, name the prefix by its key."""
        keys = {0: prefix_keys(self.rows[0]["path"], self.shared_before)}
        after = prefix_keys(self.rows[-1]["path"], self.shared_after)
        key = lambda node: (after if node["depth"] < len(after) and node["last"] == len(self.rows) - 1 else keys[0])[node["depth"]]
        for node in self.nodes:
            parent = self.nodes[node["parent"]] if node["depth"] else None
            above = parent is not None and self.is_shared(parent)
            node |= {"block": block, "key": key(node) if self.is_shared(node) else None, "parent_key": key(parent) if above else None,
                     "parent_conv_id": parent["conv_id"] if parent and not above else None}
        return self.nodes


def block_forests(paths: DataFrame, block_paths: int) -> DataFrame:
    """Nodes of every block of sorted paths; of prefixes shared between blocks (with a ``key``), each block's part."""
    place = F.col("position") - 1
    placed = sorted_positions(paths, [F.col("path")])
    blocks = F.array_distinct(F.transform(F.array(place - 1, place, place + 1), lambda p: F.floor(p / block_paths)))
    dealt = placed.select("*", F.explode(blocks).alias("block"), F.floor(place / block_paths).alias("home"))
    fields = [(part.split()[0], {"string": pa.string(), "long": pa.int64()}[part.split()[1]]) for part in NODE_SCHEMA.split(", ")]

    def grow(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["position"])
        block = rows[0]["block"]
        own = [r for r in rows if r["home"] == block]
        nodes = []
        if own:  # a neighbour alone makes no block
            before, after = (rows[k]["path"] if rows[k]["home"] != block else None for k in (0, -1))
            nodes = Forest(own, before, after).written(block)
        return pa.Table.from_pylist(nodes, pa.schema(fields))

    return dealt.groupBy("block").applyInArrow(grow, NODE_SCHEMA)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", block_paths: int = BLOCK_PATHS) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (``depth`` 0) on.

    ``conv_id`` is the smallest conversation that begins so and ``parent_conv_id`` that of the beginning one
    turn shorter; ``n_convs`` conversations begin so, ``n_children`` beginnings are one turn longer, and
    ``n_leaves`` of those in the subtree go no further. ``saved_tokens`` are the words of the subtree that need not be
    computed again when each beginning is read once. ``ends_sha256`` is the SHA-256 of the ids, ascending and
    joined by commas, of the conversations that end here.

    Ids are integers. Turns are taken in order of number (missing ones first), then of role and of a hash of the text; repeated
    turns stay; a missing role or text is empty. ``conversations`` names conversations that may have no turns. An empty
    table has no nodes. One task holds the turn hashes of one conversation, never its texts.
    """
    paths = distinct_paths(conversation_paths(turns, conversations, conversation, turn, role, text)).checkpoint()
    nodes = block_forests(paths, block_paths).checkpoint()
    parts = nodes.where("key IS NOT NULL")
    merged = parts.groupBy("key").agg(
        F.min("block").alias("block"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"))
    # A prefix's smallest conversation goes back to every block that shares the prefix, so no key gathers all its children.
    known = parts.select("block", "key").join(merged.select("key", F.col("conv_id").alias("found")), "key").withColumnRenamed(
        "key", "parent_key")
    return nodes.where("key IS NULL").unionByName(merged).join(known, ["block", "parent_key"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
