"""Exact token counts of every prefix of a text, by prefix dynamic programming.

How many tokens do the first k characters have? Cutting a text changes the
tokens at the cut, so the counts of whole words are not enough. In byte-pair
encoding, dropping the last token of an encoding leaves the encoding of the
rest. So the last token of each prefix of a word, with the count of the prefix
before it, gives the next ones: a candidate is the last token exactly if no merge
would cross its left edge. Every text stores its count at every prefix once;
truncation and budget questions are then look-ups, with nothing encoded again.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from operator import sub
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillscope.llm.bpe import CONTRACTIONS, PLAIN, GenerationCache, WordTokenizer, map_words, per_process, vocabulary_path
from tillscope.llm.texts import map_texts, table_path

TOKEN_LIMIT = 2048
NEVER = 1 << 60
GOES_ON, ENDS, BOTH = 1, 2, 3
# Characters that the special tokens' strings have at most.
LONGEST_SPECIAL = 20
# Last letters by which tokens are looked up.
ENDING = 4


class PrefixCounter:
    """Token counts at every character of a word, for a vocabulary that marks word ends with ``</w>``."""

    END = "</w>"

    def __init__(self, path: str):
        self.words = WordTokenizer(path)
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.rank = {pair: rank for rank, pair in enumerate(pairs)}
        self.parts = {left + right: (left, right, rank) for rank, (left, right) in reversed([*enumerate(pairs)])}
        self.forms = {}  # a token's text: whether it stands inside words, at their end, or both
        for token in self.parts:
            text = token.removesuffix(self.END)
            self.forms[text] = self.forms.get(text, BOTH if len(text) == 1 else 0) | (GOES_ON if text == token else ENDS)
        self.reach = {}  # the longest token's length by its last letters
        for text in self.forms:
            ending = text[-ENDING:]
            self.reach[ending] = max(self.reach.get(ending, 0), len(text))
        self.inside = {self.words.letters[b] for b in range(0x80, 0xC0)}  # bytes that go on with a character
        self.edges = {}
        self.before, self.state = "", ([""], [0], [])
        self.fits = GenerationCache(lambda pair: self.separate(*pair))
        self.pieces = GenerationCache(self.piece_steps)
        self.contractions = {c: [self.counted(c[:k + 1]) for k in range(len(c))] for c in CONTRACTIONS.split("|")}

    def edge(self, token: str, side: int) -> list[tuple[int, str]]:
        """What stands at a token's left (0) or right (1) edge while it is merged: (rank of the merge, part), last first."""
        known = self.edges.get((token, side))
        if known is None:
            left, right, rank = self.parts.get(token, (None, None, -1))
            known = [(rank, token)] + (self.edge((left, right)[side], side) if left else [])
            self.edges[token, side] = known
        return known

    def separate(self, left: str, right: str) -> bool:
        """Whether two tokens side by side stay two: no merge across their border comes first at any time."""
        a, b = self.edge(left, 1), self.edge(right, 0)
        i, j = len(a) - 1, len(b) - 1
        while True:
            across = self.rank.get((a[i][1], b[j][1]), NEVER)
            next_a = a[i - 1][0] if i else NEVER
            next_b = b[j - 1][0] if j else NEVER
            if across < next_a and across <= next_b and across < NEVER:
                return False
            if not i and not j:
                return True
            if next_a <= next_b:  # of equal merges the one further left comes first
                i -= 1
            else:
                j -= 1

    def piece_steps(self, piece: str) -> list[int]:
        """Counts after each byte letter of one pre-token, as if the word ended there.

        What the piece before has in common with this one at its beginning is kept.
        """
        forms, fits, reach = self.forms.get, self.fits, self.reach.get
        same = len(commonprefix((piece, self.before)))
        last, counts, ended = self.state = [part[:same + more] for part, more in zip(self.state, (1, 1, 0))]
        self.before = piece
        for end in range(same + 1, len(piece) + 1):
            inner = outer = None  # the last token if the word goes on, and if it ends here
            for start in range(max(0, end - reach(piece[max(0, end - ENDING):end], ENDING - 1)), end):
                token = piece[start:end]
                form = forms(token, BOTH if end - start == 1 else 0)
                if form & GOES_ON and inner is None and (not start or fits[last[start], token]):
                    inner = token, counts[start] + 1
                if form & ENDS and outer is None and (not start or fits[last[start], token + self.END]):
                    outer = counts[start] + 1
                if inner and outer:
                    break
            last.append(inner[0])
            counts.append(inner[1])
            ended.append(outer)
        return ended

    def counted(self, text: str) -> int:
        """Tokens of a text by the library's whole pipeline."""
        return len(self.words.tokenizer.encode(text, add_special_tokens=False).ids)

    def odd_steps(self, text: str) -> list[int]:
        """Counts after each character of a word that isn't plain.

        What stands before a new pre-token keeps its tokens whatever follows. So only the characters since
        the last place where one surely begins are encoded again: where letters, digits and other signs meet, unless a
        mark, an apostrophe or the beginning of a special token is near.
        """
        counts, begins, before = [], 0, 0
        kinds = [("L" if c.isalpha() else "N" if c.isnumeric() else "S") if PLAIN.match(c) else None for c in text]
        for k in range(len(text)):
            near, kind = text[max(begins, k - LONGEST_SPECIAL):k], kinds[k - 1]
            if k and kinds[k] and kind is None and unicodedata.category(unicodedata.normalize("NFC", near)[-1])[0] == "M":
                kind = "S"  # a mark that does not melt into the letter before it is a sign
            if k and kinds[k] and kind and kinds[k] != kind and text[k - 1] != "'" and "<|" not in text[max(0, k - LONGEST_SPECIAL):k + 1]:
                begins, before = k, counts[-1]
            counts.append(before + self.counted(text[begins:k + 1]))
        return counts

    def steps(self, word: bytes) -> bytes:
        """Changes of the count from each character of a word to the next, as the bytes of 32-bit integers."""
        parts = self.words.split(word)
        if parts is None:
            counts = self.odd_steps(word.decode())
        else:
            counts, before = [], 0
            for part in parts:
                # A contraction that is cut falls apart into the apostrophe and letters.
                ends = self.contractions.get(part) or self.pieces[part]
                counts += [before + count for count in ends]
                before += ends[-1]
            if not word.isascii():  # a character counts where its last byte stands
                letters = "".join(parts)
                counts = [count for count, after in zip(counts, letters[1:] + " ") if after not in self.inside]
        return array("i", map(sub, counts, [0, *counts])).tobytes()


class WordSteps(GenerationCache):
    def __init__(self, path: str):
        super().__init__(PrefixCounter(path).steps)


def prefix_counts(texts: pa.Array, words: WordSteps) -> pa.ListArray:
    """Token counts of the first 0, 1, 2, ... characters of each text."""
    steps, _ = map_words(texts, words, alphabetic=True)
    # One more code point before each text stands for its empty prefix.
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype("int64") + 1
    ends = np.r_[0, np.cumsum(sizes)]
    points = np.frombuffer("".join(" " + t for t in texts.to_pylist()).encode("utf-32-le"), "<u4")
    changes = np.zeros(len(points), "int32")
    changes[(points != 32) & ((points < 9) | (points > 13))] = steps
    counts = np.cumsum(changes, dtype="int64")
    counts -= np.repeat(counts[ends[:-1]], sizes)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts.astype("int32")))


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's size in bytes and ``prefix_tokens``: the counts of its first 0, 1, ..., n characters.

    A NULL text is the empty text, with the single count 0.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = prefix_counts(batch.column("text"), per_process(WordSteps, vocabulary))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), counts],
            names=["doc_id", "n_bytes", "prefix_tokens"])

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return map_texts(named, "text", count, f"doc_id {kind}, n_bytes long, prefix_tokens array<int>").withColumnRenamed(
        "doc_id", doc_id)


def tokens_of(characters: Column | int) -> Column:
    """Tokens of a text cut after so many characters (beyond its end: of the whole text)."""
    return F.element_at("prefix_tokens", F.least(F.lit(characters), F.size("prefix_tokens") - 1) + 1)


def longest_within(budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    return F.expr(f"size(prefix_tokens) - 1 - array_position(transform(reverse(prefix_tokens), n -> n <= {int(budget)}), true) + 1")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    counts = count_tokens(docs, vocabulary_path("word_bpe_49k.json"))
    total = F.element_at("prefix_tokens", -1).cast("long")
    return counts.select("doc_id", "n_bytes", total.alias("n_tokens"), (total > TOKEN_LIMIT).alias("over_limit"))
