"""Token ids of a byte-level vocabulary file, at the speed that a whole corpus needs."""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from tillscope.llm.bpe import byte_letters

# How a byte-level vocabulary cuts text into pre-tokens: short English endings, letters, digits, other signs, blanks.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts with so many blanks in a row go through the tokenizers library: the faster one runs out of stack in a million.
MANY_BLANKS = re.compile(r"\s{10000}")


class ByteVocabulary:
    """Encodes texts with a byte-level BPE file (``.json``), giving the ids that the tokenizers library gives.

    The file's merges are kept as ranks. That needs ids in the order of the merges, no
    normalisation and the usual pre-tokens, so other files are refused.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, before = content["model"], content["pre_tokenizer"] or {}
        merged = [model["vocab"][m.replace(" ", "", 1) if isinstance(m, str) else "".join(m)] for m in model["merges"]]
        if (content["normalizer"] or model.get("dropout") or before.get("type") != "ByteLevel"
                or before.get("add_prefix_space") or not before.get("use_regex", True) or merged != sorted(set(merged))):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self.token_bytes = {i: token for token, i in ranks.items()}
        self.encoding = tiktoken.Encoding(path, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)
        self.path = path

    def encode(self, texts: list[str], special: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and how many each text has.

        ``special``: strings of special tokens inside a text become those tokens; otherwise they are ordinary text.
        """
        return flat([self.encode_text(text, special) for text in texts])

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode_text(self, text: str, special: bool) -> list[int]:
        if len(text) > 10_000 and MANY_BLANKS.search(text):
            self.library.encode_special_tokens = not special
            return self.library.encode(text, add_special_tokens=False).ids
        return self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in one array, and the length of each list."""
    sizes = np.fromiter(map(len, lists), "int64", len(lists))
    return np.fromiter(chain.from_iterable(lists), "int32", int(sizes.sum())), sizes
