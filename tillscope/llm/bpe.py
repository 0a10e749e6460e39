"""Byte-pair encoding of whole texts, word by word.

The vocabulary's pre-tokenizer drops white space and never joins text across
it, so a text's tokens are those of its blank-separated words in order. Words
recur far more often than they are new: each task encodes a word with the
tokenizers library when it first meets it and keeps the result in a bounded cache.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Words kept per generation: the cache holds at most two generations.
CACHE_WORDS = 250_000

# Words of these characters are normalised, lower-cased and split alike by the library's full pipeline and by the
# steps below, character by character. Marks and Korean vowel and end letters may join the character before
# them, and İ has a lower-case form of two characters.
PLAIN = regex.compile(r"[^\p{M}\p{Z}\p{C}\u1160-\u11FF\uD7B0-\uD7FFİ]+")
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
PIECES = regex.compile(CONTRACTIONS + r"|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Most words hold only printable ASCII and accented Latin-1 letters. The same steps are faster for them.
LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
LATIN_PIECES = re.compile(CONTRACTIONS + "|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 as is, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class GenerationCache(dict):
    """A dict that computes missing values and holds at most two generations of ``size`` of them."""

    def __init__(self, compute, size: int = CACHE_WORDS):
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class WordTokenizer:
    """Token ids of single words (UTF-8, without blanks), as the library gives them inside any text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.latin = str.maketrans({b: c for b, c in self.letters.items() if b > 126})
        self.pieces = GenerationCache(self.piece)

    def piece(self, piece: str) -> bytes:
        """Ids of one pre-token, given as the letters of its bytes."""
        return array("i", [token.id for token in self.tokenize(piece)]).tobytes()

    def plain(self, text: str) -> str | None:
        """A word's lower-case text; None if it needs the whole pipeline."""
        if "<|" in text or not PLAIN.fullmatch(text) or not unicodedata.is_normalized("NFC", text):
            return None
        return "".join(map(str.lower, text))  # one by one: a last Σ is no exception here

    def split(self, word: bytes) -> list[str] | None:
        """Pre-tokens of a plain word as letters of their bytes; None if the word needs the whole pipeline."""
        text = word.decode()
        if LATIN.fullmatch(text) and "<|" not in text:
            parts = LATIN_PIECES.findall(text.lower())
        else:
            text = self.plain(text)
            if text is None:
                return None
            parts = PIECES.findall(text)
        return parts if text.isascii() else [part.encode().decode("latin-1").translate(self.latin) for part in parts]

    def ids(self, word: bytes) -> bytes:
        """A word's ids as the bytes of 32-bit integers, which take a fraction of a list's memory."""
        parts = self.split(word)
        if parts is None:
            return array("i", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        return self.pieces[parts[0]] if len(parts) == 1 else b"".join([self.pieces[part] for part in parts])


def map_words(texts: pa.Array, values: GenerationCache, alphabetic: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Join what ``values`` holds for each word of each text (bytes of 32-bit integers), in order.

    Returns all integers in one array, and where each text's begin, with the end of the last.
    ``alphabetic`` asks for words with equal beginnings one after the other.
    """
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    if alphabetic:
        held = [b""] * len(distinct)
        for place in pc.array_sort_indices(coded.dictionary).to_pylist():
            held[place] = values[distinct[place]]
    else:
        held = [values[word] for word in distinct]
    sizes = np.fromiter(map(len, held), "int64", len(held)) // 4
    starts = np.cumsum(sizes) - sizes
    codes = coded.indices.to_numpy()
    counts = sizes[codes]
    ends = np.r_[0, np.cumsum(counts)]
    places = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], counts)
    return np.frombuffer(b"".join(held), "<i4")[places], ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


_loaded: dict[tuple, object] = {}


def per_process(kind, *arguments):
    """One ``kind(*arguments)`` per Python worker, reused by all of its tasks."""
    return _loaded.get((kind, arguments)) or _loaded.setdefault((kind, arguments), kind(*arguments))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
