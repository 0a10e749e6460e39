"""Distinct sampled SentencePiece segmentations by Gumbel top-k search over the piece lattice.

Every way to cut a text into vocabulary pieces is a path through a lattice whose
edges carry the pieces' probabilities. Adding Gumbel noise to the log
probability of every path and taking the k largest draws k different paths
without replacement. The search does this without listing paths: the largest
perturbed value of a whole subtree of paths has a known distribution, so it is
drawn first and handed down. The best child of a node keeps its value, its
siblings wait in a queue with smaller ones, and the next sample continues from
the best of those waiting (A-star search with exact bounds).

Pieces never cross a blank, so the lattice of a text is a chain of small word
lattices, which recur and are cached. All random numbers are hashes of the seed
and the document's id: a repeated task, or another cluster, draws the same samples.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillscope.llm.bpe import per_process, vocabulary_path
from tillscope.llm.texts import map_texts, table_path

SAMPLES = 2
SEED = 7
SPACE = "▁"
SLICE_BYTES = 2 << 20
# Lattices kept per cache generation, and built together.
CACHE_WORDS = 180_000
BUILD_WORDS = 1 << 14
# In longer words the product of all weights could leave the range of floats, so logarithms are added instead.
LONG_WORD = 60
# No logarithm of an exponential variable made from 53 random bits is smaller.
LEAST_NOISE = -38
HASH_FACTOR = 0x9E3779B97F4A7C15
# One edge of a lattice, all as 32-bit floats (which hold the integers exactly): the summed shares of its node up to
# this edge (the last: 2), its share, the share of the node's other edges, its piece, and the first edge of the node
# that it leads to (-1: the end).
BELOW, SHARE, OTHERS, PIECE, NEXT = range(5)


class Pieces:
    """The vocabulary's pieces with probabilities, as word lattices and as bytes to decode.

    A merge-ordered vocabulary has ranks, not probabilities; by Zipf's law the
    piece of rank r gets a weight of 1 / (r + 1). Pieces of several blanks are not used.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        weights, self.text, self.bytes, self.words, self.older = {}, [], {}, {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.text.append(bytes([int(piece[1:-1], 16)]))
                continue
            self.text.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(SPACE, " ").encode())
            if self.text[-1] and SPACE not in piece[1:]:
                weights[piece] = (1 / (1 - model.get_score(i)), i)
        for piece in list(weights):  # beginnings of pieces: without weight, but worth reading on
            for end in range(1, len(piece)):
                weights.setdefault(piece[:end], (0.0, -1))
        hashes = []
        for piece in weights:
            value = 0
            for letter in piece:
                value = (value + ord(letter) + 1) * HASH_FACTOR % 2 ** 64
            hashes.append(value)
        order = np.argsort(np.array(hashes, "uint64"))
        self.hashes = np.array(hashes, "uint64")[order]
        self.weight, self.piece = (np.array(column)[order] for column in zip(*weights.values()))

    def lattices(self, words: list[str]) -> list[bytes]:
        """The lattice of each word, from a cache of at most two generations."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > CACHE_WORDS:
            self.words, self.older = {}, self.words
            new = words
        unseen = [w for w in new if w not in self.older]
        self.words.update((w, self.older[w]) for w in new if w in self.older)
        short, long = [w for w in unseen if len(w) < LONG_WORD], [w for w in unseen if len(w) >= LONG_WORD]
        for start in range(0, len(short), BUILD_WORDS):
            some = short[start:start + BUILD_WORDS]
            self.words.update(zip(some, self.build(some)))
        if long:
            self.words.update(zip(long, self.build(long, by_logarithm=True)))
        return [self.words[w] for w in words]

    def build(self, words: list[str], by_logarithm: bool = False) -> list[bytes]:
        """The edges of many words' lattices, node by node, each word after a blank."""
        sizes = np.fromiter(map(len, words), "int64", len(words)) + 1
        ends = np.cumsum(sizes)
        first = ends - sizes
        points = np.frombuffer("".join([SPACE + w for w in words]).encode("utf-32-le"), "<u4").astype("uint64")
        letters = points.copy()
        letters[letters == ord(SPACE)] = 1 << 32  # a written "▁" is no blank
        letters[first] = ord(SPACE)
        word_end = np.repeat(ends, sizes)

        found, at, value, length = [], np.arange(len(points)), np.zeros(len(points), "uint64"), 0
        while len(at):  # all pieces that begin anywhere, letter by letter
            value = (value + letters[at + length] + np.uint64(1)) * np.uint64(HASH_FACTOR)
            length += 1
            entry = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            known = self.hashes[entry] == value
            at, value, entry = at[known], value[known], entry[known]
            real = self.weight[entry] > 0
            found.append((at[real], np.full(real.sum(), length), self.weight[entry[real]], self.piece[entry[real]]))
            more = at + length < word_end[at]
            at, value = at[more], value[more]
        bare = np.ones(len(points), bool)
        for start, *_ in found:
            bare[start] = False
        bare = np.flatnonzero(bare)  # characters without a piece become their bytes when a path is read
        found.append((bare, np.ones(len(bare), "int64"), np.ones(len(bare)), len(self.text) + points[bare].astype("int64")))
        start, length, weight, piece = map(np.concatenate, zip(*found))
        order = np.argsort(start, kind="stable")
        start, weight, piece = start[order], weight[order], piece[order]
        end = start + length[order]

        # The weight of all paths from each place to its word's end, from the last place to the first.
        left, inner = word_end[start] - start, end < word_end[start]
        by_left = np.argsort(left, kind="stable")
        bounds = np.searchsorted(left[by_left], np.arange(left.max() + 2))
        mass = np.zeros(len(points) + 1) if by_logarithm else np.ones(len(points) + 1)
        weight = np.log(weight) if by_logarithm else weight
        for some in (by_left[a:b] for a, b in zip(bounds, bounds[1:]) if a < b):
            heads = np.flatnonzero(np.r_[True, np.diff(start[some]) > 0])
            if by_logarithm:
                weight[some] += np.where(inner[some], mass[end[some]], 0.0)
                mass[start[some[heads]]] = np.logaddexp.reduceat(weight[some], heads)
            else:
                weight[some] *= np.where(inner[some], mass[end[some]], 1.0)
                mass[start[some[heads]]] = np.add.reduceat(weight[some], heads)

        share = np.exp(weight - mass[start]) if by_logarithm else weight / mass[start]
        head = np.searchsorted(start, np.arange(len(points) + 1))  # the first edge of each place
        counts = np.diff(head)
        sums = np.cumsum(share)
        below = sums - np.repeat(sums[head[:-1]] - share[head[:-1]], counts)
        below[head[1:] - 1] = 2.0
        small = np.repeat(np.add.reduceat(np.where(share > 0.5, 0.0, share), head[:-1]), counts)
        others = np.where(share > 0.5, small, 1 - share)
        onward = np.where(end < word_end[start], head[end] - np.repeat(head[first], head[ends] - head[first]), -1)
        data = np.stack([below, share, others, piece, onward], 1).astype("float32").tobytes()
        return [data[20 * a:20 * b] for a, b in zip(head[first].tolist(), head[ends].tolist())]

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids of a path's edges, with the bytes of characters that have no piece."""
        ids = edges[:, PIECE].astype("int32")
        if len(ids) and ids.max() >= len(self.text):
            spelt = ([self.bytes[b] for b in chr(i - len(self.text)).encode()] if i >= len(self.text) else [i] for i in ids.tolist())
            ids = np.array([i for some in spelt for i in some], "int32")
        return ids

    def decode(self, ids) -> str:
        return b"".join([self.text[i] for i in ids])[1:].decode()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix finaliser)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def uniform(seeds: np.ndarray, step) -> np.ndarray:
    """A number in (0, 1) for each seed and step."""
    steps = np.asarray(step).astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
    return ((mix(seeds + steps) >> np.uint64(11)).astype("float64") + 0.5) * 2.0 ** -53


class Lattices:
    """The word lattices of some texts, side by side, with each text's words in order."""

    def __init__(self, texts: pa.Array, pieces: Pieces):
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        held = pieces.lattices(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, held), "int64", len(held)) // 20
        starts = np.cumsum(sizes) - sizes
        self.edges = np.frombuffer(b"".join(held), "float32").reshape(-1, 5)
        self.base = np.repeat(starts, sizes)
        self.first = starts[coded.indices.to_numpy()]
        self.ends = words.offsets.to_numpy() - words.offsets[0].as_py()

    def onward(self, edges: np.ndarray) -> np.ndarray:
        """The first edge of the node that each edge leads to; -1 at a word's end."""
        onward = self.edges[edges, NEXT].astype("int64")
        return np.where(onward < 0, -1, onward + self.base[edges])

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each node to the end of its word: all edges in order, and where each path begins."""
        taken, active, at, counts, step = [], np.arange(len(nodes)), nodes, np.zeros(len(nodes), "int64"), 0
        while len(active):
            drawn, edge = uniform(seeds[active], step), at
            while (higher := self.edges[edge, BELOW] <= drawn).any():
                edge = edge + higher
            taken.append((active, edge))
            counts[active] += 1
            at = self.onward(edge)
            goes_on = at >= 0
            active, at, step = active[goes_on], at[goes_on], step + 1
        offsets = np.r_[0, np.cumsum(counts)]
        path = np.empty(offsets[-1], "int64")
        for step, (which, edge) in enumerate(taken):
            path[offsets[which] + step] = edge
        return path, offsets

    def other_edge(self, path: np.ndarray, step: int, word: int, used: tuple, drawn: float) -> tuple[int, float]:
        """An edge of the path's node at ``step`` that is not in ``used``, and the share of those that then remain."""
        start = self.onward(path[step - 1:step])[0] if step else -1
        start = start if start >= 0 else self.first[word]
        end = start + int(np.argmax(self.edges[start:start + 4096, BELOW] == 2)) + 1
        shares = self.edges[start:end, SHARE].astype("float64")
        shares[np.array(used) - start] = 0
        sums = np.cumsum(shares)
        chosen = min(int(np.searchsorted(sums, drawn * sums[-1], "right")), int(np.flatnonzero(shares)[-1]))
        shares[chosen] = 0
        return int(start + chosen), float(shares.sum())


class Search:
    """The samples found so far for one text, and the waiting siblings of their edges."""

    def __init__(self, lattices: Lattices, text: int, seed: np.uint64, samples: int):
        self.lattices, self.seed, self.samples = lattices, seed, samples
        self.word, self.end = lattices.ends[text], lattices.ends[text + 1]
        self.paths, self.scores, self.waiting = [], [], []

    def noise(self, sample: int, steps) -> np.ndarray:
        """Logarithms of exponential variables for steps of a sample."""
        return np.log(-np.log(uniform(mix(np.atleast_1d(self.seed) + np.uint64(2 * sample + 1)), steps)))

    def add(self, path: np.ndarray, value: float, after: int) -> None:
        """Keep a drawn path and queue the best siblings of its edges from step ``after`` on, all below ``value``."""
        taken = self.lattices.edges[path]
        shares = np.log(taken[:, SHARE], dtype="float64")
        before = np.cumsum(shares) - shares
        self.paths.append(path)
        self.scores.append(float(shares.sum()))
        rivals = after + np.flatnonzero(taken[after:, OTHERS] > 0)
        some = 128
        while True:  # arrivals get later along the path; past a bound none can be among the first
            early = rivals[:some]
            arrival = self.noise(len(self.paths), early) - before[early] - np.log(taken[early, OTHERS], dtype="float64")
            if some >= len(rivals) or np.partition(arrival, self.samples)[self.samples] < LEAST_NOISE - before[rivals[some]]:
                break
            some *= 4
        rivals = early
        best = np.argpartition(arrival, self.samples)[:self.samples] if len(arrival) > self.samples else range(len(arrival))
        for place in best:
            step = int(rivals[place])
            heapq.heappush(self.waiting, (float(np.logaddexp(-value, arrival[place])), len(self.paths) - 1, step, (int(path[step]),)))

    def branch(self):
        """Leave the best waiting node by another edge: the path up to there, its value, and the word that it is in."""
        lowered, number, step, used = heapq.heappop(self.waiting)
        path, lattices = self.paths[number], self.lattices
        word = self.word + int((lattices.edges[path[:step], NEXT] < 0).sum())
        drawn = uniform(mix(np.atleast_1d(self.seed) + np.uint64(2 * len(self.paths) + 2)), [step])[0]
        edge, rest = lattices.other_edge(path, step, word, used, drawn)
        if rest > 0:
            before = float(np.log(lattices.edges[path[:step], SHARE], dtype="float64").sum())
            arrival = self.noise(len(self.paths) + 1, [len(path) + step])[0] - before - math.log(rest)
            heapq.heappush(self.waiting, (float(np.logaddexp(lowered, arrival)), number, step, (*used, edge)))
        return np.r_[path[:step], edge], -lowered, word

    def log_inclusion(self, score: float) -> float:
        """Log probability that a path with this score is among the samples, given the best value left out."""
        if not self.waiting:
            return 0.0
        expected = score + self.waiting[0][0]
        return expected if expected < -30 else math.log(-math.expm1(-math.exp(min(expected, 700))))


def sample_texts(texts: pa.Array, seeds: np.ndarray, pieces: Pieces, samples: int) -> list[Search]:
    """Up to ``samples`` different segmentations of each text."""
    lattices = Lattices(texts, pieces)
    sizes = np.diff(lattices.ends)
    numbers = np.arange(lattices.ends[-1]).astype("uint64")
    path, offsets = lattices.walk(lattices.first, mix(np.repeat(seeds, sizes) + numbers - np.repeat(lattices.ends[:-1], sizes).astype("uint64")))
    found = [Search(lattices, i, seed, samples) for i, seed in enumerate(seeds)]
    for search in found:
        root = -math.log(-math.log(uniform(np.atleast_1d(search.seed), [1 << 40])[0]))
        search.add(path[offsets[search.word]:offsets[search.end]], root, 0)
    for sample in range(1, samples):
        branched = [(search, *search.branch()) for search in found if search.waiting]
        nodes, keys = [], []
        for search, path, _, word in branched:  # finish the word, then draw all later ones anew
            onward = lattices.onward(path[-1:])[0]
            nodes.append(np.r_[onward if onward >= 0 else [], lattices.first[word + 1:search.end]].astype("int64"))
            keys.append(mix(np.arange(len(nodes[-1])).astype("uint64") + mix(np.atleast_1d(search.seed + np.uint64(sample << 32)))))
        if not branched:
            break
        rest, offsets = lattices.walk(np.concatenate(nodes), np.concatenate(keys))
        cuts = offsets[np.cumsum([0, *map(len, nodes)])]
        for (search, path, value, _), start, end in zip(branched, cuts, cuts[1:]):
            search.add(np.r_[path, rest[start:end]], value, len(path))
    return found


def sample_segmentations(docs: DataFrame, vocabulary: str, samples: int = SAMPLES, seed: int = SEED,
                         doc_id: str = "doc_id", text: str = "text", repeat: Column | None = None) -> DataFrame:
    """Up to ``samples`` different segmentations of every whole text, most perturbed probability first.

    Columns: the id, ``sample`` (from 1), ``ids``, ``log_prob`` and ``log_inclusion``,
    the log probability of being among the samples. A text with fewer
    segmentations gives them all. A NULL text is the empty text, a single blank
    piece. Rows that repeat an id and a text get the same samples, unless ``repeat`` tells them apart.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def draw(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = per_process(Pieces, vocabulary)
        found = sample_texts(batch.column("text"), batch.column("seed").to_numpy().view("uint64"), pieces, samples)
        counts = [len(search.paths) for search in found]
        ids = [pieces.ids(search.lattices.edges[path]) for search in found for path in search.paths]
        scores = [(score, search.log_inclusion(score)) for search in found for score in search.scores]
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), counts))),
            pa.array([i + 1 for n in counts for i in range(n)], pa.int32()),
            pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids))),
            *(pa.array(column, pa.float64()) for column in zip(*scores))],
            names=["doc_id", "sample", "ids", "log_prob", "log_inclusion"])

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), doc_id, *([] if repeat is None else [repeat])).alias("seed"))
    return map_texts(named, "text", draw, f"doc_id {kind}, sample int, ids array<int>, log_prob double, log_inclusion double",
                     SLICE_BYTES).withColumnRenamed("doc_id", doc_id)


def decode_segmentations(samples: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """``samples`` with ``text``, what their ids spell."""
    def spell(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in lists:
            pieces = per_process(Pieces, vocabulary)
            yield pa.array([None if row is None else pieces.decode(row) for row in column.to_pylist()], pa.string())

    return samples.withColumn("text", F.arrow_udf(spell, "string")(ids))


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document of ``documents``."""
    return sample_segmentations(spark.read.parquet(table_path(data_dir, "documents")), vocabulary_path("piece_bpe_32k.model"))
