"""Which piece lengths share a sequence: cutting stock by column generation.

The histogram of piece lengths, never larger than the sequence length, is all that
this module sees. A *pattern* says how many pieces of each length one sequence holds.
A linear program asks how often to use each pattern so that all pieces are placed in
the fewest sequences. It starts from a few patterns; its shadow prices say what a piece of
each length is worth, and a knapsack over those prices finds the best pattern still
missing, until none would help.

The solution is rounded down. The pieces it leaves over are few, whatever the corpus
holds; they are laid end to end as a stream and cut to fill the patterns' gaps, then whole
sequences, then a rest of power-of-two sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The program stops when its sequences are proven to be within this share, or one sequence, of the fewest possible.
TOLERANCE = 1e-3
# Smaller gaps stay padding: filling them would scatter documents over tiny pieces.
LEAST_GAP = 8


def best_pattern(lengths: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each length give the greatest value within ``capacity`` (an unbounded knapsack)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fitting[room]:
            gains = best[room - lengths[:fitting[room]]] + values[:fitting[room]]
            found = int(gains.argmax())
            if gains[found] > best[room] + 1e-12:
                best[room], choice[room] = gains[found], found
    pattern, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if choice[room] >= 0:
            pattern[choice[room]] += 1
            room -= lengths[choice[room]]
        else:
            room -= 1
    return pattern


def first_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> np.ndarray:
    """A column per length: sequences filled with the longest pieces that fit and remain.

    Each pattern is used until one of its lengths runs out, and later ones lack that length, so
    the columns are independent and use up all pieces.
    """
    left, patterns, open_lengths = counts.astype(float), np.zeros((len(lengths), len(lengths))), np.arange(len(lengths))
    while len(open_lengths):
        pattern, room, fitting = np.zeros(len(lengths)), capacity, len(open_lengths)
        while fitting := int(np.searchsorted(lengths[open_lengths[:fitting]], room, side="right")):
            longest = open_lengths[fitting - 1]
            pattern[longest] = room // lengths[longest]
            room, fitting = room % lengths[longest], fitting - 1
        used = np.flatnonzero(pattern)
        times = (left[used] / pattern[used]).min()
        gone = used[(left[used] / pattern[used]).argmin()]
        left[used] = np.maximum(left[used] - times * pattern[used], 0)
        patterns[:, gone] = pattern
        open_lengths = open_lengths[open_lengths != gone]
    return patterns


def choose_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns as columns, and how often to use each, rounded down to whole sequences."""
    patterns = first_patterns(lengths, counts, capacity)
    inverse = np.linalg.inv(patterns) if len(lengths) else patterns
    times, least = inverse @ counts, lengths @ counts / capacity
    while times.sum() > least + max(1, TOLERANCE * least):
        prices = inverse.sum(axis=0)
        pattern = best_pattern(lengths, prices, capacity)
        if prices @ pattern <= 1 + 1e-9:
            break
        least = max(least, times.sum() / (prices @ pattern))
        change = inverse @ pattern
        leaving = np.full(len(times), np.inf)
        np.divide(np.maximum(times, 0), change, out=leaving, where=change > 1e-9)
        out = int(leaving.argmin())
        times = times - leaving[out] * change
        times[out] = leaving[out]
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out], patterns[:, out] = row, pattern
    patterns, times = patterns.astype("int64"), np.floor(np.maximum(times, 0) + 1e-6).astype("int64")
    while len(too_many := np.flatnonzero(patterns @ times > counts)):  # rounding errors
        times[np.flatnonzero((patterns[too_many[0]] > 0) & (times > 0))[0]] -= 1
    return patterns, times


@dataclass
class PackingPlan:
    """Places for the pieces of each length, by their rank among the pieces of that length."""

    capacity: int
    first_rank: np.ndarray  # rank that the first piece of each length has among all pieces in order of length
    placed: np.ndarray  # pieces of each length that patterns hold
    stream_start: np.ndarray  # where the others of each length begin in the stream
    blocks: np.ndarray  # columns: length, its first rank there, pieces in a sequence, first sequence, offset
    spaces: np.ndarray  # columns: where it begins in the stream, size, first sequence, offset

    def cut(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut pieces where the plan says so: which piece, start in it, length, sequence, offset there."""
        ranks = ranks - self.first_rank[lengths]
        in_pattern = ranks < self.placed[lengths]
        whole = np.flatnonzero(in_pattern)
        size, rank = lengths[whole], ranks[whole]
        order = int(self.placed.max(initial=0)) + 1
        block = self.blocks[np.searchsorted(self.blocks[:, 0] * order + self.blocks[:, 1], size * order + rank, side="right") - 1]
        sequence, slot = np.divmod(rank - block[:, 1], np.maximum(block[:, 2], 1))
        parts = [(whole, np.zeros_like(size), size, block[:, 3] + sequence, block[:, 4] + slot * size)]
        piece = np.flatnonzero(~in_pattern)
        done, left = np.zeros_like(piece), lengths[piece]
        at = self.stream_start[left] + (ranks[piece] - self.placed[left]) * left
        while len(piece):
            space = self.spaces[np.searchsorted(self.spaces[:, 0], at, side="right") - 1]
            sequence, within = np.divmod(at - space[:, 0], space[:, 1])
            size = np.minimum(left, space[:, 1] - within)
            parts.append((piece, done, size, space[:, 2] + sequence, space[:, 3] + within))
            more = left > size
            piece, done, left, at = piece[more], (done + size)[more], (left - size)[more], (at + size)[more]
        return tuple(np.concatenate(column) for column in zip(*parts))


def plan_packing(histogram: dict[int, int], capacity: int) -> PackingPlan:
    """The plan for so many pieces of each length from 1 to ``capacity``."""
    counts = np.zeros(capacity + 1, "int64")
    for length, count in histogram.items():
        counts[length] = count
    lengths = np.flatnonzero(counts)
    patterns, times = choose_patterns(lengths, counts[lengths], capacity)
    gaps = capacity - lengths @ patterns
    open_gap = gaps >= LEAST_GAP
    # The stream must fill the gaps: a sequence that is taken apart adds its pieces to it and takes its own gap away.
    missing = int((gaps * times)[open_gap].sum() - lengths @ (counts[lengths] - patterns @ times))
    for p in np.argsort(-gaps, kind="stable"):
        apart = min(int(times[p]), -(-missing // capacity)) if missing > 0 and open_gap[p] else 0
        times[p] -= apart
        missing -= apart * capacity

    blocks, spaces, sequence, stream = [], [], 0, 0
    placed = np.zeros(capacity + 1, "int64")
    for p in np.flatnonzero(times):
        offset = 0
        for k in np.flatnonzero(patterns[:, p]):
            length, number = int(lengths[k]), int(patterns[k, p])
            blocks.append((length, placed[length], number, sequence, offset))
            placed[length] += number * times[p]
            offset += length * number
        if open_gap[p]:
            spaces.append((stream, gaps[p], sequence, offset))
            stream += int(gaps[p] * times[p])
        sequence += int(times[p])
    over = (counts - placed) * np.arange(capacity + 1)
    whole, rest = divmod(max(0, int(over.sum()) - stream), capacity)
    if whole:
        spaces.append((stream, capacity, sequence, 0))
        sequence, stream = sequence + whole, stream + whole * capacity
    for power in reversed(range(capacity.bit_length())):
        if rest >> power & 1:
            spaces.append((stream, 1 << power, sequence, 0))
            sequence, stream = sequence + 1, stream + (1 << power)
    return PackingPlan(capacity, np.cumsum(counts) - counts, placed, np.cumsum(over) - over,
                       np.array(sorted(blocks) or [(0,) * 5], "int64"), np.array(spaces or [(0,) * 4], "int64"))
