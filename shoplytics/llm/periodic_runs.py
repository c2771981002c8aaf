"""Periodic runs of words: stretches that repeat the same words over and over.

A run with period q equals itself shifted by q words.  So it holds a block of words that occurs
again q words later, and some block of each dyadic length (2, 4, 8, ...) at a fixed grid of
places is such a block for every run of matching size.  For each block the next occurrences
in the neighbouring windows are looked up: the suffix array lists all places of a block in one
range, and a wavelet tree over it finds the places of that range inside a window.  There they
are an arithmetic progression, whose members are the candidate periods.  Each candidate is
extended to both sides, which gives the run or rejects it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Shorter runs are not reported.
MIN_LENGTH = 12
#: Texts are searched together until they have this many words; a longer text is searched alone.
SLICE_WORDS = 1 << 17


class SuffixRanks:
    """Suffix array of numbers, and for every power of two the rank of each stretch of that length.

    The first and last number must be unique.  Equal stretches have equal ranks, and a rank is
    where the range of the stretch begins in the suffix array.
    """

    def __init__(self, numbers: np.ndarray):
        n = len(numbers)
        order = np.argsort(numbers, kind="stable")
        rank = np.empty(n, dtype=np.int32)
        rank[order] = _group_starts(numbers[order], np.arange(n))
        self.levels = [rank]
        while True:
            ranked = rank[order]
            same = ranked[1:] == ranked[:-1]
            open_slots = np.flatnonzero(np.append(same, False) | np.append(False, same))
            if len(open_slots) == 0:
                break
            # only suffixes that are not told apart yet are sorted, by the stretch that follows
            suffixes = order[open_slots]
            keys = rank[suffixes].astype(np.int64) * n + rank[suffixes + (1 << len(self.levels) - 1)]
            by_key = np.argsort(keys, kind="stable")
            order[open_slots] = suffixes[by_key]
            rank = rank.copy()
            rank[suffixes[by_key]] = _group_starts(keys[by_key], open_slots)
            self.levels.append(rank)
        self.order = order

    def common_after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many numbers from ``i`` on equal those from ``j`` on."""
        length = np.zeros(len(i), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            length += (self.levels[k][i + length] == self.levels[k][j + length]).astype(np.int64) << k
        return length

    def common_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many numbers right before ``i`` equal those right before ``j`` (``i`` < ``j``)."""
        length = np.zeros(len(i), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            at = i - length - (1 << k)
            equal = self.levels[k][np.maximum(at, 0)] == self.levels[k][np.maximum(j - length - (1 << k), 0)]
            length += (equal & (at >= 0)).astype(np.int64) << k
        return length


def _group_starts(values: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """For each of the sorted ``values`` the slot of the first one equal to it."""
    first = np.append(True, values[1:] != values[:-1])
    return np.maximum.accumulate(np.where(first, slots, 0))


class WaveletTree:
    """Answers how many values of a range lie below a bound, and which is the k-th smallest."""

    def __init__(self, values: np.ndarray, most: int):
        self.levels = []
        for bit in range(int(most).bit_length() - 1, -1, -1):
            low = (values >> bit & 1) == 0
            self.levels.append((bit, np.append(0, np.cumsum(low))))
            values = np.concatenate([values[low], values[~low]])

    def below(self, start: np.ndarray, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        total = np.zeros(len(start), dtype=np.int64)
        for bit, lows in self.levels:
            low_start, low_end, high = lows[start], lows[end], (bound >> bit & 1) == 1
            total += np.where(high, low_end - low_start, 0)
            start = np.where(high, lows[-1] + start - low_start, low_start)
            end = np.where(high, lows[-1] + end - low_end, low_end)
        return total

    def smallest(self, start: np.ndarray, end: np.ndarray, k: np.ndarray) -> np.ndarray:
        value = np.zeros(len(start), dtype=np.int64)
        for bit, lows in self.levels:
            low_start, low_end = lows[start], lows[end]
            high = k >= low_end - low_start
            k = np.where(high, k - (low_end - low_start), k)
            value |= high.astype(np.int64) << bit
            start = np.where(high, lows[-1] + start - low_start, low_start)
            end = np.where(high, lows[-1] + end - low_end, low_end)
        return value


def _windows(min_length: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """(level, nearest, farthest): how far ahead to look for the next copy of blocks of 2**level.

    Blocks begin at every half length, so any stretch of one and a half lengths holds a whole
    one.  A run of length n and period q repeats n - q words, at least q and half the shortest
    run, which settles the block length for each q.  No window is longer than a block, so the
    copies found in it are in arithmetic progression.
    """
    level = 1
    while 3 << level <= (min_length + 1) // 2 + 1:
        level += 1
    nearest = 1
    while nearest <= longest:
        size = 1 << level
        farthest = 3 * size - 2
        for start in range(nearest, farthest + 1, size):
            yield level, start, min(start + size - 1, farthest)
        nearest, level = farthest + 1, level + 1


def find_runs(numbers: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all maximal runs, by start and then length.

    The first and last number must be unique.  A run has at least ``min_length`` numbers (4 or
    more) and twice its period.
    """
    if min_length < 4:
        raise ValueError("min_length must be at least 4")
    suffixes = SuffixRanks(numbers)
    tree, found = None, []
    for level, nearest, farthest in _windows(min_length, len(numbers) // 2):
        if level >= len(suffixes.levels):
            break  # no stretch of this length occurs twice
        rank = suffixes.levels[level]
        copies = np.bincount(rank, minlength=len(numbers))
        if tree is None:  # blocks that occur once are left out of the tree
            slots = np.flatnonzero(copies[rank[suffixes.order]] > 1)
            tree = WaveletTree(suffixes.order[slots], len(numbers))
        blocks = np.arange(0, len(numbers), 1 << level - 1)
        blocks = blocks[copies[rank[blocks]] > 1]
        start = np.searchsorted(slots, rank[blocks])
        end = start + copies[rank[blocks]]
        before = tree.below(start, end, np.minimum(blocks + nearest, len(numbers)))
        inside = tree.below(start, end, np.minimum(blocks + farthest + 1, len(numbers))) - before
        some = inside > 0
        blocks, start, end, before, inside = blocks[some], start[some], end[some], before[some], inside[some]
        first = tree.smallest(start, end, before)
        step = np.zeros(len(blocks), dtype=np.int64)
        several = inside > 1
        step[several] = tree.smallest(start[several], end[several], before[several] + 1) - first[several]
        # copies inside one run of a shorter period only show multiples of that period
        long = np.flatnonzero((inside > 2) & (nearest > step))
        shorter = suffixes.common_after(blocks[long], blocks[long] + step[long]) + step[long]
        inside[long[first[long] + (1 << level) <= blocks[long] + shorter]] = 0
        member = np.arange(inside.sum()) - np.repeat(np.cumsum(inside) - inside, inside)
        left = np.repeat(blocks, inside)
        right = np.repeat(first, inside) + member * np.repeat(step, inside)
        begin = left - suffixes.common_before(left, right)
        length = right + suffixes.common_after(left, right) - begin
        whole = length >= np.maximum(min_length, 2 * (right - left))
        found.append(np.unique(np.stack([begin[whole], length[whole], (right - left)[whole]]), axis=1))
    runs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
    runs = runs[:, np.lexsort(runs[::-1])]
    # a multiple of a run's period gives the same stretch
    return tuple(runs[:, np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[:runs.shape[1]]])


def _search(min_length: int):
    runs_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def searched(ids: list, texts: list[list[bytes]], kind: pa.DataType) -> pa.RecordBatch:
        """Runs and collapsed texts of a slice of texts, given as their words."""
        sizes = np.array([len(words) for words in texts])
        firsts = np.cumsum(sizes + 1) - sizes  # one place before each text, and one at the end, is a boundary
        numbers = np.empty(sizes.sum() + len(texts) + 1, dtype=np.int64)
        known: dict[bytes, int] = {}
        fresh = count()
        for first, words in zip(firsts, texts):
            numbers[first:first + len(words)] = np.fromiter(map(known.setdefault, words, fresh), np.int64, len(words))
        boundaries = np.append(firsts - 1, len(numbers) - 1)
        numbers[boundaries] = next(fresh) + np.arange(len(boundaries))
        start, length, period = find_runs(numbers, min_length)
        text = np.searchsorted(firsts, start, side="right") - 1
        repeated = np.zeros(len(numbers) + 1, dtype=np.int64)
        np.add.at(repeated, start + period, 1)
        np.add.at(repeated, start + length, -1)
        kept = np.cumsum(repeated) == 0
        collapsed = []
        for k, (first, words) in enumerate(zip(firsts, texts)):
            keep = kept[first:first + len(words)]
            collapsed.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
        runs = pa.StructArray.from_arrays([pa.array(start - firsts[text]), pa.array(length), pa.array(period)], fields=list(runs_type))
        ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts))))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, kind), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
             pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, words = [], [], 0
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary())):
                ids.append(key)
                texts.append((text.as_py() or b"").split())  # bytes are split at ASCII white space only
                words += len(texts[-1])
                if words >= SLICE_WORDS:
                    yield searched(ids, texts, batch.schema.field("doc_id").type)
                    ids, texts, words = [], [], 0
            if ids:
                yield searched(ids, texts, batch.schema.field("doc_id").type)

    return search


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """All periodic runs of the words of every row's ``text``, and the text without repetitions.

    Words are what white space separates; case and punctuation count.  A run is a stretch of at
    least ``min_length`` words, and at least twice its smallest period q, in which words q apart
    are equal and which neither neighbouring word extends.  Returns ``doc_id``, ``n_words``,
    ``runs`` (``start`` from 0, ``length``, ``period``; by start, then length) and
    ``collapsed``: the words outside runs and the first q of each run, joined by single spaces.
    Null, empty and blank texts have no words; repeated rows each get their result, and other
    columns are not read.  Texts are searched whole, which takes some 300 bytes a word.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _search(min_length), f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
