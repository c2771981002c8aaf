"""Word and shingle hashing for whole Arrow batches of texts.

Several operators need "the words of every text" for billions of words.  Splitting each
text in a Python loop would dominate their cost, so the words of a whole batch are found
and hashed with a handful of numpy passes over the UTF-8 bytes.  A word is a maximal run
of bytes that a 256-entry table keeps; since every separator is an ASCII character,
byte-wise splitting equals character-wise splitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, so working arrays stay small.
SLICE_BYTES = 1 << 20
#: Steps that need many bytes of memory per byte of text take about this much at once.
PIECE_BYTES = 1 << 18

_PRIME = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (murmur's finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_values(separators: list[int]) -> np.ndarray:
    """A random-looking value per byte; 0 marks separators, A-Z share the value of a-z."""
    values = mix64(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[separators] = 0
    return values


#: Words are everything between white space: space, tab and line breaks.
SPACED = _byte_values([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Words are runs of letters and digits; other ASCII characters separate them.
ALPHANUMERIC = _byte_values([b for b in range(128) if not chr(b).isalnum()])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising and falling powers for slices of up to 2**bits bytes."""
    return _powers(_PRIME, 1 << bits), _powers(pow(_PRIME, -1, 1 << 64), 1 << bits)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for runs of whole texts.

    A null text has no bytes.  ``offsets`` has one entry more than the run has texts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0:
        return
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_starts(kept: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: kept bytes after a separator or at the start of a text."""
    begins = kept.copy()
    begins[1:] &= ~kept[:-1]
    breaks = offsets[:-1][offsets[:-1] < len(kept)]
    begins[breaks] = kept[breaks]
    return np.flatnonzero(begins)


def _pieces(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a run of texts into pieces of about ``PIECE_BYTES`` that hold whole words."""
    first = 0
    while len(data) - first > PIECE_BYTES:
        last = first + PIECE_BYTES
        k = np.searchsorted(offsets, last)
        limit = int(offsets[k]) if k < len(offsets) else len(data)
        while last < limit:
            gap = np.flatnonzero(table[data[last:min(last + 4096, limit)]] == 0)
            if len(gap):
                last += int(gap[0])
                break
            last = min(last + 4096, limit)
        yield first, last
        first = last
    yield first, len(data)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                table: np.ndarray = SPACED, opening: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, and the number of words of each text.

    ``table`` says which bytes separate words; A-Z count as a-z.  With ``opening`` only that
    many first bytes of each word count, so words of one stem share their hash.  Long texts
    are hashed piece by piece, so apart from the result the memory needed is bounded.
    """
    starts, hashes = [], []
    for first, last in _pieces(data, offsets, table):
        inside = offsets[np.searchsorted(offsets, first):np.searchsorted(offsets, last)] - first
        found, values = _piece_hashes(table[data[first:last]], np.append(inside, last - first), opening)
        starts.append(found + first)
        hashes.append(values)
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), offsets))


def _piece_hashes(values: np.ndarray, offsets: np.ndarray, opening: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a piece begin, and their hashes."""
    n = len(values)
    starts = word_starts(values != 0, offsets)
    if len(starts) == 0:
        return starts, np.zeros(0, np.uint64)
    up, down = _tables(max(n - 1, 1).bit_length())
    if opening:
        place = np.arange(n)  # within the word; before the first word all values are 0 anyway
        place[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, n)))
        values[place >= opening] = 0
    values *= up[:n]
    return starts, mix64(np.add.reduceat(values, starts) * down[starts])


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their number per text.

    A text with fewer words, but not none, has one shingle: its whole word sequence.
    """
    ends = np.cumsum(counts)
    n = len(words)
    if n == 0:
        return words, np.zeros_like(counts)
    rolled = np.zeros(n, np.uint64)
    step = np.uint64(0xD6E8FEB86659FD93)
    for k in range(width):
        rolled[:n - k] = rolled[:n - k] * step + words[k:]
    # shingles that reach over the end of their text are dropped ...
    text_end = np.repeat(ends, counts)
    whole = np.arange(n) + width <= text_end
    short = (counts > 0) & (counts < width)
    # ... except that a short text keeps one, made of its own words only
    for i in np.flatnonzero(short):
        h = np.uint64(counts[i])
        with np.errstate(over="ignore"):
            for w in words[ends[i] - counts[i]:ends[i]]:
                h = h * step + w
        rolled[ends[i] - counts[i]] = h
        whole[ends[i] - counts[i]] = True
    return mix64(rolled[whole]), np.where(short, 1, np.maximum(counts - width + 1, 0))
