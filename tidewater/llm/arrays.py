"""Texts as numpy arrays: the words and shingles of a whole Arrow batch at once.

Functions here run inside Spark tasks.  They read the UTF-8 bytes of an Arrow string column
in place, so nothing is done per word or per document in Python.  White space means the ASCII
characters tab to carriage return and space; those bytes never occur inside a longer UTF-8
character, so words can be cut without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; a longer single text is one chunk of its own.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 20)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE_VALUES = seeds(256)
# The same values with A-Z reading as a-z.
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.full(1 << int(n).bit_length(), _BASE)
        _powers[0] = 1
        _powers = np.cumprod(_powers, dtype=np.uint64)
    return _powers


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields ``first, last, data, offsets``: rows ``first`` to ``last`` (exclusive), their bytes,
    and where each starts in them.  A null text reads as an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, where, what = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(where, kind, len(column) + 1 + column.offset)[column.offset :].astype(np.int64)
    data = np.frombuffer(what, np.uint8) if what is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def words(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words back to back, each word's length, and each text's first word.

    ``gap`` tells for each byte value whether it lies between words.
    """
    inside = ~gap[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[full] = inside[full]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[last] = inside[last]
    at = np.flatnonzero(begins)
    return data[inside], np.flatnonzero(ends) + 1 - at, np.searchsorted(at, offsets)


def hash_words(letters: np.ndarray, lengths: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold_case``, A-Z counts as a-z."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    at = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[letters] * _powers_to(int(lengths.max()) + 1)[place]
    return mix(np.add.reduceat(values, at))


def shingles(hashes: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each text, and where each text's begin.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    n = len(hashes)
    at, counts = np.arange(n), np.diff(first_word)
    end = np.repeat(first_word[1:], counts)
    out = np.zeros(n, np.uint64)
    for j, factor in enumerate(seeds(width, salt=7) | np.uint64(1)):
        if j < n:
            out[: n - j] += np.where(at[: n - j] + j < end[: n - j], hashes[j:] * factor, np.uint64(0))
    kept = np.flatnonzero((at + width <= end) | (at == np.repeat(first_word[:-1], counts)))
    return mix(out[kept]), np.searchsorted(kept, first_word)


def text_shingles(data: np.ndarray, offsets: np.ndarray, width: int, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of the texts of a chunk, repeats included, and where each text's begin."""
    letters, lengths, first_word = words(data, offsets)
    return shingles(hash_words(letters, lengths, fold_case), first_word, width)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
