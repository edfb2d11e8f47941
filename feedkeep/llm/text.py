"""Vectorized reading of text columns: words, lines and shingles of an Arrow batch.

A text column arrives in a task as one Arrow buffer of UTF-8 bytes. The
functions here compute on that buffer as a whole, so no Python object is made
per word. A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.
A null text reads as an empty one.

Strings are compared by 64-bit hashes that depend only on their bytes, so the
same word has the same hash in every task and every run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def release_memory() -> None:
    """Hand memory that earlier batches used back to the system; Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset at which each text begins, with a last one for the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) < 2 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each offset and the next; empty segments give 0."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int, base: np.uint64) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64))).cumprod(dtype=np.uint64)


class Hasher:
    """Hashes of any byte ranges of one buffer, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        self.size = 1 << max(20, int(len(data)).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(self.size, _BASE)[: len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * _powers(self.size, _BASE_INVERSE)[starts])


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word in the buffer, and how many words lie before each text."""
    inside = np.concatenate((~SPACES[data], [False]))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = inside[first]
    ends = inside[:-1] & (~inside[1:])
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def windows(words: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and how many lie before each text.

    A text with fewer words, but at least one, gives a single hash of its whole sequence.
    """
    counts = np.diff(before)
    per_text = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    ahead = np.concatenate(([0], np.cumsum(per_text)))
    text = np.repeat(np.arange(len(counts)), per_text)
    at = np.arange(ahead[-1]) - ahead[text] + before[text]
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        value = np.where(k < counts[text], padded[at + k], np.uint64(0)) if (counts < width).any() else padded[at + k]
        out = out * _BASE + value
    return mixed(out), ahead


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text, A-Z lower-cased, sorted within the text, and the set offsets."""
    data, offsets = text_bytes(texts)
    starts, ends, before = word_ranges(data, offsets)
    values, ahead = windows(Hasher(data, lower=True).ranges(starts, ends), before, width)
    for a, b in zip(ahead[:-1].tolist(), ahead[1:].tolist(), strict=True):
        values[a:b].sort()
    distinct = np.ones(len(values), bool)
    distinct[1:] = values[1:] != values[:-1]
    distinct[ahead[:-1][np.diff(ahead) > 0]] = True
    return values[distinct], np.concatenate(([0], np.cumsum(segment_sums(distinct, ahead))))
