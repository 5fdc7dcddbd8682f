"""Vectorised hashing of words and byte strings over Arrow text batches.

A batch's texts lie in one byte buffer, so hashing runs over the buffer in
numpy.  A prefix sum of ``code[byte] * BASE**position`` (modulo 2**64) gives
the hash of any substring from two of its entries.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; about 60 bytes of working memory are used for each.
BLOCK_BYTES = 1 << 18

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base):
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(BASE), series(BASE_INVERSE)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse for i from 0 to at least n."""
    return _powers(1 << max(20, int(n).bit_length()))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``h`` with ``(h[e] - h[s]) * BASE**-s`` the hash of ``data[s:e]``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * powers(len(data))[0][: len(data)], out=out[1:])
    return out


def return_memory() -> None:
    """Hand freed memory back to the system: a worker that waits for its next task else keeps its largest size."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has and needs it
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task's working memory stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        return_memory()


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``BLOCK_BYTES``.

    Yields ``(first row, row after the last, bytes, offsets into the bytes)``;
    null texts have no bytes.  A longer text forms a run of its own.
    """
    column = column.fill_null("")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, A-Z lower-cased) and each text's first word index."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = _LOWER[data]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = prefix_hashes(data)
    hashes = mix((sums[ends] - sums[starts]) * powers(len(data))[1][starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct ``width``-word shingles.

    A text of fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    step = np.uint64(0xD6E8FEB86659FD93)
    for _, _, data, offsets in text_blocks(column):
        words, first = word_hashes(data, offsets)
        joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            joined = joined * step + words[i : i + len(joined)]
        joined = mix(joined)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= width:
                yield np.unique(joined[a : b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = np.uint64((int(short) * int(step) + int(w)) % (1 << 64))
                yield mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
