"""Words of Arrow text columns as flat numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Whole record batches are split and hashed at
once, so the cost per word is a few array operations and no Python object.
Hashes are 64-bit and depend only on the words' bytes, so every process that
sees a word, on any machine, gives it the same hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 20
#: From this length on, sums modulo 2^64 are equal for some regular patterns of letters, so a digest replaces them.
_LONG_WORD = 128
_tables: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2^64, and of its inverse, at least ``n`` of each."""
    if not _tables or len(_tables[0]) < n:
        size = max(n, _BLOCK)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _tables[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)])) for b in (_BASE, inverse)]
    return _tables[0], _tables[1]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, NULL as empty, and the offsets of its rows in them."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    buf = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return buf[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, max_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of at most ``max_rows`` and ``max_bytes`` of text, or of one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            stop = min(row + max_rows, max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1))
            yield batch.slice(row, stop - row)
            row = stop


def word_bounds(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each row the index of its first word (one more at the end)."""
    n = len(buf)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = WHITE_SPACE[buf]
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0] = after[-1] = True
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < n]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def spaced_words(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All words with one space after each, and where each begins in them (one more at the end)."""
    begin = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    out = np.full(begin[-1], 32, np.uint8)
    inside = np.ones(len(out), bool)
    inside[begin[1:] - 1] = False
    out[inside] = buf[~WHITE_SPACE[buf]]
    return out.tobytes(), begin


def word_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, worked out block by block to bound memory."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        base = starts[i]
        segment = buf[base : ends[j - 1]]
        power, inverse = _powers(len(segment) + 1)
        sums = np.zeros(len(segment) + 1, np.uint64)
        np.cumsum((segment.astype(np.uint64) + np.uint64(1)) * power[: len(segment)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64) * _BASE)
        i = j
    for i in np.flatnonzero(ends - starts >= _LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(buf[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive values, for all ``len(hashes) - n + 1`` starts."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, width, part, size = None, 0, hashes, 1
    while n:
        if n & 1:
            if total is None:
                total, width = part, size
            else:
                factor = np.uint64(pow(int(_BASE), width, 1 << 64))
                total = total[: len(part) - width] + factor * part[width:] if len(part) > width else total[:0]
                width += size
        n >>= 1
        if n:
            part = part[:-size] + np.uint64(pow(int(_BASE), size, 1 << 64)) * part[size:]
            size *= 2
    return mix(total[:count])


def within_rows(first_word: np.ndarray, n: int) -> np.ndarray:
    """For each start of ``n`` consecutive words of a batch, whether all lie in one row."""
    total = int(first_word[-1])
    count = max(0, total - n + 1)
    inside = np.ones(count, bool)
    for back in range(1, n):
        cut = first_word[1:-1] - back
        cut = cut[(cut >= 0) & (cut < count)]
        inside[cut] = False
    return inside
