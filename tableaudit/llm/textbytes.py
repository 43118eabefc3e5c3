"""Whole texts as byte arrays: vectorised word spans and hashes inside Arrow tasks.

A batch of texts is one UTF-8 buffer plus offsets, so numpy finds the words of
thousands of documents at once. Memory follows ``CHUNK_BYTES`` or the longest
single text, whichever is larger; texts are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
GRAM = np.uint64(0xD6E8FEB86659FD93)
# Bytes up to which a span is hashed by a sum of powers. In longer ones, regular patterns can cancel out modulo 2**64.
SUMMED = 64

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_exact = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED = _exact.copy()
FOLDED[65:91] = _exact[97:123]
EXACT = _exact

_powers: dict[int, np.ndarray] = {}


def keep_freed_memory() -> None:
    """Let this process keep the memory of arrays it has freed, up to some 32 MB, for the next ones.

    The allocator gives freed memory back beyond a bound that follows the largest
    array freed so far. Without this, the system has to clear memory for every run of texts.
    """
    np.empty(1 << 24, np.uint8)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size > 1 << 24:
            return have
        _powers[int(base)] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column (null: empty) and each row's offsets in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of whole texts of about ``size`` bytes and ``most`` texts at a time."""
    if not len(column):
        return
    raw, offsets = buffers(column)
    for first, end in runs(offsets, size, most):
        yield first, end, raw[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]


def runs(offsets: np.ndarray, size: int, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, end row) for runs of whole rows of about ``size`` elements and ``most`` rows at a time."""
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        end = min(end, first + most)
        yield first, end
        first = end


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of ``inside`` bytes; runs stop at the end of a text."""
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    start[edges] = inside[edges]
    end[edges - 1] = inside[edges - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``FOLDED`` treats A-Z as a-z."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(table[raw] * powers(BASE, len(raw)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(BASE_INVERSE, len(raw) + 1)[start])
    for k in np.flatnonzero(end - start > SUMMED).tolist():
        hashes[k] = int.from_bytes(blake2b(table[raw[start[k] : end[k]]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def words(raw: np.ndarray, offsets: np.ndarray, table: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space, and each text's offsets among them."""
    start, end = spans(~IS_SPACE[raw], offsets)
    return span_hashes(raw, start, end, table), np.searchsorted(start, offsets)


def grams(hashes: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the index of each run's first word."""
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * GRAM + hashes[k : k + count]
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    first = np.flatnonzero(text[:count] == text[n - 1 : n - 1 + count]) if count else np.zeros(0, np.int64)
    return mix(total[first]), first
