"""Array-at-a-time hashing of the words of many texts.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return; A-Z count as a-z.  Texts stay UTF-8 bytes: none of these bytes occurs inside
a longer UTF-8 character, so the words are those of the decoded text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
# Bytes hashed in one step; bounds the memory of the 8-byte arrays made on the way.
STEP_BYTES = 1 << 20
# Rows in a slice of a batch, so that a row's number fits beside a hash in 64 bits.
ROW_BITS = 14
SLICE_ROWS = 1 << ROW_BITS
_ODD = np.uint64(0x9E3779B97F4A7C13)
_FAR_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def byte_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts (one more entry at the end); null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or starts[0] == starts[-1]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def row_slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of ``column``; a longer text stands alone."""
    _, starts = byte_rows(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = min(max(at + 1, int(np.searchsorted(starts, starts[at] + limit, "right")) - 1), at + SLICE_ROWS)
        yield batch.slice(at, end - at)
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(SPACES)] = 0
    return values


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, _ODD)]))


def hash_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the rows that ``starts`` cuts ``data`` into.

    Returns the 64-bit word hashes in order, the first byte of each word, and for each row (and
    the end) the number of words before it.
    """
    gap = np.zeros(256, bool)
    gap[list(SPACES)] = True
    inside = ~gap[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = starts[:-1][starts[:-1] < starts[1:]]
    first[heads] = inside[heads]
    at = np.flatnonzero(first)
    row_words = np.searchsorted(at, starts)
    out = np.empty(len(at), np.uint64)
    values, near = _byte_values(), _powers(1 << 16)
    lo = 0
    while lo < len(at):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + STEP_BYTES)))
        begin, end = int(at[lo]), int(at[hi]) if hi < len(at) else len(data)
        spans = np.diff(np.append(at[lo:hi], end))
        place = np.arange(begin, end) - np.repeat(at[lo:hi], spans)
        terms = values[data[begin:end]] * near[place & 0xFFFF]
        if spans.max() > 1 << 16:
            terms *= mix((place >> 16).astype(np.uint64) * _FAR_ODD) | np.uint64(1)
        out[lo:hi] = np.add.reduceat(terms, at[lo:hi] - begin)
        lo = hi
    return mix(out), at, row_words


def hash_runs(words: np.ndarray, row_words: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words that lies within one row.

    With ``short``, a row of fewer words (one at least) gives its whole sequence as its only run.
    Returns the run hashes, the index of each run's first word, and the runs before each row.
    """
    ends = np.repeat(row_words[1:], np.diff(row_words))
    at = np.arange(len(words))
    keep = at + size <= ends
    if short:
        few = (np.diff(row_words) > 0) & (np.diff(row_words) < size)
        keep[row_words[:-1][few]] = True
    at, ends = at[keep], ends[keep]
    total = mix(np.minimum(ends - at, size).astype(np.uint64))
    factors = np.multiply.accumulate(np.full(size, _FAR_ODD))
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        total += np.where(at + k < ends, padded[at + k], np.uint64(0)) * factors[k]
    return mix(total), at, np.searchsorted(at, row_words)


def distinct_by_row(hashes: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each row of a slice, sorted, and where each row's begin.

    Of each hash the upper 50 bits count; the others are zero in the result.
    """
    shift = np.uint64(64 - ROW_BITS)
    row = np.repeat(np.arange(len(row_starts) - 1, dtype=np.uint64), np.diff(row_starts))
    both = np.sort((row << shift) | (hashes >> np.uint64(ROW_BITS)))
    new = np.ones(len(both), bool)
    new[1:] = both[1:] != both[:-1]
    both = both[new]
    return both << np.uint64(ROW_BITS), np.searchsorted(both >> shift, np.arange(len(row_starts), dtype=np.uint64))
