"""Words and rolling hashes of many texts at once, as numpy arrays over Arrow buffers.

The functions run inside ``mapInArrow`` tasks. They look at the UTF-8 bytes of a
column of texts without making Python strings, so their memory follows the slice of
texts given to them (see :func:`slices`), plus the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18  # the arrays made from a slice fit a processor's cache
_HASH_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INV = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Byte classes: True for the bytes that words are made of.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)  # ASCII letters, digits and all non-ASCII bytes
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()  # A-Z to a-z, other bytes unchanged
LOWER_CASE[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
        np.cumprod(out, out=out)
    return out


class Powers:
    """Powers of the hash base and of its inverse, grown as longer inputs come."""

    def __init__(self) -> None:
        self.up = self.down = powers(_BASE, 0)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = powers(_BASE, n), powers(_BASE_INV, n)
        return self.up[:n], self.down[:n]


_POWERS = Powers()


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Weighted running sums from which :func:`range_hashes` reads any range's hash."""
    up, _ = _POWERS.upto(len(values))
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=out[1:])
    return out


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges ``[start, end)``; equal contents and lengths, equal hashes."""
    _, down = _POWERS.upto(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """The hashes of all ranges of ``width``, by start."""
    n = max(0, len(sums) - width)
    _, down = _POWERS.upto(len(sums))
    return mix((sums[width:] - sums[:n]) * down[:n] + np.uint64(width))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after the other, and where each text starts (and the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < len(ends):
            before = ends[row - 1] if row else 0
            after = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(row, after - row)
            row = after


def hashes_of_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                    fold: np.ndarray = SAME_CASE) -> np.ndarray:
    """64-bit hashes of ascending, disjoint spans of bytes, worked out block by block."""
    out, span = np.zeros(len(start), np.uint64), 0
    while span < len(out):
        base = start[span]
        after = max(span + 1, int(np.searchsorted(end, base + _HASH_BLOCK, side="right")))
        sums = prefix_sums(fold[data[base:end[after - 1]]].astype(np.uint64) + np.uint64(1))
        out[span:after] = range_hashes(sums, start[span:after] - base, end[span:after] - base)
        span = after
    return out


class Words:
    """The words of a column of texts.

    ``start`` and ``end`` give each word's place in ``data``, ``hash`` its 64-bit hash,
    and ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = NOT_BLANK,
                 fold: np.ndarray = SAME_CASE) -> None:
        self.data, self.at = text_bytes(texts)
        n = len(self.data)
        is_word = inside[self.data]
        cut = np.zeros(n + 1, bool)
        cut[self.at] = True
        begins, ends = is_word.copy(), is_word.copy()
        begins[1:] &= ~is_word[:-1] | cut[1:-1]
        ends[:-1] &= ~is_word[1:] | cut[1:-1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.at)
        self.hash = hashes_of_spans(self.data, self.start, self.end, fold)

    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.first)


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest hash of every ``width`` neighbours is, the leftmost of equal ones.

    Hashes are compared by their upper 32 bits; the lower ones carry the places.
    """
    low = np.uint64(0xFFFFFFFF)
    best, have = (values & ~low) | np.arange(len(values), dtype=np.uint64), 1
    while have < width:
        step = min(have, width - have)
        best = np.minimum(best[:len(best) - step], best[step:])
        have += step
    return (best & low).astype(np.int64)


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers ``start[i] .. start[i] + size[i] - 1``, one range after the other."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(start - ends + size, size) + np.arange(total)
