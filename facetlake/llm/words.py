"""Words of a batch of texts as numpy arrays: where each begins and ends, its document, and a 64-bit hash."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed in one go, so that temporary arrays stay small whatever the length of a text.
CHUNK = 1 << 20
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SAME = np.arange(256, dtype=np.uint8)


@dataclass
class Words:
    data: np.ndarray  # bytes of all texts
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray  # row of the batch
    offsets: np.ndarray  # rows' first words, and the number of words at the end
    hashes: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n; base is odd, so the inverse exists."""
    if base not in _tables or len(_tables[base][0]) <= n:
        size = max(n, CHUNK) + 1
        factors = np.ones((2, size + 1), np.uint64)
        factors[0, 1:], factors[1, 1:] = base, pow(base, -1, 1 << 64)
        _tables[base] = tuple(np.cumprod(factors, axis=1, dtype=np.uint64))
    return _tables[base]


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair."""
    up, down = _powers(base, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE, fold: np.ndarray = SAME) -> Words:
    """Maximal runs of bytes outside ``separators``; bytes are hashed as ``fold`` maps them. Nulls have no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.fill_null(b"").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None and len(texts) else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0] if len(texts) else np.zeros(1, np.int64)
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    offsets = np.searchsorted(starts, bounds)
    hashes = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        base = starts[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, base + CHUNK, "right")))
        part = fold[data[base : ends[hi - 1]]].astype(np.uint64) + np.uint64(1)
        hashes[lo:hi] = segment_hashes(part, starts[lo:hi] - base, ends[lo:hi] - base, _BASE)
        lo = hi
    return Words(data, starts, ends, np.repeat(np.arange(len(texts)), np.diff(offsets)), offsets, hashes)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, document boundaries ignored."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(n)
    return segment_hashes(hashes, at, at + length, _WORD_BASE)


def whole_windows(doc: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` words lie in one document."""
    return doc[: len(doc) - length + 1] == doc[length - 1 :] if len(doc) >= length else np.zeros(0, bool)


def contains(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values stand in the sorted table; a bitmap spares most of them the search."""
    if not len(table) or not len(values):
        return np.zeros(len(values), bool)
    bits = np.uint64(64 - max(16, min(24, int(len(table)).bit_length() + 4)))
    seen = np.zeros(1 << (64 - int(bits)), bool)
    seen[table >> bits] = True
    out = seen[values >> bits]
    maybe = np.flatnonzero(out)
    at = np.searchsorted(table, values[maybe])
    out[maybe] = table[np.minimum(at, len(table) - 1)] == values[maybe]
    return out
