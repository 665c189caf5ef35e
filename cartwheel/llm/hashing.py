"""Vectorised 64-bit hashes of byte spans, words and word shingles for use inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``data[start:end]`` of a byte array; equal spans have equal hashes."""
    size = 1 << max(12, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(size, _BASE)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(size, _INVERSE)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the white-space separated words of a text, letter case ignored."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = data > 32
    edges = np.flatnonzero(np.diff(inside))
    return span_hashes(data, edges[::2], edges[1::2]) if len(edges) else np.empty(0, dtype=np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive words; fewer words, but not none, are one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0x2545F4914F6CDD1D) + words[k : k + len(out)]
    return mix(out)


def occurrence_labelled(values: np.ndarray) -> np.ndarray:
    """Hashes of (value, how often it came before), so that repeats differ."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    if new.all():
        return values
    index = np.arange(len(values))
    count = index - np.maximum.accumulate(np.where(new, index, 0))
    out = values.copy()
    repeated = count > 0
    out[order[repeated]] = mix(ordered[repeated] + count[repeated].astype(np.uint64) * np.uint64(_BASE))
    return out
