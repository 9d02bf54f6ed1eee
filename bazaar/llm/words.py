"""Vectorised words of a text: spans, 64-bit hashes and shingle hashes.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D).
"""

from __future__ import annotations

import functools

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(maxsize=8)
def _powers_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to size - 1 of the factor and of its inverse, modulo 2^64."""
    up, down = np.full(size, _FACTOR, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of each word."""
    inside = np.zeros(data.size + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(raw: bytes) -> np.ndarray:
    """One 64-bit hash for each word, equal for equal words wherever they stand."""
    data = np.frombuffer(raw, np.uint8)
    starts, ends = spans(data)
    if not starts.size:
        return np.empty(0, np.uint64)
    up, down = _powers_of(1 << max(12, int(data.size).bit_length()))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: data.size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(raw: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words = word_hashes(raw)
    if not words.size:
        return words
    width = min(size, words.size)
    up, _ = _powers_of(1 << 12)
    total = words[: words.size - width + 1].copy()
    for i in range(1, width):
        total += words[i : words.size - width + 1 + i] * up[i]
    return distinct(mix(total))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if values.size else values


def lower_bytes(text: str | None) -> bytes:
    """UTF-8 bytes with A to Z in lower case; a null text is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()
