"""Hashes of words and spans of text, computed over whole batches of bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crewbrief.llm.batches import text_bytes

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1), modulo 2^64."""
    if len(_POWERS.get(base, ())) < n:
        factors = np.full(1 << max(16, n.bit_length()), base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS[base][:n]


class SpanHasher:
    """Hashes any span of a byte array by its content; ASCII capitals count as small letters if ``fold``."""

    def __init__(self, data: np.ndarray, fold: bool):
        values = scramble(np.arange(1, 257, dtype=np.uint64))
        if fold:
            values[65:91] = values[97:123]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * _powers(_INVERSE, len(self.sums))[starts])


@dataclass
class Words:
    """Words of a batch of texts: byte spans, and the index of each text's first word (and the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Words are runs of bytes other than ASCII white space (tab to carriage return, and space)."""
    data, offsets = text_bytes(texts)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    open_before = np.concatenate([[False], inside])[:-1] & ~edge[:-1]
    open_after = np.concatenate([inside, [False]])[1:] & ~edge[1:]
    starts, ends = np.flatnonzero(inside & ~open_before), np.flatnonzero(inside & ~open_after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
