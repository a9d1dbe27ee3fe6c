"""Hashes of the words of a text, computed for all words at once on its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
# A random number for each byte, the same for A-Z as for a-z.
_LETTER = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
EXACT = _LETTER.copy()
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1]


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    if len(_POWERS[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(2 * size, base, np.uint64)
            factors[0] = 1
            _POWERS[k] = np.cumprod(factors)
    return _POWERS


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def word_hashes(data: np.ndarray, gap: np.ndarray, letters: np.ndarray = _LETTER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in ``data``; ``gap`` tells which of the 256 bytes separate words.

    With ``EXACT`` for ``letters``, A-Z differ from a-z.
    """
    edges = np.flatnonzero(np.diff((~gap[data]).view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[data] * power[:len(data)])])
    return starts, ends, mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
