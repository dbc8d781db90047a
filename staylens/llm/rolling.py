"""Rabin-Karp hashes of many ranges at once, from prefix polynomials modulo 2**64."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Odd numbers, so that their powers have inverses.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MIXER = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base and of its inverse, modulo 2**64."""
    run = lambda b: np.cumprod(np.concatenate([[np.uint64(1)], np.full(count - 1, b, np.uint64)]), dtype=np.uint64)
    return run(base), run(pow(base, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all bits."""
    h = (h ^ (h >> HALF)) * MIXER
    h = (h ^ (h >> HALF)) * MIXER
    return h ^ (h >> HALF)


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """The polynomial hash of each range of ``codes``, from one prefix polynomial."""
    up, down = powers(base, 1 << max(10, len(codes).bit_length()))
    prefix = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=prefix[1:])
    return mixed((prefix[end] - prefix[start]) * down[start])
