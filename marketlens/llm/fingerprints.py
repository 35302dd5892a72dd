"""64-bit fingerprints of any parts of a byte array, from one running sum."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20)
#: A random number for each byte value.
_VALUES = _rng.integers(0, 1 << 64, 256, np.uint64)
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0 to ``n`` of the base and of its inverse, modulo 2 to the 64."""
    global _powers
    if _powers.shape[1] <= n:
        factors = np.ones((2, n + 1), np.uint64)
        factors[0, 1:] = _BASE
        factors[1, 1:] = pow(_BASE, -1, 1 << 64)
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Fingerprints:
    """Equal parts of ``data`` have equal fingerprints, wherever they lie.

    ``data`` holds bytes, or random 64-bit numbers that stand for longer units such as words.
    """

    def __init__(self, data: np.ndarray):
        powers = _powers_to(len(data))
        self._inverse = powers[1]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = data if data.dtype == np.uint64 else _VALUES[data]
        np.cumsum(values * powers[0, :len(data)], out=self._sums[1:])

    def rolling(self, size: int) -> np.ndarray:
        """A 32-bit value for every run of ``size`` bytes, cheaper than its fingerprint."""
        n = max(0, len(self._sums) - size)
        return (((self._sums[size:] - self._sums[:n]) * self._inverse[:n]) >> np.uint64(32)).astype(np.uint32)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])
