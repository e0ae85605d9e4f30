"""Hashes of any run of a sequence, each in constant time after one pass over the sequence."""

from __future__ import annotations

import numpy as np

BASE = 0xD6E8FEB86659FD93  # an odd random number
_BACK = pow(BASE, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (BASE, _BACK)}


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64 (kept, as every text needs them)."""
    known = _powers[base]
    if len(known) < count:
        known = np.full(2 * count, base, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit integers spread over their whole range, one to one."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class Runs:
    """Hashes the runs of a sequence of well spread 64-bit symbols.

    A run's hash is a polynomial of its symbols modulo 2**64.  It is the
    difference of two sums that start with the sequence, divided by the power
    at which the run starts, so equal runs have equal hashes wherever they are.
    """

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers(BASE, len(symbols)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash of each run from ``starts`` up to ``stops``, also of its length."""
        back = powers(_BACK, len(self.sums))[starts]
        return mixed((self.sums[stops] - self.sums[starts]) * back + (stops - starts).astype(np.uint64))
