"""Minimal perfect hashing of 128-bit keys, given as two columns of 64 bits."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xD6E8FEB86659FD93)


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1; any other key gets some number or -1.

    Each level is a bit per place. A key whose place no other key shares sets its bit, the
    others go on to the next level. A key's number is the count of bits set before its own.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        self.levels, self.before, total = [], [], 0
        while low.size:
            size = 2 * len(low) + 1
            places = self._places(low, high, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            self.levels.append(alone)
            self.before.append((total + np.cumsum(alone) - alone).astype(np.int32))
            total += int(alone.sum())
            rest = ~alone[places]
            low, high = low[rest], high[rest]

    @staticmethod
    def _places(low: np.ndarray, high: np.ndarray, level: int, size: int) -> np.ndarray:
        """Where keys fall on a level; both halves count, with other factors on each level."""
        mixed = low * (MIX + np.uint64(2 * level)) + high * (SPREAD + np.uint64(4 * level))
        mixed = (mixed ^ mixed >> np.uint64(31)) * MIX
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def numbers(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of each key."""
        found, open_ = np.full(len(low), -1, np.int64), np.arange(len(low))
        for level, (alone, before) in enumerate(zip(self.levels, self.before, strict=True)):
            places = self._places(low[open_], high[open_], level, len(alone))
            hit = alone[places]
            found[open_[hit]] = before[places[hit]]
            open_ = open_[~hit]
        return found
