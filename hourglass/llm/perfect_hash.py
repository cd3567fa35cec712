"""A minimal perfect hash over 128-bit keys, built and asked with whole arrays."""

from __future__ import annotations

import numpy as np

from hourglass.llm.words import mix

_LEVEL_SEEDS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

# Places per remaining key on each level; more places mean fewer levels.
_SPREAD = 2


class PerfectHash:
    """Gives each of n distinct keys a slot of its own in 0 .. n - 1, and -1 to all others.

    On each level the remaining keys are thrown on a table.  Those that meet no
    other key keep their place, the others go on to the next level.  A key's slot
    is the number of kept places up to its own.  The slots remember their keys, so
    a key that was never added is told apart instead of sharing a slot.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self._levels: list[np.ndarray] = []
        self.size = len(high)
        left, first_slot = np.arange(len(high)), 0
        slots = np.empty(len(high), np.int64)
        while len(left):
            size = _SPREAD * len(left) + 1
            at = self._place(len(self._levels), size, high[left], low[left])
            alone = np.bincount(at, minlength=size) == 1
            slot_at = np.where(alone, first_slot + np.cumsum(alone) - 1, -1)
            self._levels.append(slot_at)
            kept = alone[at]
            slots[left[kept]] = slot_at[at[kept]]
            first_slot += int(alone.sum())
            left = left[~kept]
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _place(level: int, size: int, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        seed = _LEVEL_SEEDS[level % len(_LEVEL_SEEDS)]
        return (mix((high ^ seed) + mix(low + seed)) % np.uint64(size)).astype(np.int64)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 if it was never added."""
        found = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for level, slot_at in enumerate(self._levels):
            slot = slot_at[self._place(level, len(slot_at), high[left], low[left])]
            found[left] = slot
            left = left[slot < 0]
        same = (found >= 0) & (self.high[found] == high) & (self.low[found] == low) if self.size else found >= 0
        return np.where(same, found, -1)
