"""Minimal perfect hashing of 64-bit keys, for flat arrays indexed by key.

Each level gives every remaining key one place in a table of twice their
number. Keys alone in their place are settled there; the others go on to the
next level. Settled places are numbered through, so ``n`` keys have the slots
0 to ``n - 1``, and only the bits and their running counts are kept.
"""

from __future__ import annotations

import numpy as np

from llm.words import mix


class SlotTable:
    """Slots for distinct keys, each checked on look-up against the key it was given for."""

    def __init__(self, keys: np.ndarray, checks: np.ndarray):
        self._levels: list[np.ndarray] = []
        left, offset = keys.view(np.uint64), 0
        while len(left):
            places = self._places(left, len(self._levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self._levels.append(np.where(alone, np.cumsum(alone) - 1 + offset, -1))
            offset += int(alone.sum())
            left = left[~alone[places]]
        self._keys, self._checks = np.empty_like(keys), np.empty_like(checks)
        slots = self._find(keys)
        self._keys[slots], self._checks[slots] = keys, checks

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, dtype=np.int64)
        for level, table in enumerate(self._levels):
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = table[self._places(keys[open_].view(np.uint64), level, len(table))]
        return slots

    def slots(self, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for a key that has none."""
        slots = self._find(keys)
        known = (slots >= 0) & (self._keys[slots] == keys) & (self._checks[slots] == checks) if len(self._keys) else np.zeros(len(keys), bool)
        return np.where(known, slots, -1)
