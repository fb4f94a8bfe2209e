"""Minimal perfect hashing of 128-bit keys in numpy arrays.

Level after level, each remaining key hashes to one place of a bit array; keys alone at their
place own it, the others go on to the next level. A key's index is the number of owned places
before its own, so n keys fill an array of n entries without gaps, at about three bits a key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
# Places of a level per key that is still without one.
_ROOM = 2


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each key (n x 2 unsigned numbers) at a level."""
    salt = np.uint64((level + 1) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF)
    mixed = (keys[:, 0] ^ salt) * _MULTIPLIER
    mixed = ((mixed ^ (mixed >> _SHIFT)) + keys[:, 1]) * _MULTIPLIER
    mixed = (mixed ^ (mixed >> _SHIFT)) * _MULTIPLIER
    return ((mixed >> _SHIFT) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """Bit arrays of all levels one after another, and the size of each."""

    owned: np.ndarray
    sizes: list[int]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct rows of two unsigned 64-bit numbers."""
        levels = []
        while len(keys):
            size = _ROOM * len(keys) + 1
            places = _places(keys, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, bool), [len(x) for x in levels])

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key. A key that was not built in gets -1 or any index, so callers
        compare a stored fingerprint."""
        before = np.cumsum(self.owned) - 1
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.sizes):
            places = offset + _places(keys[open_], level, size)
            hit = self.owned[places]
            found[open_[hit]] = before[places[hit]]
            open_ = open_[~hit]
            offset += size
        return found

    def to_bytes(self) -> bytes:
        return np.packbits(self.owned).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, sizes: list[int]) -> PerfectHash:
        bits = np.unpackbits(np.frombuffer(data, np.uint8), count=sum(sizes))
        return cls(bits.astype(bool), sizes)
