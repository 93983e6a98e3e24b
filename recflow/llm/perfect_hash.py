"""A minimal perfect hash: distinct keys get the numbers from 0 on, each its own.

Keys fall on a row of bits twice as long as they are many. A key that is alone on its
bit keeps it; the others try again on a shorter row, and so on. A key's number is how
many bits are set before its own, over all rows. So the function needs a few bits a
key and not the keys themselves, and any other key gets some number or none: who asks
must compare the key that the slot holds.
"""

from __future__ import annotations

import numpy as np

from recflow.llm.shingles import mixed


class PerfectHash:
    def __init__(self, sizes: list[int], bits: bytes) -> None:
        self.sizes, self.bits = sizes, bits
        self._set = np.unpackbits(np.frombuffer(bits, np.uint8))[:sum(sizes)].astype(bool)
        self._number = np.cumsum(self._set) - 1

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        place = np.full(len(keys), level, np.uint64)
        for word in keys.T:
            place = mixed(place + word, level)
        return (place % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` has a row of unsigned 64-bit words for each key; no two rows are equal."""
        sizes, rows = [], [np.zeros(0, bool)]
        while len(keys):
            size = 2 * len(keys)
            place = cls._place(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            rows.append(alone)
            keys = keys[~alone[place]]
        return cls(sizes, np.packbits(np.concatenate(rows)).tobytes())

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for some keys that it was not built from, any number for others."""
        out, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._place(keys[left], level, size)
            found = self._set[at]
            out[left[found]] = self._number[at[found]]
            left, start = left[~found], start + size
        return out
