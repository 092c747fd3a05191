"""Elias-Fano coding of rising sequences of unsigned 64-bit numbers, read in whole arrays at a time.

The low bytes of the numbers are stored as they are. The high parts are counted out in a row of bits:
a one for each number, and a zero each time the high part rises by one.
"""

from __future__ import annotations

import numpy as np

BYTE = np.arange(256, dtype=np.uint8)[:, None] >> np.arange(8, dtype=np.uint8) & 1
ONES = BYTE.sum(axis=1, dtype=np.int64)
# SELECT[b, k]: the place of the k-th one (from 0) in byte b
SELECT = np.argsort(1 - BYTE.astype(np.int8), axis=1, kind="stable")


class EliasFano:
    """``low`` has a row for each low byte; ``high`` is the row of bits in 64-bit words."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.high, self.shift = low, high, 8 * low.shape[0]
        ones = np.bitwise_count(high).astype(np.int64)
        self.ones = np.cumsum(ones) - ones  # before each word
        self.zeros = 64 * np.arange(len(high)) - self.ones

    def __len__(self) -> int:
        return self.low.shape[1]

    @classmethod
    def code(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        spare = (int(values[-1]) // len(values)).bit_length() if len(values) else 0
        low_bytes = min(7, max(1, (spare + 4) // 8))
        low = np.stack([(values >> np.uint64(8 * i)).astype(np.uint8) for i in range(low_bytes)])
        places = (values >> np.uint64(8 * low_bytes)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(64 * (int(places[-1]) // 64 + 2) if len(values) else 64, np.uint8)
        bits[places] = 1
        return cls(low, np.packbits(bits, bitorder="little").view(np.uint64))

    def at(self, index: np.ndarray) -> np.ndarray:
        """The numbers at these places of the sequence."""
        high = _select(self.high, self.ones, index) - index
        return high.astype(np.uint64) << np.uint64(self.shift) | self._low(index)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number that is not below each value, and whether it is equal."""
        high, wanted = (values >> np.uint64(self.shift)).astype(np.int64), values & np.uint64((1 << self.shift) - 1)
        start, end = self._first(high), self._first(high + 1)
        last = end
        while (open_ := start < end).any():
            middle = (start + end) // 2
            below = open_ & (self._low(np.minimum(middle, len(self) - 1)) < wanted)
            start, end = np.where(below, middle + 1, start), np.where(open_ & ~below, middle, end)
        found = start < last
        found[found] = self._low(start[found]) == wanted[found]
        return start, found

    def _low(self, index: np.ndarray) -> np.ndarray:
        total = np.zeros(len(index), np.uint64)
        for i, byte in enumerate(self.low):
            total |= byte[index].astype(np.uint64) << np.uint64(8 * i)
        return total

    def _first(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part."""
        last = 64 * len(self.high) - len(self)  # zeros in all
        zero = np.clip(high, 1, last) - 1
        place = _select(~self.high, self.zeros, zero)
        return np.where(high > 0, place - zero, 0)


def _select(words: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The place of the k-th one; ``before`` counts the ones before each word."""
    word = np.searchsorted(before, k, side="right") - 1
    left = k - before[word]
    parts = words[word].view(np.uint8).reshape(-1, 8)
    so_far = np.cumsum(ONES[parts], axis=1)
    byte = (so_far <= left[:, None]).sum(axis=1)
    row = np.arange(len(k))
    left -= so_far[row, byte] - ONES[parts[row, byte]]
    return 64 * word + 8 * byte + SELECT[parts[row, byte], left]
