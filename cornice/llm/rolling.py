"""Hashes of any byte range of a text, from one pass of prefix sums."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # any odd number: it has an inverse modulo 2**64
BYTE_VALUES = np.random.default_rng(20201101).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = {BASE: np.ones(1, dtype=np.uint64), pow(BASE, -1, 1 << 64): np.ones(1, dtype=np.uint64)}


def power_table(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` or more, kept between calls."""
    if len(_powers[base]) < size:
        steps = np.full(max(size, 1 << 17), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    value = value ^ (value >> np.uint64(32))
    value = value * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


class RangeHashes:
    """64-bit hashes of ranges of one byte string; equal bytes give equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * power_table(BASE, len(data) + 1)[: len(data)], out=self.sums[1:])
        self.shift = power_table(pow(BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each range of ``width`` bytes, by its start."""
        count = len(self.sums) - width
        return mixed((self.sums[width:] - self.sums[:count]) * self.shift[:count])


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges joined where they overlap or touch, in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.r_[True, starts[1:] > ends[:-1]]
    return starts[first], ends[np.r_[first[1:], True]]
