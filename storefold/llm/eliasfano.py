"""Rising numbers in few bits, searchable where they lie.

A level of an n-gram trie lists, parent after parent, the rising ids of the children.
Adding the last number of the parent before makes the whole level one rising
sequence, which Elias-Fano coding stores in about two bits a number more than its
average gap needs: the low bits as they are, the high bits as counts in unary.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Never falling whole numbers from 0 up as bytes for :class:`Rising`."""
    n = len(values)
    low = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
    upper = np.zeros(n + int(values[-1] >> low) + 1 if n else 1, dtype=bool)
    upper[(values >> low) + np.arange(n)] = True
    lower = ((values[:, None] >> np.arange(low)) & 1).astype(bool)
    head = np.array([n, low, len(upper)], dtype=np.int64)
    return head.tobytes() + np.packbits(upper, bitorder="little").tobytes() + np.packbits(lower, bitorder="little").tobytes() + bytes(8)


class Rising:
    """A coded sequence; numbers are read and searched many at a time."""

    def __init__(self, stored: np.ndarray):
        n, self.low, bits = stored[:24].view(np.int64).tolist()
        cut = 24 + (bits + 7) // 8
        upper = np.unpackbits(stored[24:cut], count=bits, bitorder="little").view(bool)
        # High part of each number, and how many numbers have a smaller one than h.
        self.high = np.flatnonzero(upper) - np.arange(n)
        self.below = np.concatenate((np.flatnonzero(~upper) - np.arange(bits - n), [n]))
        self.below = np.concatenate(([0], self.below))
        rest = stored[cut:]
        self.lower = np.ndarray((len(rest) - 7,), dtype="<u8", buffer=rest, strides=(1,))  # eight bytes from every byte on

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.low:
            return np.zeros(len(at), dtype=np.int64)
        bit = at * self.low
        return ((self.lower[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low) - 1)).astype(np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.high[at] << self.low) | self._low(at)

    def find(self, value: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each value stands between its start and end; -1 if it does not."""
        high, low = value >> self.low, value & ((1 << self.low) - 1)
        slot = np.minimum(high, len(self.below) - 2)
        lo, hi = np.maximum(start, self.below[slot]), np.minimum(end, self.below[slot + 1])
        stop, todo = hi, np.flatnonzero(lo < hi)
        lo, hi = lo.copy(), hi.copy()
        while len(todo):
            middle = (lo[todo] + hi[todo]) >> 1
            less = self._low(middle) < low[todo]
            lo[todo[less]], hi[todo[~less]] = middle[less] + 1, middle[~less]
            todo = todo[lo[todo] < hi[todo]]
        found = np.full(len(value), -1, dtype=np.int64)
        may = np.flatnonzero(lo < stop)
        hit = may[self[lo[may]] == value[may]]
        found[hit] = lo[hit]
        return found


def encode_level(parents: np.ndarray, ids: np.ndarray, n_parents: int) -> tuple[bytes, bytes]:
    """Pointers from parents to their children, and the children's ids; both arrays sorted by parent, then id."""
    starts = np.searchsorted(parents, np.arange(n_parents + 1))
    last = np.flatnonzero(np.diff(parents, append=-1) != 0)
    before = np.cumsum(ids[last]) - ids[last]
    return encode(starts), encode(ids + np.repeat(before, np.diff(last, prepend=-1)))


class Level:
    """Children of the nodes of the level above."""

    def __init__(self, pointers: np.ndarray, children: np.ndarray):
        self.pointers, self.children = Rising(pointers), Rising(children)

    def find(self, parent: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The node of each parent's child with the id ``own``; -1 where there is none."""
        start, end = self.pointers[parent], self.pointers[parent + 1]
        before = np.zeros(len(start), dtype=np.int64)
        inner = start > 0
        before[inner] = self.children[start[inner] - 1]
        return self.children.find(before + own, start, end)
