"""A cuckoo filter over 128-bit keys: a compact set that can also forget.

Each key leaves a 16-bit mark in one of two buckets of four places.  A key
that was added is always found; another one is found by mistake about once in
8,000 times.  Whole arrays of keys are added, removed and looked up at once.
"""

from __future__ import annotations

import numpy as np

from lexitag.llm.text_arrays import mix

_PLACES = 4


class CuckooFilter:
    """``slots`` has a row of marks for each bucket; 0 is a free place."""

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(1, int(keys / _PLACES / 0.85)).bit_length()
        return cls(np.zeros((buckets, _PLACES), np.uint16))

    def _mark(self, second: np.ndarray) -> np.ndarray:
        return (second % np.uint64(65535) + np.uint64(1)).astype(np.uint16)

    def _home(self, first: np.ndarray) -> np.ndarray:
        return (first & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        mark, home = self._mark(second), self._home(first)
        near = (self.slots[home] == mark[:, None]).any(1)
        return near | (self.slots[self._other(home, mark)] == mark[:, None]).any(1)

    def add(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Add distinct keys; False if the filter is too full, and then unusable."""
        mark, bucket = self._mark(second), self._home(first)
        for turn in range(400):
            if not len(mark):
                return True
            _, now = np.unique(bucket, return_index=True)  # one key for each bucket and turn
            row, free = bucket[now], self.slots[bucket[now]] == 0
            fits = free.any(1)
            place = np.where(fits, free.argmax(1), turn % _PLACES)
            evicted = self.slots[row, place]
            self.slots[row, place] = mark[now]
            mark[now], bucket[now] = evicted, self._other(row, evicted)
            keep = np.ones(len(mark), bool)
            keep[now[fits]] = False
            mark, bucket = mark[keep], bucket[keep]
        return not len(mark)

    def remove(self, first: np.ndarray, second: np.ndarray) -> None:
        """Remove distinct keys that were added before."""
        mark, home = self._mark(second), self._home(first)
        for second_bucket in (False, True):
            bucket = self._other(home, mark) if second_bucket else home
            waiting = np.arange(len(mark))
            left = []
            while len(waiting):
                _, now = np.unique(bucket[waiting], return_index=True)
                row, own = bucket[waiting[now]], mark[waiting[now]]
                held = self.slots[row] == own[:, None]
                found = held.any(1)
                self.slots[row[found], held.argmax(1)[found]] = 0
                left.append(waiting[now[~found]])
                waiting = np.delete(waiting, now)
            rest = np.concatenate(left) if left else np.empty(0, np.int64)
            mark, home = mark[rest], home[rest]
            if not len(rest):
                return
