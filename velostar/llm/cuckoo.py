"""A cuckoo filter over numpy arrays: a set of short hashes that can also forget.

Every hash may stand in one of two buckets of four slots, and each bucket can be told
from the hash and the other one.  So a full bucket passes one of its hashes on to that
hash's other bucket, and a removed key frees its slot, which a Bloom filter cannot do.
Many keys are inserted, removed or looked up together.
"""

from __future__ import annotations

import numpy as np

from .text_arrays import mix

SLOTS = 4


class CuckooFilter:
    """Holds 32-bit hashes, equal ones as often as they were added, up to eight times; 0 marks a free slot."""

    #: Times a hash may be passed on before the table doubles.
    MOVES = 100

    def __init__(self, table: bytes | None = None):
        self.slots = np.frombuffer(table or bytes(4 * SLOTS), np.uint32).reshape(-1, SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _other(self, hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(hashes.astype(np.uint64)) >> np.uint64(32)).astype(np.int64) & (len(self.slots) - 1)

    def _buckets(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = hashes.astype(np.int64) & (len(self.slots) - 1)
        return first, self._other(hashes, first)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set; always true for keys that are."""
        hashes = np.maximum(hashes, 1)
        return np.any([(self.slots[buckets] == hashes[:, None]).any(axis=1) for buckets in self._buckets(hashes)], axis=0)

    def add(self, hashes: np.ndarray) -> None:
        """Add keys that are not in the set; the table doubles until all of them find room."""
        hashes = np.maximum(hashes, 1)
        while len(hashes):
            full = np.count_nonzero(self.slots) + len(hashes) > 0.9 * self.slots.size
            waiting = hashes if full else self._place(hashes)
            if not len(waiting):
                return
            hashes = np.concatenate([self.slots[self.slots > 0], waiting])
            self.slots = np.zeros((len(self.slots) * 2, SLOTS), np.uint32)

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        """Put hashes into their buckets, passing others on where those are full; return what is left over."""
        buckets = self._buckets(hashes)[0]
        for move in range(self.MOVES):
            order = np.argsort(buckets, kind="stable")
            hashes, buckets = hashes[order], buckets[order]
            turn = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            free = self.slots[buckets] == 0
            fits = turn < free.sum(axis=1)
            slot = (free & (np.cumsum(free, axis=1) == turn[:, None] + 1)).argmax(axis=1)
            self.slots[buckets[fits], slot[fits]] = hashes[fits]
            hashes, buckets = hashes[~fits], buckets[~fits]
            if not len(hashes):
                break
            first = np.append(True, buckets[1:] != buckets[:-1])
            passed = self.slots[buckets[first], move % SLOTS]
            self.slots[buckets[first], move % SLOTS] = hashes[first]
            hashes[first] = passed
            buckets = self._other(hashes, buckets)
        return hashes

    def remove(self, hashes: np.ndarray) -> None:
        """Remove keys that were added before, each once."""
        hashes = np.maximum(hashes, 1)
        while len(hashes):
            now, first = np.unique(hashes, return_index=True)
            hashes = np.delete(hashes, first)
            for side in range(2):
                buckets = self._buckets(now)[side]
                match = self.slots[buckets] == now[:, None]
                found = match.any(axis=1)
                self.slots[buckets[found], match[found].argmax(axis=1)] = 0
                now = now[~found]
