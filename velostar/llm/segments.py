"""Encode texts through their distinct segments.

Tokenizers never merge across certain places, such as the start of a run of
white space.  Texts are cut there, each distinct segment is encoded once per
Python worker, and the ids of a text are put together from its segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .text_arrays import mix, span_hashes, text_blocks

#: A prime and a base for a second hash of segments: strings made to agree modulo 2**64 differ modulo a prime.
PRIME = np.uint64((1 << 31) - 1)
PRIME_BASE = 1_103_515_245

#: Distinct segments a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 600_000


@lru_cache(maxsize=4)
def _prime_powers(size: int, base: int) -> np.ndarray:
    """``base ** i`` modulo ``PRIME`` for ``i < size``, a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), int(PRIME))) % PRIME])
    return out


def segment_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each segment's bytes, from two unlike hashes."""
    size = 1 << len(data).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _prime_powers(size, PRIME_BASE)[: len(data)] % PRIME, out=sums[1:])
    back = _prime_powers(size, pow(PRIME_BASE, -1, int(PRIME)))[starts]
    return span_hashes(data, starts, ends) ^ mix((sums[ends] - sums[starts]) % PRIME * back % PRIME)


class SegmentEncoder:
    """Ids of text columns.

    ``cuts(data, offsets)`` marks the bytes at which a segment starts (the start
    of each text is one in any case); ``encode(segments)`` gives the ids of
    a list of distinct segments, one after the other, and how many each has.
    """

    def __init__(
        self,
        cuts: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        remembered: int = REMEMBERED,
    ):
        self.cuts, self.encode, self.remembered = cuts, encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _slots(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes, first, inverse = np.unique(segment_names(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) + len(hashes) > self.remembered:
            self._forget()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.slots]
        if new:
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            ids, lengths = self.encode([raw[a:b].decode() for a, b in spans])
            self.slots.update(zip((keys[i] for i in new), range(len(self.ends) - 1, len(self.ends) - 1 + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        return np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))[inverse]

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(first row, ids, offsets)`` for runs of texts; text ``i`` of a run has ``ids[offsets[i]:offsets[i + 1]]``."""
        for first, data, offsets in text_blocks(texts):
            if not len(data):
                yield first, np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
                continue
            cut = self.cuts(data)
            cut[offsets[offsets < len(data)]] = True
            starts = np.flatnonzero(cut)
            slots = self._slots(data, starts, np.append(starts[1:], len(data)))
            lengths = self.ends[slots + 1] - self.ends[slots]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            places = np.repeat(self.ends[slots] - ends[:-1], lengths) + np.arange(ends[-1])
            yield first, self.ids[places], ends[np.searchsorted(starts, offsets)]
