"""Flat numpy views of Arrow text columns: bytes, words and word shingles.

Texts are handled as one byte array with offsets, so a step costs a few numpy
calls per block of texts, however many texts or words the block holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

#: An odd base for polynomial word hashes modulo 2**64; odd numbers have an inverse there.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``block_bytes``; a null is an empty text.

    A text is never cut: a longer one makes a block of its own.
    """
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    column = column.fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(count: int, base: np.uint64) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < count``."""
    return _powers(max(BLOCK_BYTES * 2, 1 << max(count - 1, 1).bit_length()), int(base))[:count]


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: a maximal run of bytes that ``in_word`` marks."""
    inside = np.empty(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    inside[-1] = False
    before = np.empty(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[0] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data), BASE), out=sums[1:])
    moved = (sums[ends] - sums[starts]) * powers(len(data) + 1, INVERSE)[starts]
    return mix(moved + (ends - starts).astype(np.uint64))


def shingle_hashes(word_hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words in one text, with the text's number.

    A text with fewer words gives one shingle of all its words, one without words gives none.
    """
    counts = np.bincount(owner) if len(owner) else np.zeros(0, np.int64)
    weights = powers(size, INVERSE)
    total = max(len(word_hashes) - size + 1, 0)
    full = np.zeros(total, np.uint64)
    for i in range(size):
        full += word_hashes[i : i + total] * weights[i]
    whole = owner[:total] == owner[size - 1 :] if total else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    ends = np.cumsum(counts)
    few = np.array(
        [np.sum(word_hashes[ends[t] - counts[t] : ends[t]] * weights[: counts[t]], dtype=np.uint64) for t in short], np.uint64
    )
    hashes = mix(np.concatenate([full[whole], few + np.uint64(1)]))
    owners = np.concatenate([owner[:total][whole], short])
    order = np.argsort(owners, kind="stable")
    return hashes[order], owners[order]
