"""Pack examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and
loss-bearing tokens.  An open sequence takes, of the examples that fit, the one
whose demands point most nearly where room is left (the largest dot product of
demand and remaining room, each as a share of its limit).  When none fits, one
is cut so that it does, and the rest of it stays in the pool.

Every task packs the rows of its own partition as they stream by, so nothing is
shuffled; what is left in the pool at a batch's end waits for the next batch.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landed import table_path
from .segments import SegmentEncoder

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 1

#: Segments that are encoded as one text at most.
RUN = 1000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


@dataclass
class Example:
    """Token ids of which the first ``prompt`` bear no loss; ``start`` counts those placed already."""

    key: int
    ids: np.ndarray
    prompt: int = 0
    start: int = 0

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids) - self.start, 1, len(self.ids) - max(self.start, self.prompt)


Piece = tuple[Example, int, int, int, int]  # example, start, length, sequence, offset


class Packer:
    """Sequences of one task, numbered from ``first_sequence``."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.pool: list[Example] = []

    def _take(self, example: Example, length: int, offset: int) -> Piece:
        piece = (example, example.start, length, self.sequence, offset)
        example.start += length
        return piece

    def _fill(self, waiting: np.ndarray, demands: np.ndarray, capacity: int) -> Iterator[Piece]:
        """Fill one sequence of ``capacity`` tokens; updates ``waiting`` and ``demands`` in place."""
        limit = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        room = np.array([capacity, self.limits.segments, self.limits.loss_tokens], np.int64)
        while room[0] and room[1] and waiting.any():
            fits = waiting & (demands <= room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, demands @ (room / limit**2), -1.0)))
                length = int(demands[best, 0])
            else:
                best = int(np.argmax(np.where(waiting, demands[:, 0], -1)))
                example = self.pool[best]
                length = int(min(demands[best, 0], room[0], max(example.prompt - example.start, 0) + room[2]))
                if not length:
                    break
            loss = demands[best, 2]
            yield self._take(self.pool[best], length, capacity - int(room[0]))
            demands[best] = self.pool[best].demand()
            waiting[best] = demands[best, 0] > 0
            room -= (length, 1, loss - demands[best, 2])
        self.sequence += 1

    def pack(self, examples: list[Example], last: bool = False) -> Iterator[Piece]:
        """Place examples in full sequences; with ``last`` also what is left, in sequences of a power of two."""
        self.pool += examples
        demands = np.array([e.demand() for e in self.pool], np.int64).reshape(-1, 3)
        waiting = demands[:, 0] > 0
        while (total := int(demands[waiting, 0].sum())) >= self.limits.tokens or (last and total):
            yield from self._fill(waiting, demands, min(self.limits.tokens, 1 << (total.bit_length() - 1)))
        self.pool = [e for e, more in zip(self.pool, waiting, strict=True) if more]


#: Printed ASCII characters that are no letters, digits or space.
SIGN = np.array([chr(b) in string.punctuation for b in range(256)])


def cuts(data: np.ndarray) -> np.ndarray:
    """Byte-level pre-tokens never go on into white space, nor from a letter into a sign, so segments start there.

    After a byte that may end a white-space character outside ASCII no segment starts.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    wide = (data >= 0x80) & (data <= 0xAF)
    wide[1:] &= np.isin(data[:-1], (0xC2, 0x9A, 0x80, 0x81))
    cut[1:] &= ~wide[:-1]
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    cut[1:] |= SIGN[data[1:]] & letter[:-1]
    return cut


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> SegmentEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True

    # A byte-level token is written with one character for each of its bytes.
    width = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        width[i] = len(token)

    def encode(segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode runs of segments as one text and find their borders again by counting bytes.

        That holds where white space follows anything else, or a sign a letter; other segments make texts of their own.
        """
        apart = [
            b[-1].isspace() if a[0].isspace() else a[0] not in string.punctuation or not b[-1].isalpha()
            for a, b in zip(segments, ["x", *segments], strict=False)
        ]
        starts = np.flatnonzero(np.array(apart) | (np.arange(len(segments)) % RUN == 0))
        stops = [*starts[1:].tolist(), len(segments)]
        found = tokenizer.encode_batch_fast(
            ["".join(segments[a:b]) for a, b in zip(starts.tolist(), stops, strict=True)], add_special_tokens=False
        )
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        borders = np.cumsum([len(s.encode()) for s in segments])
        return ids, np.diff(np.searchsorted(np.cumsum(width[ids]), borders, "left") + 1, prepend=0)

    return SegmentEncoder(cuts, encode)


@lru_cache(maxsize=2)
def _marks(vocabulary: str):
    """The tokenizer as it is, and a pattern for the tokens that it finds as a whole before it looks at words."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    return tokenizer, "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())


def token_ids(vocabulary: str, texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield ``(first row, ids of each text)`` for runs of texts; the ids are those of the tokenizer without special tokens added.

    The few texts that hold a mark such as that for the end of a text are encoded in one go.
    """
    tokenizer, marks = _marks(vocabulary)
    marked = pc.match_substring_regex(texts.fill_null(""), marks).to_numpy(zero_copy_only=False) if marks else np.zeros(len(texts), bool)
    for first, ids, offsets in _encoder(vocabulary).blocks(texts):
        yield first, [
            np.array(tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, np.uint32) if marked[row] else ids[a:b]
            for row, a, b in zip(range(first, first + len(offsets) - 1), offsets[:-1], offsets[1:], strict=True)
        ]


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def pack_documents(df: DataFrame, vocabulary: str, limits: Limits = Limits(), end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a sequence; all tokens of a document bear loss.

    A null text counts as empty and is its end id alone.  Sequence numbers are
    unique over the table, with gaps.  Repeated rows are packed as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, TaskContext.get().partitionId() << 40)

        def table(pieces: list[Piece]) -> pa.RecordBatch:
            rows = [
                (e.key, start, length, zlib.crc32(e.ids[start : start + length].tobytes()), len(e.ids), sequence, offset)
                for e, start, length, sequence, offset in pieces
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECES.replace(" long", "").split(", "))

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, found in token_ids(vocabulary, batch.column(1)):
                examples = [Example(keys[first + i], np.append(ids, np.uint32(end_id)).astype("<u4")) for i, ids in enumerate(found)]
                yield table(list(packer.pack(examples)))
        yield table(list(packer.pack([], last=True)))

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_stage(spark, spark.read.parquet(table_path(data_dir, "documents")), data_dir, vocabulary_path)


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Pack the documents that earlier steps kept."""
    return pack_documents(docs, read_vocabulary(vocabulary_path))
