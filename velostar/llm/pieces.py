"""SentencePiece encoding and decoding of text columns, without the library's own merge loop.

A BPE model joins, again and again, the neighbouring pair of symbols whose
joined piece ranks first, the leftmost of equals.  Here many words advance
together: their symbols lie in one flat array, each round finds the first-ranked
pair of every word, joins it wherever it stands in that word, and closes the
gaps, until no word has a pair left.

The model must be a BPE model with byte fallback that neither rewrites nor
trims its input; others are refused.
"""

from __future__ import annotations

import codecs
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.landed import table_path
from .segments import SegmentEncoder
from .text_arrays import BASE

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
NO_PAIR = np.int64(1 << 62)

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PairTable:
    """Ranks of symbol pairs in an open hash table, looked up for a whole array at once."""

    BITS = 20

    def __init__(self, pairs: dict[int, int]):
        self.bits = np.uint64(64 - max(self.BITS, len(pairs).bit_length() + 2))
        size = 1 << (64 - int(self.bits))
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NO_PAIR, np.int64)
        for key, rank in pairs.items():
            slot = int(self._slots(np.array([key]))[0])
            while self.keys[slot] != -1:
                slot = (slot + 1) % size
            self.keys[slot], self.values[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * BASE) >> self.bits).astype(np.int64)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        stored = self.keys[slots]
        out = np.where(stored == keys, self.values[slots], NO_PAIR)
        left = np.flatnonzero((stored != keys) & (stored != -1))
        while len(left):
            slots[left] = (slots[left] + 1) % len(self.keys)
            stored = self.keys[slots[left]]
            hit = stored == keys[left]
            out[left[hit]] = self.values[slots[left[hit]]]
            left = left[~hit & (stored != -1)]
        return out


class PieceModel:
    """The tables of a SentencePiece BPE model and the merge rounds over them."""

    def __init__(self, model: bytes):
        import sentencepiece

        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        if lib.encode("ﬁ  x ", out_type=str)[-1] != SPACE or not lib.is_byte(lib.piece_to_id("<0x00>")):
            raise ValueError("only BPE models with byte fallback that leave their input as it is")
        self.end_id = lib.eos_id()
        plain = [i for i in range(size) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        pieces = {lib.id_to_piece(i): i for i in plain}
        self.newline_joins = any("\n" in p for p in pieces)
        self.bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)

        #: What each id stands for, for decoding.
        self.raw = np.empty(size, object)
        for i in range(size):
            self.raw[i] = b"" if lib.is_control(i) else " ⁇ ".encode()
        for piece, i in pieces.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.raw[i] = bytes([b])

        #: Symbols are pieces, and characters that occur in pieces only.
        self.symbols = dict(pieces)
        for char in sorted({c for p in pieces for c in p} - pieces.keys()):
            self.symbols[char] = len(self.symbols) + size
        order = sorted(plain, key=lambda i: (-lib.get_score(i), i))
        rank = {i: r for r, i in enumerate(order)}
        self.first_outside = size
        pairs = {
            (self.symbols[p[:k]] << 32) | self.symbols[p[k:]]: rank[i]
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in self.symbols and p[k:] in self.symbols
        }
        self.pairs = PairTable(pairs)
        self.by_rank = np.array(order, np.int64)

        #: Ranks of pieces that begin or end a piece of better rank: of these only the leftmost pair of a word is joined per round.
        self.one_by_one = np.zeros(len(order), bool)
        for p, i in pieces.items():
            for part in {p[:k] for k in range(2, len(p))} | {p[k:] for k in range(1, len(p) - 1)}:
                if part in pieces and rank[pieces[part]] > rank[i]:
                    self.one_by_one[rank[pieces[part]]] = True

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each has; a space must stand as ``SPACE``."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        distinct, places = np.unique(chars, return_inverse=True)
        # A character outside all pieces keeps a symbol of its own, which nothing joins.
        outside = 2 * self.first_outside + len(self.symbols)
        known = np.array([self.symbols.get(chr(c), outside + int(c)) for c in distinct], np.int64)
        symbols, owner = known[places] if len(chars) else np.zeros(0, np.int64), np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_owners = [], []
        while len(symbols):
            keys = (symbols[:-1] << 32) | symbols[1:]
            ranks = np.append(np.where(owner[:-1] == owner[1:], self.pairs.ranks(keys), NO_PAIR), NO_PAIR)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            going = best != NO_PAIR
            done_symbols.append(symbols[~going])
            done_owners.append(owner[~going])
            chosen = np.flatnonzero((ranks == best) & going)
            if not len(chosen):
                break
            # Of pairs that overlap, every other one from the left; of delicate pieces, a word's first one.
            run = np.append(True, np.diff(chosen) > 1)
            chosen = chosen[(chosen - chosen[run][np.cumsum(run) - 1]) % 2 == 0]
            first = np.append(True, owner[chosen[1:]] != owner[chosen[:-1]])
            chosen = chosen[first | ~self.one_by_one[ranks[chosen]]]
            symbols[chosen] = self.by_rank[ranks[chosen]]
            keep = going
            keep[chosen + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if not done_symbols:
            return np.zeros(0, np.uint32), lengths
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owners)
        order = np.argsort(owner, kind="stable")
        return self._ids(symbols[order], owner[order], len(words))

    def _ids(self, symbols: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Turn symbols outside the vocabulary into the ids of their bytes, and count by word."""
        odd = np.flatnonzero(symbols >= self.first_outside)
        if len(odd):
            names = {s: c for c, s in self.symbols.items() if s >= self.first_outside}
            outside = 2 * self.first_outside + len(self.symbols)
            parts = [self.bytes[list((names.get(s) or chr(s - outside)).encode("utf-8", "surrogatepass"))] for s in symbols[odd].tolist()]
            width = np.ones(len(symbols), np.int64)
            width[odd] = [len(p) for p in parts]
            symbols, owner, wide = np.repeat(symbols, width), np.repeat(owner, width), np.repeat(np.isin(np.arange(len(width)), odd), width)
            symbols[wide] = np.concatenate(parts)
        return symbols.astype(np.uint32), np.bincount(owner, minlength=count)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """No piece goes on into a run of spaces, so words start at such runs; line ends stand alone if no piece has one."""
        space = data == 32
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        if not self.newline_joins:
            line = data == 10
            cut[1:] |= line[1:] != line[:-1]
        return cut

    def encoder(self) -> SegmentEncoder:
        return SegmentEncoder(self.cuts, lambda words: self.merge([w.replace(" ", SPACE) for w in words]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; control ids give nothing, an unfinished character one mark per byte."""
        text = b"".join(self.raw[ids]).decode("utf-8", "each_byte")
        return text[1:] if text.startswith(" ") and not self._starts_unknown(ids) else text

    def _starts_unknown(self, ids: np.ndarray) -> bool:
        return next((self.raw[i].startswith(" ⁇".encode()) for i in ids if self.raw[i]), False)


@lru_cache(maxsize=2)
def _model(model: bytes) -> tuple[PieceModel, SegmentEncoder]:
    found = PieceModel(model)
    return found, found.encoder()


def prepared(texts: pa.Array) -> pa.Array:
    """What the model reads: a space before every text that isn't empty; its own space sign counts as a space."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))


def read_model(path: str | None = None) -> bytes:
    """The model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(df: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text", add_end: bool = True) -> DataFrame:
    """``(id, ids)`` per row: the ids of the whole text, a null text counting as empty, with an end id if asked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, encoder = _model(model)
        for batch in batches:
            for first, ids, offsets in encoder.blocks(prepared(batch.column(1))):
                rows = len(offsets) - 1
                if add_end:
                    ids, offsets = np.insert(ids, offsets[1:], pieces.end_id), offsets + np.arange(rows + 1)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), lists], [id_column, "ids"])

    kind = df.schema[id_column].dataType
    schema = T.StructType([T.StructField(id_column, kind), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return df.select(id_column, text_column).mapInArrow(run, schema)


def decode(df: DataFrame, model: bytes, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``(id, text)`` per row of ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _ = _model(model)
        for batch in batches:
            texts = [pieces.decode(np.array(ids or [], np.int64)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_column, "text"])

    schema = T.StructType([T.StructField(id_column, df.schema[id_column].dataType), T.StructField("text", T.StringType())])
    return df.select(id_column, ids_column).mapInArrow(run, schema)


DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def round_trip_digests(df: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every document in one pass and keep digests of both.

    A null text counts as empty: it has the end id alone and decodes to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, encoder = _model(model)
        decimal = np.array([f"{i} ".encode() for i in range(len(pieces.raw))], object)
        end = f"{pieces.end_id}".encode()
        for batch in batches:
            for first, ids, offsets in encoder.blocks(prepared(batch.column(1))):
                rows = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(rows)),
                        pa.array(np.diff(offsets) + 1),
                        pa.array([hashlib.sha256(b"".join(decimal[r]) + end).hexdigest() for r in rows], pa.string()),
                        pa.array([hashlib.sha256(pieces.decode(r).encode()).hexdigest() for r in rows], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, DIGESTS)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document; one row of counts and digests each."""
    return round_trip_digests(spark.read.parquet(table_path(data_dir, "documents")), read_model(model_path))
