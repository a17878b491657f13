"""Find long byte strings that occur more than once in a corpus, by prefix doubling.

A position's rank for prefix length 2L follows from the ranks at the position and
L bytes later.  Ranks here are 64-bit names of the prefix itself, so each
document doubles its own names, and only the comparing of names needs Spark:

1. Windows of the full length that share a sampled position form a run.  The
   sampled position is the smallest name in reach, so equal windows sample at
   the same place.  Spark sorts runs by the name of the half-length prefix
   there; a run with a name of its own has no repeated window and is done.
2. Runs left over are ranked again by the name of everything their windows
   cover.  Equal ones are repeated throughout.
3. Only where equal prefixes go on differently, at the ends of repeated
   passages, single windows are ranked at the full length.

Exact copies, near copies and shared passages thus cost a row per run, not per byte.

Windows of words are found in the same way, with the hashes of words in place of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.landed import table_path
from .near_copies import IN_WORD
from .text_arrays import BASE, INVERSE, mix, span_hashes, text_blocks, words

#: Bytes or words whose windows are named at a time; a longer text is taken in steps.
STEP = 1 << 20

#: Documents that are cut at a time, so that a worker holds few texts besides those it was sent.
CUT_ROWS = 512

#: Repeated passages of so many words are cut from a corpus.
PASSAGE_WORDS = 51

BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def _join(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Names of strings from the names of two parts of ``size`` bytes that cover them."""
    out = left * BASE + right * INVERSE + np.uint64(size)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def word_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like ``text_blocks``, with a hash for each word between white space instead of bytes."""
    for first, data, offsets in text_blocks(column):
        starts, ends, text = words(data, offsets, IN_WORD)
        yield first, span_hashes(data, starts, ends), np.searchsorted(text, np.arange(len(offsets)))


class Doubling:
    """Names of all runs of half and full window length in ``data``, bytes or hashes of words."""

    def __init__(self, data: np.ndarray, length: int):
        self.length = length
        self.half = 1 << ((length - 1).bit_length() - 1)
        self.reach = length - self.half + 1
        names, size = BYTE_NAMES[data] if data.dtype == np.uint8 else data, 1
        self.grams = names
        while size < self.half:
            names = _join(names[:-size], names[size:], size)
            size *= 2
            if size <= 16:
                self.grams = names
        self.halves = names
        self.windows = _join(names[: len(data) - length + 1], names[length - self.half :], length)

    def samples(self) -> np.ndarray:
        """For each window the position with the smallest name among those whose half-length prefix lies in it."""
        keys = (self.grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(self.grams), dtype=np.uint64)
        size = 1
        while size * 2 <= self.reach:
            keys = np.minimum(keys[:-size], keys[size:])
            size *= 2
        rest, count = self.reach - size, len(self.windows)
        return (np.minimum(keys[:count], keys[rest : rest + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _word_starts(data: np.ndarray, length: int) -> np.ndarray:
    """How many words start in each window of ``length`` bytes after its first byte."""
    inside = IN_WORD[data]
    starts = np.cumsum(np.append(0, inside[1:] & ~inside[:-1]))
    return starts[length - 1 :] - starts[: len(data) - length + 1]


def _steps(data: np.ndarray, offsets: np.ndarray, length: int, most_words: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first byte, bytes, text of each window or -1)`` so that every window falls in one step.

    Windows in which more than ``most_words`` words start count as part of no text.
    """
    for at in range(0, max(len(data) - length + 1, 0), STEP):
        part = data[at : at + STEP + length - 1]
        place = np.arange(at, at + len(part) - length + 1)
        text = np.searchsorted(offsets, place, "right") - 1
        text[place + length > offsets[text + 1]] = -1
        if most_words is not None:
            text[_word_starts(part, length) > most_words] = -1
        yield at, part, text


RUNS = "doc_id long, start int, windows int, prefix long, whole long"


Blocks = Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def _runs(length: int, blocks: Blocks, most_words: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in blocks(batch.column(1)):
                for at, part, text in _steps(data, offsets, length, most_words):
                    names = Doubling(part, length)
                    sample = names.samples()
                    edge = np.append(True, (sample[1:] != sample[:-1]) | (text[1:] != text[:-1]))
                    starts = np.flatnonzero(edge)
                    ends = np.append(starts[1:], len(text)) - 1
                    real = text[starts] >= 0
                    starts, ends = starts[real], ends[real]
                    place = np.uint64(1) + (ends - starts).astype(np.uint64) * np.uint64(length) + (sample[starts] - starts).astype(np.uint64)
                    whole = _join(_join(names.windows[starts], names.windows[ends], 1), place, 2)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[first + text[starts]]),
                            pa.array((at + starts - offsets[text[starts]]).astype(np.int32)),
                            pa.array((ends - starts + 1).astype(np.int32)),
                            pa.array(names.halves[sample[starts]].view(np.int64)),
                            pa.array(whole.view(np.int64)),
                        ],
                        ["doc_id", "start", "windows", "prefix", "whole"],
                    )

    return run


WINDOWS = "doc_id long, start int, open boolean, name long"


def _windows(length: int, blocks: Blocks):
    """Full-length names of the windows of unsettled runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column(0).to_numpy(), batch.column(2)
            for first, data, offsets in blocks(batch.column(1)):
                own = runs.slice(first, len(offsets) - 1)
                text = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
                starts, counts, unsettled = (c.to_numpy(zero_copy_only=False) for c in own.flatten().flatten())
                places = np.repeat(starts + offsets[text], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                owner, flags = np.repeat(text, counts), np.repeat(unsettled, counts)
                for at, part, _ in _steps(data, offsets, length):
                    here = (places >= at) & (places < at + STEP)
                    if here.any():
                        names = Doubling(part, length).windows[places[here] - at]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(ids[first + owner[here]]),
                                pa.array((places[here] - offsets[owner[here]]).astype(np.int32)),
                                pa.array(flags[here]),
                                pa.array(names.view(np.int64)),
                            ],
                            ["doc_id", "start", "open", "name"],
                        )

    return run


def _texts(docs: DataFrame) -> DataFrame:
    """Ids and texts.  All joins by id start from these rows, so that Spark can shuffle them once for several."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")


def repeated_windows(docs: DataFrame, length: int = 400, blocks: Blocks = text_blocks, most_words: int | None = None) -> DataFrame:
    """``(doc_id, runs)``: the starts of all windows of ``length`` bytes that also start anywhere else.

    ``runs`` is an array of ``(start, windows)``: a byte offset and how many
    windows in a row from there are repeated.  Documents without any are left out.
    With ``word_blocks`` windows and starts count words.  Windows of bytes in which
    more than ``most_words`` words start are passed over.
    Repeated document ids are not allowed; texts shorter than ``length`` and nulls have no window.
    """
    if length < 3:
        raise ValueError("windows of three bytes or more")
    checkpoint_root(docs.sparkSession)
    texts = _texts(docs)
    same_prefix, same_whole = Window.partitionBy("prefix"), Window.partitionBy("prefix", "whole")
    runs = (
        texts.filter(F.octet_length("text") >= length)
        .mapInArrow(_runs(length, blocks, most_words), RUNS)
        .withColumn("sharing", F.count("*").over(same_prefix))
        .filter("sharing > 1")
        .withColumn("alike", F.count("*").over(same_whole))
        .withColumn("first", F.row_number().over(same_whole.orderBy("doc_id", "start")) == 1)
        .withColumn("settled", F.col("alike") > 1)
        # Of runs that are equal throughout, one stands for all when others continue differently.
        .withColumn("compare", (F.col("alike") < F.col("sharing")) & F.col("first"))
        .select("doc_id", "start", "windows", "settled", "compare")
        .checkpoint()
    )
    unsettled = (
        runs.filter("compare").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", ~F.col("settled"))).alias("runs"))
    )
    single = (
        texts.join(unsettled, "doc_id")
        .select("doc_id", "text", "runs")
        .mapInArrow(_windows(length, blocks), WINDOWS)
        .withColumn("times", F.count("*").over(Window.partitionBy("name")))
        .filter("times > 1 and open")
    )
    found = runs.filter("settled").select("doc_id", "start", "windows").union(single.select("doc_id", "start", F.lit(1)))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def _covered(size: int, runs: pa.Array, length: int) -> np.ndarray:
    """Which of ``size`` bytes lie in a repeated window."""
    change = np.zeros(size + 1, np.int64)
    starts, counts = (c.to_numpy() for c in runs.flatten())
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + length - 1, -1)
    return np.cumsum(change[:-1]) > 0


def _each_text(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and repeated-byte marks of every row of ``(id, text, runs, ...)``."""
    runs = batch.column(2)
    for first, data, offsets in text_blocks(batch.column(1)):
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            own = runs[first + i].values
            yield data[a:b], _covered(b - a, own, length) if own is not None else np.zeros(b - a, bool)


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """The marks, with all bytes of a character marked if any is."""
    if not gone.any():
        return gone
    first = (data & 0xC0) != 0x80
    first[0] = True
    starts = np.flatnonzero(first)
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(np.append(starts, len(data))))


DIGESTS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"


def removal_digests(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: how many bytes repeated strings cover, in how many spans, a digest of the rest, and the rest.

    A null text counts as empty.  The digest is of the bytes left; ``text`` leaves out
    characters of which only some bytes are.  Rows without an id are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, gone in _each_text(batch, length):
                spans = int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum())
                text = data[~_whole_characters(data, gone)].tobytes().decode(errors="ignore")
                rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest(), text))
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], k) for k in (*[pa.int64()] * 3, *[pa.string()] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    return _texts(docs).join(repeated_windows(docs, length), "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(run, DIGESTS)


def _passage_bytes(data: np.ndarray, runs: pa.Array, length: int) -> np.ndarray:
    """Which bytes belong to repeated windows of ``length`` words, with the white space after each word."""
    starts, _, _ = words(data, np.array([0, len(data)]), IN_WORD)
    sizes = np.diff(np.concatenate([[0], starts, [len(data)]]))
    return np.repeat(np.append(False, _covered(len(starts), runs, length)), sizes)


def without_repeats(docs: DataFrame, length: int = 400, passage: int = PASSAGE_WORDS) -> DataFrame:
    """The documents without repeated passages and with ``n_chars`` set anew; other columns stay.

    Cut are all runs of ``passage`` words that occur more than once, whatever white
    space is between the words, and repeated strings of ``length`` bytes with fewer
    words, as in languages that put no spaces.  A character of which a repeated
    string covers only some bytes goes as a whole; white space that begins a cut
    stays, so that the words around it are not joined.
    """

    names = docs.columns
    at = {name: names.index(name) for name in ("doc_id", "text", "n_chars") if name in names}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(first, CUT_ROWS) for whole in batches for first in range(0, whole.num_rows, CUT_ROWS)):
            columns, texts, passages = batch.columns[:-2], [], batch.column(batch.num_columns - 1)
            for row, (data, gone) in enumerate(_each_text(batch.select([at["doc_id"], at["text"], batch.num_columns - 2]), length)):
                if (own := passages[row].values) is not None:
                    gone = gone | _passage_bytes(data, own, passage)
                if gone.any():
                    gone[1:] &= gone[:-1] | IN_WORD[data[1:]]
                    data = data[~_whole_characters(data, gone)]
                texts.append(data.tobytes().decode())
            cut = pc.or_(batch.column(batch.num_columns - 2).is_valid(), passages.is_valid())
            for name, new in (("text", pa.array(texts, pa.string())), ("n_chars", pa.array(map(len, texts), pa.int64()))):
                if name in at:
                    old = columns[at[name]]
                    columns[at[name]] = pc.if_else(cut, new.cast(old.type), old)
            yield pa.RecordBatch.from_arrays(columns, names)

    # Of a string in which one word more starts, all but the last are whole and thus a passage.
    strings = repeated_windows(docs, length, most_words=passage).select("doc_id", "runs", F.lit(None).alias("passages"))
    passages = repeated_windows(docs, passage, word_blocks).select("doc_id", F.lit(None).alias("runs"), F.col("runs").alias("passages"))
    runs = strings.union(passages).groupBy("doc_id").agg(F.max("runs").alias("runs"), F.max("passages").alias("passages")).alias("new")
    joined = docs.alias("old").join(runs, F.col("old.doc_id") == F.col("new.doc_id"), "left")
    own = [F.col(f"old.`{name}`").alias(f"c{i}") for i, name in enumerate(names)]
    return joined.select(*own, "new.runs", "new.passages").mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings of 400 bytes that repeat within or across documents, removed from each."""
    return removal_digests(spark.read.parquet(table_path(data_dir, "documents")))


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages of over 50 words that repeat."""
    return without_repeats(docs)
