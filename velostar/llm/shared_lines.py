"""Remove lines that many documents share, from a corpus that grows and shrinks.

A ``LineIndex`` counts for every line how many documents hold it.  Documents can be
added and taken out again, and the lines to drop are always those of the present
corpus: a line comes back once too few documents are left that share it.

The counts are a table with a row per distinct line, too large to look up every line of
every text in it.  So each shard of the lines also has a cuckoo filter of those that are
shared; filters forget lines as well as learn them, and so follow the counts.  Lines meet
the filter of their shard in one sorted pass, and only what passes it is checked by count.
The lines of a shard are dealt to several tasks, as one line may stand in a third of all documents.

Lines are compared without white space at both ends and with A to Z in lower case.
Empty lines are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root, work_dir
from ..sources.landed import table_path
from ..warehouse import Warehouse
from .cuckoo import CuckooFilter

#: Documents that must hold a line for it to be dropped.
LEAST_DOCUMENTS = 10

#: Filters of an index, and tasks that the lines of one filter are dealt to.
SHARDS = 256
DEALS = 16

WHITE = b" \t\n\v\f\r"

#: The stored index: rows with a key hold its count, rows without one a shard's filter.
INDEX_SCHEMA = "shard int, key binary, documents long, filter binary"


def _keys(text: bytes | None) -> list[bytes]:
    """A 16-byte name for each line of a text; empty for an empty line."""
    lines = (line.strip(WHITE) for line in (text or b"").lower().split(b"\n"))
    return [line and blake2b(line, digest_size=16).digest() for line in lines]


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
            found = [set(_keys(text)) - {b""} for text in part["text"].cast(pa.binary()).to_pylist()]
            ids = np.repeat(part["doc_id"].to_numpy(), [len(keys) for keys in found])
            yield pa.record_batch({"doc_id": ids, "key": pa.array([key for keys in found for key in keys], pa.binary())})


def line_keys(docs: DataFrame) -> DataFrame:
    """``(doc_id, shard, key)`` for each different line of each document that is not empty."""
    found = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text").mapInArrow(_line_keys, "doc_id long, key binary")
    return found.select("doc_id", F.pmod(F.xxhash64("key"), F.lit(SHARDS)).cast("int").alias("shard"), "key")


def _hashes(keys: pa.Array) -> np.ndarray:
    """The 32 bits of each key that filters know."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint32)[::4]


def _new_filter(old: pa.Table, changes: pa.Table) -> pa.Table:
    """The filter of one shard after some lines became shared and others ceased to be."""
    lines = CuckooFilter(next(iter(old["filter"].to_pylist()), None))
    lines.remove(_hashes(changes.filter(pc.invert(changes["shared"]))["key"]))
    lines.add(_hashes(changes.filter(changes["shared"])["key"]))
    shard = (old if len(old) else changes)["shard"][:1]
    return pa.table({"shard": shard, "filter": pa.array([lines.to_bytes()], pa.binary())})


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that the filter of their shard holds; each filter stands before its lines."""
    shard, known = -1, CuckooFilter()
    for batch in batches:
        shards, filters = batch["shard"].to_numpy(), np.flatnonzero(batch["filter"].is_valid())
        edges = np.unique(np.concatenate([filters, np.flatnonzero(np.diff(shards, prepend=shards[:1])), [0, len(batch)]]))
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            if batch["filter"][start].is_valid:
                shard, known = shards[start], CuckooFilter(batch["filter"][start].as_py())
                start += 1
            lines = batch.slice(start, stop - start).select(["doc_id", "key"])
            if len(lines) and shards[start] == shard:
                yield lines.filter(pa.array(known.holds(_hashes(lines["key"]))))


class LineIndex:
    """How many documents hold each line, stored in ``folder``; every change is one new version of it.

    ``docs`` are tables with ``doc_id`` and ``text``.  Every row counts as a document, a repeated one again.
    A change that is interrupted leaves the index as it was.
    """

    def __init__(self, spark: SparkSession, folder: str, least: int = LEAST_DOCUMENTS):
        checkpoint_root(spark)
        self.least = least
        self.tables = Warehouse(spark, folder)
        self.tables.declare("lines", spark.createDataFrame([], INDEX_SCHEMA).schema)
        self.tables.create("lines")

    @property
    def counts(self) -> DataFrame:
        """``(shard, key, documents)`` of every line of the corpus."""
        return self.tables.read("lines").filter("key is not null").drop("filter")

    @property
    def filters(self) -> DataFrame:
        """``(shard, filter)``: the lines that are shared by enough documents."""
        return self.tables.read("lines").filter("filter is not null").select("shard", "filter")

    def add(self, docs: DataFrame) -> None:
        self._change(docs, 1)

    def remove(self, docs: DataFrame) -> None:
        """Take documents out that were added before, with the same texts."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> None:
        changes = line_keys(docs).groupBy("shard", "key").agg((F.count("*") * sign).alias("change"))
        both = self.counts.withColumn("change", F.lit(0)).unionByName(changes.withColumn("documents", F.lit(0)))
        counts = both.groupBy("shard", "key").agg(F.sum("documents").alias("before"), F.sum(F.col("documents") + F.col("change")).alias("documents")).checkpoint()
        shared = F.col("documents") >= self.least
        turned = counts.filter((F.col("before") >= self.least) != shared).select("shard", "key", shared.alias("shared"))
        filters = self.filters.groupBy("shard").cogroup(turned.groupBy("shard")).applyInArrow(_new_filter, "shard int, filter binary")
        self.tables.replace("lines", counts.filter("documents > 0").drop("before").unionByName(filters, allowMissingColumns=True))

    def shared_lines(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, keys)`` for documents with lines that enough documents of the index share."""
        deal, every = F.pmod(F.xxhash64("doc_id"), F.lit(DEALS)), F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1)).cast("array<long>"))
        met = line_keys(docs).withColumn("deal", deal).unionByName(self.filters.withColumn("deal", every), allowMissingColumns=True)
        met = met.repartition("shard", "deal").sortWithinPartitions("shard", "deal", F.col("filter").isNull())
        found = met.drop("deal").mapInArrow(_screen, "doc_id long, key binary").withColumn("deal", deal).checkpoint()
        # Few lines pass a filter by chance: those are told apart by their count and taken out again.
        chance = found.select("key").distinct().join(self.counts.filter(F.col("documents") >= self.least), "key", "left_anti")
        return found.join(chance.withColumn("deal", every), ["key", "deal"], "left_anti").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))

    def without_shared_lines(self, docs: DataFrame) -> DataFrame:
        """``docs`` with all their columns, less the shared lines of ``text``, and ``cut (n_lines, n_dropped)``.

        A null text is one empty line and becomes an empty text.
        """
        shared = self.shared_lines(docs).select(F.col("doc_id").alias("_id"), F.col("keys").alias("_keys"))
        row = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"), F.struct("*").alias("_row"))
        cut = row.join(shared, "_id", "left").withColumn("_cut", _cut(F.col("_row.text"), F.col("_keys")))
        columns = [F.col("_cut.text").alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]
        return cut.select(*columns, F.struct("_cut.n_lines", "_cut.n_dropped").alias("cut"))


@F.arrow_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
    """Each text without the lines that have one of its keys, and how many lines there were and went."""
    rows = []
    for text, drop in zip(texts.cast(pa.binary()), keys, strict=True):
        text, drop = text.as_py() or b"", set(drop.as_py() or ())
        lines = text.split(b"\n")
        kept = [line for line, key in zip(lines, _keys(text), strict=True) if key not in drop] if drop else lines
        rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
    text, n_lines, n_dropped = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(text, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    index = LineIndex(spark, work_dir(spark, "lines"))
    index.add(docs)
    return index.without_shared_lines(docs).select("doc_id", "cut.*", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
