"""Score texts for toxicity with a factorization machine over hashed terms.

Each term of a text has a weight, and a short vector whose products with the
vectors of the text's other terms weigh pairs: an insult next to a mention of a
group counts for more than the two apart.  The machine learns from a bounded
sample of labelled documents; scoring streams over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landed import table_path
from .text_arrays import span_hashes, text_blocks, words

BITS = 18
FACTORS = 4

#: Labelled documents to learn from at most, chosen by a hash of their ids.
MOST_LABELLED = 12_000

#: Documents of the sample that must share a term for it to count.
LEAST_DOCUMENTS = 4

#: Standard deviations by which a term's toxic documents must differ from chance for it to count.
LEAST_EVIDENCE = 4.0

#: Bytes of a word's beginning that are terms too, for languages that inflect and compound.
PREFIXES = (5, 6, 7)

REJECT_FROM = 0.7

#: Letters, and all bytes of characters outside ASCII.
IN_TERM = np.array([chr(b).isascii() and chr(b).isalpha() or b >= 0x80 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def text_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, terms, bounds)`` for runs of texts; text ``i`` has the distinct ``terms[bounds[i]:bounds[i + 1]]``."""
    for first, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, text = words(data, offsets, IN_TERM)
        own = text.astype(np.uint64) << np.uint64(BITS)
        spans = [ends, *(np.minimum(starts + size, ends) for size in PREFIXES)]
        found = np.unique(np.concatenate([own | (span_hashes(data, starts, stops) >> np.uint64(64 - BITS)) for stops in spans]))
        bounds = np.searchsorted(found, np.arange(len(offsets), dtype=np.uint64) << np.uint64(BITS))
        yield first, (found & np.uint64((1 << BITS) - 1)).astype(np.int64), bounds


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of rows between bounds, zero where there are none."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class FactorizationMachine:
    """A bias, a weight for each hashed term and a vector for each."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        vectors = self.factors[terms]
        pairs = (_sums(vectors, bounds) ** 2 - _sums(vectors**2, bounds)).sum(axis=1) / 2
        return self.bias + _sums(self.weights[terms], bounds) + pairs

    def score(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(terms, bounds), -35, 35)))


def fit(texts: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 128, rate: float = 0.1, decay: float = 1e-4) -> FactorizationMachine:
    """Fit by adaptive gradient steps on the logistic loss; ``texts`` are arrays of distinct hashed terms.

    With one kind of label only, or none, every score is the smoothed share of toxic labels.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    machine = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(1 << BITS), np.zeros((1 << BITS, FACTORS)))
    if len(labels) == 0 or labels.min() == labels.max():
        return machine
    all_terms, all_labels = np.concatenate(texts), np.repeat(labels, [len(t) for t in texts])
    times = np.bincount(all_terms, minlength=1 << BITS)
    surprise = np.bincount(all_terms, all_labels - share, minlength=1 << BITS) / np.sqrt(np.maximum(times, 1) * share * (1 - share))
    common = (times >= LEAST_DOCUMENTS) & (np.abs(surprise) >= LEAST_EVIDENCE)
    texts = [t[common[t]] for t in texts]
    rng = np.random.default_rng(0)
    machine.factors[common] = rng.normal(0, 0.01, (int(common.sum()), FACTORS))
    seen_w, seen_v = np.full(1 << BITS, 1e-8), np.full((1 << BITS, FACTORS), 1e-8)
    for _ in range(steps):
        chosen = rng.integers(0, len(texts), batch)
        own = [texts[i] for i in chosen]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in own])])
        terms = np.concatenate(own)
        error = machine.score(terms, bounds) - labels[chosen]
        machine.bias -= rate * error.mean()
        if not len(terms):
            continue
        vectors, each = machine.factors[terms], np.repeat(error, np.diff(bounds))
        slope_v = each[:, None] * (np.repeat(_sums(vectors, bounds), np.diff(bounds), axis=0) - vectors)
        distinct, place = np.unique(terms, return_inverse=True)
        for values, seen, slope in ((machine.weights, seen_w, each), (machine.factors, seen_v, slope_v)):
            columns = slope.reshape(len(terms), -1).T
            total = np.stack([np.bincount(place, c, len(distinct)) for c in columns], axis=1).reshape(len(distinct), *values.shape[1:])
            total = total / batch + decay * values[distinct]
            seen[distinct] += total**2
            values[distinct] -= rate * total / np.sqrt(seen[distinct])
    return machine


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: a third, by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> FactorizationMachine:
    """Fit on at most ``most`` labelled documents that are not held out; null labels are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, terms, bounds in text_terms(batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], ["toxic", "terms"])

    usable = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # Broadcast: no more than `most` pairs of numbers.
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text").mapInArrow(run, "toxic int, terms array<int>").toArrow()
    lists = found["terms"].combine_chunks()
    flat, offsets = (lists.flatten().to_numpy(), lists.offsets.to_numpy()) if len(lists) else (np.zeros(0, np.int64), np.zeros(1, np.int64))
    flat, order = flat.astype(np.int64), np.lexsort((np.diff(offsets), np.add.reduceat(np.append(flat, 0), offsets[:-1]) if len(lists) else []))
    texts = [flat[offsets[i] : offsets[i + 1]] for i in order]  # in an order that does not depend on how tasks finish
    return fit(texts, found["toxic"].to_numpy()[order].astype(float))


SCORES = "doc_id long, held_out boolean, score double, predicted int"


def score(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """One row per document; a null text counts as empty and gets the score of a text without known terms."""
    shared = docs.sparkSession.sparkContext.broadcast((machine.bias, machine.weights.astype(np.float32), machine.factors.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = FactorizationMachine(*shared.value)
        for batch in batches:
            for first, terms, bounds in text_terms(batch.column(2)):
                scores = own.score(terms, bounds)
                keys = [batch.column(i).slice(first, len(scores)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(scores), pa.array((scores >= REJECT_FROM).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"]
                )

    return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(run, SCORES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learnt from the labels that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score(docs, learn(docs, spark.read.parquet(table_path(data_dir, "labels"))))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not rejected as toxic, with all their columns and repeated rows."""
    machine = learn(docs, spark.read.parquet(table_path(data_dir, "labels")))
    shared = spark.sparkContext.broadcast((machine.bias, machine.weights.astype(np.float32), machine.factors.astype(np.float32)))

    @F.arrow_udf("boolean")
    def accepted(texts: pa.Array) -> pa.Array:
        own = FactorizationMachine(*shared.value)
        return pa.array(np.concatenate([np.zeros(0), *(own.score(terms, bounds) for _, terms, bounds in text_terms(texts))]) < REJECT_FROM)

    return docs.filter(accepted("text"))
