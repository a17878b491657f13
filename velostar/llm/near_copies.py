"""Group near-copies of documents with MinHash bands, odd sketches and exact checks.

Documents are sets of word shingles.  Equal sets are grouped by a digest first.
One document of each set goes on: MinHash values in bands bring candidates
together, and an odd sketch of each set, a bitmap of the parities of its MinHash
samples, tells candidates that differ too much by counting the bits of an XOR.
What passes is compared on the full sets.

Only links between documents that aren't connected yet matter.  So each band's
documents are first compared with a few members of its largest group, which joins
most of them; only documents left outside are compared with all of their band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.landed import table_path
from .components import components, merged
from .text_arrays import mix, shingle_hashes, span_hashes, text_blocks, words

BANDS, ROWS = 32, 5

#: One-permutation MinHash samples that the odd sketch folds: a set's smallest shingle in each of so many bins.
BINS = 1 << 14
SKETCH_LONGS = 16

#: Members of a band's largest group that its other documents meet in a round.
LEADERS = 3

#: Of the leaders a document meets, the nearest two are compared with it, in two rounds; at last all that are left.
ROUNDS = (2, 2, None)

IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
MULTIPLIERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Likeness:
    """Near-copies share at least ``percent`` of all their runs of ``words`` words."""

    words: int = 5
    percent: int = 80


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield ``(first row, sets)`` for runs of texts; a set is a sorted array of distinct shingle hashes."""
    for first, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, text = words(data, offsets, IN_WORD)
        shingles, owner = shingle_hashes(span_hashes(data, starts, ends), text, size)
        yield first, [np.unique(s) for s in np.split(shingles, np.searchsorted(owner, np.arange(1, len(offsets) - 1)))]


def _bands(shingles: np.ndarray) -> np.ndarray:
    """A key for each band of MinHash values."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[at : at + 2048, None] * MULTIPLIERS).min(axis=0))
    rows = mix(least + np.arange(BANDS * ROWS, dtype=np.uint64)).reshape(BANDS, ROWS)
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the samples that fall on each bit; the samples are the least shingles of ``BINS`` bins."""
    bins = shingles >> np.uint64(64 - BINS.bit_length() + 1)
    samples = shingles[np.append(True, bins[1:] != bins[:-1])]
    odd = np.bincount((mix(samples) % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


SKETCHES = "doc_id long, size int, left long, right long, bands array<long>, sketch array<long>"


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), size):
                sums = [[np.sum(mix(s ^ np.uint64(salt)), dtype=np.uint64) for s in sets] for salt in (1, 2)]
                lists = [
                    pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate([f(s) for s in full]).view(np.int64)), n).cast(pa.list_(pa.int64()))
                    for full in [[s if len(s) else np.zeros(1, np.uint64) for s in sets]]
                    for f, n in ((_bands, BANDS), (_odd_sketch, SKETCH_LONGS))
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(map(len, sets), pa.int32()), *(pa.array(np.array(s, np.uint64).view(np.int64)) for s in sums), *lists],
                    ["doc_id", "size", "left", "right", "bands", "sketch"],
                )

    return run


def _confirm(like: Likeness):
    """Of candidate pairs with both texts, those whose full sets are alike enough."""

    def sets(column: pa.Array) -> list[np.ndarray]:
        return [s for _, part in shingle_sets(column, like.words) for s in part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for left, right in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
                common = len(np.intersect1d(left, right, assume_unique=True))
                alike.append(100 * common >= like.percent * (len(left) + len(right) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return run


def _differing_bits() -> Column:
    """Bits in which the odd sketches of ``x`` and ``y`` differ: at most one for each sample that does."""
    return sum((F.bit_count(F.get("x.sketch", F.lit(i)).bitwiseXOR(F.get("y.sketch", F.lit(i)))) for i in range(SKETCH_LONGS)), F.lit(0))


def _allowed_bits(like: Likeness) -> Column:
    """The most bits in which the sketches of near-copies ``x`` and ``y`` differ.

    Near-copies with ``n`` shingles together differ in (100 - p) / (100 + p) of n; a
    differing shingle can also uncover a common one in its bin, which the rest allows for.
    """
    total = F.col("x.size") + F.col("y.size")
    differing = total * ((100 - like.percent) / (100 + like.percent))
    uncovered = differing * F.least(total / (2.0 * BINS), F.lit(1.0))
    return differing + uncovered + 6 * F.sqrt(uncovered) + 1


def group(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the smallest id that links lead to, itself included.

    A text without words, or null, has no shingles and no links; one with fewer
    words than a shingle has one shingle of all of them.  Document ids must be unique.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = texts.mapInArrow(_sketches(like.words), SKETCHES).checkpoint()
    digest = ["size", "left", "right"]
    sets = sketches.filter("size > 0").groupBy(*digest).agg(F.min("doc_id").alias("first"))
    keys = sketches.join(sets.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("docs")).filter("docs > 1").select("band")
    bands = keys.join(shared, "band").checkpoint()

    rows = bands.count()
    bands = merged(bands, rows)
    ids = merged(bands.select("doc_id").distinct(), rows).checkpoint()
    known = texts.join(ids, "doc_id").checkpoint()
    marks = merged(sketches.join(ids, "doc_id").select("doc_id", "size", "sketch"), rows).checkpoint()
    groups = ids.withColumn("part", F.col("doc_id"))

    for nearest in ROUNDS:
        placed = merged(bands.join(groups, "doc_id"), rows)
        some = [F.min_by("doc_id", F.xxhash64("doc_id", "band", F.lit(i))) for i in range(LEADERS)]
        parts = merged(placed.groupBy("band", "part").agg(F.count("*").alias("docs"), F.array_distinct(F.array(*some)).alias("leaders")), rows)
        largest = parts.groupBy("band").agg(F.max(F.struct("docs", F.xxhash64("band", "part"), "part", "leaders")).alias("top"), F.count("*").alias("parts")).filter("parts > 1")
        outside = merged(placed.join(largest, "band").filter("part != top.part"), rows)
        if nearest:
            met = outside.select(F.col("doc_id").alias("one"), F.explode("top.leaders").alias("other")).distinct().transform(merged, rows)
            close = merged(met.join(marks.alias("x"), F.col("one") == F.col("x.doc_id")), rows).join(marks.alias("y"), F.col("other") == F.col("y.doc_id"))
            close = close.filter(_differing_bits() <= _allowed_bits(like)).select(F.col("x.doc_id").alias("doc_id"), "other", _differing_bits().alias("bits"))
            by_bits = Window.partitionBy("doc_id").orderBy("bits", "other")
            close = close.withColumn("place", F.row_number().over(by_bits)).filter(F.col("place") <= nearest)
        else:
            left = outside.select("band", "doc_id", "part").join(marks, "doc_id").alias("x")
            right = placed.join(largest.select("band"), "band").join(marks, "doc_id").alias("y")
            apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.part") != F.col("y.part"))
            close = left.join(right, apart & (_differing_bits() <= _allowed_bits(like)))
            close = close.select(F.col("x.doc_id").alias("doc_id"), F.col("y.doc_id").alias("other"))
        pairs = close.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
        pairs = merged(merged(pairs, rows).distinct(), rows)
        left, right = (known.select(F.col("doc_id").alias(key), F.col("text").alias(f"text_{key}")) for key in ("a", "b"))
        links = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirm(like), "a long, b long").checkpoint()
        if links.isEmpty():
            continue
        ends = (groups.select(F.col("doc_id").alias(key), F.col("part").alias(f"part_{key}")) for key in ("a", "b"))
        joined = components(links.join(next(ends), "a").join(next(ends), "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b")).distinct())
        groups = groups.join(joined, groups["part"] == joined["id"], "left").select("doc_id", F.coalesce("component", "part").alias("part")).transform(merged, rows).checkpoint()

    whole = sets.join(groups, sets["first"] == groups["doc_id"], "left").select(*digest, F.coalesce("part", "first").alias("component"))
    return sketches.select("doc_id", *digest).join(whole, digest, "left").select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words; the first of each is kept."""
    found = group(spark.read.parquet(table_path(data_dir, "documents")), Likeness(words=3, percent=85))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def one_per_id(docs: DataFrame) -> DataFrame:
    """The documents with one row for each id: of several, the first in the order of their text and columns.

    Only rows whose id is repeated are shuffled.
    """
    checkpoint_root(docs.sparkSession)
    again = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1 and doc_id is not null").select("doc_id").checkpoint()
    if again.isEmpty():
        return docs
    row = F.struct("text", *[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    first = docs.join(again, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(row).alias("row")).select("row.*")
    return docs.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(first)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near-copies: the one with the smallest id stays of each group.

    A document that is listed more than once is kept once, so ids are unique afterwards.
    """
    docs = one_per_id(docs)
    copies = group(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
