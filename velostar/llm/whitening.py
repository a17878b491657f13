"""Whiten vectors: turn them so that their components are uncorrelated and of variance one.

The centred vectors are never multiplied with each other, which would lose half the digits.
Each task reduces its rows to a triangle by QR, triangles are stacked and reduced again
until one is left, and its singular values and directions are those of all rows.
``bidiagonal`` finds them.  Only sums and that last triangle reach the driver; their
size depends on the number of components, not of vectors.

Vectors are taken in whole numbers, so that sums and means are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landed import table_path
from .bidiagonal import singular_directions

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8

#: Entries from this size on are no data: sums of them would leave 64 bits.
TOO_LARGE = 2.0**17

#: Triangles that one task stacks and reduces.
STACKED = 32

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of vectors without null, non-finite or huge entries, in the length that most of them have."""
    valid = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).filter(valid)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.filter(F.size("embedding") == (lengths.length if lengths else 0)).filter(F.size("embedding") > 0)


def _whole(column: pa.Array) -> np.ndarray:
    return np.floor(SCALE * column.flatten().to_numpy().reshape(len(column), -1)).astype(np.int64) + OFFSET


def _totals(per_batch: Callable[[np.ndarray], np.ndarray], kind: str) -> Callable:
    """A task that adds up what ``per_batch`` makes of its vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = per_batch(_whole(batch["embedding"]))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"total": pa.array([total.tolist()], pa.list_(pa.type_for_alias(kind)))})

    return run


def _added(vectors: DataFrame, per_batch: Callable[[np.ndarray], np.ndarray], kind: str = "int64") -> list:
    """Sums over all vectors, added up by Spark; as many numbers as ``per_batch`` returns."""
    totals = vectors.mapInArrow(_totals(per_batch, kind), f"total array<{'long' if kind == 'int64' else 'double'}>")
    each = totals.select(F.posexplode("total").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    return [row.value for row in sorted(each.collect())]


@dataclass(frozen=True)
class Centre:
    """The mean of ``n`` vectors in whole numbers: ``whole + rest / n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The squared length of ``n`` times each centred vector; null where it leaves 64 bits."""
        fits = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2 < 2.0**62
        apart = np.where(fits[:, None], x - self.whole, 0) * self.n - self.rest
        return pa.array((apart**2).sum(axis=1), pa.int64(), mask=~fits)


def _triangle(rows: np.ndarray) -> np.ndarray:
    """A square triangular matrix with the same products of columns as ``rows``."""
    reduced = np.linalg.qr(rows, mode="r")
    return np.vstack([reduced, np.zeros((rows.shape[1] - len(reduced), rows.shape[1]))])


def _reduced(centre: Centre) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, len(centre.whole)))
        for batch in batches:
            if len(batch):
                triangle = _triangle(np.vstack([triangle, centre.centred(_whole(batch["embedding"]))]))
        if len(triangle):
            yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "triangle": pa.array([triangle.ravel()])})

    return run


def _stacked(table: pa.Table) -> pa.Table:
    rows = np.concatenate(table["triangle"].to_pylist())
    size = int(np.sqrt(len(rows) // len(table)))
    return pa.table({"part": table["part"][:1], "triangle": [_triangle(rows.reshape(-1, size)).ravel()]})


def triangle_of(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    schema = "part long, triangle array<double>"
    parts, triangles = vectors.rdd.getNumPartitions(), vectors.mapInArrow(_reduced(centre), schema)
    while parts > 1:
        parts = -(-parts // STACKED)
        triangles = triangles.withColumn("part", F.col("part") % parts).groupBy("part").applyInArrow(_stacked, schema)
    return np.array(triangles.first().triangle).reshape(len(centre.whole), -1)


def _projected(centre: Centre, directions: np.ndarray, explained: np.ndarray) -> Callable:
    """Every vector along every direction, in rows of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(directions)
        for batch in batches:
            if len(batch) and count:
                x = _whole(batch["embedding"])
                each = np.repeat(np.arange(len(x)), count)
                yield pa.record_batch({
                    "vec_id": batch["vec_id"].take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                    "n": np.full(len(each), centre.n),
                    "deviation": centre.deviations(x).take(pa.array(each)),
                    "whitened": (centre.centred(x) @ directions.T).ravel(),
                    "explained": np.tile(explained, len(x)),
                })

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened components of every usable row of ``vectors (vec_id, embedding)``.

    ``explained`` is a component's share of the whole variance, and ``identity_error`` how far the
    covariance of the result is from the identity.  Directions without any variance are left out, so
    there are no rows if all vectors are equal.  Repeated rows count as often as they stand there.
    """
    vectors = usable_vectors(vectors)
    n, *sums = _added(vectors, lambda x: np.append(len(x), x.sum(axis=0))) or [0]
    empty = vectors.sparkSession.createDataFrame([], f"{WHITENED}, identity_error double")
    if not n:
        return empty
    centre = Centre(n, np.array([s // n for s in sums]), np.array([s % n for s in sums]))
    triangle = triangle_of(vectors, centre)
    values, directions = singular_directions(triangle, components)
    if not len(values):
        return empty
    scaled, explained = directions / np.sqrt(values / n)[:, None], values / (triangle**2).sum()

    def moments(x: np.ndarray) -> np.ndarray:
        white = centre.centred(x) @ scaled.T
        return np.append(white.sum(axis=0), white.T @ white)

    moment = np.array(_added(vectors, moments, "double")) / n
    mean, products = moment[: len(values)], moment[len(values) :].reshape(len(values), -1)
    error = np.abs(products - np.outer(mean, mean) - np.eye(len(values))).max()
    return vectors.mapInArrow(_projected(centre, scaled, explained), WHITENED).withColumn("identity_error", F.lit(float(error)))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the eight directions in which all of them vary most."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
