"""Cluster vectors around centroids, reading few of them whole.

Lloyd's rounds in exact whole numbers over a vector-approximation file.  Every vector is
stored twice: whole, and as the cell of each component, a few bits each.  A round reads
the cells only.  Tables tell for every centroid, dimension and cell the least and most that
the dimension can add to the distance; their sums are intervals, and where the interval of one
centroid ends before all others begin, the vector belongs there.  Only vectors whose
intervals overlap, or that change their cluster, are read whole.

No assignment is stored: a round compares the cells with the centroids of the round before as
well, and moves the sums of the clusters by the vectors that changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.landed import table_path
from .components import merged

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024

#: Bits of a cell number.
BITS = 7

#: Components from this size on are no data: squared distances would leave 64 bits.
TOO_LARGE = 2.0**17

ASSIGNED = "vec_id long, cluster int, distance long"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)`` with ``x`` in whole numbers, for vectors of 64 finite components, none of them null or huge."""
    valid = (F.size("embedding") == DIMENSIONS) & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    return vectors.filter(valid).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), DIMENSIONS)


def _to_cells(lowest: np.ndarray, width: np.ndarray) -> Callable:
    """Name the cell of each component: the range of a dimension is cut into equal parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch["x"]) - lowest) // width).astype(np.uint8)
            yield pa.record_batch([*batch.columns, pa.array([row.tobytes() for row in cells], pa.binary())], [*batch.schema.names, "cells"])

    return run


class Bounds:
    """Tables of what each cell adds at least and at most to the distance from each centroid.

    The square of the vector itself adds the same to all distances and is left out, which keeps the intervals short.
    """

    def __init__(self, centroids: np.ndarray, lowest: np.ndarray, width: np.ndarray):
        first = lowest[:, None] + np.arange(1 << BITS) * width[:, None]
        ends = np.stack([first, first + width[:, None] - 1])
        sides = (centroids**2)[:, None, :, None] - 2 * centroids[:, None, :, None] * ends
        self.least, self.most = sides.min(axis=1), sides.max(axis=1)

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """Which centroids may be nearest to each vector."""
        dimension = np.arange(DIMENSIONS)
        least = np.stack([table[dimension, cells].sum(axis=1) for table in self.least], axis=1)
        most = np.stack([table[dimension, cells].sum(axis=1) for table in self.most], axis=1)
        return least <= most.min(axis=1, keepdims=True)


def _cells(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), DIMENSIONS)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid, the smaller one of a tie, and its squared distance."""
    distances = np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    return distances.argmin(axis=1), distances.min(axis=1)


def _to_read(before: Bounds, after: Bounds) -> Callable:
    """Rows whose cluster the cells do not settle, or that went to another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = _cells(batch["cells"])
                old, new = before.candidates(cells), after.candidates(cells)
                settled = (old.sum(axis=1) == 1) & (old == new).all(axis=1)
                yield batch.select(["row"]).filter(pa.array(~settled))

    return run


def _moves(before: np.ndarray | None, after: np.ndarray) -> Callable:
    """What vectors that are read whole add to each cluster and take from the one they leave: ``(cluster, size, sums)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(after), DIMENSIONS + 1), np.int64)
        for batch in batches:
            x = _matrix(batch["x"])
            counted = np.column_stack([np.ones(len(x), np.int64), x])
            np.add.at(total, nearest(x, after)[0], counted)
            if before is not None:
                np.subtract.at(total, nearest(x, before)[0], counted)
        yield pa.record_batch({"cluster": pa.array(range(len(after)), pa.int32()), "sums": pa.array(total.tolist(), pa.list_(pa.int64()))})

    return run


def _sums(moves: DataFrame, clusters: int) -> np.ndarray:
    """Sizes and component sums of the clusters; Spark adds up, the driver gets one number for each cluster and dimension."""
    each = moves.select("cluster", F.posexplode("sums").alias("dimension", "value"))
    total = np.zeros((clusters, DIMENSIONS + 1), np.int64)
    for row in each.groupBy("cluster", "dimension").agg(F.sum("value").alias("value")).collect():
        total[row.cluster, row.dimension] = row.value
    return total


def _assigned(centroids: np.ndarray, bounds: Bounds) -> Callable:
    """Cluster and squared distance of every vector; where the cells settle the cluster, only its distance is taken."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, may_be = _matrix(batch["x"]), bounds.candidates(_cells(batch["cells"]))
                cluster, open_ = may_be.argmax(axis=1), may_be.sum(axis=1) > 1
                cluster[open_] = nearest(x[open_], centroids)[0]
                distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.record_batch({"vec_id": batch["vec_id"], "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    return run


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 3) -> np.ndarray:
    """The vectors whose hashed id comes first, in that order."""
    order: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return np.array([r.x for r in vectors.orderBy(order, "x").limit(clusters).collect()], np.int64).reshape(-1, DIMENSIONS)


def cluster_vectors(vectors: DataFrame, folder: str, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for every usable row of ``vectors (vec_id, embedding)``, and the centroids.

    Distances are squared, in whole numbers of 1/1024.  With fewer vectors than clusters, each starts one.
    Repeated rows count as often as they stand there.  The approximation file goes to ``folder``.
    """
    spark = vectors.sparkSession
    count = vectors.count()
    merged(whole_vectors(vectors), count).write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")
    centroids = first_centroids(whole, clusters)
    if not len(centroids):
        return spark.createDataFrame([], ASSIGNED), centroids
    ends = whole.agg(*[f(F.col("x")[i]) for f in (F.min, F.max) for i in range(DIMENSIONS)]).first()
    lowest, highest = np.array(ends, np.int64).reshape(2, DIMENSIONS)
    width = (highest - lowest) // (1 << BITS) + 1

    numbered = whole.withColumn("row", F.monotonically_increasing_id())
    numbered.mapInArrow(_to_cells(lowest, width), "vec_id long, x array<long>, row long, cells binary").write.parquet(f"{folder}/approximated")
    stored = spark.read.parquet(f"{folder}/approximated")
    cells, full = stored.select("row", "cells"), stored.select("row", "x")
    moved, before, total = full, None, np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
    for _ in range(rounds):
        if before is not None:
            unsettled = cells.mapInArrow(_to_read(Bounds(before, lowest, width), Bounds(centroids, lowest, width)), "row long")
            moved = merged(full.join(unsettled, "row", "left_semi"), count)
        total += _sums(moved.select("x").mapInArrow(_moves(before, centroids), "cluster int, sums array<long>"), len(centroids))
        before, sizes = centroids, total[:, :1]
        centroids = np.where(sizes > 0, total[:, 1:] // np.maximum(sizes, 1), centroids)
        if (centroids == before).all():
            break
    found = stored.select("vec_id", "x", "cells").mapInArrow(_assigned(centroids, Bounds(centroids, lowest, width)), ASSIGNED)
    return found, centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, its squared distance and the sums of those, and a digest of the centroid."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    found, centroids = cluster_vectors(vectors, work_dir(spark, "clusters"))
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    known = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.crossJoin(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
    return found.join(inertia, "cluster").join(known, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
