"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def merged(df: DataFrame, rows: int, each: int = 250_000) -> DataFrame:
    """``df`` in a task for each ``each`` of its ``rows``, but at least one for each core.

    Every task that writes a shuffle leaves files of its own, which cost more than a few rows do.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // each)))


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for each node of ``edges (a, b)``: the smallest node reachable from it.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one, then its smaller ones.  Each round is a
    minimum per node and a join, so a node with very many edges is no task of its own.
    Edges may repeat and join a node to itself; an empty table has no components.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    rows, before = edges.count(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = merged(larger, rows)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        turned = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = merged(merged(turned.select("e.a", "e.b").filter("a != b"), rows).distinct(), rows).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return nodes.join(edges, nodes["id"] == edges["a"], "left").select("id", F.coalesce("b", "id").alias("component"))
        rows, before = state[0], state
