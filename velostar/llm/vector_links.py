"""Link near-duplicate vectors through navigable small-world graphs, one per shard.

Vectors of one label are dealt into shards.  Each shard is indexed by a
hierarchical graph: every vector links to near ones, and ever fewer vectors also
stand on upper levels, which lead a search quickly to the right region.  Every
vector is looked up in every shard of its label.  A search keeps a beam of the best
found; it is widened while all of it is near enough, and for a whole shard until an
audit of some vectors against all of it finds that enough links come back.

Equal vectors are looked up once, and a task returns a tree per group it finds
and a count per vector rather than all pairs, so large groups stay small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.landed import table_path
from .components import components

#: Numbers that the vectors of a shard hold together, 5 MB, and shards whose vectors are looked up in one task.
#: The larger the shards, the less often each vector is sent to another one.
SHARD_NUMBERS = 20_000 * 64
SHARDS_A_TASK = 4


@dataclass(frozen=True)
class Search:
    """Links have a cosine of ``least``; beams start at ``beam`` and an audit of ``audited`` vectors must find ``recall``."""

    least: float = 0.93
    beam: int = 96
    audited: int = 64
    recall: float = 0.98


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors; many searches advance together.

    A vector links to near ones that lie in different directions: one that is nearer to a link already
    chosen than to the vector itself is reached through that link.  Every vector can be reached.
    """

    DEGREE = 12
    EXPANDED = 4

    def __init__(self, vectors: np.ndarray, beam: int):
        self.vectors = vectors
        count = len(vectors)
        heights = np.random.default_rng(0).exponential(1 / np.log(self.DEGREE), count).astype(int)
        heights[0] = heights.max(initial=0)
        self.levels = [np.full((count, self.DEGREE * (1 if level else 2)), -1) for level in range(heights[0] + 1)]
        done = 1
        while done < count:  # each batch searches the graph of all before it, and itself
            batch = np.arange(done, min(count, max(done * 2, done + 1), done + 256))
            for level in range(heights[0], -1, -1):
                own = batch[heights[batch] >= level]
                if len(own):
                    others = np.where(own[:, None] != own, own, -1)
                    self._link(level, own, np.hstack([self.search(vectors[own], beam, level)[0], others]))
            done = batch[-1] + 1
        self._reach_all(beam)

    def _choose(self, nodes: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` links for each node from the ``found`` ids: the nearest one of every direction, then the next nearest."""
        near = np.where(found >= 0, np.einsum("nmd,nd->nm", self.vectors[found], self.vectors[nodes]), -2)
        order = np.argsort(-near, axis=1, kind="stable")[:, : 2 * most]
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        vectors = self.vectors[found]
        between = np.einsum("nid,njd->nij", vectors, vectors)
        chosen = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            chosen[:, i] = (near[:, i] > -2) & ~(chosen[:, :i] & (between[:, i, :i] > near[:, i, None])).any(axis=1)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
        return np.take_along_axis(found, order, 1)

    def _link(self, level: int, own: np.ndarray, found: np.ndarray) -> None:
        """Link new vectors to the best of what they found, and those back."""
        links = self.levels[level]
        most = links.shape[1]
        chosen = self._choose(own, found, most // 2)
        links[own, : chosen.shape[1]] = chosen
        source, target = np.repeat(own, chosen.shape[1])[chosen.ravel() >= 0], chosen[chosen >= 0]
        near = np.einsum("nd,nd->n", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        nodes, first, place = np.unique(target, return_index=True, return_inverse=True)
        turn = np.arange(len(target)) - first[place]
        back = np.full((len(nodes), min(most, int(turn.max(initial=0)) + 1)), -1)
        back[place[turn < most], turn[turn < most]] = source[turn < most]
        for part in np.array_split(np.arange(len(nodes)), len(nodes) // 256 + 1):
            if len(part):
                all_links = np.sort(np.hstack([links[nodes[part]], back[part]]), axis=1)
                all_links[:, 1:][all_links[:, 1:] == all_links[:, :-1]] = -1
                kept = self._choose(nodes[part], all_links, most)
                links[nodes[part]] = -1
                links[nodes[part], : kept.shape[1]] = kept

    def _reach_all(self, beam: int) -> None:
        """Link vectors that no path leads to from the nearest one that a search finds, or from the one before with the same."""
        reached, edge = np.zeros(len(self.vectors), bool), np.zeros(min(len(self.vectors), 1), int)
        while len(edge):
            reached[edge] = True
            edge = np.unique(self.levels[0][edge])
            edge = edge[(edge >= 0) & ~reached[edge]]
        lost = np.flatnonzero(~reached)
        if len(lost):
            near = self.search(self.vectors[lost], beam)[0][:, 0]
            order = np.argsort(near, kind="stable")
            lost, near = lost[order], near[order]
            source = np.where(np.append(True, near[1:] != near[:-1]), near, np.append(-1, lost[:-1]))
            more = np.full((len(self.vectors), 1), -1)
            more[source, 0] = lost
            self.levels[0] = np.hstack([self.levels[0], more])

    def search(self, queries: np.ndarray, beam: int, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the best ``beam`` found per query on a level, best first, -1 where fewer were found."""
        at = np.zeros(len(queries), int)
        for upper in range(len(self.levels) - 1, level, -1):
            moving = np.arange(len(queries))
            while len(moving):
                near = self.levels[upper][at[moving]]
                cosines = np.where(near >= 0, np.einsum("qnd,qd->qn", self.vectors[near], queries[moving]), -2)
                best = cosines.argmax(axis=1)
                better = cosines[np.arange(len(moving)), best] > np.einsum("qd,qd->q", self.vectors[at[moving]], queries[moving])
                moving, best, near = moving[better], best[better], near[better]
                at[moving] = near[np.arange(len(moving)), best]
        ids = np.full((len(queries), beam), -1)
        cosines = np.full((len(queries), beam), -2.0, np.float32)
        ids[:, 0], cosines[:, 0] = at, np.einsum("qd,qd->q", self.vectors[at], queries)
        waiting = ids >= 0
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        seen[np.arange(len(queries)), at] = True
        going = np.arange(len(queries))
        while len(going):
            order = np.argsort(~waiting[going], axis=1, kind="stable")[:, : self.EXPANDED]
            chosen = np.where(np.take_along_axis(waiting[going], order, 1), np.take_along_axis(ids[going], order, 1), -1)
            waiting[going[:, None], order] = False
            near = np.where(chosen[:, :, None] >= 0, self.levels[level][chosen], -1).reshape(len(going), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[going[:, None], near]] = -1
            seen[going[:, None], near] = True
            new = np.where(near >= 0, np.einsum("qnd,qd->qn", self.vectors[near], queries[going]), -2)
            all_ids, all_cosines = np.hstack([ids[going], near]), np.hstack([cosines[going], new])
            all_waiting = np.hstack([waiting[going], near >= 0])
            keep = np.argsort(-all_cosines, axis=1, kind="stable")[:, :beam]
            ids[going], cosines[going] = np.take_along_axis(all_ids, keep, 1), np.take_along_axis(all_cosines, keep, 1)
            waiting[going] = np.take_along_axis(all_waiting, keep, 1)
            going = going[waiting[going].any(axis=1)]
        return ids, cosines


def _runs(values: np.ndarray):
    """Each value of a sorted array with the bounds of its run."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else []
    return zip(values[starts].tolist() if len(values) else [], starts, np.append(starts[1:], len(values)) if len(values) else [], strict=True)


def near_pairs(graph: SmallWorld, queries: np.ndarray, search: Search) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and graph vector that may be linked, by beams as wide as the audit asks for."""
    slack = np.float32(search.least - 1e-5)
    size, beam = len(graph.vectors), min(search.beam, len(graph.vectors))

    def look_up(chosen: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        lefts, rights = [], []
        while len(chosen):
            full = [np.zeros(0, int)]
            for part in np.array_split(chosen, len(chosen) // 512 + 1):
                if beam == size:  # as wide as the shard: every vector is looked at
                    left, right = np.nonzero(queries[part] @ graph.vectors.T >= slack)
                    lefts.append(part[left])
                    rights.append(right)
                    continue
                ids, cosines = graph.search(queries[part], beam)
                whole = cosines[:, -1] >= slack
                near = (cosines >= slack) & ~whole[:, None]
                lefts.append(np.repeat(part, near.sum(axis=1)))
                rights.append(ids[near])
                full.append(part[whole])
            # A beam full of near vectors is widened once; larger groups are found sooner by looking at the whole shard.
            chosen, beam = np.concatenate(full), beam * 4 if beam * 4 < min(size, search.beam * 8) else size
        return np.concatenate(lefts or [np.zeros(0, int)]), np.concatenate(rights or [np.zeros(0, int)])

    def links(cosines: np.ndarray) -> int:
        """How many are near enough; a vector that finds itself proves nothing."""
        return int(((cosines >= slack) & (cosines < 1 - 1e-6)).sum())

    def found(sample: np.ndarray) -> int:
        left, right = look_up(sample, beam)
        return links(np.einsum("pd,pd->p", queries[left], graph.vectors[right]))

    sample = np.unique(np.linspace(0, len(queries) - 1, search.audited).astype(int))
    there = links(queries[sample] @ graph.vectors.T)
    while beam < size and found(sample) < search.recall * there:
        beam = min(beam * 2, size)
    return look_up(np.arange(len(queries)), beam)


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the edges connect it with."""
    roots = np.arange(size)
    while True:
        low = np.minimum(roots[left], roots[right])
        new = roots.copy()
        for side in (left, right):
            np.minimum.at(new, roots[side], low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def _task(search: Search):
    """Look up the vectors of some shards in one shard; per vector seen, a root it is connected with and its links."""

    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            rows = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).astype(float)
            return rows / np.linalg.norm(rows / np.abs(rows).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(rows).max(axis=1, keepdims=True)

        if not len(index) or not len(queries):
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "root", "links")})
        stored, asked = matrix(index), matrix(queries)
        left, right = near_pairs(SmallWorld(stored.astype(np.float32), search.beam), asked.astype(np.float32), search)
        ids, others, copies = (t.to_numpy() for t in (queries["vec_id"], index["vec_id"], index["copies"]))
        sure = (ids[left] != others[right]) & (np.einsum("pd,pd->p", asked[left], stored[right]) >= search.least)
        left, right = left[sure], right[sure]
        nodes, place = np.unique(np.concatenate([ids, others]), return_inverse=True)
        links = np.bincount(place[left], copies[right], len(nodes)).astype(np.int64)
        roots = _roots(len(nodes), place[left], place[len(ids) + right])
        told = (links > 0) | (roots != np.arange(len(nodes)))
        return pa.table({"id": nodes[told], "root": nodes[roots[told]], "links": links[told]})

    return run


def link_groups(vectors: DataFrame, search: Search = Search()) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every vector; vectors are compared within a label only.

    Vectors without a label, null, all zeros or with a component that is null or
    not finite have no links.  So have vectors of different length.  Ids must be unique.
    """
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    same = ["label", "width", "digest"]
    valid = vectors.filter(F.col("label").isNotNull() & usable)
    valid = valid.select("vec_id", "embedding", "label", F.size("embedding").alias("width"), F.sha2(F.to_json("embedding").cast("binary"), 256).alias("digest"))
    distinct = valid.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    shards = distinct.groupBy("label", "width").agg(F.ceil(F.count("*") * F.col("width") / SHARD_NUMBERS).alias("shards"))
    once = valid.join(distinct.drop(*same), valid["vec_id"] == F.col("first")).join(shards, ["label", "width"])
    once = once.select("vec_id", "embedding", "label", "width", "copies", "shards", F.pmod(F.xxhash64("vec_id"), "shards").alias("shard")).checkpoint()

    key = ["label", "width", "shard", "part"]
    parts = F.sequence(F.lit(0), F.floor((F.col("shards") - 1) / SHARDS_A_TASK))
    index = once.withColumn("part", F.explode(parts))
    queries = once.withColumn("part", F.floor(F.col("shard") / SHARDS_A_TASK)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    found = index.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(_task(search), "id long, root long, links long").checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = distinct.join(links, F.col("first") == links["id"], "left").drop("id").join(groups, F.col("first") == groups["id"], "left")
    known = known.select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    linked = valid.select("vec_id", *same).join(known, same).select("vec_id", "n_links", "component")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more; the first of each is kept."""
    found = link_groups(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
