"""Shared lines, exact clusters and whitening against brute force on small made-up rows."""

import collections
import hashlib
import math
import random

import numpy as np
import pytest

from velostar.llm import centroids, shared_lines, vector_links, whitening
from velostar.llm.bidiagonal import singular_directions
from velostar.llm.cuckoo import CuckooFilter

DOCS = "doc_id long, text string, key string, cut int, _row string"
UPPER = {i: i + 32 for i in range(65, 91)}


def line_key(line):
    return line.strip(" \t\n\v\f\r").translate(UPPER)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    common = ["Terms apply", " terms APPLY\t", "É", "é", "\x1f", "", "  ", "all rights\r"]
    rows = [(i, "\n".join(rng.choice(common) if rng.random() < 0.4 else f"own {rng.randrange(60)}" for _ in range(rng.randint(1, 9)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n"), (63, "É\n" * 20_000), (5, rows[5][1]), (None, "Terms apply\nlast")]
    return [(i, t, "k", 1, "r") for i, t in rows]


def expected(corpus, docs, least):
    held = collections.Counter(key for row in corpus for key in {line_key(x) for x in (row[1] or "").split("\n")})
    out = []
    for doc_id, text, *_ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not line_key(x) or held[line_key(x)] < least]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_shared_lines_follow_additions_and_deletions(spark, docs, tmp_path):
    def found(index, rows):
        out = index.without_shared_lines(spark.createDataFrame(rows, DOCS))
        assert out.columns == ["doc_id", "text", "key", "cut", "_row", "cut"]
        return sorted(((r[0], r[1], *r[5]) for r in out.collect()), key=str)

    index = shared_lines.LineIndex(spark, str(tmp_path), least=6)
    assert found(index, docs) == expected([], docs, 6)
    index.add(spark.createDataFrame(docs[:40], DOCS))
    assert found(index, docs) == expected(docs[:40], docs, 6)
    index.add(spark.createDataFrame(docs[40:], DOCS).repartition(5))
    assert found(index, docs) == expected(docs, docs, 6)
    index.remove(spark.createDataFrame(docs[10:55], DOCS))
    rest = docs[:10] + docs[55:]
    assert found(index, docs) == expected(rest, docs, 6)
    again = shared_lines.LineIndex(spark, str(tmp_path), least=6)
    assert found(again, docs) == expected(rest, docs, 6)
    again.remove(spark.createDataFrame(rest, DOCS))
    assert again.counts.count() == 0 and found(again, docs) == expected([], docs, 6)
    assert found(again, docs[:0]) == []


def test_cuckoo_filter_holds_what_it_was_given_and_not_removed():
    rng = np.random.default_rng(1)
    known, there = CuckooFilter(), collections.Counter()
    for turn in range(12):
        new = np.append(rng.integers(1, 2**32, rng.integers(0, 3000), dtype=np.uint32), np.uint32([7] * (0 if turn else 8)))
        known.add(new)
        there.update(new.tolist())
        gone = rng.permutation(np.array(list(there.elements()), np.uint32))[: len(there) // 2]
        known.remove(gone)
        there.subtract(gone.tolist())
        there = +there
        known = CuckooFilter(known.to_bytes())
        assert sorted(there.elements()) == sorted(known.slots[known.slots > 0].tolist())
        assert known.holds(np.array(list(there), np.uint32)).all()
        assert known.holds(rng.integers(1, 2**32, 10_000, dtype=np.uint32)).mean() < 0.01


def made_up_vectors(count, width=64):
    rng = np.random.default_rng(4)
    near = rng.normal(size=(5, width))
    rows = [(i, (near[i % 5] / 9 + rng.normal(size=width) / 12).tolist(), i % 3, "x") for i in range(count)]
    rows += [(count, None, 0, "x"), (count + 1, [math.nan] * width, 0, "x"), (count + 2, [None] + [0.5] * (width - 1), 0, "x"), (count + 3, [math.inf] * width, 0, "x"), (count + 4, [0.0, 1.0], 0, "x"), (count + 5, [], 0, "x")]
    return [*rows, rows[3], (count + 6, rows[3][1], 0, "x")]


VECTORS = "vec_id long, embedding array<double>, cluster int, row string"


def usable(rows, width=64):
    return [(i, [math.floor(1024 * c) for c in v]) for i, v, *_ in rows if v and len(v) == width and all(c is not None and math.isfinite(c) for c in v)]


@pytest.mark.parametrize("count", [300, 4])
def test_clusters_equal_plain_rounds(spark, tmp_path, count):
    rows = made_up_vectors(count)
    found, last = centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(4), str(tmp_path))
    kept = usable(rows)
    x = np.array([v for _, v in kept])
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = np.array([v for _, v in order[:8]])
    for turn in range(11):
        distance = ((x[:, None] - centres) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if turn < 10:
            centres = np.array([x[cluster == k].sum(axis=0) // max((cluster == k).sum(), 1) if (cluster == k).any() else c for k, c in enumerate(centres)])
    assert (last == centres).all()
    assert sorted(map(tuple, found.collect())) == sorted(zip((i for i, _ in kept), cluster.tolist(), distance.min(axis=1).tolist(), strict=True))


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rows = made_up_vectors(200)
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(40)).collect()
    kept = usable(rows)
    x = np.array([v for _, v in kept]) + 100_000
    centred = (len(x) * x - x.sum(axis=0)) / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    whitened = collections.defaultdict(list)
    for r in found:
        assert r.n == len(x) and r.identity_error < 1e-9 and math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        whitened[r.component].append((r.vec_id, r.whitened, r.deviation))
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for component in range(1, 9):
        wanted = centred @ directions[:, component - 1] / math.sqrt(values[component - 1])
        got = sorted(whitened[component])
        order = sorted(range(len(x)), key=lambda i: kept[i][0])
        assert [g[0] for g in got] == [kept[i][0] for i in order] and [g[2] for g in got] == deviation[order].tolist()
        values_got = np.array([g[1] for g in got])
        assert min(np.abs(values_got - wanted[order]).max(), np.abs(values_got + wanted[order]).max()) < 1e-8


def test_vectors_without_variance_or_without_rows(spark, tmp_path):
    same = spark.createDataFrame([(i, [0.5] * 64, 0, "x") for i in range(3)], VECTORS)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    assert {tuple(r) for r in centroids.cluster_vectors(same, str(tmp_path / "same"))[0].collect()} == {(0, 0, 0), (1, 0, 0), (2, 0, 0)}
    assert centroids.cluster_vectors(same.limit(0), str(tmp_path / "none"))[0].count() == 0
    line = spark.createDataFrame([(i, [float(i), 0.0, 1.0], 0, "x") for i in range(3)], VECTORS)
    assert sorted((r.component, round(r.explained, 9)) for r in whitening.whiten(line).collect()) == [(1, 1.0)] * 3


def test_singular_directions_of_awkward_matrices():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    matrices = [np.eye(6), np.zeros((4, 4)), np.ones((7, 7)), np.diag(np.arange(5.0)), turn @ np.diag([3.0] * 10 + [1.0] * 20) @ turn.T]
    matrices += [rng.integers(-2, 3, size=(n, n)).astype(float) for n in range(1, 20)]
    for matrix in matrices:
        values, directions = singular_directions(matrix, len(matrix))
        rank = np.linalg.matrix_rank(matrix)
        assert len(values) == rank and np.allclose(values, np.linalg.svd(matrix)[1][:rank] ** 2)
        assert np.allclose(directions @ directions.T, np.eye(rank)) and np.allclose(matrix.T @ (matrix @ directions.T), directions.T * values)


@pytest.mark.parametrize("spread", [None, 0.06])
def test_small_beams_find_near_vectors(spread):
    """In a random and in a clustered shard, with pairs of near vectors, beams far below its size find nearly all."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 64)) if spread is None else rng.normal(size=(20, 64))[rng.integers(0, 20, 1500)] + rng.normal(size=(1500, 64)) * spread * 8
    vectors = np.vstack([base, base[:500] + rng.normal(size=(500, 64)) * 0.1])
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    found = vector_links.SmallWorld(vectors, 32).search(vectors, 32)[0]
    pairs = np.arange(500)
    assert (found == np.arange(2000)[:, None]).any(axis=1).mean() > 0.97
    assert (found[pairs] == pairs[:, None] + 1500).any(axis=1).mean() > 0.95


def test_links_across_several_shards_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "SHARD_NUMBERS", 64 * 90)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(240, 64))
    vectors = np.vstack([base, base[:200] + rng.normal(size=(200, 64)) * rng.choice([0.1, 0.25, 0.4], (200, 1)), base[:60] + rng.normal(size=(60, 64)) * 0.1, base[:20]])
    labels = np.arange(len(vectors)) % 20 // 10
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_groups(
        spark.createDataFrame([(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))], "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    component = np.arange(len(vectors))
    for _ in range(len(vectors)):
        component = np.where(linked, component, len(vectors)).min(axis=1)
    assert found == {i: (int(linked[i].sum()) - 1, int(component[i])) for i in range(len(vectors))}
    assert len(set(component.tolist())) < 400
