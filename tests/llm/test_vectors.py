"""Clusters and near duplicates of vectors against plain versions of their rules. All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessellate.llm import clusters, neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, component_id long, n_links int"


def some_vectors(n: int, copies: int, size: int = 64, seed: int = 1) -> list[tuple]:
    """Random vectors, of which ``copies`` lie close to one another and a few are broken."""
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((n, size))
    rows[:copies] = rows[0] + 0.12 * rng.standard_normal((copies, size))
    rows[copies : copies + 5] = rows[copies]
    vectors = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32).tolist()
    labels = [None if i % 50 == 49 else i % 2 for i in range(n)]
    vectors += [None, [], [0.0] * size, vectors[0][:-1], [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]], [x * 3 for x in vectors[0]]]
    labels += [0] * 8
    order = rng.permutation(len(vectors)).tolist()
    return [(i * 7, vectors[at], labels[at], "clash", 5, i) for i, at in enumerate(order)]


def usable(vector, size=None) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector) and (size is None or len(vector) == size)


def expected_clusters(rows, k=8, rounds=10) -> dict:
    points = {i: np.array([math.floor(1024 * x) for x in v]) for i, v, *_ in rows if usable(v, 64)}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    for turn in range(rounds + 1):
        distance = {i: [int(((p - c) ** 2).sum()) for c in centroids] for i, p in points.items()}
        nearest = {i: d.index(min(d)) for i, d in distance.items()}
        if turn < rounds:
            for c in range(len(centroids)):
                own = [points[i] for i in points if nearest[i] == c]
                if own:
                    centroids[c] = np.array([int(x) // len(own) for x in sum(own)])
    inertia = [sum(distance[i][c] for i in points if nearest[i] == c) for c in range(len(centroids))]
    digest = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    return {i: (c, distance[i][c], inertia[c], sum(inertia), digest[c]) for i, c in nearest.items()}


def expected_groups(rows, cosine=0.93) -> dict:
    ids = [r[0] for r in rows]
    links = {i: set() for i in ids}
    good = [(i, np.array(v, float) / np.linalg.norm(np.array(v, float)), (label, len(v))) for i, v, label, *_ in rows if label is not None and usable(v) and any(v)]
    for i, a, x in good:
        links[i] = {j for j, b, y in good if i != j and x == y and float(a @ b) >= cosine}
    group = {}
    for i in sorted(ids):
        pending = [i]
        while pending:
            now = pending.pop()
            if now not in group:
                group[now] = i
                pending += links[now]
    return {i: (len(links[i]), group[i]) for i in ids}


@pytest.fixture(scope="module")
def rows():
    return some_vectors(600, 120)


def test_transform_keeps_distances():
    rng = np.random.default_rng(0)
    rows = rng.integers(-1000, 1000, (5, 64))
    coefficients = clusters.walsh_hadamard(rows)
    assert (clusters.walsh_hadamard(coefficients) == 64 * rows).all()
    assert (((coefficients[0] - coefficients[1]) ** 2).sum()) == 64 * ((rows[0] - rows[1]) ** 2).sum()


def test_nearest_prefers_the_smaller_number():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-3, 3, (6, 64))
    centroids[4] = centroids[1]
    vectors = np.concatenate([centroids, rng.integers(-3, 3, (200, 64))])
    best, distance = clusters.nearest(vectors, centroids)
    whole = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (best == whole.argmin(1)).all() and (distance == whole.min(1)).all() and best[4] == 1


def test_centroid_clusters(spark, rows):
    found = clusters.centroid_clusters(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected_clusters(rows)


def test_few_and_no_vectors_to_cluster(spark, rows):
    few = [r for r in rows if usable(r[1], 64)][:3]
    found = clusters.centroid_clusters(spark.createDataFrame(few, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected_clusters(few)
    assert all(r.distance == 0 for r in found)
    assert clusters.centroid_clusters(spark.createDataFrame([], SCHEMA)).collect() == []


def test_near_vector_groups(spark, rows):
    found = neighbours.near_vector_groups(spark.createDataFrame(rows, SCHEMA).repartition(3))
    expected = expected_groups(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected
    assert max(n for n, _ in expected.values()) > 40
    assert neighbours.near_vector_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_groups_are_counted_around_their_centre(spark, rows, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 20)
    found = neighbours.near_vector_groups(spark.createDataFrame(rows, SCHEMA), cosine=0.5)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected_groups(rows, 0.5)


def test_neighbours_across_partitions_and_short_windows(spark):
    rng = np.random.default_rng(5)
    base = np.repeat(rng.standard_normal((400, 64)), 2, axis=0)
    base[1::2] += 0.3 * rng.standard_normal((400, 64))
    rows = [(i, v, 1, "", 0, 0) for i, v in enumerate(base.tolist())]
    found = neighbours.near_vector_groups(spark.createDataFrame(rows, SCHEMA), window=16)
    expected = expected_groups(rows)
    linked = {i for i, (n, _) in expected.items() if n}
    caught = {r.vec_id for r in found.filter("n_links > 0").collect()}
    assert len(linked) > 600 and caught <= linked and len(caught) >= 0.99 * len(linked)
