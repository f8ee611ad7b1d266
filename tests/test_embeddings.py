import numpy as np

from tessellate.plans import embeddings as M
from tests.oracle import assert_matches


def test_holdout_matches_sql(spark, sf):
    assert assert_matches(M.embedding_holdout_first(spark, sf), sf, M.EMBEDDING_HOLDOUT_FIRST_SQL) > 0


def test_kmeans_converged(spark, sf):
    assigned, summaries = M.embedding_kmeans(spark, sf)
    vecs = {r.vec_id: np.array(r.embedding, dtype=float) for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect()}
    rows = assigned.collect()
    for k in (2, 3, 10):
        members = {}
        for r in rows:
            if r.k == k:
                members.setdefault(r.cluster, []).append(r.vec_id)
        assert len(members) <= k
        centres = {c: np.mean([vecs[i] for i in ids], axis=0) for c, ids in members.items()}
        for c, ids in members.items():
            for i in ids:
                own = np.linalg.norm(vecs[i] - centres[c])
                best = min(np.linalg.norm(vecs[i] - m) for m in centres.values())
                assert own <= best * (1 + 1e-6) + 1e-12
    assert [s["k"] for s in summaries] == [2, 3, 10]


def test_mlp_acceptance(spark, sf):
    scored, metrics = M.embedding_mlp_model(spark, sf)
    rows = scored.collect()
    train = [r for r in rows if r.part == "train"]
    labels = [r.label for r in train]
    majority = max(labels.count(v) for v in set(labels)) / len(labels)
    acc = sum(r.label == r.predicted for r in train) / len(train)
    assert acc > majority
    assert all(0 < r.probability <= 1 and r.predicted in set(labels) for r in rows)
    assert {r.part for r in metrics.collect()} == {"train", "valid"}


def test_odd_rows_without_vectors(spark, data_root):
    odd = f"{data_root}/odd"
    total = spark.read.parquet(f"{odd}/embeddings.parquet").count()
    scored, metrics = M.embedding_mlp_model(spark, odd)
    assert scored.count() == total
    assert scored.filter("predicted IS NULL").count() == spark.read.parquet(f"{odd}/embeddings.parquet").filter("embedding IS NULL").count()
    assert M.embedding_kmeans_sweep(spark, odd).count() > 0
    assert M.embedding_training_curve(spark, odd, steps=(5, 10)).count() == 4


def test_distances_to_own_centre(spark, sf):
    found = {r.vec_id: r for r in M.embedding_nearest_centroid(spark, sf).collect()}
    vectors = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{sf}/embeddings.parquet").filter("embedding IS NOT NULL").collect()}
    assert found.keys() == vectors.keys()
    centres = [np.mean([v for i, v in vectors.items() if found[i].cluster == c], axis=0) for c in range(3)]
    for i, v in vectors.items():
        distances = [np.linalg.norm(v - c) for c in centres]
        assert abs(distances[found[i].cluster] - found[i].distance) <= 1e-6 * max(found[i].distance, 1e-9)
        assert found[i].distance <= min(distances) * (1 + 1e-6)
