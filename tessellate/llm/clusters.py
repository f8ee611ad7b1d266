"""Exact clustering of vectors around a few centroids, on integers.

Vectors are compared by their Walsh-Hadamard coefficients, all sums and
differences of components under the signs of a Hadamard matrix. The transform
keeps squared distances but for a factor, and its first coefficients, the
coarse ones, sum over long runs of components. Differences are added up from
coarse to fine, and a centroid leaves as soon as its part of the distance is
above the whole distance to another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.vectors import is_finite, matrix
from tessellate.session import cut_lineage, ship_package

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Largest integer component for which all sums of squares stay exact in 64 bits.
LARGEST = 1 << 21
#: Numbers of coefficients after which centroids are compared.
LEVELS = (4, 16)


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Coefficients of integer rows, whose length is a power of two, by rising number of sign changes; applied twice it gives the rows times their length."""
    n = rows.shape[1]
    signs = np.ones((1, 1), np.int64)
    while len(signs) < n:
        signs = np.block([[signs, signs], [signs, -signs]])
    signs = signs[np.argsort((np.diff(signs, axis=1) != 0).sum(1))]
    return rows @ signs.T


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of coefficients, the number of the nearest centroid (of equals the smallest) and the squared distance in coefficients."""
    n, width = vectors.shape
    partial = np.zeros((n, len(centroids)), np.int64)
    alive = np.ones(partial.shape, bool)
    begin = 0
    for end in [*(level for level in LEVELS if level < width), width]:
        for c, centroid in enumerate(centroids):
            rows = np.flatnonzero(alive[:, c])
            partial[rows, c] += ((vectors[rows, begin:end] - centroid[begin:end]) ** 2).sum(1)
        if end < width:
            # The whole distance to the centroid that leads so far bounds the smallest one.
            leader = np.where(alive, partial, np.iinfo(np.int64).max).argmin(1)
            bound = partial[np.arange(n), leader] + ((vectors[:, end:] - centroids[leader, end:]) ** 2).sum(1)
            alive &= partial <= bound[:, None]
        begin = end
    partial[~alive] = np.iinfo(np.int64).max
    best = partial.argmin(1)
    return best, partial[np.arange(n), best]


def centroid_clusters(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of exact integer means.

    Kept are rows with an id and exactly ``size`` components (a power of two),
    all finite; each component x becomes floor(1024 x). The first centroids are
    the vectors with the smallest SHA-256 of ``seed:id``. Every round moves each centroid to the floor of
    its vectors' mean; a centroid without vectors stays. Returns
    ``id_column``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``. Fewer vectors than clusters give fewer centroids, an
    empty table no rows; repeated rows are vectors of their own. Components of
    2,048 or more can't be summed exactly and end the job with an error.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).filter(F.col("id").isNotNull() & (F.size("vector") == size) & is_finite(F.col("vector")))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(SCALE * matrix(batch["vector"]).reshape(-1, size))
            if np.abs(whole).max(initial=0) > LARGEST:
                raise ValueError("components of 2048 or more can't be summed exactly")
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([row.tobytes() for row in walsh_hadamard(whole.astype(np.int64)).astype(np.int32)], pa.binary())], ["id", "coefficients"])

    # Read once a round.
    coefficients = cut_lineage(rows.mapInArrow(transform, "id long, coefficients binary"))
    unpack = lambda column: np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, size).astype(np.int64)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = coefficients.orderBy(order, "coefficients").limit(clusters).collect()
    centroids = np.array([np.frombuffer(row.coefficients, np.int32) for row in first], np.int64).reshape(-1, size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), size), np.int64)
        for batch in batches:
            found = unpack(batch["coefficients"])
            cluster = nearest(found, centroids)[0]
            count += np.bincount(cluster, minlength=len(count))
            for c in range(len(count)):
                total[c] += found[cluster == c].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(count)), pa.int32()), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"c{i}") for i in range(size)]
    for _ in range(rounds if first else 0):
        moved = centroids.copy()
        for row in coefficients.mapInArrow(sums, "cluster int, n long, total array<long>").groupBy("cluster").agg(F.sum("n").alias("n"), *exact).filter("n > 0").collect():
            # Coefficients of the sums lead back to the sums, and these to the mean.
            total = walsh_hadamard(np.array([[int(x) for x in row[2:]]], dtype=object))[0]
            mean = [x // size // row.n for x in total]
            moved[row.cluster] = walsh_hadamard(np.array([mean], np.int64))[0]
        if np.array_equal(moved, centroids):
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(unpack(batch["coefficients"]), centroids)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance // size)], ["id", "cluster", "distance"])

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in (walsh_hadamard(centroids) // size).tolist()] if first else []
    assigned = coefficients.mapInArrow(assign, "id long, cluster int, distance long")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    clusters_table = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters_table), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return centroid_clusters(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
