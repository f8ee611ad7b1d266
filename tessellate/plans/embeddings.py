"""Clustering and classification of embedding vectors (``embeddings``)."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import models
from tessellate.operators.features import holdout_first
from tessellate.operators.metrics import evaluate
from tessellate.sources.io import table

VALID_ROWS = 100
HIDDEN = (300, 100)


def _vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors as ML vectors; a row without an embedding keeps a null vector."""
    df = table(spark, base_dir, "embeddings")
    emb = F.col("embedding").cast("array<double>")
    return df.select("vec_id", F.when(emb.isNotNull(), array_to_vector(emb)).alias("features"), "label")


def embedding_holdout_first(spark: SparkSession, base_dir: str, n: int = VALID_ROWS) -> DataFrame:
    """The first ``n`` vectors in id order are 'valid'; the rest 'train'."""
    ids = table(spark, base_dir, "embeddings").select("vec_id")
    return holdout_first(ids, "vec_id", n)


EMBEDDING_HOLDOUT_FIRST_SQL = """
SELECT vec_id, CASE WHEN row_number() OVER (ORDER BY vec_id) <= 100 THEN 'valid' ELSE 'train' END AS part
FROM embeddings
"""


def embedding_kmeans(spark: SparkSession, base_dir: str, ks=(2, 3, 10), seed: int = 0):
    """Assignments for every k plus each k's centres and within-cluster sum
    of squares; rows without a vector cannot be clustered and are left out."""
    vecs = _vectors(spark, base_dir).filter(F.col("features").isNotNull())
    return models.kmeans_sweep(vecs, "features", ks, seed, key="vec_id")


def embedding_kmeans_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every vector for k = 2, 3 and 10."""
    return embedding_kmeans(spark, base_dir)[0]


def embedding_nearest_centroid(spark: SparkSession, base_dir: str, k: int = 3, seed: int = 0) -> DataFrame:
    """Distance of every vector to the centre of its k-means cluster; the largest ones are outliers."""
    return models.centre_distances(_vectors(spark, base_dir).filter("features IS NOT NULL"), "features", k, seed, key="vec_id")


def _parts(spark: SparkSession, base_dir: str, n: int = VALID_ROWS):
    """Scaled rows that have a vector, the classes seen in training, and all
    rows with their part (the holdout counts every row). ``label_d`` is a
    label's place among the classes, and -1 for one not seen in training."""
    vecs = _vectors(spark, base_dir)
    tagged = holdout_first(vecs, "vec_id", n)
    usable = tagged.filter(F.col("features").isNotNull())
    train = usable.filter((F.col("part") == "train") & F.col("label").isNotNull())
    scaler = models.scale_fit(train, "features", "scaled")
    classes = sorted(r[0] for r in train.select(F.col("label").cast("int")).distinct().collect())
    place = F.array_position(F.array(*map(F.lit, classes)), F.col("label").cast("int")) - 1
    return scaler.transform(usable).withColumn("label_d", place.cast("double")), classes, tagged


def _score(model, data: DataFrame, classes: list[int]) -> DataFrame:
    out = model.transform(data)
    probs = vector_to_array("probability")
    return out.select(
        "vec_id", "part", F.col("label").cast("int").alias("label"), F.array(*map(F.lit, classes))[F.col("prediction").cast("int")].alias("predicted"),
        F.array_max(probs).alias("probability"),
        F.when(F.col("label_d") >= 0, F.get(probs, F.col("label_d").cast("int"))).alias("_p_true"),
    )


def embedding_mlp_model(spark: SparkSession, base_dir: str, max_iter: int = 100):
    """Fit the 300-100 network on the training part; return ``(scored rows, metrics)``."""
    data, classes, tagged = _parts(spark, base_dir)
    n_in = len(data.first()["features"])
    fit_rows = data.filter((F.col("part") == "train") & F.col("label").isNotNull())
    model = models.fit_mlp(fit_rows, "scaled", "label_d", n_in, len(classes), HIDDEN, max_iter)
    scored = _score(model.setFeaturesCol("scaled"), data, classes)
    unscored = tagged.filter(F.col("features").isNull()).select(
        "vec_id", "part", F.col("label").cast("int").alias("label"), F.lit(None).cast("int").alias("predicted"),
        F.lit(None).cast("double").alias("probability"), F.lit(None).cast("double").alias("_p_true"),
    )
    scored = scored.unionByName(unscored).cache()
    labelled = scored.filter(F.col("label").isNotNull() & F.col("predicted").isNotNull())
    metrics = evaluate(labelled.withColumn("_p_true", F.coalesce("_p_true", F.lit(0.0))), "label", "predicted", "_p_true", keys=["part"])
    return scored.drop("_p_true"), metrics


def embedding_mlp_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted class and its probability for every vector."""
    return embedding_mlp_model(spark, base_dir)[0]


def embedding_training_curve(spark: SparkSession, base_dir: str, steps=(5, 10, 20, 40, 80)) -> DataFrame:
    """Loss and accuracy on both parts as training proceeds.

    Training continues from the previous weights in increments, so each
    row shows the same network after ``iterations`` optimiser steps.
    """
    data, classes, _ = _parts(spark, base_dir)
    n_in = len(data.first()["features"])
    data = data.filter(F.col("label").isNotNull())
    fit_rows = data.filter(F.col("part") == "train").cache()
    weights, done, frames = None, 0, []
    for step in steps:
        model = models.fit_mlp(fit_rows, "scaled", "label_d", n_in, len(classes), HIDDEN, step - done, initial_weights=weights)
        weights, done = model.weights, step
        scored = _score(model.setFeaturesCol("scaled"), data, classes).withColumn("_p_true", F.coalesce("_p_true", F.lit(0.0)))
        frames.append(evaluate(scored, "label", "predicted", "_p_true", keys=["part"]).withColumn("iterations", F.lit(step)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("iterations", "part", "rows", "accuracy", F.col("log_loss").alias("loss"))
