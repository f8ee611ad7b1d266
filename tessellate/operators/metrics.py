"""Classification metrics as tables: accuracy, log loss, confusion matrix
and a per-class report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_LOSS_EPS = 1e-15


def evaluate(pred: DataFrame, label: str, prediction: str, prob_true: str | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Rows, accuracy and (with the probability of the true class) mean
    cross-entropy, clipped to ``[1e-15, 1 - 1e-15]``."""
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    ]
    if prob_true is not None:
        p = F.least(F.greatest(F.col(prob_true), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
        aggs.append(F.avg(-F.log(p)).alias("log_loss"))
    return pred.groupBy(*keys).agg(*aggs) if keys else pred.agg(*aggs)


def confusion_matrix(pred: DataFrame, label: str, prediction: str, classes: Sequence) -> DataFrame:
    """Counts of actual against predicted class over the full class grid,
    zero cells included."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], ["actual", "predicted"])
    counts = pred.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    out = grid.join(F.broadcast(counts), ["actual", "predicted"], "left")
    return out.select("actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def classification_report(confusion: DataFrame, label_type: str = "string") -> DataFrame:
    """Precision, recall, F1 and support per class plus macro and weighted
    means, from a confusion matrix; any ratio with a zero denominator is 0."""
    per_class = confusion.groupBy(F.col("actual").alias("c")).agg(F.sum("count").alias("support")).join(
        confusion.groupBy(F.col("predicted").alias("c")).agg(F.sum("count").alias("predicted_n")), "c", "full"
    ).join(
        confusion.filter(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("c"), F.col("count").alias("tp")), "c", "left"
    ).fillna(0, subset=["support", "predicted_n", "tp"])
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.nullif(F.col("predicted_n"), F.lit(0))), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.nullif(F.col("support"), F.lit(0))), F.lit(0.0))
    rows = per_class.select(F.col("c").cast(label_type).alias("label"), p.alias("precision"), r.alias("recall"), "support")
    rows = rows.withColumn(
        "f1",
        F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.nullif(F.col("precision") + F.col("recall"), F.lit(0.0))), F.lit(0.0)),
    )
    means = rows.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
        F.sum("support").alias("n"),
    )
    macro = means.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support"))
    weighted = means.select(
        F.lit("weighted avg").alias("label"),
        F.coalesce(F.col("wp"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.col("wr"), F.lit(0.0)).alias("recall"),
        F.coalesce(F.col("wf"), F.lit(0.0)).alias("f1"),
        F.col("n").alias("support"),
    )
    cols = ["label", "precision", "recall", "f1", "support"]
    out = rows.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))
    return out.select("label", "precision", "recall", "f1", F.col("support").cast("bigint"))
