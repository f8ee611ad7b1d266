"""Products that are bought together."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.session import cut_lineage


def _exact(limit: float | Decimal) -> Decimal:
    """The decimal that was written, not its binary neighbour."""
    return limit if isinstance(limit, Decimal) else Decimal(str(limit))


def frequent_sets(lines: DataFrame, basket: str, item: str, min_support: float | Decimal = 0.05) -> tuple[DataFrame, int]:
    """Sets of items that at least ``min_support`` of all baskets hold, as ``items`` (ascending) and ``baskets``, and the number of baskets.

    A basket is the set of its distinct non-null items. Rare items are dropped
    before the baskets are put together, so a basket's row is no longer than
    the list of frequent items, of which there are at most the mean basket
    size divided by ``min_support``.
    """
    pairs = cut_lineage(lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct())
    n = pairs.agg(F.count_distinct("basket")).first()[0]
    least = max(math.ceil(_exact(min_support) * n), 1)
    common = pairs.groupBy("item").agg(F.count("*").alias("n")).filter(F.col("n") >= least).select("item")
    baskets = pairs.join(common, "item").groupBy("basket").agg(F.collect_list("item").alias("items")).select("items").cache()
    held = baskets.count()
    # Half a basket below the limit, so that rounding can't move it.
    share = (least - 0.5) / held if held else 1.0
    found = cut_lineage(FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")))
    baskets.unpersist()
    return found, n


def association_rules(lines: DataFrame, basket: str, item: str, min_support: float | Decimal = 0.05, min_confidence: float | Decimal = 0.5) -> DataFrame:
    """Rules ``antecedent`` -> ``consequent`` between items that share baskets.

    An antecedent is a set of items of any size (ascending), a consequent one
    more item. Kept are rules whose items lie together in at least
    ``min_support`` of all baskets and in at least ``min_confidence`` of those
    that hold the antecedent; both limits are compared exactly. ``baskets``
    counts the baskets with all items, ``support`` is their share of all
    baskets, ``confidence`` that of the antecedent's baskets, and ``lift`` how
    many times more frequent the consequent is there than in all baskets.
    """
    sets, n = frequent_sets(lines, basket, item, min_support)
    rules = sets.filter(F.size("items") > 1).select("baskets", "items", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    having = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("n_antecedent"))
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("n_consequent"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    sure = whole("baskets") >= F.lit(_exact(min_confidence)) * whole("n_antecedent")
    confidence: Column = F.col("baskets") / F.col("n_antecedent")
    return rules.join(having, "antecedent").join(alone, "consequent").filter(sure).select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / F.lit(n)).alias("support"), confidence.alias("confidence"), (confidence * F.lit(n) / F.col("n_consequent")).alias("lift")
    )
