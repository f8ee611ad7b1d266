"""Weighted-graph degrees and interaction pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.session import cut_lineage


def weighted_degree(
    edges: DataFrame, threshold: float = 0.6, src: str = "src", dst: str = "dst", weight: str = "weight",
    exact_scale: int | None = None,
) -> DataFrame:
    """Sum of kept edge weights at each node.

    Edges with ``weight >= threshold`` add their weight to both ends (a
    self-loop adds twice; repeated or reversed edges add again); null
    weights are never kept and nodes without a kept edge are absent. With
    ``exact_scale`` the weights are summed as decimals of that scale, so
    equal degrees stay exactly equal. The filter runs before the explode and the sum is partially aggregated in
    each task, so hub nodes do not concentrate raw edges in one reducer.
    """
    kept = edges.filter(F.col(weight) >= F.lit(threshold)).select(src, dst, weight)
    w = F.col(weight).cast(f"decimal(20,{exact_scale})") if exact_scale is not None else F.col(weight)
    ends = kept.select(F.explode(F.array(F.col(src), F.col(dst))).alias("node"), w.alias("_w"))
    return ends.groupBy("node").agg(F.sum("_w").alias("degree"))


def above_average_nodes(degrees: DataFrame, node: str = "node", degree: str = "degree") -> DataFrame:
    """Nodes whose value is strictly above the mean over all nodes.

    The mean is one global aggregate joined back as a broadcast scalar,
    never a per-partition mean.
    """
    mean = degrees.agg(F.avg(degree).alias("_mean"))
    return degrees.crossJoin(F.broadcast(mean)).filter(F.col(degree) > F.col("_mean")).select(node, degree)


def frequent_pairs(df: DataFrame, a: str, b: str, more_than: int = 5) -> DataFrame:
    """Meetings per ordered pair regardless of side, kept when strictly above
    ``more_than``. Each row counts for ``(a, b)`` and for ``(b, a)``, so the
    output is symmetric and a self-pair counts twice."""
    both = df.select(
        F.explode(
            F.array(
                F.struct(F.col(a).alias("player_a"), F.col(b).alias("player_b")),
                F.struct(F.col(b).alias("player_a"), F.col(a).alias("player_b")),
            )
        ).alias("_p")
    ).select("_p.player_a", "_p.player_b")
    counts = both.groupBy("player_a", "player_b").agg(F.count(F.lit(1)).alias("games"))
    return counts.filter(F.col("games") > more_than)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that a chain of edges joins it to.

    Both ends of every edge are nodes, so a loop is enough to be one. Every
    round takes the smallest label among the neighbours and then the label of
    that label, so a chain's length is about halved each time. Labels are kept
    in the shared checkpoint folder between rounds.
    """
    ends = edges.select(F.col(left).alias("node"), F.col(right).alias("next")).filter("node IS NOT NULL AND next IS NOT NULL")
    down = ends.select(F.greatest("node", "next").alias("node"), F.least("node", "next").alias("next")).distinct()
    low = down.groupBy("node").agg(F.min("next").alias("low"))
    # A node's edges are moved to its smallest neighbour, where those of a dense group mostly coincide.
    moved = down.join(low, "node").select(F.col("next").alias("node"), F.col("low").alias("next"))
    ends = low.select("node", F.col("low").alias("next")).union(moved).distinct()
    both = cut_lineage(ends.union(ends.select(F.col("next"), F.col("node"))).distinct())
    labels = cut_lineage(both.groupBy("node").agg(F.min("next").alias("near")).select("node", F.least("node", "near").alias("component")))
    changed = True
    while changed:
        near = both.join(labels.select(F.col("node").alias("next"), F.col("component").alias("near")), "next").groupBy("node").agg(F.min("near").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("top"))
        moved = cut_lineage(closer.join(above, "component").select("node", "before", F.least("component", "top").alias("component")))
        changed = bool(moved.filter("before != component").take(1))
        labels = moved.select("node", "component")
    return labels
