"""Weighted degrees of the protein interaction graph (``protein_edges``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators.graph import above_average_nodes, connected_components, weighted_degree
from tessellate.sources.io import table, write_delimited

DEFAULT_THRESHOLD = 0.6


# Interaction weights carry six decimals; degrees are summed exactly at that scale.
WEIGHT_SCALE = 6


def _exact_degrees(spark: SparkSession, base_dir: str, t: float) -> DataFrame:
    return weighted_degree(table(spark, base_dir, "protein_edges"), t, exact_scale=WEIGHT_SCALE)


def protein_weighted_degree(spark: SparkSession, base_dir: str, t: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Sum of kept interaction weights (``weight >= t``) at each protein."""
    return _exact_degrees(spark, base_dir, t).select("node", F.col("degree").cast("double").alias("degree"))


PROTEIN_WEIGHTED_DEGREE_SQL = """
SELECT node, SUM(weight) AS degree FROM (
  SELECT src AS node, weight FROM protein_edges WHERE weight >= 0.6
  UNION ALL SELECT dst AS node, weight FROM protein_edges WHERE weight >= 0.6)
GROUP BY node
"""


def protein_hub_nodes(spark: SparkSession, base_dir: str, t: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Proteins whose weighted degree is strictly above the global mean degree.

    Degrees and their mean are compared as exact decimals, so when every
    degree is equal no node is above the mean.
    """
    hubs = above_average_nodes(_exact_degrees(spark, base_dir, t))
    return hubs.select("node", F.col("degree").cast("double").alias("degree"))


PROTEIN_HUB_NODES_SQL = f"""
WITH d AS ({PROTEIN_WEIGHTED_DEGREE_SQL})
SELECT node, degree FROM d WHERE degree > (SELECT AVG(degree) FROM d)
"""


def write_degrees(degrees: DataFrame, out_dir: str) -> None:
    """``node<TAB>degree`` lines sorted by node."""
    write_delimited(degrees.select("node", "degree"), out_dir, sep="\t", sort_by=["node"])


def run_degree_jobs(spark: SparkSession, base_dir: str, degree_dir: str, hub_dir: str, t: float = DEFAULT_THRESHOLD) -> None:
    """The two chained jobs: degrees to one folder, hub nodes to another."""
    write_degrees(protein_weighted_degree(spark, base_dir, t), degree_dir)
    write_degrees(protein_hub_nodes(spark, base_dir, t), hub_dir)


def protein_components(spark: SparkSession, base_dir: str, threshold: float = 0.6) -> DataFrame:
    """Groups of proteins joined by interactions of at least ``threshold``, named by their smallest node, with their size."""
    kept = table(spark, base_dir, "protein_edges").filter(F.col("weight") >= threshold)
    groups = connected_components(kept, "src", "dst")
    return groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component").select("node", "component", "size")
