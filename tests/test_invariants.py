"""Laws that must hold on the real tables."""

import math

from pyspark.sql import functions as F

from tessellate.functions.scalars import strip_control
from tessellate.plans import air, chess, genome, liquor, protein, reviews


def test_degrees_sum_to_twice_kept_weight(spark, sf):
    deg = protein.protein_weighted_degree(spark, sf).agg(F.sum("degree")).first()[0]
    kept = spark.read.parquet(f"{sf}/protein_edges.parquet").filter("weight >= 0.6").agg(F.sum("weight")).first()[0]
    assert math.isclose(deg, 2 * kept, rel_tol=1e-9)


def test_kmer_totals_per_length(spark, sf):
    counts = genome.kmer_counts(spark, sf).groupBy(F.length("kmer").alias("k")).agg(F.sum("count").alias("n"))
    lines = spark.read.parquet(f"{sf}/dna_lines.parquet").select(F.length(strip_control("value")).alias("L"))
    for row in counts.collect():
        expected = lines.agg(F.sum(F.greatest(F.col("L") - row.k + 1, F.lit(0)))).first()[0]
        assert row.n == expected


def test_histogram_counts_all_values(spark, sf):
    total = air.air_pm25_histogram(spark, sf).agg(F.sum("count")).first()[0]
    assert total == spark.read.parquet(f"{sf}/city_readings.parquet").filter("pm25 IS NOT NULL").count()


def test_store_shares_sum_to_100(spark, sf):
    assert math.isclose(liquor.liquor_store_share(spark, sf).agg(F.sum("sales_percentage")).first()[0], 100.0, rel_tol=1e-9)


def test_pairs_symmetric(spark, sf):
    rows = {(r.player_a, r.player_b): r.games for r in chess.chess_frequent_pairs(spark, sf).collect()}
    assert all(rows.get((b, a)) == n for (a, b), n in rows.items())


def test_correlation_matrix_symmetric(spark, sf):
    cells = {(r.col_a, r.col_b): r.correlation for r in air.air_correlation_matrix(spark, sf).collect()}
    assert len(cells) == 25
    for (a, b), v in cells.items():
        assert cells[(b, a)] == v
        if a == b and v is not None:
            assert v == 1.0


def test_vocabulary_largest_id_is_size(spark, sf):
    vocab = reviews.review_vocabulary(spark, sf)
    n, top = vocab.agg(F.count(F.lit(1)), F.max("id")).first()
    assert n == top
