"""Physical-plan properties that matter at scale."""

import pytest

from tessellate.plans import air, books, chess, genome, liquor, protein, reviews, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_QUERIES = [
    sales.invoice_top_totals, sales.product_top_invoices, sales.invoice_mean_totals, books.word_frequencies,
    books.numeronym_counts, genome.kmer_counts, chess.chess_frequent_pairs, protein.protein_hub_nodes,
    liquor.liquor_top_item_per_zip, air.air_pm25_histogram, air.air_correlation_matrix, reviews.review_sentiment,
    reviews.review_top_per_sentiment,
]


@pytest.mark.parametrize("fn", LAZY_QUERIES, ids=[f.__name__ for f in LAZY_QUERIES])
def test_no_python_evaluation(spark, sf, fn):
    plan = _plan(fn(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_invoices_prunes_and_preaggregates(spark, sf):
    plan = _plan(sales.invoice_top_totals(spark, sf))
    assert "TakeOrderedAndProject" in plan
    assert "partial_sum" in plan
    assert "ReadSchema: struct<InvoiceNo:string,Quantity:int,UnitPrice:double>" in plan


def test_top_per_group_limits_before_shuffle(spark, sf):
    plan = _plan(reviews.review_top_per_sentiment(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_item_per_zip_uses_partial_aggregation(spark, sf):
    plan = _plan(liquor.liquor_top_item_per_zip(spark, sf))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_results_do_not_change_with_partitioning(spark, sf):
    a = sorted(books.numeronym_counts(spark, sf).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(books.numeronym_counts(spark, sf).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
