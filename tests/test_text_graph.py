import pytest

from tessellate.plans import books, chess, genome, liquor, orders, protein
from tests.oracle import assert_matches

CASES = [
    (protein.protein_weighted_degree, protein.PROTEIN_WEIGHTED_DEGREE_SQL),
    (protein.protein_hub_nodes, protein.PROTEIN_HUB_NODES_SQL),
    (books.word_frequencies, books.WORD_FREQUENCIES_SQL),
    (books.word_stats, books.WORD_STATS_SQL),
    (books.top_long_words, books.TOP_LONG_WORDS_SQL),
    (books.word_count_report, books.WORD_COUNT_REPORT_SQL),
    (books.numeronym_counts, books.NUMERONYM_COUNTS_SQL),
    (genome.kmer_counts, genome.KMER_COUNTS_SQL),
    (chess.chess_frequent_pairs, chess.CHESS_FREQUENT_PAIRS_SQL),
    (chess.chess_top_moves, chess.CHESS_TOP_MOVES_SQL),
    (liquor.liquor_top_item_per_zip, liquor.LIQUOR_TOP_ITEM_PER_ZIP_SQL),
    (liquor.liquor_store_share, liquor.LIQUOR_STORE_SHARE_SQL),
    (orders.order_ship_days, orders.ORDER_SHIP_DAYS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, fn, sql):
    assert assert_matches(fn(spark, sf), sf, sql) > 0


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, fn, sql):
    odd = f"{data_root}/odd"
    assert_matches(fn(spark, odd), odd, sql)


def test_liquor_monthly_sales_matches_sql(spark, sf, data_root):
    for base in (sf, f"{data_root}/odd"):
        assert_matches(liquor.liquor_monthly_sales(spark, base), base, liquor.LIQUOR_MONTHLY_SALES_SQL)
