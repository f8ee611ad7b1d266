"""Imports of raw files, rules between products and break-even. All rows are made up for the tests."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import combinations

from tessellate.functions.scalars import parse_dollars
from tessellate.operators.baskets import association_rules
from tessellate.plans.films import FILM_BREAK_EVEN_SQL, film_break_even
from tessellate.plans.messages import import_messages
from tessellate.plans.sales import COLUMNS, import_invoices, product_association_rules
from tests.oracle import assert_matches


def test_import_of_raw_invoices(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        (",".join(COLUMNS) + '\r\n5,85A," BAG, ""RED""\nBIG ",6,2010-12-01 08:26:00,2.55,17850,UK\r\nC6,x,"",-1,2010-12-01 08:26:00,0.1,,UK\r\n').encode()
    )
    (tmp_path / "b.csv").write_text(",".join(COLUMNS) + "\n7,y,,1,2011-01-01T00:00:00Z,3,9,UK\n")
    day = datetime(2010, 12, 1, 8, 26)
    assert sorted(map(tuple, import_invoices(spark, str(tmp_path)).collect())) == [
        ("5", "85A", ' BAG, "RED"\nBIG ', 6, day, 2.55, 17850, "UK"),
        ("7", "y", None, 1, datetime(2011, 1, 1), 3.0, 9, "UK"),
        ("C6", "x", "", -1, day, 0.1, None, "UK"),
    ]


def test_import_of_messages(spark, tmp_path):
    (tmp_path / "a.tsv").write_text('ham\t"see\tyou\n"\nspam\t win \nother\t""\n')
    assert Counter(map(tuple, import_messages(spark, str(tmp_path)).collect())) == Counter([(0, "see\tyou\n"), (1, " win "), (None, "")])


def test_rules_worked_by_hand(spark):
    rows = [(1, "a"), (1, "b"), (2, "b"), (2, "a"), (2, "a"), (3, "a"), (4, None), (None, "b")]
    found = association_rules(spark.createDataFrame(rows, "basket int, item string"), "basket", "item").collect()
    assert {(*r.antecedent, r.consequent): (r.baskets, r.support, r.confidence, r.lift) for r in found} == {("a", "b"): (2, 2 / 3, 2 / 3, 1.0), ("b", "a"): (2, 2 / 3, 1.0, 1.0)}
    assert association_rules(spark.createDataFrame([], "basket int, item string"), "basket", "item").collect() == []


def test_rules_equal_brute_force(spark):
    rng = random.Random(4)
    baskets = [frozenset(i for i in "abcdefg" if rng.random() < 0.6) or frozenset("a") for _ in range(200)]
    held = lambda items: sum(items <= basket for basket in baskets)
    frame = spark.createDataFrame([(n, i) for n, basket in enumerate(baskets) for i in basket], "basket int, item string").repartition(4)
    # Both limits are met exactly by some sets, so a rounded comparison would lose them.
    support, confidence = Decimal(held(frozenset("abc"))) / 200, Decimal("0.6")
    expected = {}
    for size in range(2, 8):
        for items in map(frozenset, combinations("abcdefg", size)):
            for c in items:
                n, of = held(items), held(items - {c})
                if n >= support * 200 and n and n >= confidence * of:
                    expected[tuple(sorted(items - {c})), c] = (n, n / 200, n / of)
    found = association_rules(frame, "basket", "item", support, confidence).collect()
    assert {(tuple(r.antecedent), r.consequent): (r.baskets, r.support, r.confidence) for r in found} == expected
    assert len(found) == len(expected) and any(len(a) > 1 for a, _ in expected)


def test_product_rules_hold_on_the_invoices(spark, sf):
    rules = product_association_rules(spark, sf, 0.02, 0.3).collect()
    lines = spark.read.parquet(f"{sf}/invoice_lines.parquet").filter("Quantity > 0 AND Description IS NOT NULL").select("InvoiceNo", "Description").collect()
    baskets = {}
    for invoice, product in lines:
        baskets.setdefault(invoice, set()).add(product)
    held = lambda items: sum(set(items) <= basket for basket in baskets.values())
    assert rules and all(r.baskets == held([*r.antecedent, r.consequent]) >= 0.02 * len(baskets) and r.confidence == r.baskets / held(r.antecedent) >= 0.3 for r in rules)
    assert any(len(r.antecedent) > 1 for r in rules)


def test_dollars(spark):
    texts = {"$1,234,000": 1234000, " 12.50 ": 12.5, "-$3": -3, "unknown": None, "": None, None: None, "1,23": None, "7": 7}
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_dollars("t").alias("n"))
    assert {r.t: r.n for r in frame.collect()} == texts


def test_film_break_even(spark, sf, data_root):
    assert assert_matches(film_break_even(spark, sf), sf, FILM_BREAK_EVEN_SQL) > 0
    odd = f"{data_root}/odd"
    assert assert_matches(film_break_even(spark, odd), odd, FILM_BREAK_EVEN_SQL) > 0
    assert {r.side for r in film_break_even(spark, sf).select("side").distinct().collect()} == {-1, 0, 1}
