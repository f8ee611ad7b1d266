"""Operators whose plain form fails on long texts, long name lists or many distinct values. All texts are made up for the tests."""

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from tessellate.operators import text as T
from tessellate.operators.stats import box_summary, exact_quantiles
from tessellate.sources.io import write_results


def test_quantiles_equal_percentile(spark):
    rng = random.Random(2)
    for n, values in ((1, 5), (2, 5), (7, 3), (5000, 10**9), (5000, 4), (1001, 50)):
        frame = spark.createDataFrame([(float(rng.randrange(-values, values)),) for _ in range(n)], "v double").repartition(5)
        shares = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
        expected = frame.agg(F.percentile("v", F.array(*map(F.lit, shares))).alias("p")).first().p
        found = exact_quantiles(frame, shares)
        assert all(abs(a - b) <= 1e-9 * max(1, abs(b)) for a, b in zip(found, expected)), (n, found, expected)


def test_box_of_no_values(spark):
    assert tuple(box_summary(spark.createDataFrame([(None,)], "v double"), "v").first()) == (None,) * 5 + (0,)


def plain_mentions(texts, names) -> dict:
    pattern = lambda name: re.compile(r"(?<![^\W_])" + re.escape(name.lower()) + r"(?![^\W_])")
    return {name: sum(len(pattern(name).findall(t.lower())) for t in texts if t is not None) for name in names}


def test_mentions_equal_a_plain_search(spark):
    names = ["Halvard & Sons", "Veyra", "Dunmore Supply", ".NOTE", "Ya!", "Ostrava  Tech", "Émile-2", "a b", "Sons", "never"]
    rng = random.Random(6)
    scraps = [*names, "veyra", "VEYRAS", "x", "é", "&", ".", "!", "_", " ", "  ", "\n", "9", "halvard & sons", ".note", "ya!!", "1"]
    texts = [None, "", *("".join(rng.choice(scraps) + rng.choice(["", " ", ",", "."]) for _ in range(12)) for _ in range(400))]
    frame = spark.createDataFrame([(t, "clash") for t in texts], "t string, org string")
    found = {r.org: r.mentions for r in T.entity_mentions(frame, "t", names).collect()}
    assert found == plain_mentions(texts, names) and min(found[n] for n in names[:9]) > 0


def test_many_names_cost_little_more_than_few(spark):
    rng = random.Random(6)
    texts = spark.createDataFrame([(" ".join(f"name{rng.randrange(10**6)}" for _ in range(40)),) for _ in range(5000)], "t string").cache()
    few, many = (spark.range(n).select(F.concat(F.lit("Name"), "id").alias("org")).cache() for n in (15, 100_000))

    def seconds(names) -> float:
        begin = time.perf_counter()
        assert T.entity_mentions(texts, "t", names).count() == names.count()
        return time.perf_counter() - begin

    seconds(many), seconds(few)
    assert seconds(many) < 5 * seconds(few) + 1


def test_kmers_of_long_lines(spark):
    rng = random.Random(9)
    lines = ["".join(rng.choices("ACGTN\U0001F600", k=k)) for k in (1, 2, 127, 128, 129, 130, 131, 132, 256, 257, 5000)]
    found = {r.kmer: r["count"] for r in T.kmer_counts(spark.createDataFrame([(x,) for x in lines], "value string")).collect()}
    assert found == Counter(x[i : i + k] for x in lines for k in (2, 3, 4) for i in range(len(x) - k + 1))


def test_sequences_of_long_texts(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(50)]
    vocab = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words[:40])], "word string, id long")
    rows = [(str(n), rng.choices(words, k=n)) for n in (0, 1, 5, 3000)] * 2 + [("ab c", ["w1", "w2"]), ("a bc", ["w1w2"]), ("null", None)]
    encoded = T.encode_sequences(spark.createDataFrame(rows, "text string, tokens array<string>"), vocab, 4000)
    known = lambda tokens: [words.index(w) + 1 for w in tokens or [] if w in words[:40]]
    expected = Counter((text, tuple(known(tokens))) for text, tokens in rows)
    assert Counter((r.text, tuple(i for i in r.ids if i)) for r in encoded.collect()) == expected
    decoded = T.decode_sequences(encoded, vocab)
    assert Counter(map(tuple, decoded.collect())) == Counter((text, " ".join(words[i - 1] for i in ids)) for text, ids in expected.elements())


def test_report_sections_are_written_in_order_by_many_tasks(spark, tmp_path):
    big = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("n"), F.lit("a,b").alias("t")).repartition(8)
    small = spark.createDataFrame([("y", None), ("x", 1.5)], "k string, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_results({"Big": (big, ["n"]), "Small": (small, ["k"]), "None": (small.limit(0), [])}, f"{tmp_path}/r")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    lines = lambda n: [x for f in sorted((tmp_path / "r" / f"section={n}").glob("*.txt")) for x in f.read_text().splitlines()]
    assert lines(0) == ["Big\tn,t", *(f'Big\t{i},"a,b"' for i in range(20_000))]
    assert lines(1) == ["Small\tk,v", "Small\tx,1.5", "Small\ty,"] and lines(2) == ["None\tk,v"]
    assert len(list((tmp_path / "r" / "section=0").glob("*.txt"))) > 1
