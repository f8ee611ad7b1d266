"""Small hand-built tables for the generic operators, odd rows included."""

import math

from pyspark.sql import functions as F

from tessellate.functions import scalars as S
from tessellate.operators import aggregate as A
from tessellate.operators import cleaning as C
from tessellate.operators import graph as G
from tessellate.operators import ranking as K
from tessellate.operators import stats as X
from tessellate.operators import text as T
from tessellate.sources import io


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [(" 501.0 ", "1/2/2022", [1.0, 3.0, 2.0], "m"), ("1234567", "2022-01-31", [0.0, 0.0], "x"), (None, "junk", [5.0], None)],
        "z string, d string, a array<double>, s string",
    )
    rows = df.select(
        S.zero_pad("z").alias("zip"), S.parse_date("d").alias("date"), S.argmax("a").alias("am"),
        S.softmax("a").alias("sm"), S.map_values("s", {"m": 0, "f": 1}).alias("code"),
        S.threshold_label(F.col("a")[0], 0.5).alias("t"),
    ).collect()
    assert [r.zip for r in rows] == ["00501", "1234567", None]
    assert [str(r.date) for r in rows] == ["2022-01-02", "2022-01-31", "None"]
    assert [r.am for r in rows] == [1, 0, 0]
    assert math.isclose(sum(rows[0].sm), 1.0) and rows[1].sm == [0.5, 0.5]
    assert [r.code for r in rows] == [0, None, None]
    assert [r.t for r in rows] == [1, 0, 1]


def test_scale_flatten_and_days(spark):
    df = spark.createDataFrame([([[0, 255], [51, 102]],)], "img array<array<int>>")
    assert df.select(S.scale_flatten("img").alias("v")).first().v == [0.0, 1.0, 0.2, 0.4]
    ts = spark.sql("SELECT TIMESTAMP_NTZ'2020-01-01 22:00:00' AS a, TIMESTAMP_NTZ'2020-01-02 00:00:00' AS b")
    assert ts.select(S.days_between("a", "b").alias("d"), S.days_between("b", "a").alias("e")).first() == (0, -1)


def test_coerce_and_missing(spark):
    df = spark.createDataFrame([("2006.0", " 1,5 "), ("N/A", "  "), (None, "x")], "a string, b string")
    out = C.coerce_numeric(df, ["a"], "int").collect()
    assert [r.a for r in out] == [2006, None, None]
    assert C.drop_missing(df, ["b"], blank_is_missing=True).count() == 2


def test_split_records_skips_wrong_arity(spark):
    lines = spark.createDataFrame([("1 2 0.5",), ("3 4",), ("x 5 0.7",), ("6 7 0.9 ",)], "value string")
    out = io.split_records(lines, " ", {"src": (0, "bigint"), "dst": (1, "bigint"), "w": (2, "double")}, arity=3).collect()
    assert [(r.src, r.dst, r.w) for r in out] == [(1, 2, 0.5), (None, 5, 0.7), (6, 7, 0.9)]


def test_weighted_degree_example(spark):
    edges = spark.createDataFrame([(1, 2, 0.5), (2, 2, 1.0), (2, 3, 0.4), (4, 5, None)], "src long, dst long, weight double")
    deg = {r.node: r.degree for r in G.weighted_degree(edges, 0.5).collect()}
    assert deg == {1: 0.5, 2: 2.5}
    hubs = G.above_average_nodes(spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "node long, degree double"))
    assert [r.node for r in hubs.collect()] == [3]


def test_frequent_pairs_symmetric(spark):
    games = spark.createDataFrame([("a", "b")] * 3 + [("b", "a")] * 3 + [("c", "c")] * 3, "w string, b string")
    out = {(r.player_a, r.player_b): r.games for r in G.frequent_pairs(games, "w", "b", 5).collect()}
    assert out == {("a", "b"): 6, ("b", "a"): 6, ("c", "c"): 6}


def test_kmer_example_and_chunking(spark):
    lines = spark.createDataFrame([("AAAA",), ("C",), ("",), ("ACGTAC\\r",)], "value string")
    base = {r.kmer: r["count"] for r in T.kmer_counts(lines).collect()}
    assert base["AA"] == 3 and base["AAA"] == 2 and base["AAAA"] == 1
    chunked = {r.kmer: r["count"] for r in T.kmer_counts(lines, chunk=2).collect()}
    assert chunked == base


def test_word_tokens_example(spark):
    df = spark.createDataFrame([("Don't pay 3rd-rate b2b",), ("\tCafé\r",)], "value string")
    assert sorted(r.word for r in T.words(df).collect()) == sorted(["don", "t", "pay", "rate", "b2b", "café"])
    nums = {r.numeronym: r["count"] for r in T.numeronym_counts(spark.createDataFrame([("International the an",)], "value string")).collect()}
    assert nums == {"i11l": 1, "t1e": 1}


def test_histogram_example(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (10.0,), (None,)], "v double")
    assert [r["count"] for r in X.histogram(df, "v", 5).orderBy("bin").collect()] == [2, 0, 0, 0, 1]
    const = X.histogram(spark.createDataFrame([(3.0,)], "v double"), "v", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in const] == [(2.5, 3.0, 0), (3.0, 3.5, 1)]


def test_poisson_example(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "v double")
    rows = {r.value: (r["count"], r.expected) for r in X.poisson_fit(df, "v").collect()}
    rate = 4 / 3
    assert rows[0][0] == 1 and rows[2][0] == 2
    assert math.isclose(rows[2][1], 3 * math.exp(-rate) * rate ** 2 / 2)


def test_ranking_and_sets(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), (None, 1)], "k string, v int")
    top = K.top_rows(df, [F.col("v").desc(), F.col("k")], 2).collect()
    assert [(r.rank, r.k) for r in top] == [(1, "c"), (2, "a")]
    assert [r.k for r in K.sort_rows(df, ["k"], True).collect()] == ["a", "b", "c", None]
    assert A.append_rows(df, df.select("k")).count() == 8
    assert A.distinct_rows(df.unionByName(df), ["k"]).count() == 4
    ext = K.extremes(spark.createDataFrame([("x", "2020-01", 5.0), ("x", "2020-02", 5.0), ("x", "2020-03", 1.0)], "g string, m string, v double"), ["g"], "m", "v").first()
    assert (ext.highest_m, ext.lowest_m) == ("2020-01", "2020-03")


def test_dedupe_and_share(spark):
    df = spark.createDataFrame([(3, "k", "x"), (1, "k", "y"), (2, "j", "z")], "line long, key string, val string")
    assert sorted((r.key, r.val) for r in C.dedupe(df, ["key"], ["line"]).collect()) == [("j", "z"), ("k", "y")]
    shares = A.share_of_total(spark.createDataFrame([("a", 1.0), ("b", 3.0)], "s string, x double"), "s", "x").collect()
    assert [(r.s, r.share) for r in shares] == [("b", 75.0), ("a", 25.0)]


def test_writers_round_trip(spark, tmp_out):
    df = spark.createDataFrame([("b", 2), ("a", 1)], "k string, n long")
    io.write_delimited(df, tmp_out + "/d", sort_by=["k"])
    assert [r.value for r in spark.read.text(tmp_out + "/d").collect()] == ["a\t1", "b\t2"]
    io.write_lines(df, "%s and %d", ["k", "n"], tmp_out + "/l", order_by=["k"])
    assert sorted(r.value for r in spark.read.text(tmp_out + "/l").collect()) == ["a and 1", "b and 2"]
    io.write_results({"first": (df, ["k"])}, tmp_out + "/r")
    assert len(spark.read.text(tmp_out + "/r").collect()) == 3


def test_match_mentions_literal(spark):
    docs = spark.createDataFrame([("Halvard & Sons rock",), ("nothing",), (None,)], "t string")
    terms = spark.createDataFrame([("halvard & sons",), ("a.c",)], "term string")
    assert [r.t for r in A.match_mentions(docs, terms, "t", "term").collect()] == ["Halvard & Sons rock"]


def _brute_knn(train, queries, k):
    out = {}
    for qk, qv in queries:
        near = sorted(train, key=lambda t: (math.dist(t[1], qv), t[0]))[:k]
        labels = [t[2] for t in near]
        out[qk] = max(sorted(set(labels)), key=labels.count)
    return out


def test_break_even_sides(spark):
    df = spark.createDataFrame([("a", 10.0, 15.0, "Drama"), ("b", 10.0, 10.0, "Comedy"), ("c", 10.0, 4.0, "Drama"), ("d", None, 3.0, "War")],
                               "title string, budget double, revenue double, genre string")
    rows = {r.title: (r.profit, r.side, r.genre) for r in X.break_even(df, "budget", "revenue", keep=["title", "genre"]).collect()}
    assert rows == {"a": (5.0, 1, "Drama"), "b": (0.0, 0, "Comedy"), "c": (-6.0, -1, "Drama")}


def test_match_mentions_equals_comparing_all(spark):
    texts = ["Ab 12 345", "ab 12 345", "b", "", None, "É日本 x12", "ab 12 345"]
    words = [str(i) for i in range(400)] + ["", "B", "é日", "日本 X", "ab 12 3456", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    terms = spark.createDataFrame([(w,) for w in [*words, None, "B"]], "term string")
    got = sorted((r.id, r.term) for r in A.match_mentions(docs, terms, "t", "term").collect())
    assert got == sorted((i, w) for i, t in enumerate(texts) if t is not None for w in words if w.lower() in t.lower())


def test_publishers_with_equal_decimal_sums_rank_by_name(spark, tmp_out):
    from tessellate.plans.games import games_top_publishers

    # Summed as doubles, 0.1 + 0.2 would come before 0.3.
    rows = [("B", "0.1"), ("B", "0.2"), ("A", "0.3"), ("C", "N/A"), (None, "9")]
    spark.createDataFrame(rows, "Publisher string, Global_Sales string").selectExpr("*", "2006.0D AS Year").write.parquet(f"{tmp_out}/games/game_titles.parquet")
    assert [tuple(r) for r in games_top_publishers(spark, f"{tmp_out}/games").collect()] == [(1, "A", 0.3), (2, "B", 0.3)]


def test_equal_degrees_have_no_hub(spark):
    # A triangle whose edges all weigh 0.1, three times over: every degree is 0.6.
    edges = spark.createDataFrame([(1, 2, 0.1), (2, 3, 0.1), (3, 1, 0.1)] * 3, "src long, dst long, weight double")
    deg = G.weighted_degree(edges, 0.0, exact_scale=6)
    assert len({r.degree for r in deg.collect()}) == 1
    assert G.above_average_nodes(deg).count() == 0


def test_filters_tidy_and_derive(spark):
    df = spark.createDataFrame([("2015-12-31", 1), ("2016-01-01", 2), ("2019-12-31", 3), ("2020-01-01", 4), (None, 5)], "d string, v int")
    dated = df.withColumn("d", F.to_date("d"))
    assert [r.v for r in C.filter_years(dated, "d", 2016, 2019).orderBy("v").collect()] == [2, 3]
    messy = spark.createDataFrame([(1, 2, 3)], "` Rank ` int, `Name;` int, drop_me int")
    tidy = C.tidy_columns(messy, drop=["drop_me"], rename={"Rank": "position"})
    assert tidy.columns == ["position", "Name"]
    assert C.derive(df, w=F.col("v") * 2).select("w").first().w == 2


def test_summaries_and_counts(spark):
    df = spark.createDataFrame([("a", 1, "2020-01-05"), ("a", 3, "2020-01-20"), ("b", None, "2020-02-01"), (None, 2, None)], "k string, v int, d string")
    s = A.summarize(df, total=F.sum("v"), rows=F.count(F.lit(1))).first()
    assert (s.total, s.rows) == (6, 4)
    vc = [(r.k, r["count"]) for r in A.value_counts(df, "k").collect()]
    assert vc == [("a", 2), ("b", 1)]
    mt = A.mean_of_totals(df.filter("k IS NOT NULL"), "k", {"v": "v"}, digits=2).first()
    assert mt.v == 4.0
    mc = [(r.year_month, r["count"]) for r in A.monthly_counts(df, F.to_date("d")).collect()]
    assert mc == [("2020-01", 2), ("2020-02", 1)]


def test_csv_readers_and_query(spark, tmp_path):
    # Made-up rows for the test, with a doubled quote inside a quoted field.
    p = tmp_path / "h.csv"
    p.write_text('id,name\n1,"Say ""hi"", Bob"\n2,Ann\n')
    df = io.read_csv(spark, str(p), "id int, name string")
    assert [r.name for r in df.orderBy("id").collect()] == ['Say "hi", Bob', "Ann"]
    t = tmp_path / "t.tsv"
    t.write_text("ham\tsee you\nspam\twin now\n")
    sms = io.read_delimited(spark, str(t), ["label", "text"])
    assert sms.count() == 2 and sms.columns == ["label", "text"]
    out = io.query(spark, "WITH c AS (SELECT label, COUNT(*) AS n FROM msgs GROUP BY label) SELECT * FROM c ORDER BY label", msgs=sms)
    assert [(r.label, r.n) for r in out.collect()] == [("ham", 1), ("spam", 1)]
    lines = io.read_lines(spark, str(t))
    assert lines.columns == ["value"] and lines.count() == 2


def test_exact_mean_rounds_once(spark):
    # 24689 / 2000 = 12.3445: to two places that is 12.34, and 24691 / 2000 = 12.3455 gives 12.35.
    df = spark.createDataFrame([(24689, 2000), (24691, 2000), (-5, 2)], "t long, n long")
    got = [r.m for r in df.select(S.exact_mean("t", "n", 2).alias("m")).collect()]
    assert got == [12.34, 12.35, -2.5]
