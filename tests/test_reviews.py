import re

import pytest

from tessellate.operators import text as T
from tessellate.plans import reviews as R
from tests.oracle import assert_matches

CASES = [
    (R.review_null_counts, R.REVIEW_NULL_COUNTS_SQL),
    (R.review_rating_counts, R.REVIEW_RATING_COUNTS_SQL),
    (R.review_recommend_counts, R.REVIEW_RECOMMEND_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, fn, sql):
    assert assert_matches(fn(spark, sf), sf, sql) > 0


def _texts(spark, sf):
    return [r.review_text for r in spark.read.parquet(f"{sf}/reviews.parquet").select("review_text").collect() if r.review_text is not None]


def _clean(t):
    t = t.lower()
    t = re.sub(r"https?://\S+|www\.\S+", "", t)
    toks = re.findall(r"[^\W_]+", t)
    return [w for w in toks if w not in T.DEFAULT_STOPWORDS]


def test_clean_corpus_matches_python(spark, sf):
    got = sorted((r.text, r.clean_text) for r in R.review_clean_corpus(spark, sf).collect())
    exp = sorted((t, " ".join(_clean(t))) for t in _texts(spark, sf))
    assert got == exp


def test_clean_corpus_edge_rows(spark):
    # Made-up review texts for the test: a link, punctuation only, accents and digits.
    df = spark.createDataFrame(
        [("See https://x.example/a?b=1 and www.shop.example NOW!!",), ("...",), ("Café 3rd the",), (None,)], "review_text string"
    )
    rows = [r.clean_text for r in T.clean_corpus(df, "review_text").collect()]
    assert rows == ["see now", "", "café 3rd"]


def test_vocabulary_ids_dense(spark, sf):
    vocab = R.review_vocabulary(spark, sf).collect()
    counts = {}
    for t in _texts(spark, sf):
        for w in _clean(t):
            counts[w] = counts.get(w, 0) + 1
    order = sorted(counts, key=lambda w: (-counts[w], w))
    assert {r.word: (r["count"], r.id) for r in vocab} == {w: (counts[w], i + 1) for i, w in enumerate(order)}


def test_encode_decode_law(spark, sf):
    vocab = {r.word for r in R.review_vocabulary(spark, sf).collect()}
    enc = R.review_encode_sequences(spark, sf).collect()
    assert all(len(r.ids) == 20 and len(r.mask) == 20 for r in enc)
    assert all(m == (1 if i else 0) for r in enc for i, m in zip(r.ids, r.mask))
    dec = sorted((r.text, r.decoded) for r in R.review_decode_sequences(spark, sf).collect())
    exp = sorted((t, " ".join([w for w in _clean(t) if w in vocab][:20])) for t in _texts(spark, sf))
    assert dec == exp


def test_sentiment_matches_python(spark, sf):
    got = sorted((r.text, r.polarity, r.sentiment) for r in R.review_sentiment(spark, sf).collect())
    exp = []
    for t in _texts(spark, sf):
        ws = [T.DEFAULT_LEXICON[w] for w in re.findall("[a-z]+", t.lower()) if w in T.DEFAULT_LEXICON]
        p = sum(ws) / len(ws) if ws else 0.0
        exp.append((t, p, "positive" if p > 0 else "negative" if p < 0 else "neutral"))
    assert got == sorted(exp)
    counts = {r.sentiment: r.reviews for r in R.review_sentiment_counts(spark, sf).collect()}
    assert sum(counts.values()) == len(exp)


def test_top_orgs_match_python(spark, sf):
    mentions = {}
    for name in T.DEFAULT_GAZETTEER:
        pat = re.compile(r"(?<![^\W_])" + re.escape(name) + r"(?![^\W_])", re.IGNORECASE)
        mentions[name] = sum(len(pat.findall(t)) for t in _texts(spark, sf))
    ranked = sorted([n for n in mentions if mentions[n] > 0], key=lambda n: (-mentions[n], n))[:5]
    got = [(r.rank, r.org, r.mentions) for r in R.review_top_orgs(spark, sf).orderBy("rank").collect()]
    assert got == [(i + 1, n, mentions[n]) for i, n in enumerate(ranked)]


def test_sentiment_by_org_counts(spark, sf):
    orgs = [r.org for r in R.review_top_orgs(spark, sf).collect()]
    scored = R.review_sentiment(spark, sf).collect()
    got = {r.org: (r.positive, r.negative, r.neutral) for r in R.review_sentiment_by_org(spark, sf).collect()}
    for org in orgs:
        hits = [r.sentiment for r in scored if org.lower() in r.text.lower()]
        assert got[org] == (hits.count("positive"), hits.count("negative"), hits.count("neutral"))


def test_top_per_sentiment_order(spark, sf):
    rows = R.review_top_per_sentiment(spark, sf).collect()
    for s in {r.sentiment for r in rows}:
        ranks = sorted(r.rank for r in rows if r.sentiment == s)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 5


def test_classifier_beats_majority(spark, sf):
    rows = {r.part: r for r in R.review_recommend_classifier(spark, sf).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert 0 <= r.accuracy <= 1 and r.log_loss >= 0
    commonest = R.labelled_reviews(spark, sf).filter("part = 'train'").groupBy("label").count().agg({"count": "max"}).first()[0]
    assert rows["train"].accuracy > commonest / rows["train"].rows


def test_score_table_law(spark, sf):
    for r in R.review_score_table(spark, sf).collect():
        assert r.predicted == (r.prob_true > 0.5)
        assert abs(r.confidence - max(r.prob_true, 1 - r.prob_true)) < 1e-12


def test_model_save_reload(spark, sf, tmp_out):
    row = R.model_save_reload(spark, sf, folder=tmp_out + "/model").first()
    assert row.rows > 0 and row.mismatches == 0


def test_encode_and_decode_small_corpus(spark):
    rows = [("B a?", ["b", "a"]), ("B a?", ["b", "a"]), ("x", ["x"]), ("", []), ("a a b a", ["a", "a", "b", "a"])]
    corpus = spark.createDataFrame(rows, "text string, tokens array<string>")
    vocab = spark.createDataFrame([("a", 9, 1), ("b", 5, 2)], "word string, count long, id long")
    encoded = T.encode_sequences(corpus, vocab, 3)
    assert sorted((r.text, r.ids, r["mask"]) for r in encoded.collect()) == [
        ("", [0, 0, 0], [0, 0, 0]), ("B a?", [2, 1, 0], [1, 1, 0]), ("B a?", [2, 1, 0], [1, 1, 0]),
        ("a a b a", [1, 1, 2], [1, 1, 1]), ("x", [0, 0, 0], [0, 0, 0]),
    ]
    decoded = T.decode_sequences(encoded, vocab.filter("id = 2"))
    assert sorted(map(tuple, decoded.collect())) == [("", ""), ("B a?", "b ?"), ("B a?", "b ?"), ("a a b a", "? ? b"), ("x", "")]


SQL_CASES = [
    (R.review_clean_corpus, R.REVIEW_CLEAN_CORPUS_SQL),
    (R.review_sentiment, R.REVIEW_SENTIMENT_SQL),
    (R.review_sentiment_counts, R.REVIEW_SENTIMENT_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_text_queries_match_sql(spark, sf, fn, sql):
    assert assert_matches(fn(spark, sf), sf, sql) > 0


def test_top_per_sentiment_matches_sql(spark, sf):
    assert assert_matches(R.review_top_per_sentiment(spark, sf), sf, R.REVIEW_TOP_PER_SENTIMENT_SQL) > 0


SEQ_SQL = [
    (R.review_vocabulary, R.REVIEW_VOCABULARY_SQL),
    (R.review_encode_sequences, R.REVIEW_ENCODE_SEQUENCES_SQL),
    (R.review_decode_sequences, R.REVIEW_DECODE_SEQUENCES_SQL),
]


@pytest.mark.parametrize("fn,sql", SEQ_SQL, ids=[c[0].__name__ for c in SEQ_SQL])
def test_sequences_match_sql(spark, sf, data_root, fn, sql):
    for base in (sf, f"{data_root}/odd"):
        assert_matches(fn(spark, base), base, sql)


ORG_SQL = [
    (R.review_top_orgs, R.REVIEW_TOP_ORGS_SQL),
    (R.review_sentiment_by_org, R.REVIEW_SENTIMENT_BY_ORG_SQL),
    (R.review_terms_by_org, R.REVIEW_TERMS_BY_ORG_SQL),
]


@pytest.mark.parametrize("fn,sql", ORG_SQL, ids=[c[0].__name__ for c in ORG_SQL])
def test_org_queries_match_sql(spark, sf, data_root, fn, sql):
    for base in (sf, f"{data_root}/odd"):
        assert_matches(fn(spark, base), base, sql)


def test_monthly_sentiment_matches_sql(spark, sf, data_root):
    for base in (sf, f"{data_root}/odd"):
        assert_matches(R.review_monthly_sentiment(spark, base), base, R.REVIEW_MONTHLY_SENTIMENT_SQL)
