"""Product review analytics (``reviews``): counts, the cleaned corpus and its
vocabulary, lexicon sentiment, organisation mentions and a recommendation
classifier.

Rows without ``review_text`` are dropped wherever text is needed; repeated
reviews stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import text as T
from tessellate.operators.aggregate import null_counts
from tessellate.operators.features import split_flag
from tessellate.operators.metrics import evaluate
from tessellate.operators.models import load_model, save_model, score_table, text_classifier
from tessellate.operators.ranking import top_rows_per_group
from tessellate.session import scratch_path
from tessellate.sources.io import table

REVIEW_COLUMNS = ["id", "name", "brand", "review_date", "do_recommend", "rating", "review_text", "review_title", "username"]
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "reviews")


def _with_text(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    df = _reviews(spark, base_dir)
    return df.filter(F.col("review_text").isNotNull()).select(*cols) if cols else df.filter(F.col("review_text").isNotNull())


def review_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the raw review table."""
    return null_counts(_reviews(spark, base_dir))


REVIEW_NULL_COUNTS_SQL = "UNPIVOT (SELECT " + ", ".join(
    f"COUNT(*) - COUNT({c}) AS {c}" for c in REVIEW_COLUMNS
) + " FROM reviews) ON COLUMNS(*) INTO NAME column_name VALUE nulls"


def review_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with text per star rating, by rating."""
    df = _with_text(spark, base_dir, "rating").filter(F.col("rating").isNotNull())
    return df.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews")).orderBy("rating")


REVIEW_RATING_COUNTS_SQL = """
SELECT rating, COUNT(*) AS reviews FROM reviews WHERE review_text IS NOT NULL AND rating IS NOT NULL
GROUP BY rating ORDER BY rating
"""


def review_recommend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with text that do and do not recommend the product."""
    df = _with_text(spark, base_dir, "do_recommend").filter(F.col("do_recommend").isNotNull())
    return df.groupBy(F.col("do_recommend").alias("recommend")).agg(F.count(F.lit(1)).alias("reviews"))


REVIEW_RECOMMEND_COUNTS_SQL = """
SELECT do_recommend AS recommend, COUNT(*) AS reviews FROM reviews
WHERE review_text IS NOT NULL AND do_recommend IS NOT NULL GROUP BY 1
"""


def review_clean_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased texts without links, punctuation and stop words."""
    return T.clean_corpus(_reviews(spark, base_dir), "review_text").select("text", "clean_text")


def review_vocabulary(spark: SparkSession, base_dir: str, fit_rows: DataFrame | None = None) -> DataFrame:
    """Words of the cleaned corpus with counts and ids 1.. by falling count."""
    rows = fit_rows if fit_rows is not None else _reviews(spark, base_dir)
    return T.vocabulary(T.clean_corpus(rows, "review_text"))


def review_encode_sequences(spark: SparkSession, base_dir: str, max_len: int = 20) -> DataFrame:
    """Each cleaned review as ``max_len`` word ids with an attention mask."""
    corpus = T.clean_corpus(_reviews(spark, base_dir), "review_text")
    return T.encode_sequences(corpus, review_vocabulary(spark, base_dir), max_len)


def review_decode_sequences(spark: SparkSession, base_dir: str, max_len: int = 20) -> DataFrame:
    """The encoded reviews turned back into words (unknown ids become ``?``)."""
    vocab = review_vocabulary(spark, base_dir)
    corpus = T.clean_corpus(_reviews(spark, base_dir), "review_text")
    encoded = T.encode_sequences(corpus, vocab, max_len)
    return T.decode_sequences(encoded, vocab)


def review_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon polarity and its label for every review text."""
    return T.score_sentiment(_reviews(spark, base_dir), "review_text", keep=["id", "username"]).select(
        "id", "username", "text", "polarity", "sentiment"
    )


def review_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per sentiment label."""
    return review_sentiment(spark, base_dir).groupBy("sentiment").agg(F.count(F.lit(1)).alias("reviews"))


def review_top_per_sentiment(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` reviews with the strongest polarity within each label."""
    scored = review_sentiment(spark, base_dir)
    order = [F.abs("polarity").desc(), F.col("id").asc(), F.col("username").asc(), F.col("text").asc()]
    top = top_rows_per_group(scored, "sentiment", order, k)
    return top.select("sentiment", "rank", "id", "username", "text", "polarity")


def review_top_orgs(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Organisations of the name list mentioned most often in review texts."""
    return T.top_entities(_reviews(spark, base_dir), "review_text", T.DEFAULT_GAZETTEER, k)


def review_sentiment_by_org(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Positive, negative and neutral review counts per top organisation."""
    return T.sentiment_by_entity(review_sentiment(spark, base_dir), review_top_orgs(spark, base_dir, k))


def review_terms_by_org(spark: SparkSession, base_dir: str, k: int = 20, orgs: int = 5) -> DataFrame:
    """The ``k`` commonest cleaned words in the reviews mentioning each top organisation."""
    docs = _reviews(spark, base_dir).select(F.col("review_text").alias("text"))
    return T.terms_by_entity(docs, review_top_orgs(spark, base_dir, orgs), "text", k)


# ---------------------------------------------------------------- classifier


def labelled_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with text and a recommendation, tagged 'train' or 'test' by a
    stable hash of the whole row (repeats land in the same part)."""
    df = _reviews(spark, base_dir).filter(F.col("review_text").isNotNull() & F.col("do_recommend").isNotNull())
    held = split_flag([F.col(c) for c in REVIEW_COLUMNS], TEST_FRACTION, SPLIT_SEED)
    return df.withColumn("part", F.when(held, F.lit("test")).otherwise(F.lit("train"))).withColumn(
        "label", F.col("do_recommend").cast("double")
    )


def fit_recommend_classifier(spark: SparkSession, base_dir: str):
    """Fit the text classifier (preparation included) on the training part."""
    data = labelled_reviews(spark, base_dir)
    train = data.filter(F.col("part") == "train").cache()
    model = text_classifier("review_text", "label", T.DEFAULT_STOPWORDS, n_rows=train.count()).fit(train)
    return model, data


def review_recommend_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, accuracy and log loss of the recommendation classifier on each part."""
    model, data = fit_recommend_classifier(spark, base_dir)
    scored = score_table(data, model, ["part", "label"])
    p_true_class = F.when(F.col("label") == 1.0, F.col("prob_true")).otherwise(1 - F.col("prob_true"))
    scored = scored.select("part", "label", F.col("predicted").cast("double").alias("pred"), p_true_class.alias("p"))
    return evaluate(scored, "label", "pred", "p", keys=["part"])


def unlabelled_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return _reviews(spark, base_dir).filter(F.col("review_text").isNotNull() & F.col("do_recommend").isNull())


def review_score_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted recommendation, its confidence and the probability of
    'recommends' for every review with text but no recommendation."""
    model, _ = fit_recommend_classifier(spark, base_dir)
    rows = unlabelled_reviews(spark, base_dir)
    out = score_table(rows, model, ["id", F.col("review_text").alias("text")])
    return out


def model_save_reload(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Save the fitted classifier with its preparation, reload it in a fresh
    session and count rows whose scores differ."""
    model, _ = fit_recommend_classifier(spark, base_dir)
    path = folder or scratch_path(spark, "review-model")
    save_model(model, path)
    fresh = spark.newSession()
    reloaded = load_model(path, fresh)
    rows = unlabelled_reviews(fresh, base_dir)
    keyed = rows.withColumn("_k", F.xxhash64(*[F.col(c) for c in REVIEW_COLUMNS]))
    a = score_table(keyed, model, ["_k", "review_text"]).groupBy("_k", "review_text", "predicted", "prob_true").count()
    b = score_table(keyed, reloaded, ["_k", "review_text"]).groupBy("_k", "review_text", "predicted", "prob_true").count()
    joined = a.alias("a").join(b.alias("b"), ["_k", "review_text"], "full")
    mismatch = (
        F.col("a.predicted").isNull() | F.col("b.predicted").isNull()
        | (F.col("a.predicted") != F.col("b.predicted"))
        | (F.abs(F.col("a.prob_true") - F.col("b.prob_true")) > 1e-9)
        | (F.col("a.count") != F.col("b.count"))
    )
    return joined.agg(
        F.coalesce(F.sum(F.coalesce(F.col("a.count"), F.col("b.count"))), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(mismatch, F.coalesce(F.col("a.count"), F.col("b.count"))).otherwise(0)), F.lit(0)).cast("bigint").alias("mismatches"),
    )


# DuckDB form of the cleaned corpus (stop list as in the text operators).
_STOP_LIST = "[" + ", ".join("'" + w + "'" for w in T.DEFAULT_STOPWORDS) + "]"
REVIEW_CLEAN_CORPUS_SQL = (
    "SELECT review_text AS text, array_to_string(list_filter("
    "regexp_extract_all(regexp_replace(lower(review_text), 'https?://\\S+|www\\.\\S+', '', 'g'), '[\\p{L}\\p{N}]+'), "
    "lambda t: NOT list_contains(" + _STOP_LIST + ", t)), ' ') AS clean_text FROM reviews WHERE review_text IS NOT NULL"
)

# DuckDB form of the lexicon polarity.
_POS = "[" + ", ".join("'" + w + "'" for w in T.POSITIVE_WORDS) + "]"
_NEG = "[" + ", ".join("'" + w + "'" for w in T.NEGATIVE_WORDS) + "]"
REVIEW_SENTIMENT_SQL = f"""
WITH w AS (SELECT id, username, review_text AS text,
                  list_filter(list_transform(regexp_extract_all(lower(review_text), '[a-z]+'),
                      lambda t: CASE WHEN list_contains({_POS}, t) THEN 1.0 WHEN list_contains({_NEG}, t) THEN -1.0 END),
                      lambda x: x IS NOT NULL) AS ws
           FROM reviews WHERE review_text IS NOT NULL),
p AS (SELECT id, username, text, CASE WHEN len(ws) > 0 THEN list_sum(ws) / len(ws) ELSE 0.0 END AS polarity FROM w)
SELECT id, username, text, polarity,
       CASE WHEN polarity > 0 THEN 'positive' WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM p
"""

REVIEW_SENTIMENT_COUNTS_SQL = f"""
WITH s AS ({REVIEW_SENTIMENT_SQL})
SELECT sentiment, COUNT(*) AS reviews FROM s GROUP BY sentiment
"""

REVIEW_TOP_PER_SENTIMENT_SQL = f"""
WITH s AS ({REVIEW_SENTIMENT_SQL}),
r AS (SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY abs(polarity) DESC, id, username, text) AS INTEGER) AS rank,
             id, username, text, polarity FROM s)
SELECT * FROM r WHERE rank <= 5
"""

# Tokens of the cleaned corpus, one row per review with a row number.
_TOKENS_SQL = (
    "SELECT row_number() OVER () AS rid, review_text AS text, list_filter("
    "regexp_extract_all(regexp_replace(lower(review_text), 'https?://\\S+|www\\.\\S+', '', 'g'), '[\\p{L}\\p{N}]+'), "
    "lambda t: NOT list_contains(" + _STOP_LIST + ", t)) AS toks FROM reviews WHERE review_text IS NOT NULL"
)

REVIEW_VOCABULARY_SQL = f"""
WITH d AS ({_TOKENS_SQL}),
w AS (SELECT unnest(toks) AS word FROM d),
c AS (SELECT word, COUNT(*) AS count FROM w GROUP BY word)
SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS id FROM c
"""

REVIEW_ENCODE_SEQUENCES_SQL = f"""
WITH d AS ({_TOKENS_SQL}),
v AS ({REVIEW_VOCABULARY_SQL}),
p AS (SELECT rid, unnest(toks) AS word, unnest(range(1, len(toks) + 1)) AS pos FROM d),
h AS (SELECT p.rid, list(CAST(v.id AS INTEGER) ORDER BY p.pos) AS found FROM p JOIN v ON p.word = v.word GROUP BY p.rid),
e AS (SELECT d.text, COALESCE(h.found[1:20], []) AS f FROM d LEFT JOIN h ON d.rid = h.rid)
SELECT text, list_concat(f, list_transform(range(20 - len(f)), lambda i: 0)) AS ids,
       list_concat(list_transform(f, lambda x: 1), list_transform(range(20 - len(f)), lambda i: 0)) AS mask
FROM e
"""

REVIEW_DECODE_SEQUENCES_SQL = f"""
WITH d AS ({_TOKENS_SQL}),
v AS ({REVIEW_VOCABULARY_SQL}),
p AS (SELECT rid, unnest(toks) AS word, unnest(range(1, len(toks) + 1)) AS pos FROM d),
h AS (SELECT p.rid, list(p.word ORDER BY p.pos) AS found FROM p JOIN v ON p.word = v.word GROUP BY p.rid)
SELECT d.text, COALESCE(array_to_string(h.found[1:20], ' '), '') AS decoded FROM d LEFT JOIN h ON d.rid = h.rid
"""

# Mentions: occurrences of the lower-cased name in the lower-cased text whose
# neighbouring characters are not letters or digits. Occurrences come from
# splitting the text on the name; each one's position is the length of the
# text before it.
_GAZETTEER_ROWS = ", ".join("('" + n.replace("'", "''") + "')" for n in T.DEFAULT_GAZETTEER)
REVIEW_TOP_ORGS_SQL = f"""
WITH g AS (SELECT org FROM (VALUES {_GAZETTEER_ROWS}) v(org)),
t AS (SELECT lower(review_text) AS s FROM reviews WHERE review_text IS NOT NULL),
o AS (SELECT g.org, t.s, lower(g.org) AS n, string_split(t.s, lower(g.org)) AS pieces FROM g, t),
m AS (SELECT org, s, n, unnest(list_transform(range(1, len(pieces)), lambda j:
          CAST(list_sum(list_transform(pieces[1:j], lambda p: len(p))) + (j - 1) * len(n) + 1 AS BIGINT))) AS pos
      FROM o WHERE len(pieces) > 1),
ok AS (SELECT org FROM m
       WHERE (pos = 1 OR NOT regexp_full_match(substring(s, pos - 1, 1), '[\\p{{L}}\\p{{N}}]'))
         AND (pos + len(n) > len(s) OR NOT regexp_full_match(substring(s, pos + len(n), 1), '[\\p{{L}}\\p{{N}}]'))),
c AS (SELECT org, COUNT(*) AS mentions FROM ok GROUP BY org)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, org) AS INTEGER) AS rank, org, mentions
FROM c ORDER BY rank LIMIT 5
"""

REVIEW_SENTIMENT_BY_ORG_SQL = f"""
WITH top AS ({REVIEW_TOP_ORGS_SQL}),
s AS ({REVIEW_SENTIMENT_SQL}),
m AS (SELECT top.org, s.sentiment FROM top JOIN s ON contains(lower(s.text), lower(top.org)))
SELECT top.org,
       CAST(COUNT(*) FILTER (WHERE m.sentiment = 'positive') AS BIGINT) AS positive,
       CAST(COUNT(*) FILTER (WHERE m.sentiment = 'negative') AS BIGINT) AS negative,
       CAST(COUNT(*) FILTER (WHERE m.sentiment = 'neutral') AS BIGINT) AS neutral
FROM top LEFT JOIN m ON top.org = m.org GROUP BY top.org
"""

REVIEW_TERMS_BY_ORG_SQL = f"""
WITH top AS ({REVIEW_TOP_ORGS_SQL}),
d AS ({_TOKENS_SQL}),
w AS (SELECT top.org, unnest(d.toks) AS word FROM top JOIN d ON contains(lower(d.text), lower(top.org))),
c AS (SELECT org, word, COUNT(*) AS count FROM w GROUP BY org, word),
r AS (SELECT org, CAST(row_number() OVER (PARTITION BY org ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c)
SELECT org, rank, word, count FROM r WHERE rank <= 20
"""


def review_monthly_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per sentiment label and review month (``yyyy-MM`` from the ISO
    date text), with each label's share of that month's reviews; reviews
    without a readable date are left out."""
    scored = T.score_sentiment(_reviews(spark, base_dir), "review_text", keep=["review_date"])
    dated = scored.filter(F.col("review_date").rlike(r"^[0-9]{4}-[0-9]{2}")).withColumn(
        "year_month", F.substring("review_date", 1, 7)
    )
    counts = dated.groupBy("year_month", "sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    totals = counts.groupBy("year_month").agg(F.sum("reviews").alias("_month"))
    return counts.join(totals, "year_month").select(
        "year_month", "sentiment", "reviews", (F.col("reviews") / F.col("_month")).alias("share")
    )


REVIEW_MONTHLY_SENTIMENT_SQL = f"""
WITH w AS (SELECT review_date,
                  list_filter(list_transform(regexp_extract_all(lower(review_text), '[a-z]+'),
                      lambda t: CASE WHEN list_contains({_POS}, t) THEN 1.0 WHEN list_contains({_NEG}, t) THEN -1.0 END),
                      lambda x: x IS NOT NULL) AS ws
           FROM reviews WHERE review_text IS NOT NULL AND regexp_matches(review_date, '^[0-9]{{4}}-[0-9]{{2}}')),
p AS (SELECT substring(review_date, 1, 7) AS year_month,
             CASE WHEN len(ws) > 0 THEN list_sum(ws) / len(ws) ELSE 0.0 END AS polarity FROM w),
c AS (SELECT year_month,
             CASE WHEN polarity > 0 THEN 'positive' WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS sentiment,
             COUNT(*) AS reviews
      FROM p GROUP BY 1, 2)
SELECT year_month, sentiment, reviews, reviews / SUM(reviews) OVER (PARTITION BY year_month) AS share FROM c
"""
