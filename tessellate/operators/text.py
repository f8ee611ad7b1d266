"""Word, numeronym, k-mer and token analytics, and the review text toolkit.

Three tokenisations live here and are kept apart on purpose:

* :func:`words` - punctuation to spaces, lower-case, split on the
  space character (the word-count job);
* :func:`numeronym_counts` - runs of the letters a-z;
* :func:`clean_tokens` - runs of Unicode letters and digits after link
  removal (the review corpus).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions.scalars import col_of, polarity_label, strip_control
from tessellate.operators.ranking import ranked_top, top_rows_per_group
from tessellate.session import cut_lineage

# Stop words removed from the review corpus by default.
DEFAULT_STOPWORDS = (
    "a", "an", "the", "and", "or", "but", "it", "is", "was", "for",
    "my", "this", "with", "to", "of", "in", "on", "i", "you", "that",
)

# Default sentiment lexicon: word weights of +1 and -1.
POSITIVE_WORDS = ("great", "love", "excellent", "happy", "perfect", "easy", "fast", "amazing", "good", "recommend", "works")
NEGATIVE_WORDS = ("bad", "broken", "slow", "terrible", "poor", "return", "disappointed", "awful", "cheap", "worst", "died")
DEFAULT_LEXICON = {**{w: 1.0 for w in POSITIVE_WORDS}, **{w: -1.0 for w in NEGATIVE_WORDS}}

# Default organisation names looked for in review texts, in place of an entity model.
DEFAULT_GAZETTEER = (
    "Orbitel", "Brightwave Labs", "Kestrel Home", "Nimbus Arcade", "Lumora",
    "Quillpoint", "Halvard & Sons", "Tessaly", "Gridway", "Corvane",
    "Pellucid", "Ostrava Tech", "Maple Circuit", "Veyra", "Dunmore Supply",
)


# ---------------------------------------------------------------- word count


def word_pieces(text: Column) -> Column:
    """ASCII punctuation to spaces, lower-case, split on U+0020."""
    return F.split(F.lower(F.regexp_replace(text, r"\p{Punct}", " ")), " ", -1)


def words(df: DataFrame, text: str = "value", out: str = "word") -> DataFrame:
    """One row per word token of the word-count tokenisation.

    Pieces are stripped of surrounding characters at most U+0020; empty
    pieces and pieces starting with a digit 0-9 are dropped. ``don't``
    gives ``don`` and ``t``. The explode, strip and filter all run inside
    one generated stage.
    """
    pieces = df.select(F.explode(word_pieces(F.col(text))).alias("_p"))
    tokens = pieces.select(strip_control(F.col("_p")).alias(out))
    return tokens.filter((F.col(out) != "") & ~F.substring(F.col(out), 1, 1).between("0", "9"))


def word_counts(df: DataFrame, text: str = "value") -> DataFrame:
    """``(word, count)`` per distinct token; partial counts are combined in
    each task before the shuffle."""
    return words(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_stats_from_counts(counts: DataFrame) -> DataFrame:
    """Token total and mean token length (code points), weighted by occurrence,
    from a ``(word, count)`` table."""
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_tokens"),
        F.try_divide(F.sum(F.col("count") * F.length("word")), F.sum("count")).cast("double").alias("mean_length"),
    )


def word_stats(df: DataFrame, text: str = "value") -> DataFrame:
    """Number of tokens and their mean length, weighted by occurrence."""
    return word_stats_from_counts(word_counts(df, text))


def top_long_words_from_counts(counts: DataFrame, stats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest words strictly longer than the mean token length.

    The one-row statistics are joined as a broadcast scalar.
    """
    longer = counts.crossJoin(F.broadcast(stats.select("mean_length"))).filter(
        F.length("word") > F.col("mean_length")
    )
    return ranked_top(longer.select("word", "count"), [F.col("count").desc(), F.col("word").asc()], k)


def top_long_words(df: DataFrame, text: str = "value", k: int = 5) -> DataFrame:
    counts = word_counts(df, text)
    return top_long_words_from_counts(counts, word_stats_from_counts(counts), k)


def word_count_report(df: DataFrame, text: str = "value", k: int = 5) -> DataFrame:
    """The word-count job's result: the ``k`` commonest longer-than-average
    words with the token total and mean length repeated on each row."""
    counts = word_counts(df, text)
    stats = word_stats_from_counts(counts)
    top = top_long_words_from_counts(counts, stats, k)
    return top.crossJoin(F.broadcast(stats)).select("rank", "word", "count", "total_tokens", "mean_length")


# ---------------------------------------------------------------- numeronyms and k-mers


def numeronym_counts(df: DataFrame, text: str = "value", min_count: int = 1) -> DataFrame:
    """Count numeronyms of words of three or more letters.

    The line is lower-cased first; words are maximal runs of a-z, anything
    else separates them. ``international`` gives ``i11l``.
    """
    w = F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit("[a-z]{3,}"), 0)).alias("_w")
    words_df = df.select(w)
    num = F.concat(
        F.substring("_w", 1, 1), (F.length("_w") - 2).cast("string"), F.substring(F.col("_w"), -1, 1)
    ).alias("numeronym")
    counts = words_df.select(num).groupBy("numeronym").agg(F.count(F.lit(1)).alias("count"))
    return counts.filter(F.col("count") >= min_count) if min_count > 1 else counts


def kmer_counts(df: DataFrame, seq: str = "value", ks: Iterable[int] = (2, 3, 4), chunk: int = 128) -> DataFrame:
    """Count overlapping substrings of each length in ``ks`` within each line.

    Lines are stripped of surrounding characters at most U+0020; substrings
    never cross lines; case and every character count. Long lines are cut
    into chunks of ``chunk`` start positions that overlap by ``max(ks) - 1``
    characters, so each occurrence is produced exactly once. Finding a position
    in a text takes longer the further it lies from the start, so chunks are
    short, and one pass over the line cuts them all.
    """
    ks = sorted(set(int(k) for k in ks))
    kmax = ks[-1]
    line = strip_control(F.col(seq)).alias("_s")
    lines = df.select(line).filter(F.length("_s") >= ks[0])
    # Each match is a chunk; what follows it is looked at and stays for the next one.
    cut = F.lit(f"(?s)(.{{1,{chunk}}})(?=(.{{0,{kmax - 1}}}))")
    overlapping = F.zip_with(F.regexp_extract_all("_s", cut, 1), F.regexp_extract_all("_s", cut, 2), lambda a, b: F.concat(a, b))
    pieces = F.when(F.length("_s") <= chunk, F.array("_s")).otherwise(overlapping)
    chunks = lines.select(F.explode(pieces).alias("_c"))
    per_k = chunks.select("_c", F.explode(F.array(*[F.lit(k) for k in ks])).alias("_k"))
    # Start positions inside a chunk: 1 .. min(chunk, len - k + 1).
    last = F.least(F.lit(chunk), F.length("_c") - F.col("_k") + 1)
    starts = per_k.filter(last >= 1).select(
        "_c", "_k", F.explode(F.sequence(F.lit(1), last)).alias("_p")
    )
    kmers = starts.select(F.substring(F.col("_c"), F.col("_p"), F.col("_k")).alias("kmer"))
    return kmers.groupBy("kmer").agg(F.count(F.lit(1)).alias("count"))


def top_tokens(df: DataFrame, col: str, sep: str = " ", k: int = 5, out: str = "token") -> DataFrame:
    """The ``k`` most frequent raw tokens (case and punctuation kept);
    empty pieces from doubled or edge separators are dropped."""
    toks = df.select(F.explode(F.split(F.col(col), sep, -1)).alias(out)).filter(F.col(out) != "")
    counts = toks.groupBy(out).agg(F.count(F.lit(1)).alias("count"))
    return ranked_top(counts, [F.col("count").desc(), F.col(out).asc()], k)


# ---------------------------------------------------------------- review corpus


LINK_PATTERN = r"(?U)https?://\S+|www\.\S+"
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def clean_tokens(text: Column, stopwords: Sequence[str] = DEFAULT_STOPWORDS) -> Column:
    """Lower-case, delete links, take runs of Unicode letters and digits and
    drop stop words; an array column in text order."""
    lowered = F.regexp_replace(F.lower(text), LINK_PATTERN, "")
    toks = F.regexp_extract_all(lowered, F.lit(TOKEN_PATTERN), 0)
    stop = F.array(*[F.lit(w) for w in stopwords]) if stopwords else None
    if stop is None:
        return toks
    return F.filter(toks, lambda t: ~F.array_contains(stop, t))


def clean_corpus(df: DataFrame, text: str = "review_text", stopwords: Sequence[str] = DEFAULT_STOPWORDS) -> DataFrame:
    """Rows with text: the original ``text``, ``tokens`` and the single-spaced
    ``clean_text``."""
    src = df.filter(F.col(text).isNotNull())
    toks = clean_tokens(F.col(text), stopwords)
    return src.select(F.col(text).alias("text"), toks.alias("tokens")).withColumn(
        "clean_text", F.array_join("tokens", " ")
    )


def dense_ids(df: DataFrame, order: Sequence[Column], id_col: str = "id") -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` without a single-partition window.

    The rows are range-partitioned by a distributed sort and materialised in
    the shared checkpoint folder so the partition boundaries stay fixed; each
    row then gets its position within its partition plus the number of rows
    in all earlier partitions (a table with one row per partition).
    """
    sorted_df = cut_lineage(df.orderBy(*order))
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_off") + F.col("_pos") + 1).cast("bigint")
    )
    return out.drop("_mid", "_part", "_pos", "_off")


def vocabulary(corpus: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Word counts over a tokenised corpus with ids 1.. by falling count,
    then word; the largest id equals the vocabulary size."""
    counts = corpus.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return dense_ids(counts, [F.col("count").desc(), F.col("word").asc()]).select("word", "count", "id")


def _list_key(values: Column) -> Column:
    """128 bits that stand for a list: two hashes, the second one started differently."""
    return F.struct(F.xxhash64(values), F.xxhash64(F.lit("second"), values))


def encode_sequences(corpus: DataFrame, vocab: DataFrame, max_len: int = 20, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Each row's tokens as ``max_len`` word ids (unknown words dropped,
    truncated, zero-padded at the end) plus an attention mask.

    Tokens travel to the vocabulary one by one under a short key of their
    list, which equal lists share, and are gathered back in order; rows pick
    up their encoding by that key. Spark broadcasts a small vocabulary itself.
    """
    vocab = vocab.select("word", F.col("id").cast("int").alias("_id"))
    keyed = corpus.select(F.col(text).alias("text"), F.col(tokens).alias("_toks"), _list_key(F.col(tokens)).alias("_key"))
    found = keyed.select("_key", F.posexplode("_toks").alias("_pos", "word")).join(vocab, "word").groupBy("_key").agg(F.array_sort(F.collect_set(F.struct("_pos", "_id"))).alias("_hits"))
    encoded = found.select("_key", F.slice(F.col("_hits._id"), 1, max_len).alias("_ids"))
    joined = keyed.select("text", "_key").join(encoded, "_key", "left")
    ids = F.coalesce(F.col("_ids"), F.array().cast("array<int>"))
    pad = F.array_repeat(F.lit(0), F.lit(max_len) - F.size(ids))
    return joined.select("text", F.concat(ids, pad).alias("ids"), F.concat(F.array_repeat(F.lit(1), F.size(ids)), pad).alias("mask"))


def decode_sequences(df: DataFrame, vocab: DataFrame, ids: str = "ids", text: str = "text") -> DataFrame:
    """Id sequences back to space-joined words: 0 is padding and skipped, an
    unknown id becomes ``?``. Ids travel to the vocabulary under a short key of their sequence."""
    vocab = vocab.select(F.col("id").cast("int").alias("_id"), "word")
    keyed = df.select(F.col(text).alias("text"), F.col(ids).alias("_seq"), _list_key(F.col(ids)).alias("_key"))
    positions = keyed.select("_key", F.posexplode("_seq").alias("_pos", "_id")).filter("_id != 0")
    named = positions.join(vocab, "_id", "left").select("_key", F.struct("_pos", F.coalesce("word", F.lit("?")).alias("word")).alias("_word"))
    decoded = named.groupBy("_key").agg(F.array_join(F.array_sort(F.collect_set("_word"))["word"], " ").alias("_decoded"))
    return keyed.select("text", "_key").join(decoded, "_key", "left").select("text", F.coalesce("_decoded", F.lit("")).alias("decoded"))


# ---------------------------------------------------------------- entities and sentiment


_IN_WORD = r"[\p{L}\p{N}]"


def entity_mentions(df: DataFrame, text: str, names: Sequence[str] | DataFrame = DEFAULT_GAZETTEER) -> DataFrame:
    """Mentions per name (``org``) over all texts, names without any included.

    A mention is an occurrence of the name, whatever its case, that no letter
    or digit precedes or follows. ``names``, a list or a table with a column
    ``org``, may be long: every run of as many words as some name has is
    looked up in the names' table, so the time hardly depends on their number.
    A name needs a letter or digit to be found.
    """
    if not isinstance(names, DataFrame):
        names = df.sparkSession.range(1).select(F.explode(F.lit(list(names))).alias("org"))
    parts = lambda i: F.regexp_extract(F.lower("org"), rf"(?s)^([^\p{{L}}\p{{N}}]*)(.*?)([^\p{{L}}\p{{N}}]*)$", i)
    keyed = names.select("org", parts(1).alias("_head"), parts(2).alias("_run"), parts(3).alias("_tail")).filter("_run != ''")
    lengths = [r.n for r in keyed.select(F.regexp_count("_run", F.lit(_IN_WORD + "+")).alias("n")).distinct().collect()]

    # Words and what stands between them take turns; the text is framed so that it starts and ends between words.
    pieces = F.regexp_extract_all(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), F.lit(rf"{_IN_WORD}+|[^\p{{L}}\p{{N}}]+"), 0)
    source = df.filter(F.col(text).isNotNull()).select(pieces.alias("_p"))

    def runs(n: int) -> Column:
        starts = F.when(F.size("_p") > 2 * n, F.sequence(F.lit(2), F.size("_p") - 2 * n + 1, F.lit(2)))
        run = lambda i: F.struct(F.get("_p", i - 2).alias("before"), F.array_join(F.slice("_p", i, 2 * n - 1), "").alias("_run"), F.get("_p", i + 2 * n - 2).alias("after"))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), run)

    found = source.select(F.explode(F.flatten(F.array(*map(runs, lengths)))).alias("_f")).select("_f.*") if lengths else None
    if found is None:
        return names.select("org", F.lit(0).cast("bigint").alias("mentions"))
    # A name's own outer marks must be there, with no word right beyond them.
    framed = lambda side, mark, test: (F.col(mark) == "") | (test(F.col(side), F.col(mark)) & (F.length(side) > F.length(mark)))
    hits = found.join(keyed, "_run").filter(framed("before", "_head", F.endswith) & framed("after", "_tail", F.startswith))
    counts = hits.groupBy("org").agg(F.count("*").alias("mentions"))
    return names.join(counts, "org", "left").select("org", F.coalesce("mentions", F.lit(0)).alias("mentions"))


def top_entities(df: DataFrame, text: str, gazetteer: Sequence[str] | DataFrame = DEFAULT_GAZETTEER, k: int = 5) -> DataFrame:
    """The ``k`` names with the most mentions (names never mentioned are not ranked)."""
    counts = entity_mentions(df, text, gazetteer).filter(F.col("mentions") > 0)
    return ranked_top(counts, [F.col("mentions").desc(), F.col("org").asc()], k)


def score_sentiment(
    df: DataFrame, text: str, lexicon: Mapping[str, float] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Polarity (mean lexicon weight of the words a-z found, else 0) and its label.

    The lexicon is a small literal map, so scoring is a per-row expression
    with no join or shuffle.
    """
    lex = lexicon if lexicon is not None else DEFAULT_LEXICON
    pairs = []
    for w, v in lex.items():
        pairs += [F.lit(w), F.lit(float(v))]
    m = F.create_map(*pairs)
    toks = F.regexp_extract_all(F.lower(F.col(text)), F.lit("[a-z]+"), 0)
    weights = F.filter(F.transform(toks, lambda t: F.try_element_at(m, t)), lambda x: x.isNotNull())
    polarity = F.when(
        F.size(weights) > 0, F.aggregate(weights, F.lit(0.0), lambda a, x: a + x) / F.size(weights)
    ).otherwise(F.lit(0.0))
    src = df.filter(F.col(text).isNotNull())
    out = src.select(*[F.col(c) for c in keep], F.col(text).alias("text"), polarity.alias("polarity"))
    return out.withColumn("sentiment", polarity_label("polarity"))


def _matched_orgs(docs: DataFrame, orgs: DataFrame, text: str) -> DataFrame:
    """Attach each document's matching org names (literal, case-insensitive
    substring). The org list is one row holding an array of at most k names."""
    names = orgs.agg(F.collect_list("org").alias("_orgs"))
    with_names = docs.crossJoin(F.broadcast(names))
    hit = F.filter(F.col("_orgs"), lambda o: F.contains(F.lower(F.col(text)), F.lower(o)))
    return with_names.withColumn("org", F.explode(hit)).drop("_orgs")


def sentiment_by_entity(scored: DataFrame, orgs: DataFrame, text: str = "text") -> DataFrame:
    """Positive, negative and neutral document counts per org, 0 for an
    absent class; every org of ``orgs`` gets a row."""
    matched = _matched_orgs(scored, orgs.select("org"), text)
    counts = matched.groupBy("org").agg(
        *[F.count_if(F.col("sentiment") == s).cast("bigint").alias(s) for s in ("positive", "negative", "neutral")]
    )
    out = orgs.select("org").join(counts, "org", "left")
    return out.select("org", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in ("positive", "negative", "neutral")])


def terms_by_entity(
    docs: DataFrame, orgs: DataFrame, text: str = "text", k: int = 20, stopwords: Sequence[str] = DEFAULT_STOPWORDS
) -> DataFrame:
    """Per org, the ``k`` commonest cleaned words of the documents that
    mention it (the counts behind a word cloud)."""
    matched = _matched_orgs(docs.filter(F.col(text).isNotNull()).select(text), orgs.select("org"), text)
    toks = matched.select("org", F.explode(clean_tokens(F.col(text), stopwords)).alias("word"))
    counts = toks.groupBy("org", "word").agg(F.count(F.lit(1)).alias("count"))
    top = top_rows_per_group(counts, "org", [F.col("count").desc(), F.col("word").asc()], k)
    return top.select("org", "rank", "word", "count")
