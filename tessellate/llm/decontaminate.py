"""Training documents that hold passages of benchmark texts.

Winnowing thins both sides in the same way: of every window of neighbouring
k-grams only the one with the smallest hash is kept. Texts that share as many
words as a window spans keep at least one k-gram in common, so a join of the
kept hashes finds every document with a shared passage. The hits are then
extended: in those documents alone every passage is compared word for word.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a passage. Fingerprints keep one of every 8 neighbouring runs of 6 words, which together span 13 words.
PASSAGE_WORDS = 13


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    parts = F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.filter(parts, lambda w: w != "")


def combined(array: str, pick: str, *offsets: int) -> Column:
    """``pick`` of every value of ``array`` and those that follow it at ``offsets``; the last places, which have none, are left out."""
    others = "".join(f", get({array}, i + {j})" for j in offsets)
    return F.expr(f"slice(transform({array}, (x, i) -> {pick}(x{others})), 1, greatest(size({array}) - {max(offsets)}, 0))")


def fingerprints(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``n_words`` and a row for each kept hash (null if the text has fewer than 13 words).

    Hashes of 6 words, and the smallest of 8 hashes, are built up from pairs,
    so that each word is touched a few times only.
    """
    return (
        texts.withColumn("grams", combined("words", "xxhash64", 1))
        .withColumn("grams", combined("grams", "xxhash64", 2, 4))
        .withColumn("grams", combined("grams", "least", 1))
        .withColumn("grams", combined("grams", "least", 2))
        .withColumn("grams", combined("grams", "least", 4))
        .select(key, F.size("words").cast("long").alias("n_words"), F.explode_outer(F.array_distinct("grams")).alias("mark"))
    )


def short_runs(texts: DataFrame, key: str, size: int) -> DataFrame:
    """As :func:`fingerprints`, with a hash of every run of ``size`` words: for items that are shorter than a passage."""
    runs = combined("words", "xxhash64", *range(1, size)) if size > 1 else F.expr("transform(words, w -> xxhash64(w))")
    return texts.withColumn("grams", runs).select(key, F.size("words").cast("long").alias("n_words"), F.explode_outer(F.array_distinct("grams")).alias("mark"))


def passages(texts: DataFrame, key: str, size: Column) -> DataFrame:
    """Every run of ``size`` consecutive words (all words if there are fewer): ``key``, ``at``, ``n`` and ``passage``."""
    long = texts.withColumn("n", size)
    starts = F.expr("transform(sequence(1, size(words) - n + 1), i -> struct(i AS at, concat_ws(' ', slice(words, i, n)) AS passage))")
    return long.filter("n > 0 AND size(words) >= n").select(key, "n", F.inline(starts))


def overlaps(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """How much of each document stands in benchmark items, one row per id.

    A passage is 13 consecutive words of an item; an item of fewer words is
    one passage. Returns ``id_column``; ``n_words``; ``n_hit``, words inside
    a passage that occurs in the document; ``n_items`` and ``items``, the
    items with such passages, as sorted text; and ``contaminated``: at least
    a twentieth of the words, and one at least, is hit. Null and empty texts
    have no words, and match nothing. Repeated rows of a document count once.
    """
    documents = docs.select(F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
    wanted = items.select(F.col(item_column).cast("string").alias("item"), words(F.col(item_text_column)).alias("words")).filter("size(words) > 0")
    lengths = [r[0] for r in wanted.select(F.least(F.size("words"), F.lit(PASSAGE_WORDS)).alias("n")).distinct().collect()]

    found = None
    for length in lengths or [PASSAGE_WORDS]:
        marks = fingerprints if length == PASSAGE_WORDS else partial(short_runs, size=length)
        sought = marks(wanted.filter(F.least(F.size("words"), F.lit(PASSAGE_WORDS)) == length), "item")
        sought = sought.select("mark", F.lit(True).alias("shared")).filter("mark IS NOT NULL").distinct()
        hits = marks(documents, "id").join(sought, "mark", "left")
        hits = hits.groupBy("id").agg(F.max("n_words").alias("n_words"), F.coalesce(F.max("shared"), F.lit(False)).alias("shared"))
        found = hits if found is None else found.union(hits)
    found = cut_lineage(found.groupBy("id").agg(F.max("n_words").alias("n_words"), F.max("shared").alias("shared")))

    suspects = documents.join(found.filter("shared").select("id"), "id", "left_semi")
    whole = passages(wanted, "item", F.least(F.size("words"), F.lit(PASSAGE_WORDS))).select("item", "n", "passage").distinct()
    here = [passages(suspects, "id", F.lit(length)).select("id", "n", "at", "passage") for length in lengths]
    matches = None
    for part in here:
        part = part.join(whole, ["n", "passage"])
        matches = part if matches is None else matches.union(part)
    if matches is None:
        matches = documents.limit(0).select("id", F.lit(0).alias("n"), F.lit("").alias("passage"), F.lit(0).alias("at"), F.lit("").alias("item"))
    spans = matches.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("at", "n"))).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    covered = F.expr(
        """aggregate(spans, named_struct('n', 0L, 'end', 0), (a, s) -> named_struct(
             'n', a.n + greatest(s.at + s.n - greatest(s.at, a.end), 0), 'end', greatest(a.end, s.at + s.n))).n"""
    )
    result = found.join(spans.select("id", covered.alias("hit"), "items"), "id", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def document_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of all documents with the benchmark, with a digest of the items found in each."""
    found = overlaps(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")
