"""Word counts, word statistics and numeronyms over ``book_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.operators import text
from tessellate.sources.io import table, write_delimited


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "book_lines").select("value")


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all book lines."""
    return text.word_counts(_lines(spark, base_dir))


# DuckDB form of the word-count tokenisation.
WORDS_SQL = r"""
WITH pieces AS (
  SELECT regexp_replace(unnest(string_split(lower(regexp_replace(value, '[!-/:-@\[-`{-~]', ' ', 'g')), ' ')),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM book_lines),
words AS (SELECT word FROM pieces WHERE word <> '' AND NOT regexp_matches(word, '^[0-9]'))
"""

WORD_FREQUENCIES_SQL = WORDS_SQL + "SELECT word, COUNT(*) AS count FROM words GROUP BY word"


def word_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of word tokens and their mean length in code points."""
    return text.word_stats(_lines(spark, base_dir))


WORD_STATS_SQL = WORDS_SQL + "SELECT COUNT(*) AS total_tokens, AVG(length(word)) AS mean_length FROM words"


def top_long_words(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` commonest words strictly longer than the mean token length."""
    return text.top_long_words(_lines(spark, base_dir), k=k)


TOP_LONG_WORDS_SQL = WORDS_SQL + """
, c AS (SELECT word, COUNT(*) AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c
WHERE length(word) > (SELECT AVG(length(word)) FROM words) ORDER BY rank LIMIT 5
"""


def word_count_report(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Token total, mean length and the ``k`` commonest longer-than-average words."""
    return text.word_count_report(_lines(spark, base_dir), k=k)


WORD_COUNT_REPORT_SQL = WORDS_SQL + """
, c AS (SELECT word, COUNT(*) AS count FROM words GROUP BY word),
s AS (SELECT COUNT(*) AS total_tokens, AVG(length(word)) AS mean_length FROM words)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count, total_tokens, mean_length
FROM c, s WHERE length(word) > mean_length ORDER BY rank LIMIT 5
"""


def write_word_count_report(report: DataFrame, out_dir: str) -> None:
    """Write the report as one small text file: totals first, then the words
    in rank order. The report has at most k rows, so one task writes it."""
    lines = report.select(
        F.col("rank"),
        F.format_string("%d\t%s\t%d", F.col("rank"), F.col("word"), F.col("count")).alias("line"),
        F.col("total_tokens"),
        F.col("mean_length"),
    )
    header = lines.select(
        F.lit(0).alias("rank"),
        F.format_string("total_tokens\t%d\nmean_length\t%.4f", F.col("total_tokens"), F.col("mean_length")).alias("line"),
    ).limit(1)
    out = header.unionByName(lines.select("rank", "line")).orderBy("rank").coalesce(1)
    out.select(F.col("line").alias("value")).write.mode("overwrite").text(out_dir)


def numeronym_counts(spark: SparkSession, base_dir: str, min_count: int = 1) -> DataFrame:
    """Numeronym counts of all words of three or more letters a-z."""
    return text.numeronym_counts(_lines(spark, base_dir), min_count=min_count)


NUMERONYM_COUNTS_SQL = """
WITH w AS (SELECT unnest(regexp_extract_all(lower(value), '[a-z]{3,}')) AS w FROM book_lines)
SELECT w[1] || CAST(length(w) - 2 AS VARCHAR) || w[length(w)] AS numeronym, COUNT(*) AS count FROM w GROUP BY 1
"""


def write_counts(counts: DataFrame, key: str, out_dir: str) -> None:
    """``key<TAB>count`` lines sorted by key."""
    write_delimited(counts.select(key, "count"), out_dir, sep="\t", sort_by=[key])
