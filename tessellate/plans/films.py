"""Film catalogue cleaning and reports over raw catalogue lines (``film_lines``).

A record has nine comma-separated fields; fields holding commas are
double-quoted. The cleaner deletes tabs, strips each line, skips repeated
header lines, splits only at commas outside balanced quotes, rejects lines
without exactly nine fields into their own table, normalises the genre and
country lists to ``' & '`` separators and keeps the record with the
smallest line id per ``(imdbID, year)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.functions.scalars import parse_dollars
from tessellate.operators.aggregate import runtime_by_country, top_rated_by_year_genre
from tessellate.operators.cleaning import dedupe, normalize_lists
from tessellate.operators.stats import break_even
from tessellate.sources.io import split_with_rejects, table, write_delimited

FIELDS = ["imdbID", "title", "year", "runtime", "genre", "released", "imdbRating", "imdbVotes", "country"]
HEADER_PREFIX = "imdbID"


def parse_catalogue(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw ``(line_id, value)`` lines to ``(records, rejected)``; records are
    not yet de-duplicated."""
    good, bad = split_with_rejects(lines, FIELDS, header_prefix=HEADER_PREFIX)
    return normalize_lists(good, ["genre", "country"]), bad


def clean_catalogue(lines: DataFrame) -> DataFrame:
    """One record per ``(imdbID, year)``: the one with the smallest line id."""
    records, _ = parse_catalogue(lines)
    return dedupe(records, ["imdbID", "year"], ["line_id"]).select("line_id", *FIELDS)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "film_lines")


def film_catalogue_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned catalogue: typed-as-text records with their line id."""
    return clean_catalogue(_lines(spark, base_dir))


def film_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines (not headers) that do not split into exactly nine fields."""
    _, bad = parse_catalogue(_lines(spark, base_dir))
    return bad.select("line_id", "value", "fields")


def film_runtime_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total runtime per listed country; each country gets the film's full runtime."""
    return runtime_by_country(film_catalogue_clean(spark, base_dir))


def film_top_rated_by_year_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films rated above 8 per release year and genre (``year_genre``)."""
    return top_rated_by_year_genre(film_catalogue_clean(spark, base_dir))


def write_catalogue(catalogue: DataFrame, out_dir: str) -> None:
    """The cleaned catalogue as CSV with exactly one header line; fields
    containing commas are quoted.

    The header travels as a row that sorts before every record, so a
    distributed sort by line id puts it first in the first part file and
    no task ever has to hold the whole catalogue.
    """
    spark = catalogue.sparkSession
    header = spark.createDataFrame([(-1, *FIELDS)], ["_order", *FIELDS])
    body = catalogue.select(F.col("line_id").alias("_order"), *FIELDS)
    out = header.unionByName(body).orderBy("_order").drop("_order")
    out.write.mode("overwrite").option("header", False).option("quoteAll", False).option("escape", '"').csv(out_dir)


def write_rejects(rejected: DataFrame, out_dir: str) -> None:
    """Quarantine rejected lines as a Parquet table (line id, text, field count)."""
    rejected.select("line_id", "value", "fields").write.mode("overwrite").parquet(out_dir)


def run_cleaner(spark: SparkSession, base_dir: str, catalogue_dir: str, reject_dir: str) -> None:
    """The cleaning job: write the catalogue and quarantine the rejects."""
    lines = _lines(spark, base_dir)
    records, bad = parse_catalogue(lines)
    write_rejects(bad, reject_dir)
    write_catalogue(dedupe(records, ["imdbID", "year"], ["line_id"]).select("line_id", *FIELDS), catalogue_dir)


def write_runtime(totals: DataFrame, out_dir: str) -> None:
    """``country<TAB>total`` lines sorted by country."""
    write_delimited(totals.select("country", "total_runtime"), out_dir, sort_by=["country"])


def write_year_genre(counts: DataFrame, out_dir: str) -> None:
    """``year_genre<TAB>films`` lines sorted by key."""
    write_delimited(counts.select("year_genre", "films"), out_dir, sort_by=["year_genre"])


# DuckDB form of the cleaner. A comma splits when an even number of double
# quotes follows it: the line is cut at its quotes, commas in pieces with an
# even count of later quotes are marked with chr(1), and the marks split it.
FILM_PARSE_SQL = r"""
WITH prep AS (
  SELECT line_id, value, regexp_replace(replace(value, chr(9), ''), '^\s+|\s+$', '', 'g') AS line FROM film_lines),
cut AS (
  SELECT line_id, value, line, string_split(line, '"') AS pieces FROM prep WHERE NOT starts_with(line, 'imdbID')),
marked AS (
  SELECT line_id, value,
         string_split(array_to_string(list_transform(pieces, lambda p, i:
             CASE WHEN (len(pieces) - i) % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END), '"'), chr(1)) AS fields
  FROM cut),
parsed AS (
  SELECT line_id, value, len(fields) AS n,
         list_transform(fields, lambda f: regexp_replace(regexp_replace(f, '^\s+|\s+$', '', 'g'), '^"|"$', '', 'g')) AS f
  FROM marked),
records AS (
  SELECT line_id, f[1] AS imdbID, f[2] AS title, f[3] AS year, f[4] AS runtime,
         regexp_replace(f[5], '\s*,\s*', ' & ', 'g') AS genre, f[6] AS released, f[7] AS imdbRating,
         f[8] AS imdbVotes, regexp_replace(f[9], '\s*,\s*', ' & ', 'g') AS country
  FROM parsed WHERE n = 9),
catalogue AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY imdbID, year ORDER BY line_id) AS rn FROM records) WHERE rn = 1)
"""

FILM_CATALOGUE_CLEAN_SQL = FILM_PARSE_SQL + "SELECT * FROM catalogue"

FILM_REJECTED_LINES_SQL = FILM_PARSE_SQL + "SELECT line_id, value, CAST(n AS INTEGER) AS fields FROM parsed WHERE n <> 9"

FILM_RUNTIME_BY_COUNTRY_SQL = FILM_PARSE_SQL + r"""
, c AS (SELECT CAST(regexp_extract(runtime, '^([0-9]+) min$', 1) AS BIGINT) AS minutes,
               regexp_replace(unnest(string_split(country, '&')), '^\s+|\s+$', '', 'g') AS country
        FROM catalogue WHERE regexp_full_match(runtime, '[0-9]+ min'))
SELECT country, CAST(SUM(minutes) AS BIGINT) AS total_runtime FROM c WHERE country <> '' GROUP BY country
"""

FILM_TOP_RATED_BY_YEAR_GENRE_SQL = FILM_PARSE_SQL + r"""
, r AS (SELECT *, regexp_replace(imdbRating, '^\s+|\s+$', '', 'g') AS rt FROM catalogue),
k AS (SELECT substring(released, 1, 4) AS yr,
             regexp_replace(unnest(string_split(genre, '&')), '^\s+|\s+$', '', 'g') AS g
      FROM r
      WHERE (CASE WHEN regexp_full_match(rt, '[0-9]+(\.[0-9]+)?') THEN CAST(rt AS DOUBLE) ELSE 0 END) > 8
        AND regexp_full_match(released, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT yr || '_' || g AS year_genre, COUNT(*) AS films FROM k WHERE g <> '' GROUP BY 1
"""


def film_break_even(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit of every film with a known budget and revenue (``film_budgets``), and whether it
    earned more than it cost (side 1), less (-1) or exactly as much (0)."""
    films = table(spark, base_dir, "film_budgets")
    return break_even(films, parse_dollars("budget"), parse_dollars("revenue"), keep=["film_id", "title", "genre"])


FILM_BREAK_EVEN_SQL = r"""
WITH amounts AS (
  SELECT film_id, title, genre,
         TRY_CAST(regexp_replace(trim(budget), '[$,]', '', 'g') AS DECIMAL(24,2)) AS cost,
         TRY_CAST(regexp_replace(trim(revenue), '[$,]', '', 'g') AS DECIMAL(24,2)) AS revenue
  FROM film_budgets)
SELECT *, revenue - cost AS profit, CAST(sign(revenue - cost) AS INTEGER) AS side
FROM amounts WHERE cost IS NOT NULL AND revenue IS NOT NULL
"""
