"""Video game sales reports over ``game_titles``.

The shared cleaning turns every sales text into a number only when its
stripped text is a plain decimal (``N/A``, empty text and unit suffixes
become null), drops rows without a year or global sales, makes the year an
integer and tidies the title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.functions.scalars import clean_name, exact_money, parse_number
from tessellate.operators.aggregate import column_totals, grouped_sum
from tessellate.operators.ranking import ranked_top, top_by_sum
from tessellate.operators.stats import poisson_fit
from tessellate.sources.io import table

REGIONS = ["NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales"]
SALES = REGIONS + ["Global_Sales"]


def clean_games(df: DataFrame) -> DataFrame:
    """The cleaning shared by every games report."""
    typed = df.withColumns({c: parse_number(c) for c in SALES if c in df.columns})
    typed = typed.filter(F.col("Year").isNotNull() & F.col("Global_Sales").isNotNull())
    typed = typed.withColumn("Year", F.col("Year").cast("int"))
    return typed.withColumn("Name", clean_name("Name")) if "Name" in df.columns else typed


def _games(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return clean_games(table(spark, base_dir, "game_titles").select(*cols))


# DuckDB form of the cleaning, shared by the SQL forms of the queries below.
CLEAN_GAMES_SQL = r"""
WITH typed AS (
  SELECT Rank, Platform, Genre, Publisher, Year,
         regexp_replace(regexp_replace(Name, '^\s+|\s+$', '', 'g'), ';', '', 'g') AS Name,
         CASE WHEN regexp_full_match(regexp_replace(NA_Sales, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(NA_Sales, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS NA_Sales,
         CASE WHEN regexp_full_match(regexp_replace(EU_Sales, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(EU_Sales, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS EU_Sales,
         CASE WHEN regexp_full_match(regexp_replace(JP_Sales, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(JP_Sales, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS JP_Sales,
         CASE WHEN regexp_full_match(regexp_replace(Other_Sales, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(Other_Sales, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Other_Sales,
         CASE WHEN regexp_full_match(regexp_replace(Global_Sales, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(Global_Sales, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS Global_Sales
  FROM game_titles),
games AS (SELECT * REPLACE (CAST(trunc(Year) AS INTEGER) AS Year) FROM typed
          WHERE Year IS NOT NULL AND Global_Sales IS NOT NULL)
"""


def games_top_titles(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling cleaned rows by global sales (ties by Rank)."""
    g = _games(spark, base_dir, "Rank", "Name", "Year", "Global_Sales")
    top = ranked_top(g, [F.col("Global_Sales").desc(), F.col("Rank").asc()], k)
    return top.select("rank", "Name", "Global_Sales")


GAMES_TOP_TITLES_SQL = CLEAN_GAMES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Global_Sales DESC, Rank) AS INTEGER) AS rank, Name, Global_Sales
FROM games ORDER BY Global_Sales DESC, Rank LIMIT 10
"""


def games_sales_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total global sales per release year, by year."""
    g = _games(spark, base_dir, "Year", "Global_Sales")
    return grouped_sum(g, ["Year"], {"total_sales": "Global_Sales"}, order=[F.col("Year")])


GAMES_SALES_BY_YEAR_SQL = CLEAN_GAMES_SQL + """
SELECT Year, SUM(Global_Sales) AS total_sales FROM games GROUP BY Year ORDER BY Year
"""


def games_sales_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total global sales per platform, largest first."""
    g = _games(spark, base_dir, "Platform", "Year", "Global_Sales")
    return grouped_sum(g, ["Platform"], {"total_sales": "Global_Sales"}, order=[F.col("total_sales").desc(), F.col("Platform")])


GAMES_SALES_BY_PLATFORM_SQL = CLEAN_GAMES_SQL + """
SELECT Platform, SUM(Global_Sales) AS total_sales FROM games GROUP BY Platform ORDER BY total_sales DESC
"""


def games_sales_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total global sales per genre, largest first."""
    g = _games(spark, base_dir, "Genre", "Year", "Global_Sales")
    return grouped_sum(g, ["Genre"], {"total_sales": "Global_Sales"}, order=[F.col("total_sales").desc(), F.col("Genre")])


GAMES_SALES_BY_GENRE_SQL = CLEAN_GAMES_SQL + """
SELECT Genre, SUM(Global_Sales) AS total_sales FROM games GROUP BY Genre ORDER BY total_sales DESC
"""


def games_sales_by_platform_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total global sales per platform and genre, largest first."""
    g = _games(spark, base_dir, "Platform", "Genre", "Year", "Global_Sales")
    return grouped_sum(
        g, ["Platform", "Genre"], {"total_sales": "Global_Sales"},
        order=[F.col("total_sales").desc(), F.col("Platform"), F.col("Genre")],
    )


GAMES_SALES_BY_PLATFORM_GENRE_SQL = CLEAN_GAMES_SQL + """
SELECT Platform, Genre, SUM(Global_Sales) AS total_sales FROM games GROUP BY Platform, Genre ORDER BY total_sales DESC
"""


def games_top_publishers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` publishers with the largest global sales (null publisher left out)."""
    g = _games(spark, base_dir, "Publisher", "Year", "Global_Sales").filter(F.col("Publisher").isNotNull())
    top = top_by_sum(g, "Publisher", exact_money("Global_Sales"), k, out="total_sales")
    return top.withColumn("total_sales", F.col("total_sales").cast("double"))


GAMES_TOP_PUBLISHERS_SQL = CLEAN_GAMES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, Publisher) AS INTEGER) AS rank, Publisher, CAST(total_sales AS DOUBLE) AS total_sales
FROM (SELECT Publisher, SUM(CAST(Global_Sales AS DECIMAL(24, 6))) AS total_sales FROM games WHERE Publisher IS NOT NULL GROUP BY Publisher)
ORDER BY rank LIMIT 10
"""


def games_region_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of the four regional columns and each one's share of their sum."""
    g = _games(spark, base_dir, "Year", "Global_Sales", *REGIONS)
    return column_totals(g, REGIONS, name_col="region")


GAMES_REGION_TOTALS_SQL = CLEAN_GAMES_SQL + """
, t AS (SELECT COALESCE(SUM(NA_Sales), 0) AS na, COALESCE(SUM(EU_Sales), 0) AS eu,
              COALESCE(SUM(JP_Sales), 0) AS jp, COALESCE(SUM(Other_Sales), 0) AS ot FROM games)
SELECT region, total, 100 * total / NULLIF(na + eu + jp + ot, 0) AS percent FROM (
  SELECT 'NA_Sales' AS region, na AS total, * FROM t UNION ALL
  SELECT 'EU_Sales', eu, * FROM t UNION ALL
  SELECT 'JP_Sales', jp, * FROM t UNION ALL
  SELECT 'Other_Sales', ot, * FROM t)
"""


def games_poisson_fit(spark: SparkSession, base_dir: str, rate: str = "sample_mean") -> DataFrame:
    """Games per rounded global sales value (halves to even) against
    ``N x Poisson pmf``; ``rate`` is the mean of the rounded values or,
    with ``'mean_frequency'``, N over the number of distinct values."""
    g = _games(spark, base_dir, "Year", "Global_Sales")
    return poisson_fit(g, "Global_Sales", rate, names=("sales_millions", "games", "expected"))


GAMES_POISSON_FIT_SQL = CLEAN_GAMES_SQL + """
, r AS (SELECT CAST(round_even(Global_Sales, 0) AS BIGINT) AS x FROM games),
c AS (SELECT x, COUNT(*) AS games FROM r GROUP BY x),
s AS (SELECT SUM(games) AS n, SUM(x * games) / SUM(games) AS rate FROM c)
SELECT x AS sales_millions, games,
       CASE WHEN x < 0 THEN 0.0
            WHEN rate = 0 THEN CASE WHEN x = 0 THEN CAST(n AS DOUBLE) ELSE 0.0 END
            ELSE n * exp(-rate + x * ln(rate) - lgamma(x + 1)) END AS expected
FROM c, s
"""
