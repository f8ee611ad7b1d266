"""Daily case reports per territory (``daily_cases``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellate.operators.aggregate import grouped_mean, grouped_sum
from tessellate.operators.cleaning import slice_rows
from tessellate.operators.ranking import ranked_top
from tessellate.sources.io import table, write_results

REPORT_DATE_FORMAT = "dd/MM/yyyy"


def report_date(c: str = "dateRep"):
    """The stored ``dd/MM/yyyy`` text as a real date, for ordering."""
    return F.try_to_date(F.col(c), REPORT_DATE_FORMAT)


def _cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "daily_cases")


def cases_month_slice(
    spark: SparkSession, base_dir: str, territory: str = "Valdoria", month: int = 12, year: int = 2020
) -> DataFrame:
    """Daily cases of one territory in one month, in calendar (not text) order."""
    df = _cases(spark, base_dir)
    return slice_rows(
        df,
        {"countriesAndTerritories": territory, "month": month, "year": year},
        ["dateRep", "cases"],
        order_by=[report_date()],
    )


CASES_MONTH_SLICE_SQL = """
SELECT dateRep, cases FROM daily_cases
WHERE countriesAndTerritories = 'Valdoria' AND month = 12 AND year = 2020
ORDER BY strptime(dateRep, '%d/%m/%Y')
"""


def cases_continent_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total cases and deaths per continent (every report counts, corrections included)."""
    df = _cases(spark, base_dir).select("continentExp", "cases", "deaths")
    out = grouped_sum(df, ["continentExp"], {"total_cases": "cases", "total_deaths": "deaths"})
    return out.select("continentExp", F.col("total_cases").cast("bigint"), F.col("total_deaths").cast("bigint"))


CASES_CONTINENT_TOTALS_SQL = """
SELECT continentExp, CAST(SUM(cases) AS BIGINT) AS total_cases, CAST(SUM(deaths) AS BIGINT) AS total_deaths
FROM daily_cases GROUP BY continentExp
"""


def cases_europe_country_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily cases and deaths per European territory, to one decimal, by name."""
    df = _cases(spark, base_dir).filter(F.col("continentExp") == "Europe")
    return grouped_mean(
        df,
        ["countriesAndTerritories"],
        {"avg_cases": "cases", "avg_deaths": "deaths"},
        digits=1,
        order=[F.col("countriesAndTerritories")],
    )


CASES_EUROPE_COUNTRY_MEANS_SQL = """
SELECT countriesAndTerritories,
       CAST(ROUND(CAST(SUM(cases) AS DECIMAL(38,6)) / NULLIF(COUNT(cases), 0), 1) AS DOUBLE) AS avg_cases,
       CAST(ROUND(CAST(SUM(deaths) AS DECIMAL(38,6)) / NULLIF(COUNT(deaths), 0), 1) AS DOUBLE) AS avg_deaths
FROM daily_cases WHERE continentExp = 'Europe'
GROUP BY countriesAndTerritories ORDER BY countriesAndTerritories
"""


def cases_europe_worst_days(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` report dates with the most cases summed over European territories."""
    df = _cases(spark, base_dir).filter(F.col("continentExp") == "Europe")
    per_day = df.groupBy("dateRep").agg(F.sum("cases").cast("bigint").alias("total_cases")).filter(
        F.col("total_cases").isNotNull()
    )
    top = ranked_top(
        per_day.withColumn("_d", report_date()), [F.col("total_cases").desc(), F.col("_d").asc(), F.col("dateRep")], k
    )
    return top.select("rank", "dateRep", "total_cases")


CASES_EUROPE_WORST_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_cases DESC, strptime(dateRep, '%d/%m/%Y'), dateRep) AS INTEGER) AS rank,
       dateRep, total_cases
FROM (SELECT dateRep, CAST(SUM(cases) AS BIGINT) AS total_cases FROM daily_cases
      WHERE continentExp = 'Europe' GROUP BY dateRep HAVING SUM(cases) IS NOT NULL)
ORDER BY rank LIMIT 10
"""


def case_report_sections(spark: SparkSession, base_dir: str) -> dict[str, tuple[DataFrame, list[str]]]:
    return {
        "Daily cases of Valdoria in December 2020": (cases_month_slice(spark, base_dir), [report_date(), "dateRep"]),
        "Total cases and deaths per continent": (cases_continent_totals(spark, base_dir), ["continentExp"]),
        "Mean daily cases and deaths per European territory": (
            cases_europe_country_means(spark, base_dir),
            ["countriesAndTerritories"],
        ),
        "Ten worst European days": (cases_europe_worst_days(spark, base_dir), ["rank"]),
    }


def case_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The case-report job's four sections as one long table
    ``(section, title, key, value_1, value_2)`` in report order."""
    month = cases_month_slice(spark, base_dir).select(
        F.lit(1).alias("section"), F.lit("Daily cases of Valdoria in December 2020").alias("title"),
        F.col("dateRep").alias("key"), F.col("cases").cast("double").alias("value_1"), F.lit(None).cast("double").alias("value_2"),
        report_date().alias("_o"))
    cont = cases_continent_totals(spark, base_dir).select(
        F.lit(2).alias("section"), F.lit("Total cases and deaths per continent").alias("title"),
        F.col("continentExp").alias("key"), F.col("total_cases").cast("double").alias("value_1"),
        F.col("total_deaths").cast("double").alias("value_2"), F.lit(None).cast("date").alias("_o"))
    means = cases_europe_country_means(spark, base_dir).select(
        F.lit(3).alias("section"), F.lit("Mean daily cases and deaths per European territory").alias("title"),
        F.col("countriesAndTerritories").alias("key"), F.col("avg_cases").alias("value_1"),
        F.col("avg_deaths").alias("value_2"), F.lit(None).cast("date").alias("_o"))
    worst = cases_europe_worst_days(spark, base_dir).select(
        F.lit(4).alias("section"), F.lit("Ten worst European days").alias("title"),
        F.col("dateRep").alias("key"), F.col("total_cases").cast("double").alias("value_1"),
        F.col("rank").cast("double").alias("value_2"), F.lit(None).cast("date").alias("_o"))
    out = month.unionByName(cont).unionByName(means).unionByName(worst)
    rank = F.when(F.col("section") == 4, F.col("value_2"))
    return out.orderBy("section", "_o", rank, "key").drop("_o")


def write_case_report(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Run the case-report job and write its sections together."""
    write_results(case_report_sections(spark, base_dir), out_dir)


CASE_REPORT_SQL = f"""
SELECT 1 AS section, 'Daily cases of Valdoria in December 2020' AS title, dateRep AS key,
       CAST(cases AS DOUBLE) AS value_1, CAST(NULL AS DOUBLE) AS value_2 FROM ({CASES_MONTH_SLICE_SQL})
UNION ALL
SELECT 2, 'Total cases and deaths per continent', continentExp, CAST(total_cases AS DOUBLE), CAST(total_deaths AS DOUBLE)
FROM ({CASES_CONTINENT_TOTALS_SQL})
UNION ALL
SELECT 3, 'Mean daily cases and deaths per European territory', countriesAndTerritories, avg_cases, avg_deaths
FROM ({CASES_EUROPE_COUNTRY_MEANS_SQL})
UNION ALL
SELECT 4, 'Ten worst European days', dateRep, CAST(total_cases AS DOUBLE), CAST(rank AS DOUBLE) FROM ({CASES_EUROPE_WORST_DAYS_SQL})
"""


def cases_fortnight_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases of the last 14 calendar days per 100,000 inhabitants, for every territory and date with a report."""
    territory = "countriesAndTerritories"
    reports = table(spark, base_dir, "daily_cases").select(territory, F.to_date("dateRep", "dd/MM/yyyy").alias("report_date"), "cases", "popData2019")
    daily = reports.groupBy(territory, "report_date").agg(F.sum("cases").alias("cases"), F.max("popData2019").alias("people"))
    of_territory = Window.partitionBy(territory)
    fortnight = of_territory.orderBy(F.unix_date("report_date")).rangeBetween(-13, 0)
    summed = daily.withColumn("cases_14d", F.sum("cases").over(fortnight)).withColumn("people", F.max("people").over(of_territory))
    incidence = F.try_divide(F.lit(100000.0) * F.col("cases_14d"), F.col("people"))
    return summed.select(territory, "report_date", "cases_14d", incidence.alias("incidence"))
