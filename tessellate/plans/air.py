"""Air quality and temperature reports over ``city_readings``.

Cities are grouped exactly as stored (case and spaces distinguish groups).
Dates are read whole as ``M/d/yyyy`` or ``yyyy-MM-dd``; other dates are
left out wherever a date is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.functions.scalars import parse_date
from tessellate.operators.aggregate import grouped_mean, monthly_mean, null_counts
from tessellate.operators.ranking import extremes
from tessellate.operators.stats import correlation_matrix, density, histogram
from tessellate.sources.io import table

MEASURES = ["pm25", "no2", "so2", "co", "o3"]
READING_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")


def _readings(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    df = table(spark, base_dir, "city_readings")
    return df.select(*cols) if cols else df


def reading_date(c: str = "date"):
    return parse_date(c, READING_DATE_FORMATS)


def air_city_mean_pm25(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean PM2.5 per city over all readings, highest first."""
    df = _readings(spark, base_dir, "city", "pm25")
    return grouped_mean(df, ["city"], {"mean_pm25": "pm25"}, order=[F.col("mean_pm25").desc_nulls_last(), F.col("city")])


AIR_CITY_MEAN_PM25_SQL = """
SELECT city, AVG(pm25) AS mean_pm25 FROM city_readings GROUP BY city ORDER BY mean_pm25 DESC NULLS LAST
"""

# DuckDB form of the reading date.
_DUCK_DATE = "COALESCE(try_strptime(date, '%m/%d/%Y'), try_strptime(date, '%Y-%m-%d'))"


def air_monthly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean PM2.5 per city and calendar month; rows without a valid date are left out."""
    df = _readings(spark, base_dir, "city", "date", "pm25")
    return monthly_mean(df, reading_date(), "pm25", by=["city"], out="mean_pm25")


AIR_MONTHLY_MEAN_SQL = f"""
SELECT city, strftime({_DUCK_DATE}, '%Y-%m') AS year_month, AVG(pm25) AS mean_pm25
FROM city_readings WHERE {_DUCK_DATE} IS NOT NULL GROUP BY 1, 2
"""


def air_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values in each column of the readings (empty text is not missing)."""
    return null_counts(_readings(spark, base_dir))


AIR_NULL_COUNTS_SQL = """
UNPIVOT (SELECT COUNT(*) - COUNT(city) AS city, COUNT(*) - COUNT(date) AS date, COUNT(*) - COUNT(pm25) AS pm25,
                COUNT(*) - COUNT(no2) AS no2, COUNT(*) - COUNT(so2) AS so2, COUNT(*) - COUNT(co) AS co,
                COUNT(*) - COUNT(o3) AS o3, COUNT(*) - COUNT(min_temp) AS min_temp, COUNT(*) - COUNT(max_temp) AS max_temp
         FROM city_readings)
ON COLUMNS(*) INTO NAME column_name VALUE nulls
"""


def _hist_sql(value: str, source: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT CAST({value} AS DOUBLE) AS v FROM {source} WHERE {value} IS NOT NULL),
r0 AS (SELECT MIN(v) AS lo0, MAX(v) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0 WHERE lo0 IS NOT NULL),
rw AS (SELECT lo, hi, (hi - lo) / {bins} AS w FROM r),
g AS (SELECT LEAST(GREATEST(CAST(floor((v - lo) / w) AS INTEGER), 0), {bins - 1}) AS guess, v, lo, w FROM v, rw),
b AS (SELECT CASE WHEN guess > 0 AND v < lo + guess * w THEN guess - 1
                  WHEN guess < {bins - 1} AND v >= lo + (guess + 1) * w THEN guess + 1 ELSE guess END AS bin FROM g),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS lower, lo + (i + 1) * w AS upper, CAST(COALESCE(n, 0) AS BIGINT) AS count
FROM rw, range({bins}) t(i) LEFT JOIN c ON c.bin = i
"""


def air_pm25_histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of non-null PM2.5, empty bins kept."""
    return histogram(_readings(spark, base_dir, "pm25"), "pm25", bins)


AIR_PM25_HISTOGRAM_SQL = _hist_sql("pm25", "city_readings", 30)


def air_pm25_density(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of PM2.5 on an even grid over its range."""
    return density(_readings(spark, base_dir, "pm25"), "pm25", points)


AIR_PM25_DENSITY_SQL = """
WITH v AS (SELECT pm25 AS v FROM city_readings WHERE pm25 IS NOT NULL),
s AS (SELECT COUNT(*) AS n, STDDEV_SAMP(v) AS sd, MIN(v) AS lo, MAX(v) AS hi FROM v),
p AS (SELECT n, lo, hi, sd * POW(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / 199 AS x, n, h FROM p, range(200) t(j))
SELECT point, x, SUM(EXP(-POW((x - v) / h, 2) / 2) / SQRT(2 * PI())) / (ANY_VALUE(n) * ANY_VALUE(h)) AS density
FROM g, v GROUP BY point, x
"""


def air_pm25_quartiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and median of PM2.5 per city.

    ``percentile_approx`` keeps a bounded sketch per city (rank error at most
    ``n / accuracy``) instead of every value, for cities too large for exact
    percentiles.
    """
    df = _readings(spark, base_dir, "city", "pm25").filter(F.col("pm25").isNotNull())
    q = df.groupBy("city").agg(F.percentile_approx("pm25", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("city", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def air_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of air measures (25 rows, symmetric)."""
    return correlation_matrix(_readings(spark, base_dir, *MEASURES), MEASURES)


def _mid_range():
    return (F.col("min_temp") + F.col("max_temp")) / 2.0


def weather_monthly_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the hottest and coldest calendar month by mean daily
    mid-range temperature; ties go to the earliest month."""
    df = _readings(spark, base_dir, "city", "date", "min_temp", "max_temp")
    monthly = monthly_mean(df, reading_date(), _mid_range(), by=["city"], out="mean").filter(F.col("mean").isNotNull())
    ext = extremes(monthly, ["city"], "year_month", "mean")
    return ext.select(
        "city",
        F.col("highest_year_month").alias("hottest_month"),
        F.col("highest_mean").alias("hottest_mean"),
        F.col("lowest_year_month").alias("coldest_month"),
        F.col("lowest_mean").alias("coldest_mean"),
    )


WEATHER_MONTHLY_EXTREMES_SQL = f"""
WITH m AS (SELECT city, strftime({_DUCK_DATE}, '%Y-%m') AS ym, AVG((min_temp + max_temp) / 2.0) AS mean
           FROM city_readings WHERE {_DUCK_DATE} IS NOT NULL GROUP BY 1, 2 HAVING AVG((min_temp + max_temp) / 2.0) IS NOT NULL)
SELECT city, arg_min(ym, (-mean, ym)) AS hottest_month, MAX(mean) AS hottest_mean,
       arg_min(ym, (mean, ym)) AS coldest_month, MIN(mean) AS coldest_mean
FROM m GROUP BY city
"""


def weather_temperature_histogram(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of daily mid-range temperatures, empty bins kept."""
    df = _readings(spark, base_dir, "min_temp", "max_temp")
    return histogram(df, _mid_range(), bins)


WEATHER_TEMPERATURE_HISTOGRAM_SQL = _hist_sql("(min_temp + max_temp) / 2.0", "city_readings", 40)


def readings_linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of NO2 on PM2.5 with intercept, and its R squared."""
    df = _readings(spark, base_dir, "pm25", "no2")
    y, x = F.col("no2").cast("double"), F.col("pm25")
    sums = df.agg(
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_avgx(y, x).alias("_ax"),
        F.regr_avgy(y, x).alias("_ay"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    slope = F.col("_sxy") / F.col("_sxx")
    return sums.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_ay") - slope * F.col("_ax")).alias("intercept"),
        F.when(ok & (F.col("_syy") > 0), F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
    )


READINGS_LINEAR_FIT_SQL = """
SELECT REGR_COUNT(no2, pm25) AS n,
       CASE WHEN REGR_COUNT(no2, pm25) >= 2 AND REGR_SXX(no2, pm25) > 0 THEN REGR_SLOPE(no2, pm25) END AS slope,
       CASE WHEN REGR_COUNT(no2, pm25) >= 2 AND REGR_SXX(no2, pm25) > 0 THEN REGR_INTERCEPT(no2, pm25) END AS intercept,
       CASE WHEN REGR_COUNT(no2, pm25) >= 2 AND REGR_SXX(no2, pm25) > 0 AND REGR_SYY(no2, pm25) > 0
            THEN POW(CORR(no2, pm25), 2) END AS r2
FROM city_readings
"""


# One SELECT per ordered pair of measures; regr_* use only rows where both are present.
AIR_CORRELATION_MATRIX_SQL = """
SELECT 'pm25' AS col_a, 'pm25' AS col_b, CASE WHEN VAR_POP(pm25) > 0 AND COUNT(pm25) >= 2 THEN 1.0 END AS correlation FROM city_readings
UNION ALL
SELECT 'pm25' AS col_a, 'no2' AS col_b, CASE WHEN REGR_SXX(pm25, no2) > 0 AND REGR_SYY(pm25, no2) > 0 THEN REGR_SXY(pm25, no2) / SQRT(REGR_SXX(pm25, no2) * REGR_SYY(pm25, no2)) END AS correlation FROM city_readings
UNION ALL
SELECT 'pm25' AS col_a, 'so2' AS col_b, CASE WHEN REGR_SXX(pm25, so2) > 0 AND REGR_SYY(pm25, so2) > 0 THEN REGR_SXY(pm25, so2) / SQRT(REGR_SXX(pm25, so2) * REGR_SYY(pm25, so2)) END AS correlation FROM city_readings
UNION ALL
SELECT 'pm25' AS col_a, 'co' AS col_b, CASE WHEN REGR_SXX(pm25, co) > 0 AND REGR_SYY(pm25, co) > 0 THEN REGR_SXY(pm25, co) / SQRT(REGR_SXX(pm25, co) * REGR_SYY(pm25, co)) END AS correlation FROM city_readings
UNION ALL
SELECT 'pm25' AS col_a, 'o3' AS col_b, CASE WHEN REGR_SXX(pm25, o3) > 0 AND REGR_SYY(pm25, o3) > 0 THEN REGR_SXY(pm25, o3) / SQRT(REGR_SXX(pm25, o3) * REGR_SYY(pm25, o3)) END AS correlation FROM city_readings
UNION ALL
SELECT 'no2' AS col_a, 'pm25' AS col_b, CASE WHEN REGR_SXX(no2, pm25) > 0 AND REGR_SYY(no2, pm25) > 0 THEN REGR_SXY(no2, pm25) / SQRT(REGR_SXX(no2, pm25) * REGR_SYY(no2, pm25)) END AS correlation FROM city_readings
UNION ALL
SELECT 'no2' AS col_a, 'no2' AS col_b, CASE WHEN VAR_POP(no2) > 0 AND COUNT(no2) >= 2 THEN 1.0 END AS correlation FROM city_readings
UNION ALL
SELECT 'no2' AS col_a, 'so2' AS col_b, CASE WHEN REGR_SXX(no2, so2) > 0 AND REGR_SYY(no2, so2) > 0 THEN REGR_SXY(no2, so2) / SQRT(REGR_SXX(no2, so2) * REGR_SYY(no2, so2)) END AS correlation FROM city_readings
UNION ALL
SELECT 'no2' AS col_a, 'co' AS col_b, CASE WHEN REGR_SXX(no2, co) > 0 AND REGR_SYY(no2, co) > 0 THEN REGR_SXY(no2, co) / SQRT(REGR_SXX(no2, co) * REGR_SYY(no2, co)) END AS correlation FROM city_readings
UNION ALL
SELECT 'no2' AS col_a, 'o3' AS col_b, CASE WHEN REGR_SXX(no2, o3) > 0 AND REGR_SYY(no2, o3) > 0 THEN REGR_SXY(no2, o3) / SQRT(REGR_SXX(no2, o3) * REGR_SYY(no2, o3)) END AS correlation FROM city_readings
UNION ALL
SELECT 'so2' AS col_a, 'pm25' AS col_b, CASE WHEN REGR_SXX(so2, pm25) > 0 AND REGR_SYY(so2, pm25) > 0 THEN REGR_SXY(so2, pm25) / SQRT(REGR_SXX(so2, pm25) * REGR_SYY(so2, pm25)) END AS correlation FROM city_readings
UNION ALL
SELECT 'so2' AS col_a, 'no2' AS col_b, CASE WHEN REGR_SXX(so2, no2) > 0 AND REGR_SYY(so2, no2) > 0 THEN REGR_SXY(so2, no2) / SQRT(REGR_SXX(so2, no2) * REGR_SYY(so2, no2)) END AS correlation FROM city_readings
UNION ALL
SELECT 'so2' AS col_a, 'so2' AS col_b, CASE WHEN VAR_POP(so2) > 0 AND COUNT(so2) >= 2 THEN 1.0 END AS correlation FROM city_readings
UNION ALL
SELECT 'so2' AS col_a, 'co' AS col_b, CASE WHEN REGR_SXX(so2, co) > 0 AND REGR_SYY(so2, co) > 0 THEN REGR_SXY(so2, co) / SQRT(REGR_SXX(so2, co) * REGR_SYY(so2, co)) END AS correlation FROM city_readings
UNION ALL
SELECT 'so2' AS col_a, 'o3' AS col_b, CASE WHEN REGR_SXX(so2, o3) > 0 AND REGR_SYY(so2, o3) > 0 THEN REGR_SXY(so2, o3) / SQRT(REGR_SXX(so2, o3) * REGR_SYY(so2, o3)) END AS correlation FROM city_readings
UNION ALL
SELECT 'co' AS col_a, 'pm25' AS col_b, CASE WHEN REGR_SXX(co, pm25) > 0 AND REGR_SYY(co, pm25) > 0 THEN REGR_SXY(co, pm25) / SQRT(REGR_SXX(co, pm25) * REGR_SYY(co, pm25)) END AS correlation FROM city_readings
UNION ALL
SELECT 'co' AS col_a, 'no2' AS col_b, CASE WHEN REGR_SXX(co, no2) > 0 AND REGR_SYY(co, no2) > 0 THEN REGR_SXY(co, no2) / SQRT(REGR_SXX(co, no2) * REGR_SYY(co, no2)) END AS correlation FROM city_readings
UNION ALL
SELECT 'co' AS col_a, 'so2' AS col_b, CASE WHEN REGR_SXX(co, so2) > 0 AND REGR_SYY(co, so2) > 0 THEN REGR_SXY(co, so2) / SQRT(REGR_SXX(co, so2) * REGR_SYY(co, so2)) END AS correlation FROM city_readings
UNION ALL
SELECT 'co' AS col_a, 'co' AS col_b, CASE WHEN VAR_POP(co) > 0 AND COUNT(co) >= 2 THEN 1.0 END AS correlation FROM city_readings
UNION ALL
SELECT 'co' AS col_a, 'o3' AS col_b, CASE WHEN REGR_SXX(co, o3) > 0 AND REGR_SYY(co, o3) > 0 THEN REGR_SXY(co, o3) / SQRT(REGR_SXX(co, o3) * REGR_SYY(co, o3)) END AS correlation FROM city_readings
UNION ALL
SELECT 'o3' AS col_a, 'pm25' AS col_b, CASE WHEN REGR_SXX(o3, pm25) > 0 AND REGR_SYY(o3, pm25) > 0 THEN REGR_SXY(o3, pm25) / SQRT(REGR_SXX(o3, pm25) * REGR_SYY(o3, pm25)) END AS correlation FROM city_readings
UNION ALL
SELECT 'o3' AS col_a, 'no2' AS col_b, CASE WHEN REGR_SXX(o3, no2) > 0 AND REGR_SYY(o3, no2) > 0 THEN REGR_SXY(o3, no2) / SQRT(REGR_SXX(o3, no2) * REGR_SYY(o3, no2)) END AS correlation FROM city_readings
UNION ALL
SELECT 'o3' AS col_a, 'so2' AS col_b, CASE WHEN REGR_SXX(o3, so2) > 0 AND REGR_SYY(o3, so2) > 0 THEN REGR_SXY(o3, so2) / SQRT(REGR_SXX(o3, so2) * REGR_SYY(o3, so2)) END AS correlation FROM city_readings
UNION ALL
SELECT 'o3' AS col_a, 'co' AS col_b, CASE WHEN REGR_SXX(o3, co) > 0 AND REGR_SYY(o3, co) > 0 THEN REGR_SXY(o3, co) / SQRT(REGR_SXX(o3, co) * REGR_SYY(o3, co)) END AS correlation FROM city_readings
UNION ALL
SELECT 'o3' AS col_a, 'o3' AS col_b, CASE WHEN VAR_POP(o3) > 0 AND COUNT(o3) >= 2 THEN 1.0 END AS correlation FROM city_readings
"""
