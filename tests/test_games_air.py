import pytest

from tessellate.plans import air, cases, games
from tests.oracle import assert_matches

CASES = [
    (cases.cases_month_slice, cases.CASES_MONTH_SLICE_SQL),
    (cases.cases_continent_totals, cases.CASES_CONTINENT_TOTALS_SQL),
    (cases.cases_europe_country_means, cases.CASES_EUROPE_COUNTRY_MEANS_SQL),
    (cases.cases_europe_worst_days, cases.CASES_EUROPE_WORST_DAYS_SQL),
    (cases.case_report, cases.CASE_REPORT_SQL),
    (games.games_top_titles, games.GAMES_TOP_TITLES_SQL),
    (games.games_sales_by_year, games.GAMES_SALES_BY_YEAR_SQL),
    (games.games_sales_by_platform, games.GAMES_SALES_BY_PLATFORM_SQL),
    (games.games_sales_by_genre, games.GAMES_SALES_BY_GENRE_SQL),
    (games.games_top_publishers, games.GAMES_TOP_PUBLISHERS_SQL),
    (games.games_region_totals, games.GAMES_REGION_TOTALS_SQL),
    (games.games_sales_by_platform_genre, games.GAMES_SALES_BY_PLATFORM_GENRE_SQL),
    (air.air_city_mean_pm25, air.AIR_CITY_MEAN_PM25_SQL),
    (air.air_monthly_mean, air.AIR_MONTHLY_MEAN_SQL),
    (air.air_null_counts, air.AIR_NULL_COUNTS_SQL),
    (air.air_pm25_histogram, air.AIR_PM25_HISTOGRAM_SQL),
    (air.air_pm25_density, air.AIR_PM25_DENSITY_SQL),
    (air.weather_monthly_extremes, air.WEATHER_MONTHLY_EXTREMES_SQL),
    (air.weather_temperature_histogram, air.WEATHER_TEMPERATURE_HISTOGRAM_SQL),
    (air.readings_linear_fit, air.READINGS_LINEAR_FIT_SQL),
    (air.air_correlation_matrix, air.AIR_CORRELATION_MATRIX_SQL),
    (games.games_poisson_fit, games.GAMES_POISSON_FIT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, fn, sql):
    assert assert_matches(fn(spark, sf), sf, sql) > 0


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, fn, sql):
    odd = f"{data_root}/odd"
    assert_matches(fn(spark, odd), odd, sql)
