"""Liquor store sales over 2016-2019 (``liquor_orders``).

Cleaning: a field is missing when null, empty or only whitespace; rows
missing the date, zip code, store name, item or sale amount are dropped.
Dates must wholly read as ``yyyy-MM-dd`` or ``MM/dd/yyyy``; zip codes lose
one trailing ``.0`` and are zero-padded to five characters without
truncation; a sale amount must be a plain signed decimal (``$1,234.50``
and ``N/A`` drop the row). Amounts are summed exactly in decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.functions.scalars import SIGNED_NUMBER, parse_date, strip_ws, zero_pad
from tessellate.operators.aggregate import share_of_total
from tessellate.operators.cleaning import drop_missing
from tessellate.operators.ranking import top_item_per_group
from tessellate.sources.io import table

ORDER_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
FIRST_YEAR, LAST_YEAR = 2016, 2019


def clean_orders(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Apply the shared cleaning and keep the years ``first..last``."""
    kept = drop_missing(df, ["date", "zip_code", "store_name", "item_description", "sale_dollars"], blank_is_missing=True)
    dollars = strip_ws("sale_dollars")
    typed = kept.select(
        parse_date("date", ORDER_DATE_FORMATS).alias("order_date"),
        zero_pad("zip_code", 5).alias("zip_code"),
        "store_name",
        "item_description",
        F.when(dollars.rlike(SIGNED_NUMBER), dollars.try_cast("decimal(38,10)")).alias("dollars"),
    )
    year = F.year("order_date")
    return typed.filter(F.col("dollars").isNotNull() & (year >= first) & (year <= last))


# DuckDB form of the cleaning.
CLEAN_ORDERS_SQL = r"""
WITH kept AS (
  SELECT COALESCE(try_strptime(date, '%Y-%m-%d'), try_strptime(date, '%m/%d/%Y')) AS order_date,
         regexp_replace(regexp_replace(zip_code, '^\s+|\s+$', '', 'g'), '\.0$', '') AS z,
         store_name, item_description,
         regexp_replace(sale_dollars, '^\s+|\s+$', '', 'g') AS d
  FROM liquor_orders
  WHERE date IS NOT NULL AND trim(date) <> '' AND zip_code IS NOT NULL AND trim(zip_code) <> ''
    AND store_name IS NOT NULL AND trim(store_name) <> '' AND item_description IS NOT NULL
    AND trim(item_description) <> '' AND sale_dollars IS NOT NULL AND trim(sale_dollars) <> ''
    AND (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))),
orders AS (
  SELECT order_date, CASE WHEN length(z) >= 5 THEN z ELSE lpad(z, 5, '0') END AS zip_code,
         store_name, item_description, CAST(d AS DECIMAL(38,10)) AS dollars
  FROM kept WHERE regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]+)?')
    AND year(order_date) BETWEEN 2016 AND 2019)
"""


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["date", "zip_code", "store_name", "item_description", "sale_dollars"]
    return clean_orders(table(spark, base_dir, "liquor_orders").select(*cols))


def liquor_top_item_per_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zip code, the item with the highest dollar sales (ties: item name)."""
    best = top_item_per_group(_orders(spark, base_dir), "zip_code", "item_description", "dollars")
    return best.select("zip_code", "top_item", F.col("total_sales").cast("double").alias("total_sales"))


LIQUOR_TOP_ITEM_PER_ZIP_SQL = CLEAN_ORDERS_SQL + """
, s AS (SELECT zip_code, item_description, SUM(dollars) AS total FROM orders GROUP BY 1, 2)
SELECT zip_code, arg_min(item_description, (-total, item_description)) AS top_item, CAST(MAX(total) AS DOUBLE) AS total_sales
FROM s GROUP BY zip_code
"""


def liquor_store_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store name's total sales and percentage of all sales, largest first."""
    shares = share_of_total(_orders(spark, base_dir), "store_name", "dollars", total_col="total_sales", share_col="sales_percentage")
    return shares.select(
        "store_name",
        F.col("total_sales").cast("double").alias("total_sales"),
        F.col("sales_percentage").cast("double").alias("sales_percentage"),
    )


LIQUOR_STORE_SHARE_SQL = CLEAN_ORDERS_SQL + """
, s AS (SELECT store_name, SUM(dollars) AS total FROM orders GROUP BY 1)
SELECT store_name, CAST(total AS DOUBLE) AS total_sales,
       CAST(100 * total AS DOUBLE) / CAST((SELECT SUM(total) FROM s) AS DOUBLE) AS sales_percentage
FROM s ORDER BY sales_percentage DESC
"""


def liquor_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dollar sales per store name and calendar month over 2016-2019, after
    the shared cleaning, in store and month order."""
    orders = _orders(spark, base_dir)
    monthly = orders.groupBy("store_name", F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.sum("dollars").cast("double").alias("total_sales")
    )
    return monthly.orderBy("store_name", "year_month")


LIQUOR_MONTHLY_SALES_SQL = CLEAN_ORDERS_SQL + """
SELECT store_name, strftime(order_date, '%Y-%m') AS year_month, CAST(SUM(dollars) AS DOUBLE) AS total_sales
FROM orders GROUP BY 1, 2 ORDER BY 1, 2
"""
