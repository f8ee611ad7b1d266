"""Order-to-shipment timing over ``orders`` and ``lineitem``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.functions.scalars import days_between
from tessellate.sources.io import table


def order_ship_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole elapsed days from order to shipment per line, as count, mean, min and max.

    Only the two dates and the key are read; the join is an equi-join that
    Spark plans by size (sort-merge at scale), and unmatched lines drop out.
    """
    lines = table(spark, base_dir, "lineitem").select("l_orderkey", "l_shipdate")
    orders = table(spark, base_dir, "orders").select("o_orderkey", "o_orderdate")
    joined = lines.join(orders, lines.l_orderkey == orders.o_orderkey)
    days = joined.select(days_between("o_orderdate", "l_shipdate").alias("d"))
    return days.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.avg("d").alias("mean_days"),
        F.min("d").cast("bigint").alias("min_days"),
        F.max("d").cast("bigint").alias("max_days"),
    )


ORDER_SHIP_DAYS_SQL = """
WITH d AS (SELECT CAST(floor(epoch(l_shipdate - o_orderdate) / 86400) AS BIGINT) AS d
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
SELECT COUNT(*) AS lines, AVG(d) AS mean_days, MIN(d) AS min_days, MAX(d) AS max_days FROM d
"""
