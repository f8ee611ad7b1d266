"""Reports on hospital admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellate.functions.scalars import days_between, parse_date, year_month
from tessellate.sources.io import table

AGE_BINS = 20


def hospital_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stay in days, the ten commonest diagnoses, admissions per month and ages in 20 equal bins, as one long table."""
    stays = table(spark, base_dir, "hospital_stays").select(
        parse_date("admission_date").alias("came"), parse_date("discharge_date").alias("left"), "age", "diagnosis"
    )

    def section(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.lit(name).alias("section"), F.col("position").cast("int"), F.col("item").cast("string"), F.col("value").cast("double"))

    stay = stays.agg(F.avg(days_between("came", "left")).alias("value")).filter("value IS NOT NULL")
    common = stays.filter("diagnosis IS NOT NULL").groupBy(F.col("diagnosis").alias("item")).agg(F.count("*").alias("value"))
    common = common.orderBy(F.desc("value"), "item").limit(10).withColumn("position", F.row_number().over(Window.orderBy(F.desc("value"), "item")))
    # A row for each month only, so one task can number them.
    months = stays.filter("came IS NOT NULL").groupBy(year_month("came").alias("item")).agg(F.count("*").alias("value"))
    months = months.withColumn("position", F.row_number().over(Window.orderBy("item")))
    ages = stays.filter("age IS NOT NULL").groupBy("age").agg(F.count("*").alias("n"))
    ends = ages.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).filter("lo IS NOT NULL")
    place = F.expr(f"CASE WHEN lo = hi THEN {AGE_BINS // 2 + 1} WHEN age = hi THEN {AGE_BINS} ELSE {AGE_BINS} * (age - lo) DIV (hi - lo) + 1 END")
    filled = ages.crossJoin(F.broadcast(ends)).groupBy(place.alias("position")).agg(F.sum("n").alias("value"))
    bins = ends.select(F.explode(F.expr(f"sequence(1L, {AGE_BINS}L)")).alias("position")).join(filled, "position", "left").fillna(0, "value")
    parts = [
        section("stay", stay.withColumns({"position": F.lit(1), "item": F.lit(None)})),
        section("diagnosis", common),
        section("month", months),
        section("age", bins.withColumn("item", F.lit(None))),
    ]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])
