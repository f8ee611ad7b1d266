"""Incremental versions of the batch jobs, fed by files arriving in a folder.

Each job reads new Parquet files from ``source`` (a folder or path
pattern), keeps its progress and results under ``folder`` and, once the
available input is processed, returns its current result table. Running a
job again resumes where it stopped; after the whole input has arrived the
result equals the batch job's on the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessellate.functions.scalars import line_amount, strip_control, year_month
from tessellate.operators.cleaning import dedupe
from tessellate.operators.text import word_pieces
from tessellate.plans import films
from tessellate.streaming.incremental import (
    compact,
    current_table,
    job_folder,
    read_stream,
    read_written,
    run_append,
    run_reduced,
    sum_per_key,
    table_glob,
)

BOOK_LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("book", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("value", T.StringType()),
])
DAILY_CASES = T.StructType([
    T.StructField("dateRep", T.StringType()), T.StructField("day", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()), T.StructField("cases", T.IntegerType()), T.StructField("deaths", T.IntegerType()),
    T.StructField("countriesAndTerritories", T.StringType()), T.StructField("geoId", T.StringType()),
    T.StructField("countryterritoryCode", T.StringType()), T.StructField("popData2019", T.LongType()),
    T.StructField("continentExp", T.StringType()),
])
INVOICE_LINES = T.StructType([
    T.StructField("InvoiceNo", T.StringType()), T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()), T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()), T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()), T.StructField("Country", T.StringType()),
])
FILM_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])


def _folder(spark, job, source, folder):
    return folder or job_folder(spark, job, source)


def _totals(rows: DataFrame, folder: str, keys: list[str], on_batch=None) -> DataFrame:
    """Sums of all other columns per key over everything that has arrived."""
    reduce = sum_per_key(keys, [c for c in rows.columns if c not in keys])
    run_reduced(rows, folder, reduce, on_batch=on_batch)
    compact(rows.sparkSession, folder, reduce, rows.schema)
    return current_table(rows.sparkSession, folder, reduce, rows.schema)


# ---------------------------------------------------------------- word counts


def run_word_count(
    spark: SparkSession, source: str, folder: str | None = None, files_per_batch: int | None = None, on_batch=None
) -> DataFrame:
    """Word counts (word-count tokenisation) maintained as book lines arrive."""
    folder = _folder(spark, "word-count", source, folder)
    lines = read_stream(spark, source, BOOK_LINES, files_per_batch)
    pieces = lines.select(F.explode(word_pieces(F.col("value"))).alias("_p")).select(strip_control("_p").alias("word"))
    words = pieces.filter((F.col("word") != "") & ~F.substring("word", 1, 1).between("0", "9"))
    return _totals(words.withColumn("count", F.lit(1).cast("long")), folder, ["word"], on_batch)


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental word counts over the book lines table."""
    return run_word_count(spark, table_glob(base_dir, "book_lines"))


# ---------------------------------------------------------------- continent totals


def run_continent_totals(spark: SparkSession, source: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Case and death totals per continent maintained as reports arrive."""
    folder = _folder(spark, "continent-totals", source, folder)
    reports = read_stream(spark, source, DAILY_CASES, files_per_batch)
    numbers = [F.col("cases").cast("long").alias("total_cases"), F.col("deaths").cast("long").alias("total_deaths")]
    return _totals(reports.select("continentExp", *numbers), folder, ["continentExp"])


def cases_continent_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental continent totals over the daily reports table."""
    return run_continent_totals(spark, table_glob(base_dir, "daily_cases"))


# ---------------------------------------------------------------- daily revenue


def run_daily_revenue(spark: SparkSession, source: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Lines and exact revenue per invoice day, late lines included."""
    folder = _folder(spark, "daily-revenue", source, folder)
    lines = read_stream(spark, source, INVOICE_LINES, files_per_batch)
    revenue = line_amount("Quantity", "UnitPrice").cast("decimal(38,6)").alias("revenue")
    totals = _totals(lines.select(F.to_date("InvoiceDate").alias("day"), F.lit(1).cast("long").alias("lines"), revenue), folder, ["day"])
    return totals.select("day", "lines", F.round("revenue", 2).cast("double").alias("revenue"))


def invoice_daily_revenue_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental daily revenue over the invoice lines table."""
    return run_daily_revenue(spark, table_glob(base_dir, "invoice_lines"))


# ---------------------------------------------------------------- invoice ingest


def run_invoice_ingest(spark: SparkSession, source: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Append arriving invoice lines, unchanged plus ``year_month``, to a table
    partitioned by month, exactly once across restarts."""
    folder = _folder(spark, "invoice-ingest", source, folder)
    lines = read_stream(spark, source, INVOICE_LINES, files_per_batch)
    run_append(lines.withColumn("year_month", year_month("InvoiceDate")), f"{folder}/table", folder, ["year_month"])
    schema = T.StructType([*INVOICE_LINES.fields, T.StructField("year_month", T.StringType())])
    written = read_written(spark, f"{folder}/table", schema)
    return spark.createDataFrame([], schema) if written is None else written


def invoice_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental load of the invoice lines table."""
    return run_invoice_ingest(spark, table_glob(base_dir, "invoice_lines"))


# ---------------------------------------------------------------- film catalogue


CATALOGUE_COLUMNS = ["line_id", "imdbID", "year", "title", "runtime", "genre", "released", "imdbRating", "imdbVotes", "country"]


def run_catalogue_merge(
    spark: SparkSession, source: str, folder: str | None = None, files_per_batch: int | None = None, on_batch=None
) -> DataFrame:
    """Clean arriving catalogue lines and upsert them on ``(imdbID, year)``;
    the record with the smallest line id wins whichever batch brought it.
    Rejected lines are quarantined per batch."""
    folder = _folder(spark, "film-catalogue", source, folder)
    lines = read_stream(spark, source, FILM_LINES, files_per_batch)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        _, bad = films.parse_catalogue(batch)
        bad.write.mode("overwrite").parquet(f"{folder}/rejects/batch={int(batch_id)}")

    def records(batch: DataFrame) -> DataFrame:
        good, _ = films.parse_catalogue(batch)
        return good.select(*CATALOGUE_COLUMNS)

    def first_lines(rows: DataFrame) -> DataFrame:
        return dedupe(rows, ["imdbID", "year"], ["line_id"])

    run_reduced(lines, folder, first_lines, records, quarantine, on_batch=on_batch)
    schema = T.StructType([T.StructField("line_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in CATALOGUE_COLUMNS[1:]])
    compact(spark, folder, first_lines, schema)
    return current_table(spark, folder, first_lines, schema)


def film_catalogue_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental catalogue built from the film lines table."""
    return run_catalogue_merge(spark, table_glob(base_dir, "film_lines"))


# Once every input row has arrived, each incremental job equals a batch
# query; these are their SQL forms.
INVOICE_INGEST_STREAM_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       strftime(InvoiceDate, '%Y-%m') AS year_month
FROM invoice_lines
"""

FILM_CATALOGUE_MERGE_SQL = films.FILM_PARSE_SQL + (
    "SELECT line_id, imdbID, year, title, runtime, genre, released, imdbRating, imdbVotes, country FROM catalogue"
)
