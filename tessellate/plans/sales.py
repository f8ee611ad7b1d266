"""Retail invoice reports over ``invoice_lines``.

Money is always summed exactly in decimal (each double price read as its
shortest decimal form) and rounded half away from zero at the end, so
results do not depend on the order in which partial sums meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.functions.scalars import exact_mean, line_amount, year_month
from tessellate.operators.aggregate import top_by_distinct
from tessellate.operators.baskets import association_rules
from tessellate.operators.ranking import ranked_top, top_customers, top_invoices
from tessellate.sources.io import read_csv, table, write_results

COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


INVOICE_SCHEMA = "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp, UnitPrice double, CustomerID bigint, Country string"


def import_invoices(spark: SparkSession, path: str) -> DataFrame:
    """Typed invoice lines from the raw CSV exports in a folder.

    Every file has its own header line. Descriptions keep their case, quotes,
    line breaks and outer spaces, and an empty one is not a missing one.
    Dates are ISO timestamps; those without an offset are in the session's
    time zone.
    """
    return read_csv(spark, path, INVOICE_SCHEMA, multi_line=True)


def _lines(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return table(spark, base_dir, "invoice_lines").select(*cols)


def invoice_top_totals(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` invoices with the largest total value, rounded to cents.

    Every line counts (repeats, cancellations, lines without a customer);
    ``C536379`` and ``536379`` are different invoices.
    """
    return top_invoices(_lines(spark, base_dir, "InvoiceNo", "Quantity", "UnitPrice"), k=k)


INVOICE_TOP_TOTALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, InvoiceNo) AS INTEGER) AS rank,
       InvoiceNo, CAST(total AS DOUBLE) AS InvoiceTotal
FROM (SELECT InvoiceNo,
             ROUND(SUM(CAST(Quantity AS DECIMAL(12,0)) * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(24,6))), 2) AS total
      FROM invoice_lines GROUP BY InvoiceNo)
ORDER BY total DESC, InvoiceNo LIMIT 5
"""


def product_top_quantity(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` descriptions with the largest total quantity (null is a group)."""
    lines = _lines(spark, base_dir, "Description", "Quantity")
    agg = lines.groupBy("Description").agg(F.sum("Quantity").cast("bigint").alias("TotalSold"))
    return ranked_top(agg, [F.col("TotalSold").desc(), F.col("Description").asc_nulls_first()], k)


PRODUCT_TOP_QUANTITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY TotalSold DESC, Description ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM (SELECT Description, CAST(SUM(Quantity) AS BIGINT) AS TotalSold FROM invoice_lines GROUP BY Description)
ORDER BY TotalSold DESC, Description ASC NULLS FIRST LIMIT 5
"""


def product_top_invoices(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` descriptions found on the most distinct invoices."""
    lines = _lines(spark, base_dir, "Description", "InvoiceNo")
    return top_by_distinct(lines, "Description", "InvoiceNo", k, out="InvoiceCount")


PRODUCT_TOP_INVOICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY InvoiceCount DESC, Description ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM (SELECT Description, COUNT(DISTINCT InvoiceNo) AS InvoiceCount FROM invoice_lines GROUP BY Description)
ORDER BY InvoiceCount DESC, Description ASC NULLS FIRST LIMIT 5
"""


def invoice_mean_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean items and mean cost per invoice (each invoice weighs once), to cents."""
    lines = _lines(spark, base_dir, "InvoiceNo", "Quantity", "UnitPrice")
    per_invoice = lines.groupBy("InvoiceNo").agg(
        F.sum("Quantity").alias("items"), F.sum(line_amount("Quantity", "UnitPrice")).alias("cost")
    )
    return per_invoice.agg(
        exact_mean(F.sum("items"), F.nullif(F.count(F.lit(1)), F.lit(0)), 2).alias("AvgItemsPerInvoice"),
        exact_mean(F.sum("cost"), F.nullif(F.count(F.lit(1)), F.lit(0)), 2).alias("AvgCostPerInvoice"),
    )


INVOICE_MEAN_TOTALS_SQL = """
SELECT CAST(ROUND(CAST(SUM(items) AS DECIMAL(38,6)) / COUNT(*), 2) AS DOUBLE) AS AvgItemsPerInvoice,
       CAST(ROUND(CAST(SUM(cost) AS DECIMAL(38,6)) / COUNT(*), 2) AS DOUBLE) AS AvgCostPerInvoice
FROM (SELECT InvoiceNo, SUM(Quantity) AS items,
             SUM(CAST(Quantity AS DECIMAL(12,0)) * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(24,6))) AS cost
      FROM invoice_lines GROUP BY InvoiceNo)
"""


def customer_top_revenue(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest revenue; lines without a customer are excluded."""
    return top_customers(_lines(spark, base_dir, "CustomerID", "Quantity", "UnitPrice"), k=k)


CUSTOMER_TOP_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, CustomerID) AS INTEGER) AS rank,
       CustomerID, CAST(total AS DOUBLE) AS Revenue
FROM (SELECT CustomerID,
             ROUND(SUM(CAST(Quantity AS DECIMAL(12,0)) * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(24,6))), 2) AS total
      FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
ORDER BY total DESC, CustomerID LIMIT 5
"""


def invoice_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct invoices per calendar month, in time order; an invoice whose
    lines span two months counts in both."""
    lines = _lines(spark, base_dir, "InvoiceNo", "InvoiceDate")
    return (
        lines.groupBy(year_month("InvoiceDate").alias("year_month"))
        .agg(F.count_distinct("InvoiceNo").alias("invoices"))
        .orderBy("year_month")
    )


INVOICE_MONTHLY_COUNTS_SQL = """
SELECT strftime(InvoiceDate, '%Y-%m') AS year_month, COUNT(DISTINCT InvoiceNo) AS invoices
FROM invoice_lines GROUP BY 1 ORDER BY 1
"""


def invoice_revenue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total revenue, number of days with sales, and mean revenue over those days."""
    lines = _lines(spark, base_dir, "InvoiceDate", "Quantity", "UnitPrice")
    per_day = lines.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        F.sum(line_amount("Quantity", "UnitPrice")).alias("revenue")
    )
    return per_day.agg(
        F.round(F.sum("revenue"), 2).cast("double").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
        exact_mean(F.sum("revenue"), F.nullif(F.count(F.lit(1)), F.lit(0)), 2).alias("mean_daily_revenue"),
    )


INVOICE_REVENUE_SUMMARY_SQL = """
SELECT CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS total_revenue, COUNT(*) AS days,
       CAST(ROUND(CAST(SUM(revenue) AS DECIMAL(38,6)) / COUNT(*), 2) AS DOUBLE) AS mean_daily_revenue
FROM (SELECT CAST(InvoiceDate AS DATE) AS day,
             SUM(CAST(Quantity AS DECIMAL(12,0)) * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(24,6))) AS revenue
      FROM invoice_lines GROUP BY 1)
"""


def _shared_aggregates(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = _lines(spark, base_dir, "InvoiceNo", "Description", "Quantity", "UnitPrice")
    per_invoice = lines.groupBy("InvoiceNo").agg(
        F.sum("Quantity").alias("items"), F.sum(line_amount("Quantity", "UnitPrice")).alias("cost")
    )
    per_product = lines.groupBy("Description").agg(
        F.sum("Quantity").cast("bigint").alias("TotalSold"), F.count_distinct("InvoiceNo").alias("InvoiceCount")
    )
    return per_invoice, per_product


def invoice_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and revenue per calendar day of sale (the batch form of the
    incremental daily revenue job), in date order."""
    lines = _lines(spark, base_dir, "InvoiceDate", "Quantity", "UnitPrice")
    per_day = lines.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_amount("Quantity", "UnitPrice")).alias("_rev")
    )
    return per_day.select("day", "lines", F.round("_rev", 2).cast("double").alias("revenue")).orderBy("day")


INVOICE_DAILY_REVENUE_SQL = """
SELECT CAST(InvoiceDate AS DATE) AS day, COUNT(*) AS lines,
       CAST(ROUND(SUM(CAST(Quantity AS DECIMAL(12,0)) * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
FROM invoice_lines GROUP BY 1 ORDER BY 1
"""


def product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per product description (null is a group), largest first."""
    lines = _lines(spark, base_dir, "Description", "Quantity", "UnitPrice")
    per = lines.groupBy("Description").agg(F.sum(line_amount("Quantity", "UnitPrice")).alias("_rev"))
    return per.select("Description", F.round("_rev", 2).cast("double").alias("revenue")).orderBy(
        F.col("revenue").desc(), F.col("Description").asc_nulls_first()
    )


PRODUCT_REVENUE_SQL = """
SELECT Description,
       CAST(ROUND(SUM(CAST(Quantity AS DECIMAL(12,0)) * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
FROM invoice_lines GROUP BY Description ORDER BY revenue DESC, Description ASC NULLS FIRST
"""


def sales_report_sections(
    spark: SparkSession, base_dir: str, k: int = 5, shared: tuple[DataFrame, DataFrame] | None = None
) -> dict[str, tuple[DataFrame, list[str]]]:
    """The five titled sections of the sales job, each with its row order.

    The two invoice sections share one per-invoice aggregate and the two
    product sections one per-description aggregate; pass ``shared`` (for
    example persisted copies) to compute each of them only once.
    """
    per_invoice, per_product = shared or _shared_aggregates(spark, base_dir)
    lines = _lines(spark, base_dir, "Quantity", "UnitPrice", "CustomerID")
    per_customer = lines.filter(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(
        F.round(F.sum(line_amount("Quantity", "UnitPrice")), 2).alias("_rev")
    )
    top_inv = ranked_top(
        per_invoice.select("InvoiceNo", F.round("cost", 2).alias("_t")), [F.col("_t").desc(), F.col("InvoiceNo").asc()], k
    ).select("rank", "InvoiceNo", F.col("_t").cast("double").alias("InvoiceTotal"))
    top_qty = ranked_top(
        per_product.select("Description", "TotalSold"), [F.col("TotalSold").desc(), F.col("Description").asc_nulls_first()], k
    )
    top_cnt = ranked_top(
        per_product.select("Description", "InvoiceCount"), [F.col("InvoiceCount").desc(), F.col("Description").asc_nulls_first()], k
    )
    means = per_invoice.agg(
        exact_mean(F.sum("items"), F.nullif(F.count(F.lit(1)), F.lit(0)), 2).alias("AvgItemsPerInvoice"),
        exact_mean(F.sum("cost"), F.nullif(F.count(F.lit(1)), F.lit(0)), 2).alias("AvgCostPerInvoice"),
    )
    top_cust = ranked_top(per_customer, [F.col("_rev").desc(), F.col("CustomerID").asc()], k).select(
        "rank", "CustomerID", F.col("_rev").cast("double").alias("Revenue")
    )
    return {
        "Top invoices by total value": (top_inv, ["rank"]),
        "Top products by quantity sold": (top_qty, ["rank"]),
        "Top products by number of invoices": (top_cnt, ["rank"]),
        "Mean items and cost per invoice": (means, ["AvgItemsPerInvoice"]),
        "Top customers by revenue": (top_cust, ["rank"]),
    }


def sales_report(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """All five sections as one long table ``(section, title, rank, item, value)``.

    Each section is small (at most ``k`` rows), so the union is a report,
    not a data set; :func:`write_sales_report` saves it as titled text.
    """
    s = sales_report_sections(spark, base_dir, k)
    top_inv = s["Top invoices by total value"][0].select(
        F.lit(1).alias("section"), F.lit("Top invoices by total value").alias("title"), "rank",
        F.col("InvoiceNo").alias("item"), F.col("InvoiceTotal").alias("value"))
    top_qty = s["Top products by quantity sold"][0].select(
        F.lit(2).alias("section"), F.lit("Top products by quantity sold").alias("title"), "rank",
        F.col("Description").alias("item"), F.col("TotalSold").cast("double").alias("value"))
    top_cnt = s["Top products by number of invoices"][0].select(
        F.lit(3).alias("section"), F.lit("Top products by number of invoices").alias("title"), "rank",
        F.col("Description").alias("item"), F.col("InvoiceCount").cast("double").alias("value"))
    means = s["Mean items and cost per invoice"][0]
    mean_rows = means.select(
        F.lit(4).alias("section"), F.lit("Mean items and cost per invoice").alias("title"),
        F.explode(F.array(
            F.struct(F.lit(1).alias("rank"), F.lit("AvgItemsPerInvoice").alias("item"), F.col("AvgItemsPerInvoice").alias("value")),
            F.struct(F.lit(2).alias("rank"), F.lit("AvgCostPerInvoice").alias("item"), F.col("AvgCostPerInvoice").alias("value")),
        )).alias("_r")).select("section", "title", "_r.rank", "_r.item", "_r.value")
    top_cust = s["Top customers by revenue"][0].select(
        F.lit(5).alias("section"), F.lit("Top customers by revenue").alias("title"), "rank",
        F.col("CustomerID").cast("string").alias("item"), F.col("Revenue").alias("value"))
    out = top_inv.unionByName(top_qty).unionByName(top_cnt).unionByName(mean_rows).unionByName(top_cust)
    return out.select(F.col("section").cast("int"), "title", F.col("rank").cast("int"), "item", "value")


def write_sales_report(spark: SparkSession, base_dir: str, out_dir: str, k: int = 5) -> None:
    """Run the sales job and write its sections together as one titled report.

    The per-invoice and per-description aggregates are persisted while the
    report is written, so the table is aggregated three times, not five.
    """
    per_invoice, per_product = (df.persist() for df in _shared_aggregates(spark, base_dir))
    try:
        write_results(sales_report_sections(spark, base_dir, k, shared=(per_invoice, per_product)), out_dir)
    finally:
        per_invoice.unpersist()
        per_product.unpersist()


SALES_REPORT_SQL = f"""
SELECT 1 AS section, 'Top invoices by total value' AS title, rank, InvoiceNo AS item, InvoiceTotal AS value
FROM ({INVOICE_TOP_TOTALS_SQL})
UNION ALL
SELECT 2, 'Top products by quantity sold', rank, Description, CAST(TotalSold AS DOUBLE) FROM ({PRODUCT_TOP_QUANTITY_SQL})
UNION ALL
SELECT 3, 'Top products by number of invoices', rank, Description, CAST(InvoiceCount AS DOUBLE) FROM ({PRODUCT_TOP_INVOICES_SQL})
UNION ALL
SELECT 4, 'Mean items and cost per invoice', 1, 'AvgItemsPerInvoice', AvgItemsPerInvoice FROM ({INVOICE_MEAN_TOTALS_SQL})
UNION ALL
SELECT 4, 'Mean items and cost per invoice', 2, 'AvgCostPerInvoice', AvgCostPerInvoice FROM ({INVOICE_MEAN_TOTALS_SQL})
UNION ALL
SELECT 5, 'Top customers by revenue', rank, CAST(CustomerID AS VARCHAR), Revenue FROM ({CUSTOMER_TOP_REVENUE_SQL})
"""


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in the same and later months, and their share of the cohort."""
    bought = table(spark, base_dir, "invoice_lines").filter("CustomerID IS NOT NULL AND Quantity > 0")
    months = bought.select("CustomerID", (F.year("InvoiceDate") * 12 + F.month("InvoiceDate") - 1).alias("month")).distinct()
    first = months.groupBy("CustomerID").agg(F.min("month").alias("first"))
    active = months.join(first, "CustomerID").groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("customers"))
    whole = active.filter("months_since = 0").select("first", F.col("customers").alias("all"))
    cohort = F.format_string("%04d-%02d", F.expr("first DIV 12").cast("int"), F.col("first") % 12 + 1)
    return active.join(whole, "first").select(cohort.alias("cohort"), "months_since", "customers", (F.col("customers") / F.col("all")).alias("retention"))


def product_association_rules(spark: SparkSession, base_dir: str, min_support: float = 0.05, min_confidence: float = 0.5) -> DataFrame:
    """Which products are bought together: rules over the distinct descriptions on each invoice, cancelled lines left out."""
    sold = _lines(spark, base_dir, "InvoiceNo", "Description", "Quantity").filter("Quantity > 0")
    return association_rules(sold, "InvoiceNo", "Description", min_support, min_confidence)
