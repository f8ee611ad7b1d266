import pytest

from tessellate.plans import sales
from tests.oracle import assert_matches

CASES = [
    (sales.invoice_top_totals, sales.INVOICE_TOP_TOTALS_SQL),
    (sales.product_top_quantity, sales.PRODUCT_TOP_QUANTITY_SQL),
    (sales.product_top_invoices, sales.PRODUCT_TOP_INVOICES_SQL),
    (sales.invoice_mean_totals, sales.INVOICE_MEAN_TOTALS_SQL),
    (sales.customer_top_revenue, sales.CUSTOMER_TOP_REVENUE_SQL),
    (sales.invoice_monthly_counts, sales.INVOICE_MONTHLY_COUNTS_SQL),
    (sales.invoice_revenue_summary, sales.INVOICE_REVENUE_SUMMARY_SQL),
    (sales.invoice_daily_revenue, sales.INVOICE_DAILY_REVENUE_SQL),
    (sales.product_revenue, sales.PRODUCT_REVENUE_SQL),
    (sales.sales_report, sales.SALES_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, fn, sql):
    assert assert_matches(fn(spark, sf), sf, sql) > 0


def test_sales_report_sections(spark, sf, tmp_out):
    rep = sales.sales_report(spark, sf)
    assert sorted({r.section for r in rep.collect()}) == [1, 2, 3, 4, 5]
    sales.write_sales_report(spark, sf, tmp_out)
    text = spark.read.text(tmp_out).collect()
    assert any("Top invoices by total value" in r.value for r in text)


def test_report_sections_equal_standalone_queries(spark, sf):
    sections = sales.sales_report_sections(spark, sf)
    standalone = [
        sales.invoice_top_totals, sales.product_top_quantity, sales.product_top_invoices,
        sales.invoice_mean_totals, sales.customer_top_revenue,
    ]
    for (df, _), fn in zip(sections.values(), standalone):
        assert df.columns == fn(spark, sf).columns
        assert sorted(df.collect()) == sorted(fn(spark, sf).collect())

