"""Sorts, limits, top-k and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions.scalars import line_amount


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column.

    ``orderBy().limit()`` is planned as TakeOrderedAndProject: each task
    keeps only its best ``k`` rows, so the final ranking window sees at
    most ``k`` rows however large the input is.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in top.columns])


def top_by_sum(
    df: DataFrame,
    key: str,
    value: str | Column,
    k: int,
    out: str = "total",
    key_nulls_first: bool = True,
    cast: str | None = None,
) -> DataFrame:
    """The ``k`` keys with the largest sum of ``value``; ties by key ascending."""
    v = F.col(value) if isinstance(value, str) else value
    agg = df.groupBy(key).agg(F.sum(v).alias(out))
    if cast:
        agg = agg.withColumn(out, F.col(out).cast(cast))
    key_order = F.col(key).asc_nulls_first() if key_nulls_first else F.col(key).asc_nulls_last()
    return ranked_top(agg, [F.col(out).desc_nulls_last(), key_order], k)


def top_invoices(
    df: DataFrame,
    invoice: str = "InvoiceNo",
    quantity: str = "Quantity",
    price: str = "UnitPrice",
    k: int = 5,
    out: str = "InvoiceTotal",
) -> DataFrame:
    """Largest ``round(sum(quantity x price), 2)`` per invoice, ranked after rounding.

    The sum is exact in decimal; negative quantities are not filtered.
    """
    agg = df.groupBy(invoice).agg(F.sum(line_amount(quantity, price)).alias("_total"))
    agg = agg.select(F.col(invoice), F.round("_total", 2).alias("_rounded"))
    top = ranked_top(agg, [F.col("_rounded").desc(), F.col(invoice).asc()], k)
    return top.select("rank", invoice, F.col("_rounded").cast("double").alias(out))


def top_customers(
    df: DataFrame,
    customer: str = "CustomerID",
    quantity: str = "Quantity",
    price: str = "UnitPrice",
    k: int = 5,
    out: str = "Revenue",
) -> DataFrame:
    """Largest revenue per customer, rounded to cents, excluding null customers."""
    return top_invoices(df.filter(F.col(customer).isNotNull()), customer, quantity, price, k, out)


def top_rows(df: DataFrame, by: Sequence[Column], k: int = 10) -> DataFrame:
    """Best rows without aggregation (``head`` when ``by`` is an id)."""
    return ranked_top(df, list(by), k)


def extremes(df: DataFrame, group: Sequence[str], key: str, value: str) -> DataFrame:
    """Per group, the keys with the highest and lowest value; the smallest key
    wins a tie. One aggregate pass with partial aggregation."""
    hi = F.min(F.struct((-F.col(value)).alias("v"), F.col(key).alias("k")))
    lo = F.min(F.struct(F.col(value).alias("v"), F.col(key).alias("k")))
    valid = df.filter(F.col(value).isNotNull())
    out = valid.groupBy(*group).agg(hi.alias("_hi"), lo.alias("_lo"))
    return out.select(
        *group,
        F.col("_hi.k").alias(f"highest_{key}"),
        (-F.col("_hi.v")).alias(f"highest_{value}"),
        F.col("_lo.k").alias(f"lowest_{key}"),
        F.col("_lo.v").alias(f"lowest_{value}"),
    )


def sort_rows(df: DataFrame, by: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Full sort on several keys in mixed directions, nulls last."""
    if isinstance(ascending, bool):
        ascending = [ascending] * len(by)
    order = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, ascending)]
    return df.orderBy(*order)


def top_item_per_group(df: DataFrame, group: str, item: str, value: str | Column) -> DataFrame:
    """Per group, the item with the largest summed value (ties: smallest item),
    as ``top_item`` and ``total_sales``.

    Two aggregations: sums per (group, item), then a ``min(struct(-sum, item))``
    per group, which pre-aggregates inside each task instead of sorting
    whole groups.
    """
    v = F.col(value) if isinstance(value, str) else value
    sums = df.groupBy(group, item).agg(F.sum(v).alias("_sum"))
    best = sums.groupBy(group).agg(F.min(F.struct((-F.col("_sum")).alias("neg"), F.col(item).alias("item"))).alias("_b"))
    return best.select(group, F.col("_b.item").alias("top_item"), (-F.col("_b.neg")).alias("total_sales"))


def top_rows_per_group(
    df: DataFrame, group: str, order: Sequence[Column], k: int = 5, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``.

    Filtering directly on ``row_number`` lets Spark insert a partial
    WindowGroupLimit before the shuffle, so a huge group sends only ``k``
    rows per task across the network.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= k)

