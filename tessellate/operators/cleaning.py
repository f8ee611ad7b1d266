"""Projections, filters and cleaning of messy tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.functions.scalars import coerce_numeric as _coerce, col_of, strip_ws


def slice_rows(
    df: DataFrame,
    equals: Mapping[str, object],
    columns: Sequence[str],
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """AND of equality tests, then project and sort.

    Equality on stored columns is pushed down to the Parquet scan.
    """
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    out = df.filter(cond)
    if order_by:
        out = out.orderBy(*order_by)
    return out.select(*columns)


def filter_years(df: DataFrame, date: str | Column, first: int = 2016, last: int = 2019) -> DataFrame:
    """Keep an inclusive range of years of a date column; null dates drop out.

    Written as a half-open date range so that it can be pushed to the scan
    when ``date`` is a stored date column.
    """
    d = col_of(date)
    return df.filter((d >= F.make_date(F.lit(first), F.lit(1), F.lit(1))) & (d < F.make_date(F.lit(last + 1), F.lit(1), F.lit(1))))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None, blank_is_missing: bool = False) -> DataFrame:
    """Drop rows missing any listed column (or any column at all).

    With ``blank_is_missing`` empty or whitespace-only text counts as missing.
    """
    cols = list(subset) if subset else df.columns
    if not blank_is_missing:
        return df.dropna(how="any", subset=cols)
    cond = F.lit(True)
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    for c in cols:
        present = F.col(c).isNotNull()
        if c in string_cols:
            present = present & (strip_ws(F.col(c)) != "")
        cond = cond & present
    return df.filter(cond)


def coerce_numeric(df: DataFrame, cols: Iterable[str], to: str = "double") -> DataFrame:
    """Text columns to numbers; junk becomes null, integer targets truncate."""
    return df.withColumns({c: _coerce(c, to) for c in cols})


def tidy_columns(df: DataFrame, drop: Iterable[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Strip header whitespace and delete ``;`` from names; drop and rename columns."""
    cleaned = df.toDF(*[c.strip().replace(";", "") for c in df.columns])
    cleaned = cleaned.drop(*list(drop))
    if rename:
        cleaned = cleaned.withColumnsRenamed(dict(rename))
    return cleaned


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Row arithmetic: add or replace columns from expressions."""
    return df.withColumns(exprs)


def normalize_lists(df: DataFrame, cols: Iterable[str], sep: str = " & ") -> DataFrame:
    """In multi-valued text fields replace each comma and its surrounding
    whitespace with ``sep``."""
    return df.withColumns({c: F.regexp_replace(F.col(c), r"\s*,\s*", sep) for c in cols})


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one first in ascending ``order_by``.

    Written as a ``min(struct(order, rest))`` aggregate rather than a window,
    so each task pre-reduces its rows before the shuffle and a hot key never
    lands whole in one sort. Remaining columns break exact ties.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) for c in keys], *[F.col(f"_first.{c}").alias(c) for c in order_by + rest]).select(
        *df.columns
    )
