"""Grouped reports, whole-table summaries, shares and set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.functions.scalars import col_of, exact_mean, strip_ws, year_month
from tessellate.operators.ranking import ranked_top


def grouped_sum(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str | Column],
    order: Sequence[Column] | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Sums per key (SQL semantics: null keys form a group; an all-null sum is null)."""
    src = df.dropna(subset=list(keys)) if drop_null_keys else df
    out = src.groupBy(*keys).agg(*[F.sum(col_of(v)).alias(name) for name, v in measures.items()])
    return out.orderBy(*order) if order else out


def grouped_mean(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str | Column],
    digits: int | None = None,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Means of non-null values per key.

    With ``digits`` the mean is computed exactly (decimal sum over count)
    and rounded half away from zero, so 0.05 never drifts to 0.04999.
    """
    aggs = []
    for name, v in measures.items():
        c = col_of(v)
        if digits is None:
            aggs.append(F.avg(c).alias(name))
        else:
            aggs.append(exact_mean(F.sum(c), F.nullif(F.count(c), F.lit(0)), digits).alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.orderBy(*order) if order else out


def summarize(df: DataFrame, **aggs: Column) -> DataFrame:
    """Whole-table values in one pass, e.g. ``total=F.sum('x')``."""
    return df.agg(*[c.alias(name) for name, c in aggs.items()])


def value_counts(df: DataFrame, col: str, top: int | None = None, by: str = "count", out: str = "count") -> DataFrame:
    """Frequency of each non-null value, ordered by count (desc) or by value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))
    if top is not None:
        return ranked_top(counts, [F.col(out).desc(), F.col(col).asc()], top)
    if by == "count":
        return counts.orderBy(F.col(out).desc(), F.col(col).asc())
    return counts.orderBy(F.col(col).asc())


def top_by_distinct(df: DataFrame, key: str, of: str, k: int = 5, out: str = "distinct_count") -> DataFrame:
    """Keys appearing with the most distinct non-null ``of`` values.

    ``count_distinct`` is planned as two aggregations, the first keyed by
    ``(key, of)``, so a hot key is spread over many tasks before it is counted.
    """
    agg = df.groupBy(key).agg(F.count_distinct(F.col(of)).alias(out))
    return ranked_top(agg, [F.col(out).desc(), F.col(key).asc_nulls_first()], k)


def mean_of_totals(
    df: DataFrame,
    key: str,
    measures: Mapping[str, str | Column],
    digits: int | None = None,
    exact: bool = True,
) -> DataFrame:
    """Sum per group, then the mean of those sums (each group weighs once)."""
    totals = df.groupBy(key).agg(*[F.sum(col_of(v)).alias(n) for n, v in measures.items()])
    aggs = []
    for n in measures:
        if exact and digits is not None:
            aggs.append(exact_mean(F.sum(n), F.nullif(F.count(n), F.lit(0)), digits).alias(n))
        elif digits is not None:
            aggs.append(F.round(F.avg(n), digits).alias(n))
        else:
            aggs.append(F.avg(n).alias(n))
    return totals.agg(*aggs)


def monthly_mean(df: DataFrame, date: str | Column, value: str | Column, by: Sequence[str] = (), out: str = "mean") -> DataFrame:
    """Mean per calendar month (``yyyy-MM``), optionally per series; rows
    without a date are left out and empty months are absent."""
    d = col_of(date)
    src = df.filter(d.isNotNull())
    return src.groupBy(*by, year_month(d).alias("year_month")).agg(F.avg(col_of(value)).alias(out))


def monthly_counts(df: DataFrame, date: str | Column, distinct: str | None = None, out: str = "count") -> DataFrame:
    """Rows (or distinct values of ``distinct``) per calendar month, in time order."""
    d = col_of(date)
    agg = F.count_distinct(F.col(distinct)) if distinct else F.count(F.lit(1))
    return df.filter(d.isNotNull()).groupBy(year_month(d).alias("year_month")).agg(agg.alias(out)).orderBy("year_month")


def column_totals(df: DataFrame, cols: Sequence[str], name_col: str = "region") -> DataFrame:
    """Sum several columns into ``(name, total, percent)`` rows in one pass.

    An all-null column totals 0; percent is null when the grand total is 0.
    """
    sums = df.agg(*[F.coalesce(F.sum(F.col(c)), F.lit(0.0)).cast("double").alias(c) for c in cols])
    long = sums.unpivot([], list(cols), name_col, "total")
    grand = sums.select(sum((F.col(c) for c in cols), F.lit(0.0)).alias("_grand"))
    return long.crossJoin(grand).select(
        name_col,
        "total",
        F.try_divide(F.col("total") * 100.0, F.nullif(F.col("_grand"), F.lit(0.0))).alias("percent"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, counted in a single pass; empty text is not null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "nulls")


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type and the row count.

    The schema is metadata known on the driver; the row count is a
    distributed aggregate joined on as a single row.
    """
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    rows = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return meta.crossJoin(rows).orderBy("position")


def share_of_total(df: DataFrame, key: str, value: str | Column, top: int | None = None, total_col: str = "total", share_col: str = "share") -> DataFrame:
    """Group sum and 100 x sum / grand total, descending.

    The grand total is a one-row aggregate of the grouped sums, joined as a
    broadcast scalar; a top cut comes after the total is taken.
    """
    sums = df.groupBy(key).agg(F.sum(col_of(value)).alias(total_col))
    grand = sums.agg(F.sum(total_col).alias("_grand"))
    out = sums.crossJoin(F.broadcast(grand)).select(
        key, total_col, F.try_divide(F.col(total_col).cast("double") * 100, F.col("_grand").cast("double")).alias(share_col)
    )
    out = out.orderBy(F.col(share_col).desc(), F.col(key).asc())
    return out.limit(top) if top else out


def match_mentions(docs: DataFrame, terms: DataFrame, text: str, term: str) -> DataFrame:
    """Each document with every term its text contains, ignoring case and
    word boundaries; a term is a literal, never a pattern. Null text never matches.

    Texts and terms meet by the first three characters of the term, which
    occur somewhere in every text that contains it; only those pairs are
    compared in full. Equal texts are searched once.
    """
    wanted = terms.select(F.col(term).alias("_term")).distinct().withColumn("_start", F.substring(F.lower("_term"), 1, 3))
    known = docs.filter(F.col(text).isNotNull()).withColumn("_text", F.xxhash64(text))
    chars = F.split(F.lower(text), "", -1)
    pairs = F.zip_with(chars, F.slice(chars, 2, F.length(text) + 1), lambda a, b: F.concat(a, b))
    triples = F.zip_with(pairs, F.slice(chars, 3, F.length(text) + 1), lambda a, b: F.concat(a, b))
    starts = F.array_distinct(F.concat(F.array(F.lit("")), chars, pairs, triples))
    found = known.select("_text", F.explode(starts).alias("_start")).distinct().join(wanted, "_start").select("_text", "_term")
    return known.join(found, "_text").filter(F.contains(F.lower(text), F.lower("_term"))).drop("_text").withColumnRenamed("_term", term)


def append_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; missing columns become null."""
    return a.unionByName(b, allowMissingColumns=True)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct projection; nulls compare equal."""
    return df.select(*cols).distinct()


def runtime_by_country(df: DataFrame, runtime: str = "runtime", countries: str = "country", out: str = "total_runtime") -> DataFrame:
    """Total minutes per country. Only runtimes wholly like ``90 min`` count;
    countries are split on ``&``, stripped and blanks dropped, and each
    listed country receives the film's full runtime."""
    mins = F.regexp_extract(F.col(runtime), r"^([0-9]+) min$", 1)
    films = df.filter(F.col(runtime).rlike(r"^[0-9]+ min$")).select(
        mins.cast("bigint").alias("_minutes"), F.split(F.col(countries), "&").alias("_countries")
    )
    exploded = films.select("_minutes", F.explode("_countries").alias("_c")).select(
        "_minutes", strip_ws(F.col("_c")).alias("country")
    )
    return exploded.filter(F.col("country") != "").groupBy("country").agg(F.sum("_minutes").cast("bigint").alias(out))


def top_rated_by_year_genre(
    df: DataFrame,
    released: str = "released",
    rating: str = "imdbRating",
    genres: str = "genre",
    above: float = 8.0,
    out: str = "films",
) -> DataFrame:
    """Films rated strictly above ``above`` per ``year_genre`` key.

    The year comes from ``released`` when it wholly looks like
    ``dddd-dd-dd``; a rating that is not a plain number counts as 0.
    """
    r = strip_ws(F.col(rating))
    rating_value = F.when(r.rlike(r"^[0-9]+(\.[0-9]+)?$"), r.try_cast("double")).otherwise(F.lit(0.0))
    kept = df.filter((rating_value > above) & F.col(released).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
    pieces = kept.select(
        F.substring(F.col(released), 1, 4).alias("_year"), F.explode(F.split(F.col(genres), "&")).alias("_g")
    ).select("_year", strip_ws(F.col("_g")).alias("_g"))
    return (
        pieces.filter(F.col("_g") != "")
        .groupBy(F.concat_ws("_", "_year", "_g").alias("year_genre"))
        .agg(F.count(F.lit(1)).alias(out))
    )
