"""Descriptive statistics returned as tables: histograms, densities, box
numbers, correlations, a normality test and a Poisson fit."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.functions.scalars import col_of
from tessellate.session import cut_lineage


def histogram(df: DataFrame, col: str | Column, bins: int = 30) -> DataFrame:
    """Equal-width bins from the minimum to the maximum, empty bins kept.

    Bin ``i`` holds ``lo + i w <= v < lo + (i + 1) w``; the last bin also
    holds the maximum. A constant range is widened by 0.5 each way. The
    range is a one-row aggregate broadcast to the scan; counts are partially
    aggregated; the bin list (``bins`` rows) supplies the empty bins.
    """
    values = df.select(col_of(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    rng = values.agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).select("_lo", "_hi", ((F.col("_hi") - F.col("_lo")) / F.lit(bins)).alias("_w"))
    rng = rng.filter(F.col("_lo").isNotNull())
    v, lo, w = F.col("v"), F.col("_lo"), F.col("_w")
    guess = F.least(F.greatest(F.floor((v - lo) / w), F.lit(0)), F.lit(bins - 1)).cast("int")
    # Correct floating-point rounding so the bin agrees with its own edges.
    fixed = (
        F.when((guess > 0) & (v < lo + guess * w), guess - 1)
        .when((guess < bins - 1) & (v >= lo + (guess + 1) * w), guess + 1)
        .otherwise(guess)
    )
    counts = values.crossJoin(F.broadcast(rng)).select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density(df: DataFrame, col: str | Column, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced values from the
    minimum to the maximum, with Scott's bandwidth ``s * n ** (-1/5)``.

    The data are first reduced to (distinct value, multiplicity), so the
    kernel sums cost ``distinct values x points`` however many rows there
    are; no rows come out when ``n < 2`` or the deviation is 0.
    """
    values = df.select(col_of(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = values.agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_s"), F.min("v").alias("_lo"), F.max("v").alias("_hi")
    ).filter((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    distinct = values.groupBy("v").agg(F.count(F.lit(1)).alias("_m"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(max(points - 1, 1))
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda j: F.col("_lo") + j * step)
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    contrib = distinct.crossJoin(F.broadcast(stats)).select(
        F.posexplode(grid).alias("point", "x"), "v", "_m", "_h", "_n"
    ).select(
        "point",
        "x",
        (F.col("_m") * F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("_h"), 2) / 2.0) * norm / (F.col("_n") * F.col("_h"))).alias("_k"),
    )
    return contrib.groupBy("point", "x").agg(F.sum("_k").alias("density")).select(
        F.col("point").cast("int"), "x", "density"
    )


def exact_quantiles(values: DataFrame, shares: Sequence[float]) -> list[float | None]:
    """Quantiles of the column ``v`` by linear interpolation; null without values.

    Distinct values are counted and sorted by ranges. The ranges' totals, one
    number each, tell which of them hold the wanted positions, and only these
    are looked through, so no task sees more than one range.
    """
    counts = cut_lineage(values.groupBy("v").agg(F.count("*").alias("n")).orderBy("v")).withColumn("part", F.spark_partition_id())
    totals = sorted(counts.groupBy("part").agg(F.sum("n")).collect())
    ends = list(accumulate(n for _, n in totals))
    if not ends:
        return [None] * len(shares)
    positions = [(ends[-1] - 1) * share for share in shares]
    ranks = {rank for at in positions for rank in (math.floor(at), math.ceil(at))}
    places = {rank: bisect_right(ends, rank) for rank in ranks}
    last = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    within = counts.filter(F.col("part").isin([totals[i][0] for i in set(places.values())])).withColumn("last", last)
    holds = [(F.col("part") == totals[i][0]) & F.lit(rank - ends[i] + totals[i][1]).between(F.col("last") - F.col("n"), F.col("last") - 1) for rank, i in places.items()]
    found = within.select("v", F.explode(F.array_compact(F.array(*(F.when(test, rank) for rank, test in zip(places, holds))))).alias("rank")).collect()
    at_rank = {row.rank: row.v for row in found}
    low, high = ([at_rank[turn(at)] for at in positions] for turn in (math.floor, math.ceil))
    return [a if a == b else a * (math.ceil(at) - at) + b * (at - math.floor(at)) for at, a, b in zip(positions, low, high)]


def box_summary(df: DataFrame, col: str | Column, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quartiles by linear interpolation, whiskers at the furthest values
    within 1.5 IQR of the quartiles, and the number of values outside them.

    ``approximate`` swaps in ``percentile_approx``, which needs no sort.
    """
    values = df.select(col_of(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    shares = [0.25, 0.5, 0.75]
    if approximate:
        found = values.agg(F.percentile_approx("v", F.array(*map(F.lit, shares)), accuracy)).first()[0] or [None] * 3
    else:
        found = exact_quantiles(values, shares)
    q1, median, q3 = (F.lit(q).cast("double") for q in found)
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    v = F.col("v")
    return values.agg(
        F.min(F.when(v >= low, v)).alias("lower_whisker"), F.max(F.when(v <= high, v)).alias("upper_whisker"), F.count_if((v < low) | (v > high)).alias("outliers")
    ).select(q1.alias("q1"), median.alias("median"), q3.alias("q3"), "lower_whisker", "upper_whisker", "outliers")


def correlation_matrix(df: DataFrame, cols: Sequence[str], names: tuple[str, str, str] = ("col_a", "col_b", "correlation")) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over the rows
    where both are present, in one aggregate pass.

    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` skips rows with a null in
    either column; a constant column or fewer than two rows gives null
    instead of a division error. The diagonal is exactly 1 when defined.
    """
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            y, x = F.col(a).cast("double"), F.col(b).cast("double")
            if i == j:
                r = F.when(F.regr_sxx(y, x) > 0, F.lit(1.0))
            else:
                r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
                r = F.when(F.regr_sxx(y, x) > 0, F.when(F.regr_syy(y, x) > 0, r))
            aggs.append(r.cast("double").alias(f"{i}_{j}"))
    wide = df.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(a).alias(names[0]), F.lit(b).alias(names[1]), F.col(key).alias(names[2])))
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")


def normality_statistic(n: int, g1: float | None, g2: float | None) -> float | None:
    """K^2 from the sample size and population skewness / excess kurtosis."""
    if n is None or n < 8 or g1 is None or g2 is None or math.isnan(g1) or math.isnan(g2):
        return None
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2.0 * (beta2 - 1)) - 1
    delta = 1.0 / math.sqrt(math.log(math.sqrt(w2)))
    alpha_s = math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.asinh(y / alpha_s)
    eb2 = 3.0 * (n - 1) / (n + 1)
    vb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (g2 + 3.0 - eb2) / math.sqrt(vb2)
    sqrt_b1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrt_b1 * (2.0 / sqrt_b1 + math.sqrt(1 + 4.0 / (sqrt_b1 * sqrt_b1)))
    denom = 1 + x * math.sqrt(2.0 / (a - 4.0))
    if denom == 0:
        return None
    term = (1 - 2.0 / a) / denom
    cube = math.copysign(abs(term) ** (1.0 / 3.0), term)
    z2 = (1 - 2.0 / (9.0 * a) - cube) / math.sqrt(2.0 / (9.0 * a))
    return z1 * z1 + z2 * z2


def normality_test(df: DataFrame, col: str | Column, alpha: float = 0.05) -> DataFrame:
    """D'Agostino-Pearson K^2 omnibus test from population skewness and
    excess kurtosis (D'Agostino and Pearson 1973; Anscombe and Glynn 1983).

    The moments are one distributed aggregate; the closed-form statistic is
    then evaluated on that single row. Needs ``n >= 8``; below that the
    statistic is null and nothing is rejected.
    """
    values = df.select(col_of(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    m = values.agg(F.count(F.lit(1)).alias("n"), F.skewness("v").alias("g1"), F.kurtosis("v").alias("g2")).first()
    k2 = normality_statistic(m["n"], m["g1"], m["g2"])
    p = math.exp(-k2 / 2.0) if k2 is not None else None
    return df.sparkSession.createDataFrame(
        [(int(m["n"]), k2, p, bool(p is not None and p < alpha))],
        "n bigint, statistic double, p_value double, reject boolean",
    )


def log_factorial(x: Column) -> Column:
    """ln(x!) for a non-negative integer column: a sum of logs, and from 256 on Stirling's series, exact to a double there."""
    y = x.cast("double")
    stirling = y * F.log(y) - y + F.log(y * (2 * math.pi)) / 2 + 1 / (12 * y) - 1 / (360 * y * y * y)
    return F.when(x <= 1, F.lit(0.0)).when(x > 256, stirling).otherwise(
        F.aggregate(F.sequence(F.lit(2).cast("bigint"), x.cast("bigint")), F.lit(0.0), lambda acc, i: acc + F.log(i.cast("double")))
    )


def poisson_fit(df: DataFrame, col: str | Column, rate: str = "sample_mean", names: tuple[str, str, str] = ("value", "count", "expected")) -> DataFrame:
    """Round values half to even, count each value, and compare with
    ``N x Poisson pmf`` at the observed values.

    ``rate='sample_mean'`` uses the mean of the rounded values;
    ``'mean_frequency'`` uses N / number of distinct values.
    """
    rounded = df.select(F.bround(col_of(col), 0).cast("bigint").alias("x")).filter(F.col("x").isNotNull())
    counts = rounded.groupBy("x").agg(F.count(F.lit(1)).alias("games"))
    summary = counts.agg(
        F.sum("games").alias("_N"),
        (F.sum(F.col("x") * F.col("games")) / F.sum("games")).alias("_mean"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    lam = F.col("_mean") if rate == "sample_mean" else F.col("_N") / F.col("_distinct")
    x = F.col("x")
    log_pmf = -lam + x * F.log(lam) - log_factorial(x)
    expected = (
        F.when(x < 0, F.lit(0.0))
        .when(lam == 0, F.when(x == 0, F.col("_N").cast("double")).otherwise(F.lit(0.0)))
        .otherwise(F.col("_N") * F.exp(log_pmf))
    )
    return counts.crossJoin(F.broadcast(summary)).select(
        x.alias(names[0]), F.col("games").alias(names[1]), expected.alias(names[2])
    )


def break_even(df: DataFrame, cost: str | Column, revenue: str | Column, keep: Sequence[str] = ()) -> DataFrame:
    """Profit per row and its side of the revenue = cost line
    (1 above, 0 on, -1 below); rows missing either amount are dropped.
    Decimal amounts give an exact profit."""
    c, r = col_of(cost), col_of(revenue)
    src = df.filter(c.isNotNull() & r.isNotNull())
    return src.select(*keep, c.alias("cost"), r.alias("revenue"), (r - c).alias("profit"), F.signum(r - c).cast("int").alias("side"))
