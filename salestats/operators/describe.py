"""Descriptive statistics and distribution tables.

Moments come from Spark's one-pass aggregates (``avg``, ``stddev_samp``,
``skewness``, ``kurtosis``), which merge partial results across partitions.
Quantiles are exact and linearly interpolated at position (n - 1)·q; see
:func:`salestats.operators.ranks.quantiles` for how they are computed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestats.operators.derive import unpivot_measures
from salestats.operators.keys import BROADCAST_KEYS_LIMIT
from salestats.operators.ranks import quantiles, value_counts

DESCRIBE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]
DESCRIBE_NAMES = ["p5", "p25", "median", "p75", "p95"]


def _moments(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    v = F.col(value).cast("double")
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.stddev_pop(v).alias("std_pop"), F.skewness(v).alias("_g1"), F.kurtosis(v).alias("_g2"),
        F.min(v).alias("min"), F.max(v).alias("max"))


def describe(df: DataFrame, value: str, by: Sequence[str] = (), method: str = "auto") -> DataFrame:
    """n, mean, median, sample std, bias-corrected skew and excess kurtosis, min,
    p5, p25, p75, p95, max and cv = 100·std/(mean + 1e-10) of ``value`` per key.

    Skew and kurtosis are 0 for a constant column and null when n is below 3
    (skew) or 4 (kurtosis).
    """
    by = list(by)
    m = _moments(df, value, by)
    q = quantiles(df, value, DESCRIBE_PROBS, DESCRIBE_NAMES, by=by, method=method).drop("n")
    out = m.join(q, on=by, how="left") if by else m.crossJoin(q)
    n = F.col("n").cast("double")
    constant = F.col("min") == F.col("max")
    g1 = F.coalesce(F.col("_g1"), F.lit(0.0))
    g2 = F.coalesce(F.col("_g2"), F.lit(0.0))
    skew = F.when(F.col("n") < 3, F.lit(None)).when(constant, F.lit(0.0)).otherwise(
        g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(F.col("n") < 4, F.lit(None)).when(constant, F.lit(0.0)).otherwise(
        ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    cv = F.lit(100.0) * F.col("std") / (F.col("mean") + F.lit(1e-10))
    return out.select(*by, F.col("n").cast("bigint"), "mean", "median", "std",
                      skew.alias("skew"), kurt.alias("kurtosis"), "min", "p5", "p25", "p75",
                      "p95", "max", cv.alias("cv"))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """:func:`describe` of several columns at once, one row per measure."""
    long = unpivot_measures(df, columns)
    # Each measure is a whole column, so its quantiles use the distributed counts.
    return describe(long, "value", by=["measure"], method="auto")


PROFILE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]
PROFILE_NAMES = ["p5", "p25", "p50", "p75", "p95"]


def group_profile(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per key: n, mean, median, population std, uncorrected skew and excess
    kurtosis (null when the variance is 0) and percentiles 5, 25, 50, 75, 95."""
    by = list(by)
    m = _moments(df, value, by)
    q = quantiles(df, value, PROFILE_PROBS, PROFILE_NAMES, by=by).drop("n")
    out = m.join(q, on=by, how="left")
    flat = (F.col("std_pop") == 0) | F.col("std_pop").isNull()
    return out.select(*by, F.col("n").cast("bigint"), "mean", F.col("p50").alias("median"),
                      F.col("std_pop").alias("std"),
                      F.when(flat, F.lit(None)).otherwise(F.col("_g1")).alias("skew"),
                      F.when(flat, F.lit(None)).otherwise(F.col("_g2")).alias("kurtosis"),
                      "p5", "p25", "p50", "p75", "p95")


def tail_profile(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per key: n, mean, median, population std, p5 and p95."""
    by = list(by)
    m = _moments(df, value, by)
    q = quantiles(df, value, [0.05, 0.5, 0.95], ["p5", "median", "p95"], by=by).drop("n")
    return (m.join(q, on=by, how="left")
            .select(*by, F.col("n").cast("bigint"), "mean", "median",
                    F.coalesce(F.col("std_pop"), F.lit(0.0)).alias("std"), "p5", "p95"))


def histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Equal-width bin counts per column, with an automatic bin width.

    w = min(max(2·IQR·n^(-1/3), R/(2√n)), R/(log2 n + 1)); bins = ceil(R/w),
    or 1 when R or w is 0.  Bin b holds [lower, upper); the last also holds
    the maximum.  Empty bins are listed.  Returns (measure, bin, lower, upper, n).
    """
    long = unpivot_measures(df, columns).where(F.col("value").isNotNull())
    q = quantiles(long, "value", [0.25, 0.75], ["q1", "q3"], by=["measure"], method="auto")
    mm = long.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    spec = q.join(mm, on="measure")
    n = F.col("n").cast("double")
    r = F.col("hi") - F.col("lo")
    fd = F.lit(2.0) * (F.col("q3") - F.col("q1")) * F.pow(n, F.lit(-1.0 / 3.0))
    width = F.least(F.greatest(fd, r / (F.lit(2.0) * F.sqrt(n))), r / (F.log2(n) + 1.0))
    spec = spec.withColumn("_w", width).withColumn(
        "bins", F.when((r <= 0) | (F.col("_w") <= 0) | F.col("_w").isNull(), F.lit(1))
        .otherwise(F.ceil(r / F.col("_w"))).cast("bigint"))
    spec = spec.withColumn("_step", r / F.col("bins")).select("measure", "lo", "hi", "bins", "_step")
    return binned_counts(long, spec, "value", ["measure"]).select(
        "measure", "bin", "lower", "upper", "n")


def binned_counts(long: DataFrame, spec: DataFrame, value: str, keys: Sequence[str],
                  extra_aggs: Sequence = ()) -> DataFrame:
    """Count ``value`` into equal-width bins described per key by ``spec``
    (keys, lo, hi, bins, _step); every bin is listed, empty ones with n = 0."""
    keys = list(keys)
    s = F.col("_step")
    raw = F.when(s > 0, F.floor((F.col(value) - F.col("lo")) / s)).otherwise(F.lit(0)).cast("bigint")

    def lower_of(b):
        return F.col("lo") + b.cast("double") * s

    idx = F.least(F.greatest(raw, F.lit(0)), F.col("bins") - 1)
    # Correct the floor for rounding at the edges, as edges are lo + b·step.
    idx = F.when((idx > 0) & (F.col(value) < lower_of(idx)), idx - 1).otherwise(idx)
    idx = F.when((idx < F.col("bins") - 1) & (F.col(value) >= lower_of(idx + 1)), idx + 1).otherwise(idx)
    assigned = long.join(F.broadcast(spec), on=keys).withColumn("bin", idx)
    counts = assigned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"), *extra_aggs)
    grid = spec.select(*keys, "lo", "hi", "bins", "_step",
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bins") - 1)).alias("bin"))
    out = grid.join(counts, on=[*keys, "bin"], how="left")
    upper = F.when(F.col("bin") == F.col("bins") - 1, F.col("hi")).otherwise(
        F.col("lo") + (F.col("bin") + 1).cast("double") * s)
    return (out.withColumn("lower", F.col("lo") + F.col("bin").cast("double") * s)
            .withColumn("upper", upper)
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")))


def density(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density of each column on ``points`` evenly spaced points.

    Bandwidth h = s·n^(-1/5) with s the sample std.  The sum over values runs on
    the value-count table joined to the (small, broadcast) grid, so each
    distinct value is visited once per grid point.
    """
    long = unpivot_measures(df, columns).where(F.col("value").isNotNull())
    stats = long.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                                        F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = stats.select("measure", "n", "h", "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    grid = grid.withColumn("x", F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    counts = value_counts(long, "value", ["measure"], "c")
    z = (F.col("x") - F.col("value")) / F.col("h")
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    joined = counts.join(F.broadcast(grid), on="measure")
    summed = joined.groupBy("measure", "k").agg(
        F.first("x").alias("x"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.sum(F.col("c") * F.exp(F.lit(-0.5) * z * z)).alias("_s"))
    return summed.select("measure", F.col("k").cast("bigint"), "x",
                         (F.col("_s") * F.lit(inv_sqrt_2pi) / (F.col("n") * F.col("h"))).alias("density"))


def box_stats(df: DataFrame, value: str, by: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Box-plot numbers per key: quartiles, whiskers at the furthest values
    inside 1.5·IQR, and the count of values beyond the whiskers.

    Only distinct values with their counts meet the quartiles, never rows, so a
    large key needs no more memory than others.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    q = quantiles(rows, "_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=by)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    keys = rows.agg(F.approx_count_distinct(F.xxhash64(*by))).first()[0]
    j = value_counts(rows, "_v", by).join(F.broadcast(q) if keys <= BROADCAST_KEYS_LIMIT else q, on=by)
    low = F.col("_v") < F.col("q1") - F.lit(whisker) * F.col("iqr")
    high = F.col("_v") > F.col("q3") + F.lit(whisker) * F.col("iqr")
    # No value lies between a fence and its whisker, so what is beyond one is beyond the other.
    return j.groupBy(*by, "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(~low, F.col("_v"))).alias("whisker_low"), F.max(F.when(~high, F.col("_v"))).alias("whisker_high"),
        F.sum(F.when(low | high, F.col("ties")).otherwise(0)).cast("bigint").alias("n_fliers"))


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts of every (row, col) pair that occurs, with margins and the grand total."""
    rows = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = rows.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    row_tot = cells.groupBy(row).agg(F.sum("n").alias(f"{row}_total"))
    col_tot = cells.groupBy(col).agg(F.sum("n").alias(f"{col}_total"))
    grand = cells.agg(F.sum("n").alias("grand_total"))
    return (cells.join(row_tot, on=row).join(col_tot, on=col).crossJoin(F.broadcast(grand))
            .select(row, col, F.col("n").cast("bigint"), F.col(f"{row}_total").cast("bigint"),
                    F.col(f"{col}_total").cast("bigint"), F.col("grand_total").cast("bigint")))


def customer_rollup(df: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Per customer: line count, mean discount and purchase frequency."""
    return (df.where(F.col(customer).isNotNull())
            .groupBy(customer)
            .agg(F.count(F.lit(1)).alias("n_lines"), F.avg("discount").alias("mean_discount"),
                 F.count("sold_at").alias("purchase_frequency"))
            .select(customer, F.col("n_lines").cast("bigint"), "mean_discount",
                    F.col("purchase_frequency").cast("bigint")))


def binned_points(rows: DataFrame, x: str, y: str, bins: int = 200) -> DataFrame:
    """Counts of a scatter plot's points on a grid of equal bins, as (x_bin, y_bin, x_mid, y_mid, n).

    Each axis runs from its least to its greatest value; the last bin also holds
    the greatest one, and an axis with a single value has only bin 0.  Rows
    with a null in x or y are no points.  Only the four limits are collected.
    """
    rows = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    limits = rows.agg(*(f(c) for c in (x, y) for f in (F.min, F.max))).first()

    def axis(column: str, low: float | None, high: float | None):
        low, step = low or 0.0, ((high or 0.0) - (low or 0.0)) / bins
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(bins - 1)) if step else F.lit(0)
        return place.cast("bigint"), lambda number: F.lit(low) + (number + 0.5) * step

    (x_bin, x_mid), (y_bin, y_mid) = axis(x, *limits[:2]), axis(y, *limits[2:])
    counted = rows.groupBy(x_bin.alias("x_bin"), y_bin.alias("y_bin")).agg(F.count("*").alias("n"))
    return counted.select("x_bin", "y_bin", x_mid(F.col("x_bin")).alias("x_mid"), y_mid(F.col("y_bin")).alias("y_mid"), "n")
