"""Derived columns, outlier flags and standardisation of sale lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestats.functions.expressions import round_half_even
from salestats.operators.ranks import quantiles

MEASURES = ["units", "discount", "amount", "amount_per_unit", "age", "purchase_frequency"]


def with_amount_per_unit(df: DataFrame, amount: str = "amount", units: str = "units",
                         out: str = "amount_per_unit") -> DataFrame:
    """amount / units where units > 0, else null."""
    return df.withColumn(out, F.when(F.col(units) > 0, F.col(amount).cast("double") / F.col(units)))


def with_age(df: DataFrame, sold_at: str = "sold_at", birth_date: str = "birth_date",
             out: str = "age", max_age: float = 120.0) -> DataFrame:
    """Whole days from birth to the sale date / 365.25, rounded half to even to 1 decimal.

    Null when an input is null or the rounded age lies outside [0, max_age].
    """
    days = F.datediff(F.to_date(F.col(sold_at)), F.col(birth_date))
    age = round_half_even(days.cast("double") / F.lit(365.25), 1)
    return df.withColumn(out, F.when((age >= 0) & (age <= max_age), age))


def customer_frequency(df: DataFrame, customer: str = "customer_id",
                       sold_at: str = "sold_at") -> DataFrame:
    """One row per non-null customer with the count of its rows that have a sale time."""
    return (df.where(F.col(customer).isNotNull())
            .groupBy(customer)
            .agg(F.count(sold_at).alias("purchase_frequency")))


def with_purchase_frequency(df: DataFrame, customer: str = "customer_id",
                            sold_at: str = "sold_at", few_customers: bool = False) -> DataFrame:
    """Put each customer's line count on its rows; a null customer gets null.

    The count is a partial aggregate joined back on the customer key rather
    than a window: a window would send every row of a very active customer
    (or the walk-in customer) to one task, while adaptive execution splits a
    skewed join partition.  The counts of ``few_customers`` are sent to the rows,
    which then stay where they are.
    """
    freq = customer_frequency(df, customer, sold_at)
    if few_customers:
        freq = F.broadcast(freq)
    return df.join(freq, on=customer, how="left").select(*df.columns, "purchase_frequency")


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Long table (measure, q1, q3, lower_fence, upper_fence) of Tukey fences."""
    long = unpivot_measures(df, columns)
    q = quantiles(long, "value", [0.25, 0.75], ["q1", "q3"], by=["measure"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("measure", "q1", "q3",
                    (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"))


def flag_outliers(df: DataFrame, columns: Sequence[str] = ("amount", "discount"), k: float = 1.5,
                  fences: DataFrame | None = None, flag_col: str = "is_outlier",
                  per_column_flags: bool = False,
                  bounds: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Flag rows strictly outside the fences on any of ``columns``; never null.

    The fences are a handful of numbers, collected once (or given as
    ``bounds``) and applied as literals; no row is removed.
    """
    if bounds is None:
        if fences is None:
            fences = iqr_fences(df, columns, k)
        bounds = {r["measure"]: (r["lower_fence"], r["upper_fence"]) for r in fences.collect()}
    out = df
    flags = []
    for c in columns:
        lo, hi = bounds.get(c, (None, None))
        if lo is None or hi is None:
            flag = F.lit(False)
        else:
            flag = F.coalesce((F.col(c) < F.lit(float(lo))) | (F.col(c) > F.lit(float(hi))),
                              F.lit(False))
        name = f"{c}_outlier"
        out = out.withColumn(name, flag)
        flags.append(F.col(name))
    any_flag = flags[0]
    for f in flags[1:]:
        any_flag = any_flag | f
    out = out.withColumn(flag_col, any_flag)
    if not per_column_flags:
        out = out.drop(*[f"{c}_outlier" for c in columns])
    return out


def unpivot_measures(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long form (keys..., measure, value double) of the given columns."""
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    key_cols = ", ".join(f"`{k}`" for k in keys)
    prefix = f"{key_cols}, " if keys else ""
    return df.selectExpr(f"{prefix}stack({len(columns)}, {stack}) as (measure, value)")


def fences_from(quartiles: dict[str, Sequence[float | None]], spark, k: float = 1.5) -> DataFrame:
    """Fence table (measure, q1, q3, lower_fence, upper_fence) from known quartiles."""
    rows = []
    for c, (q1, q3) in quartiles.items():
        if q1 is None or q3 is None:
            rows.append((c, q1, q3, None, None))
        else:
            rows.append((c, q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1)))
    return spark.createDataFrame(
        rows, "measure string, q1 double, q3 double, lower_fence double, upper_fence double")


def standardize_values(df: DataFrame, columns: Sequence[str],
                       medians: dict[str, float | None]) -> list[dict]:
    """Per measure: median, mean and population std of the median-filled values, and scale."""
    filled = []
    for c in columns:
        m = medians.get(c)
        v = F.col(c).cast("double")
        filled.append((F.coalesce(v, F.lit(float(m))) if m is not None else v).alias(c))
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    row = df.select(*filled).agg(*aggs).first()
    out = []
    for c in columns:
        std = row[f"{c}__std"]
        scale = 1.0 if (std is None or std == 0) else float(std)
        out.append({"measure": c, "median": medians.get(c), "mean": row[f"{c}__mean"], "std": std,
                    "scale": scale})
    return out


def standardize_stats(df: DataFrame, columns: Sequence[str] = tuple(MEASURES),
                      medians: dict[str, float | None] | None = None) -> DataFrame:
    """Per measure: median, mean and population std of the median-filled values, and scale.

    scale is the std, or 1 when the std is 0 (a constant column).  The medians
    are collected (one number per measure) and applied as literals.
    """
    if medians is None:
        long = unpivot_measures(df, columns)
        med_rows = quantiles(long, "value", [0.5], ["median"], by=["measure"]).collect()
        medians = {r["measure"]: r["median"] for r in med_rows}
    filled = []
    for c in columns:
        m = medians.get(c)
        v = F.col(c).cast("double")
        filled.append((F.coalesce(v, F.lit(float(m))) if m is not None else v).alias(c))
    wide = df.select(*filled)
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    row = wide.agg(*aggs).first()
    spark = df.sparkSession
    data = []
    for c in columns:
        std = row[f"{c}__std"]
        scale = 1.0 if (std is None or std == 0) else float(std)
        data.append((c, medians.get(c), row[f"{c}__mean"], std, scale))
    return spark.createDataFrame(
        data, "measure string, median double, mean double, std double, scale double")


def add_z_scores(df: DataFrame, stats: DataFrame | list, columns: Sequence[str] = tuple(MEASURES),
                 suffix: str = "_z") -> DataFrame:
    """Add ``<col>_z = (coalesce(col, median) - mean) / scale``; source columns keep their nulls.

    ``stats`` is the table of :func:`standardize_stats` or its collected rows.
    """
    rows = stats if isinstance(stats, list) else stats.collect()
    by_measure = {r["measure"]: r for r in rows}
    out = df
    for c in columns:
        r = by_measure[c]
        v = F.col(c).cast("double")
        filled = F.coalesce(v, F.lit(float(r["median"]))) if r["median"] is not None else v
        mean = F.lit(float(r["mean"])) if r["mean"] is not None else F.lit(None).cast("double")
        out = out.withColumn(f"{c}{suffix}", (filled - mean) / F.lit(float(r["scale"])))
    return out
