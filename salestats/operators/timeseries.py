"""Daily series built from sale lines, and tests on them, for any number of keys.

The series of one key holds one row per calendar day, so its size is bounded
by the calendar span however many sales it sums.  Aggregation to days,
calendar filling, interpolation and autocorrelations are DataFrame
operations; the fits that need a whole series at once (ADF, KPSS, STL,
partial autocorrelation) run per key in ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestats.functions import series_math
from salestats.functions.distributions import adf_p_col, kpss_p_col


def daily_totals(rows: DataFrame, by: Sequence[str] = (), ts: str = "sold_at",
                 value: str = "amount") -> DataFrame:
    """Sum of ``value`` and line count per key and calendar day of ``ts``."""
    by = list(by)
    keep = F.col(ts).isNotNull()
    for k in by:
        keep = keep & F.col(k).isNotNull()
    return (rows.where(keep)
            .groupBy(*by, F.to_date(F.col(ts)).alias("day"))
            .agg(F.sum(value).alias("total_amount"), F.count(F.lit(1)).alias("n_lines")))


def calendar_fill(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every day from each key's first to last day; missing days get nulls and is_filled."""
    by = list(by)
    bounds = daily.groupBy(*by).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = bounds.select(*by, F.explode(F.sequence("_first", "_last")).alias("day"))
    return (days.join(daily, on=[*by, "day"], how="left")
            .withColumn("is_filled", F.col("n_lines").isNull())
            .select(*by, "day", "total_amount", F.col("n_lines").cast("bigint"), "is_filled"))


def interpolate(filled: DataFrame, by: Sequence[str] = (), value: str = "total_amount",
                out: str = "value") -> DataFrame:
    """Fill gap days linearly in day count between the nearest observed days.

    A gap at either end takes the nearest observed value.  The windows are
    partitioned by key and hold one row per day.
    """
    by = list(by)
    w_prev = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy(*by).orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    obs_day = F.when(F.col(value).isNotNull(), F.col("day"))
    x = (filled.withColumn("_pv", F.last(value, ignorenulls=True).over(w_prev))
         .withColumn("_pd", F.last(obs_day, ignorenulls=True).over(w_prev))
         .withColumn("_nv", F.first(value, ignorenulls=True).over(w_next))
         .withColumn("_nd", F.first(obs_day, ignorenulls=True).over(w_next)))
    span = F.datediff("_nd", "_pd").cast("double")
    frac = F.datediff(F.col("day"), F.col("_pd")).cast("double") / span
    interp = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(F.col("_pv").isNull(), F.col("_nv"))
              .when(F.col("_nv").isNull(), F.col("_pv"))
              .otherwise(F.col("_pv") + (F.col("_nv") - F.col("_pv")) * frac))
    return x.select(*by, "day", interp.cast("double").alias(out), "is_filled")


def daily_series(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Gap-filled daily amount series: (by..., day, value, is_filled)."""
    return interpolate(calendar_fill(daily_totals(rows, by), by), by)


def series_summary(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    by = list(by)
    return series.groupBy(*by).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"), F.count_if("is_filled").alias("n_filled"),
        F.avg("value").alias("daily_mean"))


def acf(series: DataFrame, by: Sequence[str] = (), max_lag: int = 30) -> DataFrame:
    """Autocorrelation r_k = Σ(y_t - ȳ)(y_{t+k} - ȳ) / Σ(y_t - ȳ)² per key, k = 0..L.

    L = min(max_lag, n - 1, floor(n/2) - 1); keys with L < 1 give no rows.
    Each day is paired with the days 0..L later by an equi-join on (key, day),
    so the work is n·(L + 1) rows per key.  band = 1.96·sqrt((1 + 2Σ_{j<k} r_j²)/n).
    """
    by = list(by)
    stats = series.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("_mean"))
    stats = stats.withColumn("L", F.least(F.lit(max_lag), F.col("n") - 1,
                                          F.floor(F.col("n") / 2) - 1).cast("int"))
    stats = stats.where(F.col("L") >= 1)
    centred = series.join(stats, on=by, how="inner") if by else series.crossJoin(F.broadcast(stats))
    centred = centred.select(*by, "day", "n", "L", (F.col("value") - F.col("_mean")).alias("e"))
    base = centred.select(*by, "day", "L", "n", "e",
                          F.explode(F.sequence(F.lit(0), F.col("L"))).alias("lag"))
    later = centred.select(*by, F.col("day").alias("_d2"), F.col("e").alias("e2"))
    pairs = base.withColumn("_d2", F.date_add("day", F.col("lag"))).join(later, on=[*by, "_d2"])
    sums = pairs.groupBy(*by, "lag").agg(F.sum(F.col("e") * F.col("e2")).alias("_s"),
                                         F.first("n").alias("n"))
    denom = sums.where(F.col("lag") == 0).select(*by, F.col("_s").alias("_s0"))
    r = (sums.join(denom, on=by, how="inner") if by else sums.crossJoin(denom))
    r = r.withColumn("acf", F.when(F.col("lag") == 0, F.lit(1.0))
                     .otherwise(F.try_divide(F.col("_s"), F.col("_s0"))))
    w = Window.partitionBy(*by).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(w), F.lit(0.0))
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(
        F.lit(1.96) * F.sqrt((F.lit(1.0) + F.lit(2.0) * sq) / F.col("n")))
    return r.select(*by, F.col("lag").cast("bigint"), "acf", band.alias("band"))


def acf_peak(acf_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lag ≥ 1 with the largest signed acf (lowest lag on ties), and acf at lag 7."""
    by = list(by)
    pos = acf_rows.where(F.col("lag") >= 1)
    return pos.groupBy(*by).agg(
        F.max_by("lag", F.struct(F.col("acf"), -F.col("lag"))).cast("bigint").alias("peak_lag"),
        F.max("acf").alias("peak_acf"),
        F.max(F.when(F.col("lag") == 7, F.col("acf"))).alias("acf_lag7"))


def _keyed_apply(df: DataFrame, by: Sequence[str], func, schema: T.StructType) -> DataFrame:
    by = list(by)
    if by:
        return df.groupBy(*by).applyInPandas(func, schema)
    return df.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(func, schema)


def _key_fields(df: DataFrame, by: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in by]


def pacf(acf_rows: DataFrame, series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Partial autocorrelations (Durbin-Levinson on the acf), band 1.96/√n."""
    by = list(by)
    n = series.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    rows = acf_rows.join(n, on=by) if by else acf_rows.crossJoin(n)
    schema = T.StructType(_key_fields(acf_rows, by) + [
        T.StructField("lag", T.LongType()), T.StructField("pacf", T.DoubleType()),
        T.StructField("band", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        values = series_math.pacf_from_acf(pdf["acf"].to_numpy(dtype=float))
        out = pd.DataFrame({"lag": pdf["lag"].astype("int64").to_numpy(), "pacf": values,
                            "band": 1.96 / np.sqrt(float(pdf["_n"].iloc[0]))})
        for k in by:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[f.name for f in schema.fields]]

    return _keyed_apply(rows, by, run, schema)


def stationarity(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ADF (constant, AIC lag) and KPSS (level, automatic lags) per key."""
    by = list(by)
    schema = T.StructType(_key_fields(series, by) + [
        T.StructField("n_days", T.LongType()), T.StructField("adf_lag", T.LongType()),
        T.StructField("adf_n_obs", T.LongType()), T.StructField("adf_stat", T.DoubleType()),
        T.StructField("kpss_lags", T.LongType()), T.StructField("kpss_stat", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("day")["value"].to_numpy(dtype=float)
        a = series_math.adf(y) if len(y) >= 4 else None
        k = series_math.kpss(y)
        row = {"n_days": len(y),
               "adf_lag": a[0] if a else None, "adf_n_obs": a[1] if a else None,
               "adf_stat": a[2] if a else None,
               "kpss_lags": k[0] if k else None, "kpss_stat": k[1] if k else None}
        for key in by:
            row[key] = pdf[key].iloc[0]
        out = pd.DataFrame([row])
        for c in ("adf_lag", "adf_n_obs", "kpss_lags"):
            out[c] = out[c].astype("Int64")
        return out[[f.name for f in schema.fields]]

    res = _keyed_apply(series.select(*by, "day", "value"), by, run, schema)
    return (res.withColumn("adf_p_value", F.when(F.col("adf_stat").isNotNull(), adf_p_col("adf_stat")))
            .withColumn("kpss_p_value", F.when(F.col("kpss_stat").isNotNull(),
                                               kpss_p_col("kpss_stat"))))


def stl_decompose(series: DataFrame, by: Sequence[str] = (), period: int = 7,
                  seasonal: int = 15, trend: int = 13, low_pass: int = 9,
                  inner: int = 5) -> DataFrame:
    """STL of each key's series: (by..., day, observed, trend, seasonal, resid)."""
    by = list(by)
    schema = T.StructType(_key_fields(series, by) + [
        T.StructField("day", T.DateType()), T.StructField("observed", T.DoubleType()),
        T.StructField("trend", T.DoubleType()), T.StructField("seasonal", T.DoubleType()),
        T.StructField("resid", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        y = pdf["value"].to_numpy(dtype=float)
        t, s, r = series_math.stl(y, period, seasonal, trend, low_pass, inner)
        out = pd.DataFrame({"day": pdf["day"].to_numpy(), "observed": y, "trend": t,
                            "seasonal": s, "resid": r})
        for k in by:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[f.name for f in schema.fields]]

    return _keyed_apply(series.select(*by, "day", "value"), by, run, schema)


def component_strength(decomposed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """max(0, 1 - var(resid)/var(part + resid)) for trend and seasonal parts."""
    by = list(by)
    agg = decomposed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.var_samp("resid").alias("_vr"),
        F.var_samp(F.col("trend") + F.col("resid")).alias("_vt"),
        F.var_samp(F.col("seasonal") + F.col("resid")).alias("_vs"))

    def strength(den):
        return F.when(F.col(den).isNotNull() & (F.col(den) > 0),
                      F.greatest(F.lit(0.0), F.lit(1.0) - F.col("_vr") / F.col(den))).otherwise(F.lit(0.0))

    return agg.select(*by, F.col("n_days").cast("bigint"), strength("_vt").alias("trend_strength"),
                      strength("_vs").alias("seasonal_strength"))
