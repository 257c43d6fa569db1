"""Each store's sale days: a forecast of the next weeks, and days out of the ordinary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestats.operators import timeseries as ts
from salestats.plans.prepare import prepared_sales

#: Days that are forecast, and as many at the end that prove the forecast.
HORIZON = 28
#: A day counts half as much as one that lies this many days later.
HALF_LIFE = 28
#: Days' worth of the chain's weekly pattern mixed into a store's own.
PATTERN_WEIGHT = 2.0
#: Shortest series with a weekly pattern of its own: 15 of each weekday.
LEAST_DAYS = 105


def _expected_by_weekday(daily: DataFrame) -> DataFrame:
    """Expected amount of each origin, store and weekday from the days before the origin.

    Recent days weigh more.  A store's weekday average is drawn towards its level
    times the chain's pattern, which decides alone where the store has no such day.
    """
    past = daily.withColumns({"weekday": F.dayofweek("day"), "w": F.pow(
        F.lit(0.5), F.datediff("origin", "day") / F.lit(float(HALF_LIFE)))})
    by_day = past.groupBy("origin", "store_id", "weekday").agg(
        F.sum(F.col("w") * F.col("total_amount")).alias("sum"), F.sum("w").alias("weight"))
    store = Window.partitionBy("origin", "store_id")  # at most seven rows
    by_day = by_day.withColumn("level", F.sum("sum").over(store) / F.sum("weight").over(store))
    levels = by_day.groupBy("origin", "store_id").agg(F.first("level").alias("level"))
    pattern = by_day.groupBy("origin", "weekday").agg(
        (F.sum(F.col("sum") / F.col("level")) / F.sum("weight")).alias("factor"))
    weekdays = levels.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
    own = F.coalesce("sum", F.lit(0.0)), F.coalesce("weight", F.lit(0.0))
    usual = F.col("level") * F.coalesce("factor", F.lit(1.0))
    return (weekdays.join(by_day.drop("level"), ["origin", "store_id", "weekday"], "left")
            .join(pattern, ["origin", "weekday"], "left")
            .select("origin", "store_id", "weekday",
                    ((own[0] + PATTERN_WEIGHT * usual) / (own[1] + PATTERN_WEIGHT)).alias("forecast")))


def forecast_days(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts for the last ``horizon`` days, made without them, and for as many days to come.

    ``daily`` has one row per store and day with sales (store_id, day, total_amount).
    Stores that first sold within the last ``horizon`` days are left out.
    """
    last = daily.agg(F.max("day").alias("last"))
    daily = daily.crossJoin(F.broadcast(last))
    test, future = F.date_sub("last", horizon - 1), F.date_add("last", 1)
    past = daily.withColumn("origin", F.explode(F.array(test, future))).where(F.col("day") < F.col("origin"))
    known = daily.where(F.col("day") < test).select("store_id", "last").distinct()
    kinds = F.array(F.struct(F.lit("test").alias("kind"), test.alias("origin")),
                    F.struct(F.lit("future").alias("kind"), future.alias("origin")))
    days = (known.select("store_id", F.explode(kinds).alias("k")).select("store_id", "k.*")
            .withColumn("day", F.explode(F.sequence("origin", F.date_add("origin", horizon - 1))))
            .withColumn("weekday", F.dayofweek("day")))
    actual = daily.select("store_id", "day", F.col("total_amount").alias("actual"))
    return (days.join(_expected_by_weekday(past), ["origin", "store_id", "weekday"])
            .join(actual, ["store_id", "day"], "left").select("store_id", "day", "kind", "actual", "forecast"))


def store_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily amount that each store may expect over the next four weeks, proved on the last four."""
    return forecast_days(ts.daily_totals(prepared_sales(spark, base_dir), ["store_id"]))


def flag_unusual_days(series: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """Days whose amount strays from the store's trend and weekly pattern beyond Tukey's fences.

    Filled days have no sales of their own: they are never unusual and do not shape
    the fences.  Series shorter than ``least_days`` keep their rows without a verdict.
    """
    lengths = series.groupBy("store_id").agg(F.count("*").alias("n_days"))
    long = series.join(lengths.where(F.col("n_days") >= least_days), "store_id", "left_semi")
    parts = ts.stl_decompose(long, ["store_id"]).select(
        "store_id", "day", (F.col("trend") + F.col("seasonal")).alias("expected"))
    rows = series.join(parts, ["store_id", "day"], "left").withColumn("resid", F.col("value") - F.col("expected"))
    sold = F.when(~F.col("is_filled"), F.col("resid"))
    quartiles = rows.groupBy("store_id").agg(F.percentile(sold, F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    reach = 1.5 * (F.col("q")[1] - F.col("q")[0])
    outside = (F.col("resid") < F.col("q")[0] - reach) | (F.col("resid") > F.col("q")[1] + reach)
    return rows.join(quartiles, "store_id").select(
        "store_id", "day", F.col("value").alias("observed"), "is_filled", "expected", "resid",
        F.when(F.col("resid").isNotNull(), outside & ~F.col("is_filled")).alias("is_unusual"))


def unusual_store_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a store sold unusually much or little for its trend and weekday."""
    return flag_unusual_days(ts.daily_series(prepared_sales(spark, base_dir), ["store_id"]))
