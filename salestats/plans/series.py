"""Daily series jobs: the whole chain's daily amounts, and one series per channel."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.operators import timeseries as ts
from salestats.operators.rank_tests import one_row
from salestats.plans.prepare import PREPARED_ROWS_SQL, prepared_sales

ALPHA = 0.05


def _series(spark: SparkSession, base_dir: str, by=()) -> DataFrame:
    rows = prepared_sales(spark, base_dir)
    # The series is read by several steps; it has one row per key and day.
    return ts.daily_series(rows, by).persist(StorageLevel.MEMORY_AND_DISK)


def daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total amount and line count of the prepared sales per calendar day."""
    return ts.daily_totals(prepared_sales(spark, base_dir)).select(
        "day", "total_amount", F.col("n_lines").cast("bigint"))


def calendar_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals with every missing day between the first and last sale day."""
    return ts.calendar_fill(ts.daily_totals(prepared_sales(spark, base_dir)))


def interpolated_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regular daily amount series with gaps filled linearly."""
    return ts.daily_series(prepared_sales(spark, base_dir))


def series_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span, length, filled days and mean of the daily series."""
    return ts.series_summary(ts.daily_series(prepared_sales(spark, base_dir))).select(
        "first_day", "last_day", F.col("n_days").cast("bigint"), F.col("n_filled").cast("bigint"),
        "daily_mean")


def adf_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller unit-root test of the daily series."""
    res = ts.stationarity(_series(spark, base_dir))
    return res.select(F.col("n_days").alias("n"), F.col("adf_lag").alias("used_lag"),
                      F.col("adf_n_obs").alias("n_obs"), "adf_stat",
                      F.col("adf_p_value").alias("p_value"),
                      (F.col("adf_p_value") < ALPHA).alias("is_stationary"))


def kpss_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPSS level-stationarity test of the daily series."""
    res = ts.stationarity(_series(spark, base_dir))
    return res.select(F.col("n_days").alias("n"), F.col("kpss_lags").alias("lags"), "kpss_stat",
                      F.col("kpss_p_value").alias("p_value"),
                      (F.col("kpss_p_value") > ALPHA).alias("is_stationary"))


def stl_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend, weekly seasonal and residual parts of the daily series."""
    return ts.stl_decompose(_series(spark, base_dir))


def component_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strength of trend and weekly seasonality of the daily series."""
    return ts.component_strength(ts.stl_decompose(_series(spark, base_dir))).select(
        "trend_strength", "seasonal_strength")


def daily_acf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Autocorrelation of the daily series up to lag 30 with 95% bands."""
    return ts.acf(_series(spark, base_dir))


def daily_pacf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partial autocorrelation of the daily series."""
    series = _series(spark, base_dir)
    return ts.pacf(ts.acf(series), series)


def acf_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag of the strongest autocorrelation and the lag-7 value."""
    return one_row(ts.acf_peak(ts.acf(_series(spark, base_dir)))).select(
        "peak_lag", "peak_acf", "acf_lag7")


def channel_series_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: length, gaps, mean and autocorrelation peak of its daily series."""
    series = _series(spark, base_dir, ["channel"])
    summary = ts.series_summary(series, ["channel"])
    peak = ts.acf_peak(ts.acf(series, ["channel"]), ["channel"])
    return (summary.join(peak, on="channel", how="left")
            .select("channel", F.col("n_days").cast("bigint"), F.col("n_filled").cast("bigint"),
                    "daily_mean", "peak_lag", "peak_acf", "acf_lag7"))


def channel_stationarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: ADF and KPSS on its own daily series."""
    res = ts.stationarity(_series(spark, base_dir, ["channel"]), ["channel"])
    return res.select("channel", "n_days", "adf_lag", "adf_stat", "adf_p_value", "kpss_stat",
                      "kpss_p_value", (F.col("adf_p_value") < ALPHA).alias("stationary_adf"),
                      (F.col("kpss_p_value") > ALPHA).alias("stationary_kpss"))


def channel_component_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: trend and weekly seasonal strength from STL."""
    series = _series(spark, base_dir, ["channel"])
    return ts.component_strength(ts.stl_decompose(series, ["channel"]), ["channel"])


def daily_series_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row on the daily series: length, mean, ADF, KPSS, STL strengths, ACF peak."""
    series = _series(spark, base_dir)
    summary = ts.series_summary(series)
    tests = ts.stationarity(series).drop("n_days")
    strength = ts.component_strength(ts.stl_decompose(series)).drop("n_days")
    peak = one_row(ts.acf_peak(ts.acf(series)))
    out = summary.crossJoin(tests).crossJoin(strength).crossJoin(peak)
    return out.select(
        "first_day", "last_day", F.col("n_days").cast("bigint"), F.col("n_filled").cast("bigint"),
        "daily_mean", "adf_lag", "adf_stat", "adf_p_value",
        (F.col("adf_p_value") < ALPHA).alias("stationary_adf"), "kpss_lags", "kpss_stat",
        "kpss_p_value", (F.col("kpss_p_value") > ALPHA).alias("stationary_kpss"),
        "trend_strength", "seasonal_strength", "peak_lag", "peak_acf", "acf_lag7")


# Reference SQL (DuckDB) for the daily totals.
DAILY_TOTALS_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL})
SELECT CAST(sold_at AS DATE) AS day, sum(amount) AS total_amount, CAST(count(*) AS BIGINT) AS n_lines
FROM p WHERE sold_at IS NOT NULL GROUP BY 1
"""


# Reference SQL (DuckDB): the calendar-filled and interpolated daily series.
CALENDAR_FILL_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
d AS (SELECT CAST(sold_at AS DATE) AS day, sum(amount) AS total_amount, count(*) AS n_lines
      FROM p WHERE sold_at IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT g.day, d.total_amount, CAST(d.n_lines AS BIGINT) AS n_lines, d.n_lines IS NULL AS is_filled
FROM g LEFT JOIN d USING (day)
"""

INTERPOLATED_SERIES_SQL = f"""
WITH c AS ({CALENDAR_FILL_SQL}),
w AS (SELECT day, total_amount, is_filled,
             last_value(total_amount IGNORE NULLS) OVER (ORDER BY day) AS pv,
             last_value(CASE WHEN total_amount IS NOT NULL THEN day END IGNORE NULLS) OVER (ORDER BY day) AS pd,
             first_value(total_amount IGNORE NULLS) OVER (ORDER BY day
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
             first_value(CASE WHEN total_amount IS NOT NULL THEN day END IGNORE NULLS) OVER (ORDER BY day
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd
      FROM c)
SELECT day,
       CASE WHEN total_amount IS NOT NULL THEN total_amount
            WHEN pv IS NULL THEN nv WHEN nv IS NULL THEN pv
            ELSE pv + (nv - pv) * date_diff('day', pd, day) / date_diff('day', pd, nd) END AS value,
       is_filled
FROM w
"""

SERIES_SUMMARY_SQL = f"""
WITH s AS ({INTERPOLATED_SERIES_SQL})
SELECT min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS BIGINT) AS n_days,
       CAST(count(*) FILTER (WHERE is_filled) AS BIGINT) AS n_filled, avg(value) AS daily_mean
FROM s
"""

# Reference SQL (DuckDB) for the autocorrelation of the daily series.
DAILY_ACF_SQL = f"""
WITH s AS ({INTERPOLATED_SERIES_SQL}),
st AS (SELECT count(*) AS n, avg(value) AS m FROM s),
lim AS (SELECT CAST(least(30, n - 1, floor(n / 2) - 1) AS BIGINT) AS cap, n, m FROM st),
e AS (SELECT day, value - m AS e FROM s, lim),
lags AS (SELECT unnest(range(0, cap + 1)) AS lag FROM lim WHERE cap >= 1),
sums AS (SELECT lag, sum(a.e * b.e) AS s FROM lags JOIN e AS a ON true
         JOIN e AS b ON b.day = a.day + CAST(lag AS INTEGER) GROUP BY lag),
a AS (SELECT lag, s / (SELECT s FROM sums WHERE lag = 0) AS acf FROM sums)
SELECT CAST(lag AS BIGINT) AS lag, CASE WHEN lag = 0 THEN 1.0 ELSE acf END AS acf,
       CASE WHEN lag = 0 THEN 0.0
            ELSE 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END)
                 OVER (ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
                 / (SELECT n FROM st)) END AS band
FROM a
"""

ACF_PEAK_SQL = f"""
WITH a AS ({DAILY_ACF_SQL}), pos AS (SELECT * FROM a WHERE lag >= 1)
SELECT (SELECT lag FROM pos ORDER BY acf DESC, lag LIMIT 1) AS peak_lag,
       (SELECT acf FROM pos ORDER BY acf DESC, lag LIMIT 1) AS peak_acf,
       (SELECT acf FROM pos WHERE lag = 7) AS acf_lag7
"""

# Reference SQL (DuckDB) for the per-channel series diagnostics.
CHANNEL_SERIES_DIAGNOSTICS_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
d AS (SELECT channel, CAST(sold_at AS DATE) AS day, sum(amount) AS total FROM p
      WHERE sold_at IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2),
b AS (SELECT channel, min(day) AS f, max(day) AS l FROM d GROUP BY 1),
g AS (SELECT channel, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
c AS (SELECT g.channel, g.day, d.total FROM g LEFT JOIN d USING (channel, day)),
w AS (SELECT channel, day, total,
             last_value(total IGNORE NULLS) OVER (PARTITION BY channel ORDER BY day) AS pv,
             last_value(CASE WHEN total IS NOT NULL THEN day END IGNORE NULLS)
                 OVER (PARTITION BY channel ORDER BY day) AS pd,
             first_value(total IGNORE NULLS) OVER (PARTITION BY channel ORDER BY day
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
             first_value(CASE WHEN total IS NOT NULL THEN day END IGNORE NULLS) OVER (PARTITION BY channel
                 ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd
      FROM c),
s AS (SELECT channel, day, total IS NULL AS is_filled,
             CASE WHEN total IS NOT NULL THEN total WHEN pv IS NULL THEN nv WHEN nv IS NULL THEN pv
                  ELSE pv + (nv - pv) * date_diff('day', pd, day) / date_diff('day', pd, nd) END AS value
      FROM w),
st AS (SELECT channel, count(*) AS n, count(*) FILTER (WHERE is_filled) AS n_filled, avg(value) AS m,
              CAST(least(30, count(*) - 1, floor(count(*) / 2) - 1) AS BIGINT) AS cap
       FROM s GROUP BY 1),
e AS (SELECT s.channel, day, value - m AS e FROM s JOIN st USING (channel)),
lags AS (SELECT channel, unnest(range(0, cap + 1)) AS lag FROM st WHERE cap >= 1),
sums AS (SELECT lags.channel, lag, sum(a.e * b.e) AS s FROM lags
         JOIN e AS a ON a.channel = lags.channel
         JOIN e AS b ON b.channel = lags.channel AND b.day = a.day + CAST(lag AS INTEGER)
         GROUP BY 1, 2),
acf AS (SELECT x.channel, x.lag, x.s / z.s AS acf FROM sums AS x JOIN sums AS z
        ON z.channel = x.channel AND z.lag = 0 WHERE x.lag >= 1),
pk AS (SELECT channel, lag AS peak_lag FROM (
           SELECT channel, lag, row_number() OVER (PARTITION BY channel ORDER BY acf DESC, lag) AS r FROM acf)
       WHERE r = 1)
SELECT st.channel, CAST(st.n AS BIGINT) AS n_days, CAST(st.n_filled AS BIGINT) AS n_filled, st.m AS daily_mean,
       CAST(pk.peak_lag AS BIGINT) AS peak_lag,
       (SELECT acf FROM acf WHERE acf.channel = st.channel AND acf.lag = pk.peak_lag) AS peak_acf,
       (SELECT acf FROM acf WHERE acf.channel = st.channel AND acf.lag = 7) AS acf_lag7
FROM st LEFT JOIN pk USING (channel)
"""
