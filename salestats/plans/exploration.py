"""Exploration of the prepared sales: descriptions, distributions, normality,
correlations and the channel-store relation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.functions.distributions import chi2_sf_col, corr_p_col
from salestats.operators import describe as desc
from salestats.operators import normality, rank_tests, ranks
from salestats.operators.derive import MEASURES, unpivot_measures
from salestats.plans.hypotheses import anova_by_channel
from salestats.plans.prepare import (PREPARED_DERIVED_SQL, PREPARED_ROWS_SQL, distinct_valid_lines, prepared_sales,
                                     small_table)

ALPHA = 0.05


def describe_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre, spread, corrected shape and percentiles of the six measures."""
    return desc.describe_columns(prepared_sales(spark, base_dir), MEASURES)


def measure_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram counts of the six measures."""
    return desc.histogram(prepared_sales(spark, base_dir), MEASURES)


def measure_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of the six measures on 200 points."""
    return desc.density(prepared_sales(spark, base_dir), MEASURES)


def amount_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of the amount per channel."""
    rows = prepared_sales(spark, base_dir).where(F.col("channel").isNotNull())
    return desc.box_stats(rows, "amount", ["channel"])


def age_cohort_box_stats(spark: SparkSession, base_dir: str, senior_age: float = 60.0) -> DataFrame:
    """Box-plot numbers of the amount for older (Senior) and younger (Joven) customers."""
    rows = prepared_sales(spark, base_dir).where(F.col("age").isNotNull())
    cohort = F.when(F.col("age") >= senior_age, "Senior").otherwise("Joven")
    return desc.box_stats(rows.withColumn("cohort", cohort), "amount", ["cohort"])


def amount_midranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Midrank of every distinct prepared amount, with tie counts."""
    return amount_midranks_table(prepared_sales(spark, base_dir))


def amount_midranks_table(prepared: DataFrame) -> DataFrame:
    return ranks.amount_midranks(prepared, "amount").select(
        "amount", F.col("ties").cast("bigint"), "cum", "midrank", "tie_term")


def channel_store_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts per channel and store with margins."""
    out = desc.crosstab(prepared_sales(spark, base_dir), "channel", "store_id")
    return out.withColumnRenamed("store_id_total", "store_total")


def customer_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean discount and purchase frequency of each customer."""
    return desc.customer_rollup(prepared_sales(spark, base_dir))


#: The code under which sales to unregistered customers are booked.
WALK_IN_CUSTOMER = "CL000000000"


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, median and population spread of the amount per customer.

    Lines without a birth date count too, since the walk-in customer has none.
    All aggregates combine before the shuffle, so that customer's many lines
    never meet in one task.
    """
    rows = distinct_valid_lines(spark, base_dir).where(F.col("customer_id").isNotNull() & ~F.isnan("amount"))
    amount = F.col("amount").cast("double")
    return rows.groupBy("customer_id").agg(
        F.count("*").alias("n"), F.avg(amount).alias("mean"), F.percentile(amount, F.lit(0.5)).alias("median"),
        F.stddev_pop(amount).alias("std")).withColumn("is_walk_in", F.col("customer_id") == WALK_IN_CUSTOMER)


def chi_square(prepared: DataFrame, row: str = "channel", col: str = "store_id") -> DataFrame:
    """Chi-square test of independence over the full r × c table, empty cells included.

    From the non-empty cells only: chi2 = N(Σ o²/(row·col) - 1).  A 2 × 2
    table takes Yates' correction, each |o - e| shrunk by min(0.5, |o - e|);
    its four cells are then listed explicitly.
    """
    cells = desc.crosstab(prepared, row, col)
    totals = cells.agg(
        F.first("grand_total").alias("n"),
        F.count_distinct(row).alias("r"), F.count_distinct(col).alias("c"),
        F.sum(F.col("n").cast("double") * F.col("n") / (F.col(f"{row}_total").cast("double") * F.col(f"{col}_total"))).alias("_s"))
    t = totals.first()
    n_val = t["n"]
    chi2 = None
    if t["r"] is not None and t["r"] >= 2 and t["c"] >= 2:
        if t["r"] == 2 and t["c"] == 2:
            grid = (cells.select(row, F.col(f"{row}_total").alias("_rt")).distinct()
                    .crossJoin(cells.select(col, F.col(f"{col}_total").alias("_ct")).distinct())
                    .join(cells.select(row, col, "n"), on=[row, col], how="left"))
            e = F.col("_rt").cast("double") * F.col("_ct") / F.lit(float(n_val))
            o = F.coalesce(F.col("n"), F.lit(0)).cast("double")
            dev = F.abs(o - e) - F.least(F.lit(0.5), F.abs(o - e))
            chi2 = grid.agg(F.sum(dev * dev / e).alias("x")).first()["x"]
        else:
            chi2 = float(n_val) * (float(t["_s"]) - 1.0)
    spark = prepared.sparkSession
    r, c = int(t["r"] or 0), int(t["c"] or 0)
    dof = (r - 1) * (c - 1)
    v = None
    if chi2 is not None and n_val and min(r, c) > 1:
        v = (chi2 / (n_val * (min(r, c) - 1))) ** 0.5
    out = spark.createDataFrame([(int(n_val or 0), r, c, chi2, dof, v)],
                                "n bigint, n_channels bigint, n_stores bigint, chi2 double, dof bigint, "
                                "cramers_v double")
    return out.select("n", "n_channels", "n_stores", "chi2", "dof",
                      F.when(F.col("chi2").isNotNull(), chi2_sf_col("chi2", "dof")).alias("p_value"),
                      "cramers_v")


def channel_store_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test of channel against store with Cramér's V."""
    return chi_square(prepared_sales(spark, base_dir))


def ks_normality(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS test of each measure against a normal with its own mean and sample std."""
    long = unpivot_measures(prepared_sales(spark, base_dir), MEASURES)
    res = normality.ks_normal(long, "value", ["measure"])
    return res.select("measure", "n", "statistic", "p_value",
                      F.coalesce(F.col("p_value") > ALPHA, F.lit(False)).alias("is_normal"))


def normality_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapiro-Wilk or KS by sample size for each measure, with the verdict."""
    long = unpivot_measures(prepared_sales(spark, base_dir), MEASURES)
    return normality.normality_routing(long, ["measure"])


def _pairs(columns):
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def pearson_pairs_of(rows: DataFrame, columns=tuple(MEASURES)) -> DataFrame:
    """Pearson r of every column pair (a before b), pairwise-complete rows, one pass."""
    aggs = []
    pairs = _pairs(list(columns))
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), F.regr_sxy(y, x).alias(f"sxy{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}")]
    wide = rows.agg(*aggs)
    parts = ", ".join(f"'{a}', '{b}', n{i}, sxy{i}, sxx{i}, syy{i}" for i, (a, b) in enumerate(pairs))
    long = wide.selectExpr(f"stack({len(pairs)}, {parts}) as (col_a, col_b, n, sxy, sxx, syy)")
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    out = long.withColumn("r", r)
    return out.select("col_a", "col_b", F.col("n").cast("bigint"), "r",
                      F.when(F.col("r").isNotNull(), corr_p_col("r", "n")).alias("p_value"))


def spearman_pairs_of(rows: DataFrame, columns=tuple(MEASURES)) -> DataFrame:
    """Spearman rho of every column pair, ranks taken within each pair's complete rows."""
    return rank_tests.spearman_pairs(rows, _pairs(list(columns)))


def pearson_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the six measures."""
    return pearson_pairs_of(prepared_sales(spark, base_dir))


def spearman_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman correlation of every pair of the six measures."""
    return spearman_pairs_of(prepared_sales(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str, routing: DataFrame | None = None) -> DataFrame:
    """Symmetric 6 × 6 matrix: Pearson for pairs of normal measures, else Spearman.

    ``routing`` is the result of :func:`normality_routing`, if it is known already.
    """
    complete = prepared_sales(spark, base_dir).dropna(subset=MEASURES)
    routing = normality_routing(spark, base_dir) if routing is None else routing
    normal = {r["measure"]: bool(r["is_normal"]) for r in routing.collect()}
    of_normal = [m for m in MEASURES if normal.get(m)]
    ranked = [p for p in _pairs(MEASURES) if not set(p) <= set(of_normal)]
    columns = ["col_a", "col_b", "method", "n", "r", "p_value"]
    parts = []
    if ranked:
        parts.append(rank_tests.spearman_pairs(complete, ranked).withColumnRenamed("rho", "r").withColumn(
            "method", F.lit("spearman")).select(*columns))
    if len(of_normal) > 1:
        parts.append(pearson_pairs_of(complete, of_normal).withColumn("method", F.lit("pearson")).select(*columns))
    upper = reduce(DataFrame.unionByName, parts)
    lower = upper.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "method", "n", "r",
                         "p_value")
    n_all = complete.agg(F.count(F.lit(1)).alias("n"))
    diag = spark.createDataFrame([(m,) for m in MEASURES], "col_a string").crossJoin(n_all).select(
        "col_a", F.col("col_a").alias("col_b"), F.lit("-").alias("method"), F.col("n").cast("bigint"),
        F.lit(1.0).alias("r"), F.lit(0.0).alias("p_value"))
    out = upper.unionByName(lower).unionByName(diag)
    return out.withColumn("significant", F.col("p_value") < ALPHA)


def exploration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long table of the exploration stage: descriptions, normality, correlations,
    channel-store chi-square and amount across channels."""
    prep = prepared_sales(spark, base_dir)
    d = describe_measures(spark, base_dir)
    stats = ["n", "mean", "median", "std", "skew", "kurtosis", "min", "p5", "p25", "p75", "p95", "max", "cv"]
    stack = ", ".join(f"'{s}', CAST(`{s}` AS DOUBLE)" for s in stats)
    parts = [d.selectExpr("'describe' AS section", "measure AS subject",
                          f"stack({len(stats)}, {stack}) AS (metric, value)").withColumn(
        "label", F.lit(None).cast("string"))]
    nr = small_table(normality_routing(spark, base_dir))
    parts.append(nr.select(F.lit("normality").alias("section"), F.col("measure").alias("subject"),
                           F.lit("p_value").alias("metric"), "p_value",
                           F.concat_ws(":", "test", F.col("is_normal").cast("string")).alias("label"))
                 .withColumnRenamed("p_value", "value"))
    cm = correlation_matrix(spark, base_dir, nr).where(F.col("col_a") < F.col("col_b"))
    parts.append(cm.select(F.lit("correlation").alias("section"),
                           F.concat_ws("~", "col_a", "col_b").alias("subject"), F.lit("r").alias("metric"),
                           F.col("r").alias("value"), "method").withColumnRenamed("method", "label"))
    chi = chi_square(prep)
    parts.append(chi.selectExpr("'chi_square' AS section", "'channel~store_id' AS subject",
                                "stack(3, 'chi2', chi2, 'p_value', p_value, 'cramers_v', cramers_v) AS (metric, value)")
                 .withColumn("label", F.lit(None).cast("string")))
    an = anova_by_channel(prep)
    parts.append(an.selectExpr("'amount_by_channel' AS section", "'amount' AS subject",
                               "stack(4, 'f_stat', f_stat, 'f_p_value', f_p_value, 'h_stat', h_stat, "
                               "'h_p_value', h_p_value) AS (metric, value)")
                 .withColumn("label", F.lit(None).cast("string")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the jobs above that plain SQL can state.
CUSTOMER_ROLLUP_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL})
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_lines, avg(discount) AS mean_discount,
       CAST(count(sold_at) AS BIGINT) AS purchase_frequency
FROM p WHERE customer_id IS NOT NULL GROUP BY 1
"""

CHANNEL_STORE_CROSSTAB_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
c AS (SELECT channel, store_id, count(*) AS n FROM p
      WHERE channel IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL)
SELECT channel, store_id, CAST(n AS BIGINT) AS n,
       CAST(sum(n) OVER (PARTITION BY channel) AS BIGINT) AS channel_total,
       CAST(sum(n) OVER (PARTITION BY store_id) AS BIGINT) AS store_total,
       CAST(sum(n) OVER () AS BIGINT) AS grand_total
FROM c
"""

AMOUNT_MIDRANKS_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
c AS (SELECT amount, count(*) AS ties FROM p WHERE amount IS NOT NULL GROUP BY amount)
SELECT amount, CAST(ties AS BIGINT) AS ties,
       CAST(sum(ties) OVER (ORDER BY amount) AS BIGINT) AS cum,
       sum(ties) OVER (ORDER BY amount) - (ties - 1) / 2.0 AS midrank,
       CAST(ties AS DOUBLE) * ties * ties - ties AS tie_term
FROM c
"""


def describe_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole-table description of the amount, once per channel."""
    rows = prepared_sales(spark, base_dir).where(F.col("channel").isNotNull())
    return desc.describe(rows, "amount", ["channel"])


def receipt_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and amount of each receipt of the prepared sales.

    Line-level tests treat the lines of one receipt as independent; this
    table shows how many lines a receipt holds and what it totals.
    """
    rows = prepared_sales(spark, base_dir).where(F.col("receipt_id").isNotNull())
    return rows.groupBy("receipt_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("amount").alias("total_amount"),
        F.countDistinct("store_id").cast("bigint").alias("n_stores"))


# Reference SQL (DuckDB) for the receipt totals.
RECEIPT_TOTALS_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL})
SELECT receipt_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(units) AS BIGINT) AS units,
       sum(amount) AS total_amount, CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores
FROM p WHERE receipt_id IS NOT NULL GROUP BY 1
"""

# Reference SQL (DuckDB) for the description of the six measures; DuckDB's
# skewness and kurtosis are the bias-corrected G1 and excess G2.
DESCRIBE_MEASURES_SQL = f"""
WITH d AS ({PREPARED_DERIVED_SQL}),
l AS (UNPIVOT (SELECT CAST(units AS DOUBLE) AS units, discount, amount, amount_per_unit, age,
                      CAST(purchase_frequency AS DOUBLE) AS purchase_frequency FROM d)
      ON units, discount, amount, amount_per_unit, age, purchase_frequency
      INTO NAME measure VALUE value)
SELECT measure, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       stddev_samp(value) AS std,
       CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skew,
       CASE WHEN count(value) < 4 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE kurtosis(value) END
           AS kurtosis,
       min(value) AS min, quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95, max(value) AS max,
       100.0 * stddev_samp(value) / (avg(value) + 1e-10) AS cv
FROM l GROUP BY measure
"""

# Reference SQL (DuckDB) for the box statistics of the amount per channel.
AMOUNT_BOX_STATS_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
r AS (SELECT channel, amount FROM p WHERE channel IS NOT NULL AND amount IS NOT NULL),
q AS (SELECT channel, count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
             quantile_cont(amount, 0.75) AS q3 FROM r GROUP BY 1),
w AS (SELECT channel, min(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1)) AS wl,
             max(amount) FILTER (WHERE amount <= q3 + 1.5 * (q3 - q1)) AS wh
      FROM r JOIN q USING (channel) GROUP BY 1),
f AS (SELECT channel, count(*) FILTER (WHERE amount < wl OR amount > wh) AS nf
      FROM r JOIN w USING (channel) GROUP BY 1)
SELECT channel, CAST(n AS BIGINT) AS n, q1, median, q3, q3 - q1 AS iqr, wl AS whisker_low,
       wh AS whisker_high, CAST(nf AS BIGINT) AS n_fliers
FROM q JOIN w USING (channel) JOIN f USING (channel)
"""

# Reference SQL (DuckDB) for the kernel density curves of the six measures.
MEASURE_DENSITY_SQL = f"""
WITH d AS ({PREPARED_DERIVED_SQL}),
l AS (SELECT 'units' AS measure, CAST(units AS DOUBLE) AS value FROM d
      UNION ALL SELECT 'discount', discount FROM d
      UNION ALL SELECT 'amount', amount FROM d
      UNION ALL SELECT 'amount_per_unit', amount_per_unit FROM d
      UNION ALL SELECT 'age', age FROM d
      UNION ALL SELECT 'purchase_frequency', CAST(purchase_frequency AS DOUBLE) FROM d),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
st AS (SELECT measure, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi
       FROM v GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT measure, n, s * pow(n, -0.2) AS h, k, lo + k * (hi - lo) / 199.0 AS x
      FROM st, (SELECT unnest(range(0, 200)) AS k))
SELECT g.measure, CAST(g.k AS BIGINT) AS k, g.x,
       sum(exp(-0.5 * ((g.x - v.value) / g.h) ^ 2)) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM g JOIN v USING (measure) GROUP BY g.measure, g.k, g.x, g.n, g.h
"""

# Reference SQL (DuckDB) for the histograms of the six measures.
MEASURE_HISTOGRAM_SQL = f"""
WITH d AS ({PREPARED_DERIVED_SQL}),
l AS (SELECT 'units' AS measure, CAST(units AS DOUBLE) AS value FROM d
      UNION ALL SELECT 'discount', discount FROM d
      UNION ALL SELECT 'amount', amount FROM d
      UNION ALL SELECT 'amount_per_unit', amount_per_unit FROM d
      UNION ALL SELECT 'age', age FROM d
      UNION ALL SELECT 'purchase_frequency', CAST(purchase_frequency AS DOUBLE) FROM d),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
st AS (SELECT measure, count(*) AS n, min(value) AS lo, max(value) AS hi,
              quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM v GROUP BY 1),
w AS (SELECT *, least(greatest(2.0 * iqr * pow(n, -1.0 / 3.0), (hi - lo) / (2.0 * sqrt(n))),
                      (hi - lo) / (log2(n) + 1.0)) AS width FROM st),
sp AS (SELECT measure, lo, hi,
              CAST(CASE WHEN hi - lo <= 0 OR width <= 0 OR width IS NULL THEN 1
                        ELSE ceil((hi - lo) / width) END AS BIGINT) AS bins FROM w),
sp2 AS (SELECT *, (hi - lo) / bins AS step FROM sp),
a AS (SELECT v.measure, v.value, sp2.lo, sp2.step, sp2.bins,
             least(greatest(CASE WHEN step > 0 THEN CAST(floor((value - lo) / step) AS BIGINT) ELSE 0 END, 0),
                   bins - 1) AS i0
      FROM v JOIN sp2 USING (measure)),
a1 AS (SELECT *, CASE WHEN i0 > 0 AND value < lo + CAST(i0 AS DOUBLE) * step THEN i0 - 1 ELSE i0 END AS i1 FROM a),
a2 AS (SELECT measure, CASE WHEN i1 < bins - 1 AND value >= lo + CAST(i1 + 1 AS DOUBLE) * step
                            THEN i1 + 1 ELSE i1 END AS bin FROM a1),
c AS (SELECT measure, bin, count(*) AS n FROM a2 GROUP BY 1, 2),
g AS (SELECT measure, lo, hi, bins, step, unnest(range(0, bins)) AS bin FROM sp2)
SELECT g.measure, CAST(g.bin AS BIGINT) AS bin, g.lo + CAST(g.bin AS DOUBLE) * g.step AS lower,
       CASE WHEN g.bin = g.bins - 1 THEN g.hi ELSE g.lo + CAST(g.bin + 1 AS DOUBLE) * g.step END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (measure, bin)
"""

# Reference SQL (DuckDB) for the per-channel description (bias-corrected shape).
DESCRIBE_BY_CHANNEL_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL})
SELECT channel, CAST(count(*) AS BIGINT) AS n, avg(amount) AS mean, quantile_cont(amount, 0.5) AS median,
       stddev_samp(amount) AS std,
       CASE WHEN count(*) < 3 THEN NULL WHEN min(amount) = max(amount) THEN 0.0 ELSE skewness(amount) END AS skew,
       CASE WHEN count(*) < 4 THEN NULL WHEN min(amount) = max(amount) THEN 0.0 ELSE kurtosis(amount) END
           AS kurtosis,
       min(amount) AS min, quantile_cont(amount, 0.05) AS p5, quantile_cont(amount, 0.25) AS p25,
       quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.95) AS p95, max(amount) AS max,
       100.0 * stddev_samp(amount) / (avg(amount) + 1e-10) AS cv
FROM p WHERE channel IS NOT NULL GROUP BY 1
"""
