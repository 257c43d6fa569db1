"""The business hypotheses, each a test on the prepared sale lines.

* channel comparison: are line amounts larger in APP than in WEB?
* discount effect: does the discount change the units sold?
* senior comparison: do customers aged 60 or more spend more per line?
* store comparison: does the amount differ across stores?
* loyalty: do frequent customers get larger discounts?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.functions.distributions import f_sf_col, t_two_sided_p_col
from salestats.operators import rank_tests
from salestats.operators.describe import customer_rollup as rollup_customers
from salestats.plans.prepare import prepared_sales

ALPHA = 0.05
SENIOR_AGE = 60.0
MIN_STORE_ROWS = 5


def channel_comparison(prepared: DataFrame, label_a: str = "APP", label_b: str = "WEB",
                       alpha: float = ALPHA) -> DataFrame:
    """One-sided Mann-Whitney: are amounts of channel a larger than of channel b?"""
    res = rank_tests.mann_whitney_labels(prepared, "amount", "channel", label_a, label_b,
                                         two_sided=False, alpha=alpha)
    return res.select(F.lit(label_a).alias("label_a"), F.lit(label_b).alias("label_b"),
                      "n_a", "n_b", "u", "p_value", "effect", "reject", "status")


def channel_comparison_by_store(prepared: DataFrame, label_a: str = "APP", label_b: str = "WEB",
                                alpha: float = ALPHA) -> DataFrame:
    """The channel comparison run separately inside every store."""
    rows = prepared.where(F.col("store_id").isNotNull())
    res = rank_tests.mann_whitney_labels(rows, "amount", "channel", label_a, label_b,
                                         by=["store_id"], two_sided=False, alpha=alpha)
    stores = rows.select("store_id").distinct()
    return (stores.join(res, on="store_id", how="left")
            .select("store_id", F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
                    F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
                    "u", "p_value", "effect",
                    F.coalesce("status", F.lit("missing_side")).alias("status")))


def channel_pairs(prepared: DataFrame, value: str = "amount") -> DataFrame:
    """Two-sided Mann-Whitney of ``value`` for every pair of channels (a < b).

    Rows are counted by channel and value first; only these counts are repeated
    for every pair that a channel belongs to.
    """
    rows = prepared.where(F.col("channel").isNotNull() & F.col(value).isNotNull())
    channels = sorted(r["channel"] for r in rows.select("channel").distinct().collect())
    members = [(a, b, c) for i, a in enumerate(channels) for b in channels[i + 1:] for c in (a, b)]
    spark = prepared.sparkSession
    if not members:
        return spark.createDataFrame([], "channel_a string, channel_b string, n_a bigint, n_b bigint, "
                                         "u double, p_value double, effect double")
    member = spark.createDataFrame(members, "channel_a string, channel_b string, channel string")
    counts = rows.groupBy("channel", F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    of_a = F.when(F.col("channel") == F.col("channel_a"), F.col("_c")).otherwise(0)
    expanded = counts.join(member, on="channel").groupBy("channel_a", "channel_b", "_v").agg(
        F.sum("_c").alias("ties"), F.sum(of_a).alias("_na"))
    res = rank_tests.mann_whitney_counts(expanded, ["channel_a", "channel_b"], two_sided=True)
    return res.select("channel_a", "channel_b", "n_a", "n_b", "u", "p_value", "effect")


def senior_comparison(prepared: DataFrame, senior_age: float = SENIOR_AGE,
                      alpha: float = ALPHA) -> DataFrame:
    """One-sided Mann-Whitney: do lines of customers aged ``senior_age`` or more have larger amounts?"""
    rows = prepared.where(F.col("age").isNotNull())
    res = rank_tests.mann_whitney(rows, "amount", F.col("age") >= F.lit(senior_age),
                                  two_sided=False, alpha=alpha, exact=False)
    out = rank_tests.one_row(res)
    return out.select(F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
                      F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
                      "u", "p_value", "effect", "reject",
                      F.coalesce("status", F.lit("missing_side")).alias("status"))


def store_comparison(prepared: DataFrame, min_rows: int = MIN_STORE_ROWS,
                     alpha: float = ALPHA) -> DataFrame:
    """Kruskal-Wallis of amount across stores with at least ``min_rows`` lines."""
    rows = prepared.where(F.col("store_id").isNotNull())
    res = rank_tests.kruskal_wallis(rows, "amount", "store_id", min_group_size=min_rows)
    return res.select(F.col("k").alias("n_stores"), "n_excluded", "n", "h", "p_value",
                      F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha).alias("reject"))


def channel_kruskal_by_store(prepared: DataFrame, min_rows: int = 2) -> DataFrame:
    """Per store, Kruskal-Wallis of amount across its channels with at least ``min_rows`` lines."""
    rows = prepared.where(F.col("store_id").isNotNull() & F.col("channel").isNotNull())
    res = rank_tests.kruskal_wallis(rows, "amount", "channel", by=["store_id"],
                                    min_group_size=min_rows)
    return res.select("store_id", "k", "n", "h", "p_value")


def anova_by_channel(prepared: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """One-way ANOVA and Kruskal-Wallis of amount over channels with at least 2 lines.

    The verdict comes from Kruskal-Wallis, as amounts are far from normal.
    """
    rows = prepared.where(F.col("channel").isNotNull() & F.col("amount").isNotNull())
    g = rows.groupBy("channel").agg(F.count(F.lit(1)).alias("n_g"), F.avg("amount").alias("m_g"),
                                    F.var_pop("amount").alias("v_g")).where(F.col("n_g") >= 2)
    total = g.agg((F.try_divide(F.sum(F.col("n_g") * F.col("m_g")), F.sum("n_g"))).alias("_m"))
    f = (g.crossJoin(total)
         .agg(F.count(F.lit(1)).alias("k"), F.sum("n_g").alias("n"),
              F.sum(F.col("n_g") * (F.col("m_g") - F.col("_m")) ** 2).alias("ssb"),
              F.sum(F.col("n_g") * F.col("v_g")).alias("ssw")))
    k, n = F.col("k"), F.col("n")
    f_stat = F.when((k >= 2) & (n > k) & (F.col("ssw") > 0),
                    (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    f = f.withColumn("f_stat", f_stat).withColumn(
        "f_p_value", F.when(F.col("f_stat").isNotNull(), f_sf_col("f_stat", k - 1, n - k)))
    h = rank_tests.kruskal_wallis(rows, "amount", "channel", min_group_size=2).select(
        F.col("h").alias("h_stat"), F.col("p_value").alias("h_p_value"))
    out = rank_tests.one_row(f).crossJoin(h)
    return out.select(F.coalesce("k", F.lit(0)).cast("bigint").alias("k"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.when(F.col("k") >= 2, F.col("f_stat")).alias("f_stat"),
                      F.when(F.col("k") >= 2, F.col("f_p_value")).alias("f_p_value"),
                      F.when(F.col("k") >= 2, F.col("h_stat")).alias("h_stat"),
                      F.when(F.col("k") >= 2, F.col("h_p_value")).alias("h_p_value"),
                      F.when(F.col("k") >= 2, F.col("h_p_value") < alpha).alias("reject"))


def units_on_discount(rows: DataFrame) -> DataFrame:
    """One row with the least squares line of units on discount and its t statistic; constant units give a level line."""
    y, x = F.col("units").cast("double"), F.col("discount").cast("double")
    fit = rows.agg(F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("sxx"),
                   F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
                   F.avg(x).alias("mx"), F.avg(y).alias("my"), F.min(y).alias("ymin"),
                   F.max(y).alias("ymax"))
    n = F.col("n").cast("double")
    constant = F.col("ymin") == F.col("ymax")
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    ssr = F.col("syy") - slope * F.col("sxy")
    se = F.sqrt(F.try_divide(ssr / (n - 2.0), F.col("sxx")))
    fit = (fit.withColumn("constant_units", constant)
           .withColumn("slope", F.when(constant, F.lit(0.0)).otherwise(slope))
           .withColumn("intercept", F.when(constant, F.col("ymin"))
                       .otherwise(F.col("my") - slope * F.col("mx")))
           .withColumn("r2", F.when(constant, F.lit(0.0))
                       .otherwise(F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))))
           .withColumn("_t", F.try_divide(slope, se)))
    return fit.withColumn("slope_p_value", F.when(constant, F.lit(1.0)).when(
        F.col("n") > 2, F.when(se == 0, F.lit(0.0)).otherwise(t_two_sided_p_col("_t", n - 2.0))))


def _with_units_and_discount(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("units").isNotNull() & F.col("discount").isNotNull())


def discount_effect(prepared: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Least squares of units on discount, with Spearman's rho as support.

    Constant units give slope 0, r² 0, rho 0 and p-values 1.
    """
    rows = _with_units_and_discount(prepared)
    fit = units_on_discount(rows)
    rho = rank_tests.spearman(rows, "units", "discount").select(
        F.col("rho").alias("_rho"), F.col("p_value").alias("_rho_p"))
    out = rank_tests.one_row(fit).crossJoin(rank_tests.one_row(rho))
    return out.select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "slope", "intercept", "slope_p_value", "r2",
        F.when(F.col("constant_units"), F.lit(0.0)).otherwise(F.col("_rho")).alias("rho"),
        F.when(F.col("constant_units"), F.lit(1.0)).otherwise(F.col("_rho_p")).alias("rho_p_value"),
        "constant_units",
        (F.col("slope_p_value") < alpha).alias("reject"))


def discount_points(prepared: DataFrame) -> DataFrame:
    """Points of the plot of units against discount in percent, with their lines and the height of the fitted line."""
    rows = _with_units_and_discount(prepared)
    line = units_on_discount(rows).first()
    fitted = F.lit(line["intercept"]) + F.lit(line["slope"]) * F.col("discount_pct") / 100
    return rows.groupBy(F.rint(F.col("discount") * 100).cast("bigint").alias("discount_pct"), "units").agg(
        F.count("*").alias("n_lines")).withColumn("fitted_units", fitted.cast("double"))


def loyalty_correlation(prepared: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Spearman of purchase frequency against mean discount over customers."""
    per_customer = rollup_customers(prepared).withColumn(
        "mean_discount", F.round(F.col("mean_discount"), 10))
    res = rank_tests.spearman(per_customer, "purchase_frequency", "mean_discount")
    n_customers = per_customer.agg(F.count(F.lit(1)).alias("n_customers"))
    out = n_customers.crossJoin(rank_tests.one_row(res.select("rho", "p_value")))
    return out.select(F.col("n_customers").cast("bigint"), "rho", "p_value",
                      F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha).alias("reject"))


# ---------------------------------------------------------------------------
# Jobs over one base folder.


def app_vs_web_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Are APP line amounts larger than WEB line amounts?"""
    return channel_comparison(prepared_sales(spark, base_dir))


def app_vs_web_in_each_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """APP against WEB amounts inside every store."""
    return channel_comparison_by_store(prepared_sales(spark, base_dir))


def channel_pair_comparisons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-sided amount comparison of every pair of channels."""
    return channel_pairs(prepared_sales(spark, base_dir))


def discount_units_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point of units against discount, counted from all prepared lines."""
    return discount_points(prepared_sales(spark, base_dir))


def senior_amount_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do customers aged 60 or more spend more per line than younger ones?"""
    return senior_comparison(prepared_sales(spark, base_dir))


def store_amount_kruskal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the amount differ across stores with at least five lines?"""
    return store_comparison(prepared_sales(spark, base_dir))


def store_channel_kruskal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store, does the amount differ between its channels?"""
    return channel_kruskal_by_store(prepared_sales(spark, base_dir))


def amount_anova_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """ANOVA and Kruskal-Wallis of amount across channels."""
    return anova_by_channel(prepared_sales(spark, base_dir))


def discount_units_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the discount change the units sold?"""
    return discount_effect(prepared_sales(spark, base_dir))


def loyalty_discount_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do frequent customers get larger discounts?"""
    return loyalty_correlation(prepared_sales(spark, base_dir))


def hypothesis_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five hypotheses as one long table (hypothesis, statistic name, value, p, verdict)."""
    prep = prepared_sales(spark, base_dir)
    h1 = channel_comparison(prep).select(
        F.lit("H1_app_vs_web").alias("hypothesis"), F.lit("u").alias("statistic"),
        F.col("u").alias("value"), "p_value", "reject", "status")
    h2 = discount_effect(prep).select(
        F.lit("H2_discount_units").alias("hypothesis"), F.lit("slope").alias("statistic"),
        F.col("slope").alias("value"), F.col("slope_p_value").alias("p_value"), "reject",
        F.when(F.col("constant_units"), F.lit("constant_units")).otherwise(F.lit("ok")).alias("status"))
    h3 = senior_comparison(prep).select(
        F.lit("H3_senior_amount").alias("hypothesis"), F.lit("u").alias("statistic"),
        F.col("u").alias("value"), "p_value", "reject", "status")
    h4 = store_comparison(prep).select(
        F.lit("H4_store_amount").alias("hypothesis"), F.lit("h").alias("statistic"),
        F.col("h").alias("value"), "p_value", "reject",
        F.when(F.col("n_stores") >= 2, F.lit("ok")).otherwise(F.lit("too_few_stores")).alias("status"))
    h5 = loyalty_correlation(prep).select(
        F.lit("H5_loyalty_discount").alias("hypothesis"), F.lit("rho").alias("statistic"),
        F.col("rho").alias("value"), "p_value", "reject",
        F.when(F.col("rho").isNotNull(), F.lit("ok")).otherwise(F.lit("undefined")).alias("status"))
    return h1.unionByName(h2).unionByName(h3).unionByName(h4).unionByName(h5)

