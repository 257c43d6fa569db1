"""The amount regression: features, split, fit, residuals and diagnostics.

Target is the line amount; features are the median-filled discount and
age, channel indicators and indicators of the ten busiest stores (the rest
pooled as OTRO), first level of each in text order left out.  Columns that
are almost perfectly correlated with an earlier one are pruned over all
rows, 70% of the rows are drawn for training, and the fit runs on them.

The fill-in median, the store ranking and the pruning are taken on all rows
before the split, so they also see the test rows; the fit itself only sees
the training rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.functions.distributions import norm_ppf_col
from salestats.operators import regression as reg
from salestats.operators.describe import binned_counts, binned_points
from salestats.operators.normality import shapiro_by_key
from salestats.operators.ranks import add_cumulative, value_counts
from salestats.operators.sampling import exact_split, sample_per_key
from salestats.plans.prepare import PREPARED_ROWS_SQL, prepared_sales, small_table, still_stored
from salestats.session import stored

TRAIN_SHARE = 0.70
SEED = 42
TOP_STORES = 10
COLLINEAR_CUT = 0.999
ALPHA = 0.05


@dataclass
class Encoding:
    channel_levels: list[str]
    store_levels: list[str]
    age_median: float | None


def store_levels(prepared: DataFrame, k: int = TOP_STORES) -> DataFrame:
    """Store levels as text with count, rank and modelling bucket."""
    return reg.top_levels(prepared, "store_id", k).select(
        F.col("level").alias("store_level"), F.col("n").cast("bigint"), "rank", "bucket")


def encoding(prepared: DataFrame) -> Encoding:
    channels = sorted(r["channel"] for r in
                      prepared.where(F.col("channel").isNotNull()).select("channel").distinct().collect())
    buckets = sorted({r["bucket"] for r in store_levels(prepared).select("bucket").distinct().collect()})
    med = prepared.agg(F.percentile("age", 0.5).alias("m")).first()["m"]
    return Encoding(channels, buckets, med)


def dummy_table(spark: SparkSession, enc: Encoding) -> DataFrame:
    rows = []
    for variable, prefix, levels in (("channel", "channel_", enc.channel_levels),
                                     ("store", "store_", enc.store_levels)):
        for pos, level in enumerate(levels):
            rows.append((variable, level, pos + 1, f"{prefix}{level}", pos == 0))
    return spark.createDataFrame(
        rows, "variable string, level string, position bigint, column_name string, is_baseline boolean")


def candidate_columns(prepared: DataFrame, enc: Encoding):
    """(names, expressions) of the candidate features, in model order."""
    store_level = F.coalesce(F.col("store_id").cast("string"), F.lit("<NA>"))
    top = [lv for lv in enc.store_levels if lv != "OTRO"]
    store_bucket = F.when(store_level.isin(top), store_level).otherwise(F.lit("OTRO"))
    age = F.col("age").cast("double")
    if enc.age_median is not None:
        age = F.coalesce(age, F.lit(float(enc.age_median)))
    names = ["discount", "age"]
    exprs = [F.col("discount").cast("double"), age]
    for lv in enc.channel_levels[1:]:
        names.append(f"channel_{lv}")
        exprs.append(F.coalesce((F.col("channel") == F.lit(lv)).cast("double"), F.lit(0.0)))
    for lv in enc.store_levels[1:]:
        names.append(f"store_{lv}")
        exprs.append((store_bucket == F.lit(lv)).cast("double"))
    return names, exprs


@dataclass
class AmountModel:
    encoding: Encoding
    candidates: list[str]
    features: list[str]
    pruned: list[tuple]
    design: DataFrame           # line_id, loaded_at, target, feature columns, is_train
    fit: reg.Fit
    ssr: float
    n_test: int
    residuals: DataFrame        # design + prediction, residual, std_resid
    source: DataFrame           # the prepared table that the model was fitted on


_MODELS: dict[tuple[int, str], AmountModel] = {}


def amount_model(spark: SparkSession, base_dir: str) -> AmountModel:
    """The amount regression of a folder, reused while its prepared table is the same."""
    key, source = (id(spark), base_dir), prepared_sales(spark, base_dir)
    if key in _MODELS and _MODELS[key].source is source and still_stored(_MODELS[key].design):
        return _MODELS[key]
    prepared = source.where(F.col("amount").isNotNull())
    enc = encoding(prepared)
    names, exprs = candidate_columns(prepared, enc)
    wide = prepared.select("line_id", "loaded_at", F.col("amount").cast("double").alias("target"),
                           *[e.alias(nm) for nm, e in zip(names, exprs)])
    kept, steps = reg.prune_collinear(reg.moments(wide, "target", names), names, COLLINEAR_CUT)
    # The fit and each diagnostic read the design, so its features and split are worked out once.
    design = stored(exact_split(wide.select("line_id", "loaded_at", "target", *kept), TRAIN_SHARE, SEED,
                                "train_test_split", id_cols=["line_id", "loaded_at"]), "regression-design")
    train = design.where("is_train")
    mom = reg.moments(train, "target", kept)
    fit = reg.solve(mom, kept)
    ssr = reg.ssr(train, "target", fit, kept)
    pred = reg.prediction(fit, kept)
    with_pred = design.withColumn("prediction", pred).withColumn(
        "residual", F.col("target") - F.col("prediction"))
    st = with_pred.where("is_train").agg(F.avg("residual").alias("m"),
                                         F.stddev_samp("residual").alias("s")).first()
    std_resid = F.when(F.col("is_train") & F.lit(bool(st["s"])),
                       (F.col("residual") - F.lit(float(st["m"] or 0.0))) / F.lit(float(st["s"] or 1.0)))
    residuals = with_pred.withColumn("std_resid", std_resid)
    n_test = design.where(~F.col("is_train")).count()
    model = AmountModel(enc, names, kept, steps, design, fit, ssr, n_test, residuals, source)
    _MODELS[key] = model
    return model


# ---------------------------------------------------------------------------
# Jobs over one base folder.


def top_store_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten busiest store levels kept for modelling, the rest relabelled OTRO."""
    return store_levels(prepared_sales(spark, base_dir))


def dummy_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator columns for channel and store bucket, baseline flagged."""
    return dummy_table(spark, encoding(prepared_sales(spark, base_dir)))


def collinear_pruning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Design columns dropped for near-perfect correlation with an earlier one."""
    m = amount_model(spark, base_dir)
    return spark.createDataFrame(m.pruned, "step bigint, dropped string, partner string, abs_r double")


def design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target and pruned feature vector of every prepared line."""
    m = amount_model(spark, base_dir)
    return m.design.select("line_id", "loaded_at", "target",
                           F.array(*[F.col(c) for c in m.features]).alias("x"),
                           F.array(*[F.lit(c) for c in m.features]).alias("feature_names"))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly 70% of the design rows drawn for training."""
    return amount_model(spark, base_dir).design.select("line_id", "loaded_at", "is_train")


def ols_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients, standard errors, t and p of the amount regression."""
    m = amount_model(spark, base_dir)
    table = reg.coefficient_table(m.fit, m.ssr)
    return spark.createDataFrame(table, "term string, coef double, std_err double, t double, p_value double")


def ols_fit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split sizes, R², adjusted R², AIC and BIC of the amount regression."""
    m = amount_model(spark, base_dir)
    s = reg.fit_statistics(m.fit, m.ssr)
    return spark.createDataFrame(
        [(m.fit.n, m.n_test, m.fit.k, s["r2"], s["adj_r2"], s["aic"], s["bic"])],
        "n_train bigint, n_test bigint, k bigint, r2 double, adj_r2 double, aic double, bic double")


def ols_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction and residual of every design row; standardised for training rows."""
    return amount_model(spark, base_dir).residuals.select(
        "line_id", "loaded_at", "is_train", "prediction", "residual", "std_resid")


def holdout_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and MAE of the amount regression on the test rows."""
    r = amount_model(spark, base_dir).residuals.where(~F.col("is_train"))
    return r.agg(F.count(F.lit(1)).cast("bigint").alias("n_test"),
                 F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"),
                 F.avg(F.abs("residual")).alias("mae"))


def breusch_pagan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breusch-Pagan (Koenker) test of residual variance against the features."""
    m = amount_model(spark, base_dir)
    train = m.residuals.where("is_train")
    lm, dof, p = reg.breusch_pagan(train, "residual", m.features, m.features)
    return spark.createDataFrame([(float(lm), int(dof), p, None if p is None else p < ALPHA)],
                                 "lm double, dof bigint, p_value double, heteroscedastic boolean")


def ramsey_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    """RESET test: does the squared prediction improve the fit?"""
    m = amount_model(spark, base_dir)
    train = m.residuals.where("is_train")
    res = reg.ramsey_reset(train, "target", m.features, m.features, "prediction", m.ssr)
    df_den = m.fit.n - m.fit.k - 1
    if res is None:
        return spark.createDataFrame([(None, 1, df_den, None, None)],
                                     "f_stat double, df_num bigint, df_den bigint, p_value double, "
                                     "misspecified boolean")
    f, d1, d2, p = res
    return spark.createDataFrame([(float(f), d1, d2, p, None if p is None else p < ALPHA)],
                                 "f_stat double, df_num bigint, df_den bigint, p_value double, "
                                 "misspecified boolean")


def variance_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance inflation of each training feature, ranked, with a severity label."""
    m = amount_model(spark, base_dir)
    values = reg.vif(m.fit.mom, m.features)
    order = sorted(values, key=lambda t: (t[1] is None, -(t[1] or 0.0), t[0]))
    rows = []
    for rank, (name, v) in enumerate(order, start=1):
        level = None if v is None else ("problematic" if v > 10 else "moderate" if v > 5 else "acceptable")
        rows.append((name, v, level, rank))
    return spark.createDataFrame(rows, "feature string, vif double, level string, rank bigint")


def residual_normality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapiro-Wilk of at most 5,000 sampled standardised training residuals."""
    m = amount_model(spark, base_dir)
    train = m.residuals.where("is_train").select("line_id", "loaded_at", "std_resid")
    sample = sample_per_key(train, [], 5000, SEED, "residual_sample", id_cols=["line_id", "loaded_at"])
    res = shapiro_by_key(sample, "std_resid", [])
    return res.select(F.col("n").cast("bigint").alias("n_sampled"), "w", "p_value",
                      (F.col("p_value") > ALPHA).alias("is_normal"))


def residual_qq_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted standardised training residuals against standard normal quantiles.

    Positions come from the cumulative counts of distinct residual values, so
    no single task sorts all residuals.
    """
    m = amount_model(spark, base_dir)
    train = m.residuals.where("is_train").select("std_resid")
    n = m.fit.n
    cum = add_cumulative(value_counts(train, "std_resid"), "std_resid")
    pos = cum.select("std_resid", F.explode(F.sequence(F.col("cum") - F.col("ties") + 1,
                                                       F.col("cum"))).alias("i"))
    return pos.select(F.col("i").cast("bigint"),
                      norm_ppf_col(F.col("i") / F.lit(float(n + 1))).alias("theoretical"),
                      F.col("std_resid").alias("sample"))


def residual_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty equal-width bins of training residuals, with the mean prediction per bin."""
    m = amount_model(spark, base_dir)
    train = m.residuals.where("is_train").select(F.lit("r").alias("_k"), "residual", "prediction")
    spec = train.groupBy("_k").agg(F.min("residual").alias("lo"), F.max("residual").alias("hi"))
    spec = spec.withColumn("bins", F.lit(50).cast("bigint")).withColumn(
        "_step", (F.col("hi") - F.col("lo")) / F.lit(50.0))
    out = binned_counts(train, small_table(spec), "residual", ["_k"],
                        extra_aggs=[F.avg("prediction").alias("mean_fitted")])
    return out.select("bin", "lower", "upper", "n", "mean_fitted")


def diagnostic_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points of the residual/fitted plot (training rows) and the predicted/actual plot (test rows), counted on a grid."""
    rows = amount_model(spark, base_dir).residuals
    residual = binned_points(rows.where("is_train"), "prediction", "residual").withColumn("line_y", F.lit(0.0))
    actual = binned_points(rows.where("not is_train"), "target", "prediction").withColumn("line_y", F.col("x_mid"))
    return residual.withColumn("plot", F.lit("residual_fitted")).unionByName(
        actual.withColumn("plot", F.lit("predicted_actual"))).select(
        "plot", "x_bin", "y_bin", "x_mid", "y_mid", "n", "line_y")


def ols_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel, least squares of amount on discount and age over all its lines."""
    rows = prepared_sales(spark, base_dir).where(
        F.col("channel").isNotNull() & F.col("age").isNotNull() & F.col("amount").isNotNull()
        & F.col("discount").isNotNull())
    return reg.ols_by_key(rows, "amount", ["discount", "age"], ["channel"])


def regression_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long table of the regression's fit, errors, diagnostics, pruning and VIF."""
    m = amount_model(spark, base_dir)
    s = reg.fit_statistics(m.fit, m.ssr)
    hold = holdout_errors(spark, base_dir).first()
    bp = breusch_pagan(spark, base_dir).first()
    reset = ramsey_reset(spark, base_dir).first()
    norm = residual_normality(spark, base_dir).first()
    rows = [("fit", "n_train", float(m.fit.n), None), ("fit", "n_test", float(m.n_test), None),
            ("fit", "k", float(m.fit.k), None), ("fit", "r2", s["r2"], None),
            ("fit", "adj_r2", s["adj_r2"], None), ("fit", "aic", s["aic"], None),
            ("fit", "bic", s["bic"], None),
            ("holdout", "rmse", hold["rmse"], None), ("holdout", "mae", hold["mae"], None),
            ("breusch_pagan", "lm", bp["lm"], None), ("breusch_pagan", "p_value", bp["p_value"],
                                                      str(bp["heteroscedastic"])),
            ("ramsey_reset", "f_stat", reset["f_stat"], None),
            ("ramsey_reset", "p_value", reset["p_value"], str(reset["misspecified"])),
            ("residual_normality", "w", norm["w"], None),
            ("residual_normality", "p_value", norm["p_value"], str(norm["is_normal"]))]
    for step, dropped, partner, abs_r in m.pruned:
        rows.append(("pruned", dropped, abs_r, partner))
    for r in variance_inflation(spark, base_dir).collect():
        rows.append(("vif", r["feature"], r["vif"], r["level"]))
    for r in reg.coefficient_table(m.fit, m.ssr).itertuples():
        rows.append(("coefficient", r.term, float(r.coef), None if pd.isna(r.p_value) else str(r.p_value)))
    return spark.createDataFrame(rows, "section string, name string, value double, label string")


# Reference SQL (DuckDB) for the store levels and their modelling bucket.
TOP_STORE_BUCKET_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
c AS (SELECT coalesce(CAST(store_id AS VARCHAR), '<NA>') AS store_level, count(*) AS n FROM p GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, store_level) AS rank FROM c)
SELECT store_level, CAST(n AS BIGINT) AS n, CAST(rank AS BIGINT) AS rank,
       CASE WHEN rank <= 10 THEN store_level ELSE 'OTRO' END AS bucket
FROM r
"""

# Reference SQL (DuckDB) for the indicator columns of channel and store bucket.
DUMMY_ENCODING_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
c AS (SELECT DISTINCT channel AS level FROM p WHERE channel IS NOT NULL),
lv AS (SELECT coalesce(CAST(store_id AS VARCHAR), '<NA>') AS level, count(*) AS n FROM p GROUP BY 1),
r AS (SELECT level, row_number() OVER (ORDER BY n DESC, level) AS rk FROM lv),
b AS (SELECT DISTINCT CASE WHEN rk <= 10 THEN level ELSE 'OTRO' END AS level FROM r),
u AS (SELECT 'channel' AS variable, level FROM c UNION ALL SELECT 'store' AS variable, level FROM b),
o AS (SELECT variable, level, row_number() OVER (PARTITION BY variable ORDER BY level) AS pos FROM u)
SELECT variable, level, CAST(pos AS BIGINT) AS position,
       CASE WHEN variable = 'channel' THEN 'channel_' ELSE 'store_' END || level AS column_name,
       pos = 1 AS is_baseline
FROM o
"""

# Reference SQL (DuckDB) for the per-channel fit of amount on discount and age:
# the closed-form two-feature least squares from centred co-moments.
OLS_BY_CHANNEL_SQL = f"""
WITH p AS ({PREPARED_ROWS_SQL}),
a AS (SELECT *, round_even(date_diff('day', birth_date, CAST(sold_at AS DATE)) / 365.25 * 10.0, 0) / 10.0
                AS _a FROM p),
r AS (SELECT channel, discount AS x1, _a AS x2, amount AS y FROM a
      WHERE channel IS NOT NULL AND _a BETWEEN 0 AND 120 AND amount IS NOT NULL AND discount IS NOT NULL),
m AS (SELECT channel, count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
             covar_pop(x1, x1) * count(*) AS s11, covar_pop(x2, x2) * count(*) AS s22,
             covar_pop(x1, x2) * count(*) AS s12, covar_pop(x1, y) * count(*) AS s1y,
             covar_pop(x2, y) * count(*) AS s2y, covar_pop(y, y) * count(*) AS syy
      FROM r GROUP BY 1),
b AS (SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
                (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM m),
e AS (SELECT r.channel, sum((y - (my - b1 * m1 - b2 * m2) - b1 * x1 - b2 * x2) ^ 2) AS ssr
      FROM r JOIN b USING (channel) GROUP BY 1)
SELECT channel, CAST(n AS BIGINT) AS n, my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_discount,
       b2 AS coef_age, CASE WHEN syy > 0 THEN 1 - ssr / syy END AS r2, sqrt(ssr / n) AS rmse
FROM b JOIN e USING (channel)
"""
