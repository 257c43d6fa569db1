"""Least squares from distributed cross-product sums, and its diagnostics.

Only p × p numbers leave the executors: a first aggregate takes the means,
a second the centred cross products of the features and the target.  The
solve (a pseudo-inverse, so a singular design gets the minimum-norm answer)
runs on those small matrices; predictions and residuals go back to the rows
as a linear expression with literal coefficients.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestats.functions.distributions import chi2_sf, f_sf, t_two_sided_p
from salestats.operators.ranks import add_cumulative


def _vec(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).cast("double") if isinstance(c, str) else c.cast("double") for c in cols]


@dataclass
class Moments:
    """Count, means and centred cross products of features x and target y."""

    n: int
    mean_x: np.ndarray
    mean_y: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float


def cross_products(df: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """Sum over all rows of the product of every two columns; a null adds nothing.

    Each task multiplies its rows as a matrix, which is much faster than one
    aggregate per pair, and returns p × p numbers.
    """
    p = len(columns)

    def add_up(batches):
        total = np.zeros((p, p))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"products": pa.array([total.ravel()], pa.list_(pa.float64()))})

    rows = df.select(*[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"x{i}") for i, c in enumerate(columns)])
    cells = rows.mapInArrow(add_up, "products array<double>").select(F.posexplode("products").alias("cell", "part"))
    out = np.zeros(p * p)
    for cell, total in cells.groupBy("cell").agg(F.sum("part")).collect():
        out[cell] = total
    return out.reshape(p, p)


def moments(df: DataFrame, target: str | Column, features: Sequence[str | Column]) -> Moments:
    """Two aggregate passes over ``df``; the result is O(p²) numbers."""
    xs = _vec(features)
    y = _vec([target])[0]
    p = len(xs)
    m = df.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"),
               *[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]).first()
    n = int(m["n"])
    if n == 0:
        return Moments(0, np.zeros(p), 0.0, np.zeros((p, p)), np.zeros(p), 0.0)
    mx = np.array([float(m[f"m{i}"]) for i in range(p)])
    my = float(m["my"])
    cx = [x - F.lit(float(mx[i])) for i, x in enumerate(xs)]
    cy = y - F.lit(my)
    products = cross_products(df, [*cx, cy])
    return Moments(n, mx, my, products[:p, :p], products[:p, p], float(products[p, p]))


def correlation_matrix(mom: Moments) -> np.ndarray:
    """Pearson r of the features; NaN where a feature is constant."""
    d = np.sqrt(np.diag(mom.sxx))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = mom.sxx / np.outer(d, d)
    r[~np.isfinite(r)] = np.nan
    return r


@dataclass
class Fit:
    """Coefficients with intercept first, and the pieces for inference."""

    names: list[str]
    coef: np.ndarray
    xtx_inv: np.ndarray
    n: int
    k: int
    sst: float
    mom: Moments
    extra: dict = field(default_factory=dict)


def solve(mom: Moments, names: Sequence[str]) -> Fit:
    """Minimum-norm least squares with an intercept, from the moments."""
    p = len(mom.mean_x)
    n = mom.n
    xtx = np.zeros((p + 1, p + 1))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * mom.mean_x
    xtx[1:, 1:] = mom.sxx + n * np.outer(mom.mean_x, mom.mean_x)
    xty = np.concatenate([[n * mom.mean_y], mom.sxy + n * mom.mean_x * mom.mean_y])
    # Scale columns to unit size before the pseudo-inverse, so its cut-off
    # does not depend on the units of the features; map back afterwards.
    scale = np.sqrt(np.maximum(np.diag(xtx), 1e-300))
    scaled = xtx / np.outer(scale, scale)
    inv = np.linalg.pinv(scaled, rcond=1e-12, hermitian=True) / np.outer(scale, scale)
    coef = inv @ xty
    values, vectors = np.linalg.eigh(scaled)
    free = vectors[:, values <= 1e-12 * values.max()] / scale[:, None]
    if free.shape[1]:  # remove the part that changes no prediction, in the features' own units
        coef = coef - free @ (np.linalg.pinv(free) @ coef)
    return Fit(["const", *names], coef, inv, n, p + 1, mom.syy, mom)


def prediction(fit: Fit, features: Sequence[str | Column]) -> Column:
    expr = F.lit(float(fit.coef[0]))
    for c, x in zip(fit.coef[1:], _vec(features)):
        expr = expr + F.lit(float(c)) * x
    return expr


def ssr(df: DataFrame, target: str | Column, fit: Fit, features: Sequence[str | Column]) -> float:
    """Sum of squared residuals from a pass over the rows (not by subtraction)."""
    e = _vec([target])[0] - prediction(fit, features)
    row = df.agg(F.sum(e * e).alias("s")).first()
    return float(row["s"] or 0.0)


def coefficient_table(fit: Fit, ssr_value: float) -> pd.DataFrame:
    dof = fit.n - fit.k
    sigma2 = ssr_value / dof if dof > 0 else float("nan")
    rows = []
    for i, name in enumerate(fit.names):
        var = sigma2 * fit.xtx_inv[i, i]
        se = math.sqrt(var) if var >= 0 and math.isfinite(var) else float("nan")
        t = fit.coef[i] / se if se and math.isfinite(se) and se > 0 else float("nan")
        p = t_two_sided_p(t, dof) if math.isfinite(t) and dof > 0 else None
        rows.append((name, float(fit.coef[i]), se, t, p))
    return pd.DataFrame(rows, columns=["term", "coef", "std_err", "t", "p_value"])


def fit_statistics(fit: Fit, ssr_value: float) -> dict:
    n, k = fit.n, fit.k
    r2 = 1.0 - ssr_value / fit.sst if fit.sst > 0 else None
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - k) if r2 is not None and n > k else None
    if ssr_value > 0 and n > 0:
        llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr_value / n) + 1.0)
        aic, bic = -2 * llf + 2 * k, -2 * llf + k * math.log(n)
    else:
        aic = bic = None
    return {"r2": r2, "adj_r2": adj, "aic": aic, "bic": bic}


def breusch_pagan(df: DataFrame, resid: str, features: Sequence[str | Column], names: Sequence[str]):
    """Koenker's LM = n·R² of e² on the features; chi-square on k - 1 dof."""
    e2 = F.col(resid) * F.col(resid)
    mom = moments(df, e2, features)
    fit = solve(mom, names)
    s = ssr(df, e2, fit, features)
    r2 = 1.0 - s / mom.syy if mom.syy > 0 else 0.0
    lm = mom.n * r2
    dof = len(names)
    return lm, dof, chi2_sf(lm, dof)


def ramsey_reset(df: DataFrame, target: str, features: Sequence[str | Column], names: Sequence[str],
                 pred: str, ssr0: float):
    """F test for adding the squared standardised prediction."""
    st = df.agg(F.avg(pred).alias("m"), F.stddev_samp(pred).alias("s")).first()
    if st["s"] is None or st["s"] == 0:
        return None
    z2 = ((F.col(pred) - F.lit(float(st["m"]))) / F.lit(float(st["s"]))) ** 2
    feats = [*features, z2]
    mom = moments(df, target, feats)
    fit = solve(mom, [*names, "pred_sq"])
    ssr1 = ssr(df, target, fit, feats)
    n, k = mom.n, len(names) + 1
    df_den = n - k - 1
    if ssr1 <= 0 or df_den <= 0:
        return None
    f = (ssr0 - ssr1) / (ssr1 / df_den)
    return f, 1, df_den, f_sf(f, 1, df_den)


def vif(mom: Moments, names: Sequence[str]) -> list[tuple[str, float | None]]:
    """Variance inflation 1 / (1 - R²) of each feature on the others.

    A constant feature, or one that the others fit perfectly, has none.
    """
    r = correlation_matrix(mom)
    ok = [i for i in range(len(names)) if not np.isnan(r[i, i])]
    out = {name: None for name in names}
    for i in ok:
        others = [j for j in ok if j != i]
        with_i = r[others, i]
        rest = 1.0 - float(with_i @ np.linalg.pinv(r[np.ix_(others, others)], rcond=1e-10, hermitian=True) @ with_i) \
            if others else 1.0
        if rest > 1e-9:
            out[names[i]] = 1.0 / rest
    return [(name, out[name]) for name in names]


def prune_collinear(mom: Moments, names: Sequence[str], threshold: float = 0.999):
    """Greedy pruning: drop j for the first pair i < j with |r| ≥ threshold, repeat.

    Pairwise correlations do not change when other columns are dropped, so
    the walk runs on the one correlation matrix.  Returns (kept, steps).
    """
    r = correlation_matrix(mom)
    alive = list(range(len(names)))
    steps = []
    while True:
        hit = None
        for a in range(len(alive)):
            for b in range(a + 1, len(alive)):
                i, j = alive[a], alive[b]
                v = r[i, j]
                if not np.isnan(v) and abs(v) >= threshold:
                    hit = (i, j, abs(float(v)))
                    break
            if hit:
                break
        if not hit:
            break
        i, j, v = hit
        steps.append((len(steps) + 1, names[j], names[i], min(v, 1.0)))
        alive.remove(j)
    return [names[i] for i in alive], steps


def ols_by_key(df: DataFrame, target: str, features: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Least squares of ``target`` on ``features`` with an intercept, per key.

    Per-key means and centred cross products are Spark aggregates (one row
    per key); each key's small system is solved in a pandas task.  Returns
    (by..., n, intercept, coef_<feature>..., r2, rmse).
    """
    by = list(by)
    p = len(features)
    means = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("_my"),
                                *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)])
    j = df.join(means, on=by)
    cx = [F.col(c).cast("double") - F.col(f"_m{i}") for i, c in enumerate(features)]
    cy = F.col(target).cast("double") - F.col("_my")
    sums = j.groupBy(*by).agg(
        F.first("n").alias("n"), F.first("_my").alias("_my"),
        *[F.first(f"_m{i}").alias(f"_m{i}") for i in range(p)],
        F.sum(cy * cy).alias("_yy"),
        *[F.sum(cx[i] * cy).alias(f"_xy{i}") for i in range(p)],
        *[F.sum(cx[i] * cx[k]).alias(f"_xx{i}_{k}") for i in range(p) for k in range(i, p)])
    out_fields = [df.schema[k] for k in by] + [T.StructField("n", T.LongType()),
                                                T.StructField("intercept", T.DoubleType())]
    out_fields += [T.StructField(f"coef_{c}", T.DoubleType()) for c in features]
    schema = T.StructType(out_fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            sxx = np.zeros((p, p))
            for i in range(p):
                for k in range(i, p):
                    sxx[i, k] = sxx[k, i] = r[f"_xx{i}_{k}"]
            mom = Moments(int(r["n"]), np.array([r[f"_m{i}"] for i in range(p)], dtype=float),
                          float(r["_my"]), sxx, np.array([r[f"_xy{i}"] for i in range(p)], dtype=float),
                          float(r["_yy"]))
            fit = solve(mom, list(features))
            rows.append([r[k] for k in by] + [int(r["n"])] + [float(c) for c in fit.coef])
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    coefs = sums.groupBy(*by).applyInPandas(run, schema) if by else \
        sums.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(run, schema)
    pred = F.col("intercept")
    for c in features:
        pred = pred + F.col(f"coef_{c}") * F.col(c).cast("double")
    resid = F.col(target).cast("double") - pred
    err = df.join(coefs.drop("n"), on=by).groupBy(*by).agg(F.sum(resid * resid).alias("_ssr"))
    res = coefs.join(err, on=by).join(sums.select(*by, "_yy"), on=by)
    return res.select(*by, "n", "intercept", *[f"coef_{c}" for c in features],
                      F.when(F.col("_yy") > 0, F.lit(1.0) - F.col("_ssr") / F.col("_yy")).alias("r2"),
                      F.sqrt(F.col("_ssr") / F.col("n")).alias("rmse"))


def top_levels(df: DataFrame, col: str, k: int = 10, other: str = "OTRO",
               null_level: str = "<NA>") -> DataFrame:
    """Levels of ``col`` as text, ranked by row count (ties by text), top k kept.

    rank = (number of levels with a larger count) + (position among the levels
    with the same count, by text).  The first term comes from the cumulative
    counts of the distinct count values, the second from a window partitioned
    by count, so no single task sorts every level.
    """
    level = F.coalesce(F.col(col).cast("string"), F.lit(null_level))
    counts = df.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n"))
    by_count = counts.groupBy(F.negative("n").alias("_neg_n")).agg(F.count(F.lit(1)).alias("ties"))
    before = add_cumulative(by_count, "_neg_n").select(
        F.negative("_neg_n").alias("n"), (F.col("cum") - F.col("ties")).alias("_above"))
    within = Window.partitionBy("n").orderBy("level")
    ranked = (counts.join(before, on="n")
              .withColumn("rank", (F.col("_above") + F.row_number().over(within)).cast("bigint"))
              .drop("_above"))
    return ranked.withColumn("bucket", F.when(F.col("rank") <= k, F.col("level"))
                             .otherwise(F.lit(other)))
