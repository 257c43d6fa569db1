"""Rank tests on distributed midranks: Mann-Whitney, Kruskal-Wallis, Spearman.

None of these joins ranks back to individual rows.  Each test aggregates the
rows to counts per (key, value, label) first, ranks the distinct values with
:mod:`salestats.operators.ranks`, and sums count × midrank per label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestats.functions.distributions import (
    chi2_sf_col,
    corr_p_col,
    mann_whitney_p_col,
)
from salestats.operators.ranks import VALUES_PER_BUCKET, add_cumulative, distinct_bounds, midranks, value_counts
from salestats.operators.regression import cross_products


def mann_whitney(df: DataFrame, value: str, is_a: Column, by: Sequence[str] = (),
                 two_sided: bool = False, alpha: float = 0.05, exact: bool = True) -> DataFrame:
    """Mann-Whitney U of sample a (rows where ``is_a``) against sample b (the rest).

    ``df`` must already hold only the rows of the two samples.  Returns one
    row per key with n_a, n_b, u (of sample a), p_value, method, effect =
    u/(n_a·n_b), reject and status ('ok' or 'missing_side').  One-sided tests
    have alternative "a greater".
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"),
                                                     is_a.alias("_is_a"))
    counts = rows.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("ties"),
                                         F.count_if(F.col("_is_a")).alias("_na"))
    return mann_whitney_counts(counts, by, two_sided, alpha, exact)


def mann_whitney_counts(counts: DataFrame, by: Sequence[str] = (), two_sided: bool = False,
                        alpha: float = 0.05, exact: bool = True) -> DataFrame:
    """:func:`mann_whitney` from one row per key and value: _v, ties (rows) and _na (rows of sample a)."""
    by = list(by)
    ranked = midranks(counts, "_v", by)
    agg = ranked.groupBy(*by).agg(
        F.sum("_na").alias("n_a"),
        F.sum(F.col("ties") - F.col("_na")).alias("n_b"),
        F.sum(F.col("_na") * F.col("midrank")).alias("_ra"),
        F.sum("tie_term").alias("_tie"))
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    out = (agg.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("missing_side")))
           .withColumn("u", F.when(ok, F.col("_ra") - F.col("n_a").cast("double") * (F.col("n_a") + 1) / 2.0)))
    p = mann_whitney_p_col("u", "n_a", "n_b", "_tie", two_sided=two_sided, exact_ok=exact)
    out = (out.withColumn("_p", F.when(ok, p))
           .withColumn("p_value", F.col("_p").getField("p_value"))
           .withColumn("method", F.col("_p").getField("method"))
           .withColumn("effect", F.when(ok, F.col("u") / (F.col("n_a").cast("double") * F.col("n_b"))))
           .withColumn("reject", F.when(ok, F.col("p_value") < alpha)))
    return out.select(*by, F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"),
                      F.col("u").cast("double"), "p_value", "method", "effect", "reject", "status")


def mann_whitney_labels(df: DataFrame, value: str, label: str, label_a: str, label_b: str,
                        by: Sequence[str] = (), two_sided: bool = False,
                        alpha: float = 0.05) -> DataFrame:
    """Mann-Whitney of rows labelled ``label_a`` against rows labelled ``label_b``.

    Keys where a side is absent still get a row (status 'missing_side').
    """
    by = list(by)
    both = df.where(F.col(label).isin(label_a, label_b))
    res = mann_whitney(both, value, F.col(label) == F.lit(label_a), by, two_sided, alpha)
    if by:
        keys = both.select(*by).distinct()
        return keys.join(res, on=by, how="left").withColumn(
            "status", F.coalesce("status", F.lit("missing_side")))
    out = one_row(res)
    return out.select(F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
                      F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
                      "u", "p_value", "method", "effect", "reject",
                      F.coalesce("status", F.lit("missing_side")).alias("status"))


def one_row(res: DataFrame) -> DataFrame:
    """Left-join a whole-table result (zero or one row) to a single marker row."""
    marker = res.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("_one"))
    return marker.join(res.withColumn("_one", F.lit(0).cast("bigint")), on="_one",
                       how="left").drop("_one")


def kruskal_wallis(df: DataFrame, value: str, group: str, by: Sequence[str] = (),
                   min_group_size: int = 1) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H of ``value`` across ``group`` within each key.

    Groups with fewer than ``min_group_size`` rows are excluded before
    ranking.  Returns (by..., k, n, h, p_value, n_excluded); h and p_value
    are null when k < 2 or all values are equal.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(
        *by, F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"))
    gcounts = rows.groupBy(*by, "_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    sizes = gcounts.groupBy(*by, "_g").agg(F.sum("_c").alias("_ng"))
    excluded = sizes.where(F.col("_ng") < min_group_size).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_excluded"))
    kept_groups = sizes.where(F.col("_ng") >= min_group_size).select(*by, "_g")
    kept = gcounts.join(kept_groups, on=[*by, "_g"], how="left_semi")
    vcounts = kept.groupBy(*by, "_v").agg(F.sum("_c").alias("ties"))
    ranked = midranks(vcounts, "_v", by).select(*by, "_v", "midrank", "tie_term", "ties")
    per_group = (kept.join(ranked.select(*by, "_v", "midrank"), on=[*by, "_v"])
                 .groupBy(*by, "_g")
                 .agg(F.sum("_c").alias("_ng"), F.sum(F.col("_c") * F.col("midrank")).alias("_rg")))
    tie = ranked.groupBy(*by).agg(F.sum("tie_term").alias("_tie"))
    # H = 12 / (N (N + 1)) * sum over groups of n_g (rbar_g - (N + 1) / 2)^2, each term
    # taken with the key's N so that no large sums cancel.
    n_key = per_group.groupBy(*by).agg(F.sum("_ng").alias("_nk"))
    per_group = per_group.join(n_key, on=by) if by else per_group.crossJoin(n_key)
    dev = F.col("_rg") / F.col("_ng") - (F.col("_nk").cast("double") + 1.0) / 2.0
    per_key = (per_group.withColumn("_q", F.col("_ng") * dev * dev)
               .groupBy(*by)
               .agg(F.count(F.lit(1)).alias("k"), F.sum("_ng").alias("n"), F.sum("_q").alias("_s")))
    n = F.col("n").cast("double")
    h_raw = F.lit(12.0) * F.col("_s") / (n * (n + 1))
    out = per_key.join(tie, on=by, how="left") if by else per_key.crossJoin(tie)
    denom = F.lit(1.0) - F.col("_tie") / (n * n * n - n)
    out = out.withColumn("h", F.when((F.col("k") >= 2) & (denom > 0), h_raw / denom))
    out = out.withColumn("p_value", F.when(F.col("h").isNotNull(),
                                           chi2_sf_col("h", F.col("k") - 1)))
    if by:
        out = out.join(excluded, on=by, how="full")
    else:
        out = one_row(out).crossJoin(one_row(excluded))
    return out.select(*by, F.coalesce("k", F.lit(0)).cast("bigint").alias("k"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      "h", "p_value",
                      F.coalesce("n_excluded", F.lit(0)).cast("bigint").alias("n_excluded"))


# Largest rank table of a whole column (one row per distinct value) that is
# broadcast to the rows.
BROADCAST_RANKS_LIMIT = 1_000_000


def spearman(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Spearman's rho (Pearson of midranks) per key, over rows where both are non-null.

    Each column is ranked on its own value-count table, and the ranks are
    joined to the counts of distinct (x, y) pairs, so no row is shuffled.
    Returns (by..., n, rho, p_value); rho is null for n < 3 or a constant column.
    """
    by = list(by)
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    pairs = rows.groupBy(*by, "_x", "_y").agg(F.count(F.lit(1)).alias("_c"))
    rx = midranks(value_counts(rows, "_x", by), "_x", by).select(*by, "_x", F.col("midrank").alias("_rx"))
    ry = midranks(value_counts(rows, "_y", by), "_y", by).select(*by, "_y", F.col("midrank").alias("_ry"))
    agg = pairs.join(rx, on=[*by, "_x"]).join(ry, on=[*by, "_y"]).groupBy(*by).agg(
        F.sum("_c").alias("n"),
        F.sum(F.col("_c") * F.col("_rx")).alias("_sx"),
        F.sum(F.col("_c") * F.col("_ry")).alias("_sy"),
        F.sum(F.col("_c") * F.col("_rx") * F.col("_rx")).alias("_sxx"),
        F.sum(F.col("_c") * F.col("_ry") * F.col("_ry")).alias("_syy"),
        F.sum(F.col("_c") * F.col("_rx") * F.col("_ry")).alias("_sxy"))
    n = F.col("n").cast("double")
    cov = F.col("_sxy") - F.col("_sx") * F.col("_sy") / n
    vx = F.col("_sxx") - F.col("_sx") * F.col("_sx") / n
    vy = F.col("_syy") - F.col("_sy") * F.col("_sy") / n
    scale_x, scale_y = F.col("_sxx"), F.col("_syy")
    ok = (F.col("n") >= 3) & (vx > F.lit(1e-9) * scale_x) & (vy > F.lit(1e-9) * scale_y)
    rho = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
    out = agg.withColumn("rho", rho)
    out = out.withColumn("p_value", F.when(F.col("rho").isNotNull(), corr_p_col("rho", "n")))
    return out.select(*by, F.col("n").cast("bigint"), "rho", "p_value")


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Pearson's r per key with a two-sided t p-value, over rows where both are non-null.

    Uses Spark's numerically stable co-moment aggregates; a constant column
    or n < 3 gives null r (``try_divide`` keeps ANSI mode from failing).
    """
    by = list(by)
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy(yc, xc).alias("_sxy"), F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_syy(yc, xc).alias("_syy"))
    r = F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
    out = agg.withColumn("r", F.when((F.col("n") >= 3) & (F.col("_sxx") > 0) & (F.col("_syy") > 0),
                                     F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))))
    out = out.withColumn("p_value", F.when(F.col("r").isNotNull(), corr_p_col("r", "n")))
    return out.select(*by, F.col("n").cast("bigint"), "r", "p_value")


def column_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Midranks of several columns from one pass: (_column, _value, midrank).

    The rows become counts of each column's distinct values before anything is
    shuffled; one window per column then ranks them all.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns])
    counts = value_counts(df.select(F.explode(cells).alias("_cell")).select("_cell.*"), "_value", ["_column"])
    distinct = sum(distinct_bounds(df, list(columns)).values())
    return midranks(counts, "_value", ["_column"], n_buckets=-(-distinct // VALUES_PER_BUCKET)).select(
        "_column", "_value", "midrank")


def _with_ranks(df: DataFrame, columns: Sequence[str], ranks: DataFrame) -> DataFrame:
    """Add ``_r_<c>``, the midrank of each column within ``df`` (whose rows have
    no nulls in those columns).  Small rank tables are broadcast to the rows."""
    bounds = distinct_bounds(df, list(columns))
    out = df
    for c in columns:
        own = ranks.where(F.col("_column") == c).select(F.col("_value").alias(c), F.col("midrank").alias(f"_r_{c}"))
        out = out.join(F.broadcast(own) if bounds[c] <= BROADCAST_RANKS_LIMIT else own, on=c, how="inner")
    return out


def spearman_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Spearman's rho for each column pair over the rows where both are non-null.

    Pairs whose columns have the same nullable columns among them share one row
    subset, so the columns are ranked once per subset instead of once per pair
    (a table whose columns have no nulls is ranked once for all its pairs).
    Returns (col_a, col_b, n, rho, p_value).
    """
    columns = sorted({c for p in pairs for c in p})
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    nullable = {c for c in columns if nulls[c]}
    groups: dict[frozenset, list[tuple[str, str]]] = {}
    for a, b in pairs:
        groups.setdefault(frozenset({a, b} & nullable), []).append((a, b))
    spark = df.sparkSession
    parts = []
    for needed, group_pairs in groups.items():
        cols = sorted({c for p in group_pairs for c in p})
        subset = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        for c in needed:
            subset = subset.where(F.col(c).isNotNull())
        ranks = column_ranks(subset, cols).persist()
        ranked = _with_ranks(subset, cols, ranks)
        n = subset.count()
        # Midranks have the mean (n + 1) / 2, whatever the ties.
        sums = cross_products(ranked, [F.col(f"_r_{c}") - (n + 1) / 2 for c in cols])
        ranks.unpersist()
        for a, b in group_pairs:
            i, j = cols.index(a), cols.index(b)
            sxy, sxx, syy = (float(x) for x in (sums[i, j], sums[i, i], sums[j, j]))
            rho = None
            if n >= 3 and sxx > 0 and syy > 0:
                rho = max(-1.0, min(1.0, sxy / (sxx * syy) ** 0.5))
            parts.append((a, b, n, rho))
    out = spark.createDataFrame(parts, "col_a string, col_b string, n bigint, rho double")
    return out.withColumn("p_value", F.when(F.col("rho").isNotNull(), corr_p_col("rho", "n")))


def adjusted_p_values(tests: DataFrame, p_value: str = "p_value", name: str = "q_value",
                      ranks_per_range: int = 100_000) -> DataFrame:
    """Add the Benjamini-Hochberg adjusted p-value over all rows that have a p-value.

    The adjusted value is the least of p * n / rank over all p-values at or
    above the row's own.  Ranks are cut into ranges, and a small table holds
    the least value of each range, so no task sees all tests.
    """
    counts = add_cumulative(value_counts(tests.where(F.col(p_value).isNotNull()), p_value), p_value)
    n = tests.agg(F.count(p_value)).first()[0]
    ranked = counts.select(p_value, (F.col(p_value) * n / F.col("cum")).alias("_q"),
                           F.floor(F.col("cum") / ranks_per_range).alias("_range"))
    upwards = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    above = ranked.groupBy("_range").agg(F.min("_q").alias("_least")).select("_range", F.min("_least").over(upwards).alias("_above"))
    within = Window.partitionBy("_range").orderBy(F.desc(p_value))
    adjusted = ranked.join(above, "_range").select(p_value, F.least(F.min("_q").over(within), "_above", F.lit(1.0)).alias(name))
    return tests.join(adjusted, p_value, "left")
