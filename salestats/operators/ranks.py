"""Distributed midranks and exact order statistics.

Every rank test (Mann-Whitney, Kruskal-Wallis, Spearman) and every exact
quantile here starts from a *value-count table*: one row per distinct value
(and key) with the number of rows holding it.  The count is a partial
aggregate, so repeated values collapse on the map side before any shuffle.

Cumulative counts over that table are a prefix sum.  A window ordered by
value with no partition column would run in a single task, so the prefix sum
is taken in two levels: values are cut into ``n_buckets`` ranges by
approximate quantiles of the distinct values, each bucket gets a running sum
inside its own window partition, and a small table of bucket totals supplies
each bucket's offset.  Only bounded lists (at most ``n_buckets`` cut points and
bucket offsets) reach the Spark driver.  The number of ranges follows the
number of distinct values, so a task sorts about as many at every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Distinct values that one range holds, about.
VALUES_PER_BUCKET = 2_000_000

# Largest number of distinct values for which quantiles come from Spark's
# ``percentile``, whose buffer holds a key's distinct values in one task.
LOCAL_DISTINCT_LIMIT = 2_000_000


_DISTINCT_BOUNDS: dict[tuple[int, str], int] = {}


def distinct_bound(df: DataFrame, value: str) -> int:
    """Approximate number of distinct values of ``value`` over the whole table.

    It bounds the distinct values of any single key; one small aggregate job
    (HyperLogLog sketches merged across partitions), remembered per plan.
    """
    key = (df.semanticHash(), value)
    if key not in _DISTINCT_BOUNDS:
        row = df.agg(F.approx_count_distinct(value, 0.02).alias("d")).first()
        _DISTINCT_BOUNDS[key] = int(row["d"] or 0)
    return _DISTINCT_BOUNDS[key]


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (),
                 count_col: str = "ties") -> DataFrame:
    """One row per (by..., value) with its row count; null values are left out."""
    by = list(by)
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, value)
            .agg(F.count(F.lit(1)).alias(count_col)))


def split_points(counts: DataFrame, value: str, n_buckets: int) -> list[float]:
    """At most ``n_buckets - 1`` increasing cut points with roughly equal numbers
    of distinct values between them (a bounded list, collected once)."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = counts.agg(F.percentile_approx(F.col(value).cast("double"), probs).alias("s")).first()
    return sorted({float(x) for x in (row["s"] or []) if x is not None})


def _bucket_of(value: Column, splits: list[float]) -> Column:
    # Number of cut points at or below the value: a monotone bucket id.
    if not splits:
        return F.lit(0)
    arr = F.array(*[F.lit(x) for x in splits])
    return F.size(F.filter(arr, lambda s: s <= value))


def distinct_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """:func:`distinct_bound` of several columns from one aggregate job."""
    key = df.semanticHash()
    missing = [c for c in columns if (key, c) not in _DISTINCT_BOUNDS]
    if missing:
        row = df.agg(*[F.approx_count_distinct(c, 0.02).alias(c) for c in missing]).first()
        for c in missing:
            _DISTINCT_BOUNDS[(key, c)] = int(row[c] or 0)
    return {c: _DISTINCT_BOUNDS[(key, c)] for c in columns}


def add_cumulative(counts: DataFrame, value: str, by: Sequence[str] = (),
                   count_col: str = "ties", n_buckets: int | None = None) -> DataFrame:
    """Add ``cum``: the number of rows of the key with a value at or below this one.

    ``counts`` must hold one row per (by..., value).  The result keeps every
    column of ``counts`` and adds ``cum`` (bigint).  The cut points, and for a
    whole-table ranking the bucket offsets, are small lists computed here with
    one aggregate each; the running sums themselves stay distributed.
    """
    by = list(by)
    if n_buckets is None:
        n_buckets = -(-distinct_bound(counts, value) // VALUES_PER_BUCKET)
    splits = split_points(counts, value, n_buckets)
    if not splits:  # a single range has nothing before it
        w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)
        return counts.withColumn("cum", F.sum(count_col).over(w).cast("bigint"))
    with_bucket = counts.withColumn("_b", _bucket_of(F.col(value).cast("double"), splits))
    within = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    if not by:
        totals = {r["_b"]: r["_bt"] for r in
                  with_bucket.groupBy("_b").agg(F.sum(count_col).alias("_bt")).collect()}
        offsets, running = [], 0
        for b in range(len(splits) + 1):
            offsets.append(running)
            running += int(totals.get(b, 0) or 0)
        off = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_b") + 1)
        return (with_bucket.withColumn("cum", (off + F.sum(count_col).over(within)).cast("bigint"))
                .drop("_b"))
    totals = with_bucket.groupBy(*by, "_b").agg(F.sum(count_col).alias("_bt"))
    offsets = totals.withColumn(
        "_off",
        F.sum("_bt").over(Window.partitionBy(*by).orderBy("_b")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("_bt")).drop("_bt")
    return (with_bucket.join(offsets, on=[*by, "_b"], how="inner")
            .withColumn("cum", (F.col("_off") + F.sum(count_col).over(within)).cast("bigint"))
            .drop("_b", "_off"))


def midranks(counts: DataFrame, value: str, by: Sequence[str] = (),
             count_col: str = "ties", n_buckets: int | None = None) -> DataFrame:
    """Add ``cum``, ``midrank`` and ``tie_term`` to a value-count table.

    midrank = cum - (ties - 1) / 2 is the average of the 1-based ascending
    positions the tied rows occupy; tie_term = ties³ - ties (in double, as
    the cube overflows a bigint on large tables).
    """
    t = F.col(count_col).cast("double")
    return (add_cumulative(counts, value, by, count_col, n_buckets)
            .withColumn("midrank", F.col("cum").cast("double") - (t - 1.0) / 2.0)
            .withColumn("tie_term", t * t * t - t))


def amount_midranks(df: DataFrame, value: str = "amount", by: Sequence[str] = (),
                    n_buckets: int | None = None) -> DataFrame:
    """Midrank table of one column: (by..., value, ties, cum, midrank, tie_term)."""
    return midranks(value_counts(df, value, by), value, by, "ties", n_buckets)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, by: Sequence[str] = (),
                    n_buckets: int | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Linearly interpolated quantiles at position (n - 1)·q, computed exactly.

    Order statistics are read from the cumulative value-count table, so no
    task ever holds all values of a key.  Returns one row per key with
    ``n`` and one column per probability (named by ``names``).
    """
    by = list(by)
    names = list(names) if names is not None else [f"q{int(round(p * 100))}" for p in probs]
    if counts is None:
        counts = value_counts(df, value, by)
    cum = add_cumulative(counts, value, by, "ties", n_buckets)
    n_per_key = cum.groupBy(*by).agg(F.sum("ties").alias("_n"))
    joined = cum.join(n_per_key, on=by, how="inner") if by else cum.crossJoin(F.broadcast(n_per_key))
    aggs = []
    first = F.col("cum") - F.col("ties")  # 0-based position of the first tied row
    for p, name in zip(probs, names):
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo = F.floor(h)
        hi = F.ceil(h)
        in_lo = (first <= lo) & (lo < F.col("cum"))
        in_hi = (first <= hi) & (hi < F.col("cum"))
        aggs.append(F.max(F.when(in_lo, F.col(value).cast("double"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(in_hi, F.col(value).cast("double"))).alias(f"_{name}_hi"))
        aggs.append(F.first(h - lo).alias(f"_{name}_w"))
    # Only the rows holding a wanted position reach the final aggregate.
    wanted = None
    for p in probs:
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        for pos in (F.floor(h), F.ceil(h)):
            cond = (first <= pos) & (pos < F.col("cum"))
            wanted = cond if wanted is None else (wanted | cond)
    out = joined.where(wanted).groupBy(*by).agg(F.first("_n").alias("n"), *aggs)
    for name in names:
        lo_v, hi_v, w = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_w")
        out = out.withColumn(name, F.when(w == 0, lo_v).otherwise(lo_v + w * (hi_v - lo_v)))
    return out.select(*by, F.col("n").cast("bigint").alias("n"), *names)


def quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
              by: Sequence[str] = (), method: str = "auto") -> DataFrame:
    """Exact linear quantiles per key, returning (by..., n, names...).

    ``method="counts"`` reads order statistics from the distributed
    cumulative value-count table (:func:`exact_quantiles`); no task holds all
    values of a key.  ``method="aggregate"`` uses Spark's ``percentile``
    aggregate, whose buffer holds the distinct values of one key; it needs
    fewer shuffles and suits many keys with bounded distinct values each.
    ``auto`` checks the number of distinct values first and uses the
    aggregate when it is below :data:`LOCAL_DISTINCT_LIMIT`.
    """
    by = list(by)
    if method == "auto":
        small = distinct_bound(df, value) <= LOCAL_DISTINCT_LIMIT
        method = "aggregate" if small else "counts"
    if method == "counts":
        return exact_quantiles(df, value, probs, names, by=by)
    rows = df.where(F.col(value).isNotNull())
    arr = F.percentile(F.col(value).cast("double"), F.array(*[F.lit(float(p)) for p in probs]))
    out = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), arr.alias("_q"))
    return out.select(*by, F.col("n").cast("bigint").alias("n"),
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def column_quantiles(df: DataFrame, spec: dict[str, Sequence[float]]) -> dict[str, list[float | None]]:
    """Exact linear quantiles of several columns at once: {column: [values]}.

    One job checks the distinct counts of all columns; the columns with few
    distinct values share one ``percentile`` aggregate, any others use the
    distributed order statistics.  Nulls are ignored.
    """
    bounds = distinct_bounds(df, list(spec))
    small = [c for c in spec if bounds[c] <= LOCAL_DISTINCT_LIMIT]
    out: dict[str, list[float | None]] = {}
    if small:
        row = df.agg(*[F.percentile(F.col(c).cast("double"),
                                    F.array(*[F.lit(float(p)) for p in spec[c]])).alias(c)
                       for c in small]).first()
        for c in small:
            out[c] = list(row[c]) if row[c] is not None else [None] * len(spec[c])
    for c in spec:
        if c not in out:
            names = [f"q{i}" for i in range(len(spec[c]))]
            r = exact_quantiles(df, c, spec[c], names).first()
            out[c] = [r[n] for n in names] if r is not None else [None] * len(spec[c])
    return out
