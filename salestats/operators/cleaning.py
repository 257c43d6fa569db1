"""Row filters, de-duplication and missing-value treatment for sale lines."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestats.functions.distributions import mann_whitney_p_col
from salestats.functions.expressions import trim_unicode
from salestats.operators.ranks import column_quantiles, midranks, quantiles
from salestats.session import stored

#: Longest list of repeated keys that is broadcast.
REPEATED_KEYS_LIMIT = 2_000_000


def valid_rows(df: DataFrame, units: str = "units", amount: str = "amount") -> DataFrame:
    """Keep rows with a positive unit count and a positive amount (null fails)."""
    return df.where((F.col(units) > 0) & (F.col(amount) > 0))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column (null equals null).

    Grouping on all columns compiles to a hash aggregate whose partial step
    runs before the shuffle, so a row repeated millions of times collapses on
    the map side.
    """
    return df.dropDuplicates()


def distinct_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """:func:`dedup_rows` for a table in which few rows repeat.

    Equal rows have equal ``key`` columns, so only rows whose key occurs again are
    shuffled whole and compared; all others stay where they are.  If the list of
    repeated keys is too long to be sent to every executor, all rows are compared.
    """
    keyed = df.withColumn("_key", F.xxhash64(*key))
    repeated = stored(keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key"),
                      "repeated-keys")
    if repeated.count() > REPEATED_KEYS_LIMIT:
        return dedup_rows(df)
    compared = dedup_rows(keyed.join(F.broadcast(repeated), "_key", "left_semi").drop("_key"))
    return keyed.join(F.broadcast(repeated), "_key", "left_anti").drop("_key").unionByName(compared)


def count_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per set of equal rows, with all its columns and the set's size."""
    columns = df.columns
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies_col))
            .select(*columns, copies_col))


def normalize_category(df: DataFrame, col: str = "channel") -> DataFrame:
    """Strip Unicode white space around a code and upper-case it."""
    return df.withColumn(col, F.upper(trim_unicode(F.col(col))))


def channel_mapping(df: DataFrame, col: str = "channel") -> DataFrame:
    """Each distinct raw spelling, its canonical code and its row count."""
    return (df.groupBy(F.col(col).alias("raw_channel"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("raw_channel", F.upper(trim_unicode(F.col("raw_channel"))).alias("channel"),
                    "n_rows"))


def column_median(df: DataFrame, col: str) -> DataFrame:
    """One-row DataFrame with the exact median of the non-null values of ``col``."""
    return quantiles(df, col, [0.5], ["median"]).select("median")


def median_value(df: DataFrame, col: str) -> float | None:
    """The exact median of ``col`` as a Python number (null when there are no values)."""
    return column_quantiles(df, {col: [0.5]})[col][0]


def impute_median(df: DataFrame, col: str, flag_col: str | None = None,
                  median: float | None = None) -> DataFrame:
    """Fill nulls of ``col`` with its exact median, applied as a literal."""
    if median is None:
        median = median_value(df, col)
    out = df
    if flag_col:
        out = out.withColumn(flag_col, F.col(col).isNull())
    if median is None:
        return out
    return out.withColumn(col, F.coalesce(F.col(col), F.lit(float(median))))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(subset))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long table (column_name, n_missing) from a single aggregate pass."""
    columns = list(columns or df.columns)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, n_missing)")


def missingness_test(df: DataFrame, targets: dict[str, Sequence[str]], alpha: float = 0.05,
                     min_side: int = 5, filled: dict[str, float | None] | None = None) -> DataFrame:
    """Do values of a target column go missing at random?

    For each target and reference column the reference values of rows where
    the target is missing are compared with those where it is present, by a
    two-sided Mann-Whitney test; ``n_missing`` and ``n_present`` count them.  A
    pair with fewer than ``min_side`` values on a side is skipped; a target with
    fewer than ``min_side`` rows on a side gets no verdict.  Equal values give
    p-value 1.  ``mcar`` is true when no p-value falls below ``alpha``.
    ``filled`` maps a reference column to the value that replaces its nulls.
    """
    pairs = F.array(*[F.struct(F.lit(target).alias("target"), F.lit(ref).alias("ref_column"),
                               F.col(target).isNull().alias("is_missing"),
                               F.coalesce(F.col(ref), F.lit((filled or {}).get(ref))).cast("double").alias("value"))
                      for target, refs in targets.items() for ref in refs])
    long = df.select(F.inline(pairs))
    by = ["target", "ref_column"]
    side_rows = long.groupBy(by).agg(
        F.count_if(F.col("is_missing")).alias("n_missing"),
        F.count_if(~F.col("is_missing")).alias("n_present"))
    vals = long.where(F.col("value").isNotNull())
    counts = vals.groupBy(*by, "value").agg(
        F.count(F.lit(1)).alias("ties"),
        F.count_if(F.col("is_missing")).alias("n_a_v"))
    ranked = midranks(counts, "value", by)
    stats = ranked.groupBy(by).agg(
        F.sum("n_a_v").alias("va"),
        F.sum(F.col("ties") - F.col("n_a_v")).alias("vb"),
        F.sum(F.col("n_a_v") * F.col("midrank")).alias("ra"),
        F.sum("tie_term").alias("tie"))
    tested = (side_rows.join(stats, on=by, how="left")
              .withColumn("ok", (F.coalesce("va", F.lit(0)) >= min_side)
                          & (F.coalesce("vb", F.lit(0)) >= min_side))
              .withColumn("u", F.when(F.col("ok"), F.col("ra") - F.col("va").cast("double") * (F.col("va") + 1) / 2.0)))
    tested = tested.withColumn(
        "p_value", F.when(F.col("ok"), F.coalesce(
            mann_whitney_p_col("u", "va", "vb", "tie", two_sided=True, exact_large=math.inf).getField("p_value"),
            F.lit(1.0))))
    verdict = tested.groupBy("target").agg(
        F.min("n_missing").alias("_nm"), F.min("n_present").alias("_np"),
        F.count("p_value").alias("_tested"),
        F.count_if(F.col("p_value") < alpha).alias("_rejects"))
    verdict = verdict.withColumn(
        "mcar", F.when((F.col("_nm") < min_side) | (F.col("_np") < min_side), F.lit(None))
        .when(F.col("_tested") == 0, F.lit(None))
        .otherwise(F.col("_rejects") == 0)).select("target", "mcar")
    return (tested.join(verdict, on="target", how="left")
            .select("target", "ref_column", F.coalesce("va", F.lit(0)).cast("bigint").alias("n_missing"),
                    F.coalesce("vb", F.lit(0)).cast("bigint").alias("n_present"), F.col("u").cast("double"),
                    F.col("p_value").cast("double"), F.col("mcar").cast("boolean")))
