"""Repeatable sampling and exact random splits without sorting a whole table.

Every row gets a 64-bit hash of a seed, a purpose tag and its own columns,
so the draw depends on neither partitioning nor row order; the purpose tag
makes draws for different uses independent.  Taking the rows with the k
smallest hashes is a uniform draw of k rows without replacement.

* Per key, a cheap filter keeps each row with probability a little above
  k/n, so that only about k rows per key are ranked; a key that falls short
  (rare) is redone with all its rows, so the result is always exact.
* For a whole-table split with k = 0.7·n, the k-th smallest hash is found by
  a radix search over the hash bits: each pass counts rows per 16-bit digit
  (a bounded histogram) within the prefix found so far.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salestats.functions.expressions import hash_key
from salestats.operators.keys import BROADCAST_KEYS_LIMIT, keyed_join


def _row_hashes(df: DataFrame, seed: int, purpose: str, cols: Sequence[str] | None):
    cols = list(cols or df.columns)
    h = hash_key(seed, purpose, *cols)
    tie = hash_key(seed, purpose + "/tie", *cols)
    return h, tie


def _uniform_from(h: Column) -> Column:
    bits = F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_per_key(df: DataFrame, by: Sequence[str], k: int, seed: int = 42,
                   purpose: str = "sample", id_cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly min(k, n) rows of each key, uniformly without replacement, repeatably."""
    by = list(by)
    h, tie = _row_hashes(df, seed, purpose, id_cols)
    rows = df.withColumn("_h", h).withColumn("_tie", tie).withColumn("_u", _uniform_from(F.col("_h")))
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    margin = float(k) + 6.0 * math.sqrt(k) + 20.0
    sizes = sizes.withColumn("_t", F.least(F.lit(1.0), F.try_divide(F.lit(margin), F.col("_n"))))
    # Few keys go to the rows, which then need no shuffle.
    few = not by or sizes.count() <= BROADCAST_KEYS_LIMIT
    joined = keyed_join(rows, F.broadcast(sizes) if few else sizes, by)
    cand = joined.where(F.col("_u") < F.col("_t"))
    counts = cand.groupBy(*by).agg(F.count(F.lit(1)).alias("_c"))
    short = (sizes.join(counts, on=by, how="left") if by else sizes.crossJoin(counts)).where(
        F.coalesce(F.col("_c"), F.lit(0)) < F.least(F.col("_n"), F.lit(k)))
    if not short.isEmpty():
        if by:
            redo = joined.join(short.select(*by), on=by, how="left_semi")
            cand = cand.join(short.select(*by), on=by, how="left_anti").unionByName(redo)
        else:
            cand = joined
    w = Window.partitionBy(*by).orderBy("_h", "_tie")
    return (cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .drop("_h", "_tie", "_u", "_n", "_t", "_r"))


def _kth_smallest(hashed: DataFrame, k: int, local_limit: int = 200_000) -> tuple[int, int] | None:
    """(hash, tie) of the k-th smallest row (1-based) by the pair (_h, _tie)."""
    prefix_mask = 0
    prefix_val = 0
    below = 0
    shift = 48
    current = hashed
    while True:
        digit = F.shiftright(F.col("_h"), shift).bitwiseAND(F.lit(0xFFFF))
        if shift == 48:
            # Order signed hashes: flip the sign bit of the top digit.
            digit = digit.bitwiseXOR(F.lit(0x8000))
        hist = {r["d"]: r["c"] for r in current.groupBy(digit.alias("d")).agg(
            F.count(F.lit(1)).alias("c")).collect()}
        running = below
        chosen = None
        for d in sorted(hist):
            if running + hist[d] >= k:
                chosen = d
                break
            running += hist[d]
        if chosen is None:
            return None
        below = running
        raw = chosen ^ 0x8000 if shift == 48 else chosen
        prefix_val |= raw << shift
        prefix_mask |= 0xFFFF << shift
        mask = prefix_mask - (1 << 64) if prefix_mask >= (1 << 63) else prefix_mask
        val = prefix_val - (1 << 64) if prefix_val >= (1 << 63) else prefix_val
        current = hashed.where(F.col("_h").bitwiseAND(F.lit(mask)) == F.lit(val))
        if hist[chosen] <= local_limit or shift == 0:
            w = Window.orderBy("_h", "_tie")
            row = (current.select("_h", "_tie").withColumn("_r", F.row_number().over(w))
                   .where(F.col("_r") == k - below).first())
            return (row["_h"], row["_tie"]) if row else None
        shift -= 16


def exact_split(df: DataFrame, share: float, seed: int = 42, purpose: str = "split",
                id_cols: Sequence[str] | None = None, flag: str = "is_train") -> DataFrame:
    """Mark exactly floor(share·n) rows, chosen uniformly and repeatably, with ``flag``."""
    h, tie = _row_hashes(df, seed, purpose, id_cols)
    hashed = df.withColumn("_h", h).withColumn("_tie", tie)
    n = hashed.count()
    k = int(math.floor(share * n))
    if k <= 0:
        return hashed.withColumn(flag, F.lit(False)).drop("_h", "_tie")
    if k >= n:
        return hashed.withColumn(flag, F.lit(True)).drop("_h", "_tie")
    th, tt = _kth_smallest(hashed, k)
    chosen = (F.col("_h") < F.lit(th)) | ((F.col("_h") == F.lit(th)) & (F.col("_tie") <= F.lit(tt)))
    return hashed.withColumn(flag, chosen).drop("_h", "_tie")
