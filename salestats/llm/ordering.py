"""Gapless positions in a global sort order, without sorting in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000


def key_ranges(df: DataFrame, key: str, ranges: int) -> Column:
    """Number of the range, 0 to ranges - 1 at most, that a row's whole-number key falls into.

    The limits are approximate quantiles written into the expression, so that a
    task that runs again puts each row where it was.
    """
    limits = df.approxQuantile(key, [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    limits = sorted({int(x) for x in limits})
    if not limits:
        return F.lit(0)
    return F.expr(f"size(filter(array({', '.join(f'{x}L' for x in limits)}), x -> x < {key}))")


def with_position(df: DataFrame, key: str, ties: list[str], weight: Column, name: str,
                  rows_per_range: int = ROWS_PER_RANGE) -> tuple[DataFrame, int]:
    """Add the sum of ``weight`` over all rows before each one, and return the total too.

    Rows are ordered by ``key`` (a long, not null) and then ``ties``.  ``df``
    is read several times and should be a stored table with few columns.
    """
    spark = df.sparkSession
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_weight", weight)
    ranged = ranged.withColumn("_range", key_ranges(df, key, max(least, -(-df.count() // rows_per_range))))
    sums = sorted((r[0], r[1]) for r in ranged.groupBy("_range").agg(F.sum("_weight")).collect())
    before = dict(zip((k for k, _ in sums), accumulate([0, *(n for _, n in sums)])))
    order = Window.partitionBy("_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.lit(0).cast("long") if not before else F.element_at(
        F.expr("map(" + ", ".join(f"{k}, {n}L" for k, n in before.items()) + ")"), F.col("_range"))
    positioned = ranged.withColumn(name, starts + F.sum("_weight").over(order) - F.col("_weight"))
    return positioned.drop("_weight", "_range"), sum(n for _, n in sums)
