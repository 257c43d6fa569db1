"""Bringing a total of each group back to the group's rows, however large one group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of all rows is joined without a shuffle; there are fewer such groups than 1 / share.
HOT_SHARE = 1 / 1000


def with_group_total(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with the same ``group``; nulls are one group.

    ``df`` is read three times and should be a stored table.
    """
    totals = df.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name), F.count("*").alias("_rows"))
    least = df.count() * HOT_SHARE
    same = F.col(group).eqNullSafe(F.col("_group"))
    hot = df.join(F.broadcast(totals.where(F.col("_rows") > least)), same, "left")
    rest = hot.where("_rows is null").drop("_group", "_rows", name)
    return hot.where("_rows is not null").unionByName(
        rest.join(totals.where(F.col("_rows") <= least), same)).drop("_group", "_rows")
