"""How the totals of past sale days change while late lines and corrections are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestats.sources.tables import ticket_lines


def day_totals_by_load(lines: DataFrame) -> DataFrame:
    """For each sale day and load date that occur together, the day's total as known at the end of that load date.

    A line counts from the load that brings it until one that replaces it.  So
    each version adds its amount to its day and is taken back on the next
    version's load date, and a running sum over load dates gives every state.
    """
    version = F.max_by(F.struct("sold_at", "units", "amount"), "loaded_at").alias("v")
    versions = lines.groupBy("line_id", F.to_date("loaded_at").alias("load_date")).agg(version)
    replaced = F.lead("load_date").over(Window.partitionBy("line_id").orderBy("load_date"))
    valid = versions.withColumn("replaced", replaced).select(F.to_date("v.sold_at").alias("day"), "v.*", "load_date", "replaced").where(
        (F.col("units") > 0) & (F.col("amount") > 0) & ~F.isnan("amount") & F.col("day").isNotNull())
    changes = valid.select("day", F.inline(F.array(
        F.struct("load_date", "amount", F.lit(1).alias("lines")),
        F.struct(F.col("replaced").alias("load_date"), (-F.col("amount")).alias("amount"), F.lit(-1).alias("lines"))))).where(
        "load_date is not null").groupBy("day", "load_date").agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))
    pairs = lines.where("sold_at is not null").select(
        F.to_date("sold_at").alias("day"), F.to_date("loaded_at").alias("load_date"), F.lit(True).alias("asked")).distinct()
    day = Window.partitionBy("day")
    so_far = day.orderBy("load_date")

    def total(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    def amount(window) -> Column:  # without lines nothing is left, not even a rounding error
        return F.when(total("lines", window) == 0, F.lit(0.0)).otherwise(total("amount", window))

    states = pairs.join(changes, ["day", "load_date"], "full").select(
        "day", "load_date", "asked", amount(so_far).alias("known_amount"), total("lines", so_far).alias("known_lines"),
        amount(day).alias("final_amount")).where("asked")
    return states.select("day", "load_date", F.datediff("load_date", "day").cast("bigint").alias("lag_days"), "known_amount",
                         "known_lines", "final_amount", F.try_divide("known_amount", "final_amount").alias("completeness"))


def day_total_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale day's total at the end of every load date that touched it."""
    return day_totals_by_load(ticket_lines(spark, base_dir))


# Reference SQL (DuckDB): the state at every load date, recomputed from all rows loaded until then.
REVISIONS_SQL = """
WITH d AS (SELECT DISTINCT line_id, loaded_at, sold_at, units, amount, CAST(loaded_at AS DATE) AS ld FROM ticket_lines),
p AS (SELECT DISTINCT CAST(sold_at AS DATE) AS day, ld FROM d WHERE sold_at IS NOT NULL),
s AS (SELECT q.ld, d.* EXCLUDE (ld) FROM (SELECT DISTINCT ld FROM p) q JOIN d ON d.ld <= q.ld
      QUALIFY row_number() OVER (PARTITION BY q.ld, line_id ORDER BY loaded_at DESC) = 1),
t AS (SELECT ld, CAST(sold_at AS DATE) AS day, sum(amount) AS a, count(*) AS n FROM s
      WHERE units > 0 AND amount > 0 AND NOT isnan(amount) GROUP BY 1, 2),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
f AS (SELECT CAST(sold_at AS DATE) AS day, sum(amount) AS a FROM l WHERE units > 0 AND amount > 0 AND NOT isnan(amount) GROUP BY 1)
SELECT p.day, p.ld, datediff('day', p.day, p.ld), coalesce(t.a, 0.0), coalesce(t.n, 0), coalesce(f.a, 0.0), coalesce(t.a, 0.0) / nullif(f.a, 0)
FROM p LEFT JOIN t ON t.day = p.day AND t.ld = p.ld LEFT JOIN f ON f.day = p.day
"""
