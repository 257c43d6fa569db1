"""How customers come back: retention by month, and their odds of buying again soon."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.plans.current_lines import latest_versions
from salestats.plans.exploration import WALK_IN_CUSTOMER
from salestats.session import stored
from salestats.sources.tables import ticket_lines

#: Days ahead for which a return is predicted.
HORIZON = 28
FEATURES = ["frequency", "recency", "tenure", "recent", "rate", "silence"]


def customer_lines(lines: DataFrame) -> DataFrame:
    """Sale date, customer and amount of the current lines of registered customers with positive units and amount."""
    rows = latest_versions(lines, ["sold_at", "customer_id", "units", "amount"])
    return rows.where((F.col("units") > 0) & (F.col("amount") > 0) & ~F.isnan("amount") & F.col("sold_at").isNotNull()
                      & (F.col("customer_id") != WALK_IN_CUSTOMER)).select(
        F.to_date("sold_at").alias("day"), "customer_id", "amount")


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """Customers of each first month who are active in the months after, with their amount; quiet months included."""
    months = sales.groupBy("customer_id", F.trunc("day", "month").alias("month")).agg(F.sum("amount").alias("amount"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("bigint")
    active = months.join(first, "customer_id").groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").alias("n_active"), F.sum("amount").alias("amount"))
    size = active.where("months_since = 0").select("cohort", F.col("n_active").alias("n_customers"))
    last = months.agg(F.max("month").alias("last"))
    grid = size.crossJoin(F.broadcast(last)).select(
        "cohort", "n_customers", F.explode(F.expr("sequence(0L, cast(months_between(last, cohort) as bigint))")).alias("months_since"))
    return grid.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "n_customers", F.coalesce("n_active", F.lit(0)).alias("n_active"),
        (F.coalesce("n_active", F.lit(0)) / F.col("n_customers")).alias("retention"), F.coalesce("amount", F.lit(0.0)).alias("amount"))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the customers won in each month who come back in later months, and what they spend."""
    return retention_by_cohort(customer_lines(ticket_lines(spark, base_dir)))


def _habits(days: DataFrame, origin) -> DataFrame:
    """Each customer's buying habits before a date, and whether they buy in the weeks from it."""
    before = F.col("day") < F.lit(origin)
    ago = F.datediff(F.lit(origin), F.col("day"))
    known = days.groupBy("customer_id").agg(
        F.count_if(before).alias("n"), F.min(F.when(before, ago)).alias("last"), F.max(F.when(before, ago)).alias("first"),
        F.count_if(before & (ago <= 2 * HORIZON)).alias("n_recent"),
        F.bool_or(~before & (ago > -HORIZON)).alias("returned")).where("n > 0")
    rate = F.log(F.col("n") / (F.col("first") + HORIZON))
    return known.select("customer_id", "returned", F.log1p("n").alias("frequency"), F.log1p("last").alias("recency"),
                        F.log1p("first").alias("tenure"), F.log1p("n_recent").alias("recent"), rate.alias("rate"),
                        (F.col("last") * F.exp(rate)).alias("silence"))


def return_odds(sales: DataFrame) -> DataFrame:
    """Probability that each customer buys in the last ``HORIZON`` days (kind test) and in as many days to come (future).

    Each prediction comes from a logistic regression that learned from the
    period just before it, so test probabilities use no sale of the test period.
    Where everyone or no one came back in that period, their share is the answer.
    """
    # Both regressions read the days, and each reads its examples, many times.
    days = stored(sales.select("customer_id", "day").distinct(), "customer-days")
    ends = days.agg(F.date_sub(F.max("day"), 2 * HORIZON - 1), F.date_sub(F.max("day"), HORIZON - 1), F.date_add(F.max("day"), 1)).first()
    assembler, parts = VectorAssembler(inputCols=FEATURES, outputCol="features"), []
    for kind, learn_at, predict_at in (("test", ends[0], ends[1]), ("future", ends[1], ends[2])):
        rows = _habits(days, predict_at)
        returned = F.col("returned") if kind == "test" else F.lit(None).cast("boolean")
        habits = stored(_habits(days.where(F.col("day") < F.lit(predict_at)), learn_at), "customer-habits")
        past = assembler.transform(habits).select("features", F.col("returned").cast("double").alias("label"))
        share = past.agg(F.avg("label")).first()[0]
        if share in (None, 0.0, 1.0):
            probability = F.lit(share or 0.0)
        else:
            model = LogisticRegression(regParam=1e-4, maxIter=50).fit(past)
            rows = model.transform(assembler.transform(rows))
            probability = vector_to_array("probability")[1]
        parts.append(rows.select("customer_id", F.lit(kind).alias("kind"), probability.alias("probability"), returned.alias("returned")))
    return parts[0].unionByName(parts[1])


def customer_return_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every customer is to buy again within four weeks, proved on the last four."""
    return return_odds(customer_lines(ticket_lines(spark, base_dir)))


# Reference SQL (DuckDB) for the retention.
RETENTION_SQL = f"""
WITH l AS (SELECT * FROM (SELECT DISTINCT line_id, loaded_at, sold_at, customer_id, units, amount FROM ticket_lines)
           QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1),
s AS (SELECT customer_id, CAST(date_trunc('month', sold_at) AS DATE) AS m, amount FROM l
      WHERE units > 0 AND amount > 0 AND NOT isnan(amount) AND sold_at IS NOT NULL AND customer_id <> '{WALK_IN_CUSTOMER}'),
c AS (SELECT customer_id, min(m) AS cohort FROM s GROUP BY 1),
g AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1),
a AS (SELECT cohort, datediff('month', cohort, m) AS k, count(DISTINCT customer_id) AS na, sum(amount) AS amount
      FROM s JOIN c USING (customer_id) GROUP BY 1, 2),
t AS (SELECT cohort, n, unnest(range(datediff('month', cohort, (SELECT max(m) FROM s)) + 1)) AS k FROM g)
SELECT cohort, k, n, coalesce(na, 0), coalesce(na, 0) / n, coalesce(amount, 0.0) FROM t LEFT JOIN a USING (cohort, k)
"""
