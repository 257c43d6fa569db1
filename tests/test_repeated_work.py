"""Work that is done once, and rows that stay where they are."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from salestats.operators import cleaning
from salestats.operators.regression import cross_products
from salestats.operators.sampling import sample_per_key
from salestats.plans import prepare
from salestats.plans.customers import return_odds
from salestats.plans.model import amount_model
from salestats.sources.tables import TICKET_LINES_SCHEMA


@pytest.mark.parametrize("limit", [cleaning.REPEATED_KEYS_LIMIT, 0])
def test_distinct_rows_compares_whole_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(cleaning, "REPEATED_KEYS_LIMIT", limit)
    rows = [(1, "a", 1.0), (1, "a", 1.0), (1, "a", 2.0), (None, "a", 1.0), (None, "a", 1.0), (2, None, None), (3, "b", 0.5)]
    got = cleaning.distinct_rows(spark.createDataFrame(rows, "id long, k string, v double"), ["id", "k"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(set(rows), key=str)


def test_samples_of_few_keys_shuffle_no_rows_to_find_their_size(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), "id")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sample_per_key(rows, ["k"], 20)
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert {r["k"]: r["count"] for r in got.groupBy("k").count().collect()} == {0: 20, 1: 20, 2: 20}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_cross_products_leave_nulls_out(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (3.0, None), (None, 5.0), (-2.0, 4.0)], "a double, b double").repartition(3)
    assert np.allclose(cross_products(rows, [F.col("a"), F.col("b")]), [[14.0, -6.0], [-6.0, 45.0]])
    assert not cross_products(rows.where("a > 9"), [F.col("a")]).any()


def test_return_odds_read_the_sales_once(spark):
    # Made-up sales: customer i buys every i + 1 days.
    sales = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=d), f"c{i}", 1.0) for i in range(60)
                                   for d in range(0, 200, i + 1)], "day date, customer_id string, amount double")
    odds = return_odds(sales)
    assert odds.inputFiles() and "ExistingRDD" not in odds._jdf.queryExecution().executedPlan().toString()
    assert odds.count() == 120


@pytest.mark.parametrize("per_slice", [4, 1000])
def test_lines_meet_their_customers_counts_without_a_shuffle(spark, monkeypatch, tmp_path, per_slice):
    # Made-up lines: customer i has i lines and one without a sale time; two lines have no customer.
    day = dt.datetime(2024, 5, 1)
    customers = [f"c{i}" for i in range(12) for _ in range(i + 1)] + [None, None]
    lines = [(n, None if c != customers[n - 1] and c else day, "WEB", "s", "p", 1, 0.1, 10.0, n, 1, c, None, None, None,
              dt.date(1980, 1, 1), 1, day) for n, c in enumerate(customers)]
    spark.createDataFrame(lines + lines[:5], TICKET_LINES_SCHEMA).write.parquet(str(tmp_path / "ticket_lines.parquet"))
    plans = []

    def recorded(parts, purpose, *args, **options):
        plans.extend(part._jdf.queryExecution().executedPlan().toString() for part in parts)
        return stored_parts(parts, purpose, *args, **options)

    stored_parts, limit = prepare.stored_parts, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(prepare, "stored_parts", recorded)
    monkeypatch.setattr(prepare, "CUSTOMERS_PER_SLICE", per_slice)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = prepare.prepared_sales(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plans and not any("SortMergeJoin" in plan for plan in plans)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert sorted((r.line_id, r.purchase_frequency) for r in table.collect()) == [
        (n, int(c[1:]) if c else None) for n, c in enumerate(customers)]
    assert prepare.distinct_valid_lines(spark, str(tmp_path)).columns == TICKET_LINES_SCHEMA.fieldNames()
