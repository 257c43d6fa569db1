"""Data that changes, comes out of order, is scaled or is linearly dependent."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from salestats.operators import regression as reg
from salestats.operators.describe import box_stats
from salestats.plans import exploration
from salestats.plans.prepare import distinct_valid_lines, prepared_sales
from salestats.sources.tables import TICKET_LINES_SCHEMA, ticket_lines
from salestats.streaming.daily_totals import read_daily_totals, start_daily_totals


def made_up_line(line_id, day, amount, loaded):
    # Made-up sale line for the tests.
    return (line_id, dt.datetime(2024, 1, day, 9), "POS", "001", "A", 1, 0.1, amount, line_id, 7, f"c{line_id}", "r", "Ana",
            "Soto", dt.date(1980, 5, 1), 1, loaded)


def test_stream_counts_lines_loaded_out_of_order_once(spark, tmp_path):
    late, early = dt.datetime(2024, 3, 1), dt.datetime(2024, 2, 1)
    loads = [[made_up_line(1, 1, 10.0, late)], [made_up_line(2, 1, 5.0, early)],
             [made_up_line(1, 1, 10.0, late), made_up_line(3, 1, 1.0, early)]]
    for i, rows in enumerate(loads):
        spark.createDataFrame(rows, TICKET_LINES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"src/load_{i}"))
        start_daily_totals(spark, f"{tmp_path}/src/*", f"{tmp_path}/sink", f"{tmp_path}/ck").awaitTermination()
    assert [tuple(r)[2:] for r in read_daily_totals(spark, f"{tmp_path}/sink").collect()] == [(3, 16.0)]


def test_appended_lines_renew_the_statistics(spark, tmp_path):
    loaded = dt.datetime(2024, 3, 1)
    for first, scale in ((0, 1.0), (20, 1000.0)):
        rows = [made_up_line(first + k, 1 + k, scale * (k + 1), loaded) for k in range(20)]
        spark.createDataFrame(rows, TICKET_LINES_SCHEMA).write.mode("append").parquet(f"{tmp_path}/ticket_lines.parquet")
        table = prepared_sales(spark, str(tmp_path))
        n, mean = table.agg(F.count("*"), F.avg("amount_z")).first()
        assert n == first + 20 and abs(mean) < 1e-9


def test_dependent_features(spark):
    rng = np.random.default_rng(2)
    x = pd.DataFrame({"a": rng.normal(size=200), "b": rng.normal(size=200), "d": rng.normal(size=200)})
    x["c"], x["one"] = x["a"] + x["b"], 5.0
    x["y"] = 2 + x["a"] + 3 * x["d"] + rng.normal(size=200)
    names = ["a", "b", "c", "d", "one"]
    moments = reg.moments(spark.createDataFrame(x), "y", names)
    design = np.column_stack([np.ones(200), x[names]])
    assert np.allclose(reg.solve(moments, names).coef, np.linalg.pinv(design) @ x["y"], atol=1e-6)
    found = dict(reg.vif(moments, names))
    assert found["a"] is found["b"] is found["c"] is found["one"] is None and 1 <= found["d"] < 1.2


def test_customer_and_cohort_amounts(spark, data_root):
    base = f"{data_root}/sf0.001"
    lines = ticket_lines(spark, base).where("units > 0 and amount > 0").dropDuplicates().toPandas()
    expected = lines[lines["customer_id"].notna()].groupby("customer_id")["amount"]
    got = exploration.customer_profile(spark, base).toPandas().set_index("customer_id").sort_index()
    assert (got["n"] == expected.size()).all() and np.allclose(got["median"], expected.median())
    assert np.allclose(got["std"], expected.std(ddof=0)) and got.index[got["is_walk_in"]].tolist() == ["CL000000000"]
    prepared = prepared_sales(spark, base).select("age", "amount").where("age is not null").toPandas()
    cohorts = exploration.age_cohort_box_stats(spark, base).toPandas().set_index("cohort")
    senior = prepared.loc[prepared["age"] >= 60, "amount"]
    assert cohorts.loc["Senior", "n"] == len(senior) and np.isclose(cohorts.loc["Senior", "q3"], senior.quantile(0.75))


def test_prepared_lines_are_stored_and_not_kept_in_memory(spark, data_root):
    base = f"{data_root}/sf0.001"
    table, distinct = prepared_sales(spark, base), distinct_valid_lines(spark, base)
    assert not table.storageLevel.useMemory and not table.storageLevel.useDisk
    for rows in (table, distinct):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Aggregate" not in plan


def test_box_statistics_shuffle_no_rows_by_key(spark):
    rows = spark.range(1000).selectExpr("if(id < 990, 'a', 'b') as k", "cast(if(id = 5, 9999, id % 10) as double) as v")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = box_stats(rows, "v", ["k"])
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert {r.k: (r.n, r.whisker_low, r.whisker_high, r.n_fliers) for r in got.collect()} == {
            "a": (990, 0.0, 9.0, 1), "b": (10, 0.0, 9.0, 0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_stream_keeps_counted_keys_of_a_day_together(spark, tmp_path):
    rows = [made_up_line(k, 1, 1.0, dt.datetime(2024, 3, 1 + k % 3)) for k in range(300)]
    spark.createDataFrame(rows, TICKET_LINES_SCHEMA).repartition(4).write.parquet(str(tmp_path / "src/load"))
    start_daily_totals(spark, f"{tmp_path}/src/*", f"{tmp_path}/sink", f"{tmp_path}/ck").awaitTermination()
    assert len(list((tmp_path / "sink/counted").rglob("batch_id=0/load_day=*/*.parquet"))) == 3
