"""Forecasts and unusual days of stores, baskets, current lines and the analysis of export files."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from salestats.operators import timeseries as ts
from salestats.plans import baskets, export_run, prepare, store_days

START = dt.date(2024, 1, 1)


def _daily(spark, amounts):
    # Made-up daily amounts per store; None is a day without sales.
    return spark.createDataFrame([(s, START + dt.timedelta(d), float(v)) for s, values in amounts.items()
                                  for d, v in enumerate(values) if v is not None],
                                 "store_id bigint, day date, total_amount double")


def test_forecast_ignores_what_comes_later_and_beats_repetition(spark, data_root):
    daily = ts.daily_totals(prepare.prepared_sales(spark, f"{data_root}/sf0.01"), ["store_id"]).select(
        "store_id", "day", "total_amount").toPandas()
    rows = store_days.store_sales_forecast(spark, f"{data_root}/sf0.01").toPandas()
    since = rows.day.min()
    past = daily[daily.day < since]
    assert len(rows) == 56 * past.store_id.nunique() and rows.forecast.min() >= 0 and rows.forecast.notna().all()
    assert rows[rows.kind == "future"].actual.isna().all()
    naive, ours = [], []
    for store, group in past.sort_values("day").groupby("store_id"):
        last = {day.weekday(): amount for day, amount in zip(group.day, group.total_amount)}
        for row in rows[(rows.store_id == store) & rows.actual.notna()].itertuples():
            naive.append(abs(row.actual - last.get(row.day.weekday(), group.total_amount.iloc[-1])))
            ours.append(abs(row.actual - row.forecast))
    assert np.mean(ours) < np.mean(naive)

    values = [100 + 50 * (d % 7 == 5) for d in range(90)]
    same = [store_days.forecast_days(_daily(spark, {1: v, 2: values, 3: [None] * 80 + [5] * 10})).where(
        "kind = 'test'").orderBy("store_id", "day").collect() for v in (values, values[:62] + [999] * 28)]
    assert [(r.store_id, r.forecast) for r in same[0]] == [(r.store_id, r.forecast) for r in same[1]]
    assert {r.store_id for r in same[0]} == {1, 2}
    assert all(r.forecast == pytest.approx(r.actual) for r in same[0])


def test_unusual_day_is_found_in_its_store_only(spark):
    rng = np.random.default_rng(1)
    usual = 1000 + 200 * (np.arange(140) % 7 == 5) + rng.normal(0, 10, 140)
    odd = usual.copy()
    odd[70] += 900
    odd = list(odd)
    odd[30] = None
    daily = _daily(spark, {1: usual, 2: odd, 3: usual[:104]}).withColumn("n_lines", F.lit(1))
    series = ts.interpolate(ts.calendar_fill(daily, ["store_id"]), ["store_id"])
    rows = store_days.flag_unusual_days(series).toPandas().sort_values(["store_id", "day"])
    two = rows[rows.store_id == 2].reset_index(drop=True)
    assert two.is_unusual[70] and two.is_filled[30] and two.is_unusual[30] is not None and not two.is_unusual[30]
    assert np.allclose(two.observed, two.expected + two.resid)
    assert rows[rows.store_id == 3].is_unusual.isna().all() and len(rows[rows.store_id == 3]) == 104
    alone = store_days.flag_unusual_days(series.where("store_id = 1")).toPandas().sort_values("day")
    assert list(alone.is_unusual) == list(rows[rows.store_id == 1].is_unusual)


def test_a_basket_of_many_products_gives_every_pair(spark):
    n = 2 * baskets.BLOCK + 1
    lines = spark.range(n).selectExpr("1L as receipt_id", "lpad(id, 5, '0') as sku").unionByName(
        spark.createDataFrame([(2, "00000"), (2, "00001"), (2, "00001"), (3, "x"), (None, "x")],
                              "receipt_id bigint, sku string"))
    pairs = baskets.basket_pairs(lines)
    assert pairs.count() == pairs.where("sku_a < sku_b").count() == n * (n - 1) // 2
    first = pairs.where("sku_a = '00000' and sku_b = '00001'").first()
    assert (first.n_both, first.support, first.lift) == (2, pytest.approx(2 / 3), pytest.approx(1.5))


def test_preparation_report_follows_the_table(spark, data_root):
    base = f"{data_root}/odd"
    report = {(r.section, r.subject, r.metric): r.value for r in prepare.preparation_report(spark, base).collect()}
    assert report["rows", "prepared", "n"] == prepare.prepared_sales(spark, base).count()
    assert report["rows", "loaded", "n"] >= report["rows", "valid", "n"] >= report["rows", "distinct", "n"]
    assert report["rows", "distinct", "n"] - report["missing", "birth_date", "n_missing"] == report["rows", "prepared", "n"]
    assert ("outliers", "any", "pct_outliers") in report and ("scaling", "age", "scale") in report


def test_verdicts_on_export_files(spark, data_root, tmp_path):
    rows = {r.test: r for r in export_run.export_analysis_run(spark, f"{data_root}/sf0.001").collect()}
    assert set(rows) == set(export_run.TESTS)
    assert rows["store_amount_kruskal"].verdict == (rows["store_amount_kruskal"].p_value < 0.05)
