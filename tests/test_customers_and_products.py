"""Returning customers, revised day totals, and products that follow their discount."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from salestats.operators.rank_tests import adjusted_p_values
from salestats.plans import customers


def test_odds_beat_the_share_of_the_weeks_before(spark, data_root):
    sales = customers.customer_lines(customers.ticket_lines(spark, f"{data_root}/sf0.1")).cache()
    rows = customers.return_odds(sales).toPandas()
    test = rows[rows.kind == "test"]
    first = sales.groupBy("customer_id").agg(F.collect_set("day").alias("days")).toPandas()
    start = max(d for days in first.days for d in days) - dt.timedelta(27)
    before = start - dt.timedelta(28)
    known = [days for days in first.days if min(days) < before]
    share = np.mean([any(before <= d < start for d in days) for days in known])
    assert len(test) >= 1000 and set(test.customer_id) == {c for c, days in zip(first.customer_id, first.days) if min(days) < start}
    actual = test.returned.astype(float)
    assert np.mean((test.probability - actual) ** 2) < 0.9 * np.mean((share - actual) ** 2)
    assert rows.probability.between(0, 1).all() and rows[rows.kind == "future"].returned.isna().all()
    last = sales.agg(F.max("day")).first()[0]
    changed = sales.where((F.col("day") < F.lit(start)) | (F.col("day") == F.lit(last)))
    again = customers.return_odds(changed).where("kind = 'test'").toPandas().set_index("customer_id").probability
    assert again.sort_index().to_numpy() == pytest.approx(test.set_index("customer_id").probability.sort_index().to_numpy(), abs=1e-6)


def test_adjusted_p_values_equal_the_definition(spark):
    p = [round(x, 3) for x in np.random.default_rng(4).beta(0.5, 2, 200)] + [None, 1.0, 0.0, 0.0]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(map(lambda v: None if v is None else float(v), p))], "i long, p_value double")
    known = sorted(x for x in p if x is not None)
    for size in (100_000, 7):
        for row in adjusted_p_values(table, ranks_per_range=size).collect():
            want = None if row["p_value"] is None else min(
                [1.0] + [x * len(known) / (k + 1) for k, x in enumerate(known) if x >= row["p_value"]])
            assert row["q_value"] == (None if want is None else pytest.approx(want))
