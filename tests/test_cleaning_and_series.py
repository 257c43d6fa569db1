import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from salestats.operators import cleaning, derive, timeseries
from salestats.plans import prepare
from salestats.sources.tables import TICKET_LINES_SCHEMA


def _lines(spark):
    # Made-up sale lines for the test: a repeated row, channel spellings with
    # spaces and case, a missing discount, a zero unit count, a missing
    # amount, a missing and an impossible birth date, and a large amount.
    t = dt.datetime
    d = dt.date
    loaded = t(2024, 1, 10, 2, 0, 0)
    rows = [
        (1, t(2024, 1, 1, 10), "POS", "001", "A", 1, 0.10, 1000.0, 1, 10, "c1", "r1", "Ana", "Muñoz", d(1960, 1, 1), 2),
        (1, t(2024, 1, 1, 10), "POS", "001", "A", 1, 0.10, 1000.0, 1, 10, "c1", "r1", "Ana", "Muñoz", d(1960, 1, 1), 2),
        (2, t(2024, 1, 1, 10), " pos ", "001", "A", 1, 0.10, 1000.0, 1, 10, "c1", "r1", "Ana", "Muñoz", d(1960, 1, 1), 2),
        (3, t(2024, 1, 2, 11), "WEB", "002", "B", 2, None, 3000.0, 2, 20, "c2", "r2", "Luis", "Peña", d(1990, 6, 15), 1),
        (4, t(2024, 1, 2, 12), "APP", "002", "B", 0, 0.20, 3000.0, 3, 20, "c2", "r2", "Luis", "Peña", d(1990, 6, 15), 1),
        (5, t(2024, 1, 2, 13), "APP", "002", "B", 1, 0.20, None, 4, 20, "c2", "r2", "Luis", "Peña", d(1990, 6, 15), 1),
        (6, t(2024, 1, 5, 9), "APP", "003", "C", 1, 0.30, 2000.0, 5, 20, "c3", "r3", "Eva", "Ríos", None, 2),
        (7, t(2024, 1, 5, 9, 30), "APP", "003", "C", 1, 0.20, 2500.0, 6, 20, "c4", "r4", "Sol", "Díaz", d(1850, 1, 1), 2),
        (8, t(2024, 1, 5, 18), "CCT", "004", "D", 1, 0.40, 90000.0, 7, 30, "c2", "r2", "Luis", "Peña", d(1990, 6, 15), 1),
        (9, t(2024, 1, 6, 8), " Pos\t", "001", "A", 1, 0.25, 1500.0, 8, 10, None, "r5", "Noa", "Soto", d(2000, 1, 1), 1),
    ]
    return spark.createDataFrame([r + (loaded,) for r in rows], TICKET_LINES_SCHEMA)


def test_valid_dedup_and_channel(spark):
    lines = _lines(spark)
    valid = cleaning.valid_rows(lines)
    assert valid.count() == 8
    assert cleaning.dedup_rows(valid).count() == 7
    channels = {r["channel"] for r in prepare.clean_sales(lines).collect()}
    assert channels == {"POS", "WEB", "APP", "CCT"}
    copies = {r["line_id"]: r["copies"] for r in cleaning.count_copies(lines).collect()}
    assert copies[1] == 2 and sum(copies.values()) == lines.count()


def test_prepared_rows_follow_the_steps(spark):
    prep = prepare.prepare_sales(_lines(spark), persist=False)
    rows = {r["line_id"]: r for r in prep.table.collect()}
    assert sorted(rows) == [1, 2, 3, 7, 8, 9]
    # The median of the valid distinct discounts (0.10, 0.10, 0.20, 0.25, 0.30, 0.40) fills line 3.
    assert rows[3]["discount"] == pytest.approx(0.225)
    assert rows[3]["amount_per_unit"] == pytest.approx(1500.0)
    assert rows[1]["age"] == pytest.approx(64.0)
    assert rows[7]["age"] is None
    assert rows[9]["purchase_frequency"] is None
    assert rows[8]["purchase_frequency"] == 2
    assert rows[8]["is_outlier"] is True and rows[1]["is_outlier"] is False
    z = [r["amount_z"] for r in rows.values()]
    assert np.mean(z) == pytest.approx(0.0, abs=1e-12)


def test_missingness_guards(spark):
    df = spark.createDataFrame([(float(i), None if i < 3 else 1.0) for i in range(20)], "ref double, target double")
    out = cleaning.missingness_test(df, {"target": ["ref"]}).first()
    assert out["n_missing"] == 3 and out["u"] is None and out["mcar"] is None


def test_calendar_fill_and_linear_interpolation(spark):
    rows = [(dt.datetime(2024, 1, 1, 9), 2000.0), (dt.datetime(2024, 1, 2, 9), 3000.0),
            (dt.datetime(2024, 1, 5, 9), 92500.0), (dt.datetime(2024, 1, 6, 9), 1500.0)]
    df = spark.createDataFrame(rows, "sold_at timestamp_ntz, amount double")
    series = {r["day"].day: (r["value"], r["is_filled"]) for r in timeseries.daily_series(df).collect()}
    assert len(series) == 6
    assert series[3][0] == pytest.approx(32833.333333, abs=1e-5) and series[3][1]
    assert series[4][0] == pytest.approx(62666.666667, abs=1e-5)
    assert series[5] == (92500.0, False)


def test_age_rounds_half_even_and_bounds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0), dt.date(2024, 1, 2)),
                                (dt.datetime(2024, 1, 1, 0), dt.date(1850, 1, 1))],
                               "sold_at timestamp_ntz, birth_date date")
    ages = [r["age"] for r in derive.with_age(df).collect()]
    # One day before birth rounds to -0.0, which is not below 0, so it is kept.
    assert ages[0] == 0.0 and ages[1] is None
    halves = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0), dt.date(2024, 1, 1) - dt.timedelta(days=d))
                                    for d in (18, 55)], "sold_at timestamp_ntz, birth_date date")
    got = [r["age"] for r in derive.with_age(halves).orderBy("birth_date", ascending=False)
           .select(F.col("age")).collect()]
    assert got == [float(np.round(18 / 365.25, 1)), float(np.round(55 / 365.25, 1))]
