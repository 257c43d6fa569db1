"""Scatter tables from all rows, regression diagnostics against NumPy, and tables without usable lines."""

import numpy as np
import pytest

from salestats.operators.describe import binned_points
from salestats.plans import hypotheses, model, prepare
from salestats.sources.tables import TICKET_LINES_SCHEMA


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def data_root():
    import os
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="module")
def fitted(spark, base):
    m = model.amount_model(spark, base)
    rows = m.residuals.toPandas()
    train = rows[rows.is_train]
    x = np.column_stack([np.ones(len(train)), train[m.features].to_numpy(float)])
    coef = np.linalg.lstsq(x, train.target.to_numpy(), rcond=None)[0]
    return m, rows, x, train.target.to_numpy(), coef


def test_points_count_every_row_in_its_bin(spark):
    random = np.random.default_rng(2)
    x, y = random.normal(size=500), random.exponential(size=500)
    table = spark.createDataFrame([*zip(x.tolist(), y.tolist()), (None, 1.0)], "x double, y double")
    got = {(r["x_bin"], r["y_bin"]): r["n"] for r in binned_points(table, "x", "y", 20).collect()}
    want, _, _ = np.histogram2d(x, y, 20)
    assert got == {(a, b): want[a, b] for a, b in zip(*np.nonzero(want))}
    one = binned_points(spark.createDataFrame([(3.0, 1.0), (3.0, 2.0)], "x double, y double"), "x", "y", 4).orderBy("y_bin").collect()
    assert [tuple(r) for r in one] == [(0, 0, 3.0, 1.125, 1), (0, 3, 3.0, 1.875, 1)]


def test_diagnostic_points_add_up_to_the_split(spark, base, fitted):
    _, rows, *_ = fitted
    points = model.diagnostic_points(spark, base).toPandas()
    counts = points.groupby("plot").n.sum()
    assert counts["residual_fitted"] == rows.is_train.sum() and counts["predicted_actual"] == (~rows.is_train).sum()
    actual = points[points["plot"] == "predicted_actual"]
    assert (actual.line_y == actual.x_mid).all() and points.x_bin.between(0, 199).all() and points.y_bin.between(0, 199).all()


def test_discount_points_lie_under_the_tested_line(spark, base):
    points = hypotheses.discount_units_scatter(spark, base).toPandas()
    effect = hypotheses.discount_units_effect(spark, base).first()
    assert points.n_lines.sum() == effect["n"]
    want = effect["intercept"] + effect["slope"] * points.discount_pct / 100
    assert points.fitted_units.to_numpy() == pytest.approx(want.to_numpy())


def test_fit_and_errors_equal_numpy(spark, base, fitted):
    m, rows, x, y, coef = fitted
    got = {r["term"]: r["coef"] for r in model.ols_coefficients(spark, base).collect()}
    assert [got[name] for name in m.features] == pytest.approx(coef[1:], rel=1e-6, abs=1e-6)
    residual = y - x @ coef
    n, k = x.shape
    r2 = 1 - (residual ** 2).sum() / ((y - y.mean()) ** 2).sum()
    stats = model.ols_fit_stats(spark, base).first()
    likelihood = -n / 2 * (np.log(2 * np.pi * (residual ** 2).mean()) + 1)
    assert stats["r2"] == pytest.approx(r2) and stats["adj_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - k))
    assert stats["aic"] == pytest.approx(2 * k - 2 * likelihood) and stats["bic"] == pytest.approx(k * np.log(n) - 2 * likelihood)
    test = rows[~rows.is_train]
    error = test.target - np.column_stack([np.ones(len(test)), test[m.features].to_numpy(float)]) @ coef
    held = model.holdout_errors(spark, base).first()
    assert held["rmse"] == pytest.approx(np.sqrt((error ** 2).mean())) and held["mae"] == pytest.approx(np.abs(error).mean())


def test_breusch_pagan_and_reset_equal_auxiliary_regressions(spark, base, fitted):
    _, _, x, y, coef = fitted
    residual, n, k = y - x @ coef, *x.shape

    def left(design, target):
        return ((target - design @ np.linalg.lstsq(design, target, rcond=None)[0]) ** 2).sum()

    squared = residual ** 2
    lm = n * (1 - left(x, squared) / ((squared - squared.mean()) ** 2).sum())
    assert model.breusch_pagan(spark, base).first()["lm"] == pytest.approx(lm, rel=1e-6)
    fitted_values = x @ coef
    more = left(np.column_stack([x, (fitted_values / fitted_values.std()) ** 2]), y)
    f = ((residual ** 2).sum() - more) / (more / (n - k - 1))
    assert model.ramsey_reset(spark, base).first()["f_stat"] == pytest.approx(f, rel=1e-4)


def test_preparation_reports_a_table_without_usable_lines(spark, tmp_path):
    spark.createDataFrame([], TICKET_LINES_SCHEMA).write.parquet(str(tmp_path / "ticket_lines.parquet"))
    rows = prepare.outlier_report(spark, str(tmp_path)).collect()
    assert sorted((r["measure"], r["n_outliers"], r["pct_outliers"]) for r in rows) == [
        ("amount", 0, None), ("any", 0, None), ("discount", 0, None)]
    assert prepare.prepare_sales_table(spark, str(tmp_path)).count() == 0
    assert prepare.preparation_report(spark, str(tmp_path)).count() > 0
