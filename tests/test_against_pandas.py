"""Jobs against an independent pandas computation of the same definitions."""

import math

import numpy as np
import pandas as pd
import pytest
from salestats.plans import exploration, hypotheses, series

MEASURES = ["units", "discount", "amount", "amount_per_unit", "age", "purchase_frequency"]


def _prepared(path):
    t = pd.read_parquet(f"{path}/ticket_lines.parquet")
    v = t[(t.units > 0) & (t.amount > 0)].drop_duplicates()
    v = v.assign(channel=v.channel.str.strip().str.upper(), discount=v.discount.fillna(v.discount.median()))
    p = v[v.birth_date.notna()].copy()
    p["amount_per_unit"] = p.amount / p.units
    days = (pd.to_datetime(p.sold_at).dt.normalize() - pd.to_datetime(p.birth_date)).dt.days
    age = np.round(days / 365.25, 1)
    p["age"] = np.where((age >= 0) & (age <= 120), age, np.nan)
    freq = p[p.sold_at.notna()].groupby("customer_id").size()
    p["purchase_frequency"] = p.customer_id.map(freq).where(p.customer_id.notna())
    p.loc[p.customer_id.notna() & p.purchase_frequency.isna(), "purchase_frequency"] = 0
    return p


def _same(a, b, tol=1e-7):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= tol * max(1.0, abs(a), abs(b))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, _prepared(path)


def test_descriptions_and_correlations(spark, case):
    path, p = case
    des = {r["measure"]: r for r in exploration.describe_measures(spark, path).collect()}
    sp = {(r["col_a"], r["col_b"]): r["rho"] for r in exploration.spearman_pairs(spark, path).collect()}
    pe = {(r["col_a"], r["col_b"]): r["r"] for r in exploration.pearson_pairs(spark, path).collect()}
    for m in MEASURES:
        x = p[m].dropna()
        assert _same(des[m]["mean"], x.mean()) and _same(des[m]["std"], x.std())
        assert _same(des[m]["skew"], x.skew(), 1e-6) and _same(des[m]["p95"], x.quantile(0.95))
    for i, a in enumerate(MEASURES):
        for b in MEASURES[i + 1:]:
            sub = p[[a, b]].dropna()
            varying = sub[a].nunique() > 1 and sub[b].nunique() > 1
            assert _same(sp[(a, b)], sub[a].rank().corr(sub[b].rank()) if varying else None)
            assert _same(pe[(a, b)], sub[a].corr(sub[b]) if varying else None)


def test_histograms_match_numpy(spark, case):
    path, p = case
    hist = exploration.measure_histogram(spark, path).toPandas()
    for m in MEASURES:
        x = p[m].dropna().to_numpy()
        h = hist[hist.measure == m].sort_values("bin")
        counts, _ = np.histogram(x, bins=len(h), range=(x.min(), x.max()))
        assert np.array_equal(h.n.to_numpy(), counts)


def test_daily_autocorrelation(spark, case):
    path, _ = case
    ser = series.interpolated_daily_series(spark, path).toPandas().sort_values("day")
    e = ser.value.to_numpy() - ser.value.mean()
    acf = {r["lag"]: r["acf"] for r in series.daily_acf(spark, path).collect()}
    for k in (1, 7):
        assert _same(acf[k], float((e[:-k] * e[k:]).sum() / (e * e).sum()))


def test_channel_pairs_match_pandas_ranks(spark, case):
    path, p = case
    rows = {(r["channel_a"], r["channel_b"]): r for r in hypotheses.channel_pair_comparisons(spark, path).collect()}
    chans = sorted(p.channel.dropna().unique())
    assert len(rows) == len(chans) * (len(chans) - 1) // 2
    for (a, b), r in rows.items():
        xa, xb = p[p.channel == a].amount, p[p.channel == b].amount
        pooled = pd.concat([xa, xb]).rank()
        u = pooled.iloc[:len(xa)].sum() - len(xa) * (len(xa) + 1) / 2
        assert _same(r["u"], u) and r["n_a"] == len(xa) and r["n_b"] == len(xb)
