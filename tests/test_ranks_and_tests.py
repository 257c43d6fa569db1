import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salestats.operators import ranks, rank_tests
from salestats.operators.describe import describe, group_profile


def test_midranks_match_pandas_with_ties_and_nulls(spark):
    values = [3.0, 1.0, 2.0, 2.0, None, 5.0, 3.0, 3.0, 9.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r["x"]: r["midrank"] for r in ranks.amount_midranks(df, "x").collect()}
    s = pd.Series([v for v in values if v is not None])
    want = dict(zip(s, s.rank(method="average")))
    assert got == pytest.approx(want)


def test_two_level_prefix_sum_equals_single_window(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 500, size=3000).astype(float)
    keys = rng.integers(0, 3, size=3000)
    df = spark.createDataFrame([(int(k), float(v)) for k, v in zip(keys, vals)], "k int, x double")
    counts = ranks.value_counts(df, "x", ["k"])
    local = {(r["k"], r["x"]): r["cum"] for r in ranks.add_cumulative(counts, "x", ["k"]).collect()}
    split = {(r["k"], r["x"]): r["cum"] for r in
             ranks.add_cumulative(counts, "x", ["k"], n_buckets=16).collect()}
    whole = {r["x"]: r["cum"] for r in
             ranks.add_cumulative(ranks.value_counts(df, "x"), "x", n_buckets=16).collect()}
    assert split == local
    ordered = np.sort(vals)
    for x, c in whole.items():
        assert c == int(np.searchsorted(ordered, x, side="right"))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(size=1001).round(3)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    row = ranks.exact_quantiles(df, "x", probs, ["a", "b", "c", "d", "e"], n_buckets=8).first()
    assert [row[n] for n in "abcde"] == pytest.approx(list(np.percentile(vals, [5, 25, 50, 75, 95])))


def test_mann_whitney_u_and_law(spark):
    a, b = [1, 2, 2, 5], [2, 3, 1]
    df = spark.createDataFrame([(float(v), True) for v in a] + [(float(v), False) for v in b],
                               "v double, is_a boolean")
    r = rank_tests.mann_whitney(df, "v", F.col("is_a"), two_sided=True).first()
    assert r["u"] == pytest.approx(6.5)
    r2 = rank_tests.mann_whitney(df, "v", ~F.col("is_a"), two_sided=True).first()
    assert r["u"] + r2["u"] == pytest.approx(len(a) * len(b))
    assert r["p_value"] == pytest.approx(r2["p_value"])


def test_mann_whitney_missing_side(spark):
    df = spark.createDataFrame([(1.0, "APP"), (2.0, "APP")], "amount double, channel string")
    r = rank_tests.mann_whitney_labels(df, "amount", "channel", "APP", "WEB").first()
    assert r["status"] == "missing_side" and r["u"] is None and r["n_a"] == 2 and r["n_b"] == 0


def test_kruskal_wallis_known_answer_and_keyed_equals_separate(spark):
    groups = {"a": [1, 2, 2, 5], "b": [2, 3, 1], "c": [7, 8, 9]}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    r = rank_tests.kruskal_wallis(df, "v", "g").first()
    assert r["h"] == pytest.approx(5.922656, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.051750, abs=1e-6)
    both = df.withColumn("store", F.lit(1)).unionByName(df.withColumn("store", F.lit(2)))
    keyed = {x["store"]: x["h"] for x in rank_tests.kruskal_wallis(both, "v", "g", by=["store"]).collect()}
    assert keyed[1] == pytest.approx(r["h"]) and keyed[2] == pytest.approx(r["h"])


def test_spearman_known_answer_and_constant_column(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])],
                               "x double, y double")
    assert rank_tests.spearman(df, "x", "y").first()["rho"] == pytest.approx(0.737865, abs=1e-6)
    flat = spark.createDataFrame([(float(x), 1.0) for x in range(6)], "x double, y double")
    assert rank_tests.spearman(flat, "x", "y").first()["rho"] is None
    assert rank_tests.pearson(flat, "x", "y").first()["r"] is None


def test_describe_and_profile_known_answers(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "x double")
    d = describe(df, "x").first()
    assert d["std"] == pytest.approx(3.535534, abs=1e-6)
    assert d["skew"] == pytest.approx(1.697056, abs=1e-6)
    assert d["kurtosis"] == pytest.approx(3.152, abs=1e-3)
    assert d["p25"] == pytest.approx(2.0)
    g = group_profile(df.withColumn("k", F.lit(1)), "x", ["k"]).first()
    assert g["std"] == pytest.approx(3.162278, abs=1e-6)
    assert g["skew"] == pytest.approx(1.138420, abs=1e-6)
    assert g["kurtosis"] == pytest.approx(-0.212, abs=1e-3)
    const = describe(spark.createDataFrame([(1.0,)] * 5, "x double"), "x").first()
    assert const["skew"] == 0.0 and const["kurtosis"] == 0.0


def test_spearman_pairs_equals_each_pair_alone(spark):
    rng = np.random.default_rng(9)
    n = 400
    a = rng.integers(0, 30, n).astype(float)
    b = rng.normal(size=n).round(2)
    c = np.where(rng.random(n) < 0.2, np.nan, rng.integers(0, 5, n).astype(float))
    d = np.where(rng.random(n) < 0.1, np.nan, a + rng.normal(size=n))
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in zip(a, b, c, d)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    pairs = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d")]
    got = {(r["col_a"], r["col_b"]): (r["n"], r["rho"]) for r in rank_tests.spearman_pairs(df, pairs).collect()}
    for x, y in pairs:
        one = rank_tests.spearman(df, x, y).first()
        sub = pd.DataFrame({"x": [r[x] for r in df.collect()], "y": [r[y] for r in df.collect()]}).dropna()
        assert got[(x, y)][0] == one["n"] == len(sub)
        assert got[(x, y)][1] == pytest.approx(one["rho"], abs=1e-12)
        assert got[(x, y)][1] == pytest.approx(sub["x"].rank().corr(sub["y"].rank()), abs=1e-12)
