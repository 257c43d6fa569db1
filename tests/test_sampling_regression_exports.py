import datetime as dt

import numpy as np
import pytest

from salestats.operators import regression as reg
from salestats.operators.sampling import exact_split, sample_per_key


def test_sample_per_key_is_exact_and_repeatable(spark):
    rows = [(k, i, float(i)) for k, n in ((1, 3), (2, 50), (3, 400)) for i in range(n)]
    df = spark.createDataFrame(rows, "k int, id int, v double")
    s1 = sample_per_key(df, ["k"], 20, seed=7, purpose="t", id_cols=["k", "id"])
    counts = {r["k"]: r["count"] for r in s1.groupBy("k").count().collect()}
    assert counts == {1: 3, 2: 20, 3: 20}
    s2 = sample_per_key(df.repartition(7), ["k"], 20, seed=7, purpose="t", id_cols=["k", "id"])
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    s3 = sample_per_key(df, ["k"], 20, seed=8, purpose="t", id_cols=["k", "id"])
    assert sorted(map(tuple, s1.collect())) != sorted(map(tuple, s3.collect()))


def test_exact_split_has_exact_share(spark):
    df = spark.createDataFrame([(i,) for i in range(1001)], "id int")
    out = exact_split(df, 0.7, seed=42, id_cols=["id"])
    assert out.where("is_train").count() == 700
    again = exact_split(df.repartition(5), 0.7, seed=42, id_cols=["id"])
    assert sorted(r["id"] for r in out.where("is_train").collect()) == \
        sorted(r["id"] for r in again.where("is_train").collect())


def test_ols_matches_numpy_and_prunes_collinear(spark):
    rng = np.random.default_rng(2)
    x1 = rng.normal(size=500)
    x2 = rng.normal(size=500)
    y = 3 + 2 * x1 - x2 + rng.normal(scale=0.1, size=500)
    df = spark.createDataFrame([(float(a), float(b), float(2 * a), float(c)) for a, b, c in zip(x1, x2, y)],
                               "x1 double, x2 double, x3 double, y double")
    mom = reg.moments(df, "y", ["x1", "x2", "x3"])
    kept, steps = reg.prune_collinear(mom, ["x1", "x2", "x3"])
    assert kept == ["x1", "x2"] and steps[0][1:3] == ("x3", "x1")
    fit = reg.solve(reg.moments(df, "y", kept), kept)
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(500), x1, x2]), y, rcond=None)
    assert fit.coef == pytest.approx(want, rel=1e-8)
    vifs = dict(reg.vif(reg.moments(df, "y", kept), kept))
    assert vifs["x1"] == pytest.approx(1 / (1 - np.corrcoef(x1, x2)[0, 1] ** 2), rel=1e-6)


def _export(spark, lines):
    # Made-up export file lines for the parser test.
    rows = [(1, i + 1, t.encode("latin-1")) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, raw binary")
