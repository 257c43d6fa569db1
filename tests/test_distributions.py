import itertools
import math

import pytest


def _brute_force_sf(u, n1, n2):
    ranks = range(1, n1 + n2 + 1)
    total = hits = 0
    for combo in itertools.combinations(ranks, n1):
        stat = sum(combo) - n1 * (n1 + 1) / 2
        total += 1
        hits += stat >= u - 1e-9
    return hits / total


def test_jvm_normal_cdf_matches_erfc(spark):
    from pyspark.sql import functions as F

    from salestats.functions.expressions import normal_cdf
    xs = [i / 8.0 for i in range(-320, 321)] + [-40.0, 40.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r["p"] for r in df.select(normal_cdf(F.col("x")).alias("p")).collect()]
    for x, p in zip(xs, got):
        want = 0.5 * math.erfc(-x / math.sqrt(2.0))
        assert abs(p - want) <= 1e-15
        if -7 < x <= 0:
            # The lower tail is returned directly, so its relative error is small too.
            assert abs(p - want) <= 1e-8 * want
