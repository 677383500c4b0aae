"""Quantiles with a bounded error of the value, on numbers made up for the tests."""

import math
import random

from pyspark.sql import functions as F
from roadlake.operators.quantiles import quantiles


def exact(values, q):
    return sorted(values)[max(0, math.ceil(q * len(values)) - 1)]


def test_a_gap_in_the_values_does_not_widen_the_error(spark):
    speeds = spark.range(200_001).select(F.when(F.col("id") <= 100_000, 9 + F.col("id") % 3).otherwise(99 + F.col("id") % 3).cast("double").alias("v"), F.lit("x").alias("k"))
    row, = quantiles(speeds, ["k"], "v", {"p50": 0.5}, count="n").collect()
    assert row.n == 200_001 and abs(row.p50 - 11) <= 0.05


def test_quantiles_are_within_half_a_per_cent(spark):
    rng = random.Random(4)
    groups = {
        "negative": [-rng.expovariate(1) for _ in range(900)], "mixed": [rng.gauss(0, 5) for _ in range(1001)] + [0.0] * 50,
        "wide": [10 ** rng.uniform(-300, 300) for _ in range(500)], "one": [3.7], "ends": [5e-324, -5e-324, 1.7e308, 0.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), ("none", None)]
    wanted = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.99, "e": 1.0}
    found = {r.k: r for r in quantiles(spark.createDataFrame(rows, "k string, v double").repartition(7), ["k"], "v", wanted, count="n").collect()}
    assert set(found) == set(groups)
    for k, values in groups.items():
        assert found[k].n == len(values)
        for name, q in wanted.items():
            assert math.isclose(found[k][name], exact(values, q), rel_tol=0.005)
