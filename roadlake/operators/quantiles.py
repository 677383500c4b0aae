"""Quantiles whose values, not only whose ranks, are close to the exact ones.

Sketches that bound the rank can be far off where values have gaps.  Here values
are counted in buckets whose width is a fixed share of the value.  Counts of any
parts of the data add up, so they are combined before the shuffle, and a group
takes no more than some thousand counters, however many values it has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LARGEST = 1.7976931348623157e308
ZERO_GAP = 1_000_000  # keeps the buckets of the smallest values away from that of zero


def value_bucket(value: Column, error: float) -> Column:
    """Number of the bucket of ``value``, rising with the value; zero and negative values have their own."""
    width = math.log((1 + error) / (1 - error))
    level = F.floor(F.log(F.least(F.abs(value), F.lit(LARGEST))) / width) + ZERO_GAP
    return F.when(value > 0, level).when(value < 0, -level).otherwise(F.lit(0))


def quantiles(df: DataFrame, keys: list[str], value: str, wanted: dict[str, float], count: str,
              error: float = 0.005) -> DataFrame:
    """Per group the number of values (exact, named ``count``) and the ``wanted`` quantiles (name: share).

    The exact q-quantile of n values is the smallest that at least q * n values do
    not exceed.  Each result is within ``error`` of it, relative to its size, and
    exact where all values of its bucket are equal.  NULL values do not count.
    """
    buckets = df.filter(F.col(value).isNotNull()).groupBy(*keys, value_bucket(F.col(value), error).alias("__bucket")).agg(
        F.count("*").alias("__n"), F.min(value).alias("__least"), F.max(value).alias("__most"))
    group = Window.partitionBy(*keys)
    buckets = buckets.withColumns({
        "__seen": F.sum("__n").over(group.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)),
        "__all": F.sum("__n").over(group)})
    middle = F.col("__least") + (F.col("__most") - F.col("__least")) / 2
    return buckets.groupBy(*keys).agg(F.sum("__n").alias(count), *[
        F.min(F.when(F.col("__seen") >= F.lit(q) * F.col("__all"), middle)).alias(name) for name, q in wanted.items()])
