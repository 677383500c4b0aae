"""Ordered per-device operations whose groups stay bounded.

A window partitioned by ``deviceId`` sorts all of one device's rows in one
task; a single busy device (a shuttle bus, a fleet gateway) can hold a large
share of all rows and would stall the job.  The helpers here order rows inside
``(device, time bucket)`` partitions instead, and carry values across bucket
boundaries through a per-bucket summary (one row per device and bucket), so no
task ever holds more than one bucket of one device.

``carry_forward`` is the building block: for every row, the last non-NULL value
of an expression at or before the row (or strictly before it) in the given
order, looking back across any number of earlier buckets.  Lag, as-of lookups,
session starts and change detection are built on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.time import time_bucket

DEFAULT_BUCKET_SECONDS = 3600


def carry_forward(
    df: DataFrame,
    key: str | list[str],
    order: list[Column],
    value: Column,
    name: str,
    ts_col: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    include_current: bool = True,
    reverse: bool = False,
) -> DataFrame:
    """Add column ``name``: the last non-NULL ``value`` up to each row, per key.

    ``order`` must start with the time column ``ts_col`` (ascending) and be
    unique within a key.  With ``include_current=False`` the current row is
    excluded, so a non-NULL struct ``value`` gives the previous row.  With
    ``reverse=True`` the scan runs backwards in time (the next row instead).
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [c.desc() for c in order] if reverse else [c.asc() for c in order]
    bucket = time_bucket(F.col(ts_col), bucket_seconds)
    d = df.withColumn("__b", bucket).withColumn("__v", value)
    w = Window.partitionBy(*keys, "__b").orderBy(*order_cols)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Both frames share one sort of each (key, bucket) partition, and the bucket
    # summary below is read from that same pass, so the input is scanned once.
    d = d.withColumn("__within", F.last("__v", ignorenulls=True).over(frame)) \
        .withColumn("__blast", F.last("__v", ignorenulls=True).over(whole))

    # Last value of each bucket, then the last value of all earlier buckets.
    summary = d.groupBy(*keys, "__b").agg(F.first("__blast").alias("__last"))
    wb = Window.partitionBy(*keys).orderBy(F.col("__b").desc() if reverse else F.col("__b").asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "__b", F.last("__last", ignorenulls=True).over(wb).alias("__carry"))

    out = d.join(carry, on=[*keys, "__b"], how="left")
    return out.withColumn(name, F.coalesce(F.col("__within"), F.col("__carry"))) \
        .drop("__b", "__v", "__within", "__blast", "__carry")


def with_previous(
    df: DataFrame,
    key: str,
    cols: list[str],
    ts_col: str = "timestamp",
    tiebreak: list[str] | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    reverse: bool = False,
    prefix: str | None = None,
) -> DataFrame:
    """Add ``prev_<col>`` (or ``next_<col>`` with ``reverse``) for each of ``cols``.

    Rows run in ``(ts_col, *tiebreak)`` order within ``key``.
    """
    tiebreak = tiebreak if tiebreak is not None else ["id"]
    prefix = prefix or ("next_" if reverse else "prev_")
    order = [F.col(ts_col)] + [F.col(c) for c in tiebreak]
    packed = F.struct(*[F.col(c).alias(c) for c in cols])
    out = carry_forward(df, key, order, packed, "__prev", ts_col=ts_col, bucket_seconds=bucket_seconds,
                        include_current=False, reverse=reverse)
    for c in cols:
        out = out.withColumn(prefix + c, F.col("__prev").getField(c))
    return out.drop("__prev")


def prefix_max_before(
    df: DataFrame,
    key: str | list[str],
    order: list[Column],
    value: Column,
    name: str,
    ts_col: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add column ``name``: the greatest ``value`` among rows strictly before each row.

    Rows run in ``order`` (starting with ``ts_col``, unique within the key);
    NULL values do not count.  Computed per (key, bucket of ``ts_col``) with the
    maximum of all earlier buckets carried in from a per-bucket summary.
    """
    keys = [key] if isinstance(key, str) else list(key)
    d = df.withColumn("__b", time_bucket(F.col(ts_col), bucket_seconds)).withColumn("__v", value)
    w = Window.partitionBy(*keys, "__b").orderBy(*order)
    d = d.withColumn("__within", F.max("__v").over(w.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("__ball", F.max("__v").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    # The bucket maximum comes from the same sorted pass, so the input is scanned once.
    summary = d.groupBy(*keys, "__b").agg(F.first("__ball").alias("__bmax"))
    wb = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "__b", F.max("__bmax").over(wb).alias("__carry"))
    out = d.join(carry, on=[*keys, "__b"], how="left")
    return out.withColumn(name, F.greatest(F.col("__within"), F.col("__carry"))) \
        .drop("__b", "__v", "__within", "__ball", "__carry")


def running_sums(
    df: DataFrame,
    key: str | list[str],
    order: list[Column],
    bucket: Column,
    values: dict[str, Column],
) -> DataFrame:
    """Add one column per entry of ``values``: its running sum up to and including each row.

    Rows run in ``order`` within ``key``; ``bucket`` must not decrease along
    that order (for example ``floor(seq / 1024)``).  Sums are taken inside
    (key, bucket) partitions and the totals of earlier buckets are added from
    a per-bucket summary, so one long sequence is spread over many tasks.
    NULL values count as zero.
    """
    keys = [key] if isinstance(key, str) else list(key)
    d = df.withColumn("__b", bucket)
    w = Window.partitionBy(*keys, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for name, v in values.items():
        d = d.withColumn(f"__in_{name}", F.sum(F.coalesce(v, F.lit(0))).over(w))
    totals = d.groupBy(*keys, "__b").agg(*[F.sum(F.coalesce(v, F.lit(0))).alias(f"__t_{n}") for n, v in values.items()])
    wb = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "__b", *[F.sum(f"__t_{n}").over(wb).alias(f"__c_{n}") for n in values])
    out = d.join(carry, on=[*keys, "__b"], how="left")
    for name in values:
        out = out.withColumn(name, F.col(f"__in_{name}") + F.coalesce(F.col(f"__c_{name}"), F.lit(0)))
    return out.drop("__b", *[f"__in_{n}" for n in values], *[f"__c_{n}" for n in values])


def medians(df: DataFrame, keys: list[str], value: str, name: str, count: str | None = None,
            width: float = 60.0) -> DataFrame:
    """The exact median ``name`` of column ``value`` per group, and on request the number of values.

    Equal values are counted first.  Their running counts then tell which values
    lie in the middle; they are taken in slices ``width`` wide, so a group with
    very many values is spread over many tasks.  For an even number the median
    is the mean of the middle two.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("__n"))
    total = counts.groupBy(*keys).agg(F.sum("__n").alias("__total"))
    seen = running_sums(counts, keys, [F.col(value)], F.floor(F.col(value) / width), {"__seen": F.col("__n")})
    twice = F.col("__seen") * 2
    middle = seen.join(total, keys).groupBy(*keys).agg(
        F.min(F.when(twice >= F.col("__total"), F.col(value))).alias("__low"),
        F.min(F.when(twice > F.col("__total"), F.col(value))).alias("__high"),
        F.max("__total").alias("__total"))
    return middle.select(*keys, ((F.col("__low") + F.col("__high")) / 2).alias(name),
                         *([F.col("__total").alias(count)] if count else []))
