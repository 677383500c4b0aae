"""Bucketed ordered operations equal a plain window over the whole key, whatever the bucket size."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlake.operators.sequence import carry_forward, prefix_max_before, with_previous
from roadlake.operators.tracks import asof_latest, sessions


@pytest.fixture(scope="module")
def readings(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for dev in ("hot", "a", "b"):
        t = t0
        for i in range(300 if dev == "hot" else 40):
            # Mostly 30-60 s apart, sometimes silent for hours (empty buckets in between).
            t += dt.timedelta(seconds=rnd.choice([30, 45, 60, 60, 7200]) if i else 0)
            rows.append((f"{dev}-{i:04d}", dev, t, float(rnd.randint(0, 100))))
            if rnd.random() < 0.1:  # a second reading at the same instant
                rows.append((f"{dev}-{i:04d}b", dev, t, float(rnd.randint(0, 100))))
    return spark.createDataFrame(rows, "id string, deviceId string, timestamp timestamp, v double")


@pytest.mark.parametrize("bucket", [60, 600, 86400])
def test_previous_row_equals_lag(readings, bucket):
    got = with_previous(readings, "deviceId", ["timestamp", "v"], bucket_seconds=bucket)
    w = Window.partitionBy("deviceId").orderBy("timestamp", "id")
    want = readings.withColumn("prev_timestamp", F.lag("timestamp").over(w)).withColumn("prev_v", F.lag("v").over(w))
    cols = ["id", "prev_timestamp", "prev_v"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


@pytest.mark.parametrize("bucket", [60, 3600])
def test_next_row_equals_lead(readings, bucket):
    got = with_previous(readings, "deviceId", ["timestamp"], bucket_seconds=bucket, reverse=True)
    w = Window.partitionBy("deviceId").orderBy("timestamp", "id")
    want = readings.withColumn("next_timestamp", F.lead("timestamp").over(w))
    cols = ["id", "next_timestamp"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_carry_forward_skips_nulls_across_buckets(readings):
    marked = readings.withColumn("m", F.when(F.col("v") > 90, F.col("id")))
    got = carry_forward(marked, "deviceId", [F.col("timestamp"), F.col("id")], F.col("m"), "last_m", bucket_seconds=60)
    w = Window.partitionBy("deviceId").orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = marked.withColumn("last_m", F.last("m", ignorenulls=True).over(w))
    assert sorted(map(tuple, got.select("id", "last_m").collect())) == \
        sorted(map(tuple, want.select("id", "last_m").collect()))


def test_prefix_max_equals_running_max(readings):
    got = prefix_max_before(readings, "deviceId", [F.col("timestamp"), F.col("id")], F.col("v"), "mx",
                            bucket_seconds=120)
    w = Window.partitionBy("deviceId").orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = readings.withColumn("mx", F.max("v").over(w))
    assert sorted(map(tuple, got.select("id", "mx").collect())) == sorted(map(tuple, want.select("id", "mx").collect()))


def test_sessions_equal_a_plain_loop(readings):
    got = sorted((r.deviceId, r.session_start, r.session_end, r.readings)
                 for r in sessions(readings, 600, bucket_seconds=300).collect())
    want = []
    by_dev = {}
    for r in readings.collect():
        by_dev.setdefault(r.deviceId, []).append(r)
    for dev, rows in by_dev.items():
        rows.sort(key=lambda r: (r.timestamp, r.id))
        start, last, n = rows[0].timestamp, rows[0].timestamp, 1
        for r in rows[1:]:
            if (r.timestamp - last).total_seconds() > 600:
                want.append((dev, start, last, n))
                start, n = r.timestamp, 0
            last, n = r.timestamp, n + 1
        want.append((dev, start, last, n))
    assert got == sorted(want)


def test_asof_takes_latest_at_or_before_with_smallest_id(spark, readings):
    left = readings.select("id", "deviceId", "timestamp")
    right = readings.select(F.concat(F.lit("r"), F.col("id")).alias("id"), "deviceId",
                            (F.col("timestamp") + F.expr("INTERVAL 10 SECONDS")).alias("timestamp"), "v")
    got = {r.id: (r["__r"].id if r["__r"] else None) for r in asof_latest(left, right, ["id", "v"], 60).collect()}
    rrows = right.collect()
    for l in left.collect():
        cands = [r for r in rrows if r.deviceId == l.deviceId and r.timestamp <= l.timestamp]
        if not cands:
            assert got[l.id] is None
            continue
        best_t = max(r.timestamp for r in cands)
        assert got[l.id] == min(r.id for r in cands if r.timestamp == best_t)
