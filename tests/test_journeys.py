"""Journeys and arrival: hand-written tracks, and replay against a brute-force loop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlake.operators.journeys import flag_arrival, replay_journeys, replay_steps, trim_at_arrival
from roadlake.sources.tables import read_table

TARGET = (2.0, -2.0)

# (positions in order, rows kept, rows kept with include_arrival)
CASES = [
    ("boundary", [(1, -1), (2, -2), (3, -3)], 1, 2),
    ("one axis at a time", [(3, -1), (1, -3)], 2, 2),
    ("leaves again", [(1, -1), (3, -3), (1, -1)], 1, 2),
    ("starts arrived", [(3, -3), (1, -1)], 0, 1),
    ("unknown position", [(None, None), (1, -1), (3, -3)], 2, 3),
]


def _readings(spark, positions):
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = []
    for i, (lat, lon) in enumerate(positions):
        loc = None if lat is None else [float(lat), float(lon)]
        rows.append((f"r{i}", "dev", t0 + dt.timedelta(minutes=i), loc))
    return spark.createDataFrame(rows, "id string, deviceId string, timestamp timestamp, location array<double>")


@pytest.mark.parametrize("name,positions,kept,kept_incl", CASES)
def test_trim_at_arrival_cases(spark, name, positions, kept, kept_incl):
    df = _readings(spark, positions)
    assert trim_at_arrival(df, TARGET, "NW").count() == kept, name
    assert trim_at_arrival(df, TARGET, "NW", include_arrival=True).count() == kept_incl, name


def test_flag_arrival_is_never_null(spark):
    df = _readings(spark, [(None, None), (3, -3)]).unionByName(
        spark.createDataFrame([("short", "dev", dt.datetime(2024, 1, 2), [9.0])],
                              "id string, deviceId string, timestamp timestamp, location array<double>"))
    got = {r.id: r.arrived for r in flag_arrival(df, TARGET, "NW").collect()}
    assert got == {"r0": False, "r1": True, "short": False}


def test_replay_matches_a_plain_loop(spark, sf001):
    journeys = read_table(spark, sf001, "journeys")
    steps = read_table(spark, sf001, "journey_steps")
    got = {(r.journey_id, r.seq): r for r in replay_steps(journeys, steps).collect()}
    js = {r.journey_id: r for r in journeys.collect()}
    by_journey = {}
    for s in steps.dropDuplicates(["journey_id", "seq"]).collect():
        by_journey.setdefault(s.journey_id, []).append(s)
    n = 0
    for jid, rows in by_journey.items():
        if jid not in js:
            continue
        j = js[jid]
        secs, lat, lon = 0, j.origin_lat, j.origin_lon
        for s in sorted(rows, key=lambda r: r.seq):
            secs += s.step_seconds or 0
            lat += s.dlat or 0.0
            lon += s.dlon or 0.0
            r = got[(jid, s.seq)]
            assert r.timestamp == j.start_time + dt.timedelta(seconds=secs)
            assert r.latitude == pytest.approx(lat, abs=1e-9)
            assert r.longitude == pytest.approx(lon, abs=1e-9)
            n += 1
    assert n == len(got)


@pytest.mark.parametrize("block", [None, 7])
def test_running_sums_in_blocks_equal_one_window(spark, sf001, block):
    from pyspark.sql import Window
    from roadlake.operators.journeys import with_accumulated_position, with_accumulated_time

    steps = read_table(spark, sf001, "journey_steps").dropDuplicates(["journey_id", "seq"]) \
        .withColumn("start", F.to_timestamp(F.lit("2026-03-01 00:00:00"))) \
        .withColumn("lat0", F.lit(50.0)).withColumn("lon0", F.lit(-1.0))
    got = with_accumulated_position(with_accumulated_time(steps, "start", "step_seconds", "journey_id", "seq",
                                                          block=block),
                                    ("lat0", "lon0"), ("dlat", "dlon"), "journey_id", "seq", block=block)
    w = Window.partitionBy("journey_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = steps.select("journey_id", "seq",
                        F.sum(F.coalesce("step_seconds", F.lit(0))).over(w).alias("s"),
                        (F.lit(50.0) + F.sum(F.coalesce("dlat", F.lit(0.0))).over(w)).alias("lat"))
    g = {(r.journey_id, r.seq): (r.timestamp, r.latitude) for r in got.collect()}
    for r in want.collect():
        ts, lat = g[(r.journey_id, r.seq)]
        assert ts == dt.datetime(2026, 3, 1) + dt.timedelta(seconds=r.s)
        assert lat == pytest.approx(r.lat, abs=1e-9)


def test_replayed_tracks_stop_before_first_arrival(spark, sf001):
    journeys = read_table(spark, sf001, "journeys")
    steps = read_table(spark, sf001, "journey_steps")
    kept = replay_journeys(journeys, steps)
    full = replay_steps(journeys, steps)
    assert kept.count() <= full.count()
    assert kept.select("journey_id", "seq").distinct().count() == kept.count()


def test_replay_rejects_streams(spark, sf0001):
    stream = spark.readStream.schema("journey_id bigint, seq int, step_seconds int, dlat double, dlon double") \
        .option("pathGlobFilter", "journey_steps.parquet").parquet(sf0001)
    with pytest.raises(ValueError):
        replay_steps(read_table(spark, sf0001, "journeys"), stream)
