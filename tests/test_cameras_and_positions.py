"""Camera passages, medians over slices, interpolated positions, speeds around incidents and erasure, on small rows."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from roadlake.operators.cameras import camera_dwell_times, camera_route_delays
from roadlake.operators.incidents import incident_speed_impact
from roadlake.operators.maintenance import erase_vehicle
from roadlake.operators.sequence import medians
from roadlake.operators.tracks import minute_positions


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_medians_are_exact_across_slices(spark):
    values = {"a": [0.0, 0.0, 59.5, 60.0, 7200.0, 7200.5], "b": [3.0], "c": [1.0, 500.0], "d": [5.0] * 9 + [900.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs] + [("a", None)], "k string, v double")
    got = {r.k: (r.m, r.n) for r in medians(rows, ["k"], "v", "m", count="n").collect()}
    assert got == {k: (statistics.median(vs), len(vs)) for k, vs in values.items()}


def test_stays_and_trips_are_told_apart(spark):
    rows = [("1", "v", "A", at(0)), ("2", "v", "A", at(30)), ("2", "v", "A", at(30)), ("3", "v", "B", at(90)),
            ("4", "v", "A", at(5000)), ("5", "w", None, at(0)), ("6", "w", "B", at(10)), ("7", "w", "B", at(9010))]
    seen = spark.createDataFrame(rows, "id string, deviceId string, cameraId string, timestamp timestamp")
    stays = {r.cameraId: (r.dwells, r.vehicles, r.median_seconds) for r in camera_dwell_times(seen).collect()}
    assert stays == {"A": (1, 1, 30.0), "B": (1, 1, 9000.0)}
    trip, = camera_route_delays(seen).collect()
    assert (trip.from_camera, trip.to_camera, trip.trips, trip.median_seconds, trip.delay_ratio) == ("A", "B", 1, 60.0, 1.0)


def test_minutes_between_near_readings_are_filled(spark):
    rows = [("1", "v", at(0), [0.0, 0.0]), ("2", "v", at(90), [9.0, 18.0]), ("3", "v", at(90), [1.0, 1.0]),
            ("4", "v", at(211), [5.0, 5.0]), ("5", "w", at(30), [None, 1.0]), ("6", "w", at(10), [1.0])]
    found = minute_positions(spark.createDataFrame(rows, "id string, deviceId string, timestamp timestamp, "
                                                         "location array<double>"))
    got = {(r.deviceId, r.at): (r.latitude, r.longitude)
           for r in found.withColumn("at", F.unix_timestamp("minute") - int(at(0).timestamp())).collect()}
    assert got == {("v", 0): (0.0, 0.0), ("v", 60): (pytest.approx(6.0), pytest.approx(12.0))}


def test_speeds_around_an_incident_at_the_date_line(spark):
    feed = "id string, deviceId string, timestamp timestamp, location array<double>"
    reports = spark.createDataFrame(
        [("1", "v", at(0), [0.0, 179.99], "I", "Fire"), ("2", "v", at(60), [50.0, 0.0], "I", "Fire"),
         ("3", "v", at(0), [60.0, 0.0], "J", "Medical"), ("4", "v", at(0), [0.0, 180.0], "K", " none")],
        feed + ", incidentId string, type string")
    readings = spark.createDataFrame(
        [("a", "w", at(-1800), [0.0, -179.99], 10.0), ("b", "w", at(-1801), [0.0, 179.99], 99.0),
         ("c", "w", at(0), [0.0, 179.96], 30.0), ("d", "x", at(1800), [0.0, 180.0], 50.0),
         ("e", "x", at(5), [0.0, 179.9], 99.0), ("f", "x", at(5), [0.0, 180.0], -1.0)], feed + ", speed double")
    got = {r.incidentId: tuple(r)[2:] for r in incident_speed_impact(reports, readings).collect()}
    assert got == {"I": (1, 10.0, 2, 40.0), "J": (0, None, 0, None)}


def test_erasure_leaves_no_row_of_the_vehicle_and_changes_nothing_else(spark, tmp_path):
    rows = [("1", "gone", 1), ("2", "kept", 1), ("2", "kept", 1), (None, None, None), ("3", None, 2)]
    paths = [str(tmp_path / "dated"), str(tmp_path / "plain"), str(tmp_path / "other")]
    table = spark.createDataFrame(rows, "id string, deviceId string, event_date int")
    table.write.partitionBy("event_date").parquet(paths[0])
    table.drop("event_date").write.parquet(paths[1])
    table.filter("deviceId = 'kept'").write.parquet(paths[2])
    replaced = erase_vehicle(spark, paths, "gone")
    assert [p.split(".replaced-")[0] for p in replaced] == paths[:2]
    left = sorted((r.id or "", r.deviceId or "") for r in spark.read.parquet(paths[0]).collect())
    assert left == sorted((i or "", d or "") for i, d, _ in rows if d != "gone")
    assert (tmp_path / "dated" / "event_date=1").is_dir() and spark.read.parquet(paths[1]).count() == 4
    assert erase_vehicle(spark, paths, "gone") == []
