"""Traffic cameras: how long vehicles stay at one and how long they take to the next, and to all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.time import seconds_between, utc_truncate
from roadlake.operators.cleaning import clean_feed
from roadlake.operators.sequence import DEFAULT_BUCKET_SECONDS, medians, with_previous
from roadlake.sources.tables import stored


def consecutive_passages(snapshots: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pairs of consecutive camera passages of one vehicle, with the seconds between them.

    Passages run in time order, ties by camera.  Snapshots without device, time
    or camera are left out and copies of one record count once.
    """
    seen = clean_feed(snapshots.filter(F.col("cameraId").isNotNull())).select("id", "deviceId", "timestamp", "cameraId")
    pairs = with_previous(seen, "deviceId", ["cameraId", "timestamp"], tiebreak=["cameraId", "id"],
                          bucket_seconds=bucket_seconds)
    return pairs.filter(F.col("prev_cameraId").isNotNull()).select(
        "deviceId", F.col("prev_cameraId").alias("from_camera"), F.col("cameraId").alias("to_camera"),
        F.col("prev_timestamp").alias("left_at"),
        seconds_between(F.col("timestamp"), F.col("prev_timestamp")).alias("seconds"))


def camera_dwell_times(snapshots: DataFrame) -> DataFrame:
    """Per camera: how long vehicles stay between consecutive passages of that camera."""
    stays = consecutive_passages(snapshots).filter(F.col("from_camera") == F.col("to_camera")) \
        .select(F.col("to_camera").alias("cameraId"), "deviceId", "seconds")
    summary = stays.groupBy("cameraId").agg(
        F.count("*").alias("dwells"), F.countDistinct("deviceId").alias("vehicles"),
        F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"))
    return summary.join(medians(stays, ["cameraId"], "seconds", "median_seconds"), "cameraId").select(
        "cameraId", "dwells", "vehicles", "mean_seconds", "median_seconds", "max_seconds")


ROUTE = ["from_camera", "to_camera"]


def _trips(snapshots: DataFrame, max_trip_seconds: float) -> DataFrame:
    """Passages from one camera to another; a longer silence than ``max_trip_seconds`` ends a drive, so it is no trip."""
    return consecutive_passages(snapshots) \
        .filter((F.col("from_camera") != F.col("to_camera")) & (F.col("seconds") <= max_trip_seconds)) \
        .select(*ROUTE, utc_truncate(F.col("left_at"), 3600).alias("hour"), "seconds")


def camera_route_delays(snapshots: DataFrame, max_trip_seconds: float = 600.0) -> DataFrame:
    """Per ordered pair of cameras and UTC hour: the median travel time against the route's usual one."""
    trips = _trips(snapshots, max_trip_seconds)
    hourly = medians(trips, [*ROUTE, "hour"], "seconds", "median_seconds", count="trips")
    usual = medians(trips, ROUTE, "seconds", "usual_seconds")
    return hourly.join(usual, ROUTE).select(
        *ROUTE, "hour", "trips", "median_seconds", "usual_seconds",
        F.try_divide("median_seconds", "usual_seconds").alias("delay_ratio"))


def camera_reach_times(snapshots: DataFrame, start: str, max_trip_seconds: float = 600.0) -> DataFrame:
    """The fastest way from camera ``start`` to every camera that the observed routes lead to.

    A route takes its usual (median) time.  Each round prolongs the ways that
    the round before found or shortened by one route, so there are as many
    rounds as the longest fastest way has routes.  ``start`` reaches itself in
    no time, also if no route leaves it.
    """
    spark = snapshots.sparkSession
    links = stored(medians(_trips(snapshots, max_trip_seconds), ROUTE, "seconds", "usual_seconds"), "camera-links")
    reached = spark.createDataFrame([(start, 0.0, [start], 0)], "cameraId string, seconds double, way array<string>, round int")
    number = 0
    while not reached.filter(F.col("round") == number).isEmpty():
        number += 1
        longer = reached.filter(F.col("round") == number - 1).join(links, F.col("cameraId") == F.col("from_camera")).select(
            F.col("to_camera").alias("cameraId"), (F.col("seconds") + F.col("usual_seconds")).alias("seconds"),
            F.concat("way", F.array("to_camera")).alias("way"), F.lit(number).alias("round"))
        # Of equally fast ways the one found first stays, so a way never runs in a circle.
        best = F.min(F.struct("seconds", "round", "way")).alias("best")
        reached = stored(reached.union(longer).groupBy("cameraId").agg(best)
                         .select("cameraId", "best.seconds", "best.way", "best.round"), "camera-ways")
    return reached.drop("round")
