"""Forecasting traffic: how many vehicles will pass each camera in every hour of the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.operators.reports import camera_hourly_counts

HELD_OUT_DAYS = 5
MICROS_PER_HOUR = 3_600_000_000


def learn_traffic(snapshots: DataFrame, folder: str, camera_prior_days: float = 2.0, hour_prior_days: float = 10.0) -> None:
    """Learn from all passages and keep the model and its errors in ``folder``.

    A forecast is the camera's mean passages an hour times a factor for the hour
    of the day, the same for all cameras.  Short histories say little, so the
    mean is drawn towards that of all cameras, as if it had been seen for
    ``camera_prior_days`` more, and the factor towards 1.

    The same model is also learned from the hours before each of the last five
    days and compared with that day: ``folder``/errors has the mean squared
    errors next to those of the mean of all cameras.  ``folder``/cameras and
    ``folder``/hours hold all these models by ``start``, the first hour (since
    1970) that a model did not see.
    """
    hour = F.floor(F.unix_micros("hour") / MICROS_PER_HOUR)
    counts = camera_hourly_counts(snapshots).select("cameraId", hour.alias("hour"), "passages").persist()
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    starts = [] if first is None else [s for s in range(last + 1, last - 24 * HELD_OUT_DAYS, -24) if s > first]
    start = F.explode(F.array(*[F.lit(s).cast("long") for s in starts]).cast("array<bigint>")).alias("start")
    known = counts.select("*", start).filter("hour < start")
    first = first or 0

    total = known.groupBy("start", "cameraId").agg(F.sum("passages").alias("passages"))
    # One row per model, at most six.
    mean = total.groupBy("start").agg((F.sum("passages") / F.count("*") / (F.col("start") - first)).alias("mean"),
                                      (F.sum("passages") / (F.col("start") - first)).alias("all_cameras"))
    prior = 24 * camera_prior_days
    level = (F.col("passages") + prior * F.col("mean")) / (F.col("start") - first + prior)
    total.join(F.broadcast(mean), "start").select("start", "cameraId", level.alias("level")).write.parquet(f"{folder}/cameras")

    by_hour = known.groupBy("start", (F.col("hour") % 24).alias("hour_of_day")).agg(F.sum("passages").alias("passages"))
    days = F.floor((F.col("start") - 1 - F.col("hour_of_day")) / 24) - F.floor((F.lit(first) - 1 - F.col("hour_of_day")) / 24)
    slots = mean.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour_of_day"))
    expected = F.col("all_cameras") * (days + hour_prior_days)
    factor = (F.coalesce("passages", F.lit(0)) + hour_prior_days * F.col("all_cameras")) / F.nullif(expected, F.lit(0.0))
    slots.join(by_hour, ["start", "hour_of_day"], "left") \
        .select("start", "hour_of_day", F.coalesce(factor, F.lit(1.0)).alias("factor"), "mean").write.parquet(f"{folder}/hours")

    seen = _forecasts(snapshots.sparkSession, folder).filter(F.col("start") <= F.lit(last)) \
        .join(counts, ["cameraId", "hour"], "left").fillna(0, ["passages"])
    errors = {name: F.avg(F.pow(F.col(guess) - F.col("passages"), 2)).alias(name)
              for name, guess in (("mean_squared_error", "expected"), ("mean_squared_error_of_mean", "mean"))}
    seen.groupBy("start").agg(F.count("*").alias("hours"), *errors.values()).write.parquet(f"{folder}/errors")
    counts.unpersist()


def _forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """What every model in ``folder`` expects of the 24 hours from its start."""
    cameras = spark.read.schema("start long, cameraId string, level double").parquet(f"{folder}/cameras")
    hours = spark.read.schema("start long, hour_of_day long, factor double, mean double").parquet(f"{folder}/hours")
    hour = F.col("start") + F.pmod(F.col("hour_of_day") - F.col("start"), F.lit(24))
    return cameras.join(F.broadcast(hours), "start").select(
        "start", "cameraId", hour.alias("hour"), (F.col("level") * F.col("factor")).alias("expected"), "mean")


def traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that the newest model in ``folder`` expects per camera in each of the 24 hours after its history."""
    found = _forecasts(spark, folder)
    newest = found.agg(F.max("start")).first()[0]
    return found.filter(F.col("start") == F.lit(newest)).select(
        "cameraId", F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour"), F.col("expected").alias("expected_passages"))
