"""Reports over the stored feeds: counts, rankings, grids, daily summaries.

Every report starts from ``clean_feed`` (rows with a device and a time, one per
record id).  Aggregations are hash aggregates that combine on the map side
before shuffling, so a hot camera or device costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.geo import grid_cell, has_position, latitude, longitude
from roadlake.functions.text import is_real_incident, weather_condition
from roadlake.functions.time import utc_date, utc_truncate
from roadlake.operators.cleaning import clean_feed
from roadlake.operators.quantiles import quantiles


def camera_hourly_counts(snapshots: DataFrame) -> DataFrame:
    """Passages (distinct snapshot ids) and distinct vehicles per camera and UTC hour."""
    # Copies share an id and all values, so the camera filter can run before
    # de-duplication, where it reaches the Parquet scan.
    s = clean_feed(snapshots.filter(F.col("cameraId").isNotNull()))
    return s.groupBy("cameraId", utc_truncate(F.col("timestamp"), 3600).alias("hour")).agg(
        F.count("id").alias("passages"), F.countDistinct("deviceId").alias("vehicles"))


def top_n(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n (no gaps).

    ``df`` holds one row per ranked entity (already aggregated).  Each task
    keeps only its own best ``n`` rows before the single final sort, so the
    last step handles ``n`` rows per task however many entities there are.
    """
    w = Window.orderBy(*order)
    best = df.orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def busiest_cameras(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cameras with the most passages; ties by cameraId (binary order)."""
    s = clean_feed(snapshots.filter(F.col("cameraId").isNotNull()))
    per = s.groupBy("cameraId").agg(F.count("id").alias("passages"), F.countDistinct("deviceId").alias("vehicles"))
    ranked = top_n(per, n, [F.col("passages").desc(), F.col("cameraId").asc()])
    return ranked.select("rank", "cameraId", "passages", "vehicles")


def top_speed_devices(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with the highest speed, with when they first reached it."""
    r = clean_feed(readings.filter(F.col("speed").isNotNull()))
    per = r.groupBy("deviceId").agg(F.max(F.struct(F.col("speed"), (-F.unix_micros("timestamp")).alias("t"))).alias("m"))
    per = per.select("deviceId", F.col("m.speed").alias("max_speed"),
                     F.timestamp_micros(-F.col("m.t")).alias("first_at"))
    ranked = top_n(per, n, [F.col("max_speed").desc(), F.col("deviceId").asc()])
    return ranked.select("rank", "deviceId", "max_speed", "first_at")


def weather_condition_share(weather: DataFrame) -> DataFrame:
    """Share of readings per canonical condition per UTC day (shares of a day sum to 1)."""
    w = clean_feed(weather).withColumn("weatherCondition", weather_condition(F.col("weatherCondition"))) \
        .filter(F.col("weatherCondition").isNotNull())
    per = w.groupBy(utc_date(F.col("timestamp")).alias("day"), "weatherCondition").agg(F.count("id").alias("readings"))
    day_total = F.sum("readings").over(Window.partitionBy("day"))
    return per.withColumn("share", F.col("readings") / day_total)


def grid_density(readings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Readings and distinct vehicles per grid cell (0.01 degree by default)."""
    r = clean_feed(readings).filter(has_position(F.col("location")))
    cells = r.select("id", "deviceId",
                     grid_cell(latitude(F.col("location")), cells_per_degree).alias("lat_cell"),
                     grid_cell(longitude(F.col("location")), cells_per_degree).alias("lon_cell"))
    return cells.groupBy("lat_cell", "lon_cell").agg(F.count("id").alias("readings"),
                                                     F.countDistinct("deviceId").alias("devices"))


def weather_hourly_by_cell(weather: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Hourly weather per grid cell (0.1 degree by default)."""
    w = clean_feed(weather).filter(has_position(F.col("location")))
    return w.groupBy(
        grid_cell(latitude(F.col("location")), cells_per_degree).alias("lat_cell"),
        grid_cell(longitude(F.col("location")), cells_per_degree).alias("lon_cell"),
        utc_truncate(F.col("timestamp"), 3600).alias("hour"),
    ).agg(
        F.count("id").alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("airQualityIndex").alias("avg_air_quality"),
        F.max("windSpeed").alias("max_wind_speed"),
        F.sum("precipitation").alias("total_precipitation"),
    )


def air_quality_by_device(weather: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Daily air quality met by each vehicle: mean, worst and readings above ``threshold``."""
    w = clean_feed(weather)
    return w.groupBy("deviceId", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count("id").alias("readings"),
        F.avg("airQualityIndex").alias("avg_aqi"),
        F.max("airQualityIndex").alias("max_aqi"),
        F.count(F.when(F.col("airQualityIndex") > threshold, 1)).alias("over_100"),
    )


def daily_device_report(readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Per device and UTC day: readings, mean and top speed (faults excluded), distinct incidents.

    Both feeds are reduced to (device, day) rows first and then combined by a
    union and one more aggregation, rather than a join of two large tables.
    """
    v = clean_feed(readings)
    speed = F.when(F.col("speed") >= 0, F.col("speed"))
    vdaily = v.groupBy("deviceId", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count("id").alias("readings"), F.avg(speed).alias("avg_speed"), F.max(speed).alias("max_speed"),
        F.lit(0).cast("bigint").alias("incidents"))
    i = clean_feed(reports).filter(is_real_incident(F.col("type")))
    idaily = i.groupBy("deviceId", utc_date(F.col("timestamp")).alias("day")).agg(
        F.lit(0).cast("bigint").alias("readings"), F.lit(None).cast("double").alias("avg_speed"),
        F.lit(None).cast("double").alias("max_speed"), F.countDistinct("incidentId").alias("incidents"))
    both = vdaily.unionByName(idaily)
    return both.groupBy("deviceId", "day").agg(
        F.sum("readings").alias("readings"), F.max("avg_speed").alias("avg_speed"),
        F.max("max_speed").alias("max_speed"), F.sum("incidents").alias("incidents"))


def speed_anomalies(readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` sample standard deviations from their device's mean speed.

    Per-device mean and deviation come from an aggregation joined back by
    device, not from a window over a whole device.
    """
    r = clean_feed(readings).filter(F.col("speed").isNotNull())
    stats = r.groupBy("deviceId").agg(F.count("speed").alias("__n"), F.avg("speed").alias("__mean"),
                                      F.stddev_samp("speed").alias("__sd")) \
        .filter((F.col("__n") >= 2) & (F.col("__sd") > 0))
    j = r.join(stats, "deviceId")
    z = (F.col("speed") - F.col("__mean")) / F.col("__sd")
    return j.filter(F.abs(F.col("speed") - F.col("__mean")) > F.lit(k) * F.col("__sd")) \
        .select("id", "deviceId", "timestamp", "speed", z.alias("z"))


def speed_percentiles_approx(readings: DataFrame) -> DataFrame:
    """Median and 95th percentile speed per device, each within half a per cent (fault values kept)."""
    return quantiles(clean_feed(readings), ["deviceId"], "speed", {"p50": 0.5, "p95": 0.95}, count="readings")


def device_latest_state(readings: DataFrame) -> DataFrame:
    """Each device's latest reading, by ``(timestamp, id)``; rows without device or time do not count.

    Latest readings of parts of the data can be merged by the same function, in any order.
    """
    known = readings.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    latest = known.groupBy("deviceId").agg(F.max_by(F.struct(*readings.columns), F.struct("timestamp", "id")).alias("__s"))
    return latest.select("__s.*")

