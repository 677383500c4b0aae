"""Per-device sequences of readings: gaps, distances, sessions, versions, as-of lookups.

All of these need a device's rows in time order.  They are built on
``sequence.carry_forward``, which orders rows inside (device, hour) partitions
and stitches hours together through a small per-hour summary, so one busy
device never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import grid_cell, has_position, haversine_km, latitude, longitude
from roadlake.functions.text import capitalised, is_real_incident
from roadlake.functions.time import seconds_between, utc_date
from roadlake.operators.cleaning import clean_feed
from roadlake.operators.sequence import DEFAULT_BUCKET_SECONDS, carry_forward, with_previous


def reporting_gaps(readings: DataFrame, max_silence_seconds: float = 120.0,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive readings of a device more than ``max_silence_seconds`` apart."""
    r = clean_feed(readings).select("id", "deviceId", "timestamp")
    p = with_previous(r, "deviceId", ["timestamp"], bucket_seconds=bucket_seconds)
    gap = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    return p.filter(gap > max_silence_seconds).select(
        "deviceId", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        gap.alias("gap_seconds"))


def trip_distance(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Great-circle distance per device and UTC day over consecutive positioned readings."""
    r = clean_feed(readings).filter(has_position(F.col("location"))).select(
        "id", "deviceId", "timestamp", latitude(F.col("location")).alias("lat"),
        longitude(F.col("location")).alias("lon"), utc_date(F.col("timestamp")).alias("day"))
    p = with_previous(r, "deviceId", ["lat", "lon", "day"], bucket_seconds=bucket_seconds)
    leg = F.when(F.col("prev_day") == F.col("day"),
                 haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")))
    return p.groupBy("deviceId", "day").agg(F.count("id").alias("readings"),
                                            F.coalesce(F.sum(leg), F.lit(0.0)).alias("distance_km"))


def minute_positions(readings: DataFrame, max_gap_seconds: int = 120,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every vehicle's position at each full UTC minute, interpolated between its readings.

    Minutes between two readings more than ``max_gap_seconds`` apart stay empty.
    Of several readings at one time the one with the smallest id counts.
    """
    lat, lon = latitude(F.col("location")), longitude(F.col("location"))
    r = clean_feed(readings).filter(lat.isNotNull() & lon.isNotNull())
    first = F.min(F.struct(F.col("id").isNull(), "id", lat.alias("lat"), lon.alias("lon")))
    r = r.groupBy("deviceId", "timestamp").agg(first.alias("r")).select(
        "deviceId", "timestamp", F.unix_micros("timestamp").alias("at"), "r.lat", "r.lon")
    p = with_previous(r, "deviceId", ["at", "lat", "lon"], tiebreak=[], bucket_seconds=bucket_seconds)
    minute = 60_000_000
    # Each reading fills the minutes after the one before it, up to its own time.
    near = F.coalesce(F.col("at") - F.col("prev_at") <= max_gap_seconds * 1_000_000, F.lit(False))
    start = F.when(near, F.floor(F.col("prev_at") / minute) + 1).otherwise(F.ceil(F.col("at") / minute))
    p = p.withColumn("start", start).withColumn("end", F.floor(F.col("at") / minute)).filter("start <= end")
    p = p.withColumn("m", F.explode(F.sequence("start", "end"))).withColumn("m", F.col("m") * minute)
    share = (F.col("m") - F.col("prev_at")) / (F.col("at") - F.col("prev_at"))

    def position(axis: str):
        between = F.col(f"prev_{axis}") + (F.col(axis) - F.col(f"prev_{axis}")) * share
        return F.when(F.col("m") == F.col("at"), F.col(axis)).otherwise(between)

    return p.select("deviceId", F.timestamp_micros("m").alias("minute"), position("lat").alias("latitude"),
                    position("lon").alias("longitude"))


def vehicle_attribute_history(readings: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Versioned history (type-2 dimension) of make, model, year and fuel type per device.

    A reading whose four values differ from the previous reading's starts a new
    version; ``valid_to`` is the first reading of the next version.
    """
    attrs = ["make", "model", "year", "fuelType"]
    r = clean_feed(readings).filter(F.col("make").isNotNull() & F.col("model").isNotNull()
                                    & F.col("year").isNotNull() & F.col("fuelType").isNotNull()) \
        .select("id", "deviceId", "timestamp", F.trim("make").alias("make"), F.trim("model").alias("model"),
                "year", F.trim("fuelType").alias("fuelType"))
    p = with_previous(r, "deviceId", attrs, bucket_seconds=bucket_seconds)
    changed = F.col("prev_make").isNull() | ~(
        (F.col("prev_make") == F.col("make")) & (F.col("prev_model") == F.col("model"))
        & (F.col("prev_year") == F.col("year")) & (F.col("prev_fuelType") == F.col("fuelType")))
    starts = p.filter(changed).select("id", "deviceId", "timestamp", *attrs)
    nxt = with_previous(starts, "deviceId", ["timestamp"], bucket_seconds=bucket_seconds, reverse=True)
    return nxt.select("deviceId", *attrs, F.col("timestamp").alias("valid_from"),
                      F.col("next_timestamp").alias("valid_to"),
                      F.col("next_timestamp").isNull().alias("is_current"))


def _with_session(readings: DataFrame, max_gap_seconds: float, bucket_seconds: int) -> DataFrame:
    """``readings`` with session_start, the time of the last reading at or before each that follows a longer silence."""
    p = with_previous(readings, "deviceId", ["timestamp"], bucket_seconds=bucket_seconds)
    opens = F.col("prev_timestamp").isNull() | \
        (seconds_between(F.col("timestamp"), F.col("prev_timestamp")) > max_gap_seconds)
    p = p.withColumn("__open", F.when(opens, F.col("timestamp")))
    return carry_forward(p, "deviceId", [F.col("timestamp"), F.col("id")], F.col("__open"), "session_start",
                         bucket_seconds=bucket_seconds)


def sessions(readings: DataFrame, max_gap_seconds: float = 600.0,
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Cut each device's readings into sessions separated by more than ``max_gap_seconds``.

    ``readings`` holds one row per reading (``id, deviceId, timestamp``).  A
    reading opens a session when it follows the previous one by more than the
    gap; every reading belongs to the last session opened at or before it.
    """
    s = _with_session(readings.select("id", "deviceId", "timestamp"), max_gap_seconds, bucket_seconds)
    return s.groupBy("deviceId", "session_start").agg(F.max("timestamp").alias("session_end"),
                                                      F.count("*").alias("readings"))


def trip_flows(readings: DataFrame, max_gap_seconds: float = 600.0, cells_per_degree: int = 10,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Trips between areas: how many, by how many vehicles, and how long they took on average.

    A silence of more than ``max_gap_seconds`` ends a trip.  Readings without id,
    device, time or position are left out, and so are trips of one reading.
    Areas are grid cells; the way back counts as another pair.
    """
    lat, lon = latitude(F.col("location")), longitude(F.col("location"))
    r = clean_feed(readings.filter(F.col("id").isNotNull() & lat.isNotNull() & lon.isNotNull())).select(
        "id", "deviceId", "timestamp", grid_cell(lat, cells_per_degree).alias("lat_cell"),
        grid_cell(lon, cells_per_degree).alias("lon_cell"))
    stop = F.struct("timestamp", "id", "lat_cell", "lon_cell")
    trips = _with_session(r, max_gap_seconds, bucket_seconds).groupBy("deviceId", "session_start") \
        .agg(F.min(stop).alias("from"), F.max(stop).alias("to"), F.count("*").alias("readings")).filter("readings > 1")
    minutes = seconds_between(F.col("to.timestamp"), F.col("from.timestamp")) / 60.0
    return trips.groupBy(*[F.col(f"{end}.{cell}").alias(f"{end}_{cell}")
                           for end in ("from", "to") for cell in ("lat_cell", "lon_cell")]) \
        .agg(F.count("*").alias("trips"), F.countDistinct("deviceId").alias("vehicles"), F.avg(minutes).alias("mean_minutes"))


def asof_latest(left: DataFrame, right: DataFrame, right_cols: list[str],
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """As-of join on ``deviceId``: each left row gets the latest right row at or before its time.

    Ties between right rows at the same time go to the smallest id.  No
    look-back limit applies; the scan carries across any number of hours.
    """
    lcols = left.columns
    l2 = left.select(*lcols, F.lit(1).alias("__side"),
                     F.lit(None).cast(right.select(F.struct(*right_cols)).schema[0].dataType).alias("__rv"))
    r1 = right.groupBy("deviceId", "timestamp").agg(F.min_by(F.struct(*right_cols), F.col("id")).alias("__rv"))
    r2 = r1.select(*[F.col(c) if c in ("deviceId", "timestamp") else F.lit(None).cast(left.schema[c].dataType).alias(c)
                     for c in lcols], F.lit(0).alias("__side"), "__rv")
    both = l2.unionByName(r2)
    out = carry_forward(both, "deviceId", [F.col("timestamp"), F.col("__side")], F.col("__rv"), "__r",
                        bucket_seconds=bucket_seconds)
    return out.filter(F.col("__side") == 1).select(*lcols, "__r")


def gps_with_position(gps: DataFrame, vehicle: DataFrame, max_age_seconds: float = 120.0,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each gps reading with the position of the device's latest vehicle reading at or before it.

    Only vehicle readings with a two-element location count, and only if at
    most ``max_age_seconds`` older than the gps reading.
    """
    g = clean_feed(gps).select("id", "deviceId", "timestamp")
    v = clean_feed(vehicle).filter(has_position(F.col("location"))).select(
        "id", "deviceId", "timestamp", latitude(F.col("location")).alias("latitude"),
        longitude(F.col("location")).alias("longitude"))
    j = asof_latest(g, v, ["id", "timestamp", "latitude", "longitude"], bucket_seconds)
    age = seconds_between(F.col("timestamp"), F.col("__r.timestamp"))
    ok = F.col("__r").isNotNull() & (age <= max_age_seconds)
    return j.select("id", "deviceId", "timestamp",
                    F.when(ok, F.col("__r.latitude")).alias("latitude"),
                    F.when(ok, F.col("__r.longitude")).alias("longitude"),
                    F.when(ok, age).alias("position_age_seconds"))


def weather_at_incident(reports: DataFrame, weather: DataFrame,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each incident report with the weather its vehicle last reported at or before it (no age limit)."""
    inc = clean_feed(reports).filter(is_real_incident(F.col("type"))).select("id", "incidentId", "deviceId",
                                                                             "timestamp")
    w = clean_feed(weather).select("id", "deviceId", "timestamp", "temperature", "weatherCondition",
                                   "precipitation", "windSpeed")
    j = asof_latest(inc, w, ["id", "timestamp", "temperature", "weatherCondition", "precipitation", "windSpeed"],
                    bucket_seconds)
    return j.select("id", "incidentId", "deviceId", "timestamp",
                    F.col("__r.id").alias("weather_id"), F.col("__r.timestamp").alias("weather_time"),
                    F.col("__r.temperature").alias("temperature"),
                    capitalised(F.col("__r.weatherCondition")).alias("weatherCondition"),
                    F.col("__r.precipitation").alias("precipitation"), F.col("__r.windSpeed").alias("windSpeed"))
