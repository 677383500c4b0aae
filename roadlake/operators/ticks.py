"""Ticks: the five feeds' records of one device at one event time.

The feeds of a tick share ``(deviceId, timestamp)`` (record ids are new for
every record, so they do not link feeds).  Rebuilding ticks does not need four
outer joins: the feeds are unioned and grouped once by tick, each feed's
columns picked from its smallest-id row inside the same aggregation.  That is a
single shuffle on a high-cardinality key, combined on the map side.
Redelivered copies share an id and values, so they need no separate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import has_position, latitude, longitude
from roadlake.functions.text import is_real_incident
from roadlake.functions.time import utc_date
from roadlake.operators.cleaning import clean_feed
from roadlake.operators.feeds import FEED_ORDER

# Columns each feed contributes to a wide tick.
TICK_FIELDS = {
    "vehicle": ["id", "location", "speed"],
    "gps": ["id", "speed"],
    "traffic": ["id", "location", "cameraId"],
    "weather": ["id", "location", "temperature", "weatherCondition"],
    "emergency": ["id", "location", "type", "status"],
}


def _tagged(feed: str, df: DataFrame, fields: list[str]) -> DataFrame:
    kept = df.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    rec = F.struct(*[F.col(c) for c in fields])
    return kept.select("deviceId", "timestamp", F.lit(feed).alias("__feed"), F.col("id").alias("__id"),
                       rec.alias(f"__{feed}"))


def feed_ticks(feeds: dict[str, DataFrame], fields: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per tick present in any feed, with a struct per feed (NULL when absent).

    Each feed's struct comes from its smallest id at that tick.
    """
    fields = fields or TICK_FIELDS
    names = [n for n in FEED_ORDER if n in feeds]
    parts = []
    for n in names:
        part = _tagged(n, feeds[n], fields[n])
        for other in names:
            if other != n:
                part = part.withColumn(f"__{other}", F.lit(None).cast(feeds[other].select(
                    F.struct(*[F.col(c) for c in fields[other]])).schema[0].dataType))
        parts.append(part.select("deviceId", "timestamp", "__feed", "__id", *[f"__{x}" for x in names]))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    aggs = [F.min_by(F.col(f"__{n}"), F.when(F.col("__feed") == n, F.col("__id"))).alias(n) for n in names]
    present = [F.max(F.col("__feed") == n).alias(f"has_{n}") for n in names]
    return u.groupBy("deviceId", "timestamp").agg(*aggs, *present)


def _present(n: str) -> Column:
    return F.coalesce(F.col(f"has_{n}"), F.lit(False))


def rebuild_ticks(feeds: dict[str, DataFrame]) -> DataFrame:
    """Wide ticks from the five stored feeds, keeping ticks that some feeds lack."""
    t = feed_ticks(feeds)
    loc = F.coalesce(*[F.when(has_position(F.col(f"{n}.location")), F.col(f"{n}.location"))
                       for n in ("vehicle", "traffic", "weather", "emergency")])
    return t.select(
        "deviceId", "timestamp",
        F.col("vehicle.id").alias("vehicle_id"), F.col("gps.id").alias("gps_id"),
        F.col("traffic.id").alias("traffic_id"), F.col("weather.id").alias("weather_id"),
        F.col("emergency.id").alias("emergency_id"),
        latitude(loc).alias("latitude"), longitude(loc).alias("longitude"),
        F.col("vehicle.speed").alias("speed"), F.col("gps.speed").alias("gpsSpeed"),
        F.col("traffic.cameraId").alias("cameraId"), F.col("weather.temperature").alias("temperature"),
        F.col("weather.weatherCondition").alias("weatherCondition"),
        F.col("emergency.type").alias("type"), F.col("emergency.status").alias("status"),
    )


def incomplete_ticks(feeds: dict[str, DataFrame]) -> DataFrame:
    """Ticks present in some feeds but not all, naming the missing feeds in feed order."""
    names = [n for n in FEED_ORDER if n in feeds]
    keep = {n: ["id"] for n in names}
    t = feed_ticks(feeds, keep)
    count = sum((_present(n).cast("int") for n in names), F.lit(0))
    missing = F.concat_ws(",", *[F.when(~_present(n), F.lit(n)) for n in names])
    return t.select("deviceId", "timestamp", count.alias("feeds_present"), missing.alias("missing")) \
        .filter((F.col("feeds_present") >= 1) & (F.col("feeds_present") < len(names)))


def location_mismatch(feeds: dict[str, DataFrame]) -> DataFrame:
    """Ticks whose position differs between the feeds that share it.

    Only locations with at least two elements count; ticks where two or more
    feeds have one and they are not all equal are listed with the number of
    distinct positions and the largest coordinate difference.
    """
    names = [n for n in ("vehicle", "traffic", "weather", "emergency") if n in feeds]
    t = feed_ticks({n: feeds[n] for n in names}, {n: ["id", "location"] for n in names})
    pts = F.filter(F.array(*[F.when(has_position(F.col(f"{n}.location")),
                                    F.struct(latitude(F.col(f"{n}.location")).alias("lat"),
                                             longitude(F.col(f"{n}.location")).alias("lon")))
                             for n in names]), lambda p: p.isNotNull())
    t = t.select("deviceId", "timestamp", pts.alias("pts"))
    lats = F.transform("pts", lambda p: p["lat"])
    lons = F.transform("pts", lambda p: p["lon"])
    diff = F.greatest(F.array_max(lats) - F.array_min(lats), F.array_max(lons) - F.array_min(lons))
    out = t.select("deviceId", "timestamp", F.size(F.array_distinct("pts")).alias("positions"),
                   diff.alias("max_diff_deg"), F.size("pts").alias("__n"))
    return out.filter((F.col("__n") >= 2) & (F.col("positions") > 1)).drop("__n")


def speed_disagreement(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """Per device, how far gps speed and vehicle speed differ on shared ticks."""
    t = feed_ticks({"vehicle": vehicle, "gps": gps}, {"vehicle": ["id", "speed"], "gps": ["id", "speed"]})
    d = t.filter(F.col("vehicle.speed").isNotNull() & F.col("gps.speed").isNotNull()) \
        .select("deviceId", F.abs(F.col("gps.speed") - F.col("vehicle.speed")).alias("d"))
    return d.groupBy("deviceId").agg(F.count("d").alias("ticks"), F.avg("d").alias("mean_abs_diff"),
                                     F.max("d").alias("max_abs_diff"))


def incident_with_snapshot(reports: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each incident report with the camera snapshot of the same tick (smallest id), if any."""
    inc = clean_feed(reports).filter(is_real_incident(F.col("type"))) \
        .select("id", "incidentId", "type", "deviceId", "timestamp")
    cam = snapshots.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()) \
        .groupBy("deviceId", "timestamp").agg(F.min(F.struct("id", "cameraId")).alias("__c"))
    j = inc.join(cam, ["deviceId", "timestamp"], "left")
    return j.select("id", "incidentId", "type", "deviceId", "timestamp",
                    F.col("__c.id").alias("snapshot_id"), F.col("__c.cameraId").alias("cameraId"))


def device_daily_coverage(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per device and UTC day: ticks seen in any feed and the share of them each feed delivered.

    A sensor or uplink outage shows as one feed's share dropping while the
    others stay near 1.  Built from one union and two aggregations.
    """
    names = [n for n in FEED_ORDER if n in feeds]
    t = feed_ticks(feeds, {n: ["id"] for n in names})
    per_day = t.groupBy("deviceId", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("ticks"),
        *[F.count(F.when(_present(n), 1)).alias(f"__{n}") for n in names])
    return per_day.select("deviceId", "day", "ticks",
                          *[(F.col(f"__{n}") / F.col("ticks")).alias(f"{n}_share") for n in names])
