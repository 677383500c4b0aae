"""Incidents: one current row per incident, merged from its reports.

An incident (``incidentId``) may be reported at several ticks of one device,
with its status moving between Active and Resolved.  The state of an incident
is a mergeable summary, so reports can be merged in any batches and in any
order and the table comes out the same:

* the latest report (greatest timestamp, ties to the greatest id) among
  those with a status, else among all reports;
* the first and last report times;
* the number of distinct reports.

``operators.state_tables`` keeps these summaries in a table and recognises
reports that came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.geo import earth_xyz_km, haversine_km, latitude, longitude
from roadlake.functions.text import incident_status, incident_type, is_real_incident
from roadlake.functions.time import seconds_between, utc_date
from roadlake.operators.cleaning import clean_feed
from roadlake.operators.sequence import with_previous

STATE_SCHEMA = T.StructType([
    T.StructField("incidentId", T.StringType()),
    T.StructField("latest", T.StructType([
        T.StructField("has_status", T.BooleanType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
    ])),
    T.StructField("first_reported", T.TimestampType()),
    T.StructField("last_reported", T.TimestampType()),
    T.StructField("reports", T.LongType()),
])


def canonical_reports(reports: DataFrame) -> DataFrame:
    """Cleaned reports with canonical ``type`` and ``status`` spelling."""
    return clean_feed(reports).withColumn("type", incident_type(F.col("type"))) \
        .withColumn("status", incident_status(F.col("status")))


def summaries(fresh: DataFrame) -> DataFrame:
    """Per-incident state of reports not merged before (one row per report id)."""
    latest = F.struct(F.col("status").isNotNull().alias("has_status"), "timestamp", "id", "deviceId", "type", "status")
    return fresh.groupBy("incidentId").agg(
        F.max(latest).alias("latest"),
        F.min("timestamp").alias("first_reported"),
        F.max("timestamp").alias("last_reported"),
        F.count("id").alias("reports"),
    )


def incident_state(reports: DataFrame) -> DataFrame:
    """The incident state table built from one batch of reports."""
    return summaries(canonical_reports(reports).filter(F.col("incidentId").isNotNull()))


def merge_summaries(states: DataFrame) -> DataFrame:
    """One state per incident from several that share no report."""
    return states.groupBy("incidentId").agg(
        F.max("latest").alias("latest"),
        F.min("first_reported").alias("first_reported"),
        F.max("last_reported").alias("last_reported"),
        F.sum("reports").alias("reports"),
    )


def incident_latest_status(state: DataFrame) -> DataFrame:
    """The current row of each incident from its state."""
    return state.select(
        "incidentId",
        F.col("latest.deviceId").alias("deviceId"),
        F.col("latest.type").alias("type"),
        F.col("latest.status").alias("status"),
        "first_reported", "last_reported",
        F.col("reports").cast("bigint").alias("reports"),
    )


def active_incidents(state: DataFrame) -> DataFrame:
    """Incidents still open: latest status Active and a real incident type."""
    cur = incident_latest_status(state)
    return cur.filter((F.col("status") == "Active") & is_real_incident(F.col("type"))).select(
        "incidentId", "deviceId", "type", F.col("first_reported").alias("since"), "last_reported")


def incident_counts_daily(reports: DataFrame) -> DataFrame:
    """Reports and distinct incidents per UTC day, canonical type and status."""
    r = canonical_reports(reports).withColumn("day", utc_date(F.col("timestamp")))
    return r.groupBy("day", "type", "status").agg(
        F.count("id").alias("reports"),
        F.countDistinct("incidentId").alias("incidents"),
    )


def incident_resolution_time(reports: DataFrame) -> DataFrame:
    """How long each incident stayed open: first Active report to the first Resolved at or after it."""
    r = clean_feed(reports.filter(F.col("incidentId").isNotNull() & F.col("status").isNotNull()))
    st = F.lower(F.trim(F.col("status")))
    active = r.filter(st == "active").groupBy("incidentId").agg(
        F.min(F.struct("timestamp", "id", "deviceId")).alias("__open"))
    resolved = r.filter(st == "resolved").select("incidentId", F.col("timestamp").alias("__res"))
    joined = active.join(resolved, "incidentId").filter(F.col("__res") >= F.col("__open.timestamp"))
    first = joined.groupBy("incidentId", "__open").agg(F.min("__res").alias("resolved"))
    return first.select(
        "incidentId", F.col("__open.deviceId").alias("deviceId"), F.col("__open.timestamp").alias("opened"),
        "resolved", (seconds_between(F.col("resolved"), F.col("__open.timestamp")) / 60.0).alias("minutes_to_resolve"),
    )


def incident_reopen_counts(reports: DataFrame) -> DataFrame:
    """Per incident: reports with a status, and how often it went back from Resolved to Active.

    Reports run in (timestamp, id) order within an incident; each Active report
    directly after a Resolved one counts as a reopening.  The previous report is
    found with the bucketed ordered scan, so one incident with very many
    reports is still spread over many tasks.
    """
    r = canonical_reports(reports).filter(F.col("incidentId").isNotNull() & F.col("status").isNotNull()) \
        .select("id", "incidentId", "timestamp", "status")
    p = with_previous(r, "incidentId", ["status"])
    reopened = (F.col("prev_status") == "Resolved") & (F.col("status") == "Active")
    return p.groupBy("incidentId").agg(F.count("*").alias("reports"),
                                       F.count(F.when(reopened, 1)).alias("reopened"))


# --- effect on traffic ------------------------------------------------------------

def _positioned(feed: DataFrame) -> DataFrame:
    """A cleaned feed with lat and lon, and the place as x, y, z in km from the earth's centre."""
    placed = clean_feed(feed).withColumn("lat", latitude(F.col("location"))) \
        .withColumn("lon", longitude(F.col("location"))).filter("lat is not null and lon is not null")
    return placed.withColumns(dict(zip("xyz", earth_xyz_km(F.col("lat"), F.col("lon")))))


def incident_speed_impact(reports: DataFrame, readings: DataFrame, radius_km: float = 5.0,
                          minutes: int = 30) -> DataFrame:
    """Per incident: number and mean speed of nearby readings before and after its first report.

    Space is cut into cubes and time into slices, both twice as wide as the
    search reaches.  So an incident meets the readings of at most two slices per
    axis in an equality join, and readings are not copied.  Cubes work alike at
    the poles and the date line.
    """
    reach = radius_km * 1.001
    span = minutes * 60_000_000
    found = _positioned(reports).filter(F.col("incidentId").isNotNull() & is_real_incident(F.col("type"))) \
        .groupBy("incidentId").agg(F.min(F.struct("timestamp", "id", "lat", "lon", "x", "y", "z")).alias("r")) \
        .select("incidentId", F.col("r.timestamp").alias("reported_at"), F.unix_micros("r.timestamp").alias("at"),
                F.col("r.lat").alias("i_lat"), F.col("r.lon").alias("i_lon"), "r.x", "r.y", "r.z")
    cells = found
    for axis, far, cell in (("x", reach, "cx"), ("y", reach, "cy"), ("z", reach, "cz"), ("at", span, "ct")):
        low, high = (F.floor((F.col(axis) + d) / (2 * far)) for d in (-far, far))
        cells = cells.withColumn(cell, F.explode(F.sequence(low, high)))
    near = _positioned(readings).filter(F.col("speed") >= 0).withColumn("t", F.unix_micros("timestamp")).select(
        "speed", "lat", "lon", "t", *[F.floor(F.col(a) / (2 * reach)).alias(f"c{a}") for a in "xyz"],
        F.floor(F.col("t") / (2 * span)).alias("ct"))
    met = cells.join(near, ["cx", "cy", "cz", "ct"]).filter(
        F.col("t").between(F.col("at") - span, F.col("at") + span)
        & (haversine_km(F.col("i_lat"), F.col("i_lon"), F.col("lat"), F.col("lon")) <= radius_km))
    before, after = (F.when(side, F.col("speed")) for side in (F.col("t") < F.col("at"), F.col("t") >= F.col("at")))
    speeds = met.groupBy("incidentId").agg(
        F.count(before).alias("readings_before"), F.avg(before).alias("speed_before"),
        F.count(after).alias("readings_after"), F.avg(after).alias("speed_after"))
    return found.select("incidentId", "reported_at").join(speeds, "incidentId", "left") \
        .fillna(0, subset=["readings_before", "readings_after"])
