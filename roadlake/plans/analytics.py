"""Named jobs over a telemetry folder: journeys, ticks, incidents and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import cameras as cam
from roadlake.operators import events
from roadlake.operators import incidents as inc
from roadlake.operators import journeys as jr
from roadlake.operators import reports as rp
from roadlake.operators import ticks as tk
from roadlake.operators import tracks as tr
from roadlake.sources.tables import JOURNEY_STEPS, JOURNEYS, read_feed, read_feeds, read_table, stored


def _journeys(spark: SparkSession, folder: str):
    return read_table(spark, folder, JOURNEYS), read_table(spark, folder, JOURNEY_STEPS)


# --- journeys ---------------------------------------------------------------

def accumulate_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every recorded journey step."""
    return jr.accumulate_time(*_journeys(spark, folder))


def accumulate_position(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-reckoned position of every recorded journey step."""
    return jr.accumulate_position(*_journeys(spark, folder))


def replay_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Timed tracks of the journeys, trimmed at their first arrival."""
    return jr.replay_journeys(*_journeys(spark, folder))


def journey_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per journey: steps, first arrival and end point."""
    return jr.journey_summary(*_journeys(spark, folder))


def arrival_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: journeys, arrivals and mean minutes to arrive."""
    return jr.arrival_times(*_journeys(spark, folder))


def flag_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Stored vehicle readings flagged when at or beyond the route's destination quadrant."""
    return jr.flag_arrival(read_feed(spark, folder, "vehicle")).select("id", "deviceId", "timestamp", "arrived")


def trim_at_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's readings before its first arrival at the destination quadrant."""
    return jr.trim_at_arrival(read_feed(spark, folder, "vehicle")).select("id", "deviceId", "timestamp")


# --- ticks -----------------------------------------------------------------------

def rebuild_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Wide ticks rebuilt from the five stored feeds."""
    return tk.rebuild_ticks(read_feeds(spark, folder))


def incomplete_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks that landed in only some feeds, with the missing feed names."""
    return tk.incomplete_ticks(read_feeds(spark, folder))


def location_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks whose feeds disagree on the position."""
    return tk.location_mismatch(read_feeds(spark, folder, ["vehicle", "traffic", "weather", "emergency"]))


def speed_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle, how much gps and vehicle speeds differ on shared ticks."""
    return tk.speed_disagreement(read_feed(spark, folder, "vehicle"), read_feed(spark, folder, "gps"))


def incident_with_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Incident reports paired with the camera snapshot of the same tick."""
    return tk.incident_with_snapshot(read_feed(spark, folder, "emergency"), read_feed(spark, folder, "traffic"))


def gps_with_position(spark: SparkSession, folder: str) -> DataFrame:
    """Gps readings with the latest vehicle position at most two minutes older."""
    return tr.gps_with_position(read_feed(spark, folder, "gps"), read_feed(spark, folder, "vehicle"))


def weather_at_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Incident reports with the weather last reported at or before them."""
    return tr.weather_at_incident(read_feed(spark, folder, "emergency"), read_feed(spark, folder, "weather"))


def device_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and day: ticks seen and the share each feed delivered."""
    return tk.device_daily_coverage(read_feeds(spark, folder))


# --- sequences --------------------------------------------------------------------

def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of more than two minutes between consecutive vehicle readings."""
    return tr.reporting_gaps(read_feed(spark, folder, "vehicle"))


def trip_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance per vehicle and day."""
    return tr.trip_distance(read_feed(spark, folder, "vehicle"))


def minute_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where was every vehicle at each full minute?  Interpolated between its readings."""
    return tr.minute_positions(read_feed(spark, folder, "vehicle"))


def trip_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Where do people drive from and to?"""
    return tr.trip_flows(read_feed(spark, folder, "vehicle"))


def vehicle_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned make, model, year and fuel type per vehicle."""
    return tr.vehicle_attribute_history(read_feed(spark, folder, "vehicle"))


# --- incidents ----------------------------------------------------------------------

def incident_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per incident, merged from its reports."""
    return inc.incident_latest_status(inc.incident_state(read_feed(spark, folder, "emergency")))


def active_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents still open at the end of the data."""
    return inc.active_incidents(inc.incident_state(read_feed(spark, folder, "emergency")))


def incident_reopen_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per incident: status reports and how often it was reopened after being resolved."""
    return inc.incident_reopen_counts(read_feed(spark, folder, "emergency"))


def incident_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and distinct incidents per day, type and status."""
    return inc.incident_counts_daily(read_feed(spark, folder, "emergency"))


def incident_resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from each incident's first Active report to its first Resolved one after it."""
    return inc.incident_resolution_time(read_feed(spark, folder, "emergency"))


def incident_speed_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Did traffic slow down around an incident?  Mean speed within 5 km, half an hour before and after."""
    return inc.incident_speed_impact(read_feed(spark, folder, "emergency"), read_feed(spark, folder, "vehicle"))


def incident_events(spark: SparkSession, folder: str) -> DataFrame:
    """Which events do the incident reports of all vehicles describe?  Stores the event of every report."""
    return events.incident_events(stored(events.assign_events(read_feed(spark, folder, "emergency")), "incident-events"))


# --- reports -------------------------------------------------------------------------

def camera_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passages and vehicles per traffic camera and hour."""
    return rp.camera_hourly_counts(read_feed(spark, folder, "traffic"))


def camera_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long do vehicles stay at each camera?"""
    return cam.camera_dwell_times(read_feed(spark, folder, "traffic"))


def camera_route_delays(spark: SparkSession, folder: str) -> DataFrame:
    """When was traffic between two cameras slower than usual?"""
    return cam.camera_route_delays(read_feed(spark, folder, "traffic"))


def camera_reach_times(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """How fast does one reach every other camera from ``start``, by default the busiest one?"""
    snapshots = read_feed(spark, folder, "traffic")
    if start is None:
        busiest = rp.busiest_cameras(snapshots, 1).first()
        start = busiest and busiest.cameraId
    return cam.camera_reach_times(snapshots, start)


def busiest_cameras(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cameras with the most passages."""
    return rp.busiest_cameras(read_feed(spark, folder, "traffic"))


def top_speed_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vehicles with the highest recorded speed."""
    return rp.top_speed_devices(read_feed(spark, folder, "vehicle"))


def weather_condition_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of weather readings per condition per day."""
    return rp.weather_condition_share(read_feed(spark, folder, "weather"))


def grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle readings and vehicles per 0.01-degree cell."""
    return rp.grid_density(read_feed(spark, folder, "vehicle"))


def weather_hourly_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather per 0.1-degree cell."""
    return rp.weather_hourly_by_cell(read_feed(spark, folder, "weather"))


def air_quality_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Daily air quality met by each vehicle."""
    return rp.air_quality_by_device(read_feed(spark, folder, "weather"))


def daily_device_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily readings, speeds and incidents per vehicle."""
    return rp.daily_device_report(read_feed(spark, folder, "vehicle"), read_feed(spark, folder, "emergency"))


def speed_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than three standard deviations from the vehicle's mean speed."""
    return rp.speed_anomalies(read_feed(spark, folder, "vehicle"))


def speed_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile speed per vehicle."""
    return rp.speed_percentiles_approx(read_feed(spark, folder, "vehicle"))
