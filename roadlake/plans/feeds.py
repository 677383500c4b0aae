"""Named jobs over a telemetry folder: decoding and encoding feeds.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.geo import latitude, longitude, pack_location
from roadlake.functions.ids import record_id
from roadlake.operators.cleaning import dedup_feed_records as dedup_records
from roadlake.operators.feeds import CORE_SCHEMA, decode_feed, encoded_observations, route_feeds as route
from roadlake.operators.feeds import split_rows
from roadlake.functions.json import decode_json as decode, encode_messages as encode
from roadlake.sources.tables import OBSERVATIONS, read_feed, read_feeds, read_messages, read_table


def vehicle_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle topic decoded into typed rows (one per message, copies included)."""
    return decode_feed(read_messages(spark, folder), "vehicle")


def gps_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The gps topic decoded into typed rows; this feed has no position."""
    return decode_feed(read_messages(spark, folder), "gps")


def traffic_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic camera topic decoded into typed rows; snapshots are kept as sent."""
    return decode_feed(read_messages(spark, folder), "traffic")


def weather_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The weather topic decoded into typed rows; the condition stays text as sent."""
    return decode_feed(read_messages(spark, folder), "weather")


def emergency_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The emergency topic decoded into typed rows; incident type 'None' stays text."""
    return decode_feed(read_messages(spark, folder), "emergency")


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload decoded against ``id, deviceId, timestamp``, keeping the raw text."""
    return decode(read_messages(spark, folder), CORE_SCHEMA, keep=("topic", "partition", "offset"), keep_raw=True)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored vehicle readings turned into keyed JSON messages (shown as text)."""
    msgs = encode(read_feed(spark, folder, "vehicle"), "vehicle_data")
    return msgs.select("topic", F.col("key").cast("string").alias("key_text"),
                       F.col("value").cast("string").alias("value_text"))


def route_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The five stored feeds merged into one message table tagged by topic, duplicates kept."""
    msgs = route(read_feeds(spark, folder))
    return msgs.select("topic", F.col("key").cast("string").alias("key_text"),
                       F.col("value").cast("string").alias("value_text"))


def split_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Wide observations split into five feed records each, with stable ids."""
    obs = read_table(spark, folder, OBSERVATIONS)
    return split_rows(obs)


def record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A deterministic id per observation in the ``vehicle`` namespace."""
    obs = read_table(spark, folder, OBSERVATIONS)
    return obs.select("obs_id", record_id("vehicle", F.col("obs_id")).alias("id"))


def coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Latitude and longitude unpacked from stored locations and packed back."""
    v = read_feed(spark, folder, "vehicle")
    lat, lon = latitude(F.col("location")), longitude(F.col("location"))
    return v.select("id", lat.alias("latitude"), lon.alias("longitude"), pack_location(lat, lon).alias("location"))


def dedup_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored vehicle readings without redelivered copies and undecodable rows."""
    return dedup_records(read_feed(spark, folder, "vehicle"))
