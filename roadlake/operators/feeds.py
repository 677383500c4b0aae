"""The five telemetry feeds: registry, schemas, decoding, splitting and routing.

A feed is an entry in ``FEEDS`` (name, default topic, stored table, schema), so
adding a sixth feed needs no new code path.  Two schema profiles exist:

* ``typed`` (default) loses no data: ``fuelType`` and ``vehicleType`` are read
  under the names the senders use, ``weatherCondition`` is text and
  ``location`` is ``ARRAY<DOUBLE>``;
* ``declared`` reproduces tables of the legacy ingest schemas: ``FuelType`` and
  ``VehicleType`` (so NULL unless a sender used those keys), an INT
  ``weatherCondition`` and ``location`` kept as JSON text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.config import default_topics
from roadlake.functions.ids import record_id
from roadlake.functions.json import decode_select, encode_json, payload_text

S, D, I, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampType()
LOC = T.ArrayType(T.DoubleType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class Feed:
    name: str
    topic: str
    table: str
    typed: T.StructType
    declared: T.StructType

    def schema(self, profile: str = "typed") -> T.StructType:
        if profile not in ("typed", "declared"):
            raise ValueError(f"unknown schema profile {profile!r}")
        return self.typed if profile == "typed" else self.declared

    @property
    def columns(self) -> list[str]:
        return self.typed.fieldNames()


FEEDS: dict[str, Feed] = {
    "vehicle": Feed(
        "vehicle", "vehicle_data", "vehicle_readings",
        _schema(("id", S), ("deviceId", S), ("timestamp", TS), ("location", LOC), ("speed", D),
                ("direction", S), ("make", S), ("model", S), ("year", I), ("fuelType", S)),
        _schema(("id", S), ("deviceId", S), ("timestamp", TS), ("location", S), ("speed", D),
                ("direction", S), ("make", S), ("model", S), ("year", I), ("FuelType", S)),
    ),
    "gps": Feed(
        "gps", "gps_data", "gps_readings",
        _schema(("id", S), ("deviceId", S), ("timestamp", TS), ("speed", D), ("direction", S),
                ("vehicleType", S)),
        _schema(("id", S), ("deviceId", S), ("timestamp", TS), ("speed", D), ("direction", S),
                ("VehicleType", S)),
    ),
    "traffic": Feed(
        "traffic", "traffic_data", "camera_snapshots",
        _schema(("id", S), ("deviceId", S), ("cameraId", S), ("location", LOC), ("timestamp", TS),
                ("snapshot", S)),
        _schema(("id", S), ("deviceId", S), ("cameraId", S), ("location", S), ("timestamp", TS),
                ("snapshot", S)),
    ),
    "weather": Feed(
        "weather", "weather_data", "weather_readings",
        _schema(("id", S), ("deviceId", S), ("location", LOC), ("timestamp", TS), ("temperature", D),
                ("weatherCondition", S), ("precipitation", D), ("windSpeed", D), ("humidity", I),
                ("airQualityIndex", D)),
        _schema(("id", S), ("deviceId", S), ("location", S), ("timestamp", TS), ("temperature", D),
                ("weatherCondition", I), ("precipitation", D), ("windSpeed", D), ("humidity", I),
                ("airQualityIndex", D)),
    ),
    "emergency": Feed(
        "emergency", "emergency_data", "incident_reports",
        _schema(("id", S), ("deviceId", S), ("incidentId", S), ("type", S), ("timestamp", TS),
                ("location", LOC), ("status", S), ("description", S)),
        _schema(("id", S), ("deviceId", S), ("incidentId", S), ("type", S), ("timestamp", TS),
                ("location", S), ("status", S), ("description", S)),
    ),
}

FEED_ORDER = ["vehicle", "gps", "traffic", "weather", "emergency"]

# Fields every feed carries with the same type: enough to key and time a record.
CORE_SCHEMA = _schema(("id", S), ("deviceId", S), ("timestamp", TS))

# Schema of a message as a Kafka source returns it.
MESSAGE_SCHEMA = _schema(("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
                         ("partition", I), ("offset", T.LongType()), ("timestamp", TS),
                         ("timestampType", I))


def feed_for_topic(topic: str, topics: dict[str, str] | None = None) -> Feed:
    topics = topics or default_topics()
    for name, t in topics.items():
        if t == topic:
            return FEEDS[name]
    raise KeyError(f"no feed is configured for topic {topic!r}")


def decode_feed(
    messages: DataFrame,
    feed: str,
    profile: str = "typed",
    topic: str | None = None,
    time_zone: str = "UTC",
    watermark: str | None = None,
    keep: tuple[str, ...] | list[str] = (),
    keep_raw: bool = False,
) -> DataFrame:
    """Decode one feed's messages into typed rows, in the feed's column order.

    Messages are selected by topic (the feed's default unless given) and each
    gives exactly one row; see ``functions.json`` for the field rules.  With
    ``watermark``, ``timestamp`` is marked as event time.  No stateful operator
    follows, so late rows are still kept.
    """
    f = FEEDS[feed]
    topic = topic or f.topic
    text = payload_text(F.col("value"))
    out = decode_select(messages.filter(F.col("topic") == F.lit(topic)), text, f.schema(profile), time_zone,
                        keep, keep_raw)
    if watermark:
        out = out.withWatermark("timestamp", watermark)
    return out


def decode_core(messages: DataFrame, time_zone: str = "UTC", keep=("topic", "partition", "offset"),
                object_flag: str | None = None) -> DataFrame:
    """Decode ``id``, ``deviceId`` and ``timestamp`` of every message, all topics at once.

    These three fields have the same name and type in every feed, so one pass
    gives what per-topic decoding gives for them.  ``object_flag`` names a
    column that tells whether the payload is one JSON object.
    """
    return decode_select(messages, payload_text(F.col("value")), CORE_SCHEMA, time_zone, keep, object_flag=object_flag)


# --- wide observations -> five feeds ---------------------------------------

def _observation_fields(feed: str) -> dict[str, Column]:
    # An observation's position is sent as [latitude, longitude] as recorded.
    loc = F.array(F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    common = {"deviceId": F.col("deviceId"), "timestamp": F.col("timestamp")}
    if feed == "vehicle":
        return {**common, "location": loc, "speed": F.col("speed"), "direction": F.col("direction"),
                "make": F.col("make"), "model": F.col("model"), "year": F.col("year"),
                "fuelType": F.col("fuelType")}
    if feed == "gps":
        return {**common, "speed": F.col("gpsSpeed"), "direction": F.col("direction"),
                "vehicleType": F.coalesce(F.col("vehicleType"), F.lit("private"))}
    if feed == "traffic":
        return {**common, "cameraId": F.col("cameraId"), "location": loc, "snapshot": F.col("snapshot")}
    if feed == "weather":
        return {**common, "location": loc, "temperature": F.col("temperature"),
                "weatherCondition": F.col("weatherCondition"), "precipitation": F.col("precipitation"),
                "windSpeed": F.col("windSpeed"), "humidity": F.col("humidity"),
                "airQualityIndex": F.col("airQualityIndex")}
    if feed == "emergency":
        return {**common, "incidentId": F.col("incidentId"), "type": F.col("type"), "location": loc,
                "status": F.col("status"), "description": F.col("description")}
    raise KeyError(feed)


def feed_record(feed: str, key: str = "obs_id") -> list[Column]:
    """Columns of one feed's record built from a wide observation row."""
    f = FEEDS[feed]
    fields = {"id": record_id(feed, F.col(key)), **_observation_fields(feed)}
    return [fields[c].cast(f.typed[c].dataType).alias(c) for c in f.columns]


def split_rows(observations: DataFrame, key: str = "obs_id") -> DataFrame:
    """The five feed records of each observation as rows of one table, from one scan.

    Columns: ``feed, <key>, id, deviceId, timestamp, latitude, longitude,
    speed, vehicleType``; gps has no position, only vehicle and gps carry a
    speed, and only gps a vehicle type.
    """
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    none_d, none_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    per_feed = {
        "vehicle": (lat, lon, F.col("speed").cast("double"), none_s),
        "gps": (none_d, none_d, F.col("gpsSpeed").cast("double"), F.coalesce(F.col("vehicleType"), F.lit("private"))),
        "traffic": (lat, lon, none_d, none_s),
        "weather": (lat, lon, none_d, none_s),
        "emergency": (lat, lon, none_d, none_s),
    }
    recs = [F.struct(F.lit(n).alias("feed"), record_id(n, F.col(key)).alias("id"), a.alias("latitude"),
                     b.alias("longitude"), c.alias("speed"), d.alias("vehicleType"))
            for n, (a, b, c, d) in ((n, per_feed[n]) for n in FEED_ORDER)]
    exploded = observations.select(key, "deviceId", "timestamp", F.inline(F.array(*recs)))
    return exploded.select("feed", key, "id", "deviceId", "timestamp", "latitude", "longitude", "speed",
                           "vehicleType")


def encoded_observations(observations: DataFrame, key: str = "obs_id", topics: dict[str, str] | None = None,
                         time_zone: str = "UTC") -> DataFrame:
    """All five feeds' messages (topic, key, value) from one scan of the observations.

    Each row is turned into five encoded records and exploded, so the table is
    read once and no shuffle is needed, however many observations there are.
    """
    topics = topics or default_topics()
    structs = []
    for name in FEED_ORDER:
        cols = feed_record(name, key)
        rec = F.struct(*cols)
        value = F.to_json(rec, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false",
                                "timeZone": time_zone})
        structs.append(F.struct(
            F.lit(topics[name]).alias("topic"),
            rec.getField("id").cast("binary").alias("key"),
            value.cast("binary").alias("value"),
        ))
    return observations.select(F.inline(F.array(*structs)))


def route_feeds(feeds: dict[str, DataFrame], topics: dict[str, str] | None = None, time_zone: str = "UTC") -> DataFrame:
    """Merge feed tables into one message table, each row tagged with its feed's topic.

    Each row is encoded with its own table's columns; duplicates are kept.
    """
    topics = topics or default_topics()
    parts = []
    for name in FEED_ORDER:
        if name not in feeds:
            continue
        df = feeds[name]
        parts.append(df.select(
            F.lit(topics[name]).alias("topic"),
            F.col("id").cast("string").cast("binary").alias("key"),
            encode_json(df, df.columns, time_zone).cast("binary").alias("value"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
