"""The city's condition per area and hour, kept up to date from the vehicle, weather and emergency streams.

Counted messages are stored by event date.  Each micro-batch works out anew the
areas and hours that it touches, from all their stored messages, and replaces
just those rows of the table.  So late and repeated messages come out right, in
whatever batches they arrive, and a batch reads no dates but its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.geo import grid_cell, latitude, longitude
from roadlake.functions.text import is_real_incident
from roadlake.functions.time import utc_date, utc_truncate
from roadlake.operators.feeds import decode_feed
from roadlake.sources.keyed_table import KeyedTable

SCHEMA = T.StructType() \
    .add("area", T.StructType().add("lat_cell", "long").add("lon_cell", "long").add("hour", "timestamp")) \
    .add("state", T.StructType().add("batch", "long").add("vehicles", "long").add("avg_speed", "double")
         .add("avg_temperature", "double").add("avg_precipitation", "double").add("incidents", "long"))


def city_table(root: str) -> KeyedTable:
    """One row per area and hour: ``area`` and ``state``, what was last worked out for it and by which batch."""
    return KeyedTable(f"{root}/conditions", "area", SCHEMA)


def _messages(batch: DataFrame, feed: str, topic: str, cells_per_degree: int) -> DataFrame:
    """The counting messages of one feed; measures of other feeds are NULL."""
    rows = decode_feed(batch, feed, topic=topic)
    measures = {
        "vehicle": ("vehicle", F.col("deviceId"), "string"),
        "speed": ("vehicle", F.when(F.col("speed") >= 0, F.col("speed")), "double"),
        "temperature": ("weather", F.col("temperature"), "double"),
        "precipitation": ("weather", F.col("precipitation"), "double"),
        "incident": ("emergency", F.when(is_real_incident(F.col("type")), F.col("incidentId")), "string"),
    }
    lat, lon = latitude(F.col("location")), longitude(F.col("location"))
    return rows.dropna(subset=["id", "deviceId", "timestamp"]).filter(lat.isNotNull() & lon.isNotNull()).select(
        F.lit(feed).alias("feed"), "id", utc_date(F.col("timestamp")).alias("event_date"),
        F.struct(grid_cell(lat, cells_per_degree).alias("lat_cell"), grid_cell(lon, cells_per_degree).alias("lon_cell"),
                 utc_truncate(F.col("timestamp"), 3600).alias("hour")).alias("area"),
        *[(value if feed == owner else F.lit(None)).cast(kind).alias(name) for name, (owner, value, kind) in measures.items()])


def update_city(batch: DataFrame, batch_id: int, root: str, topics: dict[str, str], cells_per_degree: int = 10) -> None:
    """Store a micro-batch's messages and bring the areas and hours that it touches up to date."""
    spark, log = batch.sparkSession, f"{root}/messages"
    rows = reduce(DataFrame.unionByName, [_messages(batch, feed, topics[feed], cells_per_degree)
                                          for feed in ("vehicle", "weather", "emergency")])
    rows.dropDuplicates(["feed", "id"]).write.mode("overwrite").partitionBy("event_date").parquet(f"{log}/batch_id={batch_id}")
    stored = spark.read.schema(T.StructType([*rows.schema, T.StructField("batch_id", T.LongType())])).parquet(log)
    new = stored.filter(F.col("batch_id") == batch_id)
    dates = [r[0] for r in new.select("event_date").distinct().collect()]
    touched = new.select("event_date", "area").distinct()
    known = stored.filter((F.col("batch_id") <= batch_id) & F.col("event_date").isin(dates)) \
        .join(touched, ["event_date", "area"], "left_semi").dropDuplicates(["feed", "id"])
    state = known.groupBy("area").agg(
        F.countDistinct("vehicle").alias("vehicles"), F.avg("speed").alias("avg_speed"),
        F.avg("temperature").alias("avg_temperature"), F.avg("precipitation").alias("avg_precipitation"),
        F.countDistinct("incident").alias("incidents"))
    values = [c for c in state.columns if c != "area"]
    state = state.select("area", F.struct(F.lit(batch_id).cast("long").alias("batch"), *values).alias("state"))
    city_table(root).merge(state, lambda found: found.groupBy("area").agg(F.max("state").alias("state")), batch_id)
