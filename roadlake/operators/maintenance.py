"""Table maintenance: compacting stored feeds, erasing a vehicle from them, and back-filling them from a message backlog."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.config import default_topics
from roadlake.functions.time import utc_date
from roadlake.operators.feeds import FEED_ORDER, FEEDS, decode_feed


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _swap(spark: SparkSession, path: str, staging: str) -> str:
    """Move the table at ``path`` aside and the complete one at ``staging`` into its place; the old one's new path."""
    fs, table, jvm = _fs(spark, path)
    replaced = f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex}"
    old, new = jvm.org.apache.hadoop.fs.Path(replaced), jvm.org.apache.hadoop.fs.Path(staging)
    if not fs.rename(table, old):
        raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(new, table):
        fs.rename(old, table)
        raise RuntimeError(f"could not move the new table into {path}")
    return replaced


def compact_feed(spark: SparkSession, path: str, target_file_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite the stored feed at ``path`` partitioned by ``event_date`` (UTC date of timestamp).

    The new files are written next to the table first; only when they are
    complete is the old folder moved aside (to ``<path>.replaced-<id>``, left
    for the caller to remove) and the new one moved into place.  Every row is
    kept, repeats and all-NULL rows included.  Returns the path of the old
    files.  The number of output files is the input size over
    ``target_file_bytes``.
    """
    src = spark.read.parquet(path)
    row = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")]
    out = src.select("*", *row).withColumn("event_date", utc_date(F.col("timestamp")))
    staging = f"{path.rstrip('/')}.compacting-{uuid.uuid4().hex}"
    fs, table, _ = _fs(spark, path)
    files = max(int(math.ceil(fs.getContentSummary(table).getLength() / target_file_bytes)), 1)
    # Each output partition holds a slice of one date.  The row's old place splits
    # the undecodable rows too, which all have neither date nor id.
    out.repartitionByRange(files, "event_date", "id", "__file", "__row").drop("__file", "__row") \
        .write.partitionBy("event_date").parquet(staging)
    return _swap(spark, path, staging)


def erase_vehicle(spark: SparkSession, tables: list[str], device: str) -> list[str]:
    """Rewrite the stored feeds at ``tables`` without the rows of vehicle ``device``.

    Tables that hold nothing about it stay as they are.  All new tables are
    complete before the first old one is moved aside.  Returns the folders of
    the old files: they still hold the vehicle's rows, so the caller must delete
    them to complete the erasure.
    """
    staged = []
    for path in tables:
        stored = spark.read.parquet(path)
        if stored.filter(F.col("deviceId") == device).isEmpty():
            continue
        staging = f"{path.rstrip('/')}.erasing-{uuid.uuid4().hex}"
        kept = stored.filter(~F.col("deviceId").eqNullSafe(F.lit(device)))
        kept.write.partitionBy(*[c for c in ["event_date"] if c in stored.columns]).parquet(staging)
        staged.append((path, staging))
    return [_swap(spark, path, staging) for path, staging in staged]


# The fields that tables with declared schemas lost: feed, field, and the column that stands for it there.
LOST_FIELDS = {"vehicle": ("fuelType", "FuelType"), "gps": ("vehicleType", "VehicleType"), "weather": ("weatherCondition", "weatherCondition")}
_NUMBER = r"-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?"
_NUMBERS = rf"^\s*\[\s*({_NUMBER}(\s*,\s*{_NUMBER})*)?\s*\]\s*$"


def upgrade_declared_tables(spark: SparkSession, messages: DataFrame, tables: dict[str, str],
                            topics: dict[str, str] | None = None) -> dict[str, str]:
    """Rewrite feed tables stored with the declared schemas with the typed ones, row by row.

    ``tables`` maps feed name to the path of its table, ``messages`` are those
    that the broker still holds.  Lost fields are taken from the held message
    with the row's id (the one with the lowest partition and offset); without
    one, what is stored stays.  A location that is no list of numbers becomes
    NULL.  All new tables are complete before the first old one is moved aside.
    Returns where the old tables' files are now, for the caller to delete.  Stop
    the ingest first and continue it in a new place, as its sinks list the files
    that they wrote by path.
    """
    topics, staged = topics or default_topics(), {}
    for feed, path in tables.items():
        rows = spark.read.schema(FEEDS[feed].declared).parquet(path)
        if "location" in rows.columns:
            rows = rows.withColumn("location", F.when(F.col("location").rlike(_NUMBERS), F.from_json("location", "array<double>")))
        if feed in LOST_FIELDS:
            field, stored = LOST_FIELDS[feed]
            held = decode_feed(messages, feed, topic=topics[feed], keep=("partition", "offset")).filter(F.col("id").isNotNull()) \
                .groupBy("id").agg(F.min(F.struct("partition", "offset", field)).getField(field).alias("__held"))
            rows = rows.withColumnRenamed(stored, "__stored").join(held, "id", "left") \
                .withColumn(field, F.coalesce("__held", F.col("__stored").cast("string")))
        staging = f"{path.rstrip('/')}.upgrading-{uuid.uuid4().hex}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in FEEDS[feed].typed]).write.parquet(staging)
        staged[feed] = staging
    return {feed: _swap(spark, tables[feed], staging) for feed, staging in staged.items()}


def backfill(spark: SparkSession, messages: DataFrame, tables: dict[str, str],
             topics: dict[str, str] | None = None) -> None:
    """Insert decoded messages whose id is not stored yet into the stored feed tables.

    ``tables`` maps feed name to the path of its stored table.  Existing rows
    are never touched; of several messages with one id the one with the lowest
    (partition, offset) is inserted; rows with a NULL id are not inserted.
    Running it again on the same input inserts nothing.  Each feed is one
    job: the messages are reduced to one row per id (combined on the map side),
    anti-joined with the stored ids on a shuffle keyed by id, and appended.
    """
    topics = topics or default_topics()
    for feed in FEED_ORDER:
        if feed not in tables:
            continue
        cols = FEEDS[feed].columns
        decoded = decode_feed(messages, feed, topic=topics[feed], keep=("partition", "offset"))
        first = decoded.filter(F.col("id").isNotNull()).groupBy("id").agg(
            F.min_by(F.struct(*cols), F.struct("partition", "offset")).alias("__r")) \
            .select(*[F.col("__r").getField(c).alias(c) for c in cols])
        existing = spark.read.schema(FEEDS[feed].typed).parquet(tables[feed]).select("id")
        new = first.join(existing.filter(F.col("id").isNotNull()).distinct(), "id", "left_anti").select(*cols)
        new.write.mode("append").parquet(tables[feed])
