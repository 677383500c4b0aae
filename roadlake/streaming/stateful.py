"""Stateful streaming jobs over the message streams.

Results that must be final over the whole stream (late messages included,
independent of batching and restarts) are kept exact in one of two ways:

* Spark's own state store (de-duplication by record id, windowed aggregates
  without eviction) with the query emitting changed rows in ``update`` mode;
  each micro-batch writes its changes to ``<table>/batch_id=<n>`` (replacing
  that folder on a replay), and the table's current content is the latest row
  per key;
* tables written once per micro-batch under its batch id, so that a replayed
  batch rewrites the same files (``operators.state_tables`` for state by key).

Use the RocksDB state store provider on clusters so state lives on local disk
and in checkpoints rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlake.functions.time import utc_date
from roadlake.operators.feeds import decode_feed

AVAILABLE_NOW = {"availableNow": True}


def dedup_key(id_col: str = "id") -> Column:
    """Key for de-duplication: the record id, or the message itself when there is none.

    Messages without an id are never merged with each other.
    """
    return F.coalesce(F.col(id_col), F.concat(F.lit("\u0000"), F.col("__msg")))


# --- changelog tables -----------------------------------------------------------

def _batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def earlier_batches(spark: SparkSession, table: str, batch_id: int) -> bool:
    """True when ``table`` holds a folder of a batch before ``batch_id``.

    State is looked up explicitly rather than by catching read errors, so a
    storage failure fails the micro-batch (and Spark retries it from the
    checkpoint) instead of being mistaken for a missing state.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return False
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            if int(name.split("=", 1)[1]) < batch_id:
                return True
    return False


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing it on a replay."""
    df.write.mode("overwrite").parquet(_batch_path(table, batch_id))


def latest_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Current content of a changelog table: the row of the highest batch per key.

    An aggregation (combined on the map side) rather than a window, so a key
    changed in every micro-batch of a long-running stream costs one partial row
    per task.
    """
    df = spark.read.parquet(table)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col("__v").getField(c).alias(c) for c in values])


def run_to_changelog(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                     output_mode: str = "update") -> StreamingQuery:
    """Run a streaming query, writing each batch's (changed) rows under ``table``."""
    return stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id)) \
        .trigger(**(trigger or AVAILABLE_NOW)).start()


# --- de-duplicated ingest ---------------------------------------------------------

def dedup_stream(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies (same decoded id) however far apart they arrive.

    The state holds one key per record id seen; rows without an id pass
    through, each kept once per message.
    """
    return stream.withColumn("__k", dedup_key()).dropDuplicates(["__k"]).drop("__k", "__msg")


def decoded_with_message_id(raw: DataFrame, feed: str, topic: str) -> DataFrame:
    """A feed's decoded stream with ``__msg``, the message's own coordinates."""
    return decode_feed(raw, feed, topic=topic,
                       keep=[F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"),
                                         F.col("offset").cast("string")).alias("__msg")])


# --- joining two streams ---------------------------------------------------------------

TICK_SIDES = {
    "vehicle": ("vehicle_id", ["speed"]),
    "weather": ("weather_id", ["temperature", "weatherCondition", "airQualityIndex"]),
}


def join_ticks(batch: DataFrame, batch_id: int, root: str, topics: dict[str, str]) -> None:
    """Store a micro-batch's vehicle and weather rows by event date and write the pairs they complete.

    Copies of a record carry the same event time, so the stored rows of the
    batch's dates show which records are new.  A replayed batch rewrites its own folders.
    """
    spark, new, before, dates = batch.sparkSession, {}, {}, set()
    for feed, (record, values) in TICK_SIDES.items():
        table = f"{root}/{feed}"
        rows = decode_feed(batch, feed, topic=topics[feed]).dropna(subset=["id", "deviceId", "timestamp"]) \
            .select(F.col("id").alias(record), "deviceId", "timestamp", *values).dropDuplicates([record]) \
            .withColumn("event_date", utc_date(F.col("timestamp"))).persist()
        own_dates = [r[0] for r in rows.select("event_date").distinct().collect()]
        dates |= set(own_dates)
        if earlier_batches(spark, table, batch_id):
            stored = spark.read.schema(rows.schema).parquet(table).filter(F.col("batch_id") < batch_id).drop("batch_id")
            known = stored.filter(F.col("event_date").isin(own_dates)).select(record, "event_date")
            fresh = rows.join(known, [record, "event_date"], "left_anti")
            before[feed] = stored
        else:
            fresh = rows
        fresh.write.mode("overwrite").partitionBy("event_date").parquet(_batch_path(table, batch_id))
        rows.unpersist()
        new[feed] = spark.read.schema(rows.schema).parquet(_batch_path(table, batch_id))
    keys = ["deviceId", "timestamp", "event_date"]
    pairs = new["vehicle"].join(new["weather"], keys)
    for feed, other in (("vehicle", "weather"), ("weather", "vehicle")):
        if other in before:
            stored = before[other].filter(F.col("event_date").isin(list(dates)))
            pairs = pairs.unionByName(new[feed].join(stored, keys))
    write_batch(pairs.select("deviceId", "timestamp", "vehicle_id", "weather_id", *TICK_SIDES["vehicle"][1],
                             *TICK_SIDES["weather"][1]), f"{root}/pairs", batch_id)
