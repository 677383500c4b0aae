"""One consistent view of feeds that are ingested at different speeds.

Every feed stores its batches on its own and notes the latest event time of
each.  A feed is complete up to its latest stored event time minus the
watermark's delay.  Publishing a view takes the earliest of these times as the
common moment and names the batches that belong to it.  Readers go by the newest
view: they switch to a new moment all at once, and what arrives meanwhile stays
hidden until the next view.  Views are made from the notes alone, without
reading any data again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlake.config import IngestConfig
from roadlake.operators.feeds import FEED_ORDER, FEEDS
from roadlake.sources.manifests import Manifests
from roadlake.streaming.ingest import AVAILABLE_NOW, feed_stream, stop_all

DELAY_SECONDS = 120


def _notes(spark: SparkSession, config: IngestConfig, topic: str) -> Manifests:
    return Manifests(spark, f"{config.table_path(topic)}-batches")


def start_batched_ingest(spark: SparkSession, config: IngestConfig, transport) -> dict[str, StreamingQuery]:
    """Start one query per feed that stores every micro-batch in a folder of its own and notes its latest event time."""
    def store(topic: str):
        def batch(rows: DataFrame, batch_id: int) -> None:
            folder = f"{config.table_path(topic)}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(folder)
            latest = spark.read.schema("timestamp timestamp").parquet(folder).agg(F.max(F.unix_micros("timestamp"))).first()[0]
            _notes(spark, config, topic).publish(batch_id, {"latest": latest})
        return batch

    queries = {}
    try:
        for feed in FEED_ORDER:
            topic = config.topics[feed]
            queries[feed] = feed_stream(spark, transport, feed, config).writeStream.foreachBatch(store(topic)) \
                .option("checkpointLocation", config.checkpoint_path(topic)).trigger(**(config.trigger or AVAILABLE_NOW)).start()
    except Exception:
        stop_all(queries)
        raise
    return queries


def publish_view(spark: SparkSession, config: IngestConfig, delay_seconds: int = DELAY_SECONDS) -> None:
    """Publish the common moment of all feeds as stored now; the moment never goes back."""
    views = Manifests(spark, f"{config.root}/views")
    before = views.latest() or {"moment": None, "feeds": {}}
    feeds = {}
    for feed in FEED_ORDER:
        notes = _notes(spark, config, config.topics[feed])
        known = before["feeds"].get(feed, {"batch": -1, "latest": None})
        new = [n for n in notes.numbers() if n > known["batch"]]
        times = [t for t in (known["latest"], *(notes.read(n)["latest"] for n in new)) if t is not None]
        feeds[feed] = {"batch": max(new, default=known["batch"]), "latest": max(times, default=None)}
    latest = [f["latest"] for f in feeds.values()]
    moment = None if None in latest else min(latest) - delay_seconds * 1_000_000
    views.publish(max(views.numbers(), default=-1) + 1, {"moment": moment, "feeds": feeds})


def read_view(spark: SparkSession, config: IngestConfig, columns: list[str] | None = None) -> DataFrame:
    """All feeds as of the common moment of the newest view: topic and ``columns`` of every row up to that moment.

    Rows without event time are not shown, and nothing is while a feed has no event time at all.
    """
    columns = columns or ["id", "deviceId", "timestamp"]
    view = Manifests(spark, f"{config.root}/views").latest()
    if not view or view["moment"] is None:
        none = spark.createDataFrame([], FEEDS["vehicle"].schema(config.profile))
        return none.select(F.lit("").alias("topic"), *columns)
    out = None
    for feed in FEED_ORDER:
        topic = config.topics[feed]
        # The column batch_id comes from the folders' names, so later batches are not even opened.
        schema = T.StructType([*FEEDS[feed].schema(config.profile).fields, T.StructField("batch_id", T.IntegerType())])
        rows = spark.read.schema(schema).parquet(config.table_path(topic)) \
            .filter((F.col("batch_id") <= view["feeds"][feed]["batch"])
                    & (F.col("timestamp") <= F.timestamp_micros(F.lit(view["moment"])))).select(F.lit(topic).alias("topic"), *columns)
        out = rows if out is None else out.unionByName(rows)
    return out
