"""Ingest: topics to checkpointed Parquet tables, one streaming query per feed.

Each topic is read from its earliest offset, decoded with its feed's schema,
marked with a two-minute event-time watermark and appended to
``<root>/<topic>`` with its own checkpoint at ``<root>/checkpoints/<topic>``.
No stateful operator follows the watermark, so late rows are still stored.
The Parquet sink commits each micro-batch once: a restart on the same
checkpoint resumes after the last committed batch, neither losing nor
repeating a message.

``run_ingest`` stores what is there; ``run_until`` goes on storing what arrives
until it is told to stop.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlake.config import IngestConfig
from roadlake.operators.feeds import FEED_ORDER, FEEDS, decode_feed
from roadlake.sources.manifests import Manifests

AVAILABLE_NOW = {"availableNow": True}
KEEP_RUNNING = {"processingTime": "0 seconds"}

# Where a stored row's message stood in its topic, kept on request.
ORIGIN_SCHEMA = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                 T.StructField("broker_time", T.TimestampType())]


def write_feed(stream: DataFrame, root: str, topic: str, trigger: dict | None = None,
               query_name: str | None = None) -> StreamingQuery:
    """Append a decoded feed stream to ``<root>/<topic>``, checkpointed at ``<root>/checkpoints/<topic>``.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords; the default
    processes what is available now and stops.
    """
    root = root.rstrip("/")
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("path", f"{root}/{topic}").option("checkpointLocation", f"{root}/checkpoints/{topic}") \
        .trigger(**(trigger or AVAILABLE_NOW))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def feed_stream(spark: SparkSession, transport, feed: str, config: IngestConfig) -> DataFrame:
    """One feed's decoded, watermarked stream."""
    topic = config.topics[feed]
    raw = transport.read_stream(spark, topic)
    origin = ["partition", "offset", F.col("timestamp").alias("broker_time")]
    return decode_feed(raw, feed, profile=config.profile, topic=topic, time_zone=config.time_zone,
                       watermark=config.watermark, keep=origin if config.keep_origin else ())


def start_ingest(spark: SparkSession, config: IngestConfig, transport) -> dict[str, StreamingQuery]:
    """Start the five feed queries; each has its own progress and checkpoint."""
    queries = {}
    try:
        for feed in FEED_ORDER:
            stream = feed_stream(spark, transport, feed, config)
            queries[feed] = write_feed(stream, config.root, config.topics[feed], config.trigger)
    except Exception:
        stop_all(queries)
        raise
    return queries


def stop_all(queries: dict[str, StreamingQuery]) -> None:
    for q in queries.values():
        try:
            if q.isActive:
                q.stop()
        except Exception:
            pass


def watch(queries: dict[str, StreamingQuery], timeout: float | None = None, poll_seconds: float = 0.5) -> None:
    """Wait for all queries to finish; if any fails, stop the others and raise its error.

    Only these queries are watched (not every query of the session).  With a
    ``timeout`` (seconds), queries still running afterwards are stopped.
    """
    deadline = None if timeout is None else time.monotonic() + timeout
    pending = dict(queries)
    while pending:
        for name, q in list(pending.items()):
            try:
                finished = q.awaitTermination(poll_seconds)
                err = q.exception() if finished else None
            except Exception as exc:
                finished, err = True, exc
            if err is not None:
                stop_all(queries)
                raise RuntimeError(f"feed query {name!r} failed: {err}") from None
            if finished:
                del pending[name]
        if deadline is not None and time.monotonic() > deadline:
            stop_all(queries)
            return


def run_ingest(spark: SparkSession, config: IngestConfig, transport, timeout: float | None = None) -> None:
    """Ingest all five feeds concurrently and wait; any failure stops the rest and raises."""
    watch(start_ingest(spark, config, transport), timeout)


def stop_between_batches(queries: dict[str, StreamingQuery], patience: float = 60.0) -> None:
    """Stop every query once its current batch is stored.

    A batch that takes longer than ``patience`` seconds is broken off; the next
    run on the same checkpoint repeats it, and readers never see its first attempt.
    """
    deadline = time.monotonic() + patience
    for q in queries.values():
        at = (q.lastProgress or {}).get("batchId")
        while q.isActive and q.status["isTriggerActive"] and time.monotonic() < deadline:
            if (q.lastProgress or {}).get("batchId") != at:
                break
            time.sleep(0.05)
        q.stop()


def run_until(spark: SparkSession, config: IngestConfig, transport,
              told_to_stop: Callable[[dict[str, StreamingQuery]], bool], poll_seconds: float = 1.0) -> None:
    """Ingest all five feeds and keep waiting for more messages until ``told_to_stop`` is true.

    It is asked every ``poll_seconds`` and gets the running queries.  If a feed
    fails, the others are stopped and its error is raised.  A later run with the
    same root goes on where this one stopped.
    """
    queries = start_ingest(spark, replace(config, trigger=config.trigger or KEEP_RUNNING), transport)
    try:
        while not told_to_stop(queries):
            for name, q in queries.items():
                if not q.isActive:
                    raise RuntimeError(f"feed query {name!r} failed: {q.exception()}")
            time.sleep(poll_seconds)
        stop_between_batches(queries)
    finally:
        stop_all(queries)


def _requests(spark: SparkSession, root: str) -> Manifests:
    return Manifests(spark, f"{root.rstrip('/')}/stop-requests")


def request_stop(spark: SparkSession, root: str) -> None:
    """Tell the ingest that writes to ``root``, wherever it runs, to stop."""
    requests = _requests(spark, root)
    requests.publish(max(requests.numbers(), default=0) + 1, {})


def stop_requested(spark: SparkSession, root: str) -> Callable[..., bool]:
    """A question for ``run_until``: has anyone called ``request_stop`` since now?"""
    requests = _requests(spark, root)
    before = requests.numbers()
    return lambda *_: requests.numbers() != before


def read_ingested(spark: SparkSession, config: IngestConfig, columns: list[str] | None = None) -> DataFrame:
    """The five stored tables read back, one row per stored message, tagged with the topic."""
    cols = columns or ["id", "deviceId", "timestamp"]
    origin = ORIGIN_SCHEMA if config.keep_origin else []
    out = None
    for feed in FEED_ORDER:
        topic = config.topics[feed]
        schema = T.StructType([*origin, *FEEDS[feed].schema(config.profile).fields])
        df = spark.read.schema(schema).parquet(config.table_path(topic))
        part = df.select(F.lit(topic).alias("topic"),
                         *[F.col(c) if c in schema.fieldNames() else F.lit(None).alias(c) for c in cols])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out
