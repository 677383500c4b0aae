"""Streams from message files: restarts, late rows, failing feeds, and stream-vs-batch results."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadlake.config import IngestConfig
from roadlake.operators.feeds import FEEDS, MESSAGE_SCHEMA, decode_feed
from roadlake.plans import streams
from roadlake.session import new_run_folder
from roadlake.sources.transport import FileTransport
from roadlake.streaming.ingest import read_ingested, run_ingest, watch, write_feed


def _msg(id_, ts, offset, topic="vehicle_data"):
    payload = {"id": id_, "deviceId": "d1"}
    if ts is not None:
        payload["timestamp"] = ts
    value = bytearray(json.dumps(payload).encode())
    return (bytearray(id_.encode()), value, topic, 0, offset, dt.datetime(2024, 1, 1, 12, offset), 0)


def test_runs_on_one_checkpoint_keep_late_and_repeated_rows(spark):
    root = new_run_folder(spark, "test-runs")
    landing = f"{root}/landing"
    transport = FileTransport(landing)
    runs = [
        [_msg("a", "2024-01-01T12:00:00", 0)],
        [_msg("b", "2024-01-01T12:10:00", 1)],
        [_msg("c", "2024-01-01T11:00:00", 2), _msg("b", "2024-01-01T12:10:00", 3), _msg("d", None, 4)],
        [],
    ]
    expected = [1, 2, 5, 5]
    for rows, want in zip(runs, expected):
        if rows:
            spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(landing)
        stream = decode_feed(transport.read_stream(spark, "vehicle_data"), "vehicle", watermark="2 minutes")
        watch({"v": write_feed(stream, f"{root}/tables", "vehicle_data")})
        stored = spark.read.schema(FEEDS["vehicle"].typed).parquet(f"{root}/tables/vehicle_data")
        assert stored.count() == want


def test_failing_feed_stops_every_query(spark):
    root = new_run_folder(spark, "test-fail")
    landing = f"{root}/landing"
    spark.createDataFrame([_msg("a", "2024-01-01T12:00:00", 0)], MESSAGE_SCHEMA).write.parquet(landing)
    # An unreadable message file (made up for the test).
    with open(f"{landing}/broken.parquet", "wb") as fh:
        fh.write(b"this is not parquet")
    config = IngestConfig(root=f"{root}/tables")
    with pytest.raises(RuntimeError):
        run_ingest(spark, config, FileTransport(landing))
    assert not [q for q in spark.streams.active if q.isActive]


def test_ingest_stores_every_message_once(spark, sf001):
    stored = streams.ingest_all_feeds(spark, sf001)
    msgs = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    assert stored.count() == msgs.count()
    batch = None
    for feed in FEEDS.values():
        part = decode_feed(msgs, feed.name).select(F.lit(feed.topic).alias("topic"), "id", "deviceId", "timestamp")
        batch = part if batch is None else batch.unionByName(part)
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0


def test_late_rows_are_stored_by_the_ingest(spark, sf001):
    late = streams.late_rows_kept(spark, sf001).select("topic", "id", "deviceId", "timestamp")
    stored = streams.ingest_all_feeds(spark, sf001)
    assert late.count() > 0
    assert late.exceptAll(stored).count() == 0


def test_late_routing_puts_each_message_in_one_table(spark, sf001):
    routed = streams.late_rows_routed(spark, sf001)
    msgs = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    assert routed.count() == msgs.count()
    late = streams.late_rows_kept(spark, sf001)
    assert routed.filter("route = 'late'").count() == late.count()


def test_resumed_ingest_equals_single_run(spark, sf0001):
    from roadlake.plans.streams import message_transport
    root = new_run_folder(spark, "test-resume")
    config = IngestConfig(root=root)
    run_ingest(spark, config, message_transport(sf0001))
    run_ingest(spark, config, message_transport(sf0001))
    again = read_ingested(spark, config)
    once = streams.ingest_all_feeds(spark, sf0001)
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_speed_by_window_matches_batch(spark, sf001):
    got = streams.speed_by_window(spark, sf001)
    v = decode_feed(spark.read.parquet(f"{sf001}/feed_messages.parquet"), "vehicle") \
        .filter("deviceId IS NOT NULL AND timestamp IS NOT NULL").dropDuplicates(["id"])
    want = v.groupBy("deviceId", F.window("timestamp", "5 minutes").alias("w")).agg(
        F.count("*").alias("readings"), F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed")) \
        .select("deviceId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "readings", "avg_speed", "max_speed")

    def rows(df):
        return sorted((r.deviceId, r.window_start, r.window_end, r.readings,
                       None if r.avg_speed is None else round(r.avg_speed, 9), r.max_speed) for r in df.collect())

    assert rows(got) == rows(want)


def test_device_state_matches_batch(spark, sf001):
    got = streams.streaming_device_state(spark, sf001)
    v = decode_feed(spark.read.parquet(f"{sf001}/feed_messages.parquet"), "vehicle") \
        .filter("deviceId IS NOT NULL AND timestamp IS NOT NULL")
    want = v.groupBy("deviceId").agg(F.max_by(F.struct("id", "timestamp", "location", "speed"),
                                              F.struct("timestamp", "id")).alias("s")) \
        .select("deviceId", "s.id", "s.timestamp", "s.location", "s.speed")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dedup_stream_keeps_one_row_per_id(spark, sf001):
    got = streams.stream_dedup_by_id(spark, sf001)
    with_id = got.filter("id IS NOT NULL")
    assert with_id.count() == with_id.select("topic", "id").distinct().count()
    ingested = streams.ingest_all_feeds(spark, sf001)
    assert got.filter("id IS NULL").count() == ingested.filter("id IS NULL").count()
    assert with_id.select("topic", "id").distinct().count() == \
        ingested.filter("id IS NOT NULL").select("topic", "id").distinct().count()


def test_tick_join_pairs_equal_batch_join(spark, sf001):
    got = streams.stream_tick_join(spark, sf001)
    msgs = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    v = decode_feed(msgs, "vehicle").filter("id IS NOT NULL AND deviceId IS NOT NULL AND timestamp IS NOT NULL") \
        .dropDuplicates(["id"])
    w = decode_feed(msgs, "weather").filter("id IS NOT NULL AND deviceId IS NOT NULL AND timestamp IS NOT NULL") \
        .dropDuplicates(["id"])
    want = v.alias("v").join(w.alias("w"), ["deviceId", "timestamp"]).select(
        "deviceId", "timestamp", F.col("v.id").alias("vehicle_id"), F.col("w.id").alias("weather_id"))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_state_lookup_sees_only_earlier_batches(spark):
    from roadlake.streaming.stateful import earlier_batches, write_batch

    table = f"{new_run_folder(spark, 'test-state-lookup')}/state"
    assert not earlier_batches(spark, table, 5)
    write_batch(spark.createDataFrame([("t", 1)], "topic string, n int"), table, 3)
    assert not earlier_batches(spark, table, 3)
    assert earlier_batches(spark, table, 4)
