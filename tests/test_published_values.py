"""Published messages decode back to the rows they came from; the declared schemas keep what they always kept."""

import datetime as dt
import json

from pyspark.sql import functions as F

from roadlake.config import IngestConfig
from roadlake.operators.feeds import FEED_ORDER, FEEDS, MESSAGE_SCHEMA, decode_feed, feed_record
from roadlake.operators.maintenance import upgrade_declared_tables
from roadlake.plans import feeds, streams
from roadlake.session import new_run_folder
from roadlake.sources.tables import read_feed, read_table
from roadlake.sources.transport import FileTransport, publish
from roadlake.streaming.ingest import run_ingest, watch


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_routed_feeds_decode_to_their_tables(spark, sf0001):
    messages = feeds.route_feeds(spark, sf0001)
    if "value_text" in messages.columns:
        messages = messages.select("topic", F.col("key_text").cast("binary").alias("key"), F.col("value_text").cast("binary").alias("value"))
    for feed in FEED_ORDER:
        assert same(decode_feed(messages, feed), read_feed(spark, sf0001, feed).select(*FEEDS[feed].columns))


def test_published_observations_decode_to_their_records(spark, sf0001):
    found = streams.publish_observations(spark, sf0001)
    messages = found.select("topic", "key_text", F.col("value_text").cast("binary").alias("value"))
    observations = read_table(spark, sf0001, "observations")
    assert messages.count() == 5 * observations.count()
    for feed in FEED_ORDER:
        decoded = decode_feed(messages, feed, keep=("key_text",))
        assert decoded.filter(~F.col("key_text").eqNullSafe(F.col("id"))).isEmpty()
        assert same(decoded.drop("key_text"), observations.select(*feed_record(feed)))


def test_declared_schemas_lose_what_they_always_lost(spark):
    # Made-up messages, one per topic, with every field.
    root = new_run_folder(spark, "test-declared")
    fields = {"id": "a", "deviceId": "d", "timestamp": "2026-03-01T10:00:00", "location": [51.5, -0.25], "fuelType": "Diesel", "vehicleType": "private",
              "weatherCondition": "Rain"}
    rows = [(None, bytearray(json.dumps(fields).encode()), FEEDS[f].topic, 0, i, dt.datetime(2026, 3, 1), 0) for i, f in enumerate(FEED_ORDER)]
    rows.append((None, bytearray(b'{"id":"b","FuelType":"Petrol"}'), FEEDS["vehicle"].topic, 0, 9, dt.datetime(2026, 3, 1), 0))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{root}/landing")
    config = IngestConfig(f"{root}/tables", profile="declared")
    run_ingest(spark, config, FileTransport(f"{root}/landing"))

    def stored(feed, *columns):
        return sorted(map(tuple, spark.read.parquet(config.table_path(FEEDS[feed].topic)).select(*columns).collect()))

    assert stored("vehicle", "id", "location", "FuelType") == [("a", "[51.5,-0.25]", None), ("b", None, "Petrol")]
    assert stored("gps", "id", "VehicleType") == [("a", None)]
    assert stored("weather", "id", "location", "weatherCondition") == [("a", "[51.5,-0.25]", None)]


def test_lost_fields_come_back_from_held_messages(spark):
    root, topic = new_run_folder(spark, "test-upgrade"), FEEDS["vehicle"].topic
    # Made-up payloads of one topic; the last two are still held by the broker.
    payloads = ['{"id":"a","location":[51.5,-0.25],"fuelType":"Gas"}', '{"id":"b","location":[1],"FuelType":"Petrol"}', "oops",
                '{"id":"c","location":"1,2","fuelType":"Diesel"}', '{"id":"c","location":["1",2],"fuelType":"Diesel"}']
    rows = [(None, bytearray(p.encode()), topic, 0, i, dt.datetime(2026, 3, 1), 0) for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    messages.write.parquet(f"{root}/landing")
    config = IngestConfig(f"{root}/tables", profile="declared")
    run_ingest(spark, config, FileTransport(f"{root}/landing"))
    old = upgrade_declared_tables(spark, messages.filter("offset >= 3"), {"vehicle": config.table_path(topic)})
    found = spark.read.parquet(config.table_path(topic))
    assert found.schema == FEEDS["vehicle"].typed
    assert sorted(map(repr, ((r.id, r.location, r.fuelType) for r in found.collect()))) == sorted(map(repr, [
        ("a", [51.5, -0.25], None), ("b", [1.0], "Petrol"), (None, None, None), ("c", None, "Diesel"), ("c", None, "Diesel")]))
    assert spark.read.parquet(f"{old['vehicle']}/part-*").count() == 5


def test_a_published_stream_lands_once(spark, sf0001):
    root = new_run_folder(spark, "test-publish-stream")
    source, target = FileTransport(sf0001, pattern="feed_messages.parquet"), FileTransport(f"{root}/target")
    for _ in range(2):
        watch({"publish": publish(source.read_stream(spark), target, checkpoint=f"{root}/checkpoint")})
    columns = ["topic", "key", "value"]
    assert same(target.read(spark).select(*columns), source.read(spark).select(*columns))
