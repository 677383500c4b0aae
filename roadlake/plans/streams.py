"""Named streaming and table-writing jobs over a telemetry folder.

The folder's message log stands in for the broker: it is read as a file
stream (``FileTransport``), so the same code runs against Kafka by passing a
``KafkaTransport``.  Every run writes its tables and checkpoints to a fresh
folder under the session's ``spark.checkpoint.dir`` and returns the stored
tables read back.  The streaming jobs also take a ``transport`` (Kafka in
production) and a ``root``: a job started again with the same root resumes
from its checkpoints, and its result covers everything streamed so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.config import IngestConfig, default_topics
from roadlake.functions.text import incident_type, is_real_incident
from roadlake.functions.time import utc_truncate
from roadlake.operators import incidents as inc
from roadlake.operators.feeds import FEED_ORDER, FEEDS, decode_core, decode_feed, encoded_observations
from roadlake.operators.quality import classify_messages, flag_late
from roadlake.operators.state_tables import device_table, incident_table, merge_readings, merge_reports
from roadlake.operators.tracks import sessions, vehicle_attribute_history as attribute_history
from roadlake.session import new_run_folder
from roadlake.sources.tables import JOURNEY_STEPS, JOURNEYS, MESSAGE_LOG, OBSERVATIONS, SEND_LOG
from roadlake.sources.tables import read_feed, read_messages, read_table, stream_table
from roadlake.sources.transport import FileTransport, publish as publish_messages
from roadlake.streaming import stateful as st
from roadlake.streaming.city import city_table, update_city
from roadlake.streaming.deliveries import deliveries, raise_alerts
from roadlake.streaming.ingest import AVAILABLE_NOW, feed_stream, read_ingested, run_ingest, watch, write_feed as append_feed
from roadlake.streaming.late_routing import read_routed, route_late
from roadlake.streaming.live_journeys import current_places, follow_journeys, journey_table


def message_transport(folder: str) -> FileTransport:
    """The folder's message log as a transport."""
    return FileTransport(folder, pattern=f"{MESSAGE_LOG}.parquet")


# --- ingest ----------------------------------------------------------------------------

def ingest_all_feeds(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Stream the five topics into their checkpointed tables; returns the stored rows."""
    config = IngestConfig(root=root or new_run_folder(spark, "ingest"))
    run_ingest(spark, config, transport or message_transport(folder))
    return read_ingested(spark, config)


def ingest_declared_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with the legacy declared schemas; returns the columns where the profiles differ."""
    config = IngestConfig(root=new_run_folder(spark, "ingest-declared"), profile="declared")
    run_ingest(spark, config, message_transport(folder))
    types = {"id": "string", "location": "string", "FuelType": "string", "VehicleType": "string",
             "weatherCondition": "int"}
    out = None
    for feed in FEED_ORDER:
        topic = config.topics[feed]
        schema = FEEDS[feed].declared
        df = spark.read.schema(schema).parquet(config.table_path(topic))
        part = df.select(F.lit(topic).alias("topic"), *[
            (F.col(c) if c in schema.fieldNames() else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        out = part if out is None else out.unionByName(part)
    return out


def write_feed(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Append the decoded vehicle stream to root/vehicle_data and read the stored table back."""
    root = root or new_run_folder(spark, "write-feed")
    topic = default_topics()["vehicle"]
    stream = decode_feed((transport or message_transport(folder)).read_stream(spark, topic), "vehicle",
                         watermark="2 minutes")
    watch({"vehicle": append_feed(stream, root, topic)})
    return spark.read.schema(FEEDS["vehicle"].typed).parquet(f"{root}/{topic}")


def read_topic(spark: SparkSession, folder: str, topic: str = "weather_data") -> DataFrame:
    """One topic's messages streamed from the earliest offset, metadata unchanged."""
    root = new_run_folder(spark, "read-topic")
    stream = message_transport(folder).read_stream(spark, topic)
    q = stream.writeStream.format("parquet").option("path", f"{root}/{topic}") \
        .option("checkpointLocation", f"{root}/checkpoints/{topic}").trigger(**AVAILABLE_NOW).start()
    watch({topic: q})
    return spark.read.schema(stream.schema).parquet(f"{root}/{topic}")


def late_rows_kept(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Rows of the stored feeds that arrived more than two minutes behind their topic's event time: the ingest drops none."""
    config = IngestConfig(root=root or new_run_folder(spark, "late-kept"), keep_origin=True)
    run_ingest(spark, config, transport or message_transport(folder))
    stored = read_ingested(spark, config, ["id", "deviceId", "timestamp", "partition", "offset", "broker_time"])
    return flag_late(stored).filter("late").select("topic", "id", "deviceId", "timestamp", "lag_seconds")


def late_rows_routed(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Ingest the five feeds with late rows stored apart; returns every message's route."""
    config = IngestConfig(root=root or new_run_folder(spark, "late-routing"), keep_origin=True)
    queries = {}
    for feed in FEED_ORDER:
        stream = feed_stream(spark, transport or message_transport(folder), feed, config)
        place = config.table_path(config.topics[feed])
        queries[feed] = stream.writeStream.option("checkpointLocation", config.checkpoint_path(config.topics[feed])) \
            .foreachBatch(lambda df, batch_id, place=place: route_late(df, batch_id, place)).trigger(**AVAILABLE_NOW).start()
    watch(queries)
    parts = [read_routed(spark, config.table_path(topic)).select(F.lit(topic).alias("topic"), "id", "timestamp", "route")
             for topic in config.topics.values()]
    return reduce(DataFrame.unionByName, parts)


def quarantine_bad_messages(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Route messages that cannot become records to a quarantine table; returns that table."""
    root = root or new_run_folder(spark, "quarantine")
    topics = default_topics()

    def route(batch: DataFrame, batch_id: int) -> None:
        c = classify_messages(batch).cache()
        st.write_batch(c.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "raw"),
                       f"{root}/quarantine", batch_id)
        good = c.filter(F.col("reason").isNull()).drop("reason", "raw")
        for feed in FEED_ORDER:
            st.write_batch(decode_feed(good, feed, topic=topics[feed]), f"{root}/{topics[feed]}", batch_id)
        c.unpersist()

    q = (transport or message_transport(folder)).read_stream(spark).writeStream \
        .option("checkpointLocation", f"{root}/checkpoints/router").foreachBatch(route) \
        .trigger(**AVAILABLE_NOW).start()
    watch({"router": q})
    return spark.read.parquet(f"{root}/quarantine").drop("batch_id")


def stream_dedup_by_id(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Ingest dropping redelivered copies, one stored row per (topic, record id)."""
    root = root or new_run_folder(spark, "dedup-ingest")
    topics = default_topics()
    transport = transport or message_transport(folder)
    queries = {}
    for feed in FEED_ORDER:
        raw = transport.read_stream(spark, topics[feed])
        stream = st.dedup_stream(st.decoded_with_message_id(raw, feed, topics[feed]))
        queries[feed] = append_feed(stream, root, topics[feed])
    watch(queries)
    return read_ingested(spark, IngestConfig(root=root))


# --- stateful aggregates ---------------------------------------------------------------

def _vehicle_readings_stream(spark: SparkSession, folder: str, feed: str = "vehicle", transport=None) -> DataFrame:
    topic = default_topics()[feed]
    raw = (transport or message_transport(folder)).read_stream(spark, topic)
    d = st.decoded_with_message_id(raw, feed, topic)
    return d.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())


def speed_by_window(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Per vehicle and five-minute window: readings, mean and top speed, from the stream."""
    root = root or new_run_folder(spark, "speed-by-window")
    s = st.dedup_stream(_vehicle_readings_stream(spark, folder, transport=transport))
    agg = s.groupBy("deviceId", F.window("timestamp", "5 minutes").alias("w")).agg(
        F.count("*").alias("readings"), F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"))
    agg = agg.select("deviceId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "readings", "avg_speed", "max_speed")
    watch({"agg": st.run_to_changelog(agg, f"{root}/table", f"{root}/checkpoint")})
    return st.latest_rows(spark, f"{root}/table", ["deviceId", "window_start"])


def sliding_weather_means(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Per vehicle, 15-minute weather means sliding every 5 minutes, from the stream."""
    root = root or new_run_folder(spark, "sliding-weather")
    s = st.dedup_stream(_vehicle_readings_stream(spark, folder, "weather", transport))
    agg = s.groupBy("deviceId", F.window("timestamp", "15 minutes", "5 minutes").alias("w")).agg(
        F.count("*").alias("readings"), F.avg("temperature").alias("avg_temperature"),
        F.avg("airQualityIndex").alias("avg_air_quality"))
    agg = agg.select("deviceId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "readings", "avg_temperature", "avg_air_quality")
    watch({"agg": st.run_to_changelog(agg, f"{root}/table", f"{root}/checkpoint")})
    return st.latest_rows(spark, f"{root}/table", ["deviceId", "window_start"])


def topic_volume_per_minute(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Messages and distinct vehicles per topic and event-time minute, over all five streams.

    The stream keeps one counter per (topic, minute, device), never a set of
    devices per minute; the final result folds the changed counters into one
    row per topic and minute.
    """
    root = root or new_run_folder(spark, "topic-volume")
    raw = (transport or message_transport(folder)).read_stream(spark)
    d = decode_core(raw, keep=("topic",)).filter(F.col("timestamp").isNotNull())
    counters = d.groupBy("topic", utc_truncate(F.col("timestamp"), 60).alias("minute"), "deviceId") \
        .agg(F.count("*").alias("messages"))
    watch({"agg": st.run_to_changelog(counters, f"{root}/table", f"{root}/checkpoint")})
    current = st.latest_rows(spark, f"{root}/table", ["topic", "minute", "deviceId"])
    return current.groupBy("topic", "minute").agg(F.sum("messages").alias("messages"),
                                                  F.count("deviceId").alias("devices"))


def streaming_device_state(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Each vehicle's latest position and speed, upserted from the stream into a state table."""
    root = root or new_run_folder(spark, "device-state")
    s = _vehicle_readings_stream(spark, folder, transport=transport).drop("__msg")
    q = s.writeStream.option("checkpointLocation", f"{root}/checkpoint") \
        .foreachBatch(lambda df, batch_id: merge_readings(df, root, batch_id)).trigger(**AVAILABLE_NOW).start()
    watch({"state": q})
    return device_table(root).read(spark).select("deviceId", "id", "timestamp", "location", "speed")


def journey_sessions(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Driving sessions cut at ten-minute silences, over the de-duplicated vehicle stream.

    The stream lands each reading once (state: seen record ids); sessions are
    then cut over the landed table, so late readings are placed where they
    belong and the result does not depend on batching.
    """
    root = root or new_run_folder(spark, "sessions")
    s = st.dedup_stream(_vehicle_readings_stream(spark, folder, transport=transport)) \
        .select("id", "deviceId", "timestamp")
    q = s.writeStream.format("parquet").option("path", f"{root}/readings") \
        .option("checkpointLocation", f"{root}/checkpoint").trigger(**AVAILABLE_NOW).start()
    watch({"land": q})
    landed = spark.read.schema(s.schema).parquet(f"{root}/readings")
    return sessions(landed)


def stream_tick_join(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Vehicle readings joined with the weather measured at the same tick, however late either arrives.

    Both sides are stored by event date.  Each micro-batch joins its new rows of
    one side with all stored rows of the other, reading only the dates it holds,
    so nothing is kept in memory between batches and no partner is ever too late.
    """
    root = root or new_run_folder(spark, "tick-join")
    topics = default_topics()
    stream = (transport or message_transport(folder)).read_stream(spark)
    q = stream.filter(F.col("topic").isin(topics["vehicle"], topics["weather"])).writeStream \
        .option("checkpointLocation", f"{root}/checkpoint") \
        .foreachBatch(lambda df, bid: st.join_ticks(df, bid, root, topics)).trigger(**AVAILABLE_NOW).start()
    watch({"join": q})
    return spark.read.parquet(f"{root}/pairs").drop("batch_id")


def incident_alerts(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """An alert row for every active incident message on the emergency stream, once per id."""
    root = root or new_run_folder(spark, "alerts")
    topic = default_topics()["emergency"]
    d = decode_feed((transport or message_transport(folder)).read_stream(spark, topic), "emergency", topic=topic)
    alerts = d.filter(F.col("id").isNotNull() & is_real_incident(F.col("type"))
                      & (F.lower(F.trim(F.col("status"))) == "active")) \
        .dropDuplicates(["id"]) \
        .select("id", "incidentId", "deviceId", "timestamp", "location", incident_type(F.col("type")).alias("type"))
    q = alerts.writeStream.format("parquet").option("path", f"{root}/alerts") \
        .option("checkpointLocation", f"{root}/checkpoint").trigger(**AVAILABLE_NOW).start()
    watch({"alerts": q})
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")


def missing_message_alerts(spark: SparkSession, folder: str, sent: DataFrame | None = None, transport=None,
                           root: str | None = None) -> DataFrame:
    """Sent messages that had not landed two minutes later: lost, or late after all."""
    root = root or new_run_folder(spark, "deliveries")
    sent = stream_table(spark, folder, SEND_LOG) if sent is None else sent
    changes = deliveries(sent, (transport or message_transport(folder)).read_stream(spark))
    q = changes.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint") \
        .foreachBatch(lambda df, batch_id: raise_alerts(df, batch_id, root)).trigger(**AVAILABLE_NOW).start()
    watch({"deliveries": q})
    alerts = st.latest_rows(spark, f"{root}/alerts", ["topic", "key"]).filter(F.col("status").isNotNull())
    return alerts.select("key", "topic", "sent_at", "landed_at", "status")


def track_journeys_live(spark: SparkSession, folder: str, steps: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Where each journey is by the steps settled so far, whether it has arrived, and how many steps wait behind a gap."""
    root = root or new_run_folder(spark, "live-journeys")
    steps = stream_table(spark, folder, JOURNEY_STEPS) if steps is None else steps
    journeys = read_table(spark, folder, JOURNEYS)
    q = steps.writeStream.option("checkpointLocation", f"{root}/checkpoint") \
        .foreachBatch(lambda df, batch_id: follow_journeys(df, journeys, batch_id, root)).trigger(**AVAILABLE_NOW).start()
    watch({"journeys": q})
    return current_places(journey_table(root).read(spark))


def city_conditions(spark: SparkSession, folder: str, transport=None, root: str | None = None) -> DataFrame:
    """Traffic, weather and incidents together, per 0.1-degree area and hour, upserted from the three streams."""
    root = root or new_run_folder(spark, "city")
    topics = default_topics()
    stream = (transport or message_transport(folder)).read_stream(spark)
    q = stream.filter(F.col("topic").isin(topics["vehicle"], topics["weather"], topics["emergency"])).writeStream \
        .option("checkpointLocation", f"{root}/checkpoint") \
        .foreachBatch(lambda df, batch_id: update_city(df, batch_id, root, topics)).trigger(**AVAILABLE_NOW).start()
    watch({"city": q})
    return city_table(root).read(spark).select("area.*", "state.*").drop("batch")


# --- publishing ------------------------------------------------------------------------

def publish(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the message log to a target transport and count sent against landed messages."""
    root = new_run_folder(spark, "publish")
    source = read_messages(spark, folder).select("topic", "key", "value")
    target = FileTransport(f"{root}/target")
    publish_messages(source, target)
    landed = target.read(spark).groupBy("topic", "key", "value").agg(F.count("*").alias("landed"))
    sent = source.groupBy("topic", "key", "value").agg(F.count("*").alias("sent"))
    j = sent.join(landed, sent.topic.eqNullSafe(landed.topic) & sent.key.eqNullSafe(landed.key)
                  & sent.value.eqNullSafe(landed.value), "left")
    return j.select(sent.topic, sent.key, sent.value, "sent", F.coalesce("landed", F.lit(0)).alias("landed"))


def publish_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations split into five feeds, encoded and published; returns the messages read back."""
    root = new_run_folder(spark, "publish-observations")
    target = FileTransport(f"{root}/target")
    publish_messages(encoded_observations(read_table(spark, folder, OBSERVATIONS)), target)
    return target.read(spark).select("topic", F.col("key").cast("string").alias("key_text"),
                                     F.col("value").cast("string").alias("value_text"))


# --- state tables ----------------------------------------------------------------------

def device_latest_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each vehicle's latest reading: the stored readings merged into the state table at ``root``, if given one that exists."""
    root = root or new_run_folder(spark, "device-latest")
    merge_readings(read_feed(spark, folder, "vehicle"), root)
    columns = ["id", "deviceId", "timestamp", "location", "speed", "make", "model", "year", "fuelType"]
    return device_table(root).read(spark).select(*columns)


def incident_latest_status(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each incident's current row: the stored reports merged into the state table at ``root``, if given one that exists."""
    root = root or new_run_folder(spark, "incident-state")
    merge_reports(read_feed(spark, folder, "emergency"), root)
    return inc.incident_latest_status(incident_table(root).read(spark))


def vehicle_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versioned vehicle attribute dimension, written as a table and read back."""
    root = new_run_folder(spark, "attribute-history")
    attribute_history(read_feed(spark, folder, "vehicle")).write.parquet(f"{root}/dimension")
    return spark.read.parquet(f"{root}/dimension")
