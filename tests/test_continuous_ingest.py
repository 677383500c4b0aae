"""Ingest that keeps running: later messages, stops in any moment, failures, and what a broker is asked for."""

import datetime as dt
import json
import threading
import time
from unittest.mock import MagicMock

import pytest

from roadlake.__main__ import main
from roadlake.config import IngestConfig
from roadlake.operators.feeds import FEEDS, MESSAGE_SCHEMA
from roadlake.session import new_run_folder
from roadlake.sources.transport import FileTransport, KafkaTransport, configured_transport
from roadlake.streaming.ingest import read_ingested, request_stop, run_ingest, run_until, stop_requested

TOPICS = [f.topic for f in FEEDS.values()]


def arrive(spark, landing, offsets):
    """Made-up messages of all topics, one per offset."""
    rows = [(None, bytearray(json.dumps({"id": f"{t}-{i}", "deviceId": "d"}).encode()), t, 0, i, dt.datetime(2026, 3, 1), 0)
            for i in offsets for t in TOPICS]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def ids(spark, config):
    return sorted(r.id for r in read_ingested(spark, config).collect())


def expected(offsets):
    return sorted(f"{t}-{i}" for i in offsets for t in TOPICS)


def test_later_messages_are_stored_without_a_restart(spark):
    root = new_run_folder(spark, "test-continuous")
    config, landing = IngestConfig(f"{root}/tables"), f"{root}/landing"
    arrive(spark, landing, range(3))
    runs = []

    def told_to_stop(queries):
        for q in queries.values():
            q.processAllAvailable()
        runs.append({q.runId for q in queries.values()})
        assert ids(spark, config) == expected(range(3 * len(runs)))
        if len(runs) == 3:
            return True
        arrive(spark, landing, range(3 * len(runs), 3 * len(runs) + 3))
        return False

    run_until(spark, config, FileTransport(landing), told_to_stop, poll_seconds=0.1)
    assert runs[0] == runs[1] == runs[2] and not spark.streams.active


def test_stops_lose_and_repeat_nothing(spark):
    root = new_run_folder(spark, "test-stops")
    config, landing = IngestConfig(f"{root}/tables"), f"{root}/landing"
    for i in range(12):
        arrive(spark, landing, [i])
    for seconds in (0.0, 0.3, 1.0):
        end = time.monotonic() + seconds
        run_until(spark, config, FileTransport(landing, max_files_per_trigger=1), lambda _: time.monotonic() > end, poll_seconds=0.05)
    run_ingest(spark, config, FileTransport(landing))
    assert ids(spark, config) == expected(range(12))


def test_a_failing_feed_ends_the_run(spark):
    root = new_run_folder(spark, "test-failing")
    arrive(spark, f"{root}/landing", [0])

    def told_to_stop(_):
        # An unreadable message file (made up for the test).
        with open(f"{root}/landing/broken.parquet", "wb") as file:
            file.write(b"this is not parquet")
        return False

    with pytest.raises(RuntimeError, match="failed"):
        run_until(spark, IngestConfig(f"{root}/tables"), FileTransport(f"{root}/landing"), told_to_stop, poll_seconds=0.2)
    assert not spark.streams.active


def test_the_command_line_runs_until_it_is_told_to_stop(spark):
    root = new_run_folder(spark, "test-command")
    arrive(spark, f"{root}/landing", range(4))
    request_stop(spark, f"{root}/tables")  # an earlier request does not count
    ingest = threading.Thread(target=main, args=(["ingest", "--root", f"{root}/tables", "--files", f"{root}/landing"],))
    ingest.start()
    config = IngestConfig(f"{root}/tables")
    deadline = time.monotonic() + 60
    while time.monotonic() < deadline:
        time.sleep(1)
        try:
            if ids(spark, config) == expected(range(4)):
                break
        except Exception:  # the tables are not there yet
            continue
    assert ingest.is_alive()
    main(["stop", "--root", f"{root}/tables"])
    ingest.join(60)
    assert not ingest.is_alive() and ids(spark, config) == expected(range(4))
    assert not stop_requested(spark, f"{root}/tables")()


def test_a_broker_gets_its_options():
    config = IngestConfig.from_env("root", bootstrap_servers="broker:9092", max_offsets_per_trigger=500)
    transport = configured_transport(config)
    assert isinstance(transport, KafkaTransport)
    session = MagicMock()
    source = session.readStream.format.return_value
    source.option.return_value = source
    transport.read_stream(session, "gps_data")
    session.readStream.format.assert_called_once_with("kafka")
    assert dict(c.args for c in source.option.call_args_list) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "gps_data", "startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    source.option.reset_mock()
    transport.read_stream(session)
    assert ",".join(config.topics.values()) in [c.args[1] for c in source.option.call_args_list]


def test_published_messages_go_to_the_broker_with_all_options():
    transport = KafkaTransport("broker:9092", options={"kafka.acks": "all"})
    messages = MagicMock()
    writer = messages.select.return_value.write.format.return_value
    writer.options.return_value = writer.option.return_value = writer
    transport.write(messages)
    messages.select.assert_called_once_with("topic", "key", "value")
    writer.options.assert_called_once_with(**{"kafka.acks": "all"})
    writer.option.assert_called_once_with("kafka.bootstrap.servers", "broker:9092")
    writer.save.assert_called_once_with()
