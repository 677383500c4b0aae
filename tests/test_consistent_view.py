"""The consistent view: lagging feeds, late rows and readers in between; all messages are made up for the tests."""

import datetime as dt
import json

from roadlake.config import IngestConfig
from roadlake.operators.feeds import FEEDS, MESSAGE_SCHEMA
from roadlake.session import new_run_folder
from roadlake.sources.transport import FileTransport
from roadlake.streaming.consistent_view import publish_view, read_view, start_batched_ingest
from roadlake.streaming.ingest import watch

TOPICS = [f.topic for f in FEEDS.values()]


def test_readers_switch_to_a_new_moment_at_once(spark):
    root = new_run_folder(spark, "test-view")
    config, offset = IngestConfig(f"{root}/tables"), 0

    def store(ticks):
        nonlocal offset
        rows = []
        for topic, minute in ticks:
            value = {"id": f"{topic}-{minute}", "deviceId": "d", "timestamp": f"2026-03-01T10:{minute:02d}:00" if minute is not None else None}
            rows.append((None, bytearray(json.dumps(value).encode()), topic, 0, offset, dt.datetime(2026, 3, 1), 0))
            offset += 1
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        watch(start_batched_ingest(spark, config, FileTransport(f"{root}/landing")))

    def seen():
        found = {t: [] for t in TOPICS}
        for r in read_view(spark, config).collect():
            found[r.topic].append(r.timestamp.minute)
        return [sorted(found[t]) for t in TOPICS]

    nothing = [[]] * 5
    assert seen() == nothing
    store([(t, m) for t in TOPICS[:4] for m in (1, 2, 9)] + [(TOPICS[4], None)])
    publish_view(spark, config)
    assert seen() == nothing  # one feed has no event time yet
    store([(TOPICS[4], 1), (TOPICS[4], 5)])
    assert seen() == nothing  # stored, but not published
    publish_view(spark, config)
    assert seen() == [[1, 2]] * 4 + [[1]]
    store([(t, m) for t in TOPICS for m in (3, 20)])  # minute 3 comes late
    assert seen() == [[1, 2]] * 4 + [[1]]
    publish_view(spark, config)
    publish_view(spark, config)
    assert seen() == [[1, 2, 3, 9]] * 4 + [[1, 3, 5]]
