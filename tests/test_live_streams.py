"""Live journeys and delivery alerts: parts that arrive in any order, over many batches and a restart, change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import compare
from roadlake.operators.feeds import MESSAGE_SCHEMA
from roadlake.plans import streams
from roadlake.session import new_run_folder
from roadlake.sources.transport import FileTransport

PARTS = 6


def in_parts(table, folder, parts):
    for i in parts:
        table.filter(F.pmod(F.xxhash64(*[c for c in table.columns if c != "value"]), F.lit(PARTS)) == i).coalesce(1).write.mode("append").parquet(folder)


def one_file_at_a_time(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_a_lost_message_that_lands_becomes_late_or_none(spark):
    root, start = new_run_folder(spark, "test-lost"), dt.datetime(2026, 3, 1, 12)
    sent = spark.createDataFrame([(k, "t", start) for k in ("lost", "late", "early", "ok")], "key string, topic string, sent_at timestamp")
    sent.write.parquet(f"{root}/sent")

    def land(*messages):
        rows = [(k and bytearray(k.encode()), None, "t", 0, i, start + dt.timedelta(seconds=s), 0) for i, (k, s) in enumerate(messages)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(f"{root}/landed")
        alerts = streams.missing_message_alerts(spark, "", one_file_at_a_time(spark, sent.schema, f"{root}/sent"), FileTransport(f"{root}/landed"), f"{root}/state")
        return {r.key: r.status for r in alerts.collect()}

    assert land(("ok", 120)) == {}
    assert land((None, 121)) == {"lost": "lost", "late": "lost", "early": "lost"}
    # Its copy from within the time limit is delivered last.
    assert land(("late", 500), ("early", 300)) == {"lost": "lost", "late": "late", "early": "late"}
    assert land(("early", 119)) == {"lost": "lost", "late": "late"}
