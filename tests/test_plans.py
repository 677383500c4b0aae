"""Physical plans: built-in expressions only, narrow decoding, pruned and filtered scans."""

import inspect

import pytest

from roadlake.plans import analytics, feeds


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_decoding_reads_only_payload_and_topic(spark, sf0001):
    plan = _plan(feeds.vehicle_feed(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<value:binary,topic:string>" in scan
    assert "EqualTo(topic,vehicle_data)" in scan


def test_reports_prune_unused_columns(spark, sf0001):
    plan = _plan(analytics.camera_hourly_counts(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert read_schema == "struct<id:string,deviceId:string,cameraId:string,timestamp:timestamp>"
    assert "IsNotNull(cameraId)" in scan
