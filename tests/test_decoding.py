"""Wire format: hand-written payloads, both schema profiles, and encode/decode round trips."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.json import decode_json, encode_messages, is_json_object
from roadlake.operators.feeds import FEEDS, decode_feed

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
                       T.StructField("year", T.IntegerType())])

UTC = dt.timezone.utc


def _ts(*args):
    return dt.datetime(*args)


# (payload, id, timestamp, year): each payload gives exactly one row.
CASES = [
    ('{"id":"a","timestamp":"2024-01-01T08:00:30.123456","year":2024}', "a", _ts(2024, 1, 1, 8, 0, 30, 123456), 2024),
    ('{"id":"a","timestamp":"2024-01-01T08:00:30"}', "a", _ts(2024, 1, 1, 8, 0, 30), None),
    ('{"id":"a","timestamp":"2024-01-01T08:00:30+01:00"}', "a", _ts(2024, 1, 1, 7, 0, 30), None),
    ('{"id":"a","timestamp":"soon","year":2024}', "a", None, 2024),
    ('{"id":"a","Year":2024}', "a", None, None),
    ('{"year":"2024","id":"a"}', "a", None, None),
    ('{"id":"a","year":3000000000}', "a", None, None),
    ('{"id":"café","extra":1}', "café", None, None),
    ('{"id":[51.50, -0.1278]}', "[51.5,-0.1278]", None, None),
    ('{"id":"a","year":', None, None, None),
    ('[{"id":"a"}]', None, None, None),
    ("oops", None, None, None),
    ("{}", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    ("null", None, None, None),
    ('{"id":"a","timestamp":1741780000}', "a", None, None),
    ('{"id":"a","timestamp":"2026-02-30T10:00:00"}', "a", None, None),
    ('{"id":"a","timestamp":"2026-03-01"}', "a", None, None),
    ('{"id":"a","timestamp":" 2026-03-01T10:00:00"}', "a", None, None),
    ('{"id":"a","year":2024.0}', "a", None, None),
    ('{"id":"a"} trailing', None, None, None),
    ('{"id":"a"}{"id":"b"}', None, None, None),
    ('{"id":"a"},{"id":"b"}', None, None, None),
    ('{"id":"a"}] x', None, None, None),
    ('{"id":"a"}],[{"id":"b"}', None, None, None),
    ('{"id":"a"},{"__end":"1"}] x', None, None, None),
    ('{"id":"a"},"x":2', None, None, None),
    (' {"id":"a","__end":"1"}\n', "a", None, None),
    ('{"id":"a","timestamp":"2026-03-01T10:00:00\\n"}', "a", None, None),
]


def _messages(spark, payloads, topic="t"):
    rows = [(None if p is None else bytearray(p.encode("utf-8")), topic, 0, i) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")


def test_decoding_cases_give_one_row_each(spark):
    msgs = _messages(spark, [c[0] for c in CASES])
    out = decode_json(msgs, SCHEMA, keep=("offset",)).orderBy("offset").collect()
    assert len(out) == len(CASES)
    for row, (payload, id_, ts, year) in zip(out, CASES):
        assert (row.id, row.timestamp, row.year) == (id_, ts, year), payload


def test_object_test_rejects_control_bytes_and_non_objects(spark):
    # A raw NUL byte inside a JSON string is invalid JSON (made up for the test).
    payloads = ['{"id":"a"}', "{}", '{"id":"a\u0000b"}', "[1]", "null", "x", "", '{"a":1} x', '{},{}']
    df = spark.createDataFrame([(p,) for p in payloads], "t string")
    got = [r[0] for r in df.select(is_json_object(F.col("t"))).collect()]
    assert got == [True, True] + [False] * 7


def test_session_time_zone_does_not_change_decoded_instants(spark):
    msgs = _messages(spark, ['{"id":"a","timestamp":"2024-01-01T08:00:30"}'])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = decode_json(msgs, SCHEMA).select(F.unix_micros("timestamp")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2024, 1, 1, 8, 0, 30, tzinfo=UTC).timestamp()) * 1_000_000


# One hand-written message per feed, shaped as a vehicle gateway sends it (made-up values).
SENT = {
    "vehicle": {"id": "v1", "deviceId": "VH-TEST0001", "timestamp": "2026-03-04T06:15:42.123456",
                "location": [48.137, 11.575], "speed": 61.25, "direction": "South-West", "make": "Borealis",
                "model": "Kite 3", "year": 2019, "fuelType": "Hydrogen"},
    "gps": {"id": "g1", "deviceId": "VH-TEST0001", "timestamp": "2026-03-04T06:15:42", "speed": 12.0,
            "direction": "South-West", "vehicleType": "van"},
    "traffic": {"id": "t1", "deviceId": "VH-TEST0001", "cameraId": "CAM-77", "location": [48.137, 11.575],
                "timestamp": "2026-03-04T06:15:42", "snapshot": "aGVsbG8="},
    "weather": {"id": "w1", "deviceId": "VH-TEST0001", "location": [48.137, 11.575],
                "timestamp": "2026-03-04T06:15:42", "temperature": 20.5, "weatherCondition": "Rain",
                "precipitation": 3.5, "windSpeed": 10.0, "humidity": 80, "airQualityIndex": 42.0},
    "emergency": {"id": "e1", "deviceId": "VH-TEST0001", "incidentId": "i1", "type": "None",
                  "timestamp": "2026-03-04T06:15:42", "location": [48.137, 11.575], "status": "Active",
                  "description": 'Said "stop" \\ twice'},
}


@pytest.mark.parametrize("feed", list(SENT))
def test_profiles_differ_only_where_declared(spark, feed):
    topic = FEEDS[feed].topic
    msgs = _messages(spark, [json.dumps(SENT[feed])], topic=topic)
    typed = decode_feed(msgs, feed).first().asDict()
    declared = decode_feed(msgs, feed, profile="declared").first().asDict()
    for k, v in SENT[feed].items():
        if k == "timestamp":
            assert typed[k] is not None and typed[k] == declared[k]
        elif k in ("fuelType", "vehicleType"):
            assert typed[k] == v
            assert declared[k[0].upper() + k[1:]] is None
        elif k == "location":
            assert typed[k] == v
            assert json.loads(declared[k]) == v
        elif k == "weatherCondition":
            assert typed[k] == v and declared[k] is None
        else:
            assert typed[k] == v and declared[k] == v
    assert typed["type" if feed == "emergency" else "id"] is not None


def test_encode_then_decode_gives_rows_back(spark, sf001):
    table = spark.read.parquet(f"{sf001}/vehicle_readings.parquet")
    msgs = encode_messages(table, "vehicle_data")
    back = decode_feed(msgs, "vehicle")
    assert back.exceptAll(table).count() == 0
    assert table.exceptAll(back).count() == 0


def test_encoding_keeps_microseconds_and_nulls(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 8, 0, 30, 123456), None)],
                               "id string, timestamp timestamp, speed double")
    value = json.loads(encode_messages(df, "x").select(F.col("value").cast("string")).first()[0])
    assert value == {"id": "a", "timestamp": "2024-01-01T08:00:30.123456", "speed": None}
