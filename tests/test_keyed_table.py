"""Keyed tables: merges in any cut and order give one table and rewrite only what they touch."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from roadlake.session import new_run_folder
from roadlake.sources.keyed_table import KeyedTable
from roadlake.sources.manifests import Manifests

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("at", T.LongType()), T.StructField("v", T.StringType())])


def latest(rows):
    return rows.groupBy("k").agg(F.max(F.struct("at", "v")).alias("s")).select("k", "s.at", "s.v")


def changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_batches_in_any_order_give_the_same_table(spark):
    rng = random.Random(1)
    rows = [(f"k{rng.randrange(40)}", i, f"v{i}") for i in range(300)] + [(None, 5, "null key"), (None, 7, "later")]
    expected = {}
    for k, at, v in sorted(rows, key=lambda r: r[1]):
        expected[k] = (at, v)
    for seed in (2, 3):
        random.Random(seed).shuffle(rows)
        table = KeyedTable(new_run_folder(spark, "test-keyed"), "k", SCHEMA, buckets=8)
        for number, i in enumerate(range(0, len(rows), 77)):
            table.merge(changes(spark, rows[i:i + 77]), latest, number)
            table.merge(changes(spark, [("k1", 10 ** 9, "a repeated number is skipped")]), latest, number)
        assert {r.k: (r.at, r.v) for r in table.read(spark).collect()} == expected


def test_a_merge_rewrites_only_its_buckets(spark):
    table = KeyedTable(new_run_folder(spark, "test-keyed"), "k", SCHEMA, buckets=16)
    assert table.read(spark).count() == 0
    table.merge(changes(spark, [(f"k{i}", 1, "a") for i in range(200)]), latest)
    table.merge(changes(spark, [("k3", 2, "b")]), latest)
    table.merge(changes(spark, []), latest)
    folders = Manifests(spark, f"{table.path}/manifests").latest().values()
    assert sorted(f.split("/")[0] for f in folders) == ["merge=0"] * 15 + ["merge=1"]
    assert {r.k: r.v for r in table.read(spark).collect()} == {f"k{i}": "b" if i == 3 else "a" for i in range(200)}


def test_a_failed_merge_leaves_the_table_as_it_was(spark):
    table = KeyedTable(new_run_folder(spark, "test-keyed"), "k", SCHEMA, buckets=4)
    table.merge(changes(spark, [("a", 1, "x"), ("b", 1, "x")]), latest)
    broken = changes(spark, [("a", 2, "y")]).withColumn("v", F.when(F.col("at") == 2, F.raise_error(F.lit("made up for the test"))))
    with pytest.raises(Exception, match="made up"):
        table.merge(broken, latest, 1)
    assert {r.k: r.v for r in table.read(spark).collect()} == {"a": "x", "b": "x"}
    table.merge(changes(spark, [("a", 2, "z")]), latest, 1)
    assert {r.k: r.v for r in table.read(spark).collect()} == {"a": "z", "b": "x"}
