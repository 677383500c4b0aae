"""Routing late rows to a place of their own, without reading the whole history again.

Whether a row is late depends on all rows of its topic with an earlier broker
time, and those may arrive after it.  So a topic is stored in slices of broker
time, and a manifest keeps the earliest and latest event time of each.  A batch
routes the slices it falls into again, and those later ones where it makes more
rows late; in a steady stream that is only the last slice or two.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.functions.time import seconds_between
from roadlake.operators.feeds import CORE_SCHEMA
from roadlake.operators.quality import WATERMARK_SECONDS
from roadlake.operators.sequence import prefix_max_before
from roadlake.sources.manifests import Manifests

SLICE_SECONDS = 600


def _carried(slices: dict[str, dict]) -> dict[str, int | None]:
    """For each slice the latest event time of all slices before it."""
    order = sorted(slices, key=int)
    so_far = accumulate((slices[s]["latest"] for s in order), lambda a, b: b if a is None else a if b is None else max(a, b))
    return dict(zip(order, [None, *so_far]))


def _current(spark: SparkSession, table: str, slices: dict[str, dict]) -> DataFrame:
    """The rows of ``slices`` as last routed."""
    valid = spark.createDataFrame([(d["merge"], int(s)) for s, d in slices.items()], "merge int, slice long")
    return spark.read.parquet(table).withColumn("slice", F.col("slice").cast("long")).join(F.broadcast(valid), ["merge", "slice"]).drop("merge")


def route_late(rows: DataFrame, batch_id: int, root: str, delay_seconds: float = WATERMARK_SECONDS) -> None:
    """Store a batch of one topic's rows (with broker_time, partition and offset) at ``root``, late ones apart.

    Rows go to ``root``/rows, in folders by ``route`` (on_time or late).  A batch
    that is repeated changes nothing.
    """
    spark, manifests = rows.sparkSession, Manifests(rows.sparkSession, f"{root}/routes")
    numbers = manifests.numbers()
    if numbers and batch_id <= numbers[-1]:
        return
    before = manifests.read(numbers[-1]) if numbers else {}
    rows = rows.withColumn("slice", F.floor(F.unix_seconds("broker_time") / SLICE_SECONDS)).persist()
    try:
        event = F.unix_micros("timestamp")
        touched = rows.groupBy("slice").agg(F.min(event), F.max(event)).collect()
        after = dict(before)
        for slice_, earliest, latest in touched:
            old = before.get(str(slice_), {"earliest": None, "latest": None})
            after[str(slice_)] = {
                "earliest": min((t for t in (earliest, old["earliest"]) if t is not None), default=None),
                "latest": max((t for t in (latest, old["latest"]) if t is not None), default=None)}
        carried, carried_before = _carried(after), _carried(before)

        def more_late(s: str) -> bool:
            return (carried[s] != carried_before[s] and before[s]["earliest"] is not None
                    and before[s]["earliest"] < carried[s] - delay_seconds * 1_000_000)

        changed = {str(t[0]) for t in touched}
        again = {s: d for s, d in before.items() if s in changed or more_late(s)}
        changed |= set(again)
        rows_all = rows.unionByName(_current(spark, f"{root}/rows", again).select(*rows.columns)) if again else rows
        start = spark.createDataFrame([(int(s), carried[s]) for s in changed], "slice long, carried long")
        placed = prefix_max_before(rows_all, "slice", [F.col("broker_time"), F.col("partition"), F.col("offset")],
                                   F.col("timestamp"), "max_before", ts_col="broker_time", bucket_seconds=10)
        latest = F.greatest("max_before", F.timestamp_micros("carried"))
        late = seconds_between(latest, F.col("timestamp")) > delay_seconds
        routed = placed.join(F.broadcast(start), "slice").withColumn("route", F.when(late, "late").otherwise("on_time"))
        routed.select(*rows.columns, "route").repartition("slice", "route").write.mode("overwrite") \
            .partitionBy("slice", "route").parquet(f"{root}/rows/merge={batch_id}")
    finally:
        rows.unpersist()
    manifests.publish(batch_id, {s: d | {"merge": batch_id} if s in changed else d for s, d in after.items()})


def read_routed(spark: SparkSession, root: str) -> DataFrame:
    """All rows stored at ``root`` with their ``route``; none, with the core columns only, before the first batch."""
    slices = Manifests(spark, f"{root}/routes").latest()
    if not slices:
        return spark.createDataFrame([], CORE_SCHEMA).withColumn("route", F.lit(""))
    return _current(spark, f"{root}/rows", slices).drop("slice")
