"""Following journeys live from the stream of their steps, in whatever order these arrive.

A step is settled once all steps before it are there.  The state of a journey is
its last settled step with the sums up to it, and the steps that wait behind a
gap.  States can be merged, so each batch only rewrites the buckets of the
journeys that moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.geo import arrived_at
from roadlake.sources.keyed_table import KeyedTable

PLAN = "struct<deviceId:string,start_time:timestamp,origin_lat:double,origin_lon:double,target_lat:double,target_lon:double,heading:string>"
STEP = "struct<seq:int,seconds:bigint,dlat:double,dlon:double>"
SETTLED = "struct<seq:int,seconds:bigint,dlat:double,dlon:double,arrived:boolean>"
STATE = f"journey_id bigint, plan {PLAN}, settled {SETTLED}, waiting array<{STEP}>, arrived_in int"


def journey_table(root: str) -> KeyedTable:
    """The state of every journey with a step; ``arrived_in`` is the batch that settled its arrival."""
    return KeyedTable(f"{root}/journeys", "journey_id", T.StructType.fromDDL(STATE))


def _settle(settled: Column, waiting: Column, plan: Column) -> Column:
    """Go on from the last settled step through ``waiting`` (by seq) up to the first gap or the arrival."""
    def step(done: Column, s: Column) -> Column:
        lat, lon = done["dlat"] + s["dlat"], done["dlon"] + s["dlon"]
        arrived = arrived_at(plan["origin_lat"] + lat, plan["origin_lon"] + lon, plan["target_lat"], plan["target_lon"], plan["heading"])
        following = F.struct(s["seq"].alias("seq"), (done["seconds"] + s["seconds"]).alias("seconds"), lat.alias("dlat"),
                             lon.alias("dlon"), F.coalesce(arrived, F.lit(False)).alias("arrived")).cast(SETTLED)
        return F.when(~done["arrived"] & (s["seq"] == done["seq"] + 1), following).otherwise(done)

    return F.aggregate(waiting, settled, step)


def _merge(batch_id: int):
    def merge(states: DataFrame) -> DataFrame:
        """One state per journey.  The furthest settled step holds all that others have settled."""
        one = states.groupBy("journey_id").agg(
            F.first("plan").alias("plan"), F.max("settled").alias("before"), F.min("arrived_in").alias("arrived_in"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("waiting")))).alias("steps"))
        one = one.withColumn("settled", _settle(F.col("before"), F.col("steps"), F.col("plan")))
        return one.select("journey_id", "plan", "settled",
                          F.filter("steps", lambda s: ~F.col("settled.arrived") & (s["seq"] > F.col("settled.seq"))).alias("waiting"),
                          F.coalesce("arrived_in", F.when(F.col("settled.arrived"), batch_id)).alias("arrived_in"))
    return merge


def follow_journeys(steps: DataFrame, journeys: DataFrame, batch_id: int, root: str) -> None:
    """Merge a batch of steps into the journeys at ``root`` and write the arrivals that it settles, each once.

    Steps of unknown journeys and with seq below 1 are ignored, copies count
    once, and missing times or displacements count as zero.
    """
    step = F.struct("seq", F.coalesce(F.col("step_seconds"), F.lit(0)), F.coalesce("dlat", F.lit(0.0)), F.coalesce("dlon", F.lit(0.0)))
    start = F.struct(F.lit(0), F.lit(0), F.lit(0.0), F.lit(0.0), F.lit(False))
    plan = F.struct("deviceId", "start_time", "origin_lat", "origin_lon", "target_lat", "target_lon", "heading")
    changes = steps.filter(F.col("seq") >= 1).join(journeys, "journey_id").select(
        "journey_id", plan.cast(PLAN).alias("plan"), start.cast(SETTLED).alias("settled"),
        F.array(step.cast(STEP)).alias("waiting"), F.lit(None).cast("int").alias("arrived_in"))
    table = journey_table(root)
    table.merge(changes, _merge(batch_id), batch_id)
    arrivals = current_places(table.merged(steps.sparkSession, batch_id).filter(F.col("arrived_in") == batch_id))
    arrivals.write.mode("overwrite").parquet(f"{root}/arrivals/batch_id={batch_id}")


def current_places(states: DataFrame) -> DataFrame:
    """Where each journey with a settled step is, whether it has arrived, and how many steps wait behind a gap."""
    at, plan = F.col("settled"), F.col("plan")
    return states.filter(at["seq"] >= 1).select(
        "journey_id", plan["deviceId"].alias("deviceId"), at["seq"].alias("last_seq"),
        F.timestamp_add("SECOND", at["seconds"], plan["start_time"]).alias("last_time"),
        (plan["origin_lat"] + at["dlat"]).alias("latitude"), (plan["origin_lon"] + at["dlon"]).alias("longitude"),
        at["arrived"].alias("arrived"), F.size("waiting").cast("long").alias("waiting"))
