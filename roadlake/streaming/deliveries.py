"""Watching deliveries live: which sent messages have not landed in time, and which came late after all?

The stream keeps, per message, when it was sent and first landed.  Each batch
then looks only at the messages that changed and at those still waiting, a small
table of its own.  The clock is the latest broker time seen, so results do not
depend on when the job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.sources.manifests import Manifests
from roadlake.streaming.stateful import write_batch

LIMIT_SECONDS = 120
ALERTS = "topic string, key string, sent_at timestamp, landed_at timestamp, status string"


def deliveries(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """Per (topic, key) when it was sent, when it first landed, and the latest broker time of its copies; streams or tables.

    Messages without a key share one row per topic, which only moves the clock.
    """
    never = F.lit(None).cast("timestamp")
    events = sent.select("topic", "key", "sent_at", never.alias("landed_at")).unionByName(
        landed.select("topic", F.col("key").cast("string").alias("key"), never.alias("sent_at"), F.col("timestamp").alias("landed_at")))
    return events.groupBy("topic", "key").agg(F.min("sent_at").alias("sent_at"), F.min("landed_at").alias("landed_at"),
                                              F.max("landed_at").alias("clock"))


def raise_alerts(changed: DataFrame, batch_id: int, root: str, limit_seconds: int = LIMIT_SECONDS) -> None:
    """Write the alerts that a batch of changed ``deliveries`` brings to ``root``/alerts, one row per message.

    ``status`` is lost, late, or NULL if an earlier alert no longer holds.  A
    batch that is repeated replaces what its first attempt wrote.
    """
    spark, progress = changed.sparkSession, Manifests(changed.sparkSession, f"{root}/progress")
    earlier = [n for n in progress.numbers() if n < batch_id]
    changed = changed.persist()
    try:
        before = progress.read(earlier[-1])["clock"] if earlier else None
        clock = max((t for t in (before, changed.agg(F.max(F.unix_micros("clock"))).first()[0]) if t is not None), default=None)
        due = F.unix_micros("sent_at") + limit_seconds * 1_000_000
        sent = changed.filter(F.col("key").isNotNull() & F.col("sent_at").isNotNull()).select("topic", "key", "sent_at", "landed_at")
        waiting = sent.filter(F.col("landed_at").isNull())
        if earlier:
            known = spark.read.schema(waiting.schema).parquet(f"{root}/waiting/batch_id={earlier[-1]}")
            waiting = waiting.unionByName(known.join(sent.select("topic", "key"), ["topic", "key"], "left_anti"))
        overdue = F.coalesce(due < F.lit(clock).cast("long"), F.lit(False))
        landed_late = F.unix_micros("landed_at") > due
        # A message in time needs a row only if it may have been reported before.
        answered = sent.filter(F.col("landed_at").isNotNull() & (landed_late | (due < F.lit(before).cast("long"))))
        alerts = waiting.filter(overdue).withColumn("status", F.lit("lost")).unionByName(
            answered.withColumn("status", F.when(landed_late, "late")))
        write_batch(alerts, f"{root}/alerts", batch_id)
        write_batch(waiting.filter(~overdue), f"{root}/waiting", batch_id)
        progress.publish(batch_id, {"clock": clock})
    finally:
        changed.unpersist()
