"""Ledgers of record ids: which records did earlier batches bring?

Ids are stored by the UTC date of their event.  Copies of a record have the same
event time, so a batch reads the ids of its own dates only, however old the
ledger is and however far apart copies arrive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.time import utc_date
from roadlake.sources.manifests import Manifests


@dataclass(frozen=True)
class IdLedger:
    """A ledger at ``path`` of records with columns ``id`` and ``timestamp``."""

    path: str

    def unseen(self, records: DataFrame, number: int) -> DataFrame:
        """The ``records`` that no batch before ``number`` has recorded."""
        spark = records.sparkSession
        earlier = [n for n in Manifests(spark, f"{self.path}/batches").numbers() if n < number]
        if not earlier:
            return records
        dates = [r[0] for r in records.select(utc_date(F.col("timestamp"))).distinct().collect()]
        known = spark.read.schema("id string, event_date date, batch int").parquet(f"{self.path}/ids") \
            .filter((F.col("batch") < number) & F.col("event_date").isin(dates)).select("id", "event_date")
        return records.withColumn("event_date", utc_date(F.col("timestamp"))) \
            .join(known, ["id", "event_date"], "left_anti").select(*records.columns)

    def record(self, records: DataFrame, number: int) -> None:
        """Store the ids of ``records`` as those of batch ``number``, in place of any that a failed attempt left."""
        records.select("id", utc_date(F.col("timestamp")).alias("event_date")) \
            .write.mode("overwrite").partitionBy("event_date").parquet(f"{self.path}/ids/batch={number}")
        Manifests(records.sparkSession, f"{self.path}/batches").publish(number, {})
