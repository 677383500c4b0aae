"""Tables with one row per key that are updated in place, bucket by bucket.

Keys are dealt to a fixed number of buckets by their hash.  A merge reads and
rewrites only the buckets that its changes fall into; a manifest names the
current folder of every bucket.  So readers never see half a merge, a failed
merge leaves the table as it was, and a merge that is repeated under the same
number changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.sources.manifests import Manifests


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with columns ``schema`` and one row per ``key``.

    Choose ``buckets`` so that one bucket of the full table fits a task; it
    cannot change later.
    """

    path: str
    key: str
    schema: T.StructType
    buckets: int = 64

    def _manifests(self, spark: SparkSession) -> Manifests:
        return Manifests(spark, f"{self.path.rstrip('/')}/manifests")

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path.rstrip('/')}/{f}" for f in folders])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self._rows(spark, list((self._manifests(spark).latest() or {}).values()))

    def next_number(self, spark: SparkSession) -> int:
        """The number of the next merge if merges are not numbered by their caller."""
        return max(self._manifests(spark).numbers(), default=-1) + 1

    def merged(self, spark: SparkSession, number: int) -> DataFrame:
        """The rows that merge ``number`` wrote: all of the buckets that it touched."""
        current = self._manifests(spark).read(number)
        return self._rows(spark, [folder for folder in current.values() if folder.startswith(f"merge={number}/")])

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], number: int | None = None) -> None:
        """Merge ``changes``, rows of the table's schema with any number of rows per key.

        ``combine`` turns stored and changed rows together into one row per key.
        ``number`` orders merges, such as the batch id of a stream; a number up to
        the newest one was merged before and is skipped.  Merges must not run at
        the same time.
        """
        spark, manifests = changes.sparkSession, self._manifests(changes.sparkSession)
        numbers = manifests.numbers()
        newest = numbers[-1] if numbers else -1
        number = newest + 1 if number is None else number
        if number <= newest:
            return
        current = manifests.read(newest) if numbers else {}
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        columns = self.schema.fieldNames()
        changes = combine(changes.select(*columns)).select(*columns).persist()
        try:
            touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
            stored = self._rows(spark, [current[str(b)] for b in touched if str(b) in current])
            merged = combine(stored.unionByName(changes)).withColumn("bucket", bucket)
            # A failed attempt at the same number may have left files, which the overwrite replaces.
            merged.repartition(max(len(touched), 1), "bucket").write.mode("overwrite").partitionBy("bucket") \
                .parquet(f"{self.path.rstrip('/')}/merge={number}")
        finally:
            changes.unpersist()
        manifests.publish(number, current | {str(b): f"merge={number}/bucket={b}" for b in touched})
