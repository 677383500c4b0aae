"""Cleaning stored feed tables.

Stored feeds hold redelivered copies (rows equal in ``id`` are identical) and
all-NULL rows from undecodable messages.  Reports first drop rows without a
device or time and keep one row per id.  The de-duplication is a hash
aggregate: each task drops its local copies before the shuffle, and the shuffle
is keyed by id, which spreads even the busiest device over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep one row per non-NULL id.

    A row without an id is identified by its device and time instead, so such
    rows are not all merged into one.  The key reads only those columns, which
    keeps column pruning intact and the key deterministic (a shuffle on it can
    be reused by later branches of the same plan).
    """
    fallback = F.concat(F.lit("\u0000"), F.concat_ws("\u0000", F.col("deviceId"), F.col("timestamp").cast("string")))
    key = F.coalesce(F.col(id_col), fallback)
    return df.withColumn("__dedup_key", key).dropDuplicates(["__dedup_key"]).drop("__dedup_key")


def clean_feed(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL ``deviceId`` or ``timestamp`` and keep one row per id."""
    kept = df.filter(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    return one_per_id(kept)


def dedup_feed_records(df: DataFrame) -> DataFrame:
    """One row per distinct non-NULL id, in the table's own column order.

    Drops undecodable (all-NULL) rows and redelivered copies; applying it to its
    own output returns the same rows.
    """
    return df.filter(F.col("id").isNotNull()).dropDuplicates(["id"]).select(*df.columns)
