"""Loading the stored tables of a telemetry folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``): the
raw message log, the send log, the five stored feeds, wide observations and
recorded journeys.  Column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators.feeds import FEED_ORDER, FEEDS
from roadlake.session import new_run_folder

MESSAGE_LOG = "feed_messages"
SEND_LOG = "send_log"
OBSERVATIONS = "observations"
JOURNEYS = "journeys"
JOURNEY_STEPS = "journey_steps"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def load_matching(reader, folder: str, pattern: str) -> DataFrame:
    """The Parquet tables in ``folder`` whose names match ``pattern``, each a single file or a folder of files.

    The name is always passed as a glob, as streams take no path of a single file.
    """
    return reader.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream of its rows."""
    return load_matching(spark.readStream.schema(read_table(spark, folder, name).schema), folder, f"{name}.parquet")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGE_LOG)


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """A stored feed table by feed name (``vehicle``, ``gps``, ``traffic``, ``weather``, ``emergency``)."""
    return read_table(spark, folder, FEEDS[feed].table)


def read_feeds(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_feed(spark, folder, n) for n in (names or FEED_ORDER)}


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table of its own in the shared working folder and return it read back.

    What is computed from it then never repeats the steps before, even if executors are lost.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
