"""Message transports: Kafka, or Parquet message files with the same columns.

Both give and take messages shaped as a Kafka source returns them:
``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP, timestampType INT``.  Jobs are written against a
transport, so the same ingest runs on a broker in production and on files in
tests.  The Kafka transport needs the ``spark-sql-kafka-0-10`` package on the
session's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.config import IngestConfig, default_topics
from roadlake.operators.feeds import MESSAGE_SCHEMA
from roadlake.sources.tables import load_matching


@dataclass(frozen=True)
class KafkaTransport:
    """Topics on a Kafka cluster."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)
    max_offsets_per_trigger: int | None = None
    topics: tuple[str, ...] = field(default_factory=lambda: tuple(default_topics().values()))

    def read_stream(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """One topic, or all topics of ``topics`` together."""
        reader = spark.readStream.format("kafka") \
            .option("kafka.bootstrap.servers", self.bootstrap_servers) \
            .option("subscribe", topic or ",".join(self.topics)).option("startingOffsets", "earliest")
        if self.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(self.max_offsets_per_trigger))
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.load()

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers) \
            .option("subscribe", topic).option("startingOffsets", "earliest").option("endingOffsets", "latest")
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.load()

    def write(self, messages: DataFrame) -> None:
        """Send every message (columns ``topic, key, value``); a failed send fails the job."""
        messages.select("topic", "key", "value").write.format("kafka") \
            .options(**self.options).option("kafka.bootstrap.servers", self.bootstrap_servers).save()

    def write_stream(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None):
        w = messages.select("topic", "key", "value").writeStream.format("kafka").options(**self.options) \
            .option("kafka.bootstrap.servers", self.bootstrap_servers).option("checkpointLocation", checkpoint)
        if trigger:
            w = w.trigger(**trigger)
        return w.start()


@dataclass(frozen=True)
class FileTransport:
    """Messages stored as Parquet files under ``path``.

    ``pattern`` names the files, or folders of files, in ``path`` that are
    messages (for a folder that holds other tables too).  Published messages are appended under
    ``path`` partitioned by topic, so reading one topic prunes the others.
    """

    path: str
    pattern: str | None = None
    max_files_per_trigger: int | None = None

    def _load(self, reader) -> DataFrame:
        found = load_matching(reader, self.path, self.pattern) if self.pattern else reader.parquet(self.path)
        return found.select(*MESSAGE_SCHEMA.fieldNames())

    def read_stream(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        df = self._load(reader)
        return df.filter(F.col("topic") == topic) if topic else df

    def read(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        df = self._load(spark.read.schema(MESSAGE_SCHEMA))
        return df.filter(F.col("topic") == topic) if topic else df

    def write(self, messages: DataFrame) -> None:
        """Append messages; broker-assigned columns are filled as a log would."""
        out = messages.select(
            "key", "value", "topic",
            F.lit(0).alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        out.write.mode("append").partitionBy("topic").parquet(self.path)

    def write_stream(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None):
        out = messages.select("key", "value", "topic", F.lit(0).alias("partition"),
                              F.lit(None).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
                              F.lit(0).alias("timestampType"))
        w = out.writeStream.format("parquet").option("path", self.path) \
            .option("checkpointLocation", checkpoint).partitionBy("topic")
        w = w.trigger(**(trigger or {"availableNow": True}))
        return w.start()


def configured_transport(config: IngestConfig, files: str | None = None) -> KafkaTransport | FileTransport:
    """The transport that ``config`` describes, with its rate limits: message files under ``files``, or else its broker."""
    if files:
        return FileTransport(files, max_files_per_trigger=config.max_files_per_trigger)
    return KafkaTransport(config.bootstrap_servers, max_offsets_per_trigger=config.max_offsets_per_trigger,
                          topics=tuple(config.topics.values()))


def read_topic(spark: SparkSession, transport, topic: str) -> DataFrame:
    """Stream one topic's messages from the earliest offset, metadata unchanged."""
    return transport.read_stream(spark, topic)


def publish(messages: DataFrame, transport, checkpoint: str | None = None, trigger: dict | None = None):
    """Write keyed messages (``topic, key, value``) to a transport, at least once.

    A batch DataFrame is written directly and a failed send fails the job; a
    streaming one needs a ``checkpoint`` and returns its running query.
    """
    if messages.isStreaming:
        if not checkpoint:
            raise ValueError("publishing a stream needs a checkpoint location")
        return transport.write_stream(messages, checkpoint, trigger)
    transport.write(messages)
    return None
