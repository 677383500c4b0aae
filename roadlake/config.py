"""Transport, topic and storage configuration shared by publisher and ingest.

One configuration object serves both directions, so the producer side and the
ingest side can never disagree on broker or topic names.  Values come from the
caller or, by default, from six environment variables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

# Environment variables read by `IngestConfig.from_env` and their defaults.
ENV_DEFAULTS = {
    "KAFKA_BOOTSTRAP_SERVERS": "localhost:29092",
    "VEHICLE_TOPIC": "vehicle_data",
    "GPS_TOPIC": "gps_data",
    "TRAFFIC_TOPIC": "traffic_data",
    "WEATHER_TOPIC": "weather_data",
    "EMERGENCY_TOPIC": "emergency_data",
}

# Feed name -> environment variable that overrides its topic.
TOPIC_ENV = {
    "vehicle": "VEHICLE_TOPIC",
    "gps": "GPS_TOPIC",
    "traffic": "TRAFFIC_TOPIC",
    "weather": "WEATHER_TOPIC",
    "emergency": "EMERGENCY_TOPIC",
}


def default_topics() -> dict[str, str]:
    return {feed: ENV_DEFAULTS[var] for feed, var in TOPIC_ENV.items()}


@dataclass(frozen=True)
class IngestConfig:
    """Where messages come from and where stored feeds go.

    ``root`` is any Hadoop URI (``s3a://``, ``hdfs://``, ``file:/``).  Each feed
    is stored at ``<root>/<topic>`` with its checkpoint at
    ``<root>/checkpoints/<topic>``.  ``keep_origin`` stores each message's
    partition, offset and broker time beside its fields.
    """

    root: str
    topics: dict[str, str] = field(default_factory=default_topics)
    bootstrap_servers: str = ENV_DEFAULTS["KAFKA_BOOTSTRAP_SERVERS"]
    watermark: str = "2 minutes"
    time_zone: str = "UTC"
    profile: str = "typed"
    trigger: dict | None = None
    max_offsets_per_trigger: int | None = None
    max_files_per_trigger: int | None = None
    keep_origin: bool = False

    @classmethod
    def from_env(cls, root: str, **overrides) -> "IngestConfig":
        env = os.environ
        topics = {feed: env.get(var, ENV_DEFAULTS[var]) for feed, var in TOPIC_ENV.items()}
        servers = env.get("KAFKA_BOOTSTRAP_SERVERS", ENV_DEFAULTS["KAFKA_BOOTSTRAP_SERVERS"])
        return cls(**{"root": root, "topics": topics, "bootstrap_servers": servers, **overrides})

    def table_path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/{topic}"

    def checkpoint_path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{topic}"
