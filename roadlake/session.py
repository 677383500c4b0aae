"""Session settings and the shared working folder for job outputs.

Jobs that write tables (streaming sinks, checkpoints, state tables, compacted
copies) put them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be on shared storage (HDFS, S3A, ...) so that any executor
can read what another wrote and a restarted job finds its checkpoints.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every roadlake job expects.  Adaptive execution re-plans joins from
# measured sizes (broadcasting only sides proven small at run time), coalesces
# small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "roadlake", **conf) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                       **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, from ``spark.checkpoint.dir``.

    When a local session names none, a private folder is created and registered
    as its checkpoint folder.  On a cluster the executors could not see such a
    folder, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="roadlake-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``.

    Checkpoints and outputs belong together: a new checkpoint on an old output
    silently skips batches, so every run that starts from scratch gets both
    anew.  The folder is left in place because returned DataFrames read it.
    """
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"
