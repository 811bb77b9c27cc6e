"""Session settings and the shared working folder.

Every job here is planned for a cluster: adaptive execution re-plans joins
and partition counts from runtime statistics, and anything that must outlive
a stage (stream checkpoints, written side tables) goes under the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; a cluster session is expected to carry them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.python.worker.reuse": "true",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tclens") -> SparkSession:
    """A single-machine session for trying the library and for tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a fresh temporary
    folder of its own; a cluster session without it is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tclens-")
    sc.setCheckpointDir(folder)
    return folder


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared folder that no earlier run has used; whoever writes to it creates it."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
