"""Session helpers: a local session for development and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. It is read from the running session; a new
folder is only created (and registered) when the session has none, which is
the case for local development sessions and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "claimlens") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="claimlens-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark)
    return join_path(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path segments for local paths and URIs alike."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out

