"""Session helpers: building a session and finding shared scratch space.

Jobs that write (sinks, snapshots, checkpoints) put their output under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
is unset (a laptop or a test) do we pick a folder of our own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "aurum", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a private one only when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="aurum-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Folder for written tables: a sibling area inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/aurum-work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder for one run of a writing job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"

