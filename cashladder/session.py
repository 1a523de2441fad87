"""Spark session helpers.

Library functions never create sessions; command-line entry points and tests
use :func:`build_session`.  Work folders for checkpoints and streaming state
live under the cluster's ``spark.checkpoint.dir``; a private folder is made
only when the session has none (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cashladder") -> SparkSession:
    """Session with adaptive execution on and a UTC clock."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set, as in a local test session, a fresh private folder is
    created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        current = tempfile.mkdtemp(prefix="cashladder-ckpt-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/cashladder/{purpose}/{uuid.uuid4().hex}"
