"""Join and partitioning helpers.

Tables with one row per bond, or per bond and month, are broadcast, so that lots
stay where they are and a widely held bond burdens no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_bounded(small: DataFrame) -> DataFrame:
    """Broadcast hint for a side whose size is bounded by construction.

    Use only where the plan itself caps the row count (for example one row per
    supported currency).
    """
    return F.broadcast(small)


def spread_for_python(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into the session's shuffle-partition count.

    Used in front of Python stages (documents, workbooks, per-pair searches)
    and of joins that give many rows for each row they read: their input is
    small in bytes but heavy in CPU, so adaptive execution would otherwise
    coalesce it into a few tasks.  An explicit partition
    count is kept as is, and a later grouping on the same keys reuses it.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)
