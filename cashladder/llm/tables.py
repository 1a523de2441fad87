"""Intermediate tables shared by all executors."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashladder.session import work_dir


#: Rows of a join's small side that are sent to the texts; beyond, both sides are shuffled.
SENT_ROWS = 200_000


#: Rows of text that pass between Spark and Python at a time, unless the session sets a number of its own.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(df: DataFrame) -> None:
    """Keep Arrow batches of long texts small.

    Spark's default of 10,000 rows in an Arrow batch suits numbers; so many long texts can exhaust an executor.  If the
    session still has that default, it is lowered to ``BATCH_ROWS``.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING) == "10000":
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def texts_of(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """Columns ``id`` and ``text`` of ``docs``, and ``more``, in batches that suit texts."""
    limit_batches(docs)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *more)


def _give_back_memory() -> None:
    """Return what a finished task has freed to the operating system; its worker process lives on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def releasing(run: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """An Arrow function for columns that returns freed memory after each batch."""

    def tidy(*columns: pa.Array) -> pa.Array:
        out = run(*columns)
        _give_back_memory()
        return out

    return tidy


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` whose tasks leave no freed memory behind in their workers."""

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        _give_back_memory()

    return df.mapInArrow(tidy, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the cluster's checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs its running tasks, not the steps before.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent(df: DataFrame, purpose: str, most: int = SENT_ROWS) -> DataFrame:
    """``df``, stored; broadcast in joins if it has ``most`` rows at most (each should be small)."""
    df = stored(df, purpose)
    return F.broadcast(df) if df.count() <= most else df


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal ``df`` out by ``keys`` into as many partitions as the session's shuffles have.

    Stages that are light in bytes and heavy in Python time would otherwise be merged into a few tasks.
    """
    return df.repartition(shuffle_partitions(df), *[F.col(k) for k in keys])
