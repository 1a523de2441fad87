"""Stream sources, sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cashladder.schemas import INPUT_SCHEMAS

BATCH = "batch_id"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``table`` with its fixed schema.

    ``path`` is either a folder of Parquet files (one table) or a single
    Parquet file, which is streamed from its folder with a name filter.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path.replace("file:", "")):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_source(data_dir: str, table: str) -> str:
    """Location of ``table`` in a data folder (a file or a folder of files)."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` (a replay overwrites it)."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_changelog(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All rows of a changelog table, with their ``batch_id``; none before its first batch with rows."""
    own = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = StructType([*own.fields, StructField(BATCH, LongType())])
    try:
        return spark.read.schema(rows).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], rows)


def run_until_caught_up(query) -> None:
    """Block until an ``availableNow`` query has processed all input, then raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
