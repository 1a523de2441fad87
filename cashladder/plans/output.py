"""Writing job outputs.

Outputs are Parquet folders partitioned by the run's key (for example the
valuation date).  Re-running a job for the same key replaces exactly that key's
rows, also when it has none any more, and nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_partition(df: DataFrame, path: str, key: str, value) -> DataFrame:
    """Replace the ``key=value`` partition of the Parquet table at ``path``; returns its rows as stored."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    df.write.mode("overwrite").parquet(f"{path}/{key}={value}")
    schema = StructType([*df.schema.fields, StructField(key, StringType())])
    return df.sparkSession.read.schema(schema).parquet(path).filter(F.col(key) == F.lit(str(value))).drop(key)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole Parquet table at ``path``; returns it as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first run."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
