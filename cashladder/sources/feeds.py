"""Register and exchange-rate feeds.

The feeds arrive either as saved JSON arrays (one file per download) or as
Parquet tables of downloads.  Both are read with fixed schemas; the register is
renamed to the report vocabulary and its maturity parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashladder.functions import iso_date
from cashladder.schemas import BOND_REGISTER, FX_FEED


def read_register_json(spark: SparkSession, path: str) -> DataFrame:
    """Read saved register downloads (JSON arrays of bonds) with the fixed schema.

    Multi-line JSON is not splittable, so parallelism comes from the number of
    saved files.  A record without ``fetched_at`` takes the time its file was
    last modified, so the latest download still wins.
    """
    saved = spark.read.schema(BOND_REGISTER).option("multiLine", True).json(path)
    recorded = F.col("fetched_at")
    return saved.withColumn(
        "fetched_at", F.when(recorded.isNotNull(), recorded).otherwise(F.col("_metadata.file_modification_time"))
    )


def read_fx_json(spark: SparkSession, path: str) -> DataFrame:
    """Read saved exchange-rate downloads (JSON arrays) with the fixed schema."""
    return spark.read.schema(FX_FEED).option("multiLine", True).json(path)


def read_securities(register: DataFrame) -> DataFrame:
    """Register rows with display names and a parsed maturity date.

    One row per input row (repeats and NULL codes included); ``pgs_date`` is
    parsed strictly as ``yyyy-MM-dd`` (NULL otherwise) and ``razm_date`` stays
    text.
    """
    return register.select(
        F.col("cpcode").alias("isin"),
        "fetched_at",
        "nominal",
        "auk_proc",
        iso_date("pgs_date").alias("maturity_date"),
        F.col("razm_date").alias("issue_date"),
        "cptype",
        F.col("cpdescr").alias("type"),
        "pay_period",
        F.col("val_code").alias("currency"),
        "emit_okpo",
        "emit_name",
        "cptype_nkcpfr",
        "cpcode_cfi",
        "total_bonds",
        "payments",
    )


def read_fx_rates(fx: DataFrame) -> DataFrame:
    """Exchange-rate rows with the publication date parsed from ``dd.MM.yyyy``."""
    return fx.select(
        "r030",
        "cc",
        "txt",
        "rate",
        F.when(
            F.col("exchangedate").rlike(r"^\d{2}\.\d{2}\.\d{4}$"),
            F.try_to_date(F.col("exchangedate"), "dd.MM.yyyy"),
        ).alias("rate_date"),
    )
