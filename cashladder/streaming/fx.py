"""The latest published rate per currency, maintained from the rate feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashladder.session import checkpoint_root, work_dir
from cashladder.sources.feeds import read_fx_rates
from cashladder.streaming.common import read_changelog, read_stream, run_until_caught_up, table_source, write_batch_partition


def latest_rates(rates: DataFrame) -> DataFrame:
    """Per currency code, the row with the latest parsed publication date."""
    dated = rates.filter(F.col("rate_date").isNotNull())
    agg = dated.groupBy("r030").agg(F.max_by(F.struct("cc", "rate", "rate_date"), "rate_date").alias("r"))
    return agg.select("r030", "r.cc", "r.rate", "r.rate_date")


def start_fx_latest(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Each micro-batch appends its latest row per currency to the changelog."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(latest_rates(read_fx_rates(batch)), f"{out}/latest", batch_id)

    return (
        read_stream(spark, source, "fx_feed", max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_rates(spark: SparkSession, out: str) -> DataFrame:
    """Latest rate per currency over all batches: an older date never replaces a newer one."""
    rows = read_changelog(spark, f"{out}/latest", "r030 int, cc string, rate decimal(10,4), rate_date date")
    return latest_rates(rows.drop("batch_id"))


def fx_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rate feed and return each currency's latest published rate."""
    checkpoint_root(spark)
    base = work_dir(spark, "fx_stream_latest")
    run_until_caught_up(start_fx_latest(spark, table_source(data_dir, "fx_feed"), f"{base}/out", f"{base}/checkpoint"))
    return current_rates(spark, f"{base}/out")
