"""Workbook uploads processed as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashladder.plans.intake import Intake
from cashladder.session import checkpoint_root, work_dir
from cashladder.streaming.common import read_changelog, read_stream, run_until_caught_up, table_source, write_batch_partition

HOLDING_COLUMNS = ["portfolio_id", "upload_id", "row_no", "isin", "quantity", "expenditure", "tax"]


def start_upload_intake(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Each micro-batch validates its uploads and appends verdicts and accepted holdings.

    Accepted rows carry their upload time; which upload is current for a
    portfolio is decided when reading, so an upload arriving late with an
    older time never replaces a newer one.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        job = Intake(batch)
        report = job.report.persist()
        write_batch_partition(report, f"{out}/verdicts", batch_id)
        accepted = job.canonical.join(job.decoded.select("upload_id", "uploaded_at"), "upload_id")
        write_batch_partition(accepted, f"{out}/accepted", batch_id)
        report.unpersist()

    return (
        read_stream(spark, source, "portfolio_uploads", max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_holdings(spark: SparkSession, out: str) -> DataFrame:
    """Each portfolio's holdings from its latest accepted upload (by time, then id)."""
    columns = (
        "portfolio_id long, upload_id long, row_no int, isin string, quantity long, expenditure decimal(18,2), "
        "tax decimal(5,4), uploaded_at timestamp"
    )
    rows = read_changelog(spark, f"{out}/accepted", columns)
    rows = rows.drop("batch_id").dropDuplicates(["upload_id", "row_no"])
    chosen = rows.groupBy("portfolio_id").agg(
        F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("upload_id")
    )
    return rows.join(chosen, ["portfolio_id", "upload_id"]).select(*HOLDING_COLUMNS)


def upload_stream_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads and return each portfolio's holdings from its latest accepted upload."""
    checkpoint_root(spark)
    base = work_dir(spark, "upload_stream_intake")
    run_until_caught_up(
        start_upload_intake(spark, table_source(data_dir, "portfolio_uploads"), f"{base}/out", f"{base}/checkpoint")
    )
    return current_holdings(spark, f"{base}/out")
