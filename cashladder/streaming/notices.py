"""Offers extracted from notice documents as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashladder.operators.auctions import auction_offers
from cashladder.session import checkpoint_root, work_dir
from cashladder.sources.notices import extract_notice_paragraphs
from cashladder.streaming.common import read_changelog, read_stream, run_until_caught_up, table_source, write_batch_partition


def start_notice_offers(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Each micro-batch appends the offers and the document errors of its notices.

    A bad document yields an error row and no offers; the stream goes on.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        paragraphs = extract_notice_paragraphs(batch).persist()
        write_batch_partition(auction_offers(paragraphs), f"{out}/offers", batch_id)
        errors = paragraphs.filter(F.col("error").isNotNull()).select("auction_id", "error")
        write_batch_partition(errors, f"{out}/errors", batch_id)
        paragraphs.unpersist()

    return (
        read_stream(spark, source, "auction_notices", max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_offers(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, f"{out}/offers", "auction_id long, offer_pos int, isin string, raw_text string").drop("batch_id")


def notice_stream_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the notice documents and return all offers extracted so far."""
    checkpoint_root(spark)
    base = work_dir(spark, "notice_stream_offers")
    run_until_caught_up(
        start_notice_offers(spark, table_source(data_dir, "auction_notices"), f"{base}/out", f"{base}/checkpoint")
    )
    return current_offers(spark, f"{base}/out")
