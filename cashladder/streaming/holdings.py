"""Streaming intake of holding lots and a continuously maintained ladder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashladder.config import DEFAULT_AS_OF
from cashladder.operators import ladder as L
from cashladder.operators.holdings import LOT_COLUMNS
from cashladder.plans.context import Market, as_date
from cashladder.session import checkpoint_root, work_dir
from cashladder.sources.tables import InputTables
from cashladder.streaming.common import (
    BATCH, read_changelog, read_stream, run_until_caught_up, table_source, write_batch_partition,
)

HOLDING_COLUMNS = LOT_COLUMNS + ["recorded_at"]
LOTS = (
    "lot_id long, portfolio_id long, row_no int, isin string, quantity long, expenditure decimal(18,2), "
    "tax decimal(5,4), recorded_at timestamp"
)
MONTHS = "portfolio_id long, month_end date, total_pay_val decimal(38,6)"


def start_holdings_dedup(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Append each new lot once to the Parquet holdings table, however late it is.

    The lots seen so far are Spark's own keyed state, so a micro-batch looks up its own lots only.
    """
    return (
        read_stream(spark, source, "holding_lots", max_files_per_trigger)
        .select(*HOLDING_COLUMNS)
        .dropDuplicates(["lot_id"])
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def holdings_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lot intake stream over the holdings table and return the de-duplicated lots."""
    checkpoint_root(spark)
    base = work_dir(spark, "holdings_stream_dedup")
    run_until_caught_up(
        start_holdings_dedup(spark, table_source(data_dir, "holding_lots"), f"{base}/holdings", f"{base}/checkpoint")
    )
    return read_changelog(spark, f"{base}/holdings", LOTS).drop(BATCH)


def start_holdings_ladder(
    spark: SparkSession, source: str, market: Market, out: str, checkpoint: str, max_files_per_trigger: int | None = None
):
    """Keep every portfolio's monthly income current as lots stream in.

    New lots are first taken into the table ``lots``; this returns when that is done.  The returned query values them
    against the market and adds them to totals per portfolio and month, which are Spark's keyed state.  A micro-batch
    touches only the totals that it changes and appends those to ``months``; a large portfolio is summed in many tasks.
    """
    lots = f"{out}/lots"
    run_until_caught_up(start_holdings_dedup(spark, source, lots, f"{checkpoint}/lots", max_files_per_trigger))
    new = read_stream(spark, lots, "holding_lots", max_files_per_trigger)
    return (
        L.monthly_payments(new, market.months)
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: write_batch_partition(changed, f"{out}/months", batch_id))
        .option("checkpointLocation", f"{checkpoint}/ladder")
        .trigger(availableNow=True)
        .start()
    )


def current_ladder(spark: SparkSession, out: str) -> DataFrame:
    """Each portfolio's gap-free ladder from the latest total of each of its months."""
    changes = read_changelog(spark, f"{out}/months", MONTHS)
    latest = changes.groupBy("portfolio_id", "month_end").agg(F.max_by("total_pay_val", BATCH).alias("total_pay_val"))
    return L.monthly_ladder(L.ladder_frame(latest, ["portfolio_id"]), ["portfolio_id"])


def holdings_stream_ladder(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the ladder-maintenance stream over the holdings table and return the current ladders."""
    checkpoint_root(spark)
    base = work_dir(spark, "holdings_stream_ladder")
    market = Market(InputTables(spark, data_dir), as_date(as_of))
    run_until_caught_up(
        start_holdings_ladder(spark, table_source(data_dir, "holding_lots"), market, f"{base}/out", f"{base}/checkpoint")
    )
    return current_ladder(spark, f"{base}/out")
