"""Register downloads applied as a stream to the current securities table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashladder.operators import register as R
from cashladder.schemas import BOND_REGISTER
from cashladder.session import checkpoint_root, work_dir
from cashladder.streaming.common import read_changelog, read_stream, run_until_caught_up, table_source, write_batch_partition


def start_register_upsert(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Each micro-batch appends its per-bond state (latest row, first seen, download times)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(R.register_state(batch), f"{out}/states", batch_id)

    return (
        read_stream(spark, source, "bond_register", max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_register(spark: SparkSession, out: str) -> DataFrame:
    """The securities table: all batch states merged (order-independent, idempotent)."""
    columns = R.register_state(spark.createDataFrame([], BOND_REGISTER)).schema
    states = read_changelog(spark, f"{out}/states", columns)
    merged = R.merge_register_states(states.drop("batch_id"))
    return R.state_as_snapshot(merged)


def register_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the register downloads into the securities table and return its current rows."""
    checkpoint_root(spark)
    base = work_dir(spark, "register_stream_upsert")
    run_until_caught_up(
        start_register_upsert(spark, table_source(data_dir, "bond_register"), f"{base}/out", f"{base}/checkpoint")
    )
    return current_register(spark, f"{base}/out").select(
        "cpcode", "fetched_at", "total_bonds", "first_seen_at", "downloads"
    )
