"""Input tables of one data folder, each read with its fixed schema."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cashladder.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class InputTables:
    """Lazy access to the raw tables of one folder.

    Each property is a plain scan; Spark prunes columns and pushes filters into
    the Parquet reader for whatever the caller selects.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def bond_register(self) -> DataFrame:
        return self._read("bond_register")

    @cached_property
    def fx_feed(self) -> DataFrame:
        return self._read("fx_feed")

    @cached_property
    def holding_lots(self) -> DataFrame:
        return self._read("holding_lots")

    @cached_property
    def portfolio_uploads(self) -> DataFrame:
        return self._read("portfolio_uploads")

    @cached_property
    def auction_pages(self) -> DataFrame:
        return self._read("auction_pages")

    @cached_property
    def auction_notices(self) -> DataFrame:
        return self._read("auction_notices")

    @cached_property
    def purchase_scenarios(self) -> DataFrame:
        return self._read("purchase_scenarios")

    @cached_property
    def bond_redemptions(self) -> DataFrame:
        return self._read("bond_redemptions")

    @cached_property
    def auction_results(self) -> DataFrame:
        return self._read("auction_results")

    @cached_property
    def saved_downloads(self) -> DataFrame:
        return self._read("saved_downloads")


@dataclass(frozen=True)
class SavedDownloads:
    """The two market feeds when they are read from somewhere else than a folder of tables."""

    bond_register: DataFrame
    fx_feed: DataFrame
