"""Market queries and the daily market job.

From the register and rate feeds: the current securities table, remaining
cash flows in hryvnia terms with profitability, peak payments, fact sheets
and data-quality reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashladder.config import DEFAULT_AS_OF
from cashladder.operators import cashflows as C
from cashladder.operators import display, register
from cashladder.operators import fx as FX
from cashladder.plans.context import Market, as_date
from cashladder.plans.output import read_if_written, write_partition, write_table
from cashladder.session import checkpoint_root, work_dir
from cashladder.sources import downloads, feeds
from cashladder.sources.tables import InputTables, SavedDownloads

MARKET_COLUMNS = [
    "isin", "pay_date", "pay_val", "month_end", "maturity_date", "currency", "cptype", "nominal",
    "exchange_rate", "sum_pay_val", "profitability",
]


def market(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> Market:
    return Market(InputTables(spark, data_dir), as_date(as_of))


def read_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows with display names and parsed maturity (fixed schema)."""
    return feeds.read_securities(InputTables(spark, data_dir).bond_register)


def read_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate rows with the parsed publication date."""
    return feeds.read_fx_rates(InputTables(spark, data_dir).fx_feed).select("r030", "cc", "txt", "rate", "rate_date")


def supported_fx_rates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dollar and euro at their latest rate on or before ``as_of``, plus hryvnia at 1."""
    return market(spark, data_dir, as_of).rates


def register_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current securities table keyed by ISIN with first-seen time and download count."""
    return run_register_upsert(spark, InputTables(spark, data_dir).bond_register, work_dir(spark, "securities"))


def domestic_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current register without external (OZDP) bonds."""
    return market(spark, data_dir).domestic.select(
        "isin", "fetched_at", "cptype", "val_code", "nominal", "pgs_date", "total_bonds", "payments"
    )


def security_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every domestic ISIN a user can look up."""
    return register.security_catalog(market(spark, data_dir).domestic)


def consolidate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domestic bond: payments merged per date and ordered by date."""
    return C.consolidate_payments(market(spark, data_dir).domestic)


def normalize_cashflows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per domestic bond and future payment date, with its month end."""
    m = market(spark, data_dir, as_of)
    return C.normalize_cashflows(m.domestic, m.as_of)


def future_cashflows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, inclusive: bool = False) -> DataFrame:
    """Payments not yet made; ``inclusive`` keeps those dated ``as_of``."""
    m = market(spark, data_dir, as_of)
    return C.future_cashflows(m.domestic, m.as_of, inclusive)


def attach_fx(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Normalized cash flows with the hryvnia rate of their currency."""
    m = market(spark, data_dir, as_of)
    return FX.attach_fx(C.normalize_cashflows(m.domestic, m.as_of), m.rates).select(
        "isin", "pay_date", "pay_val", "month_end", "currency", "exchange_rate", "fx_missing"
    )


def bond_profitability(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Remaining payments against par per bond, on each cash-flow row."""
    m = market(spark, data_dir, as_of)
    return C.bond_profitability(C.normalize_cashflows(m.domestic, m.as_of))


def market_cashflows_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the daily market job; returns the remaining payments it stored, in hryvnia terms, with profitability."""
    return run_market_refresh(spark, data_dir, work_dir(spark, "market"), as_of).select(*MARKET_COLUMNS)


def peak_payment(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each live bond's largest remaining payment (ties: latest date)."""
    return market(spark, data_dir, as_of).peaks


def register_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows that cannot be valued, with reasons."""
    return register.register_quarantine(InputTables(spark, data_dir).bond_register)


def register_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column changes of each bond between consecutive downloads."""
    return register.register_change_log(InputTables(spark, data_dir).bond_register)


def find_by_isin(spark: SparkSession, data_dir: str, isin: str = "UA4000Z4KOW6", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Remaining cash flows of one bond, matched exactly by ISIN."""
    return market(spark, data_dir, as_of).flows.filter(F.col("isin") == F.lit(isin)).select(
        "isin", "pay_date", "pay_val", "month_end", "currency", "exchange_rate", "profitability"
    )


def bond_fact_sheet(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One display row per live bond."""
    m = market(spark, data_dir, as_of)
    return display.bond_fact_sheet(m.flows, m.current)


def run_market_refresh(spark: SparkSession, data_dir: str, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily market job: write the cash-flow table for ``as_of`` and the quarantine report.

    Both feeds are read with fixed schemas and the latest download per ISIN
    wins.  Re-running for the same ``as_of`` replaces that date's partition.
    Returns the cash flows.
    """
    return _write_market(market(spark, data_dir, as_of), out_dir)


def run_saved_market_refresh(
    spark: SparkSession, register_path: str, rates_path: str, out_dir: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """The daily market job over folders of saved JSON downloads; same outputs as :func:`run_market_refresh`."""
    tables = SavedDownloads(feeds.read_register_json(spark, register_path), feeds.read_fx_json(spark, rates_path))
    return _write_market(Market(tables, as_date(as_of)), out_dir)


def run_saved_downloads(spark: SparkSession, saved: DataFrame, out_dir: str) -> DataFrame:
    """Download job: turn saved register files into the table ``bond_register.parquet`` that the market jobs read.

    Each bond keeps its row from the latest readable file that holds it, so a bond missing from the newest file stays.
    Files that aren't one whole JSON array are listed in ``unreadable_files`` with the reason and give no rows.  Returns
    the register as stored.
    """
    objects = write_table(downloads.cut_downloads(saved), f"{out_dir}/objects")
    write_table(downloads.unreadable_downloads(objects), f"{out_dir}/unreadable_files")
    rows = downloads.downloaded_register(objects).where("cpcode is not null")
    return write_table(register.latest_rows(rows, ["cpcode"], ["fetched_at", "total_bonds"]), f"{out_dir}/bond_register.parquet")


def saved_downloads_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download job over the saved files; returns the current register with the file of each row."""
    stored = run_saved_downloads(spark, InputTables(spark, data_dir).saved_downloads, work_dir(spark, "downloads"))
    first = ["cpcode", "fetched_at", "file_name"]
    return stored.select(*first, *[c for c in stored.columns if c not in first])


def _write_market(m: Market, out_dir: str) -> DataFrame:
    flows = write_partition(m.flows.select(*MARKET_COLUMNS, "type"), f"{out_dir}/cashflows", "as_of", m.as_of)
    write_partition(
        register.register_quarantine(m.tables.bond_register), f"{out_dir}/register_quarantine", "as_of", m.as_of
    )
    return flows


def run_register_upsert(spark: SparkSession, downloads: DataFrame, table_path: str) -> DataFrame:
    """Merge register downloads into the securities table at ``table_path``.

    The stored table keeps, per ISIN, the latest row, the first-seen time and
    the set of download times, so merging is order-independent: an older or
    repeated download never replaces a newer row and re-running the same
    input changes nothing.  The merged result is checkpointed (lineage cut)
    before it replaces the table it was read from.
    """
    checkpoint_root(spark)
    incoming = register.register_state(downloads)
    existing = read_if_written(spark, table_path)
    merged = incoming if existing is None else register.merge_register_states(existing.unionByName(incoming))
    merged = merged.checkpoint(eager=True)
    write_table(merged, table_path)
    return register.state_as_snapshot(spark.read.parquet(table_path))
