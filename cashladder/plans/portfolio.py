"""Portfolio queries (flows, positions, statement, schedule, checks) and the reports job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashladder.config import DEFAULT_AS_OF, ROLLFORWARD_END, ROLLFORWARD_START
from cashladder.operators import analytics as A
from cashladder.operators import income, isin_repair, rollforward
from cashladder.operators import holdings as H
from cashladder.operators import register as R
from cashladder.operators import statement as S
from cashladder.plans.context import Book, Market, as_date
from cashladder.plans.output import write_partition, write_table
from cashladder.session import work_dir
from cashladder.sources.tables import InputTables


def book(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> Book:
    return Book.from_holding_lots(Market(InputTables(spark, data_dir), as_date(as_of)))


FLOW_COLUMNS = [
    "portfolio_id", "lot_id", "row_no", "isin", "quantity", "expenditure", "tax", "pay_date", "pay_val",
    "month_end", "type", "currency", "exchange_rate", "total_pay_val",
]


def portfolio_cashflows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every lot with its bond's remaining payments valued in hryvnia."""
    return book(spark, data_dir, as_of).flows.select(*FLOW_COLUMNS)


def split_active_redeemed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Portfolio flows flagged as redeemed when the lot has nothing left to receive."""
    return H.split_active_redeemed(book(spark, data_dir, as_of).flows).select(
        "portfolio_id", "lot_id", "isin", "pay_date", "total_pay_val", "is_redeemed"
    )


def expected_return(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each flow row with what its (portfolio, ISIN) will still receive in total."""
    b = book(spark, data_dir, as_of)
    return H.expected_return(b.lots, b.market.summary, b.market.flows)


POSITION_COLUMNS = [
    "portfolio_id", "isin", "tax", "lots", "quantity", "expenditure", "expected_return", "final_pay_date",
    "is_redeemed", "currency", "type", "exchange_rate",
]


def portfolio_positions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per (portfolio, ISIN, tax rate) with summed lots and expected return."""
    return book(spark, data_dir, as_of).positions.select(*POSITION_COLUMNS)


def position_profit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profit before and after tax for each active position."""
    return S.position_profit(book(spark, data_dir, as_of).positions).select(
        "portfolio_id", "isin", "tax", "quantity", "expenditure", "expected_return", "profit_before_tax",
        "profit_after_tax", "profit_per_bond", "profitability",
    )


def portfolio_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The statement's total row per portfolio."""
    return S.portfolio_totals(S.position_profit(book(spark, data_dir, as_of).positions))


def label_redeemed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The statement's redeemed rows."""
    return S.label_redeemed(book(spark, data_dir, as_of).positions)


def portfolio_statement(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per portfolio: positions, total row, redeemed positions, numbered."""
    return S.portfolio_statement(book(spark, data_dir, as_of).positions)


def payment_schedule(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each portfolio's dated coming payments per lot, ordered by date."""
    return S.payment_schedule(book(spark, data_dir, as_of).flows)


def payment_schedule_fx_twice(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The schedule with the exchange rate applied a second time, as the original report did."""
    return S.payment_schedule(book(spark, data_dir, as_of).flows, fx_twice=True).select(
        "portfolio_id", "lot_id", "isin", "pay_date", "currency", "total_pay_val"
    )


def portfolio_reconciliation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per portfolio: do schedule, ladder and statement agree on what will be received?"""
    b = book(spark, data_dir, as_of)
    return S.portfolio_reconciliation(b.flows, b.ladder, b.positions)


def missing_fx_positions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active positions in currencies without a supported rate."""
    m = Market(InputTables(spark, data_dir), as_date(as_of))
    unrated = m.summary.filter(F.col("exchange_rate").isNull())
    return S.missing_fx_positions(Book.by_portfolio(m, bonds=unrated).positions)


def duplicate_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots delivered more than once."""
    return H.duplicate_lots(InputTables(spark, data_dir).holding_lots)


def holding_lots_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots that would be valued wrongly or not at all, one row per problem."""
    t = InputTables(spark, data_dir)
    return H.lot_problems(H.distinct_lots(t.holding_lots), R.current_register(t.bond_register))


def unknown_isin_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots whose ISIN is not a register code as typed, with a suggested fix."""
    t = InputTables(spark, data_dir)
    return H.unknown_isin_lots(H.distinct_lots(t.holding_lots), R.current_register(t.bond_register))


def bond_holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISIN: how many portfolios and lots hold it and the share of bonds placed."""
    t = InputTables(spark, data_dir)
    return A.bond_holder_concentration(H.distinct_lots(t.holding_lots), R.register_snapshot(t.bond_register))


def portfolio_currency_exposure(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per portfolio and currency: future receipts in hryvnia and their share."""
    b = book(spark, data_dir, as_of)
    return A.portfolio_currency_exposure(b.lots, b.market.summary)


def market_monthly_receipts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All portfolios' receipts per month and currency."""
    b = book(spark, data_dir, as_of)
    return A.market_monthly_receipts(b.lots, b.market.months)


def portfolio_maturity_profile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per portfolio and year: principal returned against coupons, to see when capital comes back."""
    b = book(spark, data_dir, as_of)
    return A.portfolio_maturity_profile(b.lots, b.market.flows, b.market.tables.bond_redemptions)


def approx_holders_per_bond(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct holders per ISIN."""
    return A.approx_holders_per_bond(InputTables(spark, data_dir).holding_lots)


def approx_top_held_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISINs held by at least 1% of lot rows, with approximate counts."""
    return A.approx_top_held_bonds(InputTables(spark, data_dir).holding_lots)


def approx_profitability_quantiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percentiles of portfolio profitability."""
    totals = S.portfolio_totals(S.position_profit(book(spark, data_dir, as_of).positions))
    return A.approx_profitability_quantiles(totals)


def run_portfolio_reports(spark: SparkSession, b: Book, out_dir: str) -> DataFrame:
    """Reports job: write flows, schedule, statement and ladder for the book's ``as_of``.

    Each output is a Parquet table partitioned by ``as_of``; a re-run for the
    same date replaces that date's partition only.  The schedule is made from
    the flows as stored, as its sort reads them twice.  Returns the ladder.
    """
    as_of = b.market.as_of
    flows = write_partition(b.flows, f"{out_dir}/flows", "as_of", as_of)
    write_partition(S.payment_schedule(flows), f"{out_dir}/schedule", "as_of", as_of)
    write_partition(S.portfolio_statement(b.positions), f"{out_dir}/statement", "as_of", as_of)
    return write_partition(b.ladder, f"{out_dir}/ladder", "as_of", as_of)


def portfolio_reports_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the reports job over the current holdings (uploads merged in); returns the monthly ladder it stored."""
    from cashladder.plans.recommend import current_book

    ladder = run_portfolio_reports(spark, current_book(spark, data_dir, as_of), work_dir(spark, "reports"))
    return ladder.select("portfolio_id", "month_end", "total_pay_val")


def expected_income_rollforward(spark: SparkSession, data_dir: str, start=ROLLFORWARD_START, end=ROLLFORWARD_END) -> DataFrame:
    """Per portfolio, what changed its expected income between two dates."""
    t = InputTables(spark, data_dir)
    return rollforward.expected_income_rollforward(t.holding_lots, t.bond_register, t.fx_feed, as_date(start), as_date(end))


def _dated_lots(tables: InputTables) -> DataFrame:
    return H.distinct_lots(tables.holding_lots, (*H.LOT_COLUMNS, "recorded_at"))


def received_interest_tax(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Interest that each portfolio received per quarter, at the payment day's rate, and the profit tax on it."""
    m = Market(InputTables(spark, data_dir), as_date(as_of))
    return income.received_interest_tax(_dated_lots(m.tables), m.domestic, m.tables.bond_redemptions, m.tables.fx_feed, m.as_of)


def currency_profit_split(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profit of foreign-currency positions, split into what the bond earns and what exchange rates did."""
    m = Market(InputTables(spark, data_dir), as_date(as_of))
    return income.currency_profit_split(_dated_lots(m.tables), m.flows, m.tables.fx_feed, m.as_of)


def run_isin_repair(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean-up job: write ``holding_lots.parquet`` with mistyped ISINs repaired and ``unrepaired_lots``.

    The first has the form of the holdings table, so every other job reads it as is.  Returns the report on all lots whose
    ISIN isn't exactly a register code, as stored.
    """
    t = InputTables(spark, data_dir)
    lots = _dated_lots(t)
    codes = t.bond_register.select(F.col("cpcode").alias("code")).distinct()
    unknown = lots.join(codes.select(F.col("code").alias("isin")), "isin", "left_anti")
    report = write_table(isin_repair.repair_isins(unknown, codes), f"{out_dir}/isin_report")
    write_table(report.where("repaired_isin is null"), f"{out_dir}/unrepaired_lots")
    write_table(isin_repair.repaired_lots(lots, report).select(t.holding_lots.columns), f"{out_dir}/holding_lots.parquet")
    return report


def holdings_isin_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ISIN clean-up job; returns which bond each mistyped ISIN means."""
    return run_isin_repair(spark, data_dir, work_dir(spark, "isin-repair"))
