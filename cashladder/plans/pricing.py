"""Queries on auction prices: yields, yield curves, returns of purchases, market values and reinvestment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cashladder.config import DEFAULT_AS_OF
from cashladder.operators import returns, valuation
from cashladder.operators.holdings import INCOME_COLUMNS
from cashladder.plans.context import Book, Market, as_date
from cashladder.plans.output import write_partition
from cashladder.session import work_dir
from cashladder.sources.tables import InputTables


def _market(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> Market:
    return Market(InputTables(spark, data_dir), as_date(as_of))


def _yields(market: Market) -> DataFrame:
    return returns.auction_offer_yields(returns.auction_sales(market.tables.auction_results, market.domestic))


def auction_offer_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each bond yields per year at the price its auction sold it for."""
    return _yields(_market(spark, data_dir))


def auction_yield_curve(spark: SparkSession, data_dir: str, window_days: int = 90) -> DataFrame:
    """Per currency and auction day, the fitted line of recent yields by years to maturity."""
    return returns.auction_yield_curve(_yields(_market(spark, data_dir)), window_days)


def scenario_purchase_returns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cost, receipts and yearly return of each purchase scenario at the auction's prices."""
    m = _market(spark, data_dir, as_of)
    return returns.scenario_purchase_returns(m.tables.purchase_scenarios, returns.auction_sales(m.tables.auction_results, m.domestic), m.rates)


def run_market_valuation(spark: SparkSession, data_dir: str, out_dir: str, as_of=DEFAULT_AS_OF, window_days: int = 90) -> DataFrame:
    """Valuation job: write ``position_values`` and ``portfolio_values`` for ``as_of``; returns the positions as stored."""
    m = _market(spark, data_dir, as_of)
    values = valuation.bond_values(m.domestic, m.rates, returns.auction_yield_curve(_yields(m), window_days), m.as_of)
    positions = valuation.portfolio_market_value(Book.from_holding_lots(m).lots, values)
    positions = write_partition(positions, f"{out_dir}/position_values", "as_of", m.as_of)
    write_partition(valuation.portfolio_totals(positions), f"{out_dir}/portfolio_values", "as_of", m.as_of)
    return positions


def portfolio_market_value(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the valuation job; returns what every position would fetch at recent auction yields."""
    return run_market_valuation(spark, data_dir, work_dir(spark, "valuation"), as_of)


def portfolio_reinvestment_plan(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, months: int = 36) -> DataFrame:
    """Each portfolio's monthly income if everything it receives buys the best bond on offer."""
    m = _market(spark, data_dir, as_of)
    days = valuation.month_ends(m.as_of, months)
    buys = valuation.best_buys(m.domestic, _yields(m), m.as_of, days)
    return valuation.portfolio_reinvestment_plan(Book.by_portfolio(m, INCOME_COLUMNS).monthly, buys, days)
