"""Shared building blocks of the jobs: the market view and a book of holdings.

Both are lazy: each property is a DataFrame definition, built once per job so
that a plan referencing it twice lets Spark reuse the same exchange.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from cashladder.config import DEFAULT_AS_OF
from cashladder.operators import cashflows, fx, holdings, ladder, register
from cashladder.sources.tables import InputTables


class Market:
    """Current register, rates and remaining cash flows at one valuation date."""

    def __init__(self, tables: InputTables, as_of: dt.date = DEFAULT_AS_OF):
        self.tables = tables
        self.as_of = as_of

    @cached_property
    def current(self) -> DataFrame:
        return register.current_register(self.tables.bond_register)

    @cached_property
    def domestic(self) -> DataFrame:
        return register.domestic_securities(self.current)

    @cached_property
    def rates(self) -> DataFrame:
        return fx.supported_fx_rates(self.tables.fx_feed, self.as_of)

    @cached_property
    def flows(self) -> DataFrame:
        """Remaining payments of every domestic bond (with ``type``)."""
        return cashflows.market_cashflows(self.domestic, self.rates, self.as_of)

    @cached_property
    def summary(self) -> DataFrame:
        return cashflows.bond_summary(self.flows)

    @cached_property
    def months(self) -> DataFrame:
        return cashflows.bond_months(self.flows)

    @cached_property
    def peaks(self) -> DataFrame:
        return cashflows.peak_payment(self.flows)


class Book:
    """Holdings (one row per lot) valued against a :class:`Market`."""

    def __init__(self, market: Market, lots: DataFrame, keys: tuple[str, ...] = ("portfolio_id",), tasks: int | None = None):
        self.market = market
        self.lots = lots
        self.keys = list(keys)
        self.tasks = tasks

    @classmethod
    def from_holding_lots(cls, market: Market, portfolios: DataFrame | None = None) -> "Book":
        """Book of the de-duplicated ``holding_lots`` (optionally only some portfolios)."""
        lots = holdings.distinct_lots(market.tables.holding_lots)
        if portfolios is not None:
            lots = restrict_to(lots, portfolios)
        return cls(market, lots, tasks=holdings.lot_tasks(market.tables.holding_lots))

    @classmethod
    def by_portfolio(cls, market: Market, columns: tuple[str, ...] = tuple(holdings.LOT_COLUMNS), bonds: DataFrame | None = None) -> "Book":
        """Book of the same lots for sums per portfolio, which then take one shuffle in all.

        Optionally with only the ``columns`` in use, or only lots of some ``bonds``.
        """
        return cls(market, holdings.distinct_lots(market.tables.holding_lots, columns, "portfolio_id", bonds))

    @cached_property
    def flows(self) -> DataFrame:
        return holdings.portfolio_cashflows(self.lots, self.market.flows)

    @cached_property
    def monthly(self) -> DataFrame:
        return ladder.monthly_payments(self.lots, self.market.months)

    @cached_property
    def frame(self) -> DataFrame:
        return ladder.ladder_frame(self.monthly, self.keys)

    @cached_property
    def ladder(self) -> DataFrame:
        return ladder.monthly_ladder(self.frame, self.keys)

    @cached_property
    def stats(self) -> DataFrame:
        return ladder.ladder_stats(self.frame, self.keys)

    @cached_property
    def positions(self) -> DataFrame:
        return holdings.portfolio_positions(self.lots, self.market.summary, self.tasks)


def restrict_to(lots: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Keep lots of the given portfolios (a semi join, applied before any valuation)."""

    keys = portfolios.select("portfolio_id").distinct()
    return DataFrame.join(lots, keys, ["portfolio_id"], "left_semi")


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
