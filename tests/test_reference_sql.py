"""Each query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from cashladder.plans import ladders, market, portfolio
from cashladder.plans.reference_sql import PARTIAL_COLUMNS, REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_result

QUERIES = {
    "market_cashflows_refresh": market.market_cashflows_refresh,
    "supported_fx_rates": market.supported_fx_rates,
    "domestic_securities": market.domestic_securities,
    "security_catalog": market.security_catalog,
    "register_snapshot_upsert": market.register_snapshot_upsert,
    "normalize_cashflows": market.normalize_cashflows,
    "bond_profitability": market.bond_profitability,
    "peak_payment": market.peak_payment,
    "portfolio_cashflows": portfolio.portfolio_cashflows,
    "monthly_payments": ladders.monthly_payments,
    "monthly_ladder": ladders.monthly_ladder,
    "ladder_stats": ladders.ladder_stats,
    "annual_receipts": ladders.annual_receipts,
    "portfolio_positions": portfolio.portfolio_positions,
    "position_profit": portfolio.position_profit,
    "portfolio_totals": portfolio.portfolio_totals,
    "duplicate_lots": portfolio.duplicate_lots,
    "holding_lots_validation": portfolio.holding_lots_validation,
    "unknown_isin_lots": portfolio.unknown_isin_lots,
    "bond_holder_concentration": portfolio.bond_holder_concentration,
    "market_monthly_receipts": portfolio.market_monthly_receipts,
    "payment_schedule": portfolio.payment_schedule,
    "register_quarantine": market.register_quarantine,
    "portfolio_currency_exposure": portfolio.portfolio_currency_exposure,
    "missing_fx_positions": portfolio.missing_fx_positions,
    "portfolio_weakest_months": ladders.portfolio_weakest_months,
    "label_redeemed": portfolio.label_redeemed,
    "expected_return": portfolio.expected_return,
    "split_active_redeemed": portfolio.split_active_redeemed,
    "attach_fx": market.attach_fx,
    "future_cashflows": market.future_cashflows,
    "find_by_isin": market.find_by_isin,
    "portfolio_reconciliation": portfolio.portfolio_reconciliation,
    "portfolio_statement": portfolio.portfolio_statement,
}


def _check(spark, name, data_dir):
    expected = duckdb_result(REFERENCE_SQL[name], data_dir)
    actual = QUERIES[name](spark, data_dir).toPandas()
    if name not in PARTIAL_COLUMNS:
        assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_rows(actual, expected, list(expected.columns))


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sf001(spark, sf001, name):
    _check(spark, name, sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_odd_rows(spark, odd_dir, name):
    _check(spark, name, odd_dir)
