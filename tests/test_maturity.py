"""Principal against coupons, and receipts over all portfolios, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from cashladder.operators import analytics as A


def _day(year: int, month: int = 6) -> dt.date:
    return dt.date(year, month, 1)


def test_amortising_bond_returns_principal_in_parts(spark):
    flows = spark.createDataFrame(
        [
            ("AMO", _day(2027), D("550.00"), D("1.0000")),
            ("AMO", _day(2028), D("525.00"), D("1.0000")),
            ("USD", _day(2027), D("1000.00"), D("41.5000")),
            ("GBP", _day(2027), D("1000.00"), None),
        ],
        "isin string, pay_date date, pay_val decimal(22,2), exchange_rate decimal(10,4)",
    )
    redemptions = spark.createDataFrame(
        [("AMO", _day(2027), D(500)), ("AMO", _day(2027), D(500)), ("AMO", _day(2028), D(500)), ("USD", _day(2027, 7), D(1000))],
        "cpcode string, redeem_date date, principal decimal(12,2)",
    )
    lots = spark.createDataFrame([(1, "AMO", 2), (1, "AMO", 1), (1, "USD", 1), (2, "GBP", 4), (3, "none", 1)], "portfolio_id long, isin string, quantity long")
    got = {(r.portfolio_id, r.year): (r.principal, r.coupons) for r in A.portfolio_maturity_profile(lots, flows, redemptions).collect()}
    assert got == {(1, 2027): (D(1500), D(150) + D(41500)), (1, 2028): (D(1500), D(75)), (2, 2027): (D(0), D(0))}


def test_market_receipts_count_each_lot_and_portfolio_once(spark):
    lots = spark.createDataFrame([(1, 10, "A", 1), (1, 11, "A", 2), (1, 12, "B", 1), (2, 13, "A", 5)], "portfolio_id long, lot_id long, isin string, quantity long")
    months = spark.createDataFrame([("A", _day(2027), "UAH", D(10)), ("B", _day(2027), "UAH", D(7)), ("B", _day(2028), "USD", D(1))], "isin string, month_end date, currency string, unit_value decimal(38,6)")
    got = {(r.month_end.year, r.currency): (r.total_pay_val, r.lots, r.portfolios) for r in A.market_monthly_receipts(lots, months).collect()}
    assert got == {(2027, "UAH"): (D(87), 4, 2), (2028, "USD"): (D(1), 1, 1)}
