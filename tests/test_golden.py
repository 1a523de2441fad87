"""The hand-worked example: cash flows, schedule, ladder, recommendations,
offer flags, projection and statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashladder.operators import auctions as A
from cashladder.operators import register as REG
from cashladder.operators import scenarios as S
from cashladder.plans.context import Book, Market
from tests import golden as G


@pytest.fixture(scope="module")
def book(spark):
    return Book.from_holding_lots(Market(G.tables(spark), G.AS_OF))


def d(s):
    return dt.date.fromisoformat(s)


def test_market_cash_flows_and_profitability(book):
    flows = book.market.flows
    assert flows.count() == 9
    prof = {r.isin: r.profitability for r in flows.select("isin", "profitability").distinct().collect()}
    expected = {"A": 16, "B": 4, "C": 5, "E": 10, "F": 3, "H": 1}
    assert {k: round(v, 9) for k, v in prof.items()} == {G.ISIN[k]: v for k, v in expected.items()}
    # Same-day coupon and principal merge into one payment.
    a_may = flows.filter((F.col("isin") == G.ISIN["A"]) & (F.col("pay_date") == d("2025-05-14"))).collect()
    assert [r.pay_val for r in a_may] == [Decimal("1080.00")]


def test_catalog_keeps_redeemed_and_null_class(book):
    catalog = {r.isin for r in REG.security_catalog(book.market.domestic).collect()}
    assert catalog == {G.ISIN[k] for k in "ABCDEFH"}


def test_ladder_and_mean(book):
    rows = book.ladder.filter(F.col("portfolio_id") == 1).orderBy("month_end").collect()
    assert [(r.month_end, float(r.total_pay_val)) for r in rows] == [
        (d("2025-02-28"), 2400), (d("2025-03-31"), 0), (d("2025-04-30"), 81600), (d("2025-05-31"), 10800),
        (d("2025-06-30"), 0),
    ]
    stats = book.stats.filter(F.col("portfolio_id") == 1).collect()[0]
    assert stats.mean_pay_val == pytest.approx(18960) and stats.months == 5
