"""Yields, purchase returns, curves, market values and reinvestment on a small made-up market."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest

from cashladder import schemas
from cashladder.operators import returns as R
from cashladder.operators import valuation as V
from cashladder.operators.fx import supported_fx_rates
from cashladder.operators.register import current_register, domestic_securities
from cashladder.plans import pricing

DAY = dt.date(2025, 1, 10)
FETCHED = dt.datetime(2025, 1, 1, 9, 0)


def bond(code, currency, payments, cptype="DCP"):
    pays = [{"pay_date": str(d), "pay_val": None if v is None else Decimal(v)} for d, v in payments]
    return (code, FETCHED, Decimal(1000), 10.0, "2030-01-01", "2020-01-01", cptype, code, 182, currency, "1", "t", "s", "c", 10, pays)


def after(days):
    return DAY + dt.timedelta(days=days)


BONDS = [
    bond("A", "UAH", [(after(-30), 50), (DAY, 50), (after(365), 50), (after(365), 50), (after(730), 1100)]),
    bond("B", "USD", [(after(365), 1200)]),
    bond("C", "GBP", [(after(100), 1000)]),
    bond("D", "UAH", [(after(-1), 1000)]),
    bond("X", "USD", [(after(365), 1100)], cptype="OZDP"),
]
FX = [(840, "US dollar", Decimal(40), "USD", "09.01.2025"), (978, "Euro", Decimal(44), "EUR", "09.01.2025")]


@pytest.fixture(scope="module")
def market(spark):
    domestic = domestic_securities(current_register(spark.createDataFrame(BONDS, schemas.BOND_REGISTER)))
    return SimpleNamespace(domestic=domestic, rates=supported_fx_rates(spark.createDataFrame(FX, schemas.FX_FEED), DAY))


def sold(spark, market, prices):
    rows = [(1, isin, DAY, None if p is None else Decimal(p)) for isin, p in prices]
    return R.auction_sales(spark.createDataFrame([*rows, rows[0]], schemas.AUCTION_RESULTS), market.domestic)


@pytest.mark.parametrize(
    ("isin", "price", "expected"),
    [
        ("A", "1000", 10.0),  # at par a 10 % coupon yields 10 %
        ("A", "1200", 0.0),  # exactly what it pays back
        ("B", "1000", 20.0),
        ("B", "1500", -20.0),  # a loss
        ("B", None, None), ("B", "0", None), ("D", "900", None), ("X", "900", None), ("unknown", "900", None),
    ],
)
def test_yield_at_a_price(spark, market, isin, price, expected):
    (row,) = R.auction_offer_yields(sold(spark, market, [(isin, price)])).collect()
    assert row.annual_yield == (None if expected is None else pytest.approx(expected, abs=1e-9))
    assert row.currency == {"A": "UAH", "B": "USD", "D": "UAH"}.get(isin)
    assert row.last_pay_date == {"A": after(730), "B": after(365)}.get(isin)


def test_solver_finds_the_price_again():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 40, 500)
    owner = np.repeat(np.arange(500), lengths)
    years, amounts = rng.integers(1, 11000, len(owner)) / 365, rng.random(len(owner)) * 1000
    growth = rng.uniform(-0.9, 1.5, 500)
    cost = np.bincount(owner, amounts * np.exp(-growth[owner] * years))
    assert np.allclose(R.solve_growth(cost, lengths, years, amounts), growth, rtol=1e-9, atol=1e-12)
    two = R.solve_growth(np.array([1000.0, 5.0]), np.array([3, 1]), np.array([0.5, 1, 2, 1]), np.array([-50.0, 600, 700, 0]))
    assert np.isclose((np.array([-50.0, 600, 700]) * np.exp(-two[0] * np.array([0.5, 1, 2]))).sum(), 1000) and np.isnan(two[1])


def test_purchase_returns(spark, market):
    sales = sold(spark, market, [("A", "1000"), ("B", "1000"), ("C", "900"), ("D", "500")])
    rows = [
        (7, 1, 1, "A", 100), (7, 1, 1, "A", 100), (7, 1, 1, "B", 10), (7, 1, 1, "C", 5), (7, 1, 1, "unknown", 3),
        (7, 2, 1, "A", 0), (7, 2, 1, "B", None), (7, 3, 1, "D", 4), (7, 4, 1, "B", 10), (7, 5, 9, "A", 8),
    ]
    got = {r.scenario_id: r for r in R.scenario_purchase_returns(spark.createDataFrame(rows, schemas.PURCHASE_SCENARIOS), sales, market.rates).collect()}
    one = got[1]
    assert (one.bought, one.not_bought, one.cost, one.receipts) == (110, 8, 500_000, 120_000 + 480_000)
    assert one.profit == 100_000 and one.profitability == pytest.approx(20)
    r = 1 + one.annual_return / 100
    assert 10_000 / r + 110_000 / r**2 + 480_000 / r == pytest.approx(500_000)
    assert (got[2].bought, got[2].cost, got[2].profitability, got[2].annual_return) == (0, 0, None, None)
    assert (got[3].bought, got[3].receipts, got[3].profitability, got[3].annual_return) == (4, 0, -100, None)
    assert got[4].annual_return == pytest.approx(20)
    assert (got[5].bought, got[5].not_bought) == (0, 8)


def test_curve_gives_back_a_line(spark):
    """Made-up yields on the line 12 + 0.5 x; one older auction lies outside the last window."""
    rows = [("UAH", DAY, after(365 * n), 12 + 0.5 * n) for n in (1, 3, 4, 9)] + [("UAH", after(-90), after(-90 + 365), 99.0)]
    rows += [("EUR", DAY, after(730), 3.0), ("EUR", after(1), after(731), 5.0), (None, DAY, after(9), 1.0), ("USD", DAY, after(9), None)]
    table = spark.createDataFrame(rows, "currency string, settle_date date, last_pay_date date, annual_yield double")
    got = {(r.currency, r.settle_date): r for r in R.auction_yield_curve(table).collect()}
    assert set(got) == {("UAH", DAY), ("UAH", after(-90)), ("EUR", DAY), ("EUR", after(1))}
    line = got["UAH", DAY]
    assert (line.points, line.min_years, line.max_years) == (4, 1, 9)
    assert (line.level, line.slope) == (pytest.approx(12), pytest.approx(0.5))
    assert (got["EUR", after(1)].points, got["EUR", after(1)].level, got["EUR", after(1)].slope) == (2, pytest.approx(4), 0)


def test_market_value(spark, market):
    curve = spark.createDataFrame([("UAH", DAY, 1.0, 5.0, 0.0, 5.0), ("UAH", after(-9), 1.0, 5.0, 99.0, 0.0), ("UAH", after(9), 1.0, 5.0, 99.0, 0.0), ("GBP", DAY, 1.0, 1.0, 0.0, 0.0)],
                                  "currency string, settle_date date, min_years double, max_years double, level double, slope double")
    values = V.bond_values(market.domestic, market.rates, curve, DAY)
    lots = spark.createDataFrame([(1, "A", 2, Decimal(5)), (1, "A", 3, None), (1, "B", 1, Decimal(7)), (1, "C", 1, None), (1, "D", 1, None), (2, None, 1, None)], "portfolio_id long, isin string, quantity long, expenditure decimal(18,2)")
    positions = V.portfolio_market_value(lots, values)
    got = {r.isin: r for r in positions.collect()}
    assert set(got) == {"A", "B", "C"}
    a = got["A"]  # two years at 5 % a year: 10 %
    assert (a.quantity, a.expenditure, a.annual_yield) == (5, 5, pytest.approx(10)) and a.market_value == pytest.approx(5 * 1000)
    assert a.duration == pytest.approx((100 / 1.1 + 2 * 1100 / 1.21) / 1000)
    assert (got["B"].annual_yield, got["B"].duration, got["B"].market_value) == (None, None, None)  # no curve
    assert got["C"].duration == pytest.approx(100 / 365) and got["C"].market_value is None  # no rate
    (total,) = V.portfolio_totals(positions).collect()
    assert (total.market_value, total.unvalued_positions) == (pytest.approx(5000), 2)


def test_reinvestment(spark):
    """Income of 1,000 in the first month buys bonds that pay later; everything is bought again."""
    first = dt.date(2025, 1, 31)
    domestic = domestic_securities(current_register(spark.createDataFrame([
        bond("A", "UAH", [("2025-02-28", 100), ("2025-04-15", 110)]), bond("B", "UAH", [("2025-03-31", 120)]), bond("C", "USD", [("2025-03-31", 500)]),
    ], schemas.BOND_REGISTER)))
    yields = spark.createDataFrame([(1, "A", DAY, "UAH", 10.0), (2, "B", DAY, "UAH", 5.0), (1, "B", DAY, "UAH", 50.0), (3, "B", after(1), "UAH", 99.0), (1, "C", DAY, "USD", 90.0)], "auction_id long, isin string, settle_date date, currency string, annual_yield double")
    days = V.month_ends(DAY, 4)
    assert days == [first, dt.date(2025, 2, 28), dt.date(2025, 3, 31), dt.date(2025, 4, 30)]
    monthly = spark.createDataFrame([(1, first, Decimal(1000)), (2, days[3], Decimal(5)), (3, dt.date(2030, 1, 31), Decimal(5)), (4, first, Decimal(-5))], "portfolio_id long, month_end date, total_pay_val decimal(38,6)")
    got = {(r.portfolio_id, r.month_end): r for r in V.portfolio_reinvestment_plan(monthly, V.best_buys(domestic, yields, DAY, days), days).collect()}
    assert len(got) == 16
    price = 100 * 1.1 ** (-28 / 365) + 110 * 1.1 ** (-74 / 365)
    one, two = got[1, days[0]], got[1, days[1]]
    assert (one.isin, one.quantity) == ("A", pytest.approx(1000 / price)) and two.reinvested_income == pytest.approx(one.quantity * 100)
    assert two.quantity == pytest.approx(two.reinvested_income / (110 * 1.1 ** (-46 / 365)))
    assert got[1, days[3]].reinvested_income == pytest.approx(110 * (one.quantity + two.quantity)) and got[1, days[3]].isin is None  # nothing is left to buy
    assert got[3, days[0]].income == 0 and got[4, days[0]].isin is None and got[4, days[0]].quantity is None


def test_valuation_job_stores_both_tables(spark, sf0001, tmp_path):
    positions = pricing.run_market_valuation(spark, sf0001, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "portfolio_values"))
    assert positions.count() > 0 and stored.count() == positions.select("portfolio_id").distinct().count()
