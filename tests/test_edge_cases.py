"""Edge cases of the valuation rules on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cashladder import schemas
from cashladder.operators import cashflows as C
from cashladder.operators import register as R
from cashladder.plans.context import Book, Market

AS_OF = dt.date(2025, 1, 15)
T0 = dt.datetime(2025, 1, 1)


def bond(code, payments, currency="UAH", cptype="DCP", nominal="1000.00", fetched=T0, total=100, pgs="2030-01-01"):
    return (
        code, fetched, None if nominal is None else Decimal(nominal), 10.0, pgs, "2020-01-01", cptype, "d", 182, currency,
        "1", "Issuer", "sovereign", "DB", total,
        None if payments is None else [{"pay_date": d, "pay_val": None if v is None else Decimal(v)} for d, v in payments],
    )


@pytest.fixture(scope="module")
def tables(spark):
    # All bonds, rates and lots below are made up for the tests.
    bonds = [
        bond("UA4000000011", [("2025-01-15", "50"), ("2025-03-01", "50"), ("2025-03-01", "1000")]),
        bond("UA4000000012", [("2025-02-10", "500"), ("2025-06-10", "500")]),
        bond("UA4000000013", [("2025-04-01", "1010")], currency="GBP"),
        bond("UA4000000014", []),
        bond("UA4000000015", [(None, "5"), ("2025-13-01", "5"), ("2025/05/01", "5"), ("2025-05-01", "1005")]),
        bond("UA4000000016", None, nominal="0.00", pgs="n/a"),
        bond(None, [("2025-05-01", "1000")]),
        bond("UA4000000017", [("2025-05-01", "1000")], fetched=dt.datetime(2024, 12, 1), total=10),
        bond("UA4000000017", [("2025-07-01", "1100")], fetched=dt.datetime(2024, 12, 20), total=20),
        bond("UA4000000017", [("2025-07-01", "1100")], fetched=dt.datetime(2024, 12, 20), total=20),
    ]
    fx = [(840, "US dollar", Decimal("40.0000"), "USD", "14.01.2025"), (840, "US dollar", Decimal("41.0000"), "USD", "20.01.2025")]
    lots = [
        (1, 1, 1, "UA4000000011", 0, Decimal("100.00"), Decimal("0.1800"), T0),
        (2, 1, 2, "UA4000000013", 3, Decimal("3000.00"), Decimal("0.1800"), T0),
        (3, 2, 1, "UA4000000012", 2, Decimal("0.00"), None, T0),
        (4, 3, 1, "ua4000000011 ", 1, Decimal("900.00"), Decimal("0.1800"), T0),
    ]
    return SimpleNamespace(
        bond_register=spark.createDataFrame(bonds, schemas.BOND_REGISTER),
        fx_feed=spark.createDataFrame(fx, schemas.FX_FEED),
        holding_lots=spark.createDataFrame(lots, schemas.HOLDING_LOTS),
    )


def test_payment_on_valuation_date(tables):
    dom = R.domestic_securities(R.current_register(tables.bond_register))
    strict = {(r.isin, r.pay_date) for r in C.future_cashflows(dom, AS_OF).collect()}
    inclusive = {(r.isin, r.pay_date) for r in C.future_cashflows(dom, AS_OF, inclusive=True).collect()}
    assert ("UA4000000011", AS_OF) not in strict and ("UA4000000011", AS_OF) in inclusive


def test_bad_payments_and_latest_download(tables):
    m = Market(tables, AS_OF)
    flows = {(r.isin, r.pay_date): r.pay_val for r in m.flows.collect()}
    assert ("UA4000000015", dt.date(2025, 5, 1)) in flows and len([k for k in flows if k[0] == "UA4000000015"]) == 1
    assert not [k for k in flows if k[0] in ("UA4000000014", "UA4000000016")]
    # The later download of the reopened bond wins and its schedule replaces the old one.
    assert [k[1] for k in flows if k[0] == "UA4000000017"] == [dt.date(2025, 7, 1)]
    reasons = {(r.cpcode, r.reason) for r in R.register_quarantine(tables.bond_register).collect()}
    assert {("UA4000000014", "no_payments"), ("UA4000000016", "no_payments"), ("UA4000000016", "no_par"),
            ("UA4000000016", "bad_maturity"), ("UA4000000015", "bad_payment_date"), (None, "null_isin")} <= reasons


def test_peak_ties_go_to_the_later_date(tables):
    peaks = {r.isin: r.pay_date for r in Market(tables, AS_OF).peaks.collect()}
    assert peaks["UA4000000012"] == dt.date(2025, 6, 10)


def test_rates_and_missing_currency(tables):
    m = Market(tables, AS_OF)
    rates = {r.cc: r.rate for r in m.rates.collect()}
    assert rates == {"USD": Decimal("40.0000"), "UAH": Decimal("1.0000")}
    b = Book.from_holding_lots(m)
    gbp = b.flows.filter(F.col("isin") == "UA4000000013").collect()
    assert gbp and all(r.exchange_rate is None and r.total_pay_val is None for r in gbp)
    month = b.monthly.filter((F.col("portfolio_id") == 1) & (F.col("month_end") == dt.date(2025, 4, 30))).collect()
    assert [r.total_pay_val for r in month] == [Decimal("0E-6")]
