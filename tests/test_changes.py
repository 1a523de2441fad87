"""Saved downloads, repaired ISINs, and what changed between two dates."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashladder import schemas
from cashladder.operators import income
from cashladder.operators.cashflows import market_cashflows
from cashladder.operators.fx import supported_fx_rates
from cashladder.operators.holdings import distinct_lots, portfolio_cashflows
from cashladder.operators.isin_repair import repair_isins, repaired_lots
from cashladder.operators.register import current_register, domestic_securities
from cashladder.operators.rollforward import CHANGES, expected_income_rollforward
from cashladder.plans import market as M
from cashladder.plans.context import Market
from cashladder.sources.downloads import UnreadableFile, object_spans
from cashladder.sources.feeds import read_fx_rates
from cashladder.sources.tables import InputTables, SavedDownloads


def instant(day, hour=0):
    return dt.datetime(2026, *day, hour, tzinfo=dt.timezone.utc)


def test_whole_files_are_judged():
    assert object_spans(' [ {"a": "]"} , {} ] \n') == [(3, 13), (16, 18)] and object_spans("[]") == []
    bad = ["", "{}", "[", "[{}", "[{},", "[{},]", "[{}] x", "[{} {}]", "[1]", "[{'a': 1}]", '[{"a": NaN}]', '[{"a": 1}, {"a":', "[" * 9, '[{"a": ' + "[" * 100_000, "﻿[]"]
    for text in bad:
        with pytest.raises(UnreadableFile):
            object_spans(text)


def test_saved_downloads(spark, tmp_path):
    """Made-up files: the newest is cut off, an older one lacks a bond, amounts have one decimal."""
    old = [{"cpcode": "A", "total_bonds": 1, "nominal": 1000, "payments": [{"pay_date": "2027-01-01", "pay_val": 79.2, "more": 1}] * 2}, {"cpcode": "B", "nominal": 0.1}, {"nominal": 5}, {"cpcode": None}]
    new = [{"cpcode": "A", "total_bonds": 3, "cpdescr": "Облігація", "payments": []}, {"cpcode": "A", "total_bonds": 2}, {"cpcode": " a"}]
    files = [("new", instant((3, 2)), json.dumps(new, indent=1)), ("old", instant((3, 1)), json.dumps(old, ensure_ascii=False)), ("cut", instant((3, 9)), json.dumps(old)[:-3]), ("page", instant((3, 8)), "<html>"), ("none", instant((3, 7)), "[]")]
    stored = M.run_saved_downloads(spark, spark.createDataFrame(files, schemas.SAVED_DOWNLOADS), str(tmp_path))
    got = {r.cpcode: r for r in stored.collect()}
    assert set(got) == {"A", "B", " a"}
    assert (got["A"].file_name, got["A"].total_bonds, got["A"].payments, got["A"].nominal, got["A"].cpdescr) == ("new", 3, [], None, "Облігація")
    assert (got["B"].file_name, got["B"].nominal, got["B"].payments) == ("old", Decimal("0.10"), None)
    reasons = {r.file_name: r.reason for r in spark.read.parquet(str(tmp_path / "unreadable_files")).collect()}
    assert set(reasons) == {"cut", "page"} and reasons["page"] == "not a JSON array"


def test_market_job_runs_on_saved_downloads(spark, sf0001, tmp_path):
    t = InputTables(spark, sf0001)
    M.run_saved_downloads(spark, t.saved_downloads, str(tmp_path))
    flows = Market(SavedDownloads(InputTables(spark, str(tmp_path)).bond_register, t.fx_feed)).flows
    assert flows.count() > 0 and flows.where("pay_val is null").count() == 0


def one_error_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_isin_repair_equals_comparing_all_pairs(spark):
    rng = random.Random(1)
    codes = ["".join(rng.choice("AB1") for _ in range(5)) for _ in range(40)] + ["UA4000000001"]
    typed = ["".join(rng.choice("AB1") for _ in range(rng.randint(0, 7))) for _ in range(300)]
    typed += [" ua4000000001 ", "UА4000000001", "A4000000001", "AU4000000001", "UA40000000012", "x" * 5000, None, "", " "]
    rows = [(i, 1, t) for i, t in enumerate(typed) if t not in codes]
    lots = spark.createDataFrame(rows, "lot_id long, portfolio_id long, isin string")
    report = repair_isins(lots, spark.createDataFrame([(c,) for c in [*codes, None]], "code string"))
    got = {r.lot_id: (r.repaired_isin, r.candidates, r.outcome) for r in report.collect()}
    assert len(got) == len(rows)
    for i, _, isin in rows:
        text = None if isin is None else isin.strip(" ").upper()
        near = [] if text is None else [c for c in {*codes} if one_error_apart(text, c)]
        if isin is None:
            expected = (None, 0, "missing")
        elif text in codes:
            expected = (text, 1, "format")
        elif len(near) == 1:
            expected = (near[0], 1, "typo")
        else:
            expected = (None, len(near), "ambiguous" if near else "unknown")
        assert got[i] == expected, isin
    fixed = {r.lot_id: r.isin for r in repaired_lots(lots, report).collect()}
    assert fixed == {i: got[i][0] or isin for i, _, isin in rows}


def test_rollforward_equals_valuing_each_step(spark, sf0001):
    """Every step valued by itself with the ordinary cash flows of what was known then."""
    t, start, end = InputTables(spark, sf0001), dt.date(2026, 3, 31), dt.date(2026, 6, 30)
    by = lambda column, day: F.col(column) < F.lit(instant((day.month, day.day))) + F.expr("interval 1 day")

    def value(lots, register, rates, after):
        known = t.fx_feed.join(read_fx_rates(t.fx_feed).where(F.col("rate_date") <= F.lit(rates)).select("r030", "txt", "rate").distinct(), ["r030", "txt", "rate"], "left_semi")
        flows = market_cashflows(domestic_securities(current_register(t.bond_register.where(by("fetched_at", register)))), supported_fx_rates(known, rates), after)
        owned = distinct_lots(t.holding_lots.where(by("recorded_at", lots)))
        return {r[0]: r[1] or 0 for r in portfolio_cashflows(owned, flows).groupBy("portfolio_id").agg(F.sum("total_pay_val")).collect()}

    s, e = start, end
    steps = [value(*x) for x in ((s, s, s, s), (s, s, s, e), (s, e, s, e), (s, e, e, e), (e, e, e, e))]
    got = expected_income_rollforward(t.holding_lots, t.bond_register, t.fx_feed, s, e).collect()
    assert {r.portfolio_id for r in got} == set(steps[4])
    for r in got:
        v = [step.get(r.portfolio_id, 0) for step in steps]
        assert [r.opening, *[r[c] for c in CHANGES], r.closing] == [v[0], *[b - a for a, b in zip(v, v[1:])], v[4]]


BONDS = [("A", "USD", [("2026-01-10", 50), ("2026-04-10", 30), ("2026-05-10", 1030)]), ("B", "GBP", [("2026-04-10", 7)]), ("C", "UAH", [("2026-02-01", 9)])]
RATES = [(840, "", Decimal(40), "USD", "05.01.2026"), (840, "", Decimal(41), "USD", "09.04.2026"), (840, "", Decimal(50), "USD", "11.04.2026")]


@pytest.fixture(scope="module")
def book(spark):
    bonds = [(c, instant((1, 1)), Decimal(1000), 0.0, "2030-01-01", "", "DCP", "", 1, cur, "", "", "", "", 1, [{"pay_date": d, "pay_val": Decimal(v)} for d, v in pays]) for c, cur, pays in BONDS]
    lots = [(1, 1, 1, "A", 2, Decimal(82), Decimal("0.5"), instant((1, 10), 23)), (2, 1, 2, "A", 1, None, None, instant((1, 1))), (3, 1, 3, "B", 1, Decimal(1), None, instant((1, 1))), (4, 2, 1, "C", 3, Decimal(1), Decimal("0.1"), instant((2, 1)))]
    return domestic_securities(current_register(spark.createDataFrame(bonds, schemas.BOND_REGISTER))), spark.createDataFrame(RATES, schemas.FX_FEED), spark.createDataFrame(lots, schemas.HOLDING_LOTS)


def test_received_interest(spark, book):
    """Lot 1 was recorded on a payment's own day and misses it; lot 4 likewise, so its portfolio received nothing."""
    domestic, fx, lots = book
    redeemed = spark.createDataFrame([("A", dt.date(2026, 5, 10), Decimal(1000))] * 2, schemas.BOND_REDEMPTIONS)
    got = {r.quarter_end: r[2:] for r in income.received_interest_tax(lots, domestic, redeemed, fx, dt.date(2026, 6, 30)).collect()}
    assert got == {dt.date(2026, 3, 31): (50 * 40, 0, 0, 0), dt.date(2026, 6, 30): (3 * (30 * 41 + 30 * 50), 3 * 1000 * 50, 30 * 41 + 30 * 50, 1)}


def test_currency_profit(book):
    domestic, fx, lots = book
    day = dt.date(2026, 4, 1)
    (got,) = income.currency_profit_split(lots, market_cashflows(domestic, supported_fx_rates(fx, day), day), fx, day).collect()
    assert tuple(got) == (1, "A", "USD", 82, pytest.approx(2.05), 2120, pytest.approx(2117.95 * 40), pytest.approx(0), pytest.approx(2117.95 / 2.05 * 100), 1)
