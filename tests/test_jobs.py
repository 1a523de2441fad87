"""Jobs that write outputs: reruns replace, merges are order-independent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from cashladder.operators import register as R
from cashladder.plans import auctions, market, portfolio
from cashladder.plans.context import Book, Market
from cashladder.session import checkpoint_root
from cashladder.sources.tables import InputTables
from tests.compare import assert_same_rows


def test_market_refresh_rerun_replaces_its_date(spark, sf0001, tmp_path):
    out = str(tmp_path / "market")
    market.run_market_refresh(spark, sf0001, out, as_of=dt.date(2026, 7, 1))
    market.run_market_refresh(spark, sf0001, out, as_of=dt.date(2027, 1, 1))
    market.run_market_refresh(spark, sf0001, out, as_of=dt.date(2026, 7, 1))
    flows = spark.read.parquet(f"{out}/cashflows")
    by_date = {r.as_of.isoformat() if hasattr(r.as_of, "isoformat") else str(r.as_of): r.n
               for r in flows.groupBy("as_of").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by_date["2026-07-01"] == Market(InputTables(spark, sf0001)).flows.count()
    assert by_date["2027-01-01"] == Market(InputTables(spark, sf0001), dt.date(2027, 1, 1)).flows.count()


def test_register_upsert_is_order_independent_and_idempotent(spark, sf0001, tmp_path):
    checkpoint_root(spark)
    downloads = InputTables(spark, sf0001).bond_register
    newer = downloads.filter(F.col("fetched_at") >= F.lit("2026-03-15"))
    older = downloads.filter(F.col("fetched_at") < F.lit("2026-03-15"))
    table = str(tmp_path / "securities")
    market.run_register_upsert(spark, newer, table)
    market.run_register_upsert(spark, older, table)
    result = market.run_register_upsert(spark, downloads, table)
    cols = ["cpcode", "fetched_at", "total_bonds", "first_seen_at", "downloads"]
    assert_same_rows(result.toPandas(), R.register_snapshot(downloads).toPandas(), cols)


def test_reports_job_writes_all_outputs(spark, sf0001, tmp_path):
    out = str(tmp_path / "reports")
    b = Book.from_holding_lots(Market(InputTables(spark, sf0001)))
    portfolio.run_portfolio_reports(spark, b, out)
    ladder = portfolio.run_portfolio_reports(spark, b, out)
    assert_same_rows(ladder.toPandas(), b.ladder.toPandas())
    for name in ("flows", "schedule", "statement", "ladder"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0


def _lots(spark, rows):
    return spark.createDataFrame(rows, "portfolio_id long, lot_id long, row_no int, isin string, quantity long, expenditure decimal(18,2), tax decimal(5,4)")


def _uploaded(spark, rows):
    return spark.createDataFrame(rows, "portfolio_id long, upload_id long, row_no int, isin string, quantity long, expenditure decimal(18,2), tax decimal(5,4)")


def test_schedule_is_made_from_stored_flows(spark, sf0001, tmp_path, monkeypatch):
    make, seen = portfolio.S.payment_schedule, []
    monkeypatch.setattr(portfolio.S, "payment_schedule", lambda flows: seen.append(flows) or make(flows))
    portfolio.run_portfolio_reports(spark, portfolio.book(spark, sf0001), str(tmp_path))
    assert all(str(tmp_path / "flows") in path for path in seen[0].inputFiles())
