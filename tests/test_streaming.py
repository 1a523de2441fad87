"""Streams give the batch result however input is split, ordered or restarted."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cashladder.operators import register as R
from cashladder.plans import auctions, ladders
from cashladder.plans.context import Market
from cashladder.schemas import INPUT_SCHEMAS
from cashladder.sources.tables import InputTables
from cashladder.streaming import fx, holdings, notices, register, uploads
from cashladder.streaming.common import run_until_caught_up
from tests.compare import assert_same_rows


def _split(df, folder, parts, order_col=None, descending=False):
    """Write ``df`` as ``parts`` files, one append per part (file order = arrival order)."""
    if order_col is None:
        # Consecutive chunks in the table's own row (file) order.
        df = df.withColumn("__row", F.monotonically_increasing_id())
        order_col = "__row"
    order = F.col(order_col).desc() if descending else F.col(order_col)
    keyed = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)) - 1).drop("__row")
    for p in range(parts):
        keyed.filter(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(folder)


def _restartable(start, spark, tmp_path, all_parts_df, parts, first, **kw):
    """Stream the first ``first`` parts, stop, add the rest, restart from the same checkpoint."""
    source = str(tmp_path / "source")
    chunks = str(tmp_path / "chunks")
    _split(all_parts_df, chunks, parts, **kw)
    files = sorted(
        (os.path.join(chunks, f) for f in os.listdir(chunks) if f.endswith(".parquet")), key=os.path.getmtime
    )
    os.makedirs(source)
    for f in files[:first]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    run_until_caught_up(start(source))
    for f in files[first:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    run_until_caught_up(start(source))


def test_holdings_dedup_survives_restart_and_repeats(spark, sf0001, tmp_path):
    lots = InputTables(spark, sf0001).holding_lots
    out, ckpt = str(tmp_path / "holdings"), str(tmp_path / "ckpt")
    _restartable(
        lambda src: holdings.start_holdings_dedup(spark, src, out, ckpt, max_files_per_trigger=1),
        spark, tmp_path, lots, parts=4, first=2,
    )
    got = spark.read.parquet(out)
    expected = lots.distinct()
    assert got.count() == got.select("lot_id").distinct().count()
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_holdings_ladder_matches_batch(spark, sf0001, tmp_path):
    t = InputTables(spark, sf0001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    market = Market(t)
    _restartable(
        lambda src: holdings.start_holdings_ladder(spark, src, market, out, ckpt, max_files_per_trigger=1),
        spark, tmp_path, t.holding_lots, parts=3, first=1,
    )
    got = holdings.current_ladder(spark, out)
    assert_same_rows(got.toPandas(), ladders.monthly_ladder(spark, sf0001).toPandas())


def test_register_upsert_ignores_arrival_order(spark, sf0001, tmp_path):
    t = InputTables(spark, sf0001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Newest downloads first: late, older downloads must not win.
    _restartable(
        lambda src: register.start_register_upsert(spark, src, out, ckpt, max_files_per_trigger=1),
        spark, tmp_path, t.bond_register, parts=3, first=1, order_col="fetched_at", descending=True,
    )
    got = register.current_register(spark, out)
    cols = ["cpcode", "fetched_at", "total_bonds", "first_seen_at", "downloads"]
    assert_same_rows(got.toPandas(), R.register_snapshot(t.bond_register).toPandas(), cols)


def test_fx_latest_never_goes_back(spark, sf0001, tmp_path):
    t = InputTables(spark, sf0001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _restartable(
        lambda src: fx.start_fx_latest(spark, src, out, ckpt, max_files_per_trigger=1),
        spark, tmp_path, t.fx_feed, parts=3, first=2, order_col="exchangedate",
    )
    from cashladder.sources.feeds import read_fx_rates

    assert_same_rows(fx.current_rates(spark, out).toPandas(), fx.latest_rates(read_fx_rates(t.fx_feed)).toPandas())


def test_notice_stream_matches_batch_offers(spark, sf0001, tmp_path):
    t = InputTables(spark, sf0001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _restartable(
        lambda src: notices.start_notice_offers(spark, src, out, ckpt, max_files_per_trigger=1),
        spark, tmp_path, t.auction_notices, parts=2, first=1,
    )
    expected = auctions.auction_offers(spark, sf0001)
    assert_same_rows(notices.current_offers(spark, out).toPandas(), expected.toPandas())


def test_streams_without_rows(spark, tmp_path):
    """A feed that holds no rows yet gives an empty result, not an error."""
    for table in ("fx_feed", "bond_register", "holding_lots", "auction_notices", "portfolio_uploads"):
        spark.createDataFrame([], INPUT_SCHEMAS[table]).write.parquet(str(tmp_path / f"{table}.parquet"))
    streams = (
        fx.fx_stream_latest, register.register_stream_upsert, holdings.holdings_stream_dedup, holdings.holdings_stream_ladder,
        notices.notice_stream_offers, uploads.upload_stream_intake,
    )
    for run in streams:
        assert run(spark, str(tmp_path)).count() == 0


def test_ladder_stream_may_begin_without_payments(spark, sf0001, tmp_path):
    """The first micro-batch brings only lots of unknown bonds, so it adds no months."""
    market, source = Market(InputTables(spark, sf0001)), str(tmp_path / "source")
    lots = InputTables(spark, sf0001).holding_lots.distinct()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    lots.limit(5).withColumn("isin", F.lit("none")).withColumn("lot_id", -F.col("lot_id")).write.parquet(source)
    run_until_caught_up(holdings.start_holdings_ladder(spark, source, market, out, ckpt))
    assert holdings.current_ladder(spark, out).count() == 0
    lots.write.mode("append").parquet(source)
    run_until_caught_up(holdings.start_holdings_ladder(spark, source, market, out, ckpt))
    assert_same_rows(holdings.current_ladder(spark, out).toPandas(), ladders.monthly_ladder(spark, sf0001).toPandas())
