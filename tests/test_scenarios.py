"""Grid projections, purchase searches and sketches against direct computations."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cashladder.operators import analytics as AN
from cashladder.operators import holdings as H
from cashladder.operators import optimize as O
from cashladder.operators import scenarios as S
from cashladder.operators.optimize import greedy_gap_fill
from cashladder.plans import scenarios as SC
from cashladder.plans.context import Book, Market
from cashladder.sources.tables import InputTables
from tests.compare import assert_same_rows


def test_grid_equals_explicit_one_offer_scenarios(spark, sf0001):
    s = SC.scenarios(spark, sf0001)
    grid = S.scenario_grid(s.pairs, s.offers)
    explicit = grid.withColumn(
        "scenario_id", F.row_number().over(Window.orderBy("portfolio_id", "auction_id", "isin", "amount")).cast("bigint")
    )
    scen = explicit.select("portfolio_id", "scenario_id", "auction_id", "isin", "amount")
    flows = S.scenario_cashflows(scen, s.offers, s.auction_flows)
    projected = S.projected_ladder(S.projection_rows(scen, s.book.frame, flows))
    expected = projected.join(explicit.select("scenario_id", "isin", "amount"), "scenario_id").select(
        "portfolio_id", "auction_id", "isin", "amount", "month_end", "total_pay_val"
    )
    got = S.grid_projection(s.pairs, s.offers, s.auction_flows, s.book.frame)
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_greedy_shortfall_matches_projection(spark, sf0001):
    s = SC.scenarios(spark, sf0001)
    picks = greedy_gap_fill(s.pairs, s.offers, s.auction_flows, s.book.frame, budget=2000).cache()
    rows = picks.collect()
    assert rows, "expected at least one pair with a ladder"
    per_pair = {}
    for r in rows:
        assert r.amount % 200 == 0 and 0 <= r.amount <= 4800
        per_pair.setdefault((r.portfolio_id, r.auction_id), []).append(r)
    for group in per_pair.values():
        assert sum(r.amount for r in group) <= 2000
        assert len({r.shortfall for r in group}) == 1
    # Recompute each pair's final shortfall from a projection of the chosen amounts.
    keys = picks.select("portfolio_id", "auction_id").distinct().withColumn(
        "scenario_id", F.row_number().over(Window.orderBy("portfolio_id", "auction_id")).cast("bigint")
    )
    scen = picks.join(keys, ["portfolio_id", "auction_id"]).select("portfolio_id", "scenario_id", "auction_id", "isin", "amount")
    flows = S.scenario_cashflows(scen, s.offers, s.auction_flows)
    rows = S.projection_rows(scen, s.book.frame, flows)
    body = rows.filter(F.col("month_end") < F.col("final_month"))
    check = body.groupBy("portfolio_id", "auction_id").agg(
        F.sum(F.greatest(F.lit(0.0), F.col("baseline_mean") - F.col("projected").cast("double"))).alias("shortfall")
    )
    recomputed = {(r.portfolio_id, r.auction_id): r.shortfall for r in check.collect()}
    for key, group in per_pair.items():
        assert math.isclose(group[0].shortfall, recomputed[key], rel_tol=1e-9, abs_tol=1e-3)


def above_shuffles(df, capsys) -> str:
    """The part of the plan that runs after the last shuffle."""
    df.explain()
    return capsys.readouterr().out.split("Exchange")[0]


def test_projected_months_are_not_shuffled(spark, sf0001, capsys):
    s = SC.scenarios(spark, sf0001)
    assert above_shuffles(S.ladder_comparison(s.projection), capsys).count("Generate") == 1


def test_grid_months_are_not_shuffled(spark, sf0001, capsys):
    s = SC.scenarios(spark, sf0001)
    grid = S.grid_projection(s.pairs, s.offers, s.auction_flows, s.book.frame)
    assert above_shuffles(grid, capsys).count("Generate") == 2  # months and amounts


def test_searches_read_one_row_per_offer(spark, sf0001):
    s = SC.scenarios(spark, sf0001)
    rows = O._search_rows(s.pairs, s.offers, s.auction_flows, s.book.frame).select("portfolio_id", "auction_id", "isin").collect()
    assert rows and len(rows) == len(set(rows))


@pytest.fixture
def small_scans(spark):
    """Tables are read in many small parts, as large tables are."""
    sizes = {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "0"}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    yield
    for name in sizes:
        spark.conf.unset(name)


def test_tasks_grow_with_the_lots(spark, sf0001, small_scans):
    lots = InputTables(spark, sf0001).holding_lots
    parts = lots.rdd.getNumPartitions()
    assert parts > 1
    assert H.distinct_lots(lots).rdd.getNumPartitions() == parts * H.TASKS_PER_SCAN


def test_positions_and_sketches_are_made_in_enough_tasks(spark, sf0001, small_scans, capsys):
    tables = InputTables(spark, sf0001)
    tasks = H.lot_tasks(tables.holding_lots)
    for result in (Book.from_holding_lots(Market(tables)).positions, AN.approx_holders_per_bond(tables.holding_lots)):
        result.explain()
        assert f", {tasks})" in capsys.readouterr().out.split("lot_id")[0]
