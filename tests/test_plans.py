"""Physical plans keep the properties the design relies on."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from cashladder.plans import ladders, portfolio, scenarios

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|FlatMapCoGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lot_scan_reads_only_lot_columns(spark, sf0001):
    plan = plan_of(ladders.monthly_ladder(spark, sf0001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "lot_id" in line]
    assert schemas and all("recorded_at" not in line for line in schemas)


def test_register_scan_pushes_filter(spark, sf0001):
    plan = plan_of(ladders.monthly_ladder(spark, sf0001))
    assert "PushedFilters: [IsNotNull(cpcode)]" in plan


def test_projection_runs_python_only_to_read_notices(spark, sf0001):
    # Offers come from the notice documents (opened in Python); the projection itself is JVM work.
    found = set(PYTHON_NODES.findall(plan_of(scenarios.projected_ladder(spark, sf0001))))
    assert found <= {"MapInPandas"}


def simple_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["monthly_ladder", "ladder_stats", "annual_receipts"])
def test_income_takes_one_shuffle_of_lots(spark, sf0001, name):
    plan = simple_plan(getattr(ladders, name)(spark, sf0001))
    by_portfolio = re.findall(r"hashpartitioning\((?:portfolio_id|lot_id)[^)]*\)", plan)
    assert len(by_portfolio) == 1


def test_only_lots_of_unrated_bonds_are_shuffled_to_find_their_positions(spark, sf0001):
    plan = simple_plan(portfolio.missing_fx_positions(spark, sf0001))
    assert "LeftSemi" in plan.split("hashpartitioning(portfolio_id")[1]


@pytest.mark.parametrize("name", ["portfolio_cashflows", "payment_schedule", "portfolio_reconciliation"])
def test_lots_stay_in_their_tasks_to_meet_payments(spark, sf0001, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = simple_plan(getattr(portfolio, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"SortMergeJoin \[isin", plan)
