"""Purchase suggestions at an auction: greedy gap filling and budgeted smoothing.

Both are iterative per (portfolio, auction) pair, which Spark's built-in
operators cannot express, so they run as grouped ``applyInPandas``.  Spark
first builds, with joins, one row per pair and offer holding the baseline and
the value of one bond of the offer in each month of the pair's projection; a
group is therefore one pair's offers times its months, bounded by the
auction's offer list and the payment calendar.  Different pairs run in
parallel on different tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.config import PURCHASE_MAX, PURCHASE_STEP
from cashladder.operators.joins import spread_for_python
from cashladder.operators.scenarios import pair_offers

def _search_rows(pairs: DataFrame, offers: DataFrame, auction_flows: DataFrame, frame: DataFrame) -> DataFrame:
    """Rows per pair (with a ladder) and offer: baseline and one-bond values over the months of
    the pair's zero-amount projection without its final padding month."""
    rows = pair_offers(pairs, offers, auction_flows, frame, pad_months=0)
    return rows.filter(F.col("target").isNotNull()).select(
        "portfolio_id", "auction_id", "isin", "offer_pos", "has_flows", "target",
        F.col("base").cast("array<double>").alias("base"), F.col("unit").cast("array<double>").alias("unit"),
    )


def _by_position(pdf: pd.DataFrame):
    """Per pair: offers in order, the baseline by month and each offer's one-bond values."""
    offers = pdf.sort_values("offer_pos").reset_index(drop=True)
    return offers, np.array(offers["base"].iloc[0]), np.stack(offers["unit"].to_list()), float(offers["target"].iloc[0])


GREEDY_SCHEMA = "portfolio_id long, auction_id long, isin string, amount long, shortfall double"


def _exact(amounts: np.ndarray) -> np.ndarray:
    """Hryvnia amounts as whole millionths, without an upper limit."""
    return np.array([round(x * 1_000_000) for x in amounts.ravel().tolist()], dtype=object).reshape(amounts.shape)


def _shortfall(totals: np.ndarray, income: int, months: int):
    """How far the months fall below the mean ``income / months``, times ``months`` so that it stays whole; per row of ``totals``."""
    return np.maximum(income - months * totals, 0).sum(axis=-1)


def greedy_amounts(pdf: pd.DataFrame, budget: int, step: int = PURCHASE_STEP, cap: int = PURCHASE_MAX) -> pd.DataFrame:
    """Greedy search for one pair: add ``step`` bonds of the offer that lowers the shortfall most."""
    offers, base, units, target = _by_position(pdf)
    eligible = list(offers["has_flows"])
    amounts = [0] * len(offers)
    totals, units = _exact(base), _exact(units)
    income = sum(totals)
    months = round(income / 1_000_000 / target) if target else 1
    largest = max(abs(totals)) + (budget + step) * abs(units).max()
    if len(totals) * (abs(income) + months * largest) < 2**62:  # machine integers hold every sum
        totals, units = totals.astype("int64"), units.astype("int64")
    current = int(_shortfall(totals, income, months))
    spent = 0
    while spent + step <= budget:
        best, best_gain = None, 0
        for i, left in enumerate(_shortfall(totals + step * units, income, months).tolist()):
            if not eligible[i] or amounts[i] + step > cap:
                continue
            gain = current - left
            if gain > best_gain:
                best, best_gain = i, gain
        if best is None:
            break
        amounts[best] += step
        totals = totals + step * units[best]
        current = int(_shortfall(totals, income, months))
        spent += step
    return pd.DataFrame(
        {
            "portfolio_id": offers["portfolio_id"],
            "auction_id": offers["auction_id"],
            "isin": offers["isin"],
            "amount": pd.array(amounts, dtype="int64"),
            "shortfall": current / months / 1_000_000,
        }
    )


def greedy_gap_fill(
    pairs: DataFrame, offers: DataFrame, auction_flows: DataFrame, frame: DataFrame, budget: int = 2000
) -> DataFrame:
    """Per pair and offer: amounts chosen 200 bonds at a time to fill below-mean months.

    The shortfall is the sum over the projection's months (all but the final
    padding month) of how far each month's income falls below the baseline
    mean.  Each step adds 200 bonds of the offer (below 4,800, with remaining
    flows) that lowers the shortfall most, ties to the earlier offer, until
    ``budget`` bonds are bought or no step helps.
    """
    rows = spread_for_python(_search_rows(pairs, offers, auction_flows, frame), "portfolio_id", "auction_id")
    return rows.groupBy("portfolio_id", "auction_id").applyInPandas(
        lambda pdf: greedy_amounts(pdf, budget), GREEDY_SCHEMA
    )


SMOOTHING_SCHEMA = (
    "portfolio_id long, auction_id long, isin string, offer_pos int, amount long, cost double, "
    "spread_before double, spread_after double"
)


def smoothing_amounts(pdf: pd.DataFrame, budget: float, step: int = PURCHASE_STEP, cap: int = PURCHASE_MAX) -> pd.DataFrame:
    """Budgeted search for one pair: add ``step`` bonds of the offer that most reduces the spread."""
    offers, base, units, _ = _by_position(pdf)
    costs = [None if pd.isna(cost) else float(cost) for cost in offers["unit_cost"]]
    eligible = [bool(h) and c is not None and c > 0 for h, c in zip(offers["has_flows"], costs)]
    amounts = [0] * len(offers)
    totals = base.copy()
    before = float(np.std(totals)) if len(totals) else 0.0
    current = before
    spent = 0.0
    while True:
        best, best_gain = None, 0.0
        gains = current - np.std(totals + step * units, axis=1)
        for i, gain in enumerate(gains.tolist()):
            if not eligible[i] or amounts[i] + step > cap or spent + step * costs[i] > budget:
                continue
            if gain > best_gain:
                best, best_gain = i, gain
        if best is None:
            break
        amounts[best] += step
        totals = totals + step * units[best]
        spent += step * costs[best]
        current = float(np.std(totals))
    return pd.DataFrame(
        {
            "portfolio_id": offers["portfolio_id"],
            "auction_id": offers["auction_id"],
            "isin": offers["isin"],
            "offer_pos": pd.array(offers["offer_pos"], dtype="int32"),
            "amount": pd.array(amounts, dtype="int64"),
            "cost": [a * (c or 0.0) for a, c in zip(amounts, costs)],
            "spread_before": before,
            "spread_after": current,
        }
    )


def budget_ladder_smoothing(
    pairs: DataFrame, offers: DataFrame, auction_flows: DataFrame, frame: DataFrame, market_flows: DataFrame,
    budget_uah: float,
) -> DataFrame:
    """Per pair and offer: amounts within a hryvnia budget that make monthly income most even.

    Each bond is costed at its par value in hryvnia (``nominal * rate``; the
    tables carry no prices).  Steps of 200 bonds go to the offer that lowers
    the standard deviation of the projected months most, while the budget
    allows.
    """
    costs = market_flows.groupBy("isin").agg(
        F.first((F.col("nominal") * F.col("exchange_rate")).cast("double"), ignorenulls=True).alias("unit_cost")
    )
    rows = spread_for_python(
        _search_rows(pairs, offers, auction_flows, frame).join(costs, "isin", "left"), "portfolio_id", "auction_id"
    )
    return rows.groupBy("portfolio_id", "auction_id").applyInPandas(
        lambda pdf: smoothing_amounts(pdf, budget_uah), SMOOTHING_SCHEMA
    )
