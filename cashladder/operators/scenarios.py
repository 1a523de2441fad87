"""What-if purchases at an auction and the income ladders they would produce.

A scenario is a distinct ``(scenario_id, portfolio_id, auction_id)``.  Its
projection combines the portfolio's baseline ladder (trailing zero month
included) with the purchased flows and is gap-filled again, so it ends at
least two months after the last baseline receipt; zero amounts still stretch
it and purchase cost is not deducted.

Baselines and purchases meet as arrays with one value per month, which are
bounded by the payment calendar.  They become rows last, as there are many
more of them than scenarios; comparison and ranking read those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashladder.config import PURCHASE_MAX, PURCHASE_STEP
from cashladder.functions import month_start_sequence
from cashladder.functions.columns import dense_by_month, month_index
from cashladder.operators.cashflows import AMOUNT
from cashladder.operators.joins import spread_for_python

SCENARIO = ["scenario_id", "portfolio_id", "auction_id"]

def _zero():
    return F.lit(0).cast(AMOUNT)


def scenario_keys(scenarios: DataFrame) -> DataFrame:
    return scenarios.select(*SCENARIO).distinct()


def scenario_pairs(scenarios: DataFrame) -> DataFrame:
    """Distinct (portfolio, auction) pairs that have at least one scenario."""
    return scenarios.select("portfolio_id", "auction_id").distinct()


def scenario_amounts(scenarios: DataFrame, offers: DataFrame) -> DataFrame:
    """Every scenario times every offer of its auction, with the amount to buy.

    A NULL amount, or an offer the scenario omits, counts as 0; rows naming
    an ISIN the auction does not offer are ignored.
    """
    keys = scenario_keys(scenarios)
    per_offer = DataFrame.join(
        keys, offers.select("auction_id", "offer_pos", "isin"), ["auction_id"], "inner",
    )
    amounts = scenarios.select(*SCENARIO, "isin", "amount").distinct()
    joined = per_offer.join(amounts, SCENARIO + ["isin"], "left")
    return joined.select(*SCENARIO, "offer_pos", "isin", F.coalesce("amount", F.lit(0)).cast("bigint").alias("amount"))


def scenario_cashflows(scenarios: DataFrame, offers: DataFrame, auction_flows: DataFrame) -> DataFrame:
    """Hryvnia flows each scenario's purchase would add (zero-amount rows kept)."""
    dated = auction_flows.filter(F.col("pay_date").isNotNull()).select(
        "auction_id", "isin", "pay_date", "pay_val", "month_end", "exchange_rate"
    )
    amounts = scenario_amounts(scenarios, offers)
    joined = DataFrame.join(
        amounts, dated, ["auction_id", "isin"], "inner"
    )
    total = ((F.col("pay_val") * F.col("amount")).cast("decimal(38,2)") * F.col("exchange_rate")).cast(AMOUNT)
    return joined.select(*SCENARIO, "isin", "pay_date", "month_end", "amount", total.alias("total_pay_val"))


def months_between(values: Column, starts: str, first: str, length: str) -> Column:
    """``values``, one per month from ``starts`` on, laid out over ``length`` months from ``first``; 0 elsewhere."""
    before = month_index(starts, first)
    laid_out = F.concat(F.array_repeat(_zero(), before), values, F.array_repeat(_zero(), F.col(length) - before - F.size(values)))
    return F.coalesce(laid_out, F.array_repeat(_zero(), F.col(length)))


def monthly_values(monthly: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: its ``first`` and ``last`` month and the ``values`` of all months between them, in order."""
    spans = monthly.groupBy(*keys).agg(
        F.min("month_end").alias("first"), F.max("month_end").alias("last"),
        F.collect_list(F.struct("month_end", F.col(value).alias("value"))).alias("entries"),
    )
    length = month_index("last", "first") + 1
    return spans.select(*keys, "first", "last", dense_by_month("entries", "first", length, _zero()).alias("values"))


def baseline_values(frame: DataFrame) -> DataFrame:
    """Each portfolio's ladder as an array of amounts from ``__fb`` to ``__lb``, with its mean."""
    return frame.select(
        "portfolio_id", F.col("first_month").alias("__fb"), F.col("last_month").alias("__lb"),
        F.col("ladder.total_pay_val").alias("__base"), "mean_pay_val",
    )


def projection_rows(scenarios: DataFrame, frame: DataFrame, flows: DataFrame) -> DataFrame:
    """One row per scenario and month: baseline, projected income and the baseline mean.

    ``frame`` is the baseline ladder frame of the portfolios; ``flows`` the
    scenario cash flows.  Months run from the first combined month to one
    month past the last (``final_month``); scenarios with neither ladder nor
    flows give no rows.  Both sides stay arrays with a value per month until
    they have met, so no row per scenario and month is ever shuffled.  The
    frame has one row per portfolio and grows with the book, so it joins by
    shuffle (never broadcast).
    """
    bought = (
        flows.filter(F.col("month_end").isNotNull())
        .groupBy(*SCENARIO, "month_end")
        .agg(F.sum(F.coalesce("total_pay_val", _zero())).cast(AMOUNT).alias("purchase"))
    )
    purchases = scenario_keys(scenarios).join(monthly_values(bought, SCENARIO, "purchase"), SCENARIO, "left")
    spans = (
        spread_for_python(purchases, "portfolio_id").join(baseline_values(frame), "portfolio_id", "left")
        .withColumn("__first", F.least("__fb", "first"))
        .withColumn("final_month", F.last_day(F.add_months(F.greatest("__lb", "last"), 1)))
        .filter(F.col("__first").isNotNull())
        .withColumn("__length", month_index("final_month", "__first") + 1)
    )
    months = F.arrays_zip(
        month_start_sequence("__first", "final_month").alias("month_end"),
        months_between(F.col("__base"), "__fb", "__first", "__length").alias("baseline"),
        months_between(F.col("values"), "first", "__first", "__length").alias("purchase"),
    )
    rows = spans.select(*SCENARIO, F.col("mean_pay_val").alias("baseline_mean"), "final_month", F.inline(months))
    return rows.select(
        *SCENARIO, "month_end", "baseline",
        (F.col("baseline") + F.col("purchase")).cast(AMOUNT).alias("projected"),
        "baseline_mean", "final_month",
    )


def projected_ladder(rows: DataFrame) -> DataFrame:
    """Scenario income by month after the purchase."""
    return rows.select(*SCENARIO, "month_end", F.col("projected").alias("total_pay_val"))


def ladder_comparison(rows: DataFrame) -> DataFrame:
    """Chart data: baseline, projected, their difference and the baseline mean per month."""
    return rows.select(
        *SCENARIO,
        "month_end",
        "baseline",
        "projected",
        (F.col("projected") - F.col("baseline")).cast(AMOUNT).alias("difference"),
        "baseline_mean",
    )


def scenario_ranking(rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Rank each portfolio's scenarios by their weakest projected month.

    The final (always zero) padding month is left out.  Ties: higher mean,
    then lower scenario id, then lower auction id.  The ranking window is
    per portfolio and holds one row per scenario.
    """
    stats = (
        rows.filter(F.col("month_end") < F.col("final_month"))
        .groupBy(*SCENARIO)
        .agg(
            F.min("projected").alias("min_month"),
            (F.sum("projected").cast("double") / F.count(F.lit(1))).alias("mean_month"),
            F.count(F.lit(1)).alias("months"),
        )
    )
    bonds = (
        scenarios.select(*SCENARIO, "isin", "amount").distinct()
        .groupBy(*SCENARIO).agg(F.sum(F.coalesce("amount", F.lit(0))).cast("bigint").alias("bonds"))
    )
    ranked = stats.join(bonds, SCENARIO, "left")
    w = Window.partitionBy("portfolio_id").orderBy(
        F.desc("min_month"), F.desc("mean_month"), "scenario_id", "auction_id"
    )
    return ranked.select(
        *SCENARIO, "min_month", "mean_month", "months", F.coalesce("bonds", F.lit(0)).alias("bonds"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def amount_grid() -> F.Column:
    """The purchase amounts offered per bond: 0, 200, ..., 4800."""
    return F.sequence(F.lit(0), F.lit(PURCHASE_MAX), F.lit(PURCHASE_STEP)).cast("array<bigint>")


def scenario_grid(pairs: DataFrame, offers: DataFrame) -> DataFrame:
    """Each (portfolio, auction) pair, offer and allowed amount, other offers at zero."""
    po = DataFrame.join(
        pairs, offers.select("auction_id", "offer_pos", "isin"), ["auction_id"], "inner",
    )
    return po.select("portfolio_id", "auction_id", "isin", "offer_pos", F.explode(amount_grid()).alias("amount"))


def offer_month_values(auction_flows: DataFrame) -> DataFrame:
    """Per auction, offer and month: the hryvnia value one bond pays (unrated as 0)."""
    dated = auction_flows.filter(F.col("pay_date").isNotNull())
    return dated.groupBy("auction_id", "isin", "month_end").agg(
        F.sum(F.coalesce((F.col("pay_val") * F.col("exchange_rate")).cast(AMOUNT), _zero())).cast(AMOUNT).alias("unit")
    )


def auction_flow_span(auction_flows: DataFrame) -> DataFrame:
    """Per auction: first and last month of any offered bond's remaining flows."""
    dated = auction_flows.filter(F.col("pay_date").isNotNull())
    return dated.groupBy("auction_id").agg(
        F.min("month_end").alias("__first_a"), F.max("month_end").alias("__last_a")
    )


def pair_offers(
    pairs: DataFrame, offers: DataFrame, auction_flows: DataFrame, frame: DataFrame, pad_months: int
) -> DataFrame:
    """One row per pair and offer with the months of the pair's zero-amount projection as arrays.

    ``calendar`` holds the months, ``base`` the baseline and ``unit`` the value
    of one bond of the offer in each of them.  They run from the earlier of the
    baseline's and the auction's first month to ``pad_months`` past the later
    of their last months.  Offers are few and meet the pairs by broadcast, so
    that neither offers nor months of a pair are shuffled.
    """
    units = monthly_values(offer_month_values(auction_flows), ["auction_id", "isin"], "unit")
    listed = (
        offers.select("auction_id", "offer_pos", "isin")
        .join(units, ["auction_id", "isin"], "left")
        .join(auction_flow_span(auction_flows), "auction_id", "left")
    )
    ladders = spread_for_python(pairs.select("portfolio_id", "auction_id").distinct(), "portfolio_id").join(
        baseline_values(frame), "portfolio_id", "left"
    )
    spans = (
        ladders.join(F.broadcast(listed), "auction_id")
        .withColumn("__first", F.least("__fb", "__first_a"))
        .withColumn("__last", F.last_day(F.add_months(F.greatest("__lb", "__last_a"), pad_months)))
        .filter(F.col("__first").isNotNull())
        .withColumn("__length", month_index("__last", "__first") + 1)
    )
    return spans.select(
        "portfolio_id", "auction_id", "isin", "offer_pos", F.col("mean_pay_val").alias("target"),
        F.col("values").isNotNull().alias("has_flows"),
        month_start_sequence("__first", "__last").alias("calendar"),
        months_between(F.col("__base"), "__fb", "__first", "__length").alias("base"),
        months_between(F.col("values"), "first", "__first", "__length").alias("unit"),
    )


def grid_projection(pairs: DataFrame, offers: DataFrame, auction_flows: DataFrame, frame: DataFrame) -> DataFrame:
    """Projected ladder of every one-offer grid scenario.

    A grid scenario buys ``amount`` of one offer and 0 of the others; since
    zero amounts still stretch a projection, its months are the same for
    every amount of the pair: from the earlier of the baseline's and the
    auction's first month to one month past the later of their last months.
    Each (pair, offer, month) row gives ``baseline + amount * unit`` for the
    25 amounts.
    """
    rows = pair_offers(pairs, offers, auction_flows, frame, pad_months=1).select(
        "portfolio_id", "auction_id", "isin", F.inline(F.arrays_zip(F.col("calendar").alias("month_end"), "base", "unit"))
    )
    with_amount = rows.select("*", F.explode(amount_grid()).alias("amount"))
    value = (F.col("base") + (F.col("amount") * F.col("unit")).cast(AMOUNT)).cast(AMOUNT)
    return with_amount.select("portfolio_id", "auction_id", "isin", "amount", "month_end", value.alias("total_pay_val"))
