"""Purchase-scenario queries and the projection job.

Only portfolios that appear in the scenarios are valued: the holdings are
semi-joined to the scenario portfolios before any cash-flow work.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cashladder.config import DEFAULT_AS_OF
from cashladder.operators import auctions as A
from cashladder.operators import optimize as O
from cashladder.operators import recommend as R
from cashladder.operators import scenarios as S
from cashladder.plans.auctions import Auctions
from cashladder.plans.context import Book, Market, as_date, restrict_to
from cashladder.plans.output import write_table
from cashladder.session import work_dir
from cashladder.sources.tables import InputTables


class Scenarios:
    """Scenarios of one folder with everything their projection needs."""

    def __init__(self, book: Book, auctions: Auctions, scenarios: DataFrame):
        self.book = book
        self.auctions = auctions
        self.scenarios = scenarios

    @cached_property
    def offers(self) -> DataFrame:
        return self.auctions.offers

    @cached_property
    def auction_flows(self) -> DataFrame:
        return A.auction_cashflows(self.offers, self.book.market.flows)

    @cached_property
    def flows(self) -> DataFrame:
        return S.scenario_cashflows(self.scenarios, self.offers, self.auction_flows)

    @cached_property
    def projection(self) -> DataFrame:
        return S.projection_rows(self.scenarios, self.book.frame, self.flows)

    @cached_property
    def pairs(self) -> DataFrame:
        return S.scenario_pairs(self.scenarios)


def scenarios(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, lots: DataFrame | None = None) -> Scenarios:
    t = InputTables(spark, data_dir)
    m = Market(t, as_date(as_of))
    scen = t.purchase_scenarios
    if lots is None:
        b = Book.from_holding_lots(m, portfolios=scen)
    else:
        b = Book(m, restrict_to(lots, scen))
    return Scenarios(b, Auctions(t), scen)


def scenario_cashflows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hryvnia flows each what-if purchase would add."""
    return scenarios(spark, data_dir, as_of).flows


def projected_ladder(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each scenario's monthly income after the purchase."""
    return S.projected_ladder(scenarios(spark, data_dir, as_of).projection)


def ladder_comparison(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Baseline against projected income per scenario and month."""
    return S.ladder_comparison(scenarios(spark, data_dir, as_of).projection)


def scenario_ranking(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each portfolio's scenarios ranked by their weakest projected month."""
    s = scenarios(spark, data_dir, as_of)
    return S.scenario_ranking(s.projection, s.scenarios)


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-offer-at-a-time purchase grid for every (portfolio, auction) pair."""
    t = InputTables(spark, data_dir)
    return S.scenario_grid(S.scenario_pairs(t.purchase_scenarios), Auctions(t).offers)


def scenario_grid_projection(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Projected ladder of every one-offer grid scenario."""
    s = scenarios(spark, data_dir, as_of)
    return S.grid_projection(s.pairs, s.offers, s.auction_flows, s.book.frame)


def offer_flags(s: Scenarios) -> DataFrame:
    """Offers of each considered auction, flagged when recommended; only they are looked up among the recommendations."""
    considered = R.considered_offers(s.pairs, s.offers)
    recs = R.recommend_bonds(s.book.frame, s.book.market.peaks, s.book.market.as_of, considered)
    return R.flag_recommended_offers(s.pairs, s.offers, recs)


def flag_recommended_offers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Offers of each considered auction, flagged when recommended to the portfolio."""
    return offer_flags(scenarios(spark, data_dir, as_of))


def greedy_gap_fill(spark: SparkSession, data_dir: str, budget: int = 2000, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchase amounts that fill a portfolio's below-mean months, 200 bonds at a time."""
    s = scenarios(spark, data_dir, as_of)
    return O.greedy_gap_fill(s.pairs, s.offers, s.auction_flows, s.book.frame, budget)


def budget_ladder_smoothing(
    spark: SparkSession, data_dir: str, budget_uah: float = 5_000_000.0, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Purchase amounts within a money budget that make monthly income most even."""
    s = scenarios(spark, data_dir, as_of)
    return O.budget_ladder_smoothing(
        s.pairs, s.offers, s.auction_flows, s.book.frame, s.book.market.flows, budget_uah
    )


def current_scenarios(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> Scenarios:
    """Scenarios valued against the current holdings (uploads merged in)."""
    from cashladder.plans.intake import current_holdings

    return scenarios(spark, data_dir, as_of, lots=current_holdings(spark, data_dir))


def auction_projection_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the projection job; returns the stored baseline and projected income of every submitted scenario."""
    return run_auction_projection(spark, data_dir, work_dir(spark, "projection"), as_of)


def run_auction_projection(spark: SparkSession, data_dir: str, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Projection job: write projections, offer flags and scenario rows naming ISINs not offered."""
    s = current_scenarios(spark, data_dir, as_of)
    projection = write_table(S.ladder_comparison(s.projection), f"{out_dir}/projection")
    write_table(offer_flags(s), f"{out_dir}/offer_flags")
    not_offered = s.scenarios.distinct().join(
        s.offers.select("auction_id", "isin"), ["auction_id", "isin"], "left_anti"
    )
    write_table(not_offered, f"{out_dir}/unknown_offers")
    return projection
