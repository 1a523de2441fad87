"""Market-wide and per-portfolio analytics over the whole book of holdings.

All of these aggregate lots joined to per-bond tables; the hot keys (one bond
held by a tenth of all lots, a month shared by every portfolio) are handled
by map-side partial aggregation, and distinct counts shuffle on the
(group, distinct value) pair, which spreads evenly.  The approximate
variants trade exactness for bounded memory with Spark's sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashladder.functions import ratio
from cashladder.operators.cashflows import AMOUNT
from cashladder.operators.holdings import lot_tasks

PROFITABILITY_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def bond_holder_concentration(lots: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per ISIN as typed: portfolios, lots, bonds held, and the share of bonds placed."""
    per_isin = lots.filter(F.col("isin").isNotNull()).groupBy("isin").agg(
        F.count_distinct("portfolio_id").alias("portfolios"),
        F.count(F.lit(1)).alias("lots"),
        F.sum("quantity").alias("quantity"),
    )
    reg = snapshot.select(F.col("cpcode").alias("isin"), "total_bonds", F.lit(True).alias("__in"))
    joined = DataFrame.join(per_isin, reg, ["isin"], "left")
    return joined.select(
        "isin",
        "portfolios",
        "lots",
        "quantity",
        F.coalesce("__in", F.lit(False)).alias("in_register"),
        ratio(F.col("quantity"), F.col("total_bonds")).alias("share_of_placed"),
    )


def portfolio_currency_exposure(lots: DataFrame, summary: DataFrame) -> DataFrame:
    """Per portfolio and bond currency: future receipts in hryvnia and their share.

    Lots are valued against the one-row-per-bond summary (no flow
    expansion); the share uses a window over a portfolio's few currencies.
    """
    s = summary.select("isin", "currency", "exchange_rate", "flows", "unit_value")
    valued = DataFrame.join(lots, s, ["isin"], "inner")
    per_ccy = valued.groupBy("portfolio_id", "currency").agg(
        F.sum((F.col("quantity") * F.col("unit_value")).cast(AMOUNT)).cast(AMOUNT).alias("total_pay_val"),
        F.sum(F.when(F.col("exchange_rate").isNull(), F.col("flows")).otherwise(F.lit(0))).cast("bigint").alias("unrated_flows"),
    )
    portfolio_total = F.sum("total_pay_val").over(Window.partitionBy("portfolio_id"))
    return per_ccy.select(
        "portfolio_id", "currency", "total_pay_val", "unrated_flows",
        ratio(F.col("total_pay_val"), portfolio_total).alias("share"),
    )


def market_monthly_receipts(lots: DataFrame, months: DataFrame) -> DataFrame:
    """What all portfolios together receive per month and currency, with contributor counts."""
    m = months.select("isin", "month_end", "currency", "unit_value")
    joined = DataFrame.join(lots, F.broadcast(m), ["isin"], "inner")
    # Lots are distinct and pay once a month here, so counting rows counts lots.
    of_portfolio = joined.groupBy("month_end", "currency", "portfolio_id").agg(
        F.sum((F.col("quantity") * F.col("unit_value")).cast(AMOUNT)).cast(AMOUNT).alias("received"),
        F.count("lot_id").alias("lots"),
    )
    return of_portfolio.groupBy("month_end", "currency").agg(
        F.sum("received").cast(AMOUNT).alias("total_pay_val"),
        F.sum("lots").alias("lots"),
        F.count("portfolio_id").alias("portfolios"),
    )


def portfolio_maturity_profile(lots: DataFrame, flows: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Per portfolio and year: principal returned and coupons received, in hryvnia.

    ``redemptions`` lists what each bond repays and when; everything else that it
    pays counts as coupon.  Bonds are summed per year before they meet the lots.
    Payments without an exchange rate count as 0.
    """
    repaid = redemptions.distinct().groupBy(F.col("cpcode").alias("isin"), F.col("redeem_date").alias("pay_date")).agg(F.sum("principal").cast("decimal(12,2)").alias("repaid"))
    rate = F.coalesce("exchange_rate", F.lit(0).cast("decimal(10,4)"))
    zero = F.lit(0).cast("decimal(12,2)")
    years = flows.join(repaid, ["isin", "pay_date"], "left").groupBy("isin", F.year("pay_date").alias("year")).agg(
        F.sum(F.coalesce("repaid", zero) * rate).cast("decimal(27,6)").alias("unit_principal"),
        F.sum(F.coalesce("pay_val", zero) * rate).cast("decimal(27,6)").alias("unit_value"),
    )

    def received(unit: str):
        return F.coalesce(F.sum((F.col("quantity") * F.col(unit)).cast(AMOUNT)), F.lit(0)).cast(AMOUNT)

    sums = lots.join(years, "isin").groupBy("portfolio_id", "year").agg(received("unit_principal").alias("principal"), received("unit_value").alias("total"))
    return sums.select("portfolio_id", "year", "principal", (F.col("total") - F.col("principal")).cast(AMOUNT).alias("coupons"))


def approx_holders_per_bond(holding_lots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct portfolios per ISIN as typed (HyperLogLog++, ``rsd`` relative error).

    A sketch takes 13 KB, so each task first gets the lots of few ISINs.  The
    lots of one ISIN are dealt to up to eight tasks, as some are held by many.
    """
    return (
        holding_lots.filter(F.col("isin").isNotNull()).select("isin", "portfolio_id")
        .repartition(lot_tasks(holding_lots), "isin", F.pmod("portfolio_id", F.lit(8)))
        .groupBy("isin")
        .agg(F.approx_count_distinct("portfolio_id", rsd).alias("holders"))
    )


def approx_top_held_bonds(holding_lots: DataFrame, share: float = 0.01, max_items: int = 20_000) -> DataFrame:
    """ISINs held by at least ``share`` of all lot rows, with approximate lot counts.

    One pass builds a mergeable frequent-items sketch (``approx_top_k``) per
    partition and merges them; no exact count per ISIN is formed.  With
    ``max_items`` counters the count error stays far below ``share / 10`` of
    the rows, so listing items estimated at ``0.95 * share`` and above keeps
    every ISIN at ``share`` and none below ``0.9 * share``.
    """
    rows = holding_lots.select("isin")
    summary = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(isin, {max_items}, {max_items})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("isin"), F.col("t.count").cast("bigint").alias("lots")
    )
    return items.filter(F.col("isin").isNotNull() & (F.col("lots") >= F.lit(share * 0.95) * F.col("n"))).select(
        "isin", "lots"
    )


def approx_profitability_quantiles(totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles of portfolio profitability (rank error ``1 / accuracy``) and the exact count."""
    vals = totals.filter(F.col("profitability").isNotNull())
    ps = list(PROFITABILITY_PERCENTILES)
    agg = vals.agg(
        F.percentile_approx("profitability", ps, accuracy).alias("v"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("v").alias("value"))).alias("i", "z"),
        "n",
    ).select(F.col("z.p").cast("double").alias("p"), F.col("z.value").alias("value"), "n")
