"""What positions would fetch today, and how income grows when it is reinvested."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashladder.operators.cashflows import AMOUNT, consolidated_payments_col, remaining
from cashladder.operators.fx import attach_fx
from cashladder.operators.returns import DAYS_PER_YEAR


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def bond_values(domestic: DataFrame, rates: DataFrame, curve: DataFrame, as_of: dt.date) -> DataFrame:
    """Per live bond its yield read off its currency's latest curve, its duration and what one bond is worth in hryvnia.

    The yield is read at the years to the bond's last payment, but never outside the years that the curve covers.
    """
    today = F.lit(as_of)
    latest = curve.where(F.col("settle_date") <= today).groupBy("currency").agg(F.max_by(F.struct("min_years", "max_years", "level", "slope"), "settle_date").alias("c"))
    bonds = domestic.select("isin", F.col("val_code").alias("currency"), remaining(consolidated_payments_col(F.col("payments")), as_of).alias("payments")).where(F.size("payments") > 0)
    bonds = attach_fx(bonds.join(latest, "currency", "left"), rates)
    until_last = F.date_diff(F.array_max(F.transform("payments", lambda p: p["pay_date"])), today) / DAYS_PER_YEAR
    fitted = F.col("c.level") + F.col("c.slope") * F.least(F.greatest(until_last, F.col("c.min_years")), F.col("c.max_years"))
    bonds = bonds.withColumn("fitted", F.when(F.col("c").isNotNull(), fitted)).withColumn("annual_yield", F.when(F.col("fitted") > -100, F.col("fitted")))

    def worth(p: Column) -> Column:
        years = F.date_diff(p["pay_date"], today) / DAYS_PER_YEAR
        return F.struct(years.alias("years"), (F.coalesce(p["pay_val"], F.lit(0)).cast("double") * F.pow(1 + F.col("annual_yield") / 100, -years)).alias("worth"))

    bonds = bonds.withColumn("valued", F.when(F.col("annual_yield").isNotNull(), F.transform("payments", worth)))
    price = _sum(F.transform("valued", lambda v: v["worth"]))
    return bonds.select(
        "isin", "annual_yield", F.try_divide(_sum(F.transform("valued", lambda v: v["years"] * v["worth"])), price).alias("duration"),
        (price * F.col("exchange_rate").cast("double")).alias("unit_value"),
    )


def portfolio_market_value(lots: DataFrame, values: DataFrame) -> DataFrame:
    """One row per portfolio and live bond: holdings, yield, duration and market value; NULL where it can't be known."""
    return lots.join(values, "isin").groupBy("portfolio_id", "isin").agg(
        F.sum("quantity").alias("quantity"), F.sum("expenditure").cast("decimal(28,2)").alias("expenditure"),
        F.first("annual_yield").alias("annual_yield"), F.first("duration").alias("duration"), F.sum(F.col("quantity") * F.col("unit_value")).alias("market_value"),
    )


def portfolio_totals(positions: DataFrame) -> DataFrame:
    """Each portfolio's market value, its duration weighted by value, and how many positions have no value."""
    valued = F.sum(F.when(F.col("duration").isNotNull(), F.col("market_value")))
    return positions.groupBy("portfolio_id").agg(
        F.sum("market_value").alias("market_value"), F.try_divide(F.sum(F.col("market_value") * F.col("duration")), valued).alias("duration"),
        F.count_if(F.col("market_value").isNull()).alias("unvalued_positions"),
    )


def month_ends(as_of: dt.date, months: int) -> list[dt.date]:
    """Last days of ``months`` months, the month of ``as_of`` first."""
    first = as_of.year * 12 + as_of.month  # the following month, counted from January of year 0
    return [dt.date((first + k) // 12, (first + k) % 12 + 1, 1) - dt.timedelta(days=1) for k in range(months)]


def best_buys(domestic: DataFrame, yields: DataFrame, as_of: dt.date, days: list[dt.date]) -> DataFrame:
    """For each of ``days`` (``month``: its place) the hryvnia bond of the highest recent auction yield, and its price then."""
    recent = yields.where((F.col("currency") == "UAH") & F.col("annual_yield").isNotNull() & (F.col("settle_date") <= F.lit(as_of)))
    offers = recent.groupBy("isin").agg(F.max_by("annual_yield", F.struct("settle_date", "auction_id")).alias("annual_yield"))
    offers = offers.join(domestic.select("isin", consolidated_payments_col(F.col("payments")).alias("payments")), "isin")
    each = offers.select("*", F.posexplode(F.array(*[F.lit(d) for d in days])).alias("month", "day"))
    each = each.withColumn("payments", F.filter("payments", lambda p: (p["pay_date"] > F.col("day")) & p["pay_val"].isNotNull()))
    discounted = lambda p: p["pay_val"].cast("double") * F.pow(1 + F.col("annual_yield") / 100, -F.date_diff(p["pay_date"], F.col("day")) / DAYS_PER_YEAR)
    priced = each.withColumn("price", _sum(F.transform("payments", discounted))).where("price > 0")
    return priced.groupBy("month").agg(F.min_by(F.struct("isin", "price", "payments"), F.struct(-F.col("annual_yield"), "isin")).alias("best")).select("month", "best.*")


def _reinvest(prices: np.ndarray, pays: np.ndarray):
    """Month by month for a batch of portfolios: what earlier purchases pay, and how many bonds the month's money buys."""

    @F.arrow_udf("array<struct<reinvested_income: double, quantity: double>>")
    def run(incomes: pa.Array) -> pa.Array:
        months = len(prices)
        income = incomes.flatten().to_numpy(zero_copy_only=False).reshape(-1, months)
        bought, again = np.zeros_like(income), np.zeros_like(income)
        for m in range(months):
            again[:, m] = bought[:, :m] @ pays[:m, m]
            money = income[:, m] + again[:, m]
            if prices[m] > 0:
                bought[:, m] = np.where(money > 0, money / prices[m], 0)
        rows = pa.StructArray.from_arrays([pa.array(again.ravel()), pa.array(bought.ravel(), mask=(bought <= 0).ravel())], ["reinvested_income", "quantity"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(income) + 1, dtype=np.int32) * months), rows)

    return run


def portfolio_reinvestment_plan(monthly: DataFrame, buys: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each portfolio's income per month when all of it, and all that it earns, buys the month's best bond.

    ``buys`` has at most one row per month and is the same for every portfolio, so it is collected and sent to the tasks;
    each portfolio is one row with its months side by side.
    """
    prices, pays, codes = np.zeros(len(days)), np.zeros((len(days), len(days))), [None] * len(days)
    place = {(d.year, d.month): k for k, d in enumerate(days)}
    for buy in buys.collect():  # one row per month at most
        prices[buy.month], codes[buy.month] = buy.price, buy.isin
        for date, amount in buy.payments:
            if (date.year, date.month) in place:
                pays[buy.month, place[date.year, date.month]] += float(amount)
    income = lambda d: F.coalesce(F.sum(F.when(F.col("month_end") == F.lit(d), F.col("total_pay_val"))), F.lit(0)).cast(AMOUNT)
    rows = monthly.groupBy("portfolio_id").agg(F.array(*[income(d) for d in days]).alias("income"))
    rows = rows.withColumn("plan", _reinvest(prices, pays)(F.col("income").cast("array<double>")))
    fixed = {"month_end": F.array(*[F.lit(d) for d in days]), "isin": F.array(*[F.lit(c).cast("string") for c in codes])}
    flat = rows.withColumns(fixed).select("portfolio_id", F.inline(F.arrays_zip("month_end", "income", "plan", "isin")))
    quantity = F.col("plan.quantity")
    return flat.select("portfolio_id", "month_end", "income", "plan.reinvested_income", F.when(quantity.isNotNull(), F.col("isin")).alias("isin"), quantity.alias("quantity"))
