"""What bonds and purchases return per year at the prices that auctions paid.

The yearly return of a price is the rate at which its dated receipts are worth
exactly that price.  No formula gives it, so it is searched: for all rows of an
Arrow batch at once, inside a bracket that always holds the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cashladder.functions import pct_ratio
from cashladder.operators.cashflows import AMOUNT, consolidated_payments_col, sum_pay_val
from cashladder.operators.joins import broadcast_bounded

DAYS_PER_YEAR = 365
#: More steps than halving a bracket down to the last bit of a double can take.
MOST_STEPS = 200


def solve_growth(cost: np.ndarray, lengths: np.ndarray, years: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """For each row the ``g`` at which its ``amounts``, each times ``exp(-g * years)``, sum to its ``cost``.

    ``lengths`` says how many of the receipts belong to each row; all ``years`` are above 0.  NaN where ``cost`` or the
    sum of the receipts is not above 0.
    """
    rows, owner = len(cost), np.repeat(np.arange(len(cost)), lengths)
    value = lambda g: np.bincount(owner, amounts * np.exp(np.clip(-g[owner] * years, -700, 700)), rows)
    total = value(np.zeros(rows))
    usable = (cost > 0) & (total > 0)
    first, last = np.full(rows, np.inf), np.zeros(rows)
    np.minimum.at(first, owner, years)
    np.maximum.at(last, owner, years)
    with np.errstate(all="ignore"):
        gain = np.where(usable, np.log(total / cost), 0.0)
        ends = np.where(usable, [gain / last, gain / first], 0.0)
        low, high = ends.min(axis=0), ends.max(axis=0)
        width = np.maximum(high - low, 1e-9)
        for _ in range(60):  # only receipts below 0 can put the answer outside
            below, above = usable & (value(low) < cost * (1 - 1e-12)), usable & (value(high) > cost * (1 + 1e-12))
            if not (below | above).any():
                break
            low, high, width = np.where(below, low - width, low), np.where(above, high + width, high), width * 2
        usable &= ~(below | above)
        g = np.where(usable, (low + high) / 2, 0.0)
        for _ in range(MOST_STEPS):
            worth = value(g)
            slope = np.bincount(owner, years * amounts * np.exp(np.clip(-g[owner] * years, -700, 700)), rows)
            low, high = np.where(worth >= cost, g, low), np.where(worth <= cost, g, high)
            step = g + np.log(worth / cost) * worth / slope  # the logarithm of the worth is nearly a line in g
            step = np.where((step >= low) & (step <= high), step, (low + high) / 2)
            done = np.abs(step - g) <= 4e-16 * np.abs(g)
            g = np.where(usable, step, 0.0)
            if done[usable].all():
                break
    return np.where(usable, g, np.nan)


@F.arrow_udf(DoubleType())
def _yearly_return(cost: pa.Array, receipts: pa.Array) -> pa.Array:
    lengths = receipts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    each = receipts.flatten()
    years = each.field("days").to_numpy(zero_copy_only=False) / DAYS_PER_YEAR
    found = solve_growth(cost.fill_null(0).to_numpy(zero_copy_only=False), lengths, years, each.field("amount").to_numpy(zero_copy_only=False))
    return pa.array(np.expm1(found) * 100, mask=np.isnan(found))


def yearly_return(cost: Column, receipts: Column) -> Column:
    """Percentage per year, above -100, at which ``receipts`` are worth ``cost``.

    ``receipts`` is an array of ``days`` (int, from 1) and ``amount`` (double), in any order and with repeats.  NULL if
    ``cost`` is missing or not above 0, or if the receipts are missing or don't sum to more than 0.
    """
    return _yearly_return(cost.cast("double"), receipts)


def receipts_since(payments: Column, day: Column, rate: Column | None = None) -> Column:
    """Payments as ``days`` after ``day`` and ``amount``, times ``rate`` if given; payments without a value are left out."""
    valued = F.filter(payments, lambda p: p["pay_val"].isNotNull())
    times = F.lit(1.0) if rate is None else rate.cast("double")
    return F.transform(valued, lambda p: F.struct(F.date_diff(p["pay_date"], day).alias("days"), (p["pay_val"].cast("double") * times).alias("amount")))


def auction_sales(results: DataFrame, domestic: DataFrame) -> DataFrame:
    """Each sale once, with the currency of its bond and the ``payments`` that a buyer still gets.

    A bond outside ``domestic`` has no currency and no payments.
    """
    bonds = domestic.select("isin", F.col("val_code").alias("currency"), consolidated_payments_col(F.col("payments")).alias("payments"))
    sales = results.dropDuplicates(["auction_id", "isin"]).join(bonds, "isin", "left")
    return sales.select(
        "auction_id", "isin", "settle_date", "price", "currency",
        F.filter("payments", lambda p: p["pay_date"] > F.col("settle_date")).alias("payments"),
    )


def auction_offer_yields(sales: DataFrame) -> DataFrame:
    """What each bond yields per year at the price its auction sold it for, in the bond's own currency."""
    return sales.select(
        "auction_id", "isin", "settle_date", "price", "currency",
        F.array_max(F.transform("payments", lambda p: p["pay_date"])).alias("last_pay_date"),
        yearly_return(F.col("price"), receipts_since(F.col("payments"), F.col("settle_date"))).alias("annual_yield"),
    )


def auction_yield_curve(yields: DataFrame, window_days: int = 90) -> DataFrame:
    """Per currency and auction day, the line through the yields of the last ``window_days`` days by years to maturity.

    Sales are first summed per day, and the sums of the days in each window are added up.  So the window over a
    currency holds one row a day, however many sales there are.  Days to maturity are whole numbers, so their sums are
    exact.
    """
    points = yields.where("annual_yield is not null and currency is not null").withColumn("days", F.date_diff("last_pay_date", "settle_date").cast("decimal(38,0)"))
    daily = points.groupBy("currency", "settle_date").agg(
        F.count("*").alias("n"), F.min("days").alias("least"), F.max("days").alias("most"), F.sum("days").alias("x"), F.sum(F.col("days") * F.col("days")).alias("xx"),
        F.sum("annual_yield").alias("y"), F.sum(F.col("days").cast("double") * F.col("annual_yield")).alias("xy"),
    )
    day = F.unix_date("settle_date")
    recent = Window.partitionBy("currency").orderBy(day).rangeBetween(1 - window_days, Window.currentRow)
    sums = daily.select("currency", "settle_date", F.min("least").over(recent).alias("least"), F.max("most").over(recent).alias("most"), *[F.sum(c).over(recent).alias(c) for c in ("n", "x", "xx", "y", "xy")])
    spread = (F.col("n") * F.col("xx") - F.col("x") * F.col("x")).cast("double")
    per_day = F.when(F.col("least") < F.col("most"), (F.col("n") * F.col("xy") - F.col("x").cast("double") * F.col("y")) / spread).otherwise(0.0)
    return sums.withColumn("per_day", per_day).select(
        "currency", "settle_date", F.col("n").alias("points"),
        (F.col("least").cast("double") / DAYS_PER_YEAR).alias("min_years"), (F.col("most").cast("double") / DAYS_PER_YEAR).alias("max_years"),
        ((F.col("y") - F.col("per_day") * F.col("x").cast("double")) / F.col("n")).alias("level"), (F.col("per_day") * DAYS_PER_YEAR).alias("slope"),
    )


def scenario_purchase_returns(scenarios: DataFrame, sales: DataFrame, rates: DataFrame) -> DataFrame:
    """What each purchase scenario costs at the auction's prices, what it pays back and its yearly return, in hryvnia.

    An offer counts as bought if its amount is above 0, it was sold at a price and its currency has a rate.  The flows of
    a scenario's bonds are pooled before its return is searched; their number is bounded by the auction's offers.
    """
    rate = rates.select(F.col("cc").alias("currency"), "rate")
    terms = sales.where("price > 0").join(broadcast_bounded(rate), "currency").select(
        "auction_id", "isin", "rate", "price", F.coalesce(sum_pay_val(F.col("payments")), F.lit(0)).alias("pays"),
        receipts_since(F.col("payments"), F.col("settle_date"), F.col("rate")).alias("receipts"),
    )
    wanted = scenarios.select("scenario_id", "portfolio_id", "auction_id", "isin", "amount").repartition("scenario_id").distinct()
    rows = wanted.join(terms, ["auction_id", "isin"], "left")
    positive, sold = F.col("amount") > 0, F.col("price").isNotNull()
    in_hryvnia = lambda unit: F.coalesce(F.sum(F.when(positive & sold, ((F.col("amount") * unit).cast("decimal(38,2)") * F.col("rate")).cast(AMOUNT))), F.lit(0)).cast(AMOUNT)
    scaled = F.transform("receipts", lambda r: F.struct(r["days"].alias("days"), (r["amount"] * F.col("amount")).alias("amount")))
    sums = rows.groupBy("scenario_id", "portfolio_id", "auction_id").agg(
        F.coalesce(F.sum(F.when(positive & sold, F.col("amount"))), F.lit(0)).alias("bought"),
        F.coalesce(F.sum(F.when(positive & ~sold, F.col("amount"))), F.lit(0)).alias("not_bought"),
        in_hryvnia(F.col("price")).alias("cost"), in_hryvnia(F.col("pays")).alias("receipts"),
        F.flatten(F.collect_list(F.when(positive & sold, scaled))).alias("flows"),
    )
    profit = (F.col("receipts") - F.col("cost")).cast(AMOUNT)
    return sums.select(
        "scenario_id", "portfolio_id", "auction_id", "bought", "not_bought", "cost", "receipts", profit.alias("profit"),
        pct_ratio(profit, F.col("cost")).alias("profitability"), yearly_return(F.col("cost"), F.col("flows")).alias("annual_return"),
    )
