"""Income at the exchange rates of its own day: interest received and currency gains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.functions import pct_ratio, utc_date
from cashladder.operators.cashflows import AMOUNT, consolidated_payments_col
from cashladder.operators.fx import rate_on


def received_interest_tax(lots: DataFrame, domestic: DataFrame, redemptions: DataFrame, fx_feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Per portfolio and calendar quarter: interest and principal received, and the profit tax on the interest.

    A lot receives its bond's payments after the day it was recorded, up to ``as_of``, at the rate of the payment day.
    Payments are split and valued once per bond; lots only multiply them.  ``unrated`` counts payments without a rate,
    which add nothing to the sums.
    """
    planned = redemptions.groupBy(F.col("cpcode").alias("isin"), F.col("redeem_date").alias("pay_date")).agg(F.max("principal").alias("repaid"))
    paid = domestic.select("isin", F.col("val_code").alias("currency"), F.inline(consolidated_payments_col(F.col("payments")))).where(F.col("pay_date") <= F.lit(as_of))
    paid = rate_on(paid.join(planned, ["isin", "pay_date"], "left"), fx_feed, as_of, "currency", "pay_date", "rate")
    repaid = F.coalesce("repaid", F.lit(0).cast("decimal(12,2)"))
    units = paid.select(
        "isin", "pay_date", F.last_day(F.add_months(F.trunc("pay_date", "quarter"), 2)).alias("quarter_end"), F.col("rate").isNull().alias("unrated"),
        ((F.col("pay_val") - repaid) * F.col("rate")).cast("decimal(28,6)").alias("interest"), (repaid * F.col("rate")).cast("decimal(28,6)").alias("principal"),
    )
    held = lots.select("portfolio_id", "isin", "quantity", "tax", utc_date("recorded_at").alias("since"))
    received = held.join(units, "isin").where(F.col("pay_date") > F.col("since"))
    value = lambda unit: (F.col("quantity") * F.col(unit)).cast(AMOUNT)
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0))
    return received.groupBy("portfolio_id", "quarter_end").agg(
        total(value("interest")).cast(AMOUNT).alias("interest"), total(value("principal")).cast(AMOUNT).alias("principal"),
        total(value("interest").cast("double") * F.coalesce("tax", F.lit(0)).cast("double")).alias("tax_due"), F.count_if("unrated").alias("unrated"),
    )


def currency_profit_split(lots: DataFrame, market_flows: DataFrame, fx_feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Per position in a foreign currency: what the bond earns and what exchange rates did since each lot was bought.

    A lot's cost in the bond's currency takes the rate of the day it was recorded.  Lots without such a rate or without a
    cost are counted in ``unpriced_lots`` and left out of all sums.
    """
    live = market_flows.where("exchange_rate is not null and currency <> 'UAH'")
    bonds = live.groupBy("isin").agg(F.first("currency").alias("currency"), F.first("exchange_rate").alias("exchange_rate"), F.coalesce(F.sum("pay_val"), F.lit(0)).cast("decimal(24,2)").alias("unit"))
    held = lots.select("portfolio_id", "isin", "quantity", "expenditure", utc_date("recorded_at").alias("bought")).join(bonds, "isin")
    held = rate_on(held, fx_feed, as_of, "currency", "bought", "paid_rate")
    priced = F.coalesce((F.col("paid_rate") > 0) & F.col("expenditure").isNotNull(), F.lit(False))
    total = lambda amount: F.coalesce(F.sum(F.when(priced, amount)), F.lit(0))
    sums = held.groupBy("portfolio_id", "isin").agg(
        F.first("currency").alias("currency"), F.first("exchange_rate").cast("double").alias("rate"),
        total(F.col("expenditure")).cast("decimal(28,2)").alias("expenditure"), total(F.col("expenditure").cast("double") / F.col("paid_rate").cast("double")).alias("cost"),
        total((F.col("quantity") * F.col("unit")).cast("decimal(38,2)")).cast("decimal(38,2)").alias("receipts"), F.count_if(~priced).alias("unpriced_lots"),
    )
    earned = F.col("receipts").cast("double") - F.col("cost")
    return sums.select(
        "portfolio_id", "isin", "currency", "expenditure", "cost", "receipts", (earned * F.col("rate")).alias("bond_profit"),
        (F.col("cost") * F.col("rate") - F.col("expenditure").cast("double")).alias("fx_profit"), pct_ratio(earned, F.col("cost")).alias("return_in_currency"), "unpriced_lots",
    )
