"""Why expected income changed between two dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashladder.functions import end_of_day
from cashladder.operators.cashflows import AMOUNT, consolidated_payments_col, remaining, sum_pay_val
from cashladder.operators.fx import supported_fx_rates
from cashladder.operators.holdings import distinct_lots
from cashladder.operators.joins import broadcast_bounded
from cashladder.schemas import EXTERNAL_CLASS

CHANGES = ("fallen_due", "revised", "fx", "added")


def _known_at(register: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per bond its register row as known at ``start`` and at ``end``, in one pass; external issues have none."""
    row = F.struct("cptype", "val_code", "payments")
    latest = lambda day: F.max_by(row, F.when(F.col("fetched_at") < end_of_day(day), F.struct("fetched_at", "total_bonds")))
    seen = register.where(F.col("cpcode").isNotNull() & (F.col("fetched_at") < end_of_day(end)))
    both = seen.groupBy(F.col("cpcode").alias("isin")).agg(latest(start).alias("then"), latest(end).alias("now"))
    domestic = lambda r: F.when(~F.col(r)["cptype"].eqNullSafe(F.lit(EXTERNAL_CLASS)), F.col(r)).alias(r)
    return both.select("isin", domestic("then"), domestic("now"))


def _rates(fx_feed: DataFrame, day: dt.date, currency: str, rate: str) -> DataFrame:
    return broadcast_bounded(supported_fx_rates(fx_feed, day).select(F.col("cc").alias(currency), F.col("rate").alias(rate)))


def _worth(row: str, after: dt.date, rate: str) -> Column:
    """Hryvnia that one bond still pays after a day."""
    left = sum_pay_val(remaining(consolidated_payments_col(F.col(row)["payments"]), after))
    return F.coalesce((left * F.col(rate)).cast(AMOUNT), F.lit(0).cast(AMOUNT))


def expected_income_rollforward(lots: DataFrame, register: DataFrame, fx_feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per portfolio: income expected at ``start``, what changed it until ``end``, and income expected at ``end``.

    One change at a time: payments fall due, bonds are revised or first seen, exchange rates move, lots are added.  So
    opening and changes add up to closing.  Lots, register rows and rates count from the day they were recorded,
    downloaded or published, wherever they stand in their tables.  Each bond is valued once for every step; lots are read
    once and only multiply those values.
    """
    bonds = _known_at(register, start, end).withColumns({"then_in": F.col("then")["val_code"], "now_in": F.col("now")["val_code"]})
    bonds = (
        bonds.join(_rates(fx_feed, start, "then_in", "then_rate"), "then_in", "left")
        .join(_rates(fx_feed, start, "now_in", "old_rate"), "now_in", "left")
        .join(_rates(fx_feed, end, "now_in", "new_rate"), "now_in", "left")
    )
    steps = [_worth("then", start, "then_rate"), _worth("then", end, "then_rate"), _worth("now", end, "old_rate"), _worth("now", end, "new_rate")]
    worth = bonds.select("isin", *[w.alias(f"worth{k}") for k, w in enumerate(steps)])

    held = distinct_lots(lots.where(F.col("recorded_at") < end_of_day(end)), ("lot_id", "portfolio_id", "isin", "quantity", "recorded_at"))
    old = F.col("recorded_at") < end_of_day(start)
    total = lambda column, which: F.coalesce(F.sum(F.when(which, (F.col("quantity") * F.col(column)).cast(AMOUNT))), F.lit(0)).cast(AMOUNT)
    sums = held.join(worth, "isin", "left").groupBy("portfolio_id").agg(*[total(f"worth{k}", old).alias(f"v{k}") for k in range(4)], total("worth3", F.lit(True)).alias("v4"))
    changes = [(F.col(f"v{k + 1}") - F.col(f"v{k}")).cast(AMOUNT).alias(name) for k, name in enumerate(CHANGES)]
    return sums.select("portfolio_id", F.col("v0").alias("opening"), *changes, F.col("v4").alias("closing"))
