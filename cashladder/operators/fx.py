"""Exchange rates used to value foreign-currency bonds in hryvnia."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashladder.operators.joins import broadcast_bounded
from cashladder.schemas import SUPPORTED_FX_CODES
from cashladder.sources.feeds import read_fx_rates


def supported_fx_rates(fx_feed: DataFrame, as_of: dt.date) -> DataFrame:
    """US dollar and euro at their latest rate on or before ``as_of``, plus hryvnia at 1.

    Columns ``r030, cc, rate, rate_date``; at most one row per supported code
    plus the hryvnia row, so the result is always safe to broadcast.
    Currencies outside the supported set get no row and hence no valuation.
    """
    rates = read_fx_rates(fx_feed).filter(
        F.col("r030").isin(*SUPPORTED_FX_CODES) & (F.col("rate_date") <= F.lit(as_of))
    )
    latest = rates.groupBy("r030").agg(
        F.max_by(F.struct("cc", "rate", "rate_date"), "rate_date").alias("r")
    ).select("r030", "r.cc", "r.rate", "r.rate_date")
    uah = latest.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("r030"),
        F.lit("UAH").alias("cc"),
        F.lit(1).cast("decimal(10,4)").alias("rate"),
        F.lit(None).cast("date").alias("rate_date"),
    )
    return latest.unionByName(uah)


def daily_rates(fx_feed: DataFrame, last_day: dt.date) -> DataFrame:
    """The rate in force on every calendar day up to ``last_day``: the latest one published by then.

    Columns ``currency, day, rate`` for the dollar and the euro.  Looking up the rate of a day is then an equality join,
    and the table is bounded by the calendar.
    """
    published = read_fx_rates(fx_feed).where(F.col("r030").isin(*SUPPORTED_FX_CODES) & (F.col("rate_date") <= F.lit(last_day)))
    published = published.groupBy("r030", "rate_date").agg(F.max("cc").alias("currency"), F.max("rate").alias("rate"))
    following = F.lead("rate_date").over(Window.partitionBy("r030").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last_day))
    return published.withColumn("until", until).select("currency", F.explode(F.sequence("rate_date", "until", F.expr("interval 1 day"))).alias("day"), "rate")


def rate_on(df: DataFrame, fx_feed: DataFrame, last_day: dt.date, currency: str, day: str, name: str) -> DataFrame:
    """Add ``name``, the hryvnia rate of ``currency`` on ``day``; 1 for hryvnia, NULL if none was published by then."""
    rates = daily_rates(fx_feed, last_day).select(F.col("currency").alias("__cc"), F.col("day").alias("__day"), F.col("rate").alias("__rate"))
    joined = df.join(broadcast_bounded(rates), (F.col(currency) == F.col("__cc")) & (F.col(day) == F.col("__day")), "left")
    one = F.when(F.col(currency) == "UAH", F.lit(1).cast("decimal(10,4)"))
    return joined.withColumn(name, F.coalesce(one, "__rate")).drop("__cc", "__day", "__rate")


def attach_fx(flows: DataFrame, rates: DataFrame, currency_col: str = "currency") -> DataFrame:
    """Add ``exchange_rate`` (hryvnia per unit) by exact currency code, and ``fx_missing``.

    A left join: rows in an unsupported or NULL currency keep a NULL rate.
    The rate table has at most one row per supported currency.
    """
    r = rates.select(F.col("cc").alias("__cc"), F.col("rate").alias("exchange_rate"))
    joined = flows.join(broadcast_bounded(r), F.col(currency_col) == F.col("__cc"), "left").drop("__cc")
    return joined.withColumn("fx_missing", F.col("exchange_rate").isNull())
