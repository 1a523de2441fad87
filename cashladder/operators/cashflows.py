"""Bond cash flows: consolidated payment lists, remaining flows and profitability.

Everything here works inside each bond's own ``payments`` array with Spark's
higher-order functions (``transform``, ``filter``, ``aggregate``), so merging
same-day payments, cutting past dates and summing what remains need no
shuffle at all.  Only the final ``inline`` turns arrays into one row per bond
and date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashladder.functions import iso_date, month_end, pct_ratio

PAY_VAL = "decimal(22,2)"
SUM_PAY_VAL = "decimal(32,2)"
AMOUNT = "decimal(38,6)"


def consolidated_payments_col(payments: Column) -> Column:
    """Per bond: one element per distinct parsed date with the summed value, by date.

    NULL or non-``yyyy-MM-dd`` dates are dropped; a date whose values are all
    NULL sums to NULL.
    """
    parsed = F.filter(
        F.transform(payments, lambda p: F.struct(iso_date(p["pay_date"]).alias("d"), p["pay_val"].alias("v"))),
        lambda p: p["d"].isNotNull(),
    )
    dates = F.array_sort(F.array_distinct(F.transform(parsed, lambda p: p["d"])))

    def day_total(d):
        same_day = F.filter(parsed, lambda p: p["d"] == d)
        values = F.filter(F.transform(same_day, lambda p: p["v"]), lambda v: v.isNotNull())
        total = F.aggregate(values, F.lit(0).cast(PAY_VAL), lambda acc, v: (acc + v).cast(PAY_VAL))
        return F.struct(d.alias("pay_date"), F.when(F.size(values) > 0, total).alias("pay_val"))

    return F.coalesce(F.transform(dates, day_total), F.array().cast("array<struct<pay_date:date,pay_val:decimal(22,2)>>"))


def consolidate_payments(domestic: DataFrame) -> DataFrame:
    """One row per bond with its payments merged per date and ordered by date."""
    return domestic.select("isin", consolidated_payments_col(F.col("payments")).alias("payments"))


def remaining(payments: Column, as_of: dt.date, inclusive: bool = False) -> Column:
    """Payments after ``as_of`` (or on it, when ``inclusive``)."""
    cut = F.lit(as_of)
    return F.filter(payments, lambda p: (p["pay_date"] >= cut) if inclusive else (p["pay_date"] > cut))


def sum_pay_val(payments: Column) -> Column:
    """Sum of the list's non-NULL values (NULL for an all-NULL or empty list)."""
    values = F.filter(F.transform(payments, lambda p: p["pay_val"]), lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0).cast(SUM_PAY_VAL), lambda acc, v: (acc + v).cast(SUM_PAY_VAL))
    return F.when(F.size(values) > 0, total)


def flatten_payments(consolidated: DataFrame, *carry: str) -> DataFrame:
    """One row per bond and date (``isin, pay_date, pay_val, month_end`` + carried columns)."""
    return consolidated.select("isin", *carry, F.inline("payments")).withColumn("month_end", month_end("pay_date"))


def future_cashflows(domestic: DataFrame, as_of: dt.date, inclusive: bool = False) -> DataFrame:
    """Payments not yet made: ``pay_date > as_of``, or ``>=`` when ``inclusive``."""
    cons = consolidate_payments(domestic)
    flat = flatten_payments(cons)
    cut = F.lit(as_of)
    keep = (F.col("pay_date") >= cut) if inclusive else (F.col("pay_date") > cut)
    return flat.filter(keep).select("isin", "pay_date", "pay_val", "month_end")


def normalize_cashflows(domestic: DataFrame, as_of: dt.date) -> DataFrame:
    """Remaining payments, one row per bond and future date, with register fields.

    Columns ``isin, pay_date, pay_val, month_end, currency, nominal, cptype``.
    The date cut is applied inside each bond's array, before exploding.
    """
    bonds = domestic.select(
        "isin",
        F.col("val_code").alias("currency"),
        "nominal",
        "cptype",
        remaining(consolidated_payments_col(F.col("payments")), as_of).alias("payments"),
    )
    return flatten_payments(bonds, "currency", "nominal", "cptype").select(
        "isin", "pay_date", "pay_val", "month_end", "currency", "nominal", "cptype"
    )


def bond_profitability(normalized: DataFrame) -> DataFrame:
    """Remaining payments against par, repeated on each of the bond's rows.

    ``sum_pay_val`` sums the bond's remaining ``pay_val`` in its own currency;
    ``profitability = (sum_pay_val - nominal) / nominal * 100`` (not annualised).
    The window is per bond, so a partition holds one bond's remaining
    payment dates: bounded by its schedule, never by data volume.
    """
    w = Window.partitionBy("isin")
    s = F.sum("pay_val").over(w).cast(SUM_PAY_VAL)
    return normalized.filter(F.col("isin").isNotNull()).select(
        "isin",
        "pay_date",
        "pay_val",
        "nominal",
        s.alias("sum_pay_val"),
        pct_ratio(s - F.col("nominal"), F.col("nominal")).alias("profitability"),
    )


def market_cashflows(domestic: DataFrame, rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Every domestic bond's remaining payments with FX rate and profitability.

    Columns ``isin, pay_date, pay_val, month_end, maturity_date, currency,
    cptype, nominal, exchange_rate, sum_pay_val, profitability, type``.
    Per-bond totals are taken from the array before exploding, so the whole
    table is built with one scan of the (small) current register and a
    broadcast of the rate table.
    """
    from cashladder.operators.fx import attach_fx

    bonds = domestic.select(
        "isin",
        iso_date("pgs_date").alias("maturity_date"),
        F.col("val_code").alias("currency"),
        "cptype",
        "nominal",
        F.col("cpdescr").alias("type"),
        remaining(consolidated_payments_col(F.col("payments")), as_of).alias("payments"),
    ).withColumn("sum_pay_val", sum_pay_val(F.col("payments")))
    flat = flatten_payments(bonds, "maturity_date", "currency", "cptype", "nominal", "type", "sum_pay_val")
    flat = flat.withColumn(
        "profitability", pct_ratio(F.col("sum_pay_val") - F.col("nominal"), F.col("nominal"))
    )
    return attach_fx(flat, rates).select(
        "isin",
        "pay_date",
        "pay_val",
        "month_end",
        "maturity_date",
        "currency",
        "cptype",
        "nominal",
        "exchange_rate",
        "sum_pay_val",
        "profitability",
        "type",
    )


def peak_payment(flows: DataFrame) -> DataFrame:
    """Each live bond's largest remaining payment; ties go to the latest date.

    An aggregate (``max_by``) per bond with map-side partial aggregation.
    """
    cols = ["pay_date", "pay_val", "month_end", "currency", "exchange_rate", "profitability"]
    agg = flows.groupBy("isin").agg(F.max_by(F.struct(*cols), F.struct("pay_val", "pay_date")).alias("p"))
    return agg.select("isin", *[F.col("p")[c].alias(c) for c in cols])


def unit_value(pay_val: Column, rate: Column) -> Column:
    """Hryvnia value of one bond's payment; unrated or NULL payments count as 0."""
    return F.coalesce((pay_val * rate).cast(AMOUNT), F.lit(0).cast(AMOUNT))


def bond_summary(flows: DataFrame) -> DataFrame:
    """Per live bond: currency, type, rate, last payment date, flow count and
    the hryvnia value of everything one bond still pays.

    Lets position-level reports value a lot with one broadcast lookup instead
    of expanding every lot into its payment rows.
    """
    return flows.groupBy("isin").agg(
        F.first("currency").alias("currency"),
        F.first("type").alias("type"),
        F.first("exchange_rate").alias("exchange_rate"),
        F.max("pay_date").alias("final_pay_date"),
        F.count(F.lit(1)).alias("flows"),
        F.sum(unit_value(F.col("pay_val"), F.col("exchange_rate"))).cast(AMOUNT).alias("unit_value"),
    )


def bond_months(flows: DataFrame) -> DataFrame:
    """Per live bond and month: the hryvnia value one bond pays in that month."""
    return flows.groupBy("isin", "month_end").agg(
        F.first("currency").alias("currency"),
        F.count(F.lit(1)).alias("flows"),
        F.sum(unit_value(F.col("pay_val"), F.col("exchange_rate"))).cast(AMOUNT).alias("unit_value"),
    )
