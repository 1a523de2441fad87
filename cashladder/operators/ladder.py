"""Monthly income: per-month totals, the gap-free ladder and its statistics.

A ladder is built per key (portfolio, or scenario) from its monthly totals,
which are already aggregated, so one key holds at most one value per calendar
month: grouping by the key after the monthly aggregate is bounded by the
payment calendar (a few hundred months), never by the number of lots.  One
such aggregate yields the ladder, its statistics and its weakest months
without further shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.functions import month_start_sequence
from cashladder.functions.columns import dense_by_month, month_index
from cashladder.operators.cashflows import AMOUNT

LADDER_ENTRY = "struct<month_end:date,total_pay_val:decimal(38,6)>"


def monthly_totals(flows: DataFrame, keys: list[str], value_col: str = "total_pay_val") -> DataFrame:
    """Sum per key and month over rows with a month; NULL amounts count as 0."""
    return (
        flows.filter(F.col("month_end").isNotNull())
        .groupBy(*keys, "month_end")
        .agg(F.sum(F.coalesce(F.col(value_col), F.lit(0).cast(AMOUNT))).cast(AMOUNT).alias("total_pay_val"))
    )


def monthly_payments(lots: DataFrame, months: DataFrame) -> DataFrame:
    """What each portfolio receives per calendar month, in hryvnia.

    Lots meet the per-bond monthly values, which are broadcast so that lots
    stay where they are, and are summed per (portfolio, month); equal to summing every flow row's
    ``pay_val * quantity * rate`` with unrated flows as 0.
    """
    m = months.select("isin", "month_end", "unit_value")
    joined = DataFrame.join(
        lots.select("portfolio_id", "isin", "quantity"),
        F.broadcast(m),
        ["isin"],
        "inner",
    )
    return joined.groupBy("portfolio_id", "month_end").agg(
        F.sum((F.col("quantity") * F.col("unit_value")).cast(AMOUNT)).cast(AMOUNT).alias("total_pay_val")
    )


def ladder_frame(monthly: DataFrame, keys: list[str], pad_months: int = 1) -> DataFrame:
    """One row per key with its gap-free ladder and statistics.

    Columns: keys, ``ladder`` (array of month_end/total_pay_val from the first
    month to ``pad_months`` past the last, gaps 0), ``months``, ``total``,
    ``mean_pay_val``, ``first_month``, ``last_month`` (padding included).
    The month values are laid out densely in one pass over the key's
    (bounded) monthly entries.
    """
    zero = F.lit(0).cast(AMOUNT)
    per_key = monthly.groupBy(*keys).agg(
        F.min("month_end").alias("first_month"),
        F.last_day(F.add_months(F.max("month_end"), pad_months)).alias("last_month"),
        F.collect_list(F.struct("month_end", F.col("total_pay_val").alias("value"))).alias("__entries"),
        F.sum("total_pay_val").cast(AMOUNT).alias("total"),
    )
    framed = (
        per_key.withColumn("months", (month_index("last_month", "first_month") + 1).cast("bigint"))
        .withColumn("__values", dense_by_month("__entries", "first_month", F.col("months").cast("int"), zero))
        .withColumn("__calendar", month_start_sequence(F.col("first_month"), F.col("last_month")))
    )
    # arrays_zip evaluates each array once; a lambda indexing into a column
    # would let the optimizer inline (and re-evaluate) the array per month.
    ladder = F.arrays_zip(F.col("__calendar"), F.col("__values")).cast(f"array<{LADDER_ENTRY}>")
    return framed.select(
        *keys,
        ladder.alias("ladder"),
        "months",
        "total",
        (F.col("total").cast("double") / F.col("months")).alias("mean_pay_val"),
        "first_month",
        "last_month",
    )


def monthly_ladder(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Ladder rows: one per key and month, gaps filled with 0."""
    return frame.select(*keys, F.inline("ladder"))


def ladder_stats(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: number of ladder months, total, mean, first and last month."""
    return frame.select(*keys, "months", "total", "mean_pay_val", "first_month", "last_month")


def weakest_months(frame: DataFrame, keys: list[str], k: int = 3) -> DataFrame:
    """The ``k`` lowest ladder months per key (ties: earlier month), with shortfall to the mean.

    Sorted inside each key's ladder array: no shuffle beyond the frame's.
    """
    ordered = F.slice(
        F.sort_array(F.transform("ladder", lambda e: F.struct(e["total_pay_val"].alias("t"), e["month_end"].alias("m")))),
        1,
        k,
    )
    return frame.select(*keys, "mean_pay_val", F.posexplode(ordered).alias("pos", "e")).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.m").alias("month_end"),
        F.col("e.t").alias("total_pay_val"),
        (F.col("mean_pay_val") - F.col("e.t").cast("double")).alias("shortfall"),
    )


def annual_receipts(monthly: DataFrame) -> DataFrame:
    """Per portfolio and calendar year: income still to come and its number of paying months."""
    return monthly.groupBy("portfolio_id", F.year("month_end").alias("year")).agg(
        F.sum("total_pay_val").cast(AMOUNT).alias("total_pay_val"),
        F.count(F.lit(1)).alias("months"),
    )
