"""Holdings valued against the market: flows, positions and data-quality checks.

Holdings are the large, skewed side (one bond can carry a third of all lots;
portfolios range from one lot to tens of thousands).  The pattern throughout:

* de-duplicate lots once, on ``lot_id`` (uniformly distributed);
* join to the market side by broadcast where it has a row per bond, else with
  plain joins, whose hot keys adaptive execution splits;
* aggregate with map-side partial aggregation before any shuffle.

Reports that only need per-position totals join lots to a one-row-per-bond
summary instead of expanding each lot into its payment rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.operators.cashflows import AMOUNT

LOT_COLUMNS = ["portfolio_id", "lot_id", "row_no", "isin", "quantity", "expenditure", "tax"]
#: What a lot's income depends on.
INCOME_COLUMNS = ("portfolio_id", "lot_id", "isin", "quantity")
FLOW_FROM_MARKET = ["pay_date", "pay_val", "month_end", "type", "currency", "exchange_rate"]

#: Tasks that share the lots which one task reads from the stored table.
TASKS_PER_SCAN = 8


def lot_tasks(holding_lots: DataFrame) -> int:
    """Number of tasks for work on all lots: grows with the stored table, and at least the session's shuffle partitions.

    Spark reads tables in parts of bounded size, whose number is known before any job runs.
    """
    shuffled = int(holding_lots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffled, TASKS_PER_SCAN * holding_lots.rdd.getNumPartitions())


def distinct_lots(
    holding_lots: DataFrame, columns: tuple[str, ...] = tuple(LOT_COLUMNS), by: str = "lot_id", bonds: DataFrame | None = None
) -> DataFrame:
    """One row per ``lot_id``.

    Rows sharing a lot id are exact copies, so a plain ``distinct`` over the
    lot columns is the same as keeping one row per lot id, and it runs as a
    hash aggregate (no sort).  Copies are rare, so map-side combining would
    save almost no shuffle volume: the lots are hash-partitioned on
    ``lot_id`` first and de-duplicated after the exchange, in as many tasks
    as the lots need.  ``columns`` must include ``lot_id``.

    ``by="portfolio_id"`` keeps the lots of a portfolio together instead, so
    that sums per portfolio need no further shuffle.  ``bonds`` (``isin``)
    limits the result to lots of those bonds before any shuffle.
    """
    lots = holding_lots if bonds is None else holding_lots.join(F.broadcast(bonds.select("isin")), "isin", "left_semi")
    return lots.select(*columns).repartition(lot_tasks(holding_lots), by).distinct()


def flow_value(pay_val, quantity, rate):
    """``pay_val * quantity * rate`` in hryvnia, NULL when any factor is NULL."""
    return (pay_val * quantity).cast("decimal(38,2)").__mul__(rate).cast(AMOUNT)


def portfolio_cashflows(lots: DataFrame, market: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every lot joined to its bond's remaining payments, valued in hryvnia.

    A left join on the ISIN exactly as typed (NULL matches nothing): a lot
    with no live bond keeps one row with NULL payment columns.  The bonds are
    broadcast, each with its list of payments, so that lots stay where they are.
    ``total_pay_val = pay_val * quantity * exchange_rate``.
    """
    of_bond = ["type", "currency", "exchange_rate"]
    payments = F.collect_list(F.struct(*[c for c in FLOW_FROM_MARKET if c not in of_bond])).alias("__payments")
    bonds = market.groupBy("isin", *of_bond).agg(payments)
    joined = DataFrame.join(lots.select(*LOT_COLUMNS, *carry), F.broadcast(bonds), ["isin"], "left")
    return joined.select(*LOT_COLUMNS, *carry, *of_bond, F.inline_outer("__payments")).select(
        *LOT_COLUMNS,
        *FLOW_FROM_MARKET,
        *carry,
        flow_value(F.col("pay_val"), F.col("quantity"), F.col("exchange_rate")).alias("total_pay_val"),
    )


def split_active_redeemed(flows: DataFrame) -> DataFrame:
    """Flag flows of lots with nothing left to receive (``pay_date`` NULL)."""
    return flows.withColumn("is_redeemed", F.col("pay_date").isNull())


def position_values(lots: DataFrame, summary: DataFrame) -> DataFrame:
    """Lots or positions joined to the one-row-per-bond summary, which is broadcast (left join)."""
    s = summary.select(
        "isin", "currency", "type", "exchange_rate", "final_pay_date", "flows", "unit_value"
    )
    return DataFrame.join(lots, F.broadcast(s), ["isin"], "left")


def lot_expected_return():
    return F.coalesce((F.col("quantity") * F.col("unit_value")).cast(AMOUNT), F.lit(0).cast(AMOUNT))


def portfolio_positions(lots: DataFrame, summary: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (portfolio, ISIN, tax rate): summed lots, expected return, final date.

    ``expected_return`` is what the position will still receive in hryvnia
    (unrated currencies count 0); ``is_redeemed`` marks positions with no
    remaining payment.  NULL ISIN and NULL tax form their own groups.
    Lots are added up first, in ``tasks`` tasks if given, and each position
    is then valued against the bond summary.
    """
    keys = ["portfolio_id", "isin", "tax"]
    held = (lots.repartition(tasks, *keys) if tasks else lots).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum("quantity").alias("quantity"),
        F.sum("expenditure").cast("decimal(28,2)").alias("expenditure"),
    )
    return position_values(held, summary).select(
        *keys, "lots", "quantity", "expenditure",
        lot_expected_return().alias("expected_return"),
        "final_pay_date",
        F.col("final_pay_date").isNull().alias("is_redeemed"),
        "currency", "type", "exchange_rate",
        (F.coalesce("flows", F.lit(0)) * F.col("lots")).alias("flows"),
    )


def expected_return(lots: DataFrame, summary: DataFrame, market: DataFrame) -> DataFrame:
    """Each flow row with the total its (portfolio, ISIN) will still receive.

    The per-position total is computed at the lot grain, attached to each
    lot, and only then are lots expanded to flows, so the join back happens
    on the small lot table rather than on the flow table.
    """
    per_position = (
        position_values(lots, summary)
        .groupBy("portfolio_id", "isin")
        .agg(F.sum(lot_expected_return()).cast(AMOUNT).alias("expected_return"))
    )
    lots_with_total = lots.join(
        per_position.withColumnRenamed("isin", "__isin"),
        (lots["portfolio_id"] == per_position["portfolio_id"]) & lots["isin"].eqNullSafe(F.col("__isin")),
        "left",
    ).drop(per_position["portfolio_id"]).drop("__isin")
    flows = portfolio_cashflows(lots_with_total, market, carry=("expected_return",))
    return flows.select(
        "portfolio_id", "lot_id", "isin", "pay_date", F.coalesce("expected_return", F.lit(0).cast(AMOUNT)).alias("expected_return")
    )


def duplicate_lots(holding_lots: DataFrame) -> DataFrame:
    """Lots delivered more than once, with their number of copies."""
    return (
        holding_lots.groupBy("lot_id")
        .agg(F.first("portfolio_id").alias("portfolio_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def register_codes(current: DataFrame) -> DataFrame:
    """Distinct ISINs of the current register (all classes)."""
    return current.select(F.col("cpcode").alias("__code")).distinct()


def lot_problems(lots: DataFrame, current: DataFrame) -> DataFrame:
    """Lots that would be valued wrongly or not at all, one row per lot and problem."""
    codes = register_codes(current).withColumn("__known", F.lit(True))
    flagged = DataFrame.join(
        lots.withColumn("__code", F.col("isin")), codes, ["__code"], "left"
    )
    problems = F.array(
        F.when(F.col("isin").isNull(), F.lit("null_isin")),
        F.when(F.col("isin").isNotNull() & F.col("__known").isNull(), F.lit("unknown_isin")),
        F.when(F.col("quantity") <= 0, F.lit("nonpositive_quantity")),
        F.when(F.col("expenditure").isNull() | (F.col("expenditure") <= 0), F.lit("bad_cost")),
        F.when(F.col("tax").isNull(), F.lit("null_tax")),
        F.when((F.col("tax") < 0) | (F.col("tax") > 1), F.lit("tax_out_of_range")),
    )
    return flagged.select("lot_id", "portfolio_id", F.explode(F.array_compact(problems)).alias("problem"))


def unknown_isin_lots(lots: DataFrame, current: DataFrame) -> DataFrame:
    """Lots whose ISIN is not a register code as typed, with a cleaned-up suggestion.

    The suggestion is the register code equal to the ISIN trimmed of blanks
    and upper-cased.
    """
    codes = register_codes(current)
    exact = codes.withColumn("__exact", F.lit(True))
    unmatched = DataFrame.join(
        lots.withColumn("__code", F.col("isin")), exact, ["__code"], "left"
    ).filter(F.col("__exact").isNull())
    hint = codes.withColumn("suggested_isin", F.col("__code"))
    suggested = DataFrame.join(
        unmatched.withColumn("__code", F.upper(F.trim(F.col("isin")))),
        hint,
        ["__code"],
        "left",
    )
    return suggested.select("lot_id", "portfolio_id", "isin", "suggested_isin")
