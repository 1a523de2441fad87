"""The securities register: current snapshot, quality reports and change log.

The register is the market side of every valuation.  It holds one row per bond
per download, so it grows with the number of downloads but stays bounded by
the bond universe once reduced to the current snapshot.  Reductions use
aggregates (``max_by``) with map-side partial aggregation rather than windows,
so even a bond downloaded many times never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashladder.functions import iso_date
from cashladder.schemas import BOND_REGISTER, EXTERNAL_CLASS

REGISTER_COLUMNS = [f.name for f in BOND_REGISTER.fields]


def latest_rows(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Rows that tie on the whole order tuple are interchangeable for callers.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("__row")
    )
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in others])


def current_register(register: DataFrame) -> DataFrame:
    """Latest download of every bond (ties: more bonds placed); NULL codes dropped."""
    return latest_rows(
        register.filter(F.col("cpcode").isNotNull()), ["cpcode"], ["fetched_at", "total_bonds"]
    ).select(*REGISTER_COLUMNS)


def register_snapshot(register: DataFrame) -> DataFrame:
    """Current register plus when each bond was first seen and how often it was downloaded.

    One aggregate per bond: the latest row, the first download time and the
    number of distinct download times.
    """
    others = [c for c in REGISTER_COLUMNS if c != "cpcode"]
    agg = register.filter(F.col("cpcode").isNotNull()).groupBy("cpcode").agg(
        F.max_by(F.struct(*others), F.struct("fetched_at", "total_bonds")).alias("__row"),
        F.min("fetched_at").alias("first_seen_at"),
        F.count_distinct("fetched_at").alias("downloads"),
    )
    return agg.select(
        "cpcode", *[F.col("__row")[c].alias(c) for c in others], "first_seen_at", "downloads"
    )


def domestic_securities(current: DataFrame) -> DataFrame:
    """Current bonds without external (OZDP) issues; a missing class is kept."""
    return current.filter(~F.col("cptype").eqNullSafe(F.lit(EXTERNAL_CLASS))).withColumnRenamed("cpcode", "isin")


def security_catalog(domestic: DataFrame) -> DataFrame:
    """Every domestic ISIN a user can look up, live or redeemed."""
    return domestic.select("isin")


def register_quarantine(register: DataFrame) -> DataFrame:
    """Register rows that cannot be valued, one row per (cpcode, fetched_at, reason).

    Several reasons can hold for one row; exact repeats and NULL-code rows of
    the same download collapse to one row per reason.
    """
    bad_date = F.exists(
        F.col("payments"),
        lambda p: p["pay_date"].isNull() | iso_date(p["pay_date"]).isNull(),
    )
    bad_value = F.exists(F.col("payments"), lambda p: p["pay_val"].isNull())
    reasons = F.array(
        F.when(F.col("cpcode").isNull(), F.lit("null_isin")),
        F.when(F.col("payments").isNull() | (F.size("payments") == 0), F.lit("no_payments")),
        F.when(F.coalesce(bad_date, F.lit(False)), F.lit("bad_payment_date")),
        F.when(F.coalesce(bad_value, F.lit(False)), F.lit("bad_payment_value")),
        F.when(iso_date("pgs_date").isNull(), F.lit("bad_maturity")),
        F.when(F.col("nominal").isNull() | (F.col("nominal") == 0), F.lit("no_par")),
    )
    return (
        register.select("cpcode", "fetched_at", F.explode(F.array_compact(reasons)).alias("reason"))
        .distinct()
    )


# Columns compared between consecutive downloads, in register order.
_CHANGE_COLUMNS = [c for c in REGISTER_COLUMNS if c not in ("cpcode", "fetched_at")]



def register_change_log(register: DataFrame) -> DataFrame:
    """Column-level changes of each bond between consecutive downloads.

    Per bond, distinct download times are ordered (repeats collapse; two
    different rows at one time resolve as in the current snapshot) and each
    pair of neighbours yields one row per column whose value differs, NULL
    against a value included.  Payments compare as whole ordered lists and
    show no text.  The window is per bond and bounded by its number of
    downloads.
    """
    from pyspark.sql import Window

    per_download = latest_rows(
        register.filter(F.col("cpcode").isNotNull()), ["cpcode", "fetched_at"], ["total_bonds"]
    )
    w = Window.partitionBy("cpcode").orderBy("fetched_at")
    lagged = per_download.select(
        "cpcode",
        "fetched_at",
        F.lag("fetched_at").over(w).alias("prev_fetched_at"),
        *[F.col(c) for c in _CHANGE_COLUMNS],
        *[F.lag(c).over(w).alias(f"__prev_{c}") for c in _CHANGE_COLUMNS],
    ).filter(F.col("prev_fetched_at").isNotNull())
    changes = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"__prev_{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    _old_new(f"__prev_{c}", c).alias("old_value"),
                    _old_new(c, c).alias("new_value"),
                ),
            )
            for c in _CHANGE_COLUMNS
        ]
    )
    return lagged.select(
        "cpcode", "prev_fetched_at", "fetched_at", F.explode(F.array_compact(changes)).alias("ch")
    ).select("cpcode", "prev_fetched_at", "fetched_at", "ch.column_name", "ch.old_value", "ch.new_value")


def _old_new(src: str, kind: str):
    if kind == "payments":
        return F.lit(None).cast("string")
    if kind == "nominal":
        return F.col(src).cast("decimal(38,2)").cast("string")
    return F.col(src).cast("string")


def register_state(register: DataFrame) -> DataFrame:
    """Mergeable per-bond state: latest row, first-seen time and the set of download times."""
    others = [c for c in REGISTER_COLUMNS if c != "cpcode"]
    agg = register.filter(F.col("cpcode").isNotNull()).groupBy("cpcode").agg(
        F.max_by(F.struct(*others), F.struct("fetched_at", "total_bonds")).alias("__row"),
        F.min("fetched_at").alias("first_seen_at"),
        F.collect_set("fetched_at").alias("download_times"),
    )
    return agg.select("cpcode", *[F.col("__row")[c].alias(c) for c in others], "first_seen_at", "download_times")


def merge_register_states(states: DataFrame) -> DataFrame:
    """Combine states of the same bond (associative and idempotent)."""
    others = [c for c in REGISTER_COLUMNS if c != "cpcode"]
    agg = states.groupBy("cpcode").agg(
        F.max_by(F.struct(*others), F.struct("fetched_at", "total_bonds")).alias("__row"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.array_distinct(F.flatten(F.collect_list("download_times"))).alias("download_times"),
    )
    return agg.select("cpcode", *[F.col("__row")[c].alias(c) for c in others], "first_seen_at", "download_times")


def state_as_snapshot(states: DataFrame) -> DataFrame:
    """The snapshot view of a state table: download times become a count."""
    return states.withColumn("downloads", F.size("download_times").cast("bigint")).drop("download_times")
