"""Finding the bond that a mistyped ISIN means.

Two codes that differ by one typing error become equal when the right
character is left out of one or both.  So every unknown code and every register
code is listed with each of its characters left out, equal lists meet in an
ordinary join, and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(code: str, longest: Column | None = None) -> Column:
    """The code itself and the code without each of its characters."""
    c = F.col(code)
    places = F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1)))
    without = F.array_distinct(F.concat(F.array(c), F.transform(places, lambda i: F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1)))))
    return without if longest is None else F.when(F.length(c) <= longest + 1, without)


def _one_swap(a: Column, b: Column) -> Column:
    """Whether ``b`` is ``a`` with two neighbouring characters swapped."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2))
    return (F.length(a) == F.length(b)) & F.exists(places, lambda i: swapped(i) == b)


def repair_isins(lots: DataFrame, register_codes: DataFrame) -> DataFrame:
    """One row per lot whose ISIN is missing or not exactly a register code, with the code it means.

    ``outcome``: ``format`` (only blanks around it or lower case), ``typo`` (one register code is one typing error
    away), ``ambiguous`` (several are), ``unknown`` (none is) or ``missing``.  ``candidates`` counts the codes.
    ``lots`` holds each lot once; ``register_codes`` has the column ``code``.  Each distinct spelling is looked up once,
    however many lots share it.
    """
    codes = register_codes.where("code is not null").select("code").distinct()
    strange = lots.select("isin").where("isin is not null").distinct().join(codes.select(F.col("code").alias("isin")), "isin", "left_anti")
    strange = strange.withColumn("typed", F.upper(F.trim("isin")))
    formatted = strange.join(codes, F.col("typed") == F.col("code"), "left").select("isin", "typed", "code")

    typed = formatted.where("code is null").select("typed").distinct()
    longest = codes.agg(F.max(F.length("code"))).scalar()
    near = (
        typed.select("typed", F.explode(_shortened("typed", longest)).alias("part"))
        .join(codes.select("code", F.explode(_shortened("code")).alias("part")), "part")
        .select("typed", "code").distinct()
        .where((F.levenshtein("typed", "code") <= 1) | _one_swap(F.col("typed"), F.col("code")))
        .groupBy("typed").agg(F.count("*").alias("found"), F.min("code").alias("near"))
    )
    spellings = formatted.join(near, "typed", "left").select(
        "isin",
        F.when(F.col("code").isNotNull(), F.col("code")).when(F.col("found") == 1, F.col("near")).alias("repaired_isin"),
        F.when(F.col("code").isNotNull(), F.lit(1)).otherwise(F.coalesce("found", F.lit(0))).cast("long").alias("candidates"),
        F.when(F.col("code").isNotNull(), "format").when(F.col("found") == 1, "typo").when(F.col("found") > 1, "ambiguous").otherwise("unknown").alias("outcome"),
    )
    report = lots.select("lot_id", "portfolio_id", "isin")
    missing = report.where("isin is null").select("*", F.lit(None).cast("string").alias("repaired_isin"), F.lit(0).cast("long").alias("candidates"), F.lit("missing").alias("outcome"))
    return report.join(spellings, "isin").select(missing.columns).unionByName(missing)


def repaired_lots(lots: DataFrame, report: DataFrame) -> DataFrame:
    """``lots`` with the ISINs that could be repaired; all else unchanged."""
    found = report.where("repaired_isin is not null").select("lot_id", "repaired_isin")
    return lots.join(found, "lot_id", "left").withColumn("isin", F.coalesce("repaired_isin", "isin")).select(lots.columns)
