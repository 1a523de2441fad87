"""Offers read from auction notices and their valuation against the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashladder.schemas import DOMESTIC_ISIN_PREFIX

ISIN_PATTERN = DOMESTIC_ISIN_PREFIX + "[A-Z0-9]{6}"


def offer_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Paragraphs mentioning the domestic ISIN prefix (case-sensitive)."""
    return paragraphs.filter(F.col("error").isNull() & F.col("text").contains(DOMESTIC_ISIN_PREFIX))


def auction_offer_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Offers as whole paragraphs, untrimmed and not de-duplicated (compatibility form).

    The window is per auction and holds its offer paragraphs only.
    """
    w = Window.partitionBy("auction_id").orderBy("para_no")
    return offer_paragraphs(paragraphs).select(
        "auction_id", F.row_number().over(w).cast("int").alias("offer_pos"), F.col("text").alias("isin")
    )


def auction_offers(paragraphs: DataFrame) -> DataFrame:
    """Offered ISINs per auction, one per code, numbered by first mention.

    Every ``UA4000`` + six ``[A-Z0-9]`` substring of an offer paragraph is a
    code; ``raw_text`` is the first paragraph that mentions it.  Codes unknown
    to the register are kept.
    """
    found = offer_paragraphs(paragraphs).select(
        "auction_id",
        "para_no",
        "text",
        F.posexplode(F.regexp_extract_all("text", F.lit(ISIN_PATTERN), 0)).alias("pos", "isin"),
    )
    first = found.groupBy("auction_id", "isin").agg(F.min(F.struct("para_no", "pos", "text")).alias("f"))
    w = Window.partitionBy("auction_id").orderBy("f.para_no", "f.pos")
    return first.select(
        "auction_id",
        F.row_number().over(w).cast("int").alias("offer_pos"),
        "isin",
        F.col("f.text").alias("raw_text"),
    )


def auction_cashflows(offers: DataFrame, market_flows: DataFrame) -> DataFrame:
    """Each offer with its bond's remaining flows; an unknown offer keeps one empty row."""
    m = market_flows.select("isin", "pay_date", "pay_val", "month_end", "currency", "exchange_rate")
    return offers.select("auction_id", "offer_pos", "isin").join(m, "isin", "left").select(
        "auction_id", "offer_pos", "isin", "pay_date", "pay_val", "month_end", "currency", "exchange_rate"
    )


def auction_offer_coverage(offers: DataFrame, current: DataFrame, market_flows: DataFrame) -> DataFrame:
    """Per auction: offers, those in the register, those still paying and those rated."""
    codes = current.select(F.col("cpcode").alias("isin")).distinct().withColumn("__reg", F.lit(True))
    live = market_flows.groupBy("isin").agg(
        F.lit(True).alias("__live"), F.bool_or(F.col("exchange_rate").isNotNull()).alias("__rated")
    )
    o = DataFrame.join(offers.select("auction_id", "isin"), codes, ["isin"], "left")
    o = DataFrame.join(o, live, ["isin"], "left")
    return o.groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(F.col("__reg").isNotNull()).alias("in_register"),
        F.count_if(F.col("__live").isNotNull()).alias("live"),
        F.count_if(F.coalesce(F.col("__rated"), F.lit(False))).alias("rated"),
    )


def auction_offer_history(offers: DataFrame, pages: DataFrame, current: DataFrame) -> DataFrame:
    """Per offered ISIN: how many auctions offered it and over which dates.

    Auction dates come from the first ``dd.MM.yyyy`` in each page's date
    text (NULL when the page is missing or unreadable).  A bond offered at
    many auctions is an issue being reopened.
    """
    dates = pages.select(
        "auction_id",
        F.try_to_date(F.regexp_extract("auction_date_text", r"(\d{2}\.\d{2}\.\d{4})", 1), "dd.MM.yyyy").alias("d"),
    )
    codes = current.select(F.col("cpcode").alias("isin")).distinct().withColumn("__reg", F.lit(True))
    o = offers.select("auction_id", "isin").join(dates, "auction_id", "left")
    o = DataFrame.join(o, codes, ["isin"], "left")
    return o.groupBy("isin").agg(
        F.count_distinct("auction_id").alias("auctions"),
        F.min("d").alias("first_offered"),
        F.max("d").alias("last_offered"),
        F.bool_or(F.col("__reg").isNotNull()).alias("in_register"),
    )
