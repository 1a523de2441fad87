"""Auction queries and the auction ingest job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashladder.config import DEFAULT_AS_OF, DEFAULT_BASE_URL
from cashladder.operators import auctions as A
from cashladder.plans.context import Market, as_date
from cashladder.plans.output import write_table
from cashladder.session import checkpoint_root, work_dir
from cashladder.sources import notices as N
from cashladder.sources.tables import InputTables


class Auctions:
    """Pages and notices of one folder, parsed once per job."""

    def __init__(self, tables: InputTables, base_url: str = DEFAULT_BASE_URL):
        self.tables = tables
        self.base_url = base_url

    @cached_property
    def pages(self) -> DataFrame:
        return N.extract_auction_notices(self.tables.auction_pages, self.base_url)

    @cached_property
    def paragraphs(self) -> DataFrame:
        """Paragraph table, persisted: offers and error reports both read it."""
        return N.extract_notice_paragraphs(self.tables.auction_notices)

    @cached_property
    def offers(self) -> DataFrame:
        return A.auction_offers(self.paragraphs)


def auctions(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> Auctions:
    return Auctions(InputTables(spark, data_dir), base_url)


def extract_auction_notices(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per auction: date text and notice link from the latest saved page."""
    return auctions(spark, data_dir, base_url).pages


def extract_notice_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty paragraphs of each notice document, or its error."""
    return auctions(spark, data_dir).paragraphs


def auction_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered ISINs per auction, one per code, by first mention."""
    return auctions(spark, data_dir).offers


def auction_offer_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer paragraphs as whole texts (compatibility form)."""
    return A.auction_offer_paragraphs(auctions(spark, data_dir).paragraphs)


def auction_ingest(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Run the auction job; returns the stored offers with their auction's date text (NULL when its page failed)."""
    return run_auction_ingest(spark, data_dir, work_dir(spark, "auctions"), base_url)


def _ingest_rows(offers: DataFrame, pages: DataFrame) -> DataFrame:
    dates = pages.select("auction_id", F.when(F.col("error").isNull(), F.col("auction_date_text")).alias("auction_date_text"))
    return offers.join(dates, "auction_id", "left").select("auction_id", "offer_pos", "isin", "auction_date_text")


def auction_cashflows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each offer with its bond's remaining flows (unknown offers keep one empty row)."""
    t = InputTables(spark, data_dir)
    m = Market(t, as_date(as_of))
    return A.auction_cashflows(Auctions(t).offers, m.flows)


def auction_offer_coverage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per auction: how many offers the market data can value."""
    t = InputTables(spark, data_dir)
    m = Market(t, as_date(as_of))
    return A.auction_offer_coverage(Auctions(t).offers, m.current, m.flows)


def run_auction_ingest(spark: SparkSession, data_dir: str, out_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Auction job: write the auction list, the offers and per-document errors.

    A bad page or document becomes an error row; it never fails the job.
    """
    checkpoint_root(spark)
    a = auctions(spark, data_dir, base_url)
    paragraphs = a.paragraphs.checkpoint(eager=True)
    pages = a.pages.checkpoint(eager=True)
    offers = A.auction_offers(paragraphs)
    stored_pages = write_table(pages, f"{out_dir}/auctions")
    stored_offers = write_table(offers, f"{out_dir}/offers")
    doc_errors = paragraphs.filter(F.col("error").isNotNull()).select(
        "auction_id", F.lit("notice").alias("source"), "error"
    )
    no_offers = paragraphs.filter(F.col("error").isNull()).select("auction_id").distinct().join(
        offers.select("auction_id").distinct(), "auction_id", "left_anti"
    ).select("auction_id", F.lit("notice").alias("source"), F.lit("no_offers").alias("error"))
    page_errors = pages.filter(F.col("error").isNotNull()).select("auction_id", F.lit("page").alias("source"), "error")
    write_table(doc_errors.unionByName(no_offers).unionByName(page_errors), f"{out_dir}/errors")
    return _ingest_rows(stored_offers, stored_pages)


def auction_offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offered ISIN: number of auctions offering it, first and last offer date."""
    from cashladder.operators.register import current_register

    t = InputTables(spark, data_dir)
    a = Auctions(t)
    return A.auction_offer_history(a.offers, a.pages, current_register(t.bond_register))
