"""Portfolio income queries: monthly totals, ladders and their statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashladder.config import DEFAULT_AS_OF
from cashladder.operators import ladder as L
from cashladder.operators.holdings import INCOME_COLUMNS
from cashladder.plans.context import Book, Market, as_date
from cashladder.sources.tables import InputTables


def book(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> Book:
    return Book.by_portfolio(Market(InputTables(spark, data_dir), as_date(as_of)), INCOME_COLUMNS)


def monthly_payments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each portfolio receives per calendar month, in hryvnia."""
    return book(spark, data_dir, as_of).monthly.select("portfolio_id", "month_end", "total_pay_val")


def monthly_ladder(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gap-free monthly income per portfolio, first receipt month to one month past the last."""
    return book(spark, data_dir, as_of).ladder.select("portfolio_id", "month_end", "total_pay_val")


def ladder_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per portfolio: ladder months, total, mean, first and last month (padding included)."""
    return book(spark, data_dir, as_of).stats


def annual_receipts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per portfolio and calendar year: income still to come."""
    return L.annual_receipts(book(spark, data_dir, as_of).monthly)


def portfolio_weakest_months(spark: SparkSession, data_dir: str, k: int = 3, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each portfolio's ``k`` weakest ladder months with their shortfall to the mean."""
    return L.weakest_months(book(spark, data_dir, as_of).frame, ["portfolio_id"], k)
