"""Quote queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import quotes
from barsmith.sources.market import Market

_AS_OF = "2024-12-18 21:30"


def quote_snapshot(spark: SparkSession, folder: str, as_of: str = _AS_OF) -> DataFrame:
    """Return each instrument's last price, last trade time, daily volume and metadata."""
    market = Market(spark, folder)
    return quotes.quote_snapshot(
        market.ticks, market.sessions, market.instruments, as_of
    )


def quote_change(spark: SparkSession, folder: str, as_of: str = _AS_OF) -> DataFrame:
    """Return each symbol's change from previous close, extended-hours price and session phase."""
    market = Market(spark, folder)
    return quotes.quote_change(market.ticks, market.sessions, as_of)


def full_quote(spark: SparkSession, folder: str, as_of: str = _AS_OF) -> DataFrame:
    """Return all 23 quote fields for each instrument at ``as_of``."""
    return quotes.full_quote(Market(spark, folder), as_of)


def quote_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last regular-hours trade for each request's symbol as of request time."""
    market = Market(spark, folder)
    return quotes.quote_at_request(market.requests, market.ticks, market.sessions)


def quotes_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest quote from the feed's update messages."""
    return quotes.quotes_from_messages(Market(spark, folder).messages)
