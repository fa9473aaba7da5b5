"""Price history for one symbol, for all symbols, and for a table of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.intervals import Interval
from barsmith.jobs import history as jobs
from barsmith.operators import best_source, replay
from barsmith.operators import history as operators
from barsmith.sources.market import Market
from barsmith.sources.scratch import new_scratch_path


def history(
    spark: SparkSession, folder: str, symbol: str = "TALUMO", exchange: str = "XIN"
) -> DataFrame:
    """Return the default history for one symbol: the latest 10 split-adjusted daily bars."""
    return operators.history(Market(spark, folder), symbol, exchange)


def daily_history(
    spark: SparkSession, folder: str, symbol: str = "QUVUSD", exchange: str = "XCR"
) -> DataFrame:
    """Return the latest 1,460 split-adjusted daily bars for one symbol."""
    return operators.daily_history(Market(spark, folder), symbol, exchange)


def daily_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the latest 1,460 split-adjusted daily bars per symbol."""
    return jobs.load_daily_history(
        Market(spark, folder), new_scratch_path(spark, "daily-history")
    )


def five_minute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 5,000 split-adjusted five-minute bars per stock."""
    market = Market(spark, folder)
    stocks_df = market.instruments.where("type = 'stock'")
    return operators.market_history(market, Interval.min_5, 5000, symbols=stocks_df)


def extended_hours_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 500 split-adjusted hourly bars per symbol, including extended hours."""
    market = Market(spark, folder)
    return operators.market_history(market, Interval.hour_1, 500, extended_session=True)


def exchange_time_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1,000 split-adjusted hourly bars per symbol, in exchange local time."""
    market = Market(spark, folder)
    return operators.market_history(market, Interval.hour_1, 1000, exchange_time=True)


def history_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Serve all requests from trades, handling any interval, either session, splits and futures."""
    return jobs.answer_from_trades(
        Market(spark, folder), new_scratch_path(spark, "answers")
    )


def history_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Serve each request from saved bars, if its series is stored."""
    return jobs.answer_from_store(
        Market(spark, folder), new_scratch_path(spark, "answers")
    )


def history_best_source(spark: SparkSession, folder: str) -> DataFrame:
    """Serve each request from saved bars and their rollups, falling back to trades."""
    market = Market(spark, folder)
    return best_source.history_best_source(market, market.requests)


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each daily request using only the trades and splits known at request time."""
    market = Market(spark, folder)
    return replay.history_as_of(market, market.requests)
