"""Continuous futures queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.intervals import Interval
from barsmith.operators import futures
from barsmith.operators.bars import (
    BAR_COLUMNS,
    last_n_bars,
    build_session_bars,
    filter_to_lookback,
)
from barsmith.operators.sessions import filter_session
from barsmith.operators.ticks import distinct_ticks, get_session_prices
from barsmith.sources.market import Market


def continuous_futures(spark: SparkSession, folder: str) -> DataFrame:
    """Return regular-hours trades for each root's front and second continuous series."""
    market = Market(spark, folder)
    ticks_df = filter_session(market.ticks, market.sessions)
    continuous_df = futures.continuous_futures(ticks_df, market.contracts, ranks=(1, 2))
    return distinct_ticks(
        continuous_df.select(
            "contract", "seq", "symbol", "trade_date", "ts", "price", "size"
        )
    )


def front_future_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1,000 hourly bars of each root's front series, with each bar's contract."""
    market = Market(spark, folder)
    prices_df = get_session_prices(market.ticks, market.sessions)
    continuous_df = futures.continuous_futures(prices_df, market.contracts)
    trades_df = filter_to_lookback(continuous_df, Interval.hour_1, 1000)
    hourly_df = build_session_bars(
        trades_df, Interval.hour_1, by=("symbol", "contract")
    )
    return last_n_bars(hourly_df, 1000).select(*BAR_COLUMNS, "contract")


def futures_roll_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contracts and their effective date ranges for each root's first three series."""
    market = Market(spark, folder)
    return futures.roll_calendar(market.contracts, market.sessions)


def futures_term_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily spread between each root's front and second contracts."""
    market = Market(spark, folder)
    return futures.term_spread(market.ticks, market.sessions, market.contracts)
