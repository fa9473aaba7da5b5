"""Queries that run the streaming jobs until all available files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.bars import OHLCV
from barsmith.operators.saved import BAR_KEY
from barsmith.sources.market import Market
from barsmith.sources.scratch import new_scratch_path
from barsmith.streaming import downloads, history, responses, ticks


def stream_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the bars in each response as that response ends."""
    return responses.stream_responses(
        Market(spark, folder), new_scratch_path(spark, "responses")
    )


def stream_response_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report which requests completed within one minute."""
    return responses.stream_response_status(
        Market(spark, folder), new_scratch_path(spark, "status")
    )


def stream_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last price, last trade time and volume per streaming instrument and day."""
    return ticks.stream_quotes(Market(spark, folder), new_scratch_path(spark, "quotes"))


def stream_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build extended-hours one-minute bars for each symbol."""
    return ticks.stream_minute_bars(
        Market(spark, folder), new_scratch_path(spark, "minute-bars")
    )


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates, invalid trades and latency per exchange and hour."""
    return ticks.stream_feed_health(
        Market(spark, folder), new_scratch_path(spark, "health")
    )


def stream_history(spark: SparkSession, folder: str) -> DataFrame:
    """Treat each request as a subscription and maintain its latest bars."""
    return history.stream_history(
        Market(spark, folder), new_scratch_path(spark, "subscriptions")
    )


def stream_bar_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all downloads into the bar store and return its contents."""
    store_df = downloads.stream_bar_upsert(
        Market(spark, folder), new_scratch_path(spark, "bar-store")
    )
    return store_df.select(*BAR_KEY, *OHLCV, "download_id", "downloaded_at")
