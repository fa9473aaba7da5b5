"""Plot data and statistics for saved series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.intervals import Interval
from barsmith.jobs.models import forecast_ranges
from barsmith.operators import comovement, coverage, series
from barsmith.operators.saved import filter_by_interval, latest_versions
from barsmith.sources.market import Market
from barsmith.sources.scratch import new_scratch_path


def close_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest 1,460 daily closes, indexed by bar number."""
    daily_df = filter_by_interval(Market(spark, folder).bars, Interval.daily)
    return series.close_series(latest_versions(daily_df))


def close_plot_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each saved series to at most 100 buckets for plotting."""
    return series.close_plot_envelope(Market(spark, folder).bars)


def filled_close_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Align each daily series to its trading calendar and forward-fill missing closes."""
    market = Market(spark, folder)
    return coverage.filled_close_panel(market.bars, market.sessions)


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the date range, growth, volatility and maximum drawdown of each daily series."""
    market = Market(spark, folder)
    return series.series_summary(market.bars, market.splits)


def rolling_close_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute growth and the rolling 20-bar mean, dispersion and channel of each daily series."""
    market = Market(spark, folder)
    return series.rolling_close_stats(market.bars, market.splits)


def smoothed_close(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each daily series."""
    market = Market(spark, folder)
    return series.smoothed_close(market.bars, market.splits)


def index_beta(spark: SparkSession, folder: str, index: str = "XUS:OMVIA") -> DataFrame:
    """Compute the beta of each daily series against the broad market index."""
    market = Market(spark, folder)
    return comovement.index_beta(market.bars, market.sessions, market.splits, index)


def correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbol pairs on the same exchange with a daily return correlation of at least 0.8."""
    market = Market(spark, folder)
    return comovement.correlated_pairs(market.bars, market.splits)


def range_forecast(
    spark: SparkSession, folder: str, cutoff: str = "2024-12-01"
) -> DataFrame:
    """Forecast daily ranges from ``cutoff`` onward with a model trained on earlier data."""
    return forecast_ranges(
        Market(spark, folder), new_scratch_path(spark, "forecasts"), cutoff
    )
