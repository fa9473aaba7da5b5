"""Trade feed queries: ingestion, bar aggregation and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.times import change_type_since
from barsmith.intervals import CALENDAR, INTRADAY
from barsmith.jobs import ticks as jobs
from barsmith.jobs.models import score_trades
from barsmith.models.activity_clusters import activity_profiles, cluster_profiles
from barsmith.operators import activity, bars, estimates, quality
from barsmith.operators.bars import OHLCV
from barsmith.operators.sessions import filter_and_label_sessions
from barsmith.operators.ticks import distinct_ticks, get_session_prices
from barsmith.sources.market import Market
from barsmith.sources.scratch import new_scratch_path


def load_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Load ticks and count stored and quarantined rows per exchange, arrival date and outcome."""
    return jobs.load_ticks(Market(spark, folder), new_scratch_path(spark, "ticks"))


def filter_session(spark: SparkSession, folder: str) -> DataFrame:
    """Return regular-hours and extended-hours trades with their trade date and session open."""
    market = Market(spark, folder)
    return filter_and_label_sessions(
        distinct_ticks(market.ticks), market.sessions
    ).select("symbol", "seq", "hours", "ts", "price", "size", "trade_date", "anchor")


def intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build regular-hours bars for each symbol at all ten intraday intervals."""
    market = Market(spark, folder)
    return bars.intraday_bars(
        get_session_prices(market.ticks, market.sessions), INTRADAY
    ).selectExpr(
        "symbol", "interval_code", "datetime", *OHLCV, "part_count AS tick_count"
    )


def calendar_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build split-adjusted daily, weekly and monthly bars for each symbol."""
    market = Market(spark, folder)
    trades_df = get_session_prices(market.ticks, market.sessions)
    return bars.calendar_bars(trades_df, CALENDAR, market.splits).selectExpr(
        "symbol", "interval_code", "trade_date AS period_start", "datetime", *OHLCV
    )


def refresh_daily_bars(
    spark: SparkSession, folder: str, first_until: str = "2024-12-18 15:00"
) -> DataFrame:
    """Build daily bars from the feed up to ``first_until``, then refresh with the later trades."""
    market = Market(spark, folder)
    output_path = new_scratch_path(spark, "daily-bars")
    jobs.refresh_daily_bars(market, output_path, first_until)
    return jobs.refresh_daily_bars(market, output_path).select(
        "symbol",
        "trade_date",
        *OHLCV,
        "tick_count",
        change_type_since(first_until, "first_recv_ts", "last_recv_ts"),
    )


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find trades priced above twice or below half the median of the surrounding trades."""
    return quality.price_spikes(Market(spark, folder).ticks)


def bad_tick_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each trade by how anomalous its price and size are for its symbol."""
    return score_trades(Market(spark, folder), new_scratch_path(spark, "tick-scores"))


def session_phase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trade count, volume and average price before, during and after regular hours."""
    market = Market(spark, folder)
    return activity.session_phase_summary(market.ticks, market.sessions)


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest changes from the previous close per exchange and trading day."""
    market = Market(spark, folder)
    return activity.top_movers(market.ticks, market.sessions, market.splits)


def activity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols into four clusters by intraday activity profile."""
    market = Market(spark, folder)
    return cluster_profiles(activity_profiles(market.ticks, market.sessions))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price quantiles per symbol and month."""
    return estimates.price_quantiles(Market(spark, folder).ticks)


def approx_active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of traded symbols per day, week and month from stored sketches."""
    sketches_df = jobs.store_symbol_sketches(
        Market(spark, folder), new_scratch_path(spark, "activity")
    )
    return estimates.active_symbols(sketches_df)


def frequent_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find symbols that account for at least 1% of a month's feed."""
    return estimates.frequent_symbols(Market(spark, folder).ticks)
