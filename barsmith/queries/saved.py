"""Queries that merge, validate, restate and roll up saved bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barsmith.functions.times import change_type_since, moment
from barsmith.intervals import Interval
from barsmith.jobs import bar_store
from barsmith.operators import bars, coverage, quality, saved, sessions, splits
from barsmith.operators.bars import OHLCV
from barsmith.operators.saved import BAR_KEY, SAVED_SERIES_KEY, latest_versions
from barsmith.sources.market import Market
from barsmith.sources.scratch import new_scratch_path

_PERIOD_BAR_COLUMNS = (
    *SAVED_SERIES_KEY,
    "trade_date AS period_start",
    "datetime",
    *OHLCV,
)
_BAR_COUNT_EXPR = "part_count AS bar_count"


def merge_bar_downloads(
    spark: SparkSession, folder: str, cutoff: str = "2024-12-01"
) -> DataFrame:
    """Build a bar store from the downloads before ``cutoff``, then upsert the later ones."""
    downloads_df = Market(spark, folder).bars
    store = bar_store.open_bar_store(spark, new_scratch_path(spark, "bar-store"))
    is_before_cutoff = col("downloaded_at") < moment(cutoff)
    bar_store.upsert_downloads(store, downloads_df.where(is_before_cutoff))
    bar_store.upsert_downloads(store, downloads_df.where(~is_before_cutoff))
    change_type = change_type_since(cutoff, "first_downloaded_at", "downloaded_at")
    return store.read().select(
        *BAR_KEY, *OHLCV, "download_id", "downloaded_at", change_type
    )


def validate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per validation failure for each quarantined bar."""
    quarantine_df = bar_store.quarantine_bars(
        Market(spark, folder), new_scratch_path(spark, "bar-checks")
    )
    return quarantine_df.selectExpr(
        "download_id", "pos", "explode(faults) AS fault", "symbol", "datetime"
    )


def export_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the saved daily bars to CSV and read them back."""
    return bar_store.export_daily_files(
        Market(spark, folder), new_scratch_path(spark, "export")
    )


def last_n_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 10 bars of each saved series."""
    latest_df = bars.last_n_bars(
        latest_versions(Market(spark, folder).bars), by=SAVED_SERIES_KEY
    )
    return latest_df.select(*BAR_KEY, *OHLCV, "recency")


def adjust_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust each saved bar for splits that occurred after it was downloaded."""
    market = Market(spark, folder)
    adjusted_df = splits.adjust_splits(
        latest_versions(market.bars), market.splits, "downloaded_at"
    )
    return adjusted_df.select(*BAR_KEY, *OHLCV, "factor")


def to_exchange_time(spark: SparkSession, folder: str) -> DataFrame:
    """Add the exchange local time to each saved bar."""
    market = Market(spark, folder)
    localized_df = sessions.to_exchange_time(
        latest_versions(market.bars), market.exchanges
    )
    return localized_df.select(*BAR_KEY, "local_datetime", "utc_offset_minutes", *OHLCV)


def rollup_intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up saved five-minute bars to intervals from 15 minutes to one day."""
    market = Market(spark, folder)
    target_intervals = ("15", "30", "45", "1H", "2H", "3H", "4H", "1D")
    rollup_df = saved.rollup_saved(
        market.bars, market.sessions, Interval.min_5, target_intervals
    )
    return rollup_df.selectExpr(*BAR_KEY, *OHLCV, _BAR_COUNT_EXPR)


def rollup_calendar_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up saved daily bars to weekly and monthly bars."""
    market = Market(spark, folder)
    rollup_df = saved.rollup_saved(
        market.bars, market.sessions, Interval.daily, ("1W", "1M")
    )
    return rollup_df.selectExpr(*_PERIOD_BAR_COLUMNS, _BAR_COUNT_EXPR)


def rollup_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up saved hourly bars to intervals from two hours to one month."""
    market = Market(spark, folder)
    target_intervals = ("2H", "3H", "4H", "1D", "1W", "1M")
    rollup_df = saved.rollup_saved(
        market.bars, market.sessions, Interval.hour_1, target_intervals
    )
    return rollup_df.selectExpr(*_PERIOD_BAR_COLUMNS, _BAR_COUNT_EXPR)


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revision history of each saved bar, with each version's validity period."""
    return saved.bar_revisions(Market(spark, folder).bars)


def detect_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Detect scale changes between downloads of a series and compare them with recorded splits."""
    market = Market(spark, folder)
    return saved.detect_restatements(market.bars, market.splits)


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of consecutive missing bars within each saved series."""
    market = Market(spark, folder)
    return coverage.bar_gaps(market.bars, market.sessions)


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the single request needed to backfill each saved daily series."""
    market = Market(spark, folder)
    return coverage.backfill_plan(market.bars, market.sessions)


def shifted_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Detect downloads saved in a local time zone and infer their offset."""
    market = Market(spark, folder)
    return coverage.shifted_downloads(market.bars, market.sessions)


def reconcile_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile downloaded daily closes with those computed from trades."""
    market = Market(spark, folder)
    return quality.reconcile_daily_closes(
        market.bars, market.ticks, market.sessions, market.splits
    )
