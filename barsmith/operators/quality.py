"""Data quality checks for the trade feed and saved bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    split,
    when,
)

from barsmith.functions.numbers import all_finite, is_finite
from barsmith.intervals import Interval
from barsmith.operators.bars import OHLCV
from barsmith.operators.saved import filter_by_interval, latest_versions
from barsmith.operators.sessions import join_on_session_open, with_session
from barsmith.operators.splits import PRICES, adjust_splits
from barsmith.operators.ticks import daily_closes, is_valid_tick
from barsmith.plans.joins import lookup_join
from barsmith.plans.ordered import OrderedGroups

# A tick's duplicate count is expanded back into rows in chunks of at most this size.
_COPIES_PER_CHUNK = 10_000


def classify_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Label every row of the feed with an ``outcome``.

    Duplicates after the first occurrence are labelled ``repeat``. Other rows get the first match
    among ``no_time``, ``bad_price``, ``unknown_symbol`` and ``accepted``. Duplicates are shuffled
    as a count, so a heavily replayed tick does not cause task skew.
    """
    tick_counts = ticks.groupBy(*ticks.columns).agg(count("*").alias("copies"))
    listed_symbols = instruments.select("symbol", lit(True).alias("listed"))
    outcome = (
        when(col("ts").isNull(), "no_time")
        .when(~is_finite("price"), "bad_price")
        .when(col("listed").isNull(), "unknown_symbol")
        .otherwise("accepted")
    )
    # Both branches reference the count so that Spark reuses a single shuffle.
    unique_ticks = lookup_join(
        tick_counts.where("copies > 0"),
        listed_symbols,
        ["symbol"],
        "left",
        sized_by=ticks,
    )
    duplicates = (
        tick_counts.where("copies > 1")
        .withColumn("run", expr(f"explode(sequence(2, copies, {_COPIES_PER_CHUNK}))"))
        .repartition(
            ticks.sparkSession.sparkContext.defaultParallelism, "symbol", "seq", "run"
        )
        .withColumn("last", expr(f"least(copies, run + {_COPIES_PER_CHUNK} - 1)"))
        .withColumn("copy", expr("explode(sequence(run, last))"))
    )
    return unique_ticks.select(*ticks.columns, outcome.alias("outcome")).unionByName(
        duplicates.select(*ticks.columns, lit("repeat").alias("outcome"))
    )


def price_spikes(
    ticks: DataFrame, half_window: int = 2, ratio: float = 2.0
) -> DataFrame:
    """Return trades priced above or below the rolling median by more than a factor of ``ratio``.

    The window covers the trade and ``half_window`` trades of the same symbol on either side.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        prices = [
            lag("price", offset).over(window)
            for offset in range(-half_window, half_window + 1)
        ]
        return {
            "around": sort_array(array(*prices)),
            "lowest": least(*prices),
            "highest": greatest(*prices),
        }

    trades = ticks.where(is_valid_tick()).select("symbol", "seq", "ts", "price")
    return (
        OrderedGroups.of(
            trades, ["symbol"], ["ts", "seq"], sized_by=ticks, drop_copies=True
        )
        .with_nearby(build_window_columns, before=half_window, after=half_window)
        .rows()
        # This cheap pre-filter avoids the array sort for nearly all trades.
        .where(f"price > lowest * {ratio}D OR price < highest / {ratio}D")
        # Drop incomplete windows at either end of the series; their nulls sort first.
        .where("around[0] IS NOT NULL")
        .selectExpr(
            "symbol", "seq", "ts", "price", f"around[{half_window}] AS median_price"
        )
        .where("median_price > 0")
        .where(f"price > median_price * {ratio}D OR price < median_price / {ratio}D")
    )


def faulty_bars(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return distinct saved bars, of any version, that fail validation, with their ``faults``."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous": lag("datetime").over(window)}

    downloads = OrderedGroups.of(bars, ["download_id"], ["pos"], drop_copies=True)
    bars_with_previous = downloads.with_nearby(build_lag_columns, before=1).rows()
    checks = {
        "missing_value": ~all_finite(*OHLCV),
        "zero_price": expr("open = 0 OR high = 0 OR low = 0 OR close = 0"),
        "bad_range": all_finite(*PRICES) & is_outside_range(),
        "negative_volume": expr("volume < 0"),
        "off_session": expr("trade_date IS NULL"),
        "out_of_order": expr("datetime <= previous"),
    }
    faults = concat_ws(",", *(when(failed, name) for name, failed in checks.items()))
    return (
        with_session(bars_with_previous, sessions, time="datetime", how="left")
        .where(faults != "")
        .select(*bars.columns, split(faults, ",").alias("faults"))
    )


def is_outside_range() -> Column:
    """Return whether a bar's open or close is below its low or above its high."""
    return expr("least(open, close) < low OR greatest(open, close) > high")


def reconcile_daily_closes(
    bars: DataFrame, ticks: DataFrame, sessions: DataFrame, splits: DataFrame
) -> DataFrame:
    """Compare saved daily closes with closes computed from trades, both split-adjusted.

    Includes only symbols with closes in both sources, though not necessarily on the same dates.
    """
    daily_bars = latest_versions(filter_by_interval(bars, Interval.daily)).where(
        is_finite("close")
    )
    day_key = ("symbol", "trade_date")
    saved_closes = join_on_session_open(daily_bars, sessions).selectExpr(
        *day_key, "close", "date(downloaded_at) AS priced_on", "true AS is_saved"
    )
    tick_closes = daily_closes(ticks, sessions).selectExpr(
        *day_key, "close", "trade_date AS priced_on", "false AS is_saved"
    )
    # Window partitions stay small: a symbol has at most two rows per trading day.
    symbol_window = Window.partitionBy("symbol")
    has_both = (
        least(
            count("saved_close").over(symbol_window),
            count("tick_close").over(symbol_window),
        )
        > 0
    )
    return (
        adjust_splits(
            saved_closes.unionByName(tick_closes).repartition("symbol"),
            splits,
            "priced_on",
        )
        .groupBy(*day_key)
        .agg(
            expr("max(close) FILTER (WHERE is_saved) AS saved_close"),
            expr("max(close) FILTER (WHERE NOT is_saved) AS tick_close"),
        )
        .withColumn("has_both", has_both)
        .where("has_both")
        .selectExpr(
            *day_key,
            "saved_close",
            "tick_close",
            "try_divide(saved_close, tick_close) AS close_ratio",
            "CASE WHEN tick_close IS NULL THEN 'saved_only'"
            " WHEN saved_close IS NULL THEN 'ticks_only' ELSE 'both' END AS status",
        )
    )
