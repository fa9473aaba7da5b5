"""Plot data and descriptive statistics of saved series. Gaps between bars are ignored."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    stddev_samp,
    when,
    zeroifnull,
)

from barsmith.functions.numbers import is_finite
from barsmith.intervals import Interval
from barsmith.operators.bars import last_n_bars
from barsmith.operators.history import LONG_DAILY_BARS
from barsmith.operators.saved import (
    SAVED_SERIES_KEY,
    filter_by_interval,
    latest_versions,
)
from barsmith.operators.splits import adjust_splits
from barsmith.plans.ordered import OrderedGroups

# Bars per EMA block: small enough that no weight within a block overflows.
_EMA_BLOCK_SIZE = 256
# Log of the smallest positive double. Smaller weights underflow to zero.
_LOG_MIN_DOUBLE = math.log(math.ulp(0.0))


def get_positive_closes(bars: DataFrame, by_symbol: bool = False) -> DataFrame:
    """Return the latest version of each daily bar, if its close is finite and positive."""
    daily_bars = latest_versions(filter_by_interval(bars, Interval.daily), by_symbol)
    return daily_bars.where(is_finite("close") & (col("close") > 0))


def adjusted_closes(
    bars: DataFrame, splits: DataFrame, by_symbol: bool = False
) -> DataFrame:
    """Return the closes from ``get_positive_closes``, split-adjusted to current share units."""
    adjusted = adjust_splits(
        get_positive_closes(bars, by_symbol), splits, priced_on="downloaded_at"
    )
    return adjusted.select("symbol", "exchange", "datetime", "close")


def build_adjusted_series(
    bars: DataFrame, splits: DataFrame, by_symbol: bool = False
) -> OrderedGroups:
    """Group ``adjusted_closes`` into one time series per symbol.

    ``by_symbol`` selects the latest versions in the task that processes the series. This saves a
    shuffle and a sort, but the task must hold the splits in addition to whatever later steps need.
    """
    daily_bars = filter_by_interval(bars, Interval.daily)
    if by_symbol:
        get_closes = partial(adjusted_closes, splits=splits, by_symbol=True)
        return OrderedGroups.of(daily_bars, ["symbol"], ["datetime"], thin=get_closes)
    return OrderedGroups.of(
        adjusted_closes(bars, splits), ["symbol"], ["datetime"], daily_bars
    )


def growth(order: WindowSpec) -> dict[str, Column]:
    """Build the ``growth`` column: each close divided by the previous close."""
    return {"growth": col("close") / lag("close").over(order)}


def close_series(bars: DataFrame, n_bars: int = LONG_DAILY_BARS) -> DataFrame:
    """Return each symbol's latest closes with a 0-based ``bar_no``, to plot without calendar gaps.

    ``bars`` must contain one series per symbol and one row per bar.
    """
    bar_count = count("*").over(Window.partitionBy("symbol"))
    return last_n_bars(bars, n_bars).select(
        "symbol",
        (bar_count - col("recency")).cast("int").alias("bar_no"),
        "datetime",
        "close",
    )


def close_plot_envelope(bars: DataFrame, columns: int = 100) -> DataFrame:
    """Downsample each saved series to at most ``columns`` plot columns, preserving its extremes."""
    closes = latest_versions(bars).where(is_finite("close"))
    closes = closes.select(*SAVED_SERIES_KEY, "datetime", "close")
    series = OrderedGroups.of(closes, SAVED_SERIES_KEY, ["datetime"], sized_by=bars)
    return (
        series.with_size("length")
        .with_number("number")
        .rows()
        .groupBy(
            *SAVED_SERIES_KEY,
            expr(f"int({columns} * (number - 1) DIV length) AS plot_column"),
        )
        .agg(
            expr("min(number) - 1 AS first_bar_no"),
            expr("count(*) AS bar_count"),
            expr("min_by(close, number) AS first_close"),
            expr("max_by(close, number) AS last_close"),
            expr("min(close) AS min_close"),
            expr("max(close) AS max_close"),
        )
    )


def series_summary(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Summarize date range, growth, volatility and max drawdown of each adjusted daily series."""
    return (
        build_adjusted_series(bars, splits)
        .with_nearby(growth, before=1)
        .with_running(peak=(F.max, col("close")))
        .rows()
        .groupBy("symbol")
        .agg(
            expr("count(*) AS bar_count"),
            expr("min(datetime) AS first_datetime"),
            expr("max(datetime) AS last_datetime"),
            expr("max_by(close, datetime) / min_by(close, datetime) AS growth"),
            expr("stddev_samp(ln(growth)) AS volatility"),
            expr("min(close / peak) AS trough_ratio"),
        )
    )


def rolling_close_stats(
    bars: DataFrame, splits: DataFrame, length: int = 20
) -> DataFrame:
    """Compute per-bar growth and mean, stddev, min and max of each full ``length``-bar window."""
    agg_funcs = {"mean": avg, "stddev": stddev_samp, "min": F.min, "max": F.max}

    def compute_rolling_stats(order: WindowSpec) -> dict[str, Column]:
        frame = order.rowsBetween(1 - length, 0)
        is_full_window = lag("close", length - 1).over(order).isNotNull()
        return growth(order) | {
            f"{name}_{length}": when(is_full_window, agg_func("close").over(frame))
            for name, agg_func in agg_funcs.items()
        }

    series = build_adjusted_series(bars, splits)
    return (
        series.with_nearby(compute_rolling_stats, before=max(length - 1, 1))
        .rows()
        .drop("exchange")
    )


def smoothed_close(
    bars: DataFrame, splits: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute exponential moving averages ``ema_<span>`` over each full adjusted daily series.

    The recurrence is linear, so it is solved in blocks of bars. A weighted running sum gives the
    contribution of a block's own closes. Each block's final value is then carried forward, with
    decay, to all later blocks until its weight underflows to zero in double precision.
    """
    if min(spans) < 2:
        raise ValueError("a smoothing span must be at least 2")
    decays = {f"ema_{span}": (span - 1) / (span + 1) for span in spans}
    max_carry_blocks = math.ceil(
        _LOG_MIN_DOUBLE / math.log(max(decays.values())) / _EMA_BLOCK_SIZE
    )
    block_window = Window.partitionBy("symbol", "block")
    close = col("close")
    step = col("step")
    blocks_ahead = col("ahead")

    def compute_block_ema(decay: float) -> Column:
        weighted_close = when(col("number") == 1, close).otherwise((1 - decay) * close)
        running_window = block_window.orderBy("step").rowsBetween(
            Window.unboundedPreceding, 0
        )
        return F.sum(weighted_close / F.pow(decay, step)).over(running_window) * F.pow(
            decay, step
        )

    def add_carryover(name: str, decay: float) -> Column:
        carryover = when(
            blocks_ahead > 0,
            col(name) * F.pow(decay, (blocks_ahead - 1) * _EMA_BLOCK_SIZE),
        )
        return col(name) + zeroifnull(F.sum(carryover).over(block_window)) * F.pow(
            decay, step + 1
        )

    return (
        build_adjusted_series(bars, splits)
        .with_number("number")
        .rows()
        .withColumn("block", expr(f"(number - 1) DIV {_EMA_BLOCK_SIZE}"))
        .withColumn("step", expr(f"(number - 1) % {_EMA_BLOCK_SIZE}"))
        .withColumns({name: compute_block_ema(decay) for name, decay in decays.items()})
        .withColumn(
            "reach", when(step == _EMA_BLOCK_SIZE - 1, max_carry_blocks).otherwise(0)
        )
        .withColumn("ahead", expr("explode(sequence(0, reach))"))
        .withColumn("block", col("block") + blocks_ahead)
        .withColumns(
            {name: add_carryover(name, decay) for name, decay in decays.items()}
        )
        .where("ahead = 0")
        .select("symbol", "datetime", "close", *decays)
    )
