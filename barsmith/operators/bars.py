"""Aggregate trades into bars and resample bars to coarser intervals.

Intermediate bars carry the columns needed for further aggregation: ``trade_date``, the session
open ``anchor``, the timestamp and sequence number of the opening and closing trades (``open_ts``,
``open_seq``, ``close_ts``, ``close_seq``), and ``part_count``, the number of trades or saved bars.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, nvl2

from barsmith.functions.times import bucket_start, interval_minutes, period_start
from barsmith.intervals import Interval
from barsmith.operators.splits import PRICES, adjust_splits
from barsmith.operators.ticks import TRADE_COLUMNS, aggregate_trades
from barsmith.plans.joins import lookup_join
from barsmith.plans.ranking import top_n_per_group
from barsmith.plans.sizing import (
    repartition_by_keys,
    repartition_if_large,
    has_small_input,
)

OHLCV = (*PRICES, "volume")
BAR_COLUMNS = ("symbol", "datetime", *OHLCV)
PARTIAL_BAR_COLUMNS = (
    *OHLCV,
    "part_count",
    "open_ts",
    "open_seq",
    "close_ts",
    "close_seq",
)
# About this many coarser intervals together have as many bars as their source. Only for task sizing.
_TARGETS_PER_SOURCE = 4

Intervals = Interval | str | Iterable[Interval | str]


def trade_aggregates() -> list[Column]:
    """Return the expressions that aggregate trades into a bar. A null size adds no volume."""
    first_trade = "min(struct(ts, seq, price))"
    last_trade = "max(struct(ts, seq, price))"
    aggregates = (
        f"{first_trade}.price AS open",
        "max(price) AS high",
        "min(price) AS low",
        f"{last_trade}.price AS close",
        "sum(coalesce(size, 0)) AS volume",
        "count(*) AS part_count",
        f"{first_trade}.ts AS open_ts",
        f"{first_trade}.seq AS open_seq",
        f"{last_trade}.ts AS close_ts",
        f"{last_trade}.seq AS close_seq",
    )
    return [F.expr(aggregate) for aggregate in aggregates]


def bar_aggregates(overlapping: bool = False) -> list[Column]:
    """Return the expressions that aggregate a group of bars into one bar.

    Unless the inputs are ``overlapping`` partial bars, timestamps alone order them. That keeps
    every aggregation buffer fixed-width, so Spark uses hash rather than sort aggregation.
    """
    open_order = "struct(open_ts, open_seq)" if overlapping else "open_ts"
    close_order = "struct(close_ts, close_seq)" if overlapping else "close_ts"
    aggregates = (
        f"min_by(open, {open_order}) AS open",
        "max(high) AS high",
        "min(low) AS low",
        f"max_by(close, {close_order}) AS close",
        "sum(volume) AS volume",
        "sum(part_count) AS part_count",
        "min(open_ts) AS open_ts",
        f"min_by(open_seq, {open_order}) AS open_seq",
        "max(close_ts) AS close_ts",
        f"max_by(close_seq, {close_order}) AS close_seq",
    )
    return [F.expr(aggregate) for aggregate in aggregates]


def bar_start(interval: Interval) -> Column:
    """Return the start of a session trade's bucket, or the session open for a calendar interval."""
    anchor = col("anchor")
    return (
        bucket_start(col("ts"), anchor, interval.minutes)
        if interval.minutes
        else anchor
    )


def resample_bars(
    bars: DataFrame,
    by: Sequence[str] = ("symbol",),
    within_sessions: bool = False,
    overlapping: bool = False,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Resample bars to the interval given by each row's ``interval_code``.

    Intraday buckets are aligned to the session open, so they follow daylight saving and never
    span sessions. For the other intervals ``trade_date`` becomes the period's first date and
    ``datetime`` the open of its first traded session. ``period`` is a stable key for the bar even
    if data for an earlier session arrives late.

    Set ``within_sessions`` only if no interval is longer than a day; it lets Spark reuse an
    existing partitioning by ``trade_date``. ``also`` lists additional aggregate expressions.
    """
    interval_code = col("interval_code")
    bucket_minutes = interval_minutes(interval_code)
    bucket = bucket_start(col("datetime"), col("anchor"), bucket_minutes)
    if not within_sessions:
        bars = bars.withColumn(
            "trade_date", period_start(col("trade_date"), interval_code)
        )
        # The number of bars per period is bounded by the calendar, regardless of trading volume.
        bars = repartition_if_large(bars, [*by, "interval_code", "trade_date"])
    return (
        bars.withColumn(
            "period", coalesce(bucket, col("trade_date").cast("timestamp_ntz"))
        )
        .groupBy("period", *by, "interval_code", "trade_date")
        .agg(F.min("anchor").alias("anchor"), *bar_aggregates(overlapping), *also)
        .withColumn("datetime", nvl2(bucket_minutes, "period", "anchor"))
    )


def build_session_bars(
    trades: DataFrame,
    interval: Interval,
    by: Sequence[str] = ("symbol",),
    has_copies: bool = True,
) -> DataFrame:
    """Build bars for a single intraday or daily interval. Empty buckets produce no bar."""
    if not interval.nests_in(Interval.daily):
        raise ValueError(
            f"{interval.value} bars span sessions; roll them up from daily bars"
        )
    keys = [*by, "trade_date", "anchor"]
    bucketed_trades = trades.select(
        bar_start(interval).alias("datetime"), *keys, *TRADE_COLUMNS
    )
    return aggregate_trades(
        bucketed_trades, ["datetime", *keys], trade_aggregates(), has_copies
    )


def filter_to_lookback(trades: DataFrame, interval: Interval, n_bars: int) -> DataFrame:
    """Filter session trades to the dates that each symbol's latest ``n_bars`` bars may need.

    The start date is found without shuffling trades: the popcount of a 64-bit mask of a day's
    buckets is a lower bound on its bar count. Small inputs are returned unfiltered because they
    are cheaper to aggregate in full.
    """
    validate_bar_count(n_bars)
    if has_small_input(trades):
        return trades
    bucket = (
        f"(ts - anchor) DIV interval '{interval.minutes}' minute"
        if interval.minutes
        else "0"
    )
    period = period_start(col("trade_date"), lit(interval.value)).alias("since")
    newest_first = Window.partitionBy("symbol").orderBy(desc("since"))
    bar_counts = trades.groupBy("symbol", period).agg(
        F.expr(f"bit_count(bit_or(shiftleft(1L, int({bucket} % 64)))) AS bars")
    )
    # The number of periods per symbol is bounded by the calendar, regardless of trading volume.
    start_dates = (
        repartition_if_large(bar_counts, ["symbol"])
        .withColumn("newer_bars", F.sum("bars").over(newest_first) - col("bars"))
        .where(col("newer_bars") < n_bars)
        .groupBy("symbol")
        .agg(F.min("since").alias("since"))
    )
    return (
        lookup_join(trades, start_dates, ["symbol"])
        .where("trade_date >= since")
        .drop("since")
    )


def rollup_bars(
    bars: DataFrame,
    source: Interval | str,
    targets: Intervals,
    by: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Roll up bars of the ``source`` interval to one or more coarser intervals.

    Raises ValueError for a target whose bars are not made of whole source bars, such as
    45 minutes from 30, or months from weeks.
    """
    source, targets = Interval(source), _normalize_intervals(targets)
    for target in targets:
        if not source.nests_in(target):
            raise ValueError(
                f"{target.value} bars cannot be built from {source.value} bars"
            )
    within_sessions = all(target.nests_in(Interval.daily) for target in targets)
    if within_sessions:
        # A session has a bounded number of source bars. Repartitioning before the explode shuffles
        # each bar once instead of once per target.
        bars = repartition_by_keys(
            bars, [*by, "trade_date"], growth=1 + len(targets) // _TARGETS_PER_SOURCE
        )
    interval_codes = explode(lit([target.value for target in targets]))
    return resample_bars(
        bars.withColumn("interval_code", interval_codes), by, within_sessions
    )


def intraday_bars(trades: DataFrame, intervals: Intervals) -> DataFrame:
    """Build bars at one or more intraday intervals, aggregating the trades only once."""
    intervals = _normalize_intervals(intervals)
    if not all(interval.minutes for interval in intervals):
        raise ValueError("daily, weekly and monthly bars are built by calendar_bars")
    if len(intervals) == 1:
        return _with_interval_code(
            build_session_bars(trades, intervals[0]), intervals[0]
        )
    return rollup_bars(
        build_session_bars(trades, Interval.min_1), Interval.min_1, intervals
    )


def calendar_bars(
    trades: DataFrame,
    intervals: Intervals = Interval.daily,
    splits: DataFrame | None = None,
) -> DataFrame:
    """Build daily, weekly or monthly bars, including incomplete periods.

    The bars are split-adjusted if ``splits`` is given.
    """
    intervals = _normalize_intervals(intervals)
    daily_bars = build_session_bars(trades, Interval.daily)
    if splits is not None:
        daily_bars = adjust_splits(daily_bars, splits)
    if intervals == [Interval.daily]:
        return _with_interval_code(daily_bars, Interval.daily)
    return rollup_bars(daily_bars, Interval.daily, intervals)


def last_n_bars(
    bars: DataFrame, n_bars: int = 10, by: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the latest ``n_bars`` of each series, ranked by ``recency`` (1 is the newest)."""
    validate_bar_count(n_bars)
    return top_n_per_group(bars, by, [desc("datetime")], n_bars, "recency")


def merge_stored_bars(joined_bars: DataFrame) -> DataFrame:
    """Merge each partial bar with the matching partial bar in its ``stored`` struct, if any."""
    opens_earlier = (
        "struct(stored.open_ts, stored.open_seq) < struct(open_ts, open_seq)"
    )
    closes_later = (
        "struct(stored.close_ts, stored.close_seq) > struct(close_ts, close_seq)"
    )
    merge_exprs = {
        f"{field}{suffix}": f"if(stored IS NOT NULL AND {use_stored}, stored.{field}{suffix}, {field}{suffix})"
        for field, use_stored in (("open", opens_earlier), ("close", closes_later))
        for suffix in ("", "_ts", "_seq")
    }
    merge_exprs |= {
        "high": "greatest(high, stored.high)",
        "low": "least(low, stored.low)",
        "volume": "volume + coalesce(stored.volume, 0)",
        "part_count": "part_count + coalesce(stored.part_count, 0)",
    }
    return joined_bars.withColumns(
        {name: F.expr(expr) for name, expr in merge_exprs.items()}
    )


def validate_bar_count(n_bars: int) -> None:
    """Raise ValueError unless ``n_bars`` is a positive integer."""
    if isinstance(n_bars, bool) or not isinstance(n_bars, int) or n_bars < 1:
        raise ValueError(
            f"the bar count must be an integer of at least 1, not {n_bars!r}"
        )


def _with_interval_code(bars: DataFrame, interval: Interval) -> DataFrame:
    return bars.withColumn("interval_code", lit(interval.value))


def _normalize_intervals(intervals: Intervals) -> list[Interval]:
    if isinstance(intervals, Interval | str):
        intervals = [intervals]
    return list(dict.fromkeys(map(Interval, intervals)))
