"""Build multiple series from trades at once, each with its own interval, hours and depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    struct,
    when,
)

from barsmith.functions.times import bucket_start, interval_minutes, period_start
from barsmith.operators.bars import resample_bars, trade_aggregates
from barsmith.operators.futures import is_active_on, roll_schedule
from barsmith.operators.sessions import in_regular_hours, with_session
from barsmith.operators.splits import adjust_splits
from barsmith.operators.ticks import TRADE_COLUMNS, aggregate_trades, is_valid_tick
from barsmith.plans.joins import lookup_join
from barsmith.sources.market import Market
from barsmith.sources.scratch import materialize


def resolve_series_feeds(series: DataFrame, contracts: DataFrame) -> DataFrame:
    """Map each requested series to its source ``symbol`` and date range (see ``is_active_on``).

    The requested name moves from ``symbol`` to ``series``. A continuous series maps to the
    contracts in its roll schedule; any other series maps to its own symbol.
    """
    schedule = roll_schedule(contracts).select(
        "series", "symbol", "held_after", "held_through"
    )
    return (
        series.withColumnRenamed("symbol", "series")
        .join(schedule, "series", "left")
        .withColumn("symbol", coalesce("symbol", "series"))
    )


def series_bars(
    market: Market, ticks: DataFrame, feeds: DataFrame, has_copies: bool = True
) -> DataFrame:
    """Build at least the latest ``depth`` split-adjusted bars for every series in ``feeds``.

    A first pass finds each series' lookback window without shuffling any trades. Trades in that
    window are then pre-aggregated into buckets that never cross a requested bar's boundary: one
    per minute within the intraday lookback and, before that, one each for a session's regular and
    extended hours. Only these aggregates are replicated per series.
    """
    ts, is_regular = col("ts"), col("regular")
    session_trades = with_session(
        ticks.where(is_valid_tick()), market.sessions, extended=True
    )
    flagged_trades = session_trades.withColumn("regular", in_regular_hours(ts))
    feed_lookbacks = materialize(_with_lookback_start(feeds, flagged_trades), "feeds")
    is_intraday = interval_minutes(col("interval_code")).isNotNull()
    symbol_lookbacks = feed_lookbacks.groupBy("symbol").agg(
        F.min("since").alias("since"),
        F.min(when(is_intraday, col("since"))).alias("fine_since"),
    )
    minute_start = greatest(
        bucket_start(ts, col("ext_open"), 1),
        when(is_regular, bucket_start(ts, col("reg_open"), 1)),
    )
    trades = lookup_join(
        flagged_trades, symbol_lookbacks, ["symbol"], sized_by=ticks
    ).where("trade_date >= since")
    bucket_key = ["trade_date", "symbol", "datetime", "regular", "ext_open", "reg_open"]
    bucketed = trades.withColumn(
        "datetime", when(expr("trade_date >= fine_since"), minute_start)
    )
    projected = bucketed.select(*bucket_key, *TRADE_COLUMNS)
    base_bars = aggregate_trades(projected, bucket_key, trade_aggregates(), has_copies)
    series_base_bars = (
        lookup_join(
            adjust_splits(base_bars, market.splits),
            feed_lookbacks,
            ["symbol"],
            sized_by=ticks,
        )
        .where(
            is_active_on()
            & expr("trade_date >= since AND (extended_session OR regular)")
        )
        .withColumn("symbol", col("series"))
        .withColumn("anchor", expr("if(extended_session, ext_open, reg_open)"))
    )
    return resample_bars(series_base_bars, ["symbol", "extended_session"])


def _with_lookback_start(feeds: DataFrame, trades: DataFrame) -> DataFrame:
    """Add ``since``, a start date that covers ``depth`` bars, or all bars if there are fewer.

    Feeds with no trades are dropped.
    """
    interval_code = col("interval_code")

    def extend_lookback(acc: Column, day: Column) -> Column:
        active_minutes = when(col("extended_session"), day["extended"]).otherwise(
            day["regular"]
        )
        since = period_start(day["trade_date"], interval_code)
        # An intraday bucket holds at most `width` active minutes; a longer period counts once.
        is_new_period = ~since.eqNullSafe(acc["since"])
        bar_count = acc["bars"] + coalesce(
            ceil(active_minutes / col("width")), is_new_period.cast("long")
        )
        is_needed = (
            (acc["bars"] < col("depth"))
            & (active_minutes > 0)
            & is_active_on(day["trade_date"])
        )
        return when(
            is_needed, struct(bar_count.alias("bars"), since.alias("since"))
        ).otherwise(acc)

    initial_value = expr("cast(struct(0, NULL) AS struct<bars: bigint, since: date>)")
    since = aggregate("days", initial_value, extend_lookback)["since"]
    return (
        feeds.join(_estimate_active_minutes(trades), "symbol")
        .withColumn("width", interval_minutes(interval_code))
        .select(*feeds.columns, explode(array(since)).alias("since"))
        .where("since IS NOT NULL")
    )


def _estimate_active_minutes(trades: DataFrame) -> DataFrame:
    """Return each symbol's trading ``days``, newest first, with a lower bound on active minutes.

    The bound is the number of bits set in a 64-bit minute mask, which aggregates without a sort.
    """

    def build_minute_mask(open_col: str) -> str:
        return f"shiftleft(1L, int((ts - {open_col}) DIV interval '1' minute % 64))"

    return (
        trades.groupBy("symbol", "trade_date")
        .agg(
            expr(f"bit_count(bit_or({build_minute_mask('ext_open')})) AS extended"),
            expr(
                f"bit_count(bit_or(if(regular, {build_minute_mask('reg_open')}, 0))) AS regular"
            ),
        )
        .groupBy("symbol")
        .agg(
            expr(
                "sort_array(collect_list(struct(trade_date, extended, regular)), false) days"
            )
        )
    )
