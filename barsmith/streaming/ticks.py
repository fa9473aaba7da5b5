"""Streaming jobs that incrementally update tables from the trade feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, struct

from barsmith.functions.times import epoch_day, epoch_hour, hour_start, micros_between
from barsmith.intervals import Interval
from barsmith.operators.bars import (
    BAR_COLUMNS,
    merge_stored_bars,
    bar_start,
    build_session_bars,
)
from barsmith.operators.quotes import aggregate_daily_quotes
from barsmith.operators.sessions import filter_session
from barsmith.operators.ticks import is_valid_tick, filter_by_symbols
from barsmith.sources.ledgers import Ledger
from barsmith.sources.market import Market
from barsmith.sources.tables import Table
from barsmith.streaming.runner import Pace, validate_static_inputs, run_stream

# A trade is late if it is received more than this many seconds after its event time.
LATE_SECONDS = 60


def stream_new_trades(
    market: Market,
    out: str,
    pace: Pace,
    table: Table,
    update_table: Callable[[DataFrame, dict], None],
    symbols: DataFrame | None = None,
) -> None:
    """Stream the feed, passing ``update_table`` the valid trades that ``table`` has not processed.

    The callback also receives the progress to commit with its last write, which must be to
    ``table``.
    """
    ledger = _open_ledger(market, out)

    def process_batch(batch: DataFrame, _: int) -> None:
        ledger.admit(batch if symbols is None else filter_by_symbols(batch, symbols))
        if ledger.is_ahead_of(table):
            update_table(ledger.unread(table), ledger.mark)

    ticks = market.stream("ticks", pace.max_files_per_batch)
    run_stream(ticks.where(is_valid_tick()), process_batch, out, pace)


def stream_minute_bars(market: Market, out: str, pace: Pace = Pace()) -> DataFrame:
    """Maintain extended-hours one-minute bars in ``<out>/bars``, updating them for late trades."""
    table = Table(
        market.spark, f"{out}/bars", ["symbol", "datetime"], epoch_hour("datetime")
    )

    def upsert_bars(ticks: DataFrame, progress: dict) -> None:
        trades = filter_session(ticks, market.sessions, extended=True)
        partial_bars = build_session_bars(
            trades, Interval.min_1, has_copies=False
        ).drop("trade_date", "anchor")
        bar_starts = trades.select(bar_start(Interval.min_1).alias("datetime"))
        matched = table.match(partial_bars, zones_from=bar_starts)
        table.upsert(merge_stored_bars(matched).drop("stored"), progress=progress)

    stream_new_trades(market, out, pace, table, upsert_bars)
    return table.read().selectExpr(*BAR_COLUMNS, "part_count AS tick_count")


def stream_quotes(
    market: Market, out: str, pace: Pace = Pace(), watchlist: DataFrame | None = None
) -> DataFrame:
    """Maintain the daily last price, last trade time and volume of a watchlist in ``<out>/quotes``.

    The watchlist defaults to the instruments whose ``update_mode`` is ``streaming``. Other symbols'
    trades are dropped, so resuming with a different watchlist raises ValueError.
    """
    if watchlist is None:
        watchlist = market.instruments.where("update_mode = 'streaming'")
    validate_static_inputs(market.spark, out, watchlist=watchlist.select("symbol"))
    table = Table(
        market.spark, f"{out}/quotes", ["symbol", "trade_date"], epoch_day("trade_date")
    )

    def upsert_quotes(ticks: DataFrame, progress: dict) -> None:
        trades = filter_session(ticks, market.sessions)
        stored_last_trade = struct("stored.lp_time", "stored.lp_seq", "stored.lp")
        quotes = (
            table.match(aggregate_daily_quotes(trades), zones_from=trades)
            .withColumn(
                "last", greatest(struct("lp_time", "lp_seq", "lp"), stored_last_trade)
            )
            .selectExpr(
                "symbol",
                "trade_date",
                "last.*",
                "volume + coalesce(stored.volume, 0) volume",
            )
        )
        table.upsert(quotes, progress=progress)

    stream_new_trades(market, out, pace, table, upsert_quotes, watchlist)
    return table.read().select("symbol", "trade_date", "lp", "lp_time", "volume")


def stream_feed_health(market: Market, out: str, pace: Pace = Pace()) -> DataFrame:
    """Maintain hourly duplicate, invalid and late tick counts per exchange in ``<out>/health``."""
    ledger = _open_ledger(market, out)
    table = Table(
        market.spark, f"{out}/health", ["exchange", "recv_hour"], epoch_day("recv_hour")
    )
    count_columns = ("row_count", "tick_count", "broken_count", "late_count")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Duplicates are counted too, so a replayed batch can only be detected by its ID.
        if table.progress.get("batch_id") == batch_id:
            return
        ledger.admit(batch)
        hourly_metrics = _compute_hourly_health(batch, ledger.unread(table))
        totals = table.match(
            hourly_metrics, batch.selectExpr("recv_ts AS recv_hour")
        ).selectExpr(
            *table.key,
            *(
                f"{name} + coalesce(stored.{name}, 0) AS {name}"
                for name in count_columns
            ),
            "greatest(max_delay_us, stored.max_delay_us) AS max_delay_us",
        )
        table.upsert(totals, progress={**ledger.mark, "batch_id": batch_id})

    run_stream(
        market.stream("ticks", pace.max_files_per_batch), process_batch, out, pace
    )
    return table.read()


def _open_ledger(market: Market, out: str) -> Ledger:
    return Ledger(
        market.spark, f"{out}/seen_ticks", ["symbol", "seq"], epoch_hour("recv_ts")
    )


def _compute_hourly_health(raw_ticks: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Compute hourly health metrics from a batch's raw rows and its new, deduplicated ticks."""
    tick_metrics = new_ticks.select(
        "exchange",
        "recv_ts",
        is_valid_tick().alias("usable"),
        micros_between(col("ts"), col("recv_ts")).alias("delay"),
    )
    return (
        raw_ticks.selectExpr("exchange", "recv_ts", "true AS delivered")
        .unionByName(tick_metrics, allowMissingColumns=True)
        .groupBy("exchange", hour_start(col("recv_ts")).alias("recv_hour"))
        .agg(
            expr("count(delivered) AS row_count"),
            expr("count(usable) AS tick_count"),
            expr("count_if(NOT usable) AS broken_count"),
            expr(f"count_if(delay > {LATE_SECONDS * 1_000_000}) AS late_count"),
            expr("max(delay) AS max_delay_us"),
        )
    )
