"""Jobs that ingest the trade feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when, year

from barsmith.functions.times import as_utc, epoch_day, moment
from barsmith.operators.bars import trade_aggregates
from barsmith.operators.estimates import daily_symbol_sketches
from barsmith.operators.quality import classify_ticks
from barsmith.operators.sessions import with_session
from barsmith.operators.ticks import (
    aggregate_trades,
    is_valid_tick,
    get_prices_for_days,
    get_session_prices,
)
from barsmith.plans.sizing import has_small_input
from barsmith.sources.market import Market
from barsmith.sources.scratch import materialize, materialize_with_source_stats
from barsmith.sources.tables import Table, overwrite_table

_DAY_KEYS = ["symbol", "trade_date"]
_LAST_ARRIVAL = "string(max(recv_ts)) AS last_arrival"


def load_ticks(market: Market, out: str) -> DataFrame:
    """Write valid trades and quarantine the rest in ``<out>/ticks``, accounting for every row.

    The table is partitioned into ``area=accepted`` and ``area=quarantine``, then by trade ``year``.
    Both areas are committed atomically, so an interrupted run cannot lose rows between them.
    The returned counts are computed from the stored rows.
    """
    area = expr("if(outcome = 'accepted', 'accepted', 'quarantine')")
    partition_cols = {"area": area, "year": year("ts")}
    classified = classify_ticks(market.ticks, market.instruments).withColumns(
        partition_cols
    )
    sorted_df = classified.sortWithinPartitions(*partition_cols, "symbol", "ts")
    return (
        overwrite_table(sorted_df, f"{out}/ticks", partitionBy=list(partition_cols))
        .groupBy("exchange", expr("date(recv_ts) AS recv_date"), "outcome")
        .agg(count("*").alias("row_count"))
    )


def refresh_daily_bars(
    market: Market, out: str, until: dt.datetime | str | None = None
) -> DataFrame:
    """Incrementally update ``<out>/bars`` with trades received before ``until`` (default: all).

    The job tracks processed files and a ``recv_ts`` high-water mark. New files and later arrivals
    determine the affected days, which are recomputed from all their trades. Files can therefore
    arrive arbitrarily late, and no tick is double-counted. A feed passed as a DataFrame has no
    files to track and is read in full. Only new or changed bars are written.
    """
    table = Table(market.spark, f"{out}/bars", _DAY_KEYS, epoch_day("trade_date"))
    processed_files = Table(market.spark, f"{out}/read_files")
    # List files before opening the feed, so that no unread file is marked as processed.
    listing = market.files("ticks")
    files = None if listing is None else materialize(listing, "files")
    feed = new_ticks = market.read("ticks")

    start = as_utc(table.progress.get("read_until", dt.datetime.min))
    cutoff = dt.datetime.max if until is None else max(start, as_utc(until))
    is_incremental = files is not None and processed_files.version > 0
    if is_incremental:
        new_paths = [
            file.path for file in files.subtract(processed_files.read()).collect()
        ]
        late_ticks = market.read("ticks", new_paths).where(
            col("recv_ts") < moment(start)
        )
        new_ticks = feed.where(col("recv_ts") >= moment(start)).unionByName(late_ticks)
        ticks_to_process = new_ticks.where(col("recv_ts") < moment(cutoff))
        affected_days, last_arrival = _find_affected_days(
            ticks_to_process, market.sessions
        )
    elif until is None:
        (last_arrival,) = new_ticks.selectExpr(_LAST_ARRIVAL).first()
    end = max(start, _feed_end_time(last_arrival)) if until is None else cutoff
    is_before_end = col("recv_ts") < moment(end)

    if is_incremental:
        prices = get_prices_for_days(
            feed.where(is_before_end), market.sessions, affected_days
        )
        prices = _materialize_trades(prices.drop("exchange", "anchor"))
    else:
        prices = affected_days = get_session_prices(
            new_ticks.where(is_before_end), market.sessions
        )
    recv_aggs = F.min("recv_ts").alias("first_recv_ts"), F.max("recv_ts").alias(
        "last_recv_ts"
    )
    bars = aggregate_trades(
        prices.drop("exchange"), _DAY_KEYS, [*trade_aggregates(), *recv_aggs]
    )
    has_changed = ~struct(*bars.columns).eqNullSafe(col("stored"))
    table.upsert(
        table.match(bars, zones_from=affected_days).where(has_changed).drop("stored"),
        progress={"read_until": end.isoformat()},
    )
    if files is not None:
        processed_files.replace(files)
    elif processed_files.version:
        # The high-water mark advanced without reading the files, so clear the processed file list.
        processed_files.replace(processed_files.read().limit(0))
    return table.read().withColumnRenamed("part_count", "tick_count")


def store_symbol_sketches(market: Market, out: str) -> DataFrame:
    """Write a sketch of the symbols traded per exchange and day to ``<out>/sketches``."""
    return overwrite_table(
        daily_symbol_sketches(market.ticks, market.sessions), f"{out}/sketches"
    )


def _find_affected_days(
    ticks: DataFrame, sessions: DataFrame
) -> tuple[DataFrame, str | None]:
    """Find the symbol-days affected by ``ticks`` and the latest arrival time, in one pass."""
    observation = Observation()
    days = (
        with_session(ticks, sessions, how="left")
        .groupBy("symbol", when(is_valid_tick(), col("trade_date")).alias("trade_date"))
        .agg(F.max("recv_ts").alias("recv_ts"))
        .observe(observation, expr(_LAST_ARRIVAL))
        .where("trade_date IS NOT NULL")
    )
    affected_days = materialize(days.select(*_DAY_KEYS), "touched")
    return affected_days, observation.get["last_arrival"]


def _materialize_trades(prices: DataFrame) -> DataFrame:
    """Materialize trades filtered from a large feed, so passes for skewed days do not rescan it."""
    return (
        prices
        if has_small_input(prices)
        else materialize_with_source_stats(prices, "prices")
    )


def _feed_end_time(last_ts: str | None) -> dt.datetime:
    """Return the feed's exclusive end time: one microsecond after the last arrival."""
    return (
        dt.datetime.min
        if last_ts is None
        else as_utc(last_ts) + dt.timedelta(microseconds=1)
    )
