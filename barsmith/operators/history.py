"""Price history computed from trades, for a single request or a batch of requests."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from barsmith.functions.symbols import exchange_of, qualify_symbol
from barsmith.functions.times import moment, period_start
from barsmith.intervals import Interval
from barsmith.operators.bars import (
    BAR_COLUMNS,
    OHLCV,
    bar_start,
    validate_bar_count,
    last_n_bars,
    rollup_bars,
    build_session_bars,
    filter_to_lookback,
)
from barsmith.operators.futures import is_active_on
from barsmith.operators.requested_series import series_bars, resolve_series_feeds
from barsmith.operators.requests import (
    DEFAULT_BARS,
    DEFAULT_EXCHANGE,
    DEFAULT_INTERVAL,
    SERIES_KEY,
    get_servable_requests,
    serve_latest_bars,
    get_requested_series,
)
from barsmith.operators.sessions import to_exchange_time
from barsmith.operators.splits import adjust_splits
from barsmith.operators.ticks import filter_by_symbols, get_session_prices
from barsmith.plans.joins import lookup_join
from barsmith.plans.sizing import repartition_if_large
from barsmith.sources.market import Market

log = logging.getLogger(__name__)

# Default bar count for daily history: four years on a market that trades every day.
LONG_DAILY_BARS = 4 * 365


def history(
    market: Market,
    symbol: str,
    exchange: str = DEFAULT_EXCHANGE,
    interval: Interval | str = DEFAULT_INTERVAL,
    n_bars: int = DEFAULT_BARS,
    fut_contract: int | None = None,
    extended_session: bool = False,
    exchange_time: bool = False,
) -> DataFrame:
    """Return the latest ``n_bars`` split-adjusted bars for one symbol, oldest first.

    ``symbol`` is a ticker, a fully qualified ``EXCHANGE:TICKER`` name, or a futures root used with
    ``fut_contract``: 1 for the front contract, 2 for the next. An invalid interval, count or
    contract raises ValueError. A symbol without trades returns no rows and logs a warning.

    ``datetime`` is in UTC. ``exchange_time`` adds the ``exchange`` and ``local_datetime`` columns;
    ``local_datetime`` is null if the exchange's time zone is unknown.

    A first pass finds the start of the lookback window without shuffling trades. Only trades from
    that point on are read again, deduplicated and aggregated.
    """
    interval = Interval(interval)
    validate_bar_count(n_bars)
    qualified_symbol = qualify_symbol(symbol, exchange, fut_contract)
    prices = get_session_prices(market.ticks, market.sessions, extended_session)
    if fut_contract is None and not symbol.endswith("!"):
        prices = prices.where(col("symbol") == qualified_symbol)
    else:
        feeds = resolve_series_feeds(
            market.spark.range(1).select(qualified_symbol.alias("symbol")),
            market.contracts,
        )
        prices = lookup_join(prices, feeds.drop("series"), ["symbol"]).where(
            is_active_on()
        )

    start = _find_lookback_start(prices, interval, n_bars)
    if start is None:
        log.warning("no data for symbol %r on exchange %r", symbol, exchange)
    lookback_prices = prices.where(lit(False) if start is None else col("ts") >= start)
    bars = _build_adjusted_bars(
        lookback_prices, market.splits, interval, qualified_symbol
    )
    return (
        _format_history(bars, market, exchange_time).orderBy("datetime").limit(n_bars)
    )


def daily_history(
    market: Market,
    symbol: str,
    exchange: str = DEFAULT_EXCHANGE,
    days: int = LONG_DAILY_BARS,
) -> DataFrame:
    """Return long-term daily history for one symbol. ``days`` counts bars, not calendar days."""
    return history(market, symbol, exchange, Interval.daily, days)


def market_history(
    market: Market,
    interval: Interval | str = DEFAULT_INTERVAL,
    n_bars: int = DEFAULT_BARS,
    extended_session: bool = False,
    symbols: DataFrame | None = None,
    exchange_time: bool = False,
) -> DataFrame:
    """Return the latest split-adjusted bars for all traded symbols, or those in ``symbols``."""
    ticks = (
        market.ticks if symbols is None else filter_by_symbols(market.ticks, symbols)
    )
    interval = Interval(interval)
    prices = get_session_prices(ticks, market.sessions, extended_session)
    lookback_prices = filter_to_lookback(prices, interval, n_bars)
    bars = _build_adjusted_bars(lookback_prices, market.splits, interval, col("symbol"))
    # Only days in the lookback window were built, so the bar count bounds the size of each series.
    latest_bars = last_n_bars(repartition_if_large(bars, ["symbol"]), n_bars)
    return _format_history(latest_bars, market, exchange_time)


def history_batch(market: Market, requests: DataFrame) -> DataFrame:
    """Compute history from trades for a batch of requests, building each distinct series once."""
    servable_requests = get_servable_requests(requests)
    feeds = resolve_series_feeds(
        get_requested_series(servable_requests), market.contracts
    )
    # Each series is limited to its requested lookback, so no series key is skewed.
    bars = repartition_if_large(series_bars(market, market.ticks, feeds), SERIES_KEY)
    return serve_latest_bars(servable_requests, bars, SERIES_KEY)


def _format_history(bars: DataFrame, market: Market, exchange_time: bool) -> DataFrame:
    if not exchange_time:
        return bars.select(*BAR_COLUMNS)
    bars_with_exchange = bars.withColumn("exchange", exchange_of(col("symbol")))
    localized_bars = to_exchange_time(bars_with_exchange, market.exchanges)
    return localized_bars.select(
        "symbol", "exchange", "datetime", "local_datetime", *OHLCV
    )


def _build_adjusted_bars(
    trades: DataFrame, splits: DataFrame, interval: Interval, series_symbol: Column
) -> DataFrame:
    """Build bars labelled ``series_symbol``, split-adjusting by original symbol before rollup."""
    grain = interval if interval.minutes else Interval.daily
    bars = adjust_splits(build_session_bars(trades, grain), splits).withColumn(
        "symbol", series_symbol
    )
    return bars if grain is interval else rollup_bars(bars, grain, interval)


def _find_lookback_start(
    prices: DataFrame, interval: Interval, n_bars: int
) -> Column | None:
    """Return the start time of a series' latest ``n_bars`` bars, or None if it has no bars."""
    bar_starts = prices.select("trade_date", bar_start(interval).alias("datetime"))
    period = period_start(col("trade_date"), lit(interval.value))
    bar_key = col("datetime") if interval.minutes else period
    bars = bar_starts.groupBy(bar_key).agg(F.min("datetime").alias("start"))
    latest_bars = bars.orderBy(desc("start")).limit(n_bars)
    (start,) = latest_bars.agg(F.min("start").cast("string")).first()
    return None if start is None else moment(start)
