"""Point-in-time daily history for each request, without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from barsmith.intervals import Interval
from barsmith.operators.bars import OHLCV, trade_aggregates
from barsmith.operators.requests import (
    RESULT_COLUMNS,
    TYPICAL_BARS,
    get_well_formed_requests,
)
from barsmith.operators.splits import (
    apply_split_factor,
    split_factor,
    with_split_history,
)
from barsmith.operators.ticks import (
    aggregate_trades,
    distinct_ticks,
    filter_by_symbols,
    get_session_prices,
    trade_struct,
)
from barsmith.plans.joins import lookup_join
from barsmith.plans.ordered import OrderedGroups
from barsmith.plans.sizing import has_small_input
from barsmith.sources.market import Market
from barsmith.sources.scratch import materialize

# A trade becomes known at the later of its event time and its arrival time.
_KNOWN_AT = "greatest(ts, recv_ts)"
_DAY_KEY = ["symbol", "trade_date"]
_PAGE_DAYS = 32


def history_as_of(market: Market, requests: DataFrame) -> DataFrame:
    """Serve daily, regular-hours requests from the trades and splits known at ``requested_at``.

    Requests are never joined directly to trades. Most days are complete by the request time and
    come from the symbol's daily bars. For the few days still receiving trades, requests and
    trades are sorted together and each request takes the running OHLCV aggregate.
    """
    daily_requests = (
        get_well_formed_requests(requests.where("fut_contract IS NULL"))
        .where(f"interval_code = '{Interval.daily.value}' AND NOT extended_session")
        .select("request_id", "symbol", "n_bars", "requested_at")
    )
    days = _get_days_as_of_request(
        daily_requests, _collect_daily_bars(market, daily_requests)
    )
    complete_bars = days.where("last_known <= requested_at")
    partial_bars = _build_partial_day_bars(
        market, days.where("last_known > requested_at")
    )
    columns = (*RESULT_COLUMNS, "factor")
    bars = complete_bars.select(*columns).unionByName(partial_bars.select(*columns))
    return apply_split_factor(bars).drop("factor")


def _collect_daily_bars(market: Market, requests: DataFrame) -> DataFrame:
    """Collect each symbol's splits and daily bars (newest first, at most one per trading day)."""
    prices = get_session_prices(
        filter_by_symbols(market.ticks, requests), market.sessions
    )
    aggregates = (
        expr("min(anchor) AS datetime"),
        expr(f"min({_KNOWN_AT}) AS first_known"),
        expr(f"max({_KNOWN_AT}) AS last_known"),
        *trade_aggregates(),
    )
    daily_bars = aggregate_trades(
        prices.drop("exchange"), ["trade_date", "symbol"], aggregates
    )
    bar = struct("trade_date", "datetime", "first_known", "last_known", *OHLCV)
    histories = daily_bars.groupBy("symbol").agg(
        sort_array(collect_list(bar), asc=False).alias("days")
    )
    return materialize(with_split_history(histories, market.splits), "days")


def _get_days_as_of_request(requests: DataFrame, histories: DataFrame) -> DataFrame:
    """Return each request's latest days with a known trade and their point-in-time split factor."""
    factor = split_factor(col("trade_date"), col("requested_at").cast("date"))
    slice_key = ["symbol", "stretch_start", "stretch_days"]
    requests_with_bounds = _with_slice_bounds(requests, histories)
    slices = (
        requests_with_bounds.select(*slice_key)
        .distinct()
        .join(histories, "symbol")
        .withColumn("days", expr("slice(days, stretch_start + 1, stretch_days)"))
    )
    return (
        lookup_join(requests_with_bounds, slices, slice_key, fan_out=TYPICAL_BARS)
        .selectExpr(
            "request_id",
            "symbol",
            "requested_at",
            "splits",
            "inline(slice(filter(days, day -> day.first_known <= requested_at), 1, n_bars))",
        )
        .withColumn("factor", factor)
    )


def _with_slice_bounds(requests: DataFrame, histories: DataFrame) -> DataFrame:
    """Add the page-aligned bounds of the history slice that contains each request's days.

    The slice runs from the first page with a known day until it covers enough fully known pages.
    Its length is rounded to a power of two and its start is aligned to half that length, so
    requests share a small number of distinct slices.
    """
    known_times = f"slice(days, page * {_PAGE_DAYS} + 1, {_PAGE_DAYS}).first_known"
    page_indexes = f"sequence(0, int((size(days) - 1) DIV {_PAGE_DAYS}))"
    page_stats = histories.selectExpr(
        "symbol",
        f"transform({page_indexes}, page -> array_min({known_times})) AS begun",
        f"transform({page_indexes}, page -> struct(page, array_max({known_times}) AS at)) AS whole",
    )
    first_page = "array_position(transform(begun, at -> at <= requested_at), true)"
    cutoff_page = f"get(filter(whole, p -> p.at <= requested_at), int((n_bars - 1) DIV {_PAGE_DAYS}))"
    last_page = f"coalesce({cutoff_page}.page + 1, size(whole))"
    return (
        lookup_join(requests, page_stats, ["symbol"])
        .withColumn("first", expr(first_page))
        .where("first > 0")
        .withColumn(
            "pages", expr(f"shiftleft(1, int(ceil(log2({last_page} - first + 1))))")
        )
        .selectExpr(
            *requests.columns,
            f"int((first - 1) DIV pages * pages * {_PAGE_DAYS}) AS stretch_start",
            f"2 * pages * {_PAGE_DAYS} AS stretch_days",
        )
    )


def _build_partial_day_bars(market: Market, partial_days: DataFrame) -> DataFrame:
    """Build a bar for each request and day from the trades known at the request time."""
    request_events = partial_days.selectExpr(
        *_DAY_KEY,
        "requested_at AS at",
        "true AS is_request",
        "request_id AS id",
        "datetime",
        "factor",
    )
    staged_requests = materialize(request_events, "probes")
    prices = get_session_prices(market.ticks, market.sessions)
    partial_day_prices = lookup_join(
        prices, staged_requests.select(*_DAY_KEY).distinct(), _DAY_KEY, "left_semi"
    )
    trades = distinct_ticks(partial_day_prices).select(
        *_DAY_KEY,
        expr(f"{_KNOWN_AT} AS at"),
        lit(False).alias("is_request"),
        col("seq").alias("id"),
        trade_struct().alias("trade"),
        expr("coalesce(size, 0) AS size"),
    )
    events = trades.unionByName(staged_requests, allowMissingColumns=True)
    if not has_small_input(events):
        # Materialize the few remaining trades so sizing the groups does not rescan the full input.
        events = materialize(events, "events")
    ordered_events = OrderedGroups.of(events, _DAY_KEY, ["at", "is_request", "id"])
    return (
        ordered_events.with_running(
            first=(F.min, col("trade")),
            last=(F.max, col("trade")),
            high=(F.max, col("trade.price")),
            low=(F.min, col("trade.price")),
            volume=(F.sum, col("size")),
        )
        .rows()
        .where("is_request")
        .selectExpr(
            "*", "id AS request_id", "first.price AS open", "last.price AS close"
        )
    )
