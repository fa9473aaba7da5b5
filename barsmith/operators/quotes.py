"""Build quotes (last price, daily volume and change) from trades or the feed's quote updates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from barsmith.functions.numbers import percent_change
from barsmith.functions.times import epoch_to_timestamp, hour_start, moment
from barsmith.functions.variants import (
    json_type,
    variant_at,
    number_at,
    parse_strict,
    string_at,
)
from barsmith.operators.requests import validate_requests
from barsmith.operators.responses import split_frames
from barsmith.operators.sessions import in_regular_hours, session_phase, with_session
from barsmith.operators.ticks import (
    aggregate_trades,
    distinct_ticks,
    is_valid_tick,
    get_prices_for_days,
    get_session_prices,
    trade_struct,
)
from barsmith.plans.joins import broadcast_if_small, lookup_join
from barsmith.plans.ordered import OrderedGroups
from barsmith.sources.market import Market
from barsmith.sources.scratch import materialize

# Quote fields that hold instrument metadata rather than trading data.
DESCRIPTIVE_FIELDS = (
    "description",
    "local_description",
    "language",
    "exchange",
    "fractional",
    "is_tradable",
    "minmov",
    "minmove2",
    "original_name",
    "pricescale",
    "pro_name",
    "short_name",
    "type",
    "update_mode",
    "currency_code",
)
_CHANGE_FIELDS = ("ch", "chp", "rtc", "rchp", "current_session")
# The method name of a quote update and the fields extracted from it, grouped by JSON type.
QUOTE_METHOD = "quote_data"
NUMBER_FIELDS = ("lp", "lp_time", "volume", "ch", "chp", "rtc", "rchp")
STRING_FIELDS = ("current_session", "description")


def quote_snapshot(
    ticks: DataFrame,
    sessions: DataFrame,
    instruments: DataFrame,
    as_of: dt.datetime | str,
) -> DataFrame:
    """Return each instrument's last regular-hours price, time and that day's volume at ``as_of``.

    Finding the last trade needs no deduplication, so only the trades in each symbol's last
    session are shuffled, to compute the volume.
    """
    ticks_as_of = ticks.where(col("ts") <= moment(as_of))
    last_date = F.max("trade_date").alias("trade_date")
    last_sessions = (
        get_session_prices(ticks_as_of, sessions).groupBy("symbol").agg(last_date)
    )
    day_key = ["symbol", "trade_date"]
    last_trades = lookup_join(
        get_session_prices(ticks_as_of, sessions), last_sessions, day_key, "left_semi"
    )
    quotes = aggregate_daily_quotes(distinct_ticks(last_trades))
    return instruments.join(quotes, "symbol", "left").select(
        "symbol", "lp", "lp_time", "volume", *DESCRIPTIVE_FIELDS
    )


def aggregate_daily_quotes(trades: DataFrame) -> DataFrame:
    """Return the volume and the last trade's price, time and sequence number per symbol and day."""
    return (
        trades.groupBy("trade_date", "symbol")
        .agg(
            F.max(trade_struct()).alias("last"),
            expr("sum(coalesce(size, 0)) AS volume"),
        )
        .selectExpr(
            "symbol",
            "trade_date",
            "last.price AS lp",
            "last.ts AS lp_time",
            "last.seq AS lp_seq",
            "volume",
        )
    )


def quote_change(
    ticks: DataFrame, sessions: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """Return each symbol's price change, subsequent extended-hours price and session phase.

    ``ch`` and ``chp`` compare ``lp`` with the previous close; ``rchp`` compares ``rtc`` with ``lp``.
    """
    latest_prices = _get_latest_prices(
        ticks.where(col("ts") <= moment(as_of)), sessions
    )
    return _with_session_phase(latest_prices, sessions, as_of).select(
        "symbol", "lp", *_CHANGE_FIELDS
    )


def full_quote(
    market: Market,
    as_of: dt.datetime | str | None = None,
    symbols: Iterable[str] | str | None = None,
) -> DataFrame:
    """Return all 23 quote fields for ``symbols`` (default: all) at ``as_of`` (default: now).

    The first pass finds the prices without shuffling any trades. The second computes the volume
    of each symbol's last session only.
    """
    as_of = dt.datetime.now(dt.UTC) if as_of is None else as_of
    ticks_as_of = market.ticks.where(col("ts") <= moment(as_of))
    instruments = market.instruments
    if symbols is not None:
        is_requested = col("symbol").isin(
            [symbols] if isinstance(symbols, str) else list(symbols)
        )
        ticks_as_of = ticks_as_of.where(is_requested)
        instruments = instruments.where(is_requested)
    latest_prices = materialize(
        _get_latest_prices(ticks_as_of, market.sessions).drop("exchange"), "quotes"
    )
    last_trades = get_prices_for_days(
        ticks_as_of, market.sessions, latest_prices.select("symbol", "trade_date")
    )
    volumes = aggregate_trades(
        last_trades, ["symbol"], [expr("sum(coalesce(size, 0)) volume")]
    )
    quotes = instruments.join(latest_prices, "symbol", "left").join(
        volumes, "symbol", "left"
    )
    return _with_session_phase(quotes, market.sessions, as_of).select(
        "symbol", "lp", "lp_time", "volume", *_CHANGE_FIELDS, *DESCRIPTIVE_FIELDS
    )


def _get_latest_prices(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each symbol's last regular-hours trade with its daily and extended-hours changes."""
    trades = with_session(ticks.where(is_valid_tick()), sessions, extended=True)
    daily_last_trades = trades.groupBy("trade_date", "symbol", "exchange").agg(
        F.max(when(in_regular_hours(col("ts")), trade_struct())).alias("regular"),
        F.max(trade_struct()).alias("extended"),
    )
    last_price = col("lp")
    prev_close = col("previous")
    changes = {
        "ch": last_price - prev_close,
        "chp": percent_change(last_price, prev_close),
    }
    # From here on, a symbol has at most one row per trading day.
    return (
        daily_last_trades.withColumn(
            "last", F.max("regular").over(Window.partitionBy("symbol"))
        )
        .where("last IS NOT NULL")
        .groupBy("symbol", "exchange")
        .agg(
            expr("max(last).price AS lp"),
            expr("max(last).ts AS lp_time"),
            expr("max(if(regular = last, trade_date, NULL)) AS trade_date"),
            expr("max(if(regular < last, regular, NULL)).price AS previous"),
            expr("max(if(extended > last, extended, NULL)).price AS rtc"),
        )
        .withColumns({**changes, "rchp": percent_change(col("rtc"), last_price)})
    )


def _with_session_phase(
    df: DataFrame, sessions: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """Add ``current_session``, the session phase of each row's exchange at ``as_of``."""
    as_of_ts = moment(as_of)
    open_sessions = sessions.where(
        (col("ext_open") <= as_of_ts) & (as_of_ts < col("ext_close"))
    )
    phases = open_sessions.select(
        "exchange", session_phase(as_of_ts).alias("current_session")
    )
    joined = df.join(broadcast_if_small(phases), "exchange", "left")
    return joined.fillna("closed", "current_session")


def quote_at_request(
    requests: DataFrame, ticks: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the last regular-hours trade for each request's symbol as of the request time.

    This is an as-of join: requests and trades are sorted together and the latest trade is
    forward-filled. Hours with no requests for a symbol are pre-aggregated to their last trade.
    """
    request_events = validate_requests(requests).selectExpr(
        "symbol", "requested_at AS at", "request_id"
    )
    request_hours = request_events.select(
        "symbol", hour_start(col("at")).alias("hour")
    ).distinct()
    prices = get_session_prices(ticks, sessions).select(
        "symbol", hour_start(col("ts")).alias("hour"), trade_struct().alias("trade")
    )
    flagged_prices = lookup_join(
        prices, request_hours.withColumn("asked", lit(True)), ["symbol", "hour"], "left"
    )
    trades = (
        flagged_prices.groupBy(expr("if(asked, trade.ts, hour)"), "symbol")
        .agg(F.max("trade").alias("trade"))
        .selectExpr("symbol", "trade.ts AS at", "trade")
    )
    # Trades have a null request_id, so they sort before requests with the same timestamp.
    events = OrderedGroups.of(
        trades.unionByName(request_events, allowMissingColumns=True),
        ["symbol"],
        ["at", "request_id"],
        sized_by=ticks.select("symbol").union(request_events.select("symbol")),
    )
    return (
        events.with_running(last=(F.max, col("trade")))
        .rows()
        .where("request_id IS NOT NULL")
        .selectExpr("request_id", "symbol", "last.price AS lp", "last.ts AS lp_time")
    )


def quotes_from_messages(messages: DataFrame) -> DataFrame:
    """Merge partial quote updates into the latest quote for each symbol.

    Each field comes from the last update that contains it, so a missing field keeps its previous
    value while an explicit null clears it.
    """
    values = col("values")
    sort_key = struct("recv_ts", "request_id", "msg_seq", "frame_no")

    def get_latest_value(name: str) -> Column:
        extract = number_at if name in NUMBER_FIELDS else string_at
        is_present = variant_at(values, f"$.{name}").isNotNull()
        return max_by(extract(values, f"$.{name}"), when(is_present, sort_key)).alias(
            name
        )

    return (
        _extract_quote_updates(messages)
        .groupBy("symbol")
        .agg(
            *map(get_latest_value, NUMBER_FIELDS + STRING_FIELDS),
            count("*").alias("update_count"),
        )
        .withColumn("lp_time", epoch_to_timestamp(col("lp_time")))
    )


def _extract_quote_updates(messages: DataFrame) -> DataFrame:
    """Return the quote update frames with their ``symbol`` and ``values`` object."""

    def may_be_quote(col_name: str) -> Column:
        # The method name may use JSON Unicode escapes, so also parse any text containing them.
        return col(col_name).contains(QUOTE_METHOD) | col(col_name).contains("\\u")

    document = col("document")
    parsed = explode(array(parse_strict(col("body"), allow_nan=True)))
    return (
        split_frames(messages.where(may_be_quote("payload")).drop("symbol"))
        .where(may_be_quote("body"))
        .withColumn("document", parsed)
        .where(string_at(document, "$.m") == QUOTE_METHOD)
        .withColumn("symbol", string_at(document, "$.p[1].n"))
        .withColumn("values", variant_at(document, "$.p[1].v"))
        .where(col("symbol").isNotNull() & (json_type(col("values")) == "object"))
    )
