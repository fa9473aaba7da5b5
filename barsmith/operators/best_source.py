"""Build price history from the cheapest available source for each bar.

Every requested series is built from base bars ("units"): bars of its own interval if it is
intraday, otherwise daily bars. Each base bar comes from the first available source:

``saved``    a completed saved bar of the same interval;
``rollup``   completed finer-grained saved bars that fully cover it, preferring the coarsest;
``trades``   the trades within its time range;
``partial``  saved bars that cover only part of it, or were downloaded before it ended.

Weekly and monthly bars are rolled up from daily bars, unless the completed bar is already stored.
They are ``partial`` if any session is partial, or if sessions are missing from the store and none
is built from trades; otherwise they are ``mixed`` if their sessions have different sources. The
store holds regular hours only, so extended hours always come from trades. All prices are
split-adjusted to current share units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    when,
)

from barsmith.functions.numbers import is_finite
from barsmith.functions.symbols import exchange_of
from barsmith.functions.times import (
    interval_minutes,
    micros_between,
    minutes,
    moment,
    period_start,
)
from barsmith.intervals import CALENDAR, Interval
from barsmith.operators.bars import PARTIAL_BAR_COLUMNS, resample_bars
from barsmith.operators.futures import is_active_on
from barsmith.operators.quality import is_outside_range
from barsmith.operators.requested_series import series_bars, resolve_series_feeds
from barsmith.operators.requests import (
    SERIES_KEY,
    get_servable_requests,
    serve_latest_bars,
    get_requested_series,
)
from barsmith.operators.saved import BAR_KEY, to_partial_bars, latest_versions
from barsmith.operators.sessions import on_bar_grid, with_session
from barsmith.operators.splits import adjust_splits
from barsmith.operators.ticks import filter_by_symbols
from barsmith.plans.joins import broadcast_if_small, lookup_join
from barsmith.plans.ranking import top_n_per_group
from barsmith.plans.sizing import repartition_if_large, reduce_groups
from barsmith.sources.market import Market
from barsmith.sources.scratch import materialize

SOURCES = ("saved", "rollup", "trades", "mixed", "partial")

_DAILY, _WEEKLY, _MONTHLY = (interval.value for interval in CALENDAR)
_CALENDAR_INTERVAL_CODES = [_WEEKLY, _MONTHLY]
_PERIOD_KEY = ["exchange", "interval_code", "trade_date"]
# Maximum number of symbols to push down as a filter on the trade scan, enabling file skipping.
_MAX_PUSHDOWN_SYMBOLS = 100
_UNIT_COLUMNS = (
    *SERIES_KEY,
    "period",
    "trade_date",
    "anchor",
    "datetime",
    *PARTIAL_BAR_COLUMNS,
    "source",
)


def history_best_source(market: Market, requests: DataFrame) -> DataFrame:
    """Return the latest bars for every request, each labelled with its ``source``."""
    servable_requests = get_servable_requests(requests)
    code = col("interval_code")
    units_per_bar = when(code == _WEEKLY, 7).when(code == _MONTHLY, 31).otherwise(1)
    max_units = col("n_bars") * units_per_bar
    unit_series = get_requested_series(
        servable_requests.withColumns(
            {"interval_code": _unit_interval(code), "n_bars": max_units}
        )
    )

    saved_bars = _get_valid_saved_bars(
        market, servable_requests.where("NOT extended_session")
    )
    session_bars = saved_bars.where(~code.isin(_CALENDAR_INTERVAL_CODES))
    stored_units = materialize(
        _build_stored_units(session_bars, unit_series, sized_by=market.bars), "units"
    )
    feeds = resolve_series_feeds(unit_series, market.contracts)
    uncovered_feeds = materialize(
        _find_uncovered_feeds(feeds, stored_units, market.sessions), "feeds"
    )
    trade_units = series_bars(
        market, _filter_ticks_for_feeds(market.ticks, uncovered_feeds), uncovered_feeds
    )
    best_units = _merge_by_source_priority(
        stored_units, trade_units.withColumn("source", lit("trades"))
    )

    bars = _bars_from_units(best_units, servable_requests, market.sessions)
    # The merge shuffles every bar, so skip it unless the store has weekly or monthly bars.
    if not market.bars.where(code.isin(_CALENDAR_INTERVAL_CODES)).isEmpty():
        period_bars = _get_completed_period_bars(
            saved_bars.where(code.isin(_CALENDAR_INTERVAL_CODES)), market.sessions
        )
        bars = _merge_by_source_priority(period_bars, bars)
    return serve_latest_bars(
        servable_requests,
        repartition_if_large(bars, SERIES_KEY),
        SERIES_KEY,
        also=["source"],
    )


def _unit_interval(code: Column) -> Column:
    """Return the base bar interval: daily for weekly and monthly series, otherwise unchanged."""
    return when(code.isin(_CALENDAR_INTERVAL_CODES), _DAILY).otherwise(code)


def _bars_from_units(
    units: DataFrame, requests: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Resample base bars to the requested intervals and derive each output bar's ``source``."""
    code = col("interval_code")
    series = requests.select(*SERIES_KEY).distinct()
    targets = series.withColumns(
        {"target": code, "interval_code": _unit_interval(code)}
    )
    source = expr("if(source = 'saved' AND target <> interval_code, 'rollup', source)")
    target_units = lookup_join(
        units, targets, SERIES_KEY, sized_by=requests
    ).withColumns({"source": source, "interval_code": col("target")})
    source_counts = [
        count_if(col("source") == name).alias(f"{name}_units") for name in SOURCES
    ]
    bars = resample_bars(
        target_units,
        ["symbol", "extended_session"],
        also=[expr("count(*) units"), *source_counts],
    )
    source = """
        CASE WHEN partial_units > 0 OR (trades_units = 0 AND units < session_count) THEN 'partial'
             WHEN saved_units = units THEN 'saved'
             WHEN rollup_units = units THEN 'rollup'
             WHEN trades_units = units THEN 'trades'
             ELSE 'mixed' END
    """
    return (
        bars.withColumn("exchange", exchange_of(col("symbol")))
        .join(
            broadcast_if_small(_build_calendar_periods(sessions)), _PERIOD_KEY, "left"
        )
        .withColumn("source", expr(source))
    )


def _merge_by_source_priority(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both inputs, keeping the bar with the highest-priority source per series and period."""
    candidates = left.select(*_UNIT_COLUMNS).unionByName(right.select(*_UNIT_COLUMNS))
    source_priority = array_position(lit(list(SOURCES)), col("source"))
    return _select_best_per_period(candidates, [source_priority])


def _select_best_per_period(
    candidates: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first candidate by ``order`` per series and period. Assumes small groups."""
    keys = ["period", *SERIES_KEY]
    return top_n_per_group(
        repartition_if_large(candidates, keys), keys, order, 1, "choice"
    ).drop("choice")


def _bar_end(start: Column, code: Column) -> Column:
    """Return a bar's end, capped at the session close; ``least`` skips a daily bar's null width."""
    return least(start + minutes(interval_minutes(code)), col("reg_close"))


def _get_valid_saved_bars(market: Market, requests: DataFrame) -> DataFrame:
    """Return the requested symbols' latest saved bars, validated, on-grid and split-adjusted."""
    latest_bars = reduce_groups(
        filter_by_symbols(market.bars, requests), BAR_KEY, latest_versions
    )
    partial_bars = to_partial_bars(
        latest_bars.where(is_finite("volume") & (col("volume") >= 0))
    )
    # Values that could not be parsed during a download were saved as zero.
    valid_bars = partial_bars.where(
        ~is_outside_range() & expr("0 NOT IN (open, high, low, close)")
    )
    aligned_bars = (
        with_session(valid_bars, market.sessions, time="datetime")
        .where(on_bar_grid())
        .withColumns({"anchor": col("reg_open"), "extended_session": lit(False)})
    )
    return adjust_splits(aligned_bars, market.splits, priced_on="downloaded_at")


def _build_stored_units(
    saved_bars: DataFrame, unit_series: DataFrame, sized_by: DataFrame
) -> DataFrame:
    """Build the best available base bars from the store; ``covered`` is in microseconds."""
    nested_interval_pairs = [
        f"{source.value}>{target.value}"
        for source in Interval
        for target in Interval
        if source.nests_in(target)
    ]
    start = col("datetime")
    code = col("interval_code")
    end = _bar_end(start, code)
    covered_micros = when(col("downloaded_at") >= end, micros_between(start, end))
    source_bars = saved_bars.withColumn("covered", covered_micros).withColumnRenamed(
        "interval_code", "saved_code"
    )
    regular_series = unit_series.where("NOT extended_session").select(
        "symbol", "interval_code"
    )
    joined_bars = lookup_join(
        source_bars, regular_series, ["symbol"], sized_by=sized_by
    )
    nested_bars = joined_bars.where(
        concat_ws(">", "saved_code", code).isin(nested_interval_pairs)
    )
    candidates = resample_bars(
        repartition_if_large(nested_bars, ["symbol", "trade_date"]),
        ["symbol", "extended_session", "saved_code", "reg_close"],
        within_sessions=True,
        also=[F.sum("covered").alias("covered")],
    )
    is_complete = col("covered").eqNullSafe(micros_between(start, end))
    source = when(~is_complete, "partial").when(col("saved_code") == code, "saved")
    order = [desc("covered"), col("saved_code") != code, "part_count", "saved_code"]
    return _select_best_per_period(candidates, order).withColumn(
        "source", source.otherwise("rollup")
    )


def _find_uncovered_feeds(
    feeds: DataFrame, stored_units: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the feeds with a required session that the store does not fully cover.

    Sessions older than the latest ``depth`` stored base bars are not required. ``needed_from`` and
    ``needed_until`` span the uncovered sessions. Both date arrays are bounded by the calendar size.
    """
    is_fully_covered = F.sum("covered") == micros_between(
        col("anchor"), col("reg_close")
    )
    newest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("trade_date"))
    stored_days = (
        stored_units.groupBy(*SERIES_KEY, "trade_date", "anchor", "reg_close")
        .agg(count("*").alias("units"), is_fully_covered.alias("whole"))
        .withColumn("units", F.sum("units").over(newest_first))
        .groupBy(col("symbol").alias("series"), *SERIES_KEY[1:])
        .agg(expr("collect_list(struct(trade_date, units, whole)) AS days"))
    )
    calendars = sessions.groupBy("exchange").agg(
        collect_list("trade_date").alias("dates")
    )
    covered_dates_sql = "coalesce(filter(days, day -> day.whole).trade_date, array())"
    uncovered_dates = F.filter(
        expr(f"array_except(dates, {covered_dates_sql})"),
        lambda date: is_active_on(date)
        & (col("oldest").isNull() | (date >= col("oldest"))),
    )
    opens = sessions.selectExpr(
        "exchange", "trade_date AS first", "ext_open AS needed_from"
    )
    closes = sessions.selectExpr(
        "exchange", "trade_date AS last", "ext_close AS needed_until"
    )
    return (
        feeds.join(stored_days, ["series", *SERIES_KEY[1:]], "left")
        .withColumn("exchange", exchange_of(col("symbol")))
        .withColumn(
            "oldest", expr("array_max(filter(days, d -> d.units >= depth).trade_date)")
        )
        .join(broadcast_if_small(calendars), "exchange")
        .withColumn("lacking", explode(array(uncovered_dates)))
        .withColumns({"first": array_min("lacking"), "last": array_max("lacking")})
        .join(broadcast_if_small(opens), ["exchange", "first"])
        .join(broadcast_if_small(closes), ["exchange", "last"])
        .select(*feeds.columns, "needed_from", "needed_until")
    )


def _filter_ticks_for_feeds(ticks: DataFrame, feeds: DataFrame) -> DataFrame:
    """Filter ticks to the feeds' symbols and time ranges. Skip the scan if ``feeds`` is empty."""
    bounds = F.min("needed_from").alias("needed_from"), F.max("needed_until").alias(
        "needed_until"
    )
    time_ranges = feeds.groupBy("symbol").agg(*bounds)
    symbols = [
        row.symbol
        for row in time_ranges.select("symbol").take(_MAX_PUSHDOWN_SYMBOLS + 1)
    ]
    if not symbols:
        return ticks.where(lit(False))
    if len(symbols) <= _MAX_PUSHDOWN_SYMBOLS:
        ticks = ticks.where(col("symbol").isin(symbols))
    min_ts, max_ts = feeds.agg(*(bound.cast("string") for bound in bounds)).first()
    candidate_ticks = ticks.where(col("ts").between(moment(min_ts), moment(max_ts)))
    matched_ticks = lookup_join(candidate_ticks, time_ranges, ["symbol"]).where(
        "needed_from <= ts AND ts < needed_until"
    )
    return matched_ticks.select(*ticks.columns)


def _build_calendar_periods(sessions: DataFrame) -> DataFrame:
    """Return each exchange's weeks and months with their ``session_count`` and ``period_end``."""
    return (
        sessions.withColumn("interval_code", explode(lit(_CALENDAR_INTERVAL_CODES)))
        .withColumn("trade_date", period_start(col("trade_date"), col("interval_code")))
        .groupBy(*_PERIOD_KEY)
        .agg(count("*").alias("session_count"), F.max("reg_close").alias("period_end"))
    )


def _get_completed_period_bars(saved_bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return saved weekly and monthly bars downloaded at or after their period's last close."""
    period_start_date = period_start(col("trade_date"), col("interval_code"))
    completed_bars = (
        saved_bars.withColumn("trade_date", period_start_date)
        .join(broadcast_if_small(_build_calendar_periods(sessions)), _PERIOD_KEY)
        .where("downloaded_at >= period_end")
        .withColumns(
            {"period": col("trade_date").cast("timestamp_ntz"), "source": lit("saved")}
        )
    )
    return top_n_per_group(
        completed_bars, ["period", *SERIES_KEY], ["datetime"], 1, "choice"
    )
