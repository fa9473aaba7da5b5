"""Coverage checks and gap filling for saved series, based on the trading calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    transform,
    when,
    zeroifnull,
)

from barsmith.functions.times import (
    epoch_micros,
    from_epoch_micros,
    interval_minutes,
    minutes,
)
from barsmith.intervals import INTRADAY, Interval
from barsmith.operators.requests import MAX_BARS
from barsmith.operators.saved import SAVED_SERIES_KEY, filter_by_interval
from barsmith.operators.series import get_positive_closes
from barsmith.operators.sessions import (
    join_on_session_open,
    calendar_window,
    on_bar_grid,
    with_session,
)
from barsmith.plans.joins import broadcast_if_small, lookup_join
from barsmith.plans.ordered import OrderedGroups
from barsmith.plans.sizing import repartition_for_expansion

_GRID_INTERVAL_CODES = [interval.value for interval in (*INTRADAY, Interval.daily)]
# All possible time zone offsets from UTC, in minutes.
_UTC_OFFSETS = range(-12 * 60, 14 * 60 + 1, 15)


def bar_gaps(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing bars within each daily or intraday series.

    Expected timestamps are never materialized. Each existing bar's slot index on its exchange's
    grid is computed arithmetically, and a jump between consecutive indices marks a gap.
    """

    def build_gap_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "first_missing": lag("next_time").over(window),
            "missing_bars": col("slot") - lag("slot").over(window) - 1,
        }

    slots = _assign_grid_slots(bars, sessions)
    return (
        OrderedGroups.of(
            slots, SAVED_SERIES_KEY, ["slot"], sized_by=bars, drop_copies=True
        )
        .with_nearby(build_gap_columns, before=1)
        .rows()
        .where("missing_bars > 0")
        .select(
            *SAVED_SERIES_KEY,
            from_epoch_micros(col("first_missing")).alias("first_missing"),
            from_epoch_micros(col("previous_time")).alias("last_missing"),
            "missing_bars",
        )
    )


def backfill_plan(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Plan one backfill request per saved daily series to cover all its missing sessions to date.

    A session counts as missing until its bar has been downloaded after the close. A request can
    only fetch the latest bars, so its lookback must extend to the first missing session.
    """
    # Both arrays hold at most one entry per trading day.
    calendars = sessions.groupBy("exchange").agg(
        collect_list(struct("trade_date", "reg_open")).alias("calendar")
    )
    series = (
        join_on_session_open(filter_by_interval(bars, Interval.daily), sessions, "left")
        .groupBy("symbol", "exchange")
        .agg(
            expr("min(datetime) AS earliest"),
            expr(
                "collect_set(if(downloaded_at >= reg_close, trade_date, NULL)) AS settled"
            ),
        )
    )
    return (
        series.join(broadcast_if_small(calendars), "exchange")
        .withColumn(
            "due", expr("filter(calendar, day -> day.reg_open >= earliest).trade_date")
        )
        .withColumn("missing", expr("explode(array(array_except(due, settled)))"))
        .where("size(missing) > 0")
        .withColumn("first_missing", array_min("missing"))
        .selectExpr(
            "symbol",
            "first_missing",
            "bigint(size(missing)) AS missing_sessions",
            f"least(size(filter(due, day -> day >= first_missing)), {MAX_BARS}) AS n_bars",
        )
    )


def filled_close_panel(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one close per symbol and session, forward-filling sessions without a valid bar."""
    numbered_sessions = sessions.withColumn(
        "session_no", row_number().over(calendar_window())
    )
    # The calendar join leaves at most one bar per symbol and trading day.
    next_session_no = lead("session_no").over(
        Window.partitionBy("symbol").orderBy("session_no")
    )
    dates = numbered_sessions.select("exchange", "session_no", "trade_date")
    return (
        join_on_session_open(get_positive_closes(bars), numbered_sessions)
        .withColumn(
            "carried", coalesce(next_session_no - col("session_no") - 1, lit(0))
        )
        .withColumn("stale_sessions", expr("explode(sequence(0, carried))"))
        .withColumn("session_no", expr("session_no + stale_sessions"))
        .drop("trade_date")
        .join(broadcast_if_small(dates), ["exchange", "session_no"])
        .select("symbol", "trade_date", "close", "stale_sessions")
    )


def shifted_downloads(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Detect downloads that were saved in the downloading host's time zone instead of UTC.

    ``shift_minutes`` is the UTC offset that, when subtracted, aligns the most bars with the
    calendar grid. Ties resolve to the smallest absolute offset and are marked ``ambiguous``:
    review these before applying them. A shift that leaves every bar on the grid is undetectable,
    such as whole hours for hourly bars on a market that never closes. Offsets are tested only on
    downloads with at least one off-grid bar.
    """

    def with_on_grid_flag(df: DataFrame) -> DataFrame:
        session_bars = with_session(df, sessions, time="datetime", how="left")
        return session_bars.withColumn("on_grid", on_bar_grid())

    def select_best_shift(tiebreak_sql: str) -> Column:
        return expr(f"max_by(shift, struct(on_grid, {tiebreak_sql}))")

    bar_times = bars.where(col("interval_code").isin(_GRID_INTERVAL_CODES)).select(
        "download_id", "pos", "exchange", "interval_code", "datetime"
    )
    off_grid_downloads = (
        with_on_grid_flag(bar_times)
        .where("NOT on_grid")
        .select("download_id")
        .distinct()
    )
    candidate_bars = lookup_join(
        bar_times, off_grid_downloads, ["download_id"], "left_semi"
    ).distinct()
    shifted_bars = (
        repartition_for_expansion(candidate_bars, len(_UTC_OFFSETS))
        .withColumn("shift", explode(lit(list(_UTC_OFFSETS))))
        .withColumn("datetime", col("datetime") - minutes(col("shift")))
    )
    return (
        with_on_grid_flag(shifted_bars)
        .groupBy("download_id", "shift")
        .agg(expr("count(*) AS bar_count"), expr("count_if(on_grid) AS on_grid"))
        .groupBy("download_id", "bar_count")
        .agg(
            select_best_shift("-abs(shift), shift").alias("shift_minutes"),
            expr("max(on_grid) FILTER (WHERE shift = 0) AS on_grid_as_saved"),
            expr("max(on_grid) AS on_grid_unshifted"),
            (select_best_shift("shift") != select_best_shift("-shift")).alias(
                "ambiguous"
            ),
        )
        .where("shift_minutes <> 0")
    )


def _slot_width(code: Column, session_length: Column) -> Column:
    """Return the bar width in microseconds; a daily bar spans the whole session."""
    return coalesce(interval_minutes(code).cast("long") * 60_000_000, session_length)


def _last_slot_index(code: Column, session_length: Column) -> Column:
    """Return the zero-based index of a session's last bar, given its length in microseconds."""
    return call_function("div", session_length - 1, _slot_width(code, session_length))


def _build_session_grid(sessions: DataFrame) -> DataFrame:
    """Add current and adjacent session times in microseconds, and prior bar counts per interval."""
    window = calendar_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    start = epoch_micros(col("reg_open"))
    bar_counts = transform(
        lit(_GRID_INTERVAL_CODES),
        lambda code: _last_slot_index(code, col("length")) + 1,
    )
    prior_bar_counts = (
        F.sum(col("counts")[i]).over(preceding_window)
        for i in range(len(_GRID_INTERVAL_CODES))
    )
    return (
        sessions.withColumns(
            {"start": start, "length": epoch_micros(col("reg_close")) - start}
        )
        .withColumn("counts", bar_counts)
        .withColumns(
            {
                "bars_before": array(*prior_bar_counts),
                "next_start": lead("start").over(window),
                "previous_start": lag("start").over(window),
                "previous_length": lag("length").over(window),
            }
        )
    )


def _assign_grid_slots(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each on-grid bar's ``slot`` index and the previous and next expected timestamps."""
    code, time = col("interval_code"), col("time")
    length = col("length")
    previous_length = col("previous_length")
    previous_last_offset = _last_slot_index(code, previous_length) * _slot_width(
        code, previous_length
    )
    interval_index = array_position(lit(_GRID_INTERVAL_CODES), code).cast("int")
    aligned_bars = (
        with_session(
            bars.where(code.isin(_GRID_INTERVAL_CODES)),
            _build_session_grid(sessions),
            time="datetime",
        )
        .withColumns(
            {"time": epoch_micros(col("datetime")), "width": _slot_width(code, length)}
        )
        .where("(time - start) % width = 0")
    )
    slot = zeroifnull(element_at("bars_before", interval_index)) + expr(
        "(time - start) DIV width"
    )
    previous_time = when(time > col("start"), time - col("width")).otherwise(
        col("previous_start") + previous_last_offset
    )
    return aligned_bars.select(
        *SAVED_SERIES_KEY,
        slot.alias("slot"),
        previous_time.alias("previous_time"),
        expr(
            "if(time + width < start + length, time + width, next_start) AS next_time"
        ),
    )
