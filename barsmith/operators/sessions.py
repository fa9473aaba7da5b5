"""Assigning rows to trading sessions and converting timestamps to exchange local time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    convert_timezone,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from barsmith.functions.times import (
    bucket_start,
    epoch_day,
    interval_minutes,
    minutes,
    interval_floor_div,
)
from barsmith.plans.joins import broadcast_if_small

SESSION_BOUNDS = ("ext_open", "reg_open", "reg_close", "ext_close")


def calendar_window() -> WindowSpec:
    """Return a per-exchange window in date order: one row per trading day at any data volume."""
    return Window.partitionBy("exchange").orderBy("trade_date")


def with_session(
    df: DataFrame,
    sessions: DataFrame,
    extended: bool = False,
    time: str = "ts",
    how: str = "inner",
) -> DataFrame:
    """Join each row to its exchange's session whose regular or extended hours contain ``time``.

    The open is inclusive and the close exclusive. Sessions are exploded by the UTC days they
    overlap, so a row is compared with one or two sessions instead of the whole calendar.
    """
    open_col, close_col = (
        ("ext_open", "ext_close") if extended else ("reg_open", "reg_close")
    )
    sessions_by_day = sessions.withColumnRenamed("exchange", "_exchange").withColumn(
        "_day", explode(sequence(epoch_day(open_col), epoch_day(close_col)))
    )
    in_session = expr(
        f"exchange = _exchange AND {open_col} <= {time} AND {time} < {close_col}"
    )
    joined = df.join(
        broadcast_if_small(sessions_by_day),
        in_session & (epoch_day(time) == col("_day")),
        how,
    )
    return joined.drop("_exchange", "_day")


def filter_session(
    ticks: DataFrame, sessions: DataFrame, extended: bool = False, time: str = "ts"
) -> DataFrame:
    """Keep rows in regular or extended hours; add ``trade_date`` and ``anchor`` (session open)."""
    session_open = col("ext_open" if extended else "reg_open")
    session_ticks = with_session(ticks, sessions, extended, time)
    return session_ticks.withColumn("anchor", session_open).drop(*SESSION_BOUNDS)


def filter_and_label_sessions(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Like ``filter_session``, for regular and extended hours in one pass, labeled by ``hours``."""
    extended = struct(lit("extended").alias("hours"), col("ext_open").alias("anchor"))
    regular = struct(lit("regular").alias("hours"), col("reg_open").alias("anchor"))
    labels = when(in_regular_hours(col("ts")), array(extended, regular))
    session_ticks = with_session(ticks, sessions, extended=True)
    return session_ticks.select("*", inline(labels.otherwise(array(extended)))).drop(
        *SESSION_BOUNDS
    )


def join_on_session_open(
    bars: DataFrame, sessions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join daily bars to the session whose regular open equals their ``datetime``."""
    session_opens = sessions.withColumn("datetime", col("reg_open"))
    return bars.join(broadcast_if_small(session_opens), ["exchange", "datetime"], how)


def in_regular_hours(time: Column) -> Column:
    """Check whether ``time`` falls within the regular hours of the row's joined session."""
    return (time >= col("reg_open")) & (time < col("reg_close"))


def on_bar_grid() -> Column:
    """Check whether a bar's start is aligned to an interval boundary of its joined session."""
    start = col("datetime")
    session_open = col("reg_open")
    expected_start = bucket_start(
        start, session_open, interval_minutes(col("interval_code"))
    )
    return start.eqNullSafe(coalesce(expected_start, session_open))


def session_phase(time: Column) -> Column:
    """Classify a time within its session's extended hours as ``pre``, ``regular`` or ``post``."""
    return (
        when(time < col("reg_open"), "pre")
        .when(time < col("reg_close"), "regular")
        .otherwise("post")
    )


def to_exchange_time(bars: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Add ``local_datetime`` and ``utc_offset_minutes``; both are null for an unknown exchange."""
    local_datetime = convert_timezone(lit("UTC"), col("tz"), "datetime")
    offset = interval_floor_div(col("local_datetime") - col("datetime"), minutes(1))
    return (
        bars.join(broadcast_if_small(exchanges), "exchange", "left")
        .withColumn("local_datetime", local_datetime)
        .withColumn("utc_offset_minutes", offset.cast("int"))
        .drop("tz")
    )
