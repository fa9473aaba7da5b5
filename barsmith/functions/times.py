"""Time expressions.

Timestamps are ``timestamp_ntz`` values in UTC. Only interval arithmetic is used on them,
because ``timestampdiff`` and ``date_trunc`` depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    expr,
    floor,
    lit,
    rint,
    trunc,
    try_element_at,
    when,
)

from barsmith.intervals import INTRADAY, Interval

# Epoch seconds of 0001-01-01 and 10000-01-01, the limits of a SQL timestamp.
_MIN_EPOCH_SECONDS = -62_135_596_800
_END_EPOCH_SECONDS = 253_402_300_800
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_MICROSECOND = "interval '0.000001' second"


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """Convert a datetime or ISO string to a naive UTC datetime. Naive input is treated as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.astimezone(dt.UTC).replace(tzinfo=None) if value.tzinfo else value


def moment(value: dt.datetime | str) -> Column:
    """Return a timestamp literal that is independent of the host and session time zones."""
    return expr(f"timestamp_ntz'{as_utc(value).isoformat(' ')}'")


def seconds(count: float) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return expr(f"make_dt_interval(0, 0, 0, {count:.6f})")


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` whole minutes."""
    return expr("interval '1' minute") * count


def interval_floor_div(duration: Column, step: Column) -> Column:
    """Return the integer quotient of the intervals ``duration`` and ``step``."""
    return call_function("div", duration, step)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return interval_floor_div(end - start, expr(_MICROSECOND))


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), ts)


def from_epoch_micros(micros: Column | int) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def epoch_day(name: str) -> Column:
    """Return days since the Unix epoch for the named date or timestamp column."""
    return expr(f"unix_date(cast({name} AS date))")


def epoch_hour(name: str) -> Column:
    """Return hours since the Unix epoch for the named timestamp column."""
    return interval_floor_div(col(name) - expr(_EPOCH), minutes(60))


def epoch_to_timestamp(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """Convert float epoch seconds to wall-clock time in ``tz``, to the nearest microsecond.

    Returns null if the input is null, NaN, or outside the years 1 to 9999.
    """
    whole_seconds = floor(epoch_seconds)
    micros = whole_seconds * 1_000_000 + rint(
        (epoch_seconds - whole_seconds) * 1e6
    ).cast("long")
    is_valid = (epoch_seconds >= _MIN_EPOCH_SECONDS) & (
        epoch_seconds < _END_EPOCH_SECONDS
    )
    ts = from_epoch_micros(when(is_valid, micros))
    return ts if tz == "UTC" else convert_timezone(lit("UTC"), lit(tz), ts)


def interval_minutes(code: Column) -> Column:
    """Return the width in minutes of an intraday interval code, or null for any other code."""
    widths = ", ".join(
        f"'{interval.value}', {interval.minutes}" for interval in INTRADAY
    )
    return try_element_at(expr(f"map({widths})"), code)


def bucket_start(ts: Column, anchor: Column, width_minutes: Column | int) -> Column:
    """Return the start of the bucket containing ``ts``, aligned to an earlier ``anchor``."""
    width = minutes(width_minutes)
    return anchor + width * interval_floor_div(ts - anchor, width)


def hour_start(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return bucket_start(ts, ts.cast("date").cast("timestamp_ntz"), 60)


def period_start(trade_date: Column, code: Column) -> Column:
    """Truncate a date to the start of its calendar day, week (Monday) or month."""
    return (
        when(code == Interval.weekly.value, trunc(trade_date, "week"))
        .when(code == Interval.monthly.value, trunc(trade_date, "month"))
        .otherwise(trade_date)
    )


def change_type_since(
    cutoff: dt.datetime | str, first_ts_col: str, last_ts_col: str
) -> Column:
    """Classify a row as kept, inserted or updated by the input at or after ``cutoff``.

    ``first_ts_col`` and ``last_ts_col`` hold the timestamps of the row's earliest and latest input.
    """
    return (
        when(col(last_ts_col) < moment(cutoff), "kept")
        .when(col(first_ts_col) >= moment(cutoff), "inserted")
        .otherwise("updated")
        .alias("change")
    )
