"""Selecting valid trades from the raw tick feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc

from barsmith.functions.numbers import is_finite
from barsmith.functions.times import moment
from barsmith.operators.sessions import filter_session
from barsmith.plans.copies import (
    deduplicate_sorted,
    repartition_and_deduplicate,
    deduplicate,
)
from barsmith.plans.joins import lookup_join
from barsmith.plans.sizing import (
    repartition_by_keys,
    has_small_input,
    find_skewed_groups,
)

TRADE_COLUMNS = ("ts", "seq", "price", "size")


def is_valid_tick() -> Column:
    """Check whether a tick has a non-null timestamp and a finite price."""
    return col("ts").isNotNull() & is_finite("price")


def trade_struct() -> Column:
    """Build a tick struct that sorts in trade order, so that ``max`` returns the last trade."""
    return struct("ts", "seq", "price")


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks. Duplicates are combined map-side before the shuffle."""
    return deduplicate(ticks, ["seq", "symbol"])


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows whose ``symbol`` appears in ``symbols``."""
    return lookup_join(df, symbols.select("symbol").distinct(), ["symbol"], "left_semi")


def get_session_prices(
    ticks: DataFrame, sessions: DataFrame, extended: bool = False
) -> DataFrame:
    """Return the valid ticks in trading hours used to build bars. Duplicates are not removed."""
    return filter_session(ticks.where(is_valid_tick()), sessions, extended)


def get_prices_for_days(
    ticks: DataFrame, sessions: DataFrame, days: DataFrame
) -> DataFrame:
    """Return valid regular-hours ticks for each ``symbol`` and ``trade_date`` in ``days``.

    The time range those days cover in each month is pushed down to the scan for file skipping.
    """
    time_ranges = (
        sessions.join(days.select("trade_date").distinct(), "trade_date")
        .groupBy(trunc("trade_date", "month"))
        .agg(F.min("reg_open").cast("string"), F.max("reg_close").cast("string"))
    )
    predicates = (
        col("ts").between(*map(moment, bounds)) for _, *bounds in time_ranges.collect()
    )
    candidate_ticks = get_session_prices(
        ticks.where(reduce(or_, predicates, lit(False))), sessions
    )
    return lookup_join(candidate_ticks, days, ["symbol", "trade_date"], "left_semi")


def aggregate_trades(
    prices: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    has_duplicates: bool = True,
) -> DataFrame:
    """Deduplicate ticks and aggregate them by ``keys``, which must distinguish traded symbols.

    Duplicates are identical rows, so they fall in the same group and one shuffle serves both
    deduplication and aggregation. Only groups too large for one task, such as a hot symbol's day
    or a heavily duplicated tick, are deduplicated across all tasks first.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*aggregates)

    if not has_duplicates:
        return aggregate(prices)

    dedup_keys = [*keys, "seq"]
    skew = find_skewed_groups(prices, keys)
    unskewed_ticks = prices if skew is None else prices.where(~skew.condition)
    if has_small_input(prices):
        unskewed_agg = aggregate(
            deduplicate(repartition_by_keys(unskewed_ticks, keys), dedup_keys)
        )
    else:
        unskewed_agg = aggregate(
            deduplicate_sorted(repartition_by_keys(unskewed_ticks, keys), keys, ["seq"])
        )
    if skew is None:
        return unskewed_agg
    skewed_ticks = repartition_and_deduplicate(prices.where(skew.condition), dedup_keys)
    return unskewed_agg.unionByName(aggregate(skewed_ticks))


def daily_closes(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each symbol's last regular-hours price per ``trade_date`` as ``close``."""
    return (
        get_session_prices(ticks, sessions)
        .groupBy("trade_date", "symbol", "exchange")
        .agg(F.max(trade_struct())["price"].alias("close"))
    )
