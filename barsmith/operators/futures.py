"""Continuous futures series, stitched from dated contracts.

On each date, a root's unexpired contracts are ranked by (expiry, symbol), whether or not they
traded. The series of rank n tracks the contract with that rank, so it rolls the day after an
expiry. Prices are not back-adjusted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lag,
    lead,
    lit,
    reverse,
    sort_array,
)

from barsmith.functions.symbols import MAX_CONTRACT_RANK, continuous_symbol
from barsmith.operators.ticks import daily_closes, filter_by_symbols
from barsmith.plans.joins import broadcast_if_small, lookup_join
from barsmith.plans.ordered import OrderedGroups

ALL_RANKS = range(1, MAX_CONTRACT_RANK + 1)


def roll_schedule(contracts: DataFrame, ranks: Iterable[int] = ALL_RANKS) -> DataFrame:
    """Return one row per contract and rank, effective on the dates in (held_after, held_through].

    A contract enters rank n when the contract n positions before it expires, and leaves it at the
    next expiry, so no trading calendar is needed. A null ``held_after`` means no lower bound.
    ``series`` is the continuous symbol; ``nearer`` and ``farther`` are the adjacent contracts.
    """
    ranks = sorted(set(ranks))
    if not ranks or not set(ranks) <= set(ALL_RANKS):
        raise ValueError(f"contract ranks must lie between 1 and {MAX_CONTRACT_RANK}")

    def build_chain_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "expiries": reverse(
                collect_list("expiry").over(window.rowsBetween(-ranks[-1], 0))
            ),
            "nearer": lag("symbol").over(window),
            "farther": lead("symbol").over(window),
        }

    dated_contracts = contracts.where("expiry IS NOT NULL")
    chains = OrderedGroups.of(
        dated_contracts, ["exchange", "root"], ["expiry", "symbol"]
    )
    series_symbol = continuous_symbol(
        col("exchange"), col("root"), col("contract_rank")
    )
    return (
        chains.with_nearby(build_chain_columns, before=ranks[-1], after=1)
        .rows()
        .withColumn("contract_rank", explode(lit(ranks)))
        .withColumns(
            {
                "series": series_symbol,
                "held_after": expr("get(expiries, contract_rank)"),
                "held_through": expr("get(expiries, contract_rank - 1)"),
            }
        )
        .where("held_through IS NOT NULL AND NOT held_after <=> held_through")
        .drop("expiries", "expiry")
    )


def is_active_on(date: Column | None = None) -> Column:
    """Check whether a roll schedule row is effective on ``date`` (default: ``trade_date``)."""
    date = col("trade_date") if date is None else date
    held_after = col("held_after")
    held_through = col("held_through")
    return (held_after.isNull() | (date > held_after)) & (
        held_through.isNull() | (date <= held_through)
    )


def continuous_futures(
    session_ticks: DataFrame, contracts: DataFrame, ranks: Iterable[int] = (1,)
) -> DataFrame:
    """Return the ticks of contracts active at one of ``ranks``, under their continuous symbol.

    The dated contract's original symbol is preserved in ``contract``.
    """
    schedule = roll_schedule(contracts, ranks).select(
        "symbol", "series", "held_after", "held_through"
    )
    return (
        lookup_join(session_ticks, schedule, ["symbol"])
        .where(is_active_on())
        .withColumns({"contract": col("symbol"), "symbol": col("series")})
        .drop("series", "held_after", "held_through")
    )


def roll_calendar(
    contracts: DataFrame, sessions: DataFrame, ranks: Iterable[int] = (1, 2, 3)
) -> DataFrame:
    """Return the first session, last session and session count for each contract and rank."""
    # Build two arrays per exchange: its trade dates and the cumulative session count per calendar
    # day. Neither grows with data volume, and together they map a date to a session without a search.
    cumulative_count_sql = (
        "array_repeat(i + 1, coalesce(datediff(get(dates, i + 1), date), 1))"
    )
    calendars = (
        sessions.groupBy("exchange")
        .agg(sort_array(collect_set("trade_date")).alias("dates"))
        .withColumn(
            "passed",
            expr(f"flatten(transform(dates, (date, i) -> {cumulative_count_sql}))"),
        )
    )

    def count_sessions_through(date_col: str) -> Column:
        day_offset_sql = f"datediff({date_col}, dates[0])"
        return expr(
            f"if({day_offset_sql} >= 0, get(passed, least({day_offset_sql}, size(passed) - 1)), 0)"
        )

    return (
        roll_schedule(contracts, ranks)
        .join(broadcast_if_small(calendars), "exchange")
        .withColumn("start", count_sessions_through("held_after"))
        .withColumn("stop", count_sessions_through("held_through"))
        .where("start < stop")
        .selectExpr(
            "symbol AS contract",
            "contract_rank",
            "series AS symbol",
            "dates[start] AS first_date",
            "dates[stop - 1] AS last_date",
            "bigint(stop - start) AS session_count",
        )
    )


def term_spread(
    ticks: DataFrame, sessions: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return the daily closes of each root's front and second contracts, and their spread."""
    closes = daily_closes(filter_by_symbols(ticks, contracts), sessions).drop(
        "exchange"
    )
    ranked_closes = closes.join(
        broadcast_if_small(roll_schedule(contracts, (1, 2))), "symbol"
    )
    return (
        ranked_closes.where(is_active_on())
        .groupBy(
            "exchange",
            "root",
            "trade_date",
            expr("if(contract_rank = 1, symbol, nearer) AS front_contract"),
            expr("if(contract_rank = 1, farther, symbol) AS next_contract"),
        )
        .agg(
            expr("max(close) FILTER (WHERE contract_rank = 1) AS front_close"),
            expr("max(close) FILTER (WHERE contract_rank = 2) AS next_close"),
        )
        .withColumn("spread", expr("next_close - front_close"))
    )
