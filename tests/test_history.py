from __future__ import annotations

import datetime as dt

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith import Interval, history, history_batch
from barsmith.operators.bars import (
    BAR_COLUMNS,
    calendar_bars,
    intraday_bars,
    rollup_bars,
)
from barsmith.operators.futures import roll_schedule
from barsmith.operators.ticks import get_session_prices
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_df,
    make_session,
    make_tick,
    collect_tuples,
)

WEEK_SESSIONS = [make_session("X", f"2024-01-{date:02}") for date in (8, 9, 10, 11, 12)]
HISTORY_REQUESTS = [
    *(("QUVUSD", "XCR", interval.value, 7, None, False) for interval in Interval),
    ("TALUMO", "XIN", "45", 40, None, True),
    ("OIL", "XCM", "1W", 6, 1, True),
    ("XCM:OIL2!", "NSE", "1H", 5000, None, False),
]


def test_bucket_boundaries_timestamp_ties_and_invalid_ticks(market_of):
    ticks = [
        make_tick("X:A", "2024-01-08 09:14:59.999999", 1, 99.0),
        make_tick("X:A", "2024-01-08 09:15", 9, 11.0, 2.0),
        *[make_tick("X:A", "2024-01-08 09:15", 8, 10.0, 3.0)] * 2,
        make_tick("X:A", "2024-01-08 10:14:59.999999", 2, 9.0, None),
        make_tick("X:A", "2024-01-08 10:15", 3, 12.0),
        make_tick("X:A", "2024-01-08 11:15", 4, None),
        make_tick("X:A", "2024-01-08 15:29", 5, 0.0),
        make_tick("X:A", "2024-01-08 15:30", 6, 99.0),
    ]
    bars = history(
        market_of(ticks=ticks, sessions=WEEK_SESSIONS), "A", "X", Interval.hour_1
    )
    assert [tuple(row) for row in bars.collect()] == [
        ("X:A", parse_ts("2024-01-08 09:15"), 10.0, 11.0, 9.0, 9.0, 5.0),
        ("X:A", parse_ts("2024-01-08 10:15"), 12.0, 12.0, 12.0, 12.0, 1.0),
        ("X:A", parse_ts("2024-01-08 15:15"), 0.0, 0.0, 0.0, 0.0, 1.0),
    ]


def test_weekly_bar_is_adjusted_for_midweek_split(market_of):
    ticks = [
        make_tick("X:A", "2024-01-09 10:00", 1, 100.0, 5.0),
        make_tick("X:A", "2024-01-10 10:00", 2, 51.0),
    ]
    market = market_of(
        ticks=ticks,
        sessions=WEEK_SESSIONS,
        splits=[("X:A", dt.date(2024, 1, 10), 2.0)] * 2,
    )
    assert collect_tuples(history(market, "X:A", interval="1W")) == [
        ("X:A", parse_ts("2024-01-09 09:15"), 50.0, 51.0, 50.0, 51.0, 11.0)
    ]


def test_front_contract_keeps_rank_through_expiry_despite_days_without_trades(
    market_of,
):
    contracts = [
        ("X:F1", "X", "F", dt.date(2024, 1, 10)),
        ("X:F2", "X", "F", dt.date(2024, 2, 1)),
    ]
    ticks = [
        make_tick("X:F1", f"2024-01-{date:02} 10:00", date, 1.0) for date in (8, 10, 11)
    ]
    ticks += [
        make_tick("X:F2", f"2024-01-{date:02} 10:00", date, 2.0)
        for date in (8, 9, 10, 11)
    ]
    bars = history(
        market_of(ticks=ticks, sessions=WEEK_SESSIONS, contracts=contracts),
        "F",
        "X",
        fut_contract=1,
    )
    assert collect_tuples(bars, "day(datetime)", "close") == [
        (8, 1.0),
        (10, 1.0),
        (11, 2.0),
    ]


def test_exchange_time_follows_daylight_saving(market_of):
    market = market_of(
        ticks=[
            make_tick("X:A", f"2024-11-03 0{hour}:30", hour, 1.0) for hour in (5, 6, 7)
        ],
        sessions=[make_session("X", "2024-11-03", "00:00", "00:00", "12:00", "12:00")],
        exchanges=[("X", "America/New_York")],
    )
    bars = history(market, "A", "X", "1H", exchange_time=True)
    assert collect_tuples(
        bars, "exchange", "hour(datetime)", "hour(local_datetime)"
    ) == [
        ("X", 5, 1),
        ("X", 6, 1),
        ("X", 7, 2),
    ]


def test_unknown_symbol_is_reported_as_no_data(awkward, caplog):
    bars = history(awkward, "talumo", "XIN")
    assert bars.columns == list(BAR_COLUMNS) and bars.collect() == []
    assert "no data for symbol 'talumo'" in caplog.text


@pytest.mark.parametrize(
    "argument",
    [{"interval": "2"}, {"fut_contract": "1"}, {"n_bars": 0}, {"n_bars": 2.5}],
)
def test_rejects_invalid_arguments(awkward, argument):
    with pytest.raises(ValueError):
        history(awkward, "TALUMO", "XIN", **argument)


def test_contract_ranks_start_at_one(awkward):
    with pytest.raises(ValueError, match="between 1 and 9"):
        roll_schedule(awkward.contracts, [0])


@pytest.mark.parametrize(
    ("source", "target"), [("30", "45"), ("1W", "1M"), ("1D", "4H"), ("5", "1")]
)
def test_rollup_rejects_incompatible_intervals(awkward, source, target):
    with pytest.raises(ValueError, match="cannot be built"):
        rollup_bars(awkward.bars, source, target)


@pytest.fixture(scope="module")
def batch_answers(spark, awkward):
    requests = [
        (request_id, *args, parse_ts("2024-01-01"))
        for request_id, args in enumerate(HISTORY_REQUESTS)
    ]
    return history_batch(awkward, make_df(spark, "requests", requests)).toArrow()


@pytest.mark.parametrize("call", HISTORY_REQUESTS, ids=str)
def test_single_request_matches_batch_result(awkward, batch_answers, call):
    expected = batch_answers.filter(
        pc.field("request_id") == HISTORY_REQUESTS.index(call)
    ).drop("request_id")
    assert expected.num_rows
    assert_same_rows(history(awkward, *call), expected)


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 7000), st.integers(1, 9), st.integers(0, 9)),
        min_size=40,
    )
)
def test_rollups_match_bars_aggregated_from_ticks(spark, trades):
    start = parse_ts("2024-01-08 09:00")
    ticks = [
        make_tick(
            "X:A",
            str(start + dt.timedelta(minutes=minute)),
            seq,
            float(price),
            float(size),
        )
        for seq, (minute, price, size) in enumerate(trades)
    ]
    session_prices = get_session_prices(
        make_df(spark, "ticks", ticks).repartition(3),
        make_df(spark, "sessions", WEEK_SESSIONS),
    )
    expected = (
        intraday_bars(session_prices, "45")
        .select(*BAR_COLUMNS)
        .union(calendar_bars(session_prices).select(*BAR_COLUMNS))
    )
    rollups = (
        rollup_bars(intraday_bars(session_prices, "15"), "15", ["45", "1D"])
        .select(*BAR_COLUMNS)
        .toArrow()
    )
    assert_same_rows(rollups, expected)
    for bar in rollups.to_pylist():
        assert (
            bar["low"]
            <= min(bar["open"], bar["close"])
            <= max(bar["open"], bar["close"])
            <= bar["high"]
        )
