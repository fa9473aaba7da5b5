from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import col, dayofmonth, lit, xxhash64

from barsmith import Market, history_batch
from barsmith.functions.symbols import exchange_of
from barsmith.functions.times import moment
from barsmith.operators.best_source import history_best_source
from barsmith.operators.history import market_history
from barsmith.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    parse_ts,
    day,
    make_download,
    make_session,
    make_tick,
    collect_tuples,
)

DATES = [f"2024-01-{date:02}" for date in range(8, 14)]
SESSIONS = [
    make_session("X", date, "08:00", "09:00", "10:30", "11:00") for date in DATES
]
TICKS = [
    make_tick("X:A", f"{date} 09:30", seq, 3.0) for seq, date in enumerate(DATES[:5])
]


def make_request_rows(interval_code: str, extended: bool = False) -> list[tuple]:
    return [(1, "A", "X", interval_code, 10, None, extended, parse_ts("2024-02-01"))]


def collect_history(market: Market) -> list[tuple]:
    return collect_tuples(
        history_best_source(market, market.requests), "day(datetime)", "close", "source"
    )


def test_selects_cheapest_complete_source_per_day(market_of):
    hours = ["08 09:00", "08 10:00", "09 09:00", "09 10:00", "10 09:00", "13 10:00"]
    bars = [
        *make_download(
            "X:A",
            "1D",
            [(parse_ts("2024-01-08 09:00"), 1.0), (parse_ts("2024-01-12 09:00"), 0.0)],
        ),
        *make_download(
            "X:A",
            "1H",
            [(parse_ts(f"2024-01-{hour}"), 2.0) for hour in hours],
            number=2,
        ),
        *make_download(
            "X:A",
            "1D",
            [(parse_ts("2024-01-11 09:00"), 1.0)],
            "2024-01-11 10:00",
            number=3,
        ),
    ]
    assert collect_history(
        market_of(
            bars=bars, ticks=TICKS, sessions=SESSIONS, requests=make_request_rows("1D")
        )
    ) == [
        (8, 1.0, "saved"),
        (9, 2.0, "rollup"),
        (10, 3.0, "trades"),
        (11, 3.0, "trades"),
        (12, 3.0, "trades"),
        (13, 2.0, "partial"),
    ]


@pytest.mark.parametrize(
    ("saved_code", "downloaded", "extended", "expected"),
    [
        ("1W", "2024-01-14", False, (8, 0.5, "saved")),
        ("1W", "2024-01-10", False, (8, 1.5, "trades")),
        ("1W", "2024-01-14", True, (8, 1.5, "trades")),
        ("1D", "2024-01-14", False, (8, 1.5, "mixed")),
    ],
)
def test_weekly_bars_are_split_adjusted(
    market_of, saved_code, downloaded, extended, expected
):
    market = market_of(
        bars=make_download(
            "X:A", saved_code, [(parse_ts("2024-01-08 09:00"), 1.0)], downloaded
        ),
        ticks=TICKS,
        sessions=SESSIONS,
        splits=[("X:A", day("2024-01-20"), 2.0)],
        requests=make_request_rows("1W", extended),
    )
    assert collect_history(market) == [expected]


@pytest.mark.parametrize("volume", [-50.0, None])
def test_saved_bar_with_invalid_volume_falls_back_to_trades(market_of, volume):
    bars = make_download(
        "X:A", "1D", [(parse_ts("2024-01-08 09:00"), 1.0, 1.0, 1.0, 1.0, volume)]
    )
    market = market_of(
        bars=bars, ticks=TICKS[:1], sessions=SESSIONS, requests=make_request_rows("1D")
    )
    assert collect_history(market) == [(8, 3.0, "trades")]


@pytest.mark.parametrize(
    ("saved_days", "downloaded", "ticks", "source"),
    [
        (6, "2024-01-14", [], "rollup"),
        (1, "2024-01-14", [], "partial"),
        (1, "2024-01-08 10:00", TICKS[1:], "partial"),
    ],
)
def test_incomplete_week_is_marked_partial(
    market_of, saved_days, downloaded, ticks, source
):
    closes = [(parse_ts(f"{date} 09:00"), 3.0) for date in DATES[:saved_days]]
    bars = make_download("X:A", "1D", closes, downloaded)
    market = market_of(
        bars=bars, ticks=ticks, sessions=SESSIONS, requests=make_request_rows("1W")
    )
    assert collect_history(market) == [(8, 3.0, source)]


def test_saved_bars_with_gaps_match_history_from_trades(spark, awkward):
    def make_saved_bars(interval_code: str):
        bars = market_history(awkward, interval_code, 100_000).where(
            dayofmonth("datetime") % 3 > 0
        )
        return bars.withColumns(
            {
                "exchange": exchange_of(col("symbol")),
                "interval_code": lit(interval_code),
                "download_id": xxhash64("symbol", "datetime", lit(interval_code)),
                "pos": lit(0),
                "downloaded_at": moment(dt.datetime(2030, 1, 1)),
            }
        ).where("volume < double('inf')")

    saved_bars = materialize(
        make_saved_bars("1D").union(make_saved_bars("4H")).union(make_saved_bars("1H"))
    )
    result = materialize(
        history_best_source(
            Market(spark, awkward.folder, bars=saved_bars), awkward.requests
        )
    )
    assert {"saved", "trades", "mixed"} <= {row.source for row in result.collect()}
    assert_same_rows(result.drop("source"), history_batch(awkward, awkward.requests))
