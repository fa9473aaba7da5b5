"""Query tests on small inputs with hand-computed expected results.

All instruments, payloads and responses are synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from barsmith.queries import all_queries
from tests.support import (
    parse_ts,
    day,
    make_download,
    make_session,
    make_tick,
    collect_tuples,
)

WEEK = [make_session("X", f"2024-01-{date:02}") for date in range(8, 13)]
CONTRACTS = [
    ("X:F1", "X", "F", day("2024-01-09")),
    ("X:F2", "X", "F", day("2024-03-01")),
    ("X:F0", "X", "F", None),
]


def session_open_time(date: int) -> dt.datetime:
    return parse_ts(f"2024-01-{date:02} 09:15")


def daily(closes: dict[int, float | None], **options) -> list[tuple]:
    bars = [(session_open_time(date), close) for date, close in closes.items()]
    return make_download("X:A", "1D", bars, **options)


def make_daily_bars(closes: list[float]) -> list[tuple]:
    times = (
        parse_ts("2015-01-01") + dt.timedelta(days=offset)
        for offset in range(len(closes))
    )
    return make_download("X:A", "1D", list(zip(times, closes, strict=True)))


def log(*payloads: str) -> list[tuple]:
    return [
        (1, "X:A", seq, parse_ts("2024-01-08"), payload)
        for seq, payload in enumerate(payloads)
    ]


@pytest.fixture
def answer(spark, market_of):
    def run_query(name: str, *columns: str, **tables: list[tuple]) -> list[tuple]:
        market = market_of(**{"sessions": WEEK, **tables})
        return collect_tuples(all_queries()[name](spark, market.folder), *columns)

    return run_query


def test_validate_requests(answer):
    requests = [(1, "A"), (2, "F", "X", "1h", 9999, 0, True)]
    requests += [(3, "", "X"), (4, "Y:B", "X", "5", 0, 2)]
    assert answer("validate_requests", requests=requests) == [
        (1, "NSE:A", "1D", 10, False, None),
        (2, "X:F0!", "1h", 5000, True, "bad_interval"),
        (3, "X:", "1D", 10, False, "no_symbol"),
        (4, "Y:B", "5", 0, False, "bad_count"),
    ]


def test_resolve_symbols(answer):
    requests = [(1, "A", "X"), (2, "F", "X", None, None, 2)]
    requests += [(3, "X:F12!"), (4, "a", "X"), (5, None)]
    tables = {"instruments": [("X:A", "A", "X", "Apples")], "contracts": CONTRACTS}
    assert answer("resolve_symbols", requests=requests, **tables) == [
        (1, "X:A", "instrument", "X", None, None, "Apples"),
        (2, "X:F2!", "continuous", "X", "F", 2, None),
        (3, "X:F12!", "unknown", None, None, None, None),
        (4, "X:a", "unknown", None, None, None, None),
        (5, None, "unknown", None, None, None, None),
    ]


def test_suggest_symbols(answer):
    instruments = [
        (f"X:{ticker}", ticker, "X") for ticker in ("ABC", "AB", "A", "AC", "BA")
    ]
    requests = [(1, "ab", "X"), (2, "AB", "X"), (3, "ZZZZ", "X")]
    assert answer("suggest_symbols", requests=requests, instruments=instruments) == [
        (1, 1, "X:ab", "X:AB", 0),
        (1, 2, "X:ab", "X:A", 1),
        (1, 3, "X:ab", "X:ABC", 1),
    ]


def test_search_symbols_batch(answer):
    instruments = [
        ("X:OIL", "OIL", "X", "Crude"),
        ("Y:SOIL", "SOIL", "Y", "Rich garden oil"),
    ]
    terms = ["oil", "", "de", "l c", "GARDEN OIL", "garden oils", None]
    searches = [
        (search_id, term, "" if term else "Y") for search_id, term in enumerate(terms)
    ]
    assert answer(
        "search_symbols_batch", search_responses=searches, instruments=instruments
    ) == [
        (0, 1, "X:OIL", 0),
        (0, 2, "Y:SOIL", 2),
        (1, 1, "Y:SOIL", 1),
        (2, 1, "X:OIL", 3),
        (2, 2, "Y:SOIL", 3),
        (4, 1, "Y:SOIL", 3),
    ]


def test_quotes(answer):
    hours = "08:00", "09:00", "21:00", "23:00"
    tables = {
        "sessions": [make_session("X", f"2024-12-{date}", *hours) for date in (17, 18)],
        "instruments": [
            ("X:A", "A", "X", "Apples"),
            ("X:B", "B", "X"),
            ("Y:C", "C", "Y"),
        ],
        "ticks": [
            make_tick("X:A", "2024-12-17 20:00", 1, 8.0),
            make_tick("X:A", "2024-12-17 22:00", 2, 99.0),
            *[make_tick("X:A", "2024-12-18 20:00", 3, 9.0, 2.0)] * 2,
            make_tick("X:A", "2024-12-18 20:00", 4, 10.0, 3.0, "2024-12-25"),
            make_tick("X:A", "2024-12-18 21:30", 5, 11.0),
            make_tick("X:A", "2024-12-18 21:31", 6, 99.0),
        ],
    }
    latest = (10.0, parse_ts("2024-12-18 20:00"), 5.0)
    changes = (2.0, 25.0, 11.0, 10.0, "post")
    columns = "symbol", "lp", "lp_time", "volume", "description"
    snapshot = answer("quote_snapshot", *columns, **tables)
    assert snapshot == [
        ("X:A", *latest, "Apples"),
        ("X:B", *[None] * 4),
        ("Y:C", *[None] * 4),
    ]
    assert answer("quote_change", **tables) == [("X:A", 10.0, *changes)]
    assert [quote[:10] for quote in answer("full_quote", **tables)] == [
        ("X:A", *latest, *changes, "Apples"),
        ("X:B", *[None] * 7, "post", None),
        ("Y:C", *[None] * 7, "closed", None),
    ]


def test_quote_at_request(answer):
    ticks = [
        make_tick("X:A", "2024-01-08 10:00", 1, 1.0),
        make_tick("X:A", "2024-01-08 16:00", 2, 2.0),
    ]
    times = "2024-01-08 09:59", "2024-01-08 10:00", "2024-02-01"
    requests = [(n, "X:A", *[None] * 5, parse_ts(time)) for n, time in enumerate(times)]
    actual = answer(
        "quote_at_request", "request_id", "lp", ticks=ticks, requests=requests
    )
    assert actual == [(0, None), (1, 1.0), (2, 1.0)]


def test_quotes_from_messages(answer):
    updates = (
        '"lp":1,"ch":2,"rtc":3',
        '"ch":null,"rtc":"4","description":"INF"',
        '"lp":-INF',
    )
    frames = (
        '~m~9~m~{"m":"quote_data","p":["s",{"n":"X:A","v":{%s}}]}' % update
        for update in updates
    )
    columns = "lp", "ch", "rtc", "description", "update_count"
    assert answer("quotes_from_messages", *columns, messages=log(*frames)) == [
        (1.0, None, None, "INF", 2)
    ]


def test_parse_messages_accepts_nan_but_rejects_infinity_literals(answer):
    values = "NaN", '"Infinity +INF"', "Infinity", "-Infinity", "+INF"
    frames = ('~m~9~m~{"m":"a","p":[%s]}' % value for value in values)
    actual = answer(
        "parse_messages", "msg_seq", "method", "params[0]", messages=log(*frames)
    )
    assert [method for _, method, _ in actual] == ["a", "a", None, None, None]
    assert actual[1][2] == "Infinity +INF"


def test_apply_series_updates(answer):
    messages = log(
        '"s":[{"v":[60,1,1,1,1,1]}] series_completed', '"s":[{"v":[60,2,3,null,2]}]'
    )
    assert answer("apply_series_updates", messages=messages) == [
        (1, "X:A", parse_ts("1970-01-01 00:01"), 2.0, 3.0, None, 2.0, None, 2)
    ]


def test_history_as_of(answer):
    ticks = [
        make_tick("X:A", "2024-01-08 10:00", 1, 10.0),
        make_tick("X:A", "2024-01-08 11:00", 2, 12.0, recv="2024-01-10 12:00"),
        make_tick("X:A", "2024-01-10 10:00", 3, 7.0),
    ]
    times = "2024-01-09", "2024-01-10 12:00"
    requests = [(n, "X:A", *[None] * 5, parse_ts(time)) for n, time in enumerate(times)]
    tables = {
        "ticks": ticks,
        "requests": requests,
        "splits": [("X:A", day("2024-01-10"), 2.0)],
    }
    assert answer(
        "history_as_of", "request_id", "day(datetime)", "close", "volume", **tables
    ) == [
        (0, 8, 10.0, 1.0),
        (1, 8, 6.0, 4.0),
        (1, 10, 7.0, 1.0),
    ]


def test_history_as_of_returns_latest_bars_at_any_point_in_long_series(answer):
    dates = [day("2023-01-01") + dt.timedelta(days=offset) for offset in range(300)]
    recv_dates = [
        date + dt.timedelta(days=70 * (n % 11 == 0)) for n, date in enumerate(dates)
    ]
    ticks = [
        make_tick("X:A", f"{dates[n]} 10:00", n, n, recv=f"{recv_dates[n]} 10:00")
        for n in range(300)
    ]
    cases = [(date, n_bars) for date in dates[::7] for n_bars in (1, 32, 33, 100, 5000)]
    requests = [
        (request_id, "X:A", None, None, n_bars, None, None, parse_ts(f"{date} 12:00"))
        for request_id, (date, n_bars) in enumerate(cases)
    ]
    sessions = [make_session("X", str(date)) for date in dates]
    tables = {"ticks": ticks, "requests": requests, "sessions": sessions}
    assert answer("history_as_of", "request_id", "close", **tables) == [
        (request_id, close)
        for request_id, (date, n_bars) in enumerate(cases)
        for close in [n for n in range(300) if recv_dates[n] <= date][-n_bars:]
    ]


def test_history_from_store(answer):
    bars = daily({8: 1.0, 9: 2.0, 10: 3.0}) + daily({10: None}, number=2)
    requests = [
        (1, "A", "X", None, 2),
        (2, "A", "X", "1W"),
        (3, "A", "X", "1D", 2, None, True),
    ]
    columns = "request_id", "day(datetime)", "close"
    assert answer("history_from_store", *columns, bars=bars, requests=requests) == [
        (1, 9, 2.0),
        (1, 10, None),
    ]


def test_latest_saved_bars(answer):
    bars = make_daily_bars(list(range(1500))) * 2
    assert answer("last_n_bars", "recency", "close", bars=bars) == [
        (rank, 1500 - rank) for rank in range(1, 11)
    ]
    assert answer("close_series", "bar_no", "close", bars=bars) == [
        *enumerate(range(40, 1500))
    ]
    assert answer("close_plot_envelope", bars=bars)[1] == (
        "X:A",
        "1D",
        1,
        15,
        15,
        15,
        29,
        15,
        29,
    )


def test_search_responses(answer):
    hit = '{"symbol":"<em>A</em>","exchange":"X"}'
    responses = [
        (1, "a", "", f"[{hit}]", session_open_time(8)),
        (2, "a", "", f'[{{"symbol":1}},{hit},{hit}]', session_open_time(9)),
    ]
    assert answer("search_field_profile", search_responses=responses) == [
        ("exchange", "string", 3, 2, session_open_time(8), session_open_time(9)),
        ("symbol", "number", 1, 1, session_open_time(9), session_open_time(9)),
        ("symbol", "string", 3, 2, session_open_time(8), session_open_time(9)),
    ]
    tables = {"search_responses": responses, "bars": daily({8: 5.0})}
    actual = answer("search_then_history", "search_id", "symbol", "close", **tables)
    assert actual == [(1, "X:A", 5.0)]


def test_price_spikes(answer):
    prices = [99.0, 10.0, 10.0, 20.0, 10.0, 10.0, 21.0, 10.0, 4.0, 10.0, 10.0]
    ticks = [
        make_tick("X:A", "2024-01-07", seq, price) for seq, price in enumerate(prices)
    ]
    assert answer("price_spikes", "seq", "median_price", ticks=ticks * 2) == [
        (6, 10.0),
        (8, 10.0),
    ]


def test_session_phase_summary(answer):
    trades = [
        ("08:00", 5.0, None),
        ("09:15", 1.0, 1.0),
        ("15:29", 5.0, 3.0),
        ("15:30", 7.0, 2.0),
    ]
    ticks = [
        make_tick("X:A", f"2024-01-08 {time}", n, *rest)
        for n, (time, *rest) in enumerate(trades)
    ]
    columns = "phase", "tick_count", "volume", "vwap"
    assert answer("session_phase_summary", *columns, ticks=ticks * 2) == [
        ("post", 1, 2.0, 7.0),
        ("pre", 1, 0.0, None),
        ("regular", 2, 4.0, 4.0),
    ]


def test_futures(answer):
    columns = "symbol", "contract", "day(first_date)", "day(last_date)", "session_count"
    assert answer("futures_roll_calendar", *columns, contracts=CONTRACTS) == [
        ("X:F1!", "X:F1", 8, 9, 2),
        ("X:F1!", "X:F2", 10, 12, 3),
        ("X:F2!", "X:F2", 8, 9, 2),
    ]
    ticks = [
        make_tick("X:F2", f"2024-01-{date:02} 10:00", date, 7.0) for date in (8, 9, 10)
    ]
    ticks.append(make_tick("X:F1", "2024-01-08 10:00", 1, 5.0))
    spreads = answer("futures_term_spread", contracts=CONTRACTS, ticks=ticks)
    assert [row[3:] for row in spreads] == [
        ("X:F1", "X:F2", 5.0, 7.0, 2.0),
        ("X:F1", "X:F2", None, 7.0, None),
        ("X:F2", None, 7.0, None, None),
    ]


def test_bar_revisions(answer):
    bars = [
        daily({8: close}, when=f"2024-02-0{n}", number=n)[0]
        for n, close in enumerate([1.0, 1.0, None, 1.0], 1)
    ]
    columns = "version", "close", "day(valid_from)", "day(valid_to)"
    assert answer("bar_revisions", *columns, bars=bars) == [
        (1, 1.0, 1, 3),
        (2, None, 3, 4),
        (3, 1.0, 4, None),
    ]


def test_detect_restatements(answer):
    downloads = [
        {8: 8.0, 9: 12.0, 10: 5.0},
        {8: 4.0, 9: 4.0, 10: 0.0},
        {8: 4.0},
        {8: None},
        {8: 1.0},
    ]
    bars = sum(
        (
            daily(closes, when=f"2024-02-0{n}", number=n)
            for n, closes in enumerate(downloads, 1)
        ),
        [],
    )
    columns = "download_id", "shared_bars", "observed_ratio", "restated", "listed_ratio"
    splits = [("X:A", day("2024-02-02"), 2.0)] * 2
    assert answer("detect_restatements", *columns, bars=bars * 2, splits=splits) == [
        (2, 2, 2.5, True, 2.0),
        (3, 1, 1.0, False, 1.0),
    ]


def test_gap_detection_backfill_plan_and_forward_fill(answer):
    bars = daily({8: 1.0, 11: 2.0})
    assert answer("bar_gaps", bars=bars) == [
        ("X:A", "1D", session_open_time(9), session_open_time(10), 2)
    ]
    assert answer("backfill_plan", bars=bars) == [("X:A", day("2024-01-09"), 3, 4)]
    columns = "day(trade_date)", "close", "stale_sessions"
    assert answer("filled_close_panel", *columns, bars=bars) == [
        (8, 1.0, 0),
        (9, 1.0, 1),
        (10, 1.0, 2),
        (11, 2.0, 0),
    ]


def test_shifted_downloads(answer):
    all_day_sessions = [
        make_session(
            "C", f"2024-01-{n}", "00:00", "00:00", *[f"2024-01-{n + 1} 00:00"] * 2
        )
        for n in range(10, 15)
    ]
    shift = dt.timedelta(minutes=330)
    bars = make_download("X:A", "1D", [(session_open_time(8) + shift, 1.0)])
    bars += make_download(
        "C:B", "1H", [(parse_ts("2024-01-12 03:00") + shift, 1.0)], number=2
    )
    columns = "download_id", "shift_minutes", "ambiguous"
    assert answer(
        "shifted_downloads", *columns, bars=bars, sessions=WEEK + all_day_sessions
    ) == [
        (1, 330, False),
        (2, 30, True),
    ]


def test_reconcile_daily_bars(answer):
    tables = {
        "bars": daily({8: 5.0, 9: 6.0}),
        "ticks": [
            make_tick("X:A", f"2024-01-{date:02} 10:00", date, 8.0) for date in (9, 10)
        ],
        "splits": [("X:A", day("2024-01-10"), 2.0)],
    }
    assert [row[2:] for row in answer("reconcile_daily_bars", **tables)] == [
        (5.0, None, None, "saved_only"),
        (6.0, 4.0, 1.5, "both"),
        (None, 8.0, None, "ticks_only"),
    ]


def test_series_statistics(answer):
    columns = "bar_count", "growth", "volatility", "trough_ratio"
    assert answer(
        "series_summary", *columns, bars=daily({8: 4.0, 9: 0.0, 10: 8.0, 11: 2.0})
    ) == [(3, 0.5, pytest.approx(3 * math.log(2) / math.sqrt(2)), 0.25)]
    stats = answer("rolling_close_stats", bars=make_daily_bars(list(range(1, 22))))
    assert stats[18][4:] == (None,) * 4
    assert stats[20][2:] == pytest.approx((21, 21 / 20, 11.5, math.sqrt(35), 2, 21))


def test_discarded_volumes(answer):
    entries = (
        "[60,1,1,1,1,2]",
        "[120,1,null,1,1,3]",
        "[180,1,1,1,1,0]",
        "[240,1,1,1,1,5]",
    )
    block = '"s":[%s]' % ",".join('{"v":%s}' % entry for entry in entries)
    assert answer("discarded_volumes", messages=log(block)) == [(1, "X:A", 2, 8.0)]
