"""A small market dataset full of edge cases. All names, prices and messages are synthetic.

The data is skewed: one symbol, one request, one download and one bar each make up a large share of
their table. Sessions have irregular hours, and many rows are duplicated, malformed or fall exactly
on a boundary.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

NAN, INF = math.nan, math.inf
HOT_SYMBOL = "XCR:QUVUSD"
FUTURES = [f"XCM:OIL{letter}" for letter in "ABCDE"] + ["XCM:B1X", "XCM:B1Y"]
STOCK_SYMBOLS = [
    "XIN:TALUMO",
    "XUS:OMVIA",
    "XUS:ECHO",
    'XUS: A,"B\\ ',
    "XUS:É😀",
    "XNO:LOST",
    ":BARE",
]
DAYS = [dt.date(2024, 10, 21) + dt.timedelta(days) for days in range(66)]
SECOND = dt.timedelta(seconds=1)
MICROSECOND = dt.timedelta(microseconds=1)

# Minutes from the trade date's UTC midnight to ext_open, reg_open, reg_close and ext_close.
_SESSION_BOUND_MINUTES = {
    "XCR": (0, 0, 1440, 1440),
    "XIN": (209.5, 225, 600, 630),
    "XUS": (540, 870, 1260, 1500),
    "XCM": (-120, -30, 1291, 1320),
}


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    sessions = _make_sessions()
    requests = _make_requests(rng)
    tables = {
        "sessions": sessions,
        "exchanges": [
            ("XCR", "UTC"),
            ("XIN", "Asia/Kolkata"),
            ("XUS", "America/New_York"),
        ],
        "contracts": _make_contracts(),
        "splits": _with_duplicates(rng, _make_splits()),
        "instruments": _make_instruments(rng),
        "requests": requests,
        "ticks": _with_duplicates(rng, _make_ticks(rng, sessions, requests)),
        "bars": _with_duplicates(rng, _make_bars(rng, sessions)),
        "messages": _with_duplicates(rng, _make_messages(rng, requests)),
        "search_responses": _make_searches(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _midnight(date: dt.date) -> dt.datetime:
    return dt.datetime.combine(date, dt.time())


def _parse_exchange(symbol: str) -> str:
    return symbol.partition(":")[0]


def _sessions_for_symbol(sessions: list[tuple], symbol: str) -> list[tuple]:
    exchange = (
        _parse_exchange(symbol)
        if _parse_exchange(symbol) in _SESSION_BOUND_MINUTES
        else "XUS"
    )
    return [session for session in sessions if session[0] == exchange]


def _maybe_edge_case(rng: random.Random, value, *edge_cases, odds: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < odds else value


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 4)


def _make_sessions() -> list[tuple]:
    rows = []
    for exchange, offsets in _SESSION_BOUND_MINUTES.items():
        for date in DAYS:
            if exchange != "XCR" and (
                date.weekday() > 4 or date == dt.date(2024, 12, 2)
            ):
                continue
            dst_minutes = 60 if exchange == "XUS" and date < dt.date(2024, 11, 3) else 0
            bounds = [
                _midnight(date) + dt.timedelta(minutes=offset - dst_minutes)
                for offset in offsets
            ]
            if exchange == "XUS" and date.day == 29:
                bounds[2] -= dt.timedelta(minutes=187)
            rows.append((exchange, date, *bounds))
    return rows


def _make_contracts() -> list[tuple]:
    expiries = [
        DAYS[12],
        DAYS[30],
        DAYS[30],
        dt.date(2025, 3, 1),
        None,
        DAYS[40],
        DAYS[60],
    ]
    rows = [
        (symbol, "XCM", symbol[4:-1], expiry)
        for symbol, expiry in zip(FUTURES, expiries)
    ]
    return [
        *rows,
        ("XCM:OILQUIET", "XCM", "OIL", DAYS[20]),
        ("XNO:F", "XNO", "F", DAYS[5]),
    ]


def _make_splits() -> list[tuple]:
    return [
        (HOT_SYMBOL, DAYS[23], 2.0),
        (HOT_SYMBOL, DAYS[51], 2.0),
        ("XIN:TALUMO", DAYS[58], 1.1),
        ("XIN:TALUMO", DAYS[61], 0.25),
        ("XUS:ECHO", DAYS[44], 3.0),
        ("XCM:OILB", DAYS[25], 5.0),
        ("XUS:NOBODY", DAYS[3], 4.0),
    ]


def _make_instruments(rng: random.Random) -> list[tuple]:
    chain = [f"XCM:N{i}" for i in range(11)]
    renames = dict(zip(chain, [*chain[1:], "XCM:UNLISTED"]))
    renames |= {"XUS:L1": "XUS:L2", "XUS:L2": "XUS:L3", "XUS:L3": "XUS:L2"}
    renames |= {f"XUS:M{i}": chain[4] for i in range(9)}
    metals = ["XCM:METAL", "XCM:Metals", "XCM:BIMETAL", "XUS:METAL", "XCM:OIL3!"]
    descriptions = [
        None,
        "",
        "Heavy METAL Fund",
        "100% (a_b) fund*",
        "Émile 😀 métal",
        "x " * 900 + "far end",
    ]
    return [
        (
            *(
                symbol,
                symbol.partition(":")[2],
                _parse_exchange(symbol),
                rng.choice(descriptions),
                None,
                "en",
            ),
            *(_maybe_edge_case(rng, "stock", "Stock", None), "USD", None, symbol),
            renames.get(symbol, rng.choice([symbol, None])),
            *(
                _maybe_edge_case(rng, "streaming", "delayed", None, odds=0.3),
                False,
                None,
                1,
                0,
                100,
            ),
        )
        for symbol in [HOT_SYMBOL, *STOCK_SYMBOLS[:-2], *FUTURES[:4], *renames, *metals]
    ]


def _make_requests(rng: random.Random) -> list[tuple]:
    targets = [("QUVUSD", "XCR", None)] * 9 + [
        (name, "XUS", None) for name in STOCK_SYMBOLS + FUTURES[:2]
    ]
    targets += [("OIL", "XCM", rank) for rank in (1, 1, 2, 3, 0, -1)]
    targets += [
        ("B", "XCM", 12),
        ("XCM:OIL2!", None, None),
        (HOT_SYMBOL, None, 1),
        ("ECHO", None, None),
    ]
    targets += [
        (raw_symbol, "XUS", None)
        for raw_symbol in (None, "", "echo", "ECH", "M", "É😁", "É", " ECHO")
    ]
    intervals = [
        None,
        "1D",
    ] * 5 + "1 3 5 5 15 30 45 1H 1H 2H 3H 4H 1W 1W 1M 1M 60 1d".split()
    rows = []
    for request_id in range(160):
        symbol, exchange, contract = rng.choice(targets)
        requested_at = _midnight(rng.choice(DAYS[10:])) + dt.timedelta(
            minutes=rng.randrange(0, 1440, 15)
        )
        n_bars = rng.choice([None, 1, 2, 3, 4, 8, 33, 20_000, 0, -1])
        extended = rng.choice([None, False, False, True])
        rows.append(
            (
                request_id,
                symbol,
                exchange,
                rng.choice(intervals),
                n_bars,
                contract,
                extended,
                requested_at,
            )
        )
    return rows


def _make_ticks(
    rng: random.Random, sessions: list[tuple], requests: list[tuple]
) -> list[tuple]:
    rows = []
    for symbol in [HOT_SYMBOL, *STOCK_SYMBOLS, *FUTURES]:
        n_ticks = 1300 if symbol == HOT_SYMBOL else 170
        for seq in rng.sample(range(-5, n_ticks), n_ticks):
            _, _, *bounds = rng.choice(_sessions_for_symbol(sessions, symbol))
            random_ts = bounds[0] + (bounds[3] - bounds[0]) * rng.uniform(-0.05, 1.05)
            boundary_ts = rng.choice(
                [*bounds, bounds[1] + 2700 * SECOND, rng.choice(requests)[-1]]
            )
            boundary_ts = _maybe_edge_case(
                rng,
                boundary_ts,
                boundary_ts - MICROSECOND,
                dt.datetime(2024, 12, 18, 21, 30),
                odds=0.2,
            )
            ts = _maybe_edge_case(rng, random_ts, boundary_ts, odds=0.4)
            delay = (
                _maybe_edge_case(rng, 0, -30, 60, 61, 7200, 400_000, odds=0.3) * SECOND
            )
            price = round(rng.uniform(90, 110), 2)
            price = _maybe_edge_case(
                rng, price, None, NAN, INF, -INF, 0.0, -3.0, price * 10, price / 10
            )
            size = _maybe_edge_case(
                rng, float(rng.randrange(1, 500)), None, 0.0, 0.125, -2.0, 1e12
            )
            size = _maybe_edge_case(rng, size, NAN, INF, odds=0.004)
            rows.append(
                (
                    symbol,
                    _parse_exchange(symbol),
                    _maybe_edge_case(rng, ts, None, odds=0.02),
                    seq,
                    price,
                    size,
                    ts + delay,
                )
            )
    return rows


def _make_bars(rng: random.Random, sessions: list[tuple]) -> list[tuple]:
    base_prices = {date: rng.uniform(80, 120) for date in DAYS}
    downloads = [(HOT_SYMBOL, "1D", [(_midnight(DAYS[9]), 100.0)]) for _ in range(500)]
    for i, symbol in enumerate(
        [
            HOT_SYMBOL,
            HOT_SYMBOL,
            HOT_SYMBOL,
            *STOCK_SYMBOLS,
            *STOCK_SYMBOLS,
            "XCM:OIL1!",
        ]
    ):
        calendar = _sessions_for_symbol(sessions, symbol)
        shift = (7200 if i % 8 == 2 else 0) * SECOND
        daily_points = [
            (s[3] + shift, base_prices[s[1]] + rng.uniform(-6, 6)) for s in calendar
        ]
        downloads.append(
            (symbol, "1D", daily_points[rng.randrange(8) : rng.randrange(40, 70)])
        )
        interval, bar_seconds = rng.choice(
            [("5", 300), ("5", 300), ("1H", 3600), ("45", 2700), ("60", 3600)]
        )
        start = rng.randrange(len(calendar) - 4)
        intraday_points = [
            (session[3] + second * SECOND, 100.0 + second % 7)
            for session in calendar[start : start + 4]
            for second in range(0, (session[4] - session[3]) // SECOND, bar_seconds)
        ]
        downloads.append(
            (
                symbol,
                interval,
                [
                    point
                    for point in intraday_points
                    if rng.random() < 0.4 + bar_seconds / 9000
                ],
            )
        )

    rows = []
    for download_id, (symbol, interval, points) in zip(
        rng.sample(range(9999), 9999), downloads
    ):
        downloaded_at = (
            _midnight(rng.choice(DAYS[35:])) + rng.choice([0, 21]) * 3600 * SECOND
        )
        points = [point for point in points if rng.random() < 0.93] + points[-1:]
        for pos, (time, close) in enumerate(points):
            ohlcv = [
                close - 1,
                close + rng.choice([1, 1, 1, 3]),
                close - 2,
                close,
                10.0,
            ]
            ohlcv = [
                _maybe_edge_case(rng, v, None, NAN, INF, 0.0, -1.0, odds=0.02)
                for v in ohlcv
            ]
            rows.append(
                (
                    symbol,
                    _parse_exchange(symbol),
                    interval,
                    time,
                    *ohlcv,
                    download_id,
                    pos * 2,
                    downloaded_at,
                )
            )
    return rows


def _encode_frame(method, *params) -> str:
    body = json.dumps(
        {"m": method, "p": params}, separators=(",", ":"), ensure_ascii=False
    )
    return f"~m~{len(body)}~m~{body}"


def _make_bar_frame(rng: random.Random) -> str:
    def make_entry(index: int) -> dict:
        time = _midnight(rng.choice(DAYS[:9])).replace(tzinfo=dt.UTC).timestamp()
        time = _maybe_edge_case(
            rng, time, time + 0.25, -0.5, None, NAN, "60", 1e300, odds=0.15
        )
        values = [
            _maybe_edge_case(
                rng, rng.randrange(99) / 4, None, NAN, "1.5", 1e-7, odds=0.04
            )
            for _ in range(6)
        ]
        return {
            "i": index,
            "v": [time, *values][: _maybe_edge_case(rng, 6, 0, 2, 5, 7)],
        }

    return _encode_frame(
        "series_data",
        "cs",
        {"s1": {"s": [make_entry(i) for i in range(rng.randrange(6))]}},
    )


def _make_quote_frame(rng: random.Random) -> str:
    fields = {
        name: rng.randrange(9) / 2
        for name in "lp lp_time volume ch chp rtc rchp".split()
    }
    fields |= {"current_session": "pre", "description": "Émile 😀"}
    sampled_fields = {
        k: _maybe_edge_case(rng, v, None, "7", 7, True, [1], odds=0.3)
        for k, v in fields.items()
        if rng.random() < 0.3
    }
    symbol = _maybe_edge_case(rng, rng.choice(STOCK_SYMBOLS), 5, None)
    return _encode_frame(
        "quote_data",
        "qs",
        {"n": symbol, "s": "ok", "v": _maybe_edge_case(rng, sampled_fields, [], None)},
    )


def _make_payload(rng: random.Random, may_complete: bool) -> str:
    end_frames = [
        _encode_frame("series_completed"),
        _encode_frame("notice", "series_completed is late"),
    ]
    other_frames = [
        "~m~6~m~ping 1",
        "~m~0~m~",
        "~m~02~m~{}",
        '~m~9~m~{"m":"a"} x',
        _encode_frame(5),
        "noise",
    ]
    frames = [
        _make_bar_frame(rng),
        _make_bar_frame(rng),
        _make_quote_frame(rng),
        rng.choice(other_frames),
    ]
    payload = "".join(rng.sample(frames, rng.randrange(4)))
    payload = _maybe_edge_case(rng, payload, payload[: len(payload) // 2])
    return payload + (
        rng.choice(end_frames) if may_complete and rng.random() < 0.3 else ""
    )


def _make_messages(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    rows = []
    for request_id, *_, time in [*requests[:140], (999, requests[0][-1])]:
        is_hot_request = request_id == 0
        time += rng.choice([-1, 0, 1, 1, 55, 60]) * SECOND
        for msg_seq in range(250 if is_hot_request else rng.randrange(7)):
            may_complete = not is_hot_request or msg_seq > 170
            payload = _make_payload(rng, may_complete)
            if rng.random() < 0.95:
                rows.append(
                    (
                        request_id,
                        rng.choice([HOT_SYMBOL, "XUS:ECHO"]),
                        msg_seq,
                        time,
                        payload,
                    )
                )
            time += (
                rng.choice([-2, 0, 1, 1, 5, 5.000001 if may_complete else 5]) * SECOND
            )
    return rows


def _make_searches(rng: random.Random) -> list[tuple]:
    def make_result():
        exchange, _, ticker = rng.choice(
            [HOT_SYMBOL, HOT_SYMBOL, HOT_SYMBOL, *STOCK_SYMBOLS]
        ).partition(":")
        fields = {"symbol": f"<em>{ticker}</em>", "exchange": exchange, "type": "stock"}
        fields |= {
            "description": rng.choice(["<EM>É</EM>\n", "<e</em>m>x"]),
            "a.b c": 1.5,
        }
        sampled_fields = {
            k: _maybe_edge_case(rng, v, None, 3, {"k": [v]}, False)
            for k, v in fields.items()
            if rng.random() < 0.9
        }
        return _maybe_edge_case(rng, sampled_fields, None, "more", [sampled_fields])

    queries = ["m"] * 8 + [
        None,
        "",
        " ",
        "METAL",
        "metal fund",
        "heavy metal fund",
        "far end",
        "x far end",
    ]
    queries += [
        "%",
        "_",
        "(a_b) fund*",
        "ÉMILE 😀 MÉT",
        "😀",
        "l heavy",
        "no such instrument",
    ]
    rows = []
    for search_id in range(120):
        body = json.dumps(
            [make_result() for _ in range(rng.randrange(4))],
            indent=rng.choice([None, 1]),
        )
        body = _maybe_edge_case(
            rng,
            body,
            None,
            "",
            "<html>",
            '{"error":1}',
            body[:-3],
            body + "]",
            odds=0.25,
        )
        exchange = rng.choice([None, "", "", "XCM", "XUS", "xus"])
        rows.append(
            (
                search_id,
                rng.choice(queries),
                exchange,
                body,
                _midnight(rng.choice(DAYS[35:47])),
            )
        )
    return rows
