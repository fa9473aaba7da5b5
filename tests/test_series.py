from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from barsmith.operators.comovement import correlated_pairs, index_beta
from barsmith.operators.series import smoothed_close
from barsmith.operators.sessions import to_exchange_time
from tests.support import (
    LARGE_INPUT_CONF,
    parse_ts,
    day,
    make_download,
    make_df,
    make_session,
    settings,
    collect_tuples,
)


def make_daily_timestamps(num_days: int) -> list[dt.datetime]:
    return [
        parse_ts("1990-01-01 09:15") + dt.timedelta(offset)
        for offset in range(num_days)
    ]


def test_ema_matches_pandas_over_long_history(market_of):
    closes = 100 * np.exp(np.random.default_rng(0).normal(0, 0.05, 12_000).cumsum())
    # This outlier is large enough to affect the EMA more than a thousand bars later.
    closes[200] = 1e60
    market = market_of(
        bars=make_download(
            "X:A", "1D", list(zip(make_daily_timestamps(len(closes)), closes))
        )
    )
    smoothed = (
        smoothed_close(market.bars, market.splits, (2, 12, 26))
        .orderBy("datetime")
        .toArrow()
    )
    for span in (2, 12, 26):
        expected = pd.Series(closes).ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(smoothed[f"ema_{span}"], expected, rtol=1e-11)


@pytest.mark.parametrize("tile_symbols", [3, 1000])
def test_correlated_pairs_match_brute_force(market_of, tile_symbols):
    rng = np.random.default_rng(1)
    times = np.array(make_daily_timestamps(2500))
    market_returns = rng.normal(0, 0.02, 2500)
    closes = {}
    for i in range(14):
        has_bar = (rng.random(2500) < 0.97) & (
            np.arange(2500) >= rng.choice([0, 2400, 2470, 2490])
        )
        prices = np.exp((market_returns + rng.normal(0, 0.001 * i, 2500)).cumsum())
        closes[f"{'XY'[i % 5 == 0]}:S{i}"] = pd.Series(prices[has_bar], times[has_bar])
    # These two have constant returns wherever they overlap.
    closes["X:DOUBLING"] = pd.Series(2.0 ** np.arange(40), times[:40])
    closes["X:RISING"] = pd.Series([*2.0 ** np.arange(40), 5.0], times[:41])
    closes["X:FLAT"] = pd.Series(7.0, times[:60])

    returns = {
        symbol: np.log(series / series.shift()).dropna()
        for symbol, series in closes.items()
    }
    expected = []
    for a, b in itertools.combinations(sorted(returns), 2):
        x, y = returns[a].align(returns[b], join="inner")
        if (
            a[0] == b[0]
            and len(x) >= 20
            and min(x.nunique(), y.nunique()) > 1
            and x.corr(y) >= 0.8
        ):
            expected.append((a, b, len(x), pytest.approx(x.corr(y), abs=1e-10)))

    bars = [
        row
        for i, (symbol, series) in enumerate(closes.items())
        for row in make_download(symbol, "1D", list(series.items()), number=i)
    ]
    market = market_of(bars=bars)
    assert len(expected) > 5
    assert (
        collect_tuples(
            correlated_pairs(market.bars, market.splits, tile_symbols=tile_symbols)
        )
        == expected
    )


@pytest.mark.parametrize("plan", [{}, LARGE_INPUT_CONF], ids=["small", "large"])
def test_correlated_pairs_handles_edge_cases(spark, market_of, plan):
    closes = [(time, 10.0 + time.day % 3) for time in make_daily_timestamps(25)]
    # After a split, a newer download restates the last ten bars, one of them with a null close.
    adjusted_closes = [(time, close / 2) for time, close in closes[15:-1]] + [
        (closes[-1][0], None)
    ]
    bars = [
        *make_download("X:A", "1D", closes),
        *make_download("X:B", "1D", closes, "2024-01-01", number=2),
        *make_download("X:B", "1D", adjusted_closes, "2024-03-01", number=3),
        *make_download("X:UNTIMED", "1D", [(None, 1.0), *closes], number=4),
        *((None, *row[1:]) for row in make_download("X:", "1D", closes, number=5)),
        *(
            (row[0], None, *row[2:])
            for row in make_download("X:NOWHERE", "1D", closes, number=6)
        ),
    ]
    market = market_of(bars=bars * 2, splits=[("X:B", day("2024-02-01"), 2.0)] * 2)
    with settings(spark, plan):
        assert collect_tuples(correlated_pairs(market.bars, market.splits)) == [
            ("X:A", "X:B", 23, pytest.approx(1.0)),
            ("X:A", "X:UNTIMED", 24, pytest.approx(1.0)),
            ("X:B", "X:UNTIMED", 23, pytest.approx(1.0)),
        ]


def test_correlation_is_null_when_either_series_is_constant(market_of):
    times = make_daily_timestamps(25)
    moving_bars = make_download(
        "X:MOVING", "1D", [(time, 10.0 + time.day % 3) for time in times]
    )
    flat_bars = make_download(
        "X:FLAT", "1D", [(time, 10.0) for time in times], number=2
    )
    market = market_of(
        bars=moving_bars + flat_bars,
        sessions=[make_session("X", str(t.date())) for t in times],
    )
    tables = market.bars, market.sessions, market.splits
    assert collect_tuples(index_beta(*tables, "X:MOVING")) == [
        ("X:FLAT", 24, 0.0, None)
    ]
    assert collect_tuples(index_beta(*tables, "X:FLAT")) == [
        ("X:MOVING", 24, None, None)
    ]


def test_dst_fall_back_keeps_both_bars_of_repeated_hour(spark):
    bars = make_download(
        "X:A",
        "1H",
        [(parse_ts("2024-11-03 05:30"), 1.0), (parse_ts("2024-11-03 06:30"), 2.0)],
    )
    exchanges = make_df(spark, "exchanges", [("X", "America/New_York")])
    local_bars = to_exchange_time(make_df(spark, "bars", bars), exchanges)
    assert collect_tuples(
        local_bars, "close", "local_datetime", "utc_offset_minutes"
    ) == [
        (1.0, parse_ts("2024-11-03 01:30"), -240),
        (2.0, parse_ts("2024-11-03 01:30"), -300),
    ]
