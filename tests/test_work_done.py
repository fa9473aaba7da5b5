"""Tests for shuffle and scan behavior that cannot be verified from query results alone."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql.functions import count

from barsmith import Interval, Market, Table
from barsmith.jobs.ticks import refresh_daily_bars
from barsmith.operators import best_source
from barsmith.operators.bars import build_session_bars, filter_to_lookback
from barsmith.operators.comovement import correlated_pairs
from barsmith.operators.saved import detect_restatements
from barsmith.operators.ticks import aggregate_trades, get_session_prices
from barsmith.settings import SKEWED_GROUP_ROWS, SMALL_INPUT_BYTES
from barsmith.streaming.history import stream_history
from barsmith.streaming.ticks import stream_minute_bars
from tests.support import (
    parse_ts,
    make_download,
    append_file,
    physical_plan,
    make_session,
    settings,
    make_tick,
    collect_tuples,
)

DATES = [f"2024-01-{day:02}" for day in range(8, 18)]
SESSIONS = [make_session("X", date) for date in DATES]
TICKS = [
    make_tick("X:A", f"{date} {hour}:30", 100 * day_index + hour, 1.0)
    for day_index, date in enumerate(DATES)
    for hour in (10, 11, 12)
]


@pytest.fixture
def lookups(monkeypatch) -> dict[str, int]:
    """Record the row count returned by the latest `Table.near` lookup, keyed by table name."""
    original_near, row_counts = Table.near, {}

    def spy_near(table: Table, df):
        matched_df = original_near(table, df)
        row_counts[table.path.rpartition("/")[2]] = matched_df.count()
        return matched_df

    monkeypatch.setattr(Table, "near", spy_near)
    return row_counts


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written or collected, without expression IDs."""
    df_class = type(spark.range(0))
    captured_plans = []
    original_write = df_class.write.fget
    original_collect = df_class.collect

    def capture_plan(df):
        captured_plans.append(re.sub(r"#\d+L?", "", physical_plan(df)))
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(capture_plan(df)))
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: original_collect(capture_plan(df))
    )
    return captured_plans


@pytest.mark.parametrize("interval", [Interval.hour_1, Interval.daily])
def test_session_bars_shuffle_trades_once(awkward, interval):
    bars_df = build_session_bars(
        get_session_prices(awkward.ticks, awkward.sessions), interval
    )
    assert physical_plan(bars_df).count("Exchange hashpartitioning") == 1


def test_skewed_group_is_partitioned_by_seq(market_of, as_if_large):
    ticks_df = market_of(ticks=TICKS * 20 + [make_tick("X:B", DATES[0], 1, 1.0)]).ticks
    counts_df = aggregate_trades(
        ticks_df.select("symbol", "seq"), ["symbol"], [count("*")]
    )
    assert re.search(r"hashpartitioning\(symbol#\d+, seq#", physical_plan(counts_df))
    assert collect_tuples(counts_df) == [("X:A", 30), ("X:B", 1)]


@pytest.mark.parametrize(
    ("code", "n_bars", "first"), [("1H", 4, 16), ("1D", 4, 14), ("1W", 1, 15)]
)
def test_lookback_filters_older_trades_before_shuffle(
    market_of, as_if_large, code, n_bars, first
):
    market = market_of(ticks=TICKS, sessions=SESSIONS)
    lookback_df = filter_to_lookback(
        get_session_prices(market.ticks, market.sessions), Interval(code), n_bars
    )
    assert {day for (day,) in collect_tuples(lookback_df, "day(trade_date)")} == set(
        range(first, 18)
    )


def test_dedup_lookup_reads_only_hours_in_batch(
    spark, as_if_large, lookups, tmp_path, out
):
    append_file(tmp_path, "sessions", SESSIONS)
    for ticks in (TICKS, [TICKS[0], TICKS[-1]]):
        append_file(tmp_path, "ticks", ticks)
        bars_df = stream_minute_bars(Market(spark, str(tmp_path)), out)
    assert lookups["seen_ticks"] == 2
    assert collect_tuples(bars_df, "sum(tick_count)") == [(len(TICKS),)]


def test_subscriptions_read_only_affected_series(
    spark, as_if_large, lookups, tmp_path, out
):
    static_tables = {"sessions": SESSIONS, "requests": [(1, "X:A"), (2, "X:B")]}
    for table_name in ("sessions", "requests", "splits", "contracts"):
        append_file(tmp_path, table_name, static_tables.get(table_name, []))
    for seq, other_ticks in enumerate([TICKS, []]):
        append_file(
            tmp_path,
            "ticks",
            [*other_ticks, make_tick("X:B", f"{DATES[seq]} 10:00", seq, 1.0)],
        )
        stream_history(Market(spark, str(tmp_path)), out)
    assert lookups["series"] == 1


@pytest.mark.parametrize(("n_bars", "ticks_read"), [(3, 0), (4, 21)])
def test_best_source_reads_ticks_only_for_missing_bars(
    market_of, monkeypatch, n_bars, ticks_read
):
    saved_bars = make_download(
        "X:A", "1D", [(parse_ts(f"{date} 09:15"), 2.0) for date in DATES[-3:]]
    )
    request = (1, "A", "X", "1D", n_bars, None, None, dt.datetime(2024, 2, 1))
    market = market_of(
        ticks=TICKS, sessions=SESSIONS, bars=saved_bars, requests=[request]
    )
    input_dfs = []
    original_series_bars = best_source.series_bars
    monkeypatch.setattr(
        best_source,
        "series_bars",
        lambda *args: input_dfs.append(args[1]) or original_series_bars(*args),
    )
    assert best_source.history_best_source(market, market.requests).count() == n_bars
    assert input_dfs[0].count() == ticks_read
    assert ("ticks.parquet" in physical_plan(input_dfs[0])) == bool(ticks_read)


@pytest.mark.parametrize("small_input_bytes", [SMALL_INPUT_BYTES.default, -1])
def test_refresh_scans_ticks_twice(spark, market_of, plans, out, small_input_bytes):
    market = market_of(ticks=TICKS * 2, sessions=SESSIONS)
    refresh_daily_bars(market, out, f"{DATES[5]} 11:00")
    plans.clear()
    with settings(spark, {SMALL_INPUT_BYTES.key: small_input_bytes}):
        bars_df = refresh_daily_bars(market, out)
    assert len(re.findall(r"FileScan parquet .*/ticks\.parquet", "".join(plans))) == 2
    assert collect_tuples(bars_df, "tick_count") == [(3,)] * len(DATES)


def test_refresh_partitions_by_seq_when_earlier_duplicates_skew_a_day(
    spark, market_of, plans, out
):
    unaffected_ticks = [
        make_tick("X:B", f"{DATES[0]} 10:00", seq, float(seq)) for seq in range(5000)
    ]
    market = market_of(
        ticks=[*unaffected_ticks, *[TICKS[-2]] * 5000, TICKS[-1]], sessions=SESSIONS
    )
    refresh_daily_bars(market, out, f"{DATES[-1]} 12:00")
    plans.clear()
    # The full tick feed exceeds this small-input threshold; the duplicates alone are below it.
    with settings(spark, {SMALL_INPUT_BYTES.key: 20_000, SKEWED_GROUP_ROWS.key: 100}):
        bars_df = refresh_daily_bars(market, out)
    assert "hashpartitioning(symbol, trade_date, seq" in "".join(plans)
    assert collect_tuples(bars_df, "symbol", "tick_count") == [
        ("X:A", 2),
        ("X:B", 5000),
    ]


@pytest.mark.parametrize(
    "heavy_rows", [SKEWED_GROUP_ROWS.default, 100], ids=["even", "hot"]
)
def test_detect_restatements_shuffles_close_prices_once(
    spark, market_of, plans, heavy_rows
):
    timestamps = [parse_ts("2020-01-01") + dt.timedelta(i) for i in range(400)]
    original_bars = make_download(
        "X:A", "1D", [(ts, 1.0 + i) for i, ts in enumerate(timestamps)]
    )
    restated_bars = make_download(
        "X:A", "1D", [(ts, 1.0) for ts in timestamps], number=2
    )
    market = market_of(bars=original_bars + restated_bars)
    with settings(
        spark, {SMALL_INPUT_BYTES.key: -1, SKEWED_GROUP_ROWS.key: heavy_rows}
    ):
        restatements_df = detect_restatements(market.bars, market.splits)
    assert collect_tuples(restatements_df, "shared_bars", "observed_ratio") == [
        (400, 200.5)
    ]
    assert len(re.findall(r"FileScan parquet \[[^\]]*close", "".join(plans))) == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\((month|datetime)", "".join(plans)))
        == 1
    )


@pytest.mark.parametrize("copies", [1, 100], ids=["even", "hot"])
def test_returns_for_non_skewed_symbols_shuffle_bars_once(
    spark, market_of, plans, copies
):
    closes = [(parse_ts(date), 1.0 + i % 3) for i, date in enumerate(DATES)]
    bars = make_download("X:A", "1D", closes) * copies + make_download(
        "X:B", "1D", closes, number=2
    )
    market = market_of(bars=bars)
    with settings(spark, {SMALL_INPUT_BYTES.key: -1, SKEWED_GROUP_ROWS.key: 100}):
        pairs_df = correlated_pairs(market.bars, market.splits, min_pairs=5)
    (returns_plan,) = (plan for plan in plans if "collect_list(struct(time" in plan)
    assert ("Union" in returns_plan) == (copies > 1)
    plan_above_scan = returns_plan.partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == plan_above_scan.count("Sort [") == 1
    assert collect_tuples(pairs_df) == [("X:A", "X:B", 9, pytest.approx(1.0))]
