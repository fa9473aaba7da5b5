"""Tests for batch job output, recovery after interruption and idempotent reruns."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import pytest

from barsmith import Market, Table
from barsmith.jobs import bar_store, downloads, history, searches, ticks
from barsmith.queries.plain_sql import load_sql
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_download,
    append_file,
    run_sql,
    make_session,
    make_tick,
    collect_tuples,
)


def assert_matches_sql(df, market, query_name, without=()):
    expected = run_sql(market.folder, load_sql(query_name)).drop(list(without))
    assert_same_rows(df.select(*expected.schema.names), expected)


def test_load_daily_history_overwrites_previous_load(awkward, out):
    history.load_daily_history(awkward, out)
    counts = (
        history.load_daily_history(awkward, out, n_bars=2).groupBy("symbol").count()
    )
    assert {row["count"] for row in counts.collect()} == {2}


def test_merge_is_atomic_idempotent_and_order_independent(
    spark, awkward, out, stop_before_commit
):
    newer, older = (
        Market(spark, bars=awkward.bars.where(f"month(downloaded_at) {op} 12"))
        for op in "=<"
    )
    snapshot = bar_store.merge_downloads(newer, out).toArrow()
    stop_before_commit("bars")
    with pytest.raises(InterruptedError):
        bar_store.merge_downloads(older, out)
    assert_same_rows(Table(spark, f"{out}/bars").read(), snapshot)

    assert_matches_sql(
        bar_store.merge_downloads(older, out), awkward, "stream_bar_upsert"
    )
    bar_store.merge_downloads(awkward, out)
    assert Table(spark, f"{out}/bars").version == 2


def test_merge_prefers_incoming_row_on_tie(market_of, out):
    for close in (2.0, 1.0):
        market = market_of(
            bars=make_download("X:A", "1D", [(parse_ts("2024-01-08"), close)])
        )
        assert collect_tuples(bar_store.merge_downloads(market, out), "close") == [
            (close,)
        ]


def test_refresh_counts_ticks_exactly_once_and_writes_only_affected_days(
    spark, awkward, out, stop_before_commit
):
    ticks.refresh_daily_bars(awkward, out, "2024-11-20")
    stop_before_commit("bars")
    with pytest.raises(InterruptedError):
        ticks.refresh_daily_bars(awkward, out, "2024-12-20")
    for until in ("2024-12-20", "2024-12-20", "2024-11-01"):
        ticks.refresh_daily_bars(awkward, out, until)
    version = Table(spark, f"{out}/bars").version
    ticks.refresh_daily_bars(awkward, out)
    bars = ticks.refresh_daily_bars(awkward, out)

    assert_matches_sql(bars, awkward, "refresh_daily_bars", without=["change"])
    affected_bars = bars.where("last_recv_ts >= timestamp_ntz'2024-12-20'")
    written_bars = Table(spark, f"{out}/bars").written_after(version)
    assert_same_rows(
        written_bars.withColumnRenamed("part_count", "tick_count"), affected_bars
    )


@pytest.mark.parametrize("as_dataframe", [False, True])
def test_refresh_includes_late_file_with_old_arrival_times(
    spark, awkward_tables, tmp_path, out, as_dataframe
):
    for name in ("sessions", "splits"):
        append_file(tmp_path, name, awkward_tables[name])
    for rows in (awkward_tables["ticks"][::2], awkward_tables["ticks"][1::2]):
        append_file(tmp_path, "ticks", rows)
        market = Market(spark, str(tmp_path))
        overrides = {"ticks": market.ticks} if as_dataframe else {}
        bars = ticks.refresh_daily_bars(Market(spark, str(tmp_path), **overrides), out)
    assert_matches_sql(bars, market, "refresh_daily_bars", without=["change"])


@pytest.mark.parametrize(
    "last",
    [
        ("X:A", "X", parse_ts("2024-01-08 11:00"), 2, None),
        ("X:A", "X", parse_ts("2024-01-08 11:00"), 2, math.nan),
        ("X:A", "X", parse_ts("2024-01-08 16:00"), 2, 2.0),
        ("X:A", "X", None, 2, 2.0),
        ("X:A", None, parse_ts("2024-01-08 11:00"), 2, 2.0),
        (None, "X", parse_ts("2024-01-08 11:00"), 2, 2.0),
    ],
)
def test_filtered_tick_still_advances_watermark(spark, market_of, out, last):
    feed = [
        make_tick("X:A", "2024-01-08 10:00", 1, 1.0),
        (*last, 1.0, parse_ts("2024-01-08 18:00")),
    ]
    market = market_of(ticks=feed * 2, sessions=[make_session("X", "2024-01-08")])
    for until in ("2024-01-08 10:30", None, None):
        bars = ticks.refresh_daily_bars(market, out, until)
    assert collect_tuples(bars, "symbol", "close", "tick_count") == [("X:A", 1.0, 1)]
    assert Table(spark, f"{out}/bars").progress == {
        "read_until": "2024-01-08T18:00:00.000001"
    }


def test_feed_without_sessions_still_advances_watermark(
    spark, market_of, as_if_large, out
):
    market = market_of(ticks=[make_tick("X:A", "2024-01-08 10:00", 1, 1.0)])
    ticks.refresh_daily_bars(market, out, "2024-01-08")
    assert ticks.refresh_daily_bars(market, out).isEmpty()
    assert Table(spark, f"{out}/bars").progress == {
        "read_until": "2024-01-08T10:00:00.000001"
    }


def test_exported_files_have_no_duplicates_after_rerun(
    awkward, out, stop_before_commit
):
    bar_store.export_daily_files(awkward, out)
    unrelated_file = Path(out, "daily_csv/v1-notes.txt")
    unrelated_file.write_text("mine")
    stop_before_commit("daily_csv")
    with pytest.raises(InterruptedError):
        bar_store.export_daily_files(awkward, out)
    exported = bar_store.export_daily_files(awkward, out)
    files = Path(out, "daily_csv").glob("**/*.csv")
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]
    assert len(rows) == exported.count() > 0
    assert unrelated_file.read_text() == "mine"
    assert len(list(Path(out, "daily_csv.superseded").iterdir())) == 2


def test_every_feed_row_is_stored_or_quarantined(spark, awkward_tables, market_of, out):
    feed = awkward_tables["ticks"] + awkward_tables["ticks"][:1] * 25_000
    market = market_of(ticks=feed, instruments=awkward_tables["instruments"])
    ticks.load_ticks(market, out)
    (folder,) = Table(spark, f"{out}/ticks").folders
    accepted, quarantine = (
        spark.read.parquet(f"{folder}/area={area}")
        for area in ("accepted", "quarantine")
    )
    assert_same_rows(accepted.union(quarantine).drop("outcome", "year"), market.ticks)
    assert accepted.count() == accepted.select("symbol", "seq").distinct().count()
    outcomes = {
        row.outcome for row in quarantine.select("outcome").distinct().collect()
    }
    assert outcomes == {"repeat", "no_time", "bad_price", "unknown_symbol"}


def test_export_round_trips_special_characters_and_values(spark, market_of, out):
    symbols = [
        'X:a,"b"',
        "X: a\\ ",
        "X:a\nb",
        "X:a\r\nb",
        "X:a\rb",
        "X:😀\t",
        "#:null",
        "007:A",
        "a/b=%:A",
        ":A",
    ]
    values = (
        parse_ts("2024-03-10 02:30:00.000001"),
        None,
        math.nan,
        0.0,
        0.1 + 0.2,
        -math.inf,
    )
    bars = [
        make_download(symbol, "1D", [values], number=i)[0]
        for i, symbol in enumerate(symbols)
    ]
    market = market_of(bars=bars)
    exported = bar_store.export_daily_files(market, out)
    assert_same_rows(exported, market.bars.select(*exported.columns))
    assert {row.close for row in exported.collect()} == {0.1 + 0.2}

    (folder,) = Table(spark, f"{out}/daily_csv").folders
    csv_symbols = []
    for path in Path(folder).glob("exchange=X/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_symbols += [row["symbol"] for row in csv.DictReader(file)]
    assert sorted(csv_symbols) == sorted(symbols[:6])


@pytest.mark.parametrize(
    "job",
    [
        history.answer_from_trades,
        history.answer_from_store,
        history.answer_from_best_source,
    ],
)
def test_every_request_is_answered_or_reported(spark, awkward, out, caplog, job):
    answered_ids = job(awkward, out).select("request_id").distinct()
    unanswered = Table(spark, f"{out}/unanswered").read()
    assert_same_rows(
        answered_ids.union(unanswered.select("request_id")),
        awkward.requests.select("request_id"),
    )
    assert {row.reason for row in unanswered.collect()} == {
        "no_symbol",
        "bad_interval",
        "bad_count",
        "no_data",
    }
    assert f"{unanswered.count()} requests gave no bars" in caplog.text


def test_responses_without_series_block_are_reported(spark, market_of, out):
    payloads = ['"s":[{"v":[60,1,1,1,1,1]}]', '"s":[]', ""]
    messages = [
        (i, "X:A", 0, parse_ts("2024-01-08"), payload)
        for i, payload in enumerate(payloads)
    ]
    assert collect_tuples(
        downloads.download_history(market_of(messages=messages), out), "request_id"
    ) == [(0,)]
    assert collect_tuples(
        Table(spark, f"{out}/without_block").read(), "request_id"
    ) == [(1,), (2,)]


def test_malformed_search_responses_are_reported(spark, market_of, out):
    # Synthetic responses, most of them deliberately malformed.
    bodies = ["[{}]", "[]", None, "<html>", "[{}] x", '{"error":"busy"}']
    responses = [
        (i, "a", "", body, parse_ts("2024-01-08")) for i, body in enumerate(bodies)
    ]
    assert (
        searches.decode_searches(market_of(search_responses=responses), out).count()
        == 1
    )
    assert collect_tuples(
        Table(spark, f"{out}/unreadable").read(), "search_id", "reason"
    ) == [
        (2, "empty"),
        (3, "invalid_json"),
        (4, "invalid_json"),
        (5, "not_an_array"),
    ]
