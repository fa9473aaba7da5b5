"""Test that streams match batch results regardless of batching, arrival order and restarts.

All payloads are synthetic.
"""

from __future__ import annotations

import os
import threading
import time

import pytest

from barsmith import Market, Table
from barsmith.sources.schemas import SCHEMAS
from barsmith.streaming.downloads import stream_bar_upsert
from barsmith.streaming.history import stream_history
from barsmith.streaming.responses import stream_response_status, stream_responses
from barsmith.streaming.runner import Pace
from barsmith.streaming.ticks import (
    stream_feed_health,
    stream_minute_bars,
    stream_quotes,
)
from tests.support import parse_ts, append_file, make_session, make_tick, collect_tuples

ONE_FILE_PER_BATCH = Pace(max_files_per_batch=1)
SERIES_BLOCK = '"s":[{"v":[60,1,1,1,1,1]}]'
# Maps each job to (streaming source tables, last table written, reference SQL name).
STREAM_CASES = {
    stream_responses: (["messages"], "waiting", "decode_bars"),
    stream_response_status: (
        ["messages", "requests"],
        "waiting",
        "stream_response_status",
    ),
    stream_quotes: (["ticks"], "quotes", "stream_quotes"),
    stream_minute_bars: (["ticks"], "bars", "stream_minute_bars"),
    stream_feed_health: (["ticks"], "health", "stream_feed_health"),
    stream_history: (["ticks"], "series", "history_batch"),
    stream_bar_upsert: (["bars"], "bars", "stream_bar_upsert"),
}


@pytest.mark.parametrize("job", STREAM_CASES)
def test_stream_starts_with_empty_source_directories(spark, tmp_path, out, job):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    assert job(Market(spark, str(tmp_path)), out).collect() == []


@pytest.mark.parametrize(
    ("job", "table"), [(stream_quotes, "instruments"), (stream_history, "splits")]
)
def test_stream_restart_fails_if_static_inputs_changed(spark, awkward, out, job, table):
    job(Market(spark, awkward.folder, **{table: awkward.table(table).limit(0)}), out)
    with pytest.raises(ValueError, match="changed since the stream"):
        job(awkward, out)


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, out):
    for seq in range(2):
        append_file(tmp_path, "ticks", [make_tick("X:A", "2024-01-08 10:00", seq, 1.0)])
        if seq:
            os.utime(tmp_path / "ticks.parquet/001.parquet", (1e9, 1e9))
        health = stream_feed_health(Market(spark, str(tmp_path)), out)
    assert collect_tuples(health, "tick_count") == [(2,)]


def test_stream_accepts_custom_source(spark, awkward, out):
    market = Market(spark, ticks=awkward.stream("ticks").where("exchange = 'XIN'"))
    assert collect_tuples(
        stream_feed_health(market, out).select("exchange").distinct()
    ) == [("XIN",)]


def test_late_messages_can_retract_and_restore_bars(spark, tmp_path, out):
    def ingest_and_count_bars(msg_seq, second, payload):
        append_file(
            tmp_path,
            "messages",
            [(1, "X:A", msg_seq, parse_ts(f"2024-01-08 10:00:0{second}"), payload)],
        )
        return stream_responses(Market(spark, str(tmp_path)), out).count()

    assert ingest_and_count_bars(3, 8, SERIES_BLOCK) == 1
    assert ingest_and_count_bars(0, 0, "hello, then a long silence") == 0
    assert ingest_and_count_bars(2, 4, "this bridges the silence") == 1
    assert ingest_and_count_bars(1, 1, "series_completed") == 0


def test_subscriptions_evict_old_bars_and_update_weekly_bar_timestamp(
    spark, tmp_path, out
):
    append_file(
        tmp_path,
        "sessions",
        [make_session("X", f"2024-01-{day}") for day in ("08", "09", "10")],
    )
    append_file(tmp_path, "requests", [(1, "A", "X", "1D", 2), (2, "A", "X", "1W", 1)])
    append_file(tmp_path, "splits", [])
    append_file(tmp_path, "contracts", [])

    def ingest_trade_on(day):
        append_file(
            tmp_path, "ticks", [make_tick("X:A", f"2024-01-{day:02} 10:00", day, 1.0)]
        )
        return collect_tuples(
            stream_history(Market(spark, str(tmp_path)), out),
            "request_id",
            "day(datetime)",
        )

    assert ingest_trade_on(9) == [(1, 9), (2, 9)]
    assert ingest_trade_on(8) == [(1, 8), (1, 9), (2, 8)]
    assert ingest_trade_on(10) == [(1, 9), (1, 10), (2, 8)]


def test_running_stream_buffers_response_until_completion_or_timeout(
    spark, tmp_path, out
):
    def await_written_request_ids(min_version):
        deadline = time.monotonic() + 120
        while Table(spark, f"{out}/waiting").version < min_version:
            assert time.monotonic() < deadline
            time.sleep(0.1)
        return [
            request_id
            for (request_id,) in collect_tuples(
                Table(spark, f"{out}/bars").read(), "request_id"
            )
        ]

    start = parse_ts("2024-01-08 10:00")
    append_file(
        tmp_path,
        "messages",
        [
            (1, "X:A", 0, start, SERIES_BLOCK + "series_completed"),
            (2, "X:A", 0, start, SERIES_BLOCK),
        ],
    )
    stream_args = Market(spark, str(tmp_path)), out, Pace(every="200 milliseconds")
    stream_thread = threading.Thread(target=stream_responses, args=stream_args)
    stream_thread.start()
    try:
        assert await_written_request_ids(1) == [1]
        append_file(
            tmp_path,
            "messages",
            [(3, "X:A", 0, parse_ts("2024-01-08 10:00:06"), SERIES_BLOCK)],
        )
        assert await_written_request_ids(2) == [1, 2]
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
