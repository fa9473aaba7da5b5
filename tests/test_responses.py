"""Tests for response parsing. All payloads, including the malformed ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from barsmith.operators.responses import (
    assemble_responses,
    audit_responses,
    decode_bars,
    parse_messages,
    read_responses,
)
from tests.support import parse_ts, make_df, collect_tuples

SERIES_COMPLETED_MESSAGE = '{"m":"series_completed"}'


def make_series_block(*entries: str) -> str:
    return (
        '"s":['
        + ",".join(f'{{"i":{i},"v":[{entry}]}}' for i, entry in enumerate(entries))
        + "]"
    )


def log(*messages: tuple[float, str], request_id: int = 1) -> list[tuple]:
    start = parse_ts("2024-01-01")
    return [
        (request_id, "X:A", msg_seq, start + dt.timedelta(seconds=offset), payload)
        for msg_seq, (offset, payload) in enumerate(messages)
    ]


def decode_messages(spark, messages, missing="compat"):
    bars = decode_bars(read_responses(make_df(spark, "messages", messages)), missing)
    rows = collect_tuples(
        bars, "pos", "datetime", "open", "high", "low", "close", "volume"
    )
    return [
        ((time - parse_ts("1970-01-01")).total_seconds(), *values)
        for _, time, *values in rows
    ]


CASES = {
    "normal": (
        make_series_block("60,10,12,9,11,100", "120.5,11,13,10,12,2.5"),
        [(60, 10, 12, 9, 11, 100), (120.5, 11, 13, 10, 12, 2.5)],
    ),
    "no volume carries on": (
        make_series_block("60,1,2,1,2,5", "120,1,2,1,2", "180,1,2,1,2,7"),
        [(60, 1, 2, 1, 2, 5), (120, 1, 2, 1, 2, 0), (180, 1, 2, 1, 2, 0)],
    ),
    "bad price": (
        make_series_block("60,1,null,1,2,5", "120,1,2,1,2,7"),
        [(60, 1, 0, 1, 2, 0), (120, 1, 2, 1, 2, 0)],
    ),
    "extra value": (make_series_block("60,1,2,1,2,5,null"), [(60, 1, 2, 1, 2, 5)]),
    "two blocks": (
        make_series_block("60,1,2,1,2,5") + make_series_block("60,3,4,3,4,6"),
        [(60, 1, 2, 1, 2, 5)],
    ),
    "empty block first": (
        make_series_block() + make_series_block("60,3,4,3,4,6"),
        [(60, 3, 4, 3, 4, 6)],
    ),
    "no block": (SERIES_COMPLETED_MESSAGE, []),
    "cut block": (make_series_block("60,1,2,1,2,5")[:-1], []),
    "bad time alone": (
        make_series_block("null,1,2,1,2,5", "60,1,2,1,2,5"),
        [(60, 1, 2, 1, 2, 5)],
    ),
    "dropped entry with a gap": (
        make_series_block("null,1", "60,1,2,1,2,5"),
        [(60, 1, 2, 1, 2, 0)],
    ),
    "short entry": (make_series_block("60,1,2"), [(60, 1, 2, 0, 0, 0)]),
    "quoted number": (make_series_block('60,"1.5",2,1,2,5'), [(60, 0, 2, 1, 2, 0)]),
    "quoted comma": (make_series_block('60,"1,500",2,3,4,5'), [(60, 0, 2, 3, 4, 0)]),
    "nested braces": (
        '"s":[{"v":[60,1,2,1,2,5],"x":{}}],"v":[9]}]',
        [(60, 1, 2, 1, 2, 5)],
    ),
    "type suffix": (make_series_block("60,1d,2,0x1p3,4,5"), [(60, 0, 2, 0, 4, 0)]),
    "line break": (make_series_block("60,\n1,2,1,2,5"), [(60, 1, 2, 1, 2, 5)]),
}


@pytest.mark.parametrize("case", CASES)
def test_decoding(spark, case):
    payload, expected = CASES[case]
    assert decode_messages(spark, log((0, payload))) == expected


def test_nan_parses_as_a_number_and_preserves_volume(spark):
    ((_, _, high, _, _, volume),) = decode_messages(
        spark, log((0, make_series_block("60,1,NaN,1,2,5")))
    )
    assert math.isnan(high) and volume == 5


def test_null_mode_preserves_nulls_and_unknown_mode_raises(spark):
    messages = log((0, make_series_block("60,1,null,1,2,5", "120,1,2,1,2")))
    assert decode_messages(spark, messages, "null") == [
        (60, 1, None, 1, 2, 5),
        (120, 1, 2, 1, 2, None),
    ]
    with pytest.raises(ValueError, match="missing"):
        decode_messages(spark, messages, "zero")


def test_block_cannot_span_messages(spark):
    block = make_series_block("60,1,2,1,2,5")
    assert decode_messages(spark, log((0, block[:-2]), (1, block[-2:]))) == []


def test_large_block_is_not_truncated(spark):
    entries = [f"{second},1,2,1,2,5" for second in range(20_000)]
    assert len(decode_messages(spark, log((0, make_series_block(*entries))))) == len(
        entries
    )


@pytest.mark.parametrize(
    ("messages", "raw", "completed"),
    [
        (
            [(0, "a"), (1, SERIES_COMPLETED_MESSAGE), (2, "b")],
            f"a\n{SERIES_COMPLETED_MESSAGE}\n",
            True,
        ),
        ([(0, "a"), (5.000001, SERIES_COMPLETED_MESSAGE)], "a\n", False),
        (
            [(0, ""), (5, ""), (-9, SERIES_COMPLETED_MESSAGE)],
            f"\n\n{SERIES_COMPLETED_MESSAGE}\n",
            True,
        ),
        ([(0, "a"), (6, "b"), (1, "c")], "a\n", False),
    ],
)
def test_response_ends_on_completion_or_timeout(spark, messages, raw, completed):
    responses = assemble_responses(make_df(spark, "messages", log(*messages)[::-1] * 2))
    assert collect_tuples(responses) == [(1, "X:A", raw, raw.count("\n"), completed)]


def test_audit_statuses(spark):
    payloads = [
        make_series_block() + SERIES_COMPLETED_MESSAGE,
        make_series_block("x,1", "60,1") + SERIES_COMPLETED_MESSAGE,
        make_series_block("60,1"),
        make_series_block("60,1", "60,1") + SERIES_COMPLETED_MESSAGE,
    ]
    messages = [
        row
        for i, payload in enumerate(payloads, 1)
        for row in log((0, payload), request_id=i)
    ]
    responses = read_responses(make_df(spark, "messages", messages))
    assert collect_tuples(
        audit_responses(make_df(spark, "requests", [(i,) for i in range(5)]), responses)
    ) == [
        (0, "no_response", 0, 0),
        (1, "no_data", 0, 1),
        (2, "malformed", 1, 1),
        (3, "partial", 1, 1),
        (4, "ok", 2, 1),
    ]


def test_frame_parsing(spark):
    bodies = [
        '{"m":"a","p":["😀",{"k":1.5},null,NaN]}',
        "ping",
        '{"m":1,"p":{}}',
        '{"m":"a"}}',
        "",
    ]
    payload = (
        "noise"
        + "".join(f"~m~{len(body)}~m~{body}" for body in bodies)
        + f"~m~{'9' * 30}~m~[]"
    )
    first, *rest = collect_tuples(
        parse_messages(make_df(spark, "messages", log((0, payload)))).drop(
            "request_id", "msg_seq"
        )
    )
    assert first[:4] == (0, True, "a", 4)
    assert (first[4][0], json.loads(first[4][1]), *first[4][2:]) == (
        "😀",
        {"k": 1.5},
        "null",
        "NaN",
    )
    assert rest == [(i, i < 5, None, None, None) for i in range(1, 6)]
