"""Tests for which downloads and closes restatement detection compares on edge-case input."""

from __future__ import annotations

import pytest

from barsmith.operators.saved import detect_restatements
from tests.support import LARGE_INPUT_CONF, parse_ts, settings, collect_tuples

FIRST = parse_ts("2024-01-30")
SECOND = parse_ts("2024-01-31")
NEXT_MONTH = parse_ts("2024-02-01")


def make_download_rows(
    symbol: str | None, download_num: int, *bars: tuple, **overrides
) -> list[tuple]:
    """Build the rows of a series' nth download from (datetime, close, pos) tuples."""
    fields = {
        "code": "1D",
        "download_id": download_num,
        "when": parse_ts(f"2024-03-0{download_num}"),
    } | overrides
    interval_code, download_id, downloaded_at = fields.values()
    return [
        (
            symbol,
            "X",
            interval_code,
            time,
            *[close] * 5,
            download_id,
            pos,
            downloaded_at,
        )
        for time, close, pos in bars
    ]


@pytest.mark.parametrize("plan", [{}, LARGE_INPUT_CONF], ids=["small", "large"])
def test_detect_restatements_handles_edge_cases(spark, market_of, plan):
    bars = [
        # The row with the highest pos is used even if its close is invalid; a null pos is ignored.
        *make_download_rows(
            "X:POS", 1, (FIRST, 8.0, 0), (SECOND, 8.0, 1), (NEXT_MONTH, 8.0, 2)
        ),
        *make_download_rows(
            "X:POS",
            2,
            (FIRST, 1.0, 0),
            (FIRST, 4.0, 1),
            (SECOND, 1.0, 2),
            (SECOND, None, 3),
        ),
        *make_download_rows("X:POS", 2, (NEXT_MONTH, 1.0, None)),
        # Only the immediately preceding download is compared, even if it has no bar in that month.
        *make_download_rows("X:SKIP", 1, (FIRST, 9.0, 0), (SECOND, 9.0, 1)),
        *make_download_rows("X:SKIP", 2, (NEXT_MONTH, 3.0, 0)),
        *make_download_rows(
            "X:SKIP", 3, (FIRST, 1.0, 0), (SECOND, 90.0, 1), (NEXT_MONTH, 1.0, 2)
        ),
        *make_download_rows("X:UNTIMED", 1, (None, 4.0, 0), (FIRST, 6.0, 1)),
        *make_download_rows("X:UNTIMED", 2, (None, 1.0, 0), (FIRST, 1.0, 1)),
        # The rest produce no output: they have no overlapping bars or have a null key column.
        *make_download_rows("X:APART", 1, (FIRST, 1.0, 0)),
        *make_download_rows("X:APART", 2, (SECOND, 1.0, 0)),
        *make_download_rows(None, 1, (FIRST, 1.0, 0)),
        *make_download_rows(None, 2, (FIRST, 1.0, 0)),
        *make_download_rows("X:CODE", 1, (FIRST, 1.0, 0), code=None),
        *make_download_rows("X:CODE", 2, (FIRST, 1.0, 0), code=None),
        *make_download_rows("X:KEY", 1, (FIRST, 1.0, 0), when=None),
        *make_download_rows("X:KEY", 2, (FIRST, 1.0, 0)),
        *make_download_rows("X:KEY", 3, (FIRST, 1.0, 0), download_id=None),
        *make_download_rows("X:KEY", 4, (FIRST, 1.0, 0)),
    ]
    market = market_of(bars=bars * 2)
    columns = (
        "symbol",
        "download_id",
        "day(previous_at)",
        "shared_bars",
        "observed_ratio",
    )
    with settings(spark, plan):
        assert collect_tuples(
            detect_restatements(market.bars, market.splits), *columns
        ) == [
            ("X:POS", 2, 1, 1, 2.0),
            ("X:SKIP", 3, 2, 1, 3.0),
            ("X:UNTIMED", 2, 1, 2, 5.0),
        ]
