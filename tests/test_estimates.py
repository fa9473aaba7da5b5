"""Check that sketch estimates are within their error bounds of the exact results."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql.functions import count_distinct

from barsmith.operators import estimates
from barsmith.queries import responses, trades
from tests.support import make_df, run_sql, make_session


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward):
    return str(data_dir / "sf0.01") if request.param == "sample" else awkward.folder


def query_exact_values(folder, sql) -> dict:
    rows = (tuple(row.values()) for row in run_sql(folder, sql).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def assert_quantile(values, estimate, quantile, relative_error):
    min_rank = bisect.bisect_left(values, estimate) + 1
    max_rank = bisect.bisect_right(values, estimate)
    tolerance = relative_error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_price_quantiles(spark, folder):
    prices = query_exact_values(
        folder,
        """SELECT symbol, date_trunc('month', ts)::DATE, list(price ORDER BY price)
           FROM (SELECT DISTINCT * FROM ticks) WHERE ts IS NOT NULL AND isfinite(price)
           GROUP BY ALL""",
    )
    rows = trades.approx_price_quantiles(spark, folder).collect()
    assert {row[:2]: row.tick_count for row in rows} == {
        key: len(v) for key, v in prices.items()
    }
    for row in rows:
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert_quantile(prices[row[:2]], estimate, quantile, 0.01)


def test_response_latency(spark, folder):
    latencies = query_exact_values(
        folder,
        """SELECT coalesce(interval_code, '1D'), list_sort(list(done - epoch_us(requested_at)))
           FROM requests JOIN (
               SELECT request_id, epoch_us(min(recv_ts)) AS done FROM messages
               WHERE contains(payload, 'series_completed') GROUP BY ALL
           ) USING (request_id) GROUP BY ALL""",
    )
    rows = responses.approx_response_latency(spark, folder).collect()
    assert {row[:1] for row in rows} == latencies.keys()
    for row in rows:
        values = latencies[row[:1]]
        assert (row.request_count, row.max_us) == (len(values), values[-1])
        for quantile, estimate in (
            (0.5, row.p50_us),
            (0.9, row.p90_us),
            (0.99, row.p99_us),
        ):
            assert_quantile(values, estimate, quantile, 0.005)


def test_active_symbols(spark, folder):
    counts = query_exact_values(
        folder,
        """SELECT exchange, code, date_trunc(unit, trade_date)::DATE, count(DISTINCT symbol)
           FROM ticks JOIN sessions USING (exchange),
                (VALUES ('1D', 'day'), ('1W', 'week'), ('1M', 'month')) AS units(code, unit)
           WHERE isfinite(price) AND ts >= reg_open AND ts < reg_close GROUP BY ALL""",
    )
    rows = trades.approx_active_symbols(spark, folder).collect()
    assert {row[:3]: row.active_symbols for row in rows} == pytest.approx(
        counts, rel=0.05, abs=2
    )


def test_frequent_symbols(spark, folder):
    counts = query_exact_values(
        folder,
        "SELECT date_trunc('month', recv_ts)::DATE, symbol, count(*) FROM ticks GROUP BY ALL",
    )
    totals = query_exact_values(
        folder,
        "SELECT date_trunc('month', recv_ts)::DATE, count(*) FROM ticks GROUP BY ALL",
    )
    rows = trades.frequent_symbols(spark, folder).collect()
    assert {row[:2] for row in rows} >= {
        k for k, n in counts.items() if n >= 0.01 * totals[k[:1]]
    }
    for row in rows:
        assert row.month_rows == totals[row[:1]]
        assert (
            counts[row[:2]]
            >= 0.005 * row.month_rows
            >= abs(counts[row[:2]] - row.estimated_rows)
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    symbol_expr = "if(id % 100 = 0, 'often', if(id % 250 = 1, 'seldom', string(id)))"
    ts_expr = "timestamp_ntz'2024-01-08 10:00'"
    ticks = spark.range(300_000).selectExpr(
        f"{symbol_expr} symbol",
        "'X' exchange",
        f"{ts_expr} ts",
        f"{ts_expr} recv_ts",
        "1D price",
    )
    (heavy_hitter,) = estimates.frequent_symbols(ticks).collect()
    assert (
        heavy_hitter.symbol == "often"
        and heavy_hitter.estimated_rows == pytest.approx(3000, abs=300)
    )

    sessions = make_df(spark, "sessions", [make_session("X", "2024-01-08")])
    active_counts = estimates.active_symbols(
        estimates.daily_symbol_sketches(ticks, sessions)
    )
    distinct_count = ticks.select(count_distinct("symbol")).first()[0]
    assert [row.active_symbols for row in active_counts.collect()] == [
        pytest.approx(distinct_count, rel=0.05)
    ] * 3
