"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from barsmith.functions.payloads import has_completion_marker
from barsmith.functions.times import micros_between, period_start
from barsmith.intervals import CALENDAR
from barsmith.operators.requests import validate_requests
from barsmith.operators.ticks import distinct_ticks, is_valid_tick, get_session_prices

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def price_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of trade prices per symbol and month."""
    return (
        distinct_ticks(
            ticks.where(is_valid_tick()).select("symbol", "seq", "ts", "price")
        )
        .groupBy("symbol", _month_start("ts"))
        .agg(
            count("*").alias("tick_count"), _approx_quantiles("price", 0.05, 0.5, 0.95)
        )
        .selectExpr(
            "symbol", "month_start", "tick_count", "q[0] p05", "q[1] p50", "q[2] p95"
        )
    )


def daily_symbol_sketches(ticks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the symbols traded per exchange and trading day."""
    return (
        get_session_prices(ticks, sessions)
        .groupBy("exchange", "trade_date")
        .agg(hll_sketch_agg("symbol", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def active_symbols(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct symbols traded per day, week and month by merging daily sketches."""
    codes = explode(lit([interval.value for interval in CALENDAR]))
    period = period_start(col("trade_date"), col("interval_code"))
    return (
        sketches.withColumn("interval_code", codes)
        .groupBy("exchange", "interval_code", period.alias("period_start"))
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_symbols"))
    )


def response_latency(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Estimate request-to-completion latency percentiles per interval, in microseconds."""
    completions = (
        messages.where(has_completion_marker(col("payload")))
        .groupBy("request_id")
        .agg(F.min("recv_ts").alias("completed_at"))
    )
    return (
        validate_requests(requests)
        .join(completions, "request_id")
        .withColumn("latency", micros_between(col("requested_at"), col("completed_at")))
        .groupBy("interval_code")
        .agg(
            count("*").alias("request_count"),
            _approx_quantiles("latency", 0.5, 0.9, 0.99),
            F.max("latency").alias("max_us"),
        )
        .selectExpr(
            "interval_code",
            "request_count",
            "q[0] p50_us",
            "q[1] p90_us",
            "q[2] p99_us",
            "max_us",
        )
    )


def frequent_symbols(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the symbols that account for at least ``share`` of a month's raw feed rows.

    The sketch error is less than a tenth of ``share``. A threshold of ``0.75 * share`` therefore
    includes every symbol that reaches ``share`` and excludes any below half of it.
    """
    threshold = 0.75 * share
    top_k_sql = f"approx_top_k(symbol, {math.ceil(2 / share)}, {math.ceil(40 / share)})"
    return (
        ticks.groupBy(_month_start("recv_ts"))
        .agg(count("*").alias("month_rows"), expr(top_k_sql).alias("top"))
        .selectExpr(
            "month_start", "month_rows", "inline(top) AS (symbol, estimated_rows)"
        )
        .where(col("estimated_rows") >= threshold * col("month_rows"))
        .select("month_start", "symbol", "month_rows", "estimated_rows")
    )


def _month_start(time_col: str) -> Column:
    return trunc(col(time_col).cast("date"), "month").alias("month_start")


def _approx_quantiles(value_col: str, *quantiles: float) -> Column:
    return percentile_approx(value_col, list(quantiles), _QUANTILE_ACCURACY).alias("q")
