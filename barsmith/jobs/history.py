"""Jobs that serve history requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsmith.intervals import Interval
from barsmith.operators.best_source import history_best_source
from barsmith.operators.history import LONG_DAILY_BARS, history_batch, market_history
from barsmith.operators.requests import find_unserved_requests
from barsmith.operators.saved import history_from_store
from barsmith.sources.market import Market
from barsmith.sources.tables import overwrite_table, report_rejected_rows


def load_daily_history(
    market: Market, out: str, n_bars: int = LONG_DAILY_BARS
) -> DataFrame:
    """Write every symbol's latest split-adjusted daily bars to ``<out>/bars``."""
    return overwrite_table(
        market_history(market, Interval.daily, n_bars), f"{out}/bars"
    )


def answer_from_trades(market: Market, out: str) -> DataFrame:
    """Serve all requests from trades, writing ``<out>/bars`` and ``<out>/unanswered``."""
    return _write_results(market, history_batch(market, market.requests), out)


def answer_from_store(market: Market, out: str) -> DataFrame:
    """Serve all requests from saved bars, writing ``<out>/bars`` and ``<out>/unanswered``."""
    return _write_results(market, history_from_store(market.requests, market.bars), out)


def answer_from_best_source(market: Market, out: str) -> DataFrame:
    """Serve requests from the cheapest source, writing ``<out>/bars`` and ``<out>/unanswered``."""
    return _write_results(market, history_best_source(market, market.requests), out)


def _write_results(market: Market, bars: DataFrame, out: str) -> DataFrame:
    stored = overwrite_table(bars, f"{out}/bars")
    report_rejected_rows(
        find_unserved_requests(market.requests, stored),
        f"{out}/unanswered",
        "requests gave no bars",
    )
    return stored
