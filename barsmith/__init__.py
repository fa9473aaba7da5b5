"""Market price history on Spark: bars from trades, decoded feed logs, quotes and symbol search."""

from barsmith.intervals import Interval
from barsmith.operators.history import (
    daily_history,
    history,
    history_batch,
    market_history,
)
from barsmith.operators.quotes import full_quote
from barsmith.operators.search import search_symbols
from barsmith.settings import session_builder
from barsmith.sources.market import Market
from barsmith.sources.tables import Table

__all__ = [
    "Interval",
    "Market",
    "Table",
    "daily_history",
    "full_quote",
    "history",
    "history_batch",
    "market_history",
    "search_symbols",
    "session_builder",
]
__version__ = "0.2.0"
