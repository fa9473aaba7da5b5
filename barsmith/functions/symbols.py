"""Instrument symbols: ``EXCHANGE:TICKER``, or ``EXCHANGE:ROOT<rank>!`` for a continuous future."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring_index, when

# The rank in a continuous symbol is a single digit, since a root may itself end in digits.
MAX_CONTRACT_RANK = 9


def continuous_symbol(exchange: Column, root: Column, rank: Column) -> Column:
    """Build the continuous futures symbol that tracks a root's ``rank``-th nearest contract."""
    return concat(exchange, lit(":"), root, rank.cast("string"), lit("!"))


def qualify_symbol(
    symbol: Column | str, exchange: Column | str, contract: Column | int | None = None
) -> Column:
    """Return the fully qualified symbol. Plain strings and integers are treated as literals.

    A symbol that already has an exchange prefix is unchanged, so the operation is idempotent.
    Whitespace and case are preserved.
    """
    if isinstance(contract, bool) or not isinstance(contract, Column | int | None):
        raise ValueError(f"a futures contract must be an integer, not {contract!r}")
    symbol, exchange = lit(symbol), lit(exchange)
    return coalesce(
        when(symbol.contains(":"), symbol),
        continuous_symbol(exchange, symbol, lit(contract)),
        concat(exchange, lit(":"), symbol),
    )


def exchange_of(symbol: Column) -> Column:
    """Extract the exchange from a fully qualified symbol."""
    return substring_index(symbol, ":", 1)
