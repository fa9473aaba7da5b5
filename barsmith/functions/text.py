"""Text expressions for symbol search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

# Tags that wrap matched text in a search response, in the order they are removed.
HIGHLIGHT_TAGS = ("</em>", "<em>")


def strip_highlight(text: Column) -> Column:
    """Remove highlight tags in one case-sensitive pass per tag. Other markup is preserved."""
    for tag in HIGHLIGHT_TAGS:
        text = replace(text, lit(tag))
    return text


def match_rank(query: Column, ticker: Column, description: Column) -> Column:
    """Rank how well a lowercased ``query`` matches an instrument: 0 is best, null is no match."""
    ticker = lower(ticker)
    return (
        when(ticker == query, 0)
        .when(ticker.startswith(query), 1)
        .when(ticker.contains(query), 2)
        .when(lower(description).contains(query), 3)
    )


def substrings(text: Column, length: int) -> Column:
    """Extract all overlapping n-grams of ``length`` code points in linear time."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)


def deletion_hashes(text: Column) -> Column:
    """Hash the text and every variant of it with one code point deleted.

    Two strings within edit distance 1 always share at least one hash.
    """
    length = F.length(text)

    def delete_at(pos: Column) -> Column:
        return concat(substring(text, 1, pos - 1), substring(text, pos + 1, length))

    positions = sequence(lit(1), length + 1)
    return array_distinct(transform(positions, lambda pos: xxhash64(delete_at(pos))))
