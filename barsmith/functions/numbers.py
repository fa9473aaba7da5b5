"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace, try_divide

# Literals that the JVM parses as numbers but that are not valid numbers in a feed: 1d, 2f, 0x1p3.
_JVM_ONLY_NUMBER = "[0-9.][dDfFxX]"


def is_finite(name: str) -> Column:
    """Return true unless the named column is null, NaN or infinite. Never returns null.

    Spark sorts NaN above infinity, so two comparisons suffice, and both are pushed down to the
    Parquet scan.
    """
    return expr(
        f"{name} IS NOT NULL AND {name} > double('-inf') AND {name} < double('inf')"
    )


def all_finite(*names: str) -> Column:
    """Return true if every named column is finite."""
    first, *rest = names
    return is_finite(first) & all_finite(*rest) if rest else is_finite(first)


def invalidate_jvm_only_numbers(text: Column) -> Column:
    """Rewrite JVM-specific numeric literals so that a cast to double rejects them."""
    return regexp_replace(text, _JVM_ONLY_NUMBER, "?")


def lenient_double(text: Column, default: float | None = 0.0) -> Column:
    """Parse text as a double, falling back to ``default``. ``NaN`` is a valid value."""
    number = invalidate_jvm_only_numbers(text).try_cast("double")
    return number if default is None else coalesce(number, lit(float(default)))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is zero."""
    return try_divide(100 * (value - base), base)
