"""Adjusting prices and volumes for subsequent stock splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, expr, lit, when

from barsmith.plans.joins import broadcast_if_small

PRICES = ("open", "high", "low", "close")


def collect_split_history(splits: DataFrame) -> DataFrame:
    """Collect each symbol's ``splits`` array for ``split_factor``, at most one entry per date."""
    return splits.groupBy("symbol").agg(
        expr("sort_array(collect_set(struct(ex_date, ratio))) AS splits")
    )


def with_split_history(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Join the split history to bars. Hot symbols have no extra bars, so the join is not skewed."""
    return bars.join(
        broadcast_if_small(collect_split_history(splits)), "symbol", "left"
    )


def split_factor(after: Column, through: Column | None = None) -> Column:
    """Return the product of split ratios with ``after < ex_date <= through``, or 1 if none."""

    def multiply(product: Column, split: Column) -> Column:
        in_range = split["ex_date"] > after
        if through is not None:
            in_range &= split["ex_date"] <= through
        return when(in_range, product * split["ratio"]).otherwise(product)

    return coalesce(aggregate("splits", lit(1.0), multiply), lit(1.0))


def apply_split_factor(bars: DataFrame) -> DataFrame:
    """Divide prices by ``factor`` and multiply volume by it, skipping missing columns."""
    factor = col("factor")
    existing_cols = bars.columns
    adjusted_cols = {
        name: col(name) / factor for name in PRICES if name in existing_cols
    }
    if "volume" in existing_cols:
        adjusted_cols["volume"] = col("volume") * factor
    return bars.withColumns(adjusted_cols)


def adjust_splits(
    bars: DataFrame, splits: DataFrame, priced_on: str = "trade_date"
) -> DataFrame:
    """Adjust bars for every split after the date in ``priced_on``, and add the ``factor`` used.

    Bars built from trades use share units as of ``trade_date``; saved bars as of ``downloaded_at``.
    Adjust before rolling up daily bars, or a weekly bar may mix pre- and post-split prices.
    """
    factor = split_factor(col(priced_on).cast("date"))
    return apply_split_factor(
        with_split_history(bars, splits).withColumn("factor", factor)
    ).drop("splits")
