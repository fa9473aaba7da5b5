"""Top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order``, numbered from 1 in ``rank_column``.

    The limit is a literal, so Spark applies it map-side and a skewed group shuffles at most
    ``n`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_column, row_number().over(window)).where(
        col(rank_column) <= n
    )
