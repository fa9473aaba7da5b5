"""Collect bounded-size samples for model training."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import floor, log2

_LEVELS_PER_DOUBLING = 8


def take_by_rank(df: DataFrame, n: int, rank: Column, *tiebreakers: str) -> list[Row]:
    """Collect the first ``n`` rows by ``rank`` (a non-negative random long) and ``tiebreakers``."""
    return prefilter_by_rank(df, n, rank).orderBy(rank, *tiebreakers).limit(n).collect()


def prefilter_by_rank(df: DataFrame, n: int, rank: Column) -> DataFrame:
    """Filter to the ``n`` rows with the lowest ``rank``, plus roughly 10% extra.

    A plain sort with a limit fetches ``n`` rows from every partition, so its cost grows with the
    table. A histogram of at most about 500 buckets finds the rank cutoff first.
    """
    bucket = floor(log2(rank + 1.0) * _LEVELS_PER_DOUBLING)
    histogram = dict(sorted(df.groupBy(bucket).count().collect()))
    cutoffs = (
        idx
        for idx, total in zip(histogram, accumulate(histogram.values()))
        if total >= n
    )
    cutoff = next(cutoffs, None)
    return df if cutoff is None else df.where(bucket <= cutoff)
