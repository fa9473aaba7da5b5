"""Row deduplication strategies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, struct

from barsmith.plans.sizing import reduce_groups


def deduplicate(df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``dedup_keys``, assuming rows with equal keys are exact duplicates.

    Since duplicates are identical, every string column can be added to the key. That leaves only
    fixed-width values to aggregate, so Spark uses a hash aggregate instead of a sort aggregate.
    """
    return df.dropDuplicates(_append_string_columns(df, dedup_keys))


def deduplicate_sorted(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Sort-based ``deduplicate`` on ``keys`` and ``order_cols``. Groups must not be skewed.

    Duplicates sort next to each other, and a later window or aggregate over ``keys`` reuses the
    sort. Hashing would store a task's rows twice more, in the partial and final hash tables.
    """
    sort_cols = [
        name
        for name in _append_string_columns(df, order_cols)
        if name in order_cols or name not in keys
    ]
    sort_key = struct(*sort_cols)
    previous_key = lag(sort_key).over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return (
        df.withColumn("_copy", sort_key.eqNullSafe(previous_key))
        .where("NOT _copy")
        .drop("_copy")
    )


def repartition_and_deduplicate(df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Apply ``deduplicate`` to rows not yet partitioned by key, in tasks of bounded size."""
    return reduce_groups(
        df, dedup_keys, lambda part_df: deduplicate(part_df, dedup_keys)
    )


def _append_string_columns(df: DataFrame, col_names: Sequence[str]) -> list[str]:
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return list(dict.fromkeys([*col_names, *string_cols]))
