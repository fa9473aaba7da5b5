"""Size estimation and skew detection. These affect the choice of plan, never the result."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from barsmith.settings import (
    BROADCAST_BYTES,
    SKEWED_GROUP_ROWS,
    SMALL_INPUT_BYTES,
    TASK_INPUT_BYTES,
)

# Expected number of sampled rows for the smallest skewed group.
_SAMPLED_ROWS_PER_GROUP = 100
_TARGET_PARTITION_BYTES = 128 << 20
# Size estimates can be far off, so only spark.sql.shuffle.partitions can raise this cap.
_MAX_PARTITIONS = 20_000


@dataclass(frozen=True)
class SkewedGroups:
    """A key ``condition`` that matches the skewed groups, and the number of ``tasks`` they need."""

    condition: Column
    tasks: int


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= BROADCAST_BYTES.get(df.sparkSession)


def has_small_input(df: DataFrame, growth: int = 1) -> bool:
    """Return whether every input table of ``df`` is small, even when scaled by ``growth``."""
    return _max_input_bytes(df) * growth <= SMALL_INPUT_BYTES.get(df.sparkSession)


def estimate_num_partitions(df: DataFrame, growth: int = 1) -> int:
    """Return the partition count for a fixed input size per task, or 0 to defer to Spark.

    Spark never exceeds its shuffle partition count and coalesces partitions by compressed size,
    so tasks exceed their memory on large inputs. Tables of unknown size are ignored.
    """
    spark = df.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    max_bytes = max(
        (size for size in _get_input_table_sizes(df) if size < unknown_size), default=0
    )
    num_partitions = math.ceil(max_bytes * growth / TASK_INPUT_BYTES.get(spark))
    shuffle_partitions = _get_shuffle_partitions(spark)
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return 0
    return min(num_partitions, max(shuffle_partitions, _MAX_PARTITIONS))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], growth: int = 1
) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with the input size."""
    num_partitions = estimate_num_partitions(df, growth)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_if_large(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a large input before a step that shuffles anyway. Groups must not be skewed."""
    num_partitions = estimate_num_partitions(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def reduce_groups(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that reduces each group to a few rows, with bounded partition sizes.

    Skewed groups are not repartitioned, so the transform can still reduce them map-side.
    """
    if not estimate_num_partitions(df):
        return transform(df)
    skew = find_skewed_groups(df, keys)
    if skew is None:
        return transform(repartition_by_keys(df, keys))
    unskewed_df = transform(repartition_by_keys(df.where(~skew.condition), keys))
    return unskewed_df.unionByName(transform(df.where(skew.condition)))


def repartition_for_expansion(
    df: DataFrame, growth: int, keys: Sequence[str] = (), min_partitions: int = 0
) -> DataFrame:
    """Repartition before a ``growth``-fold expansion, since Spark sizes tasks by their input.

    ``min_partitions`` is a lower bound on the partition count, regardless of ``growth``.
    """
    if not min_partitions and (growth == 1 or has_small_input(df, growth)):
        return df
    spark = df.sparkSession
    num_partitions = min(
        _max_input_bytes(df) * growth // _TARGET_PARTITION_BYTES,
        _get_shuffle_partitions(spark),
    )
    return df.repartition(
        max(num_partitions, min_partitions, spark.sparkContext.defaultParallelism),
        *keys,
    )


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], growth: int = 1, headroom: int = 1
) -> SkewedGroups | None:
    """Return the groups that are too large for one task when scaled by ``growth``, or None.

    Group sizes are estimated from a small sample of the key columns, so ``df`` should be cheap
    to scan. A skewed group has more rows than the average partition, so there are fewer skewed
    groups than shuffle partitions, regardless of table size. For a shuffle with ``headroom``
    times the usual partition count, the average partition is smaller by the same factor.
    """
    if has_small_input(df, growth):
        return None
    spark = df.sparkSession
    min_rows = SKEWED_GROUP_ROWS.get(spark) / growth
    fraction = min(1.0, _SAMPLED_ROWS_PER_GROUP / min_rows)
    key_hash = xxhash64(*keys)
    counts_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("group"))
        .count()
    )
    shuffle_partitions = max(
        _get_shuffle_partitions(spark), estimate_num_partitions(df, headroom)
    )
    avg_partition_rows = counts_df.agg(F.sum("count") / shuffle_partitions).scalar()
    skew_ratio = col("count") / greatest(avg_partition_rows, lit(min_rows * fraction))
    skew_by_hash = dict(
        counts_df.select("group", skew_ratio.alias("load")).where("load > 1").collect()
    )
    if not skew_by_hash:
        return None
    num_partitions = max(
        math.ceil(2 * sum(skew_by_hash.values())), spark.sparkContext.defaultParallelism
    )
    return SkewedGroups(key_hash.isin(list(skew_by_hash)), num_partitions)


def _max_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest input table, or a very large value if any size is unknown."""
    return max(_get_input_table_sizes(df))


def _get_input_table_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    ]


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
