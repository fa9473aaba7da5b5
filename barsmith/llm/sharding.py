"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in expressions.

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Going
from ``n`` to ``n + 1`` shards moves ``1 / (n + 1)`` of the rows, all to the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    raise_error,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from barsmith.plans.joins import lookup_join
from barsmith.sources.tables import overwrite_table

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
# A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a non-null 64-bit ``key`` to a shard from 0 to ``num_shards - 1``."""
    if not 1 <= num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be from 1 to 2**31 - 1, not {num_shards}"
        )

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state.high, state.low)
        scale = lit(float(2**31)) / (shiftright(high, 1) + 1)
        next_state = make_state(
            high, low, state.target, floor((state.target + 1) * scale)
        )
        return when(state.target < num_shards, next_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        limit_error = raise_error(lit("a key was still jumping after the last step"))
        return when(state.target >= num_shards, state.shard.cast("int")).otherwise(
            limit_error
        )

    initial = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), lit(0), lit(0)
    )
    return aggregate(
        array_repeat(lit(0), min(num_shards, _MAX_JUMPS)), initial, jump, extract_shard
    )


def shard_of(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type.

    Keys are hashed as strings, so widening an id's type does not change its shard.
    """
    key = col(key) if isinstance(key, str) else key
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    ties: Sequence[str] | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and the ``ties`` columns, giving each shard a
    deterministic pseudo-random order. Rows with equal keys, including nulls, share a shard but get
    distinct slots, and the tiebreakers spread a skewed key across tasks. ``ties`` defaults to all
    other columns; passing a unique id avoids reading them twice. Existing ``shard`` and ``slot``
    columns are replaced.

    To avoid numbering a whole shard in one task, the hash range is split into buckets. Each is
    numbered independently and offset by the row count of the preceding buckets.
    """
    shard = shard_of(key, num_shards)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (16 * num_partitions // num_shards + 1).bit_length()
    tiebreakers = [name for name in df.columns if name != key] if ties is None else ties
    sort_cols = [_sortable(df, name) for name in (key, *tiebreakers)]
    slot_hash = xxhash64(lit("slot"), *sort_cols)
    nested_df = df.select(struct("*").alias("row"), shard.alias("shard"))
    bucketed_df = nested_df.withColumn(
        "stretch", shiftright(slot_hash, 64 - bucket_bits)
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    counts_df = bucketed_df.groupBy("shard", "stretch").count()
    offsets_df = counts_df.select(
        "shard", "stretch", (running_total - col("count")).alias("first")
    )

    row_num = row_number().over(
        Window.partitionBy("shard", "stretch").orderBy(slot_hash, *sort_cols)
    )
    numbered_df = lookup_join(bucketed_df, offsets_df, ["shard", "stretch"]).withColumn(
        "slot", col("first") + row_num - 1
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    key: str = "doc_id",
    ties: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a table partitioned by shard, with each file sorted by slot."""
    sorted_df = assign_shards(df, num_shards, key, ties).sortWithinPartitions(
        "shard", "slot"
    )
    return overwrite_table(sorted_df, path, partitionBy="shard")


def _sortable(df: DataFrame, name: str) -> Column:
    """Return a field of the ``row`` struct, cast to string if Spark cannot hash or sort it."""
    field = col("row")[name]
    dtype = dict(df.dtypes).get(name, "")
    return field.cast("string") if "map<" in dtype or "variant" in dtype else field


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * multiplier + 1`` mod 2**64 on 32-bit halves to avoid overflow errors."""
    # Treating the multiplier's low half as negative keeps every product within 63 bits.
    factor_high = (_MULTIPLIER >> 32) + 1
    factor_low = (_MULTIPLIER & _LOW_32_MASK) - 2**32
    product = low * factor_low + 1
    upper = high * factor_low + low * factor_high + shiftright(product, 32)
    return upper.bitwiseAND(_LOW_32_MASK), product.bitwiseAND(_LOW_32_MASK)
