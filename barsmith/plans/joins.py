"""Joins between a large, skewed table and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from barsmith.plans.sizing import (
    fits_broadcast,
    has_small_input,
    find_skewed_groups,
    repartition_for_expansion,
    estimate_num_partitions,
)
from barsmith.sources.scratch import materialize


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Mark ``lookup`` for broadcast if it is small enough; otherwise the join shuffles."""
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending a hot key of ``rows`` to one task.

    The lookup is broadcast if it is small. Spark overestimates the size of a derived lookup, so
    it is materialized and measured before paying for a shuffle of ``rows``. If it really is large,
    the hot keys are salted across many tasks and only their lookup rows are replicated.

    ``sized_by`` is a cheaper table with the same hot keys, for when ``rows`` is costly to scan.
    ``fan_out`` is the approximate number of output rows per row of ``rows``.
    """
    keys = list(keys)
    if has_small_input(rows, fan_out):
        return rows.join(broadcast_if_small(lookup), keys, how)
    if not fits_broadcast(lookup):
        lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup):
        return repartition_for_expansion(rows, fan_out).join(
            broadcast(lookup), keys, how
        )

    num_partitions = max(estimate_num_partitions(rows), estimate_num_partitions(lookup))
    skew = find_skewed_groups(rows if sized_by is None else sized_by, keys, fan_out)
    if skew is None:
        return repartition_for_expansion(rows, fan_out, keys, num_partitions).join(
            lookup, keys, how
        )
    num_salts = when(skew.condition, skew.tasks).otherwise(1)
    # Hashing the partition ID spreads even exact duplicates, and is stable across task retries.
    salt = pmod(F.hash(*rows.columns, spark_partition_id()), num_salts)
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    salted_rows = repartition_for_expansion(
        rows.withColumn("_salt", salt), fan_out, [*keys, "_salt"], num_partitions
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
