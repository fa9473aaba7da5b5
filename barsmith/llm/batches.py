"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from barsmith.sources.scratch import materialize
from barsmith.sources.shipping import ship_library

Batches = Iterator[pa.RecordBatch]
Schema = str | StructType | pa.Schema

# Arrays derived from a text batch use roughly 30 times the memory of the batch itself.
_BATCH_BYTES = 3 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: Schema
) -> DataFrame:
    """Apply ``func`` to each partition's batches. A batch is at most a few MiB plus one row."""
    _prepare_workers(df.sparkSession)
    if isinstance(schema, pa.Schema):
        schema = from_arrow_schema(schema)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: Schema
) -> DataFrame:
    """Apply ``func`` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound group sizes."""
    _prepare_workers(df.sparkSession)
    # Spark inspects the signature to decide what to pass, so use a single-argument lambda.
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def with_deterministic_batches(df: DataFrame) -> DataFrame:
    """Return ``df`` as a plain scan, so that a retried task sees the same batches.

    Row order after a shuffle is nondeterministic, so any other plan is materialized first.
    """
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return df if node.nodeName() == "LogicalRelation" else materialize(df, "ordered")


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would coalesce into too few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Buffer a stream of rows into size-bounded record batches."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(map(sys.getsizeof, row.values()))
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _prepare_workers(spark: SparkSession) -> None:
    ship_library(spark)
    spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
