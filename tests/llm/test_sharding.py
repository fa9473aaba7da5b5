from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from barsmith import Table
from barsmith.llm.sharding import assign_shards, jump_hash, shard_of, write_shards
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_documents, table
from tests.support import physical_plan, settings, collect_tuples


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded):
    slots = collect_tuples(sharded, "shard", "slot")
    sizes = sorted(Counter(shard for shard, _ in slots).items())
    assert slots == [(shard, slot) for shard, size in sizes for slot in range(size)]


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_unsigned_reference(spark, shards):
    rng = Random(1)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
    ]
    df = table(spark, [(key,) for key in keys], key="int64")
    actual = dict(df.select("key", jump_hash(col("key"), shards)).collect())
    assert actual == {key: reference_jump_hash(key, shards) for key in keys}


def test_adding_shard_rebalances_with_minimal_movement(spark):
    moves = (
        spark.range(41_000)
        .groupBy(shard_of("id", 40), shard_of("id", 41))
        .count()
        .collect()
    )
    assert {after for before, after, _ in moves if before != after} == {40}
    assert 900 < sum(count for before, after, count in moves if before != after) < 1100
    assert all(850 < count < 1150 for before, after, count in moves if before == after)


def test_slots_are_contiguous_regardless_of_partitioning(spark, as_if_large):
    df = spark.range(3000).withColumnRenamed("id", "doc_id")
    first, second = (
        assign_shards(df.repartition(n_partitions), 3) for n_partitions in (1, 7)
    )
    assert_contiguous_slots(first)
    assert collect_tuples(first) == collect_tuples(second)
    assert "Python" not in physical_plan(first) and "Arrow" not in physical_plan(first)


def test_skewed_key_is_spread_across_partitions(spark):
    df = spark.range(4000).selectExpr("'hot' AS source", "map('id', id) AS `meta.data`")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sharded = assign_shards(df, 3, key="source")
        partition_sizes = dict(
            sharded.groupBy(spark_partition_id()).agg(F.count("slot")).collect()
        )
    assert_contiguous_slots(sharded)
    assert (
        sum(partition_sizes.values()) == 4000 and max(partition_sizes.values()) < 1200
    )


def test_assigns_slots_to_edge_case_rows(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (None, LONG_TEXT)]).withColumn(
        "shard", lit("old")
    )
    sharded = assign_shards(docs, 2, ties=["text"])
    assert sharded.columns == [*docs.columns, "slot"] and sharded.count() == 8
    assert_contiguous_slots(sharded)
    assert sharded.select("doc_id", "shard").distinct().count() == 6
    assert assign_shards(make_documents(spark, []), 2).collect() == []
    with pytest.raises(ValueError):
        assign_shards(docs, 0)


def test_output_is_partitioned_by_shard(spark, out):
    assert_contiguous_slots(write_shards(make_documents(spark, ["text"] * 50), out, 3))
    (folder,) = Table(spark, out).folders
    assert len(list(Path(folder).glob("shard=*"))) == 3
