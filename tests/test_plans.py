"""Tests for skew handling and the queries' physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, nullif, spark_partition_id

from barsmith import history, market_history
from barsmith.operators.quality import classify_ticks
from barsmith.operators.responses import decode_bars, read_responses
from barsmith.plans.joins import lookup_join
from barsmith.plans.ordered import OrderedGroups
from barsmith.plans.sizing import find_skewed_groups
from tests.support import assert_same_rows, physical_plan, settings, collect_tuples

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "if(id % 2 = 0, 0, id % 97) AS key",
        "id",
        "if(id % 7 = 0, NULL, hash(id) % 100) AS value",
    )


def largest_task_share(df) -> float:
    sizes = (
        df.groupBy(spark_partition_id()).agg(F.count("*"), F.max(F.hash("*"))).collect()
    )
    return max(size for _, size, _ in sizes) / sum(size for _, size, _ in sizes)


def test_only_hot_key_is_detected_as_skewed(spark, as_if_large):
    df = make_skewed_df(spark, 5000)
    assert collect_tuples(
        df.where(find_skewed_groups(df, ["key"]).condition).select("key").distinct()
    ) == [(0,)]
    assert find_skewed_groups(df, ["id"]) is None


@pytest.mark.parametrize("count", [1, 12, 3000])
def test_windows_over_split_groups_match_plain_windows(spark, as_if_large, count):
    def bounded_columns(window):
        return {
            "back": lag("value", 3).over(window),
            "around": F.sum("value").over(window.rowsBetween(-3, 2)),
        }

    df = make_skewed_df(spark, count)
    window = Window.partitionBy("key").orderBy("id")
    groups = OrderedGroups.of(df.union(df), ["key"], ["id"], drop_copies=True)
    assert groups.pieces is not None
    actual = (
        groups.with_nearby(bounded_columns, before=3, after=2)
        .where("id < 100 OR id > 2000")
        .with_running(total=(F.sum, col("value")), least=(F.min, col("value")))
        .with_nearby(lambda window: {"following": lead("id").over(window)}, after=1)
        .with_number("number")
        .with_size("size")
    )
    expected = (
        df.withColumns(bounded_columns(window))
        .where("id < 100 OR id > 2000")
        .withColumns(
            {
                "total": F.sum("value").over(window),
                "least": F.min("value").over(window),
                "following": lead("id").over(window),
                "number": F.count("*").over(window),
                "size": F.count("*").over(Window.partitionBy("key")),
            }
        )
    )
    assert_same_rows(actual.rows(), expected)


def test_skewed_window_is_spread_across_tasks_with_one_shuffle(spark, as_if_large):
    groups = OrderedGroups.of(
        make_skewed_df(spark, 20_000), ["key"], ["id"]
    ).with_number("number")
    assert largest_task_share(groups.pieces) < 0.2
    plan_above_union = physical_plan(groups.pieces).partition("Union")[0]
    assert plan_above_union.count("Exchange") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    df = make_skewed_df(spark, 3000).withColumn("key", nullif("key", lit(5)))
    lookup = spark.range(120).selectExpr("id % 60 AS key", "id AS found")
    assert_same_rows(lookup_join(df, lookup, ["key"], how), df.join(lookup, "key", how))


def test_large_lookup_join_avoids_broadcast_and_salts_hot_key(spark, as_if_large):
    with settings(spark, NO_COALESCING):
        joined = lookup_join(
            make_skewed_df(spark, 20_000), spark.range(97).toDF("key"), ["key"]
        )
        assert "Broadcast" not in physical_plan(joined)
        assert largest_task_share(joined) < 0.3


def test_small_input_is_repartitioned_before_fan_out_join(spark):
    df = spark.range(20_000, numPartitions=1).selectExpr("id", "0L AS key")
    lookup = spark.range(100).selectExpr("id DIV 100 AS key", "id AS found")
    joined = lookup_join(df, lookup, ["key"], fan_out=100)
    assert largest_task_share(joined) < 1.1 / spark.sparkContext.defaultParallelism


def test_hot_key_stays_distributed_in_fan_out_join_with_large_lookup(
    spark, as_if_large
):
    lookup = spark.range(970).selectExpr("id % 97 AS key", "id AS found")
    assert (
        largest_task_share(
            lookup_join(make_skewed_df(spark, 5000), lookup, ["key"], fan_out=10)
        )
        < 0.3
    )


def test_history_pushes_down_filters_and_prunes_columns(awkward):
    plan = physical_plan(history(awkward, "TALUMO", "XIN"))
    (scan,) = (line for line in plan.splitlines() if "ticks.parquet" in line)
    pushed_filters = scan.partition("PushedFilters")[2]
    assert (
        "EqualTo(symbol,XIN:TALUMO)" in pushed_filters
        and "GreaterThanOrEqual(ts," in pushed_filters
    )
    assert "recv_ts" not in scan


def test_max_depth_history_applies_partial_limit_before_shuffle(awkward):
    assert "row_number(), 5000, Partial" in physical_plan(
        market_history(awkward, "5", 5000)
    )


def test_series_block_is_extracted_once_per_payload(awkward):
    assert (
        physical_plan(decode_bars(read_responses(awkward.messages))).count(
            "regexp_extract("
        )
        == 1
    )


def test_classify_ticks_reuses_shuffle_exchange(awkward):
    classified = classify_ticks(awkward.ticks, awkward.instruments)
    classified.collect()
    assert "ReusedExchange" in physical_plan(classified)
