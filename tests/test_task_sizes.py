"""Test that task count, not task size, scales with input, regardless of shuffle partitions."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from barsmith import Interval
from barsmith.operators import bars
from barsmith.operators.ticks import aggregate_trades
from barsmith.plans.copies import repartition_and_deduplicate
from barsmith.plans.joins import lookup_join
from barsmith.plans.ordered import OrderedGroups
from barsmith.plans.sizing import find_skewed_groups, estimate_num_partitions
from barsmith.queries import all_queries
from barsmith.settings import SMALL_INPUT_BYTES, TASK_INPUT_BYTES
from tests.support import assert_same_rows, physical_plan, settings, collect_tuples

NUM_TASKS = 10
ROWS_PER_TASK = 500
# Each case is (query, table it scales with, keys of one shuffle, minimum tasks for that shuffle).
SHUFFLE_CASES = [
    ("history_as_of", "ticks", "trade_date, symbol", NUM_TASKS),
    ("calendar_bars", "ticks", "symbol, interval_code, trade_date", NUM_TASKS),
    ("intraday_bars", "ticks", "symbol, trade_date", 3 * NUM_TASKS),
    ("daily_history_load", "ticks", "datetime, symbol, trade_date, anchor", NUM_TASKS),
    (
        "history_best_source",
        "ticks",
        "period, symbol, interval_code, extended_session",
        NUM_TASKS,
    ),
    ("refresh_daily_bars", "ticks", "symbol, trade_date", NUM_TASKS),
    (
        "exchange_time_history",
        "ticks",
        "datetime, symbol, trade_date, anchor",
        NUM_TASKS,
    ),
    ("history_batch", "ticks", "symbol, interval_code, extended_session", NUM_TASKS),
    ("session_phase_summary", "ticks", "symbol, trade_date, phase", NUM_TASKS),
    ("price_spikes", "ticks", "symbol", 2 * NUM_TASKS),
    (
        "extended_hours_history",
        "ticks",
        "datetime, symbol, trade_date, anchor",
        NUM_TASKS,
    ),
    ("bar_revisions", "bars", "datetime, symbol, interval_code", 2 * NUM_TASKS),
    ("validate_bars", "bars", "download_id", 2 * NUM_TASKS),
    ("bad_tick_model", "ticks", "symbol", 2 * NUM_TASKS),
    ("daily_history_load", "ticks", "symbol", NUM_TASKS),
    ("extended_hours_history", "ticks", "symbol", NUM_TASKS),
]


@pytest.fixture
def small_tasks(spark, as_if_large):
    """Set the target task size to ``ROWS_PER_TASK`` rows of ``spark.range`` (eight bytes each)."""
    with settings(spark, {TASK_INPUT_BYTES.key: 8 * ROWS_PER_TASK}):
        yield


def largest_task_size(df) -> int:
    sizes = (
        df.groupBy(spark_partition_id()).agg(F.count("*"), F.max(F.hash("*"))).collect()
    )
    return max(size for _, size, _ in sizes)


@pytest.mark.parametrize(("name", "table", "keys", "tasks"), SHUFFLE_CASES)
def test_task_count_scales_with_input_without_changing_results(
    spark, awkward, name, table, keys, tasks
):
    query = all_queries()[name]
    df_class = type(spark.range(0))
    plans = []
    input_bytes = sum(
        file.stat().st_size
        for file in Path(awkward.folder, f"{table}.parquet").iterdir()
    )
    get_writer = df_class.write.fget
    write_spy = property(lambda df: plans.append(physical_plan(df)) or get_writer(df))
    with (
        settings(spark, {TASK_INPUT_BYTES.key: input_bytes // NUM_TASKS}),
        patch.object(df_class, "write", write_spy),
    ):
        actual = query(spark, awkward.folder)
    plan = re.sub(r"#\d+L?", "", "".join([*plans, physical_plan(actual)]))
    partition_counts = re.findall(
        rf"hashpartitioning\({keys}, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert max(map(int, partition_counts), default=0) >= tasks
    assert_same_rows(actual, query(spark, awkward.folder))


@pytest.mark.parametrize("count", [5000, 20_000])
def test_shuffle_join_task_size_is_bounded(spark, small_tasks, count):
    joined = lookup_join(spark.range(count), spark.range(count), ["id"])
    assert largest_task_size(joined) < 2 * ROWS_PER_TASK


def test_group_exceeding_task_size_is_skewed_regardless_of_share(spark, small_tasks):
    df = spark.range(20_000).selectExpr("if(id % 20 = 0, 0, id) AS key")
    assert set(collect_tuples(df.where(find_skewed_groups(df, ["key"]).condition))) == {
        (0,)
    }


def test_deduplicates_heavily_repeated_row_with_bounded_task_size(spark, small_tasks):
    deduplicated = repartition_and_deduplicate(
        spark.range(20_000).selectExpr("least(id, 12000) AS id"), ["id"]
    )
    assert_same_rows(deduplicated, spark.range(12_001))
    assert largest_task_size(deduplicated) < 2 * ROWS_PER_TASK


def test_unknown_input_size_defers_partitioning_to_spark(spark, small_tasks):
    assert (
        estimate_num_partitions(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
        )
        == 0
    )


@pytest.mark.parametrize("drop_copies", [False, True])
def test_window_task_size_is_bounded(spark, small_tasks, drop_copies):
    df = spark.range(20_000).selectExpr("id DIV 5 AS key", "id")
    groups = OrderedGroups.of(df, ["key"], ["id"], drop_copies=drop_copies)
    numbered = groups.with_number("number").rows()
    assert_same_rows(numbered, df.selectExpr("*", "id % 5 + 1 AS number"))
    assert largest_task_size(numbered) < 2 * ROWS_PER_TASK


def test_lookback_filter_task_size_is_bounded(spark, small_tasks):
    num_days = 10
    trades = spark.range(20_000).selectExpr(
        f"string(id DIV {num_days}) AS symbol",
        f"date'2024-01-01' + int(id % {num_days}) AS trade_date",
    )
    with patch.object(bars, "lookup_join", wraps=lookup_join) as join_spy:
        filtered = bars.filter_to_lookback(trades, Interval.daily, 3)
    assert largest_task_size(join_spy.call_args.args[1]) * num_days < 2 * ROWS_PER_TASK
    assert_same_rows(filtered, trades.where("trade_date >= date'2024-01-08'"))


@pytest.mark.parametrize("total", ["sum(price)", "max(struct(seq, price))"])
def test_aggregate_trades_deduplicates_with_one_sort_instead_of_hashing(spark, total):
    trades = spark.range(90).selectExpr(
        "id % 3 AS key", "id % 30 AS seq", "id % 30 / 2 AS price"
    )
    with settings(spark, {SMALL_INPUT_BYTES.key: -1}):
        aggregated = aggregate_trades(trades, ["key"], [expr(total)])
    plan = physical_plan(aggregated)
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*seq#", plan)
    assert plan.count("Sort [") == 1
    assert collect_tuples(aggregated) == collect_tuples(
        trades.distinct().groupBy("key").agg(expr(total))
    )


def test_deduplication_reuses_window_sort(spark):
    values = [
        (key, pos, text)
        for key in (None, 1)
        for pos in (None, 0, 1)
        for text in (None, "a")
    ]
    df = spark.createDataFrame(values * 3, "key int, pos int, text string")
    groups = OrderedGroups.of(
        df, ["key"], ["pos"], spark.range(0).toDF("key"), drop_copies=True
    )
    numbered = groups.with_number("number").rows()
    plan = physical_plan(numbered)
    assert "Aggregate" not in plan
    assert plan.count("Sort [") == 1
    assert_same_rows(numbered.drop("number"), df.distinct())
    assert collect_tuples(numbered, "key", "number") == [
        (key, n) for key in (None, 1) for n in range(1, 7)
    ]


def test_window_splits_group_close_to_target_task_size(spark, small_tasks):
    hot_group_size = ROWS_PER_TASK * 4 // 5
    df = spark.range(20_000).selectExpr(
        f"if(id < {hot_group_size}, 0, id) AS key", "id"
    )
    groups = OrderedGroups.of(df, ["key"], ["id"], drop_copies=True)
    assert groups.whole.where("key = 0").isEmpty()
    numbered = groups.with_number("number").rows()
    assert_same_rows(numbered, df.selectExpr("*", "id - key + 1 AS number"))
