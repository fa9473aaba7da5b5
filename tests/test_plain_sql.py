"""Check every query with an exact result against its reference SQL."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from barsmith.queries import all_queries
from barsmith.queries.plain_sql import load_sql
from tests.support import assert_same_rows, physical_plan, run_sql

QUERIES = all_queries()
# These are approximations or models and are tested separately.
QUERIES_WITHOUT_SQL = {
    "activity_clusters",
    "approx_active_symbols",
    "approx_price_quantiles",
    "approx_response_latency",
    "bad_tick_model",
    "frequent_symbols",
    "history_best_source",
    "range_forecast",
}
EQUIVALENT_QUERIES = {
    "download_history": "decode_bars",
    "stream_responses": "decode_bars",
    "stream_history": "history_batch",
}
EXACT_QUERIES = sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL)
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition"
)


def check(spark, folder, name):
    expected = run_sql(folder, load_sql(EQUIVALENT_QUERIES.get(name, name)))
    # A job only returns a scan of its output table, so also capture the plan of every write.
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget
    write_spy = property(lambda df: plans.append(physical_plan(df)) or get_writer(df))
    with patch.object(df_class, "write", write_spy):
        actual = QUERIES[name](spark, str(folder))
    assert not UNSCALABLE_PLAN_PATTERN.search("".join([*plans, physical_plan(actual)]))
    # Equivalent JSON can serialize differently, so those columns are parsed in separate tests.
    assert_same_rows(actual.drop("hit", "params"), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_no_rows(spark, market_of, name):
    assert QUERIES[name](spark, market_of().folder).collect() == []
