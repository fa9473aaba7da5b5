"""Tests for id handling and column preservation across all operators that return documents."""

from __future__ import annotations

import pytest

from barsmith.llm.corpus import deduplicate_by_id
from barsmith.llm.decontamination import LeakLimits, decontaminate
from barsmith.llm.exact_dedup import drop_exact_duplicates
from barsmith.llm.jaccard import drop_near_duplicates
from barsmith.llm.pii import mask_personal_data
from barsmith.llm.sharding import assign_shards
from barsmith.llm.toxicity import drop_toxic
from barsmith.llm.window_model import WindowModel
from tests.llm.support import table
from tests.support import physical_plan, settings, collect_tuples

EDGE_CASE_COLUMNS = (
    "map('k', array(doc_id, NULL)) AS `a.map`",
    "parse_json('{\"a\": [1]}') AS `a variant`",
    "timestamp'2024-03-10 02:30:00.000001Z' AS suspect",
    "if(doc_id = 1, NULL, named_struct('text', date'1999-01-01', 'n', 1.50BD)) AS row",
    "x'ff00' AS masked",
    "cast(NULL AS int) AS n_chars",
)


def without_leaks(docs, limits=LeakLimits()):
    benchmark_df = table(
        docs.sparkSession, [("q", "some other words")], item_id="string", text="string"
    )
    return decontaminate(docs, benchmark_df, limits)


OPERATORS = {
    "exact copies": drop_exact_duplicates,
    "near copies": drop_near_duplicates,
    "leaks": without_leaks,
    "leaks of a split benchmark": lambda docs: without_leaks(
        docs, LeakLimits(automaton_chars=9)
    ),
    "personal data": mask_personal_data,
    "toxicity": lambda docs: drop_toxic(docs, WindowModel(prior_odds=0.1)),
    "shards": lambda docs: assign_shards(docs, 2).drop("shard", "slot"),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_columns_of_any_type_and_name(spark, out, operator):
    df = table(
        spark,
        [(1, "one"), (2, None), (3, "3"), (3, "3")],
        doc_id="int32",
        text="string",
    )
    df.selectExpr("*", *EDGE_CASE_COLUMNS).write.parquet(out)
    docs = spark.read.parquet(out)
    result_df = OPERATORS[operator](docs)
    assert result_df.dtypes == docs.dtypes
    row_json = "to_json(struct(*)) AS json"
    assert set(collect_tuples(result_df, row_json)) == set(
        collect_tuples(docs, row_json)
    )


def test_duplicate_id_does_not_shuffle_other_documents(spark):
    docs = table(
        spark,
        [(1, "a"), (2, "b"), (2, "c"), (None, "d")],
        doc_id="int64",
        text="string",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = deduplicate_by_id(docs)
        assert "SortMergeJoin" not in physical_plan(deduped_df)
    assert collect_tuples(deduped_df) == [(1, "a"), (2, "c")]
