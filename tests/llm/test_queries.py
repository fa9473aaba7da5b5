"""Tests for the built-in queries on the sample corpus."""

from __future__ import annotations

import duckdb
import pytest

from barsmith.llm import plain_sql, queries
from barsmith.llm.corpus import read_table
from tests.support import assert_same_rows, collect_tuples

EXACT_QUERY_SQL = {
    queries.exact_dedup: plain_sql.EXACT_DEDUP,
    queries.jaccard_join: plain_sql.JACCARD_JOIN,
    queries.benchmark_leaks: plain_sql.BENCHMARK_LEAKS,
    queries.warc_round_trip: plain_sql.WARC_ROUND_TRIP,
}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("query", EXACT_QUERY_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        expected = connection.sql(EXACT_QUERY_SQL[query]).to_arrow_table()
    assert_same_rows(query(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "always", "sometimes"),
    [
        (queries.line_dedup, "(n_removed > 0) = (size(blocks) > 0)", "n_removed > 0"),
        (queries.personal_data, "n_ip = regexp_count(spans, 'ip:')", "n_card > 0"),
        (
            queries.secret_scan,
            "n_linked > 0 OR base_sha256 = sha2(spans, 256)",
            "n_assign > 0",
        ),
        (
            queries.piece_encoding,
            "lossless AND n_tokens = size(ids)",
            "n_tokens > 2000",
        ),
        (
            queries.sharding,
            "grown_shard IN (shard, 40) AND size > 16",
            "grown_shard = 40",
        ),
    ],
)
def test_query_returns_one_valid_row_per_document(
    spark, folder, query, always, sometimes
):
    count_exprs = (
        "count(*)",
        "count(DISTINCT doc_id)",
        f"count_if({always})",
        f"count_if({sometimes})",
    )
    ((*totals, subset_count),) = collect_tuples(query(spark, folder), *count_exprs)
    assert totals == [read_table(spark, folder, "documents").count()] * 3
    assert 0 < subset_count < totals[0] / 2


def test_toxicity_accuracy_on_held_out_documents(spark, folder):
    scored = queries.toxicity_scores(spark, folder).where("held_out")
    labelled = scored.join(read_table(spark, folder, "labels"), "doc_id")
    assert labelled.selectExpr("avg(int(predicted = toxic))").first()[0] >= 0.95
