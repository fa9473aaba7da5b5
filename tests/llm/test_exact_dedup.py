from __future__ import annotations

import hashlib
from collections import defaultdict
from random import Random

import pytest

from barsmith.llm import exact_dedup
from barsmith.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_documents, collect_ids
from tests.support import settings, collect_tuples


def reference_duplicates(texts: list[str]) -> list[tuple]:
    ids_by_content = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_content[b"".join(text.encode().split())].append(doc_id)
    rows = []
    for content, doc_ids in ids_by_content.items():
        canonical_id = min(doc_ids, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        digest = hashlib.sha256(content).hexdigest()
        rows += [
            (doc_id, canonical_id, len(doc_ids), doc_id == canonical_id, digest)
            for doc_id in doc_ids
        ]
    return sorted(rows)


def test_hash_collisions_do_not_merge_distinct_contents():
    assert find_first_occurrences([b"a", b"b", b"a", b"", b"b"], [7] * 5) == [
        0,
        1,
        0,
        3,
        1,
    ]


@pytest.mark.parametrize(("table_bytes", "least_levels"), [(1 << 20, 2), (3000, 3)])
def test_duplicates_match_reference_for_any_table_size(
    spark, monkeypatch, table_bytes, least_levels
):
    rng = Random(1)
    texts = [
        "".join(rng.choices("abé\xa0 \n\x0b", k=rng.randrange(7))) for _ in range(400)
    ]
    texts += ["a hot" + " " * rng.randrange(3) for _ in range(200)]
    rng.shuffle(texts)
    spills, materialize = [], exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda *args: spills.append(args) or materialize(*args),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        results = collect_tuples(
            find_exact_duplicates(make_documents(spark, texts), table_bytes)
        )
    assert results == reference_duplicates(texts)
    assert len(spills) >= least_levels


def test_handles_edge_cases(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (8, LONG_TEXT), (9, LONG_TEXT), (10, LONG_TEXT + "!")]
    )
    deduped_df = drop_exact_duplicates(docs, table_bytes=100_000)
    assert deduped_df.columns == docs.columns and collect_ids(deduped_df) == [
        3,
        4,
        5,
        8,
        10,
    ]
    assert find_exact_duplicates(make_documents(spark, [])).collect() == []
