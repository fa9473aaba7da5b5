from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm import unshared
from barsmith.llm.batches import with_deterministic_batches
from barsmith.llm.corpus import select_texts as with_texts
from barsmith.llm.shingles import shingle_sets
from tests.llm.support import make_documents, random_words
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = Random(1)
    passages = [[], *(random_words(rng, 15) for _ in range(30))]
    word_lists = (
        random_words(rng, rng.randrange(40)) + rng.choice(passages) for _ in range(200)
    )
    return ["", *map(" ".join, word_lists)]


@pytest.mark.parametrize("direct_buckets", [1000, 1], ids=["direct", "relayed"])
def test_counts_are_exact_for_non_negative_hashes(
    spark, texts, monkeypatch, direct_buckets
):
    monkeypatch.setattr(unshared, "_BUCKET_SHINGLES", 200)
    monkeypatch.setattr(unshared, "_DIRECT_BUCKETS", direct_buckets)
    shingles, offsets = shingle_sets(pa.array(texts), 5)
    doc_frequency = Counter(shingles.tolist())
    expected = [
        sum(
            shingle >= 0 and doc_frequency[shingle] == 1
            for shingle in doc_shingles.tolist()
        )
        for doc_shingles in np.split(shingles, offsets[1:-1])
    ]
    docs = with_texts(make_documents(spark, texts))
    counts = unshared.count_unshared_shingles(docs, 5, len(shingles), len(texts))
    assert collect_tuples(counts) == [*enumerate(expected)]


def test_lane_count_limits_output_rows_per_batch(texts):
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    assert (
        len(unshared._bucket_shingles(batch, width=5, buckets=10_000, lanes=1)) > 1000
    )
    assert (
        len(unshared._bucket_shingles(batch, width=5, buckets=10_000, lanes=100)) <= 100
    )


def test_deterministic_batching_materializes_only_shuffled_input(spark, out):
    make_documents(spark, ["a", "b"]).write.parquet(out)
    scanned = with_texts(spark.read.parquet(out)).where("doc_id > 0")
    assert with_deterministic_batches(scanned) is scanned
    materialized = with_deterministic_batches(scanned.repartition("doc_id"))
    assert set(materialized.inputFiles()).isdisjoint(scanned.inputFiles())
    assert collect_tuples(materialized) == [(1, "b")]
