from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm import unshared
from barsmith.llm.components import connected_components
from barsmith.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from barsmith.llm.shingles import bitmap
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    collect_ids,
    reference_components,
    reference_similar_pairs,
    random_words,
    shingle_set,
    table,
)
from tests.support import collect_tuples

HASHES = st.sets(st.integers(-500, 500))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate text variants that straddle the threshold and size bands and share boilerplate."""
    rng = Random(1)
    footer, corpus = random_words(rng, 25), []
    for size in (8, 20, 30, 40, 66, 70, 130, 140, 150):
        variants = [random_words(rng, size) + rng.choice([[], footer])]
        for _ in range(60 if size == 130 else 14):
            words = list(rng.choice(variants))
            start = rng.choice([0, rng.randrange(len(words))])
            words[start : start + rng.randrange(4)] = random_words(
                rng, rng.randrange(1, 6)
            )
            variants.append(words)
        corpus += [" ".join(words) for words in variants]
    boundary_words = random_words(rng, 39)
    # Sharing 28 of 35 shingles gives exactly 0.8 similarity, and the sizes fall in different bands.
    corpus += [
        " ".join(boundary_words),
        " ".join(boundary_words[:32]),
        "One two",
        "one\ttwo",
        "É",
        "é",
        "",
        None,
    ]
    rng.shuffle(corpus)
    return corpus + corpus[:10]


@settings(deadline=None, database=None)
@given(HASHES, HASHES)
def test_bitmap_distance_never_exceeds_symmetric_difference(a, b):
    bitmap_a, bitmap_b = (
        bitmap(np.array(list(hashes), np.int64), 64) for hashes in (a, b)
    )
    assert np.bitwise_count(bitmap_a ^ bitmap_b).sum() <= len(a ^ b)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(block_shingles=2000)], ids=str
)
def test_components_match_all_pairs_reference(spark, texts, monkeypatch, similarity):
    monkeypatch.setattr(unshared, "_BUCKET_SHINGLES", 5000)
    labels = reference_components(len(texts), reference_similar_pairs(texts))
    assert 20 < len(set(labels)) < len(texts) / 2
    assert collect_tuples(
        jaccard_components(make_documents(spark, texts), similarity)
    ) == [
        (doc_id, len(shingle_set(text)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 2)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, as_if_large, texts, percent, width
):
    shingle_sets = [shingle_set(text, width) for text in texts]
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    expected = [
        (a, b, *sizes)
        for a, b, *sizes in sorted(reference_similar_pairs(texts, percent, width))
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    similarity = SimilarityConfig(percent / 100, width, block_shingles=4000)
    assert (
        collect_tuples(jaccard_links(make_documents(spark, texts), similarity))
        == expected
    )


def test_long_chain_and_star_each_form_one_component(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(300, 400)), (7, 7)]
    assert collect_tuples(
        connected_components(table(spark, edges, a="int64", b="int64"))
    ) == [
        *((node, 0) for node in range(1, 200)),
        *((node, 300) for node in [*range(301, 400), 999]),
    ]


def test_handles_edge_cases(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (6, "A  B"), (8, LONG_TEXT + " end"), (9, LONG_TEXT)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_ids(deduped_df) == [
        1,
        2,
        3,
        4,
        5,
        8,
    ]
    assert jaccard_components(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
