"""Toxicity classifier tests. The "toxic" words are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barsmith.llm.recurrent import AttentiveGru
from barsmith.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from barsmith.llm.window_model import STRIDE_WORDS, WINDOW_WORDS, Windows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    collect_ids,
    random_words,
    table,
)
from tests.support import collect_tuples

INSULTS = ["grobnak", "grobnik", "grobnuz", "zwitz"]


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng, rows = Random(seed), []
    for i in range(count):
        words = random_words(rng, rng.randrange(5, 150))
        toxic = int(i % 5 == 0)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((" ".join(words), toxic))
    return rows


def make_labels(spark, rows):
    return table(spark, rows, doc_id="int64", toxic="int32")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(1, 800))
    edge_case_labels = [(100, 1), (1, None), (None, 1), (2, 7), (3, 0), (9999, 0)]
    labels_df = make_labels(spark, [*enumerate(labels, 100), *edge_case_labels])
    return train_toxicity(
        make_documents(spark, [*enumerate(texts, 100), *EDGE_CASE_ROWS]), labels_df
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentiveGru(3, 2, rng)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = network.forward(inputs, mask)[1](d_outputs)
    for name, values in {**network.weights, "inputs": inputs}.items():
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(network.forward(inputs, mask)[0] @ d_outputs)
            expected = pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-6)
            assert gradients.get(name, d_inputs)[index] == expected, name


@pytest.mark.parametrize("count", [1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000])
def test_windows_overlap_and_cover_every_word(count):
    windows = Windows.of(pa.array(["", "word " * count]))
    assert windows.starts[0] == 0 and windows.starts[-1] + windows.lengths[-1] == count
    assert np.diff(windows.starts).max(initial=0) <= STRIDE_WORDS < WINDOW_WORDS


def test_classifies_unseen_texts(spark, model):
    texts, labels = zip(*make_labelled_texts(2, 500))
    scores = collect_by_id(score_toxicity(make_documents(spark, list(texts)), model))
    assert (
        np.mean([(scores[i].score >= 0.5) == label for i, label in enumerate(labels)])
        >= 0.99
    )


def test_character_features_detect_spelling_variants(model):
    clean_text = " ".join(random_words(Random(3), 20))
    clean_score, variant_score = model.score(
        pa.array([clean_text, f"{clean_text} GROBNAKS"])
    )["score"]
    assert clean_score < 0.5 < variant_score


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(random_words(Random(4), 200_000))
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (8, long_text), (9, f"{long_text} zwitz")]
    )
    filtered = drop_toxic(docs, model)
    assert filtered.dtypes == docs.dtypes and collect_ids(filtered) == [
        None,
        1,
        2,
        3,
        4,
        4,
        5,
        8,
    ]
    assert collect_tuples(score_toxicity(docs, model))[1:4] == [
        (doc_id, 0.0, 0) for doc_id in (1, 2, 3)
    ]
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_drops_nothing_without_labels(spark, caplog):
    docs = make_documents(spark, ["some text"])
    assert collect_ids(
        drop_toxic(docs, train_toxicity(docs, make_labels(spark, [])))
    ) == [0]
    assert "no labelled texts of both kinds" in caplog.text
