"""PII detection and masking tests. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import re
from itertools import islice
from random import Random

import numpy as np
import pytest

from barsmith.llm.pii import (
    default_tagger,
    find_personal_data,
    mask_personal_data,
    train_tagger,
)
from barsmith.llm.pii_examples import generate_synthetic_examples
from barsmith.llm.pii_patterns import find_pattern_spans
from barsmith.llm.semi_markov import Segments, SemiMarkovCrf
from tests.llm.support import EDGE_CASE_ROWS, make_documents, random_words
from tests.support import collect_tuples

CARD_NUMBER = "4111 1111 1111 1111"
MASKING_CASES = {
    "😀 write to jo.doe [at] example [dot] org now": "😀 write to <EMAIL> now",
    "or ring (212) 555-0147, any time": "or ring <PHONE>, any time",
    "Dr. Ada Quill, born on 3 May 1971, of 12 Elm Street": (
        "Dr. <NAME>, born on <BIRTHDATE>, of <ADDRESS>"
    ),
    f"pay {CARD_NUMBER} from 10.0.0.1 as a@b.example": "pay <CARD> from <IP> as <EMAIL>",
}
CLEAN_TEXTS = [
    "In 2019 we sold 1,200 units at $4.99, see section 3.2.1 and order 4111111111111112.",
    "The name of the meeting on 2024-01-05 at 10:30 is Version 2.0.",
]


def reference_pattern_spans(text: str) -> list[tuple]:
    def reversed_digits(value: str) -> list[int]:
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_card(value: str) -> bool:
        doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits(value)[1::2])
        return (
            14 <= len(reversed_digits(value)) <= 19
            and (sum(reversed_digits(value)[::2]) + sum(doubled)) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(reversed_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference():
    rng = Random(1)
    fragments = [
        *"@@...  -+(_é0",
        "a",
        "b.c",
        "1.2",
        "0255",
        "256",
        "+1 5",
        "5550",
        "4111" + "1" * 12,
    ]
    for text in ("".join(rng.choices(fragments, k=25)) for _ in range(5000)):
        assert find_pattern_spans(text) == reference_pattern_spans(text), text


@pytest.mark.parametrize("seed", range(8))
def test_crf_matches_brute_force_enumeration(seed):
    rng, n_tokens = np.random.default_rng(seed), 6
    spans = [(start, length) for start in range(n_tokens) for length in (1, 2, 3)]
    spans = [span for span in spans if sum(span) <= n_tokens and rng.random() < 0.8]
    candidates = Segments(*np.array(spans).T, np.arange(len(spans))[:, None])
    crf = SemiMarkovCrf(types=2, longest=3)
    crf.weights[: len(spans)] = rng.normal(-1, 1.5, (len(spans), 2))
    crf.transitions.flat[1:] = rng.normal(0, 1, 8)

    def enumerate_labellings(position: int, prev_label: int):
        if position == n_tokens:
            yield crf.transitions[prev_label, 0], []
            return
        for score, rest in enumerate_labellings(position + 1, 0):
            yield crf.transitions[prev_label, 0] + score, rest
        for row, kind in np.ndindex(len(spans), 2):
            if spans[row][0] == position:
                segment_score = (
                    crf.transitions[prev_label, kind + 1] + crf.weights[row, kind]
                )
                for score, rest in enumerate_labellings(sum(spans[row]), kind + 1):
                    yield segment_score + score, [(row, kind), *rest]

    labellings = list(enumerate_labellings(0, 0))
    best = [
        (spans[row][0], sum(spans[row]), kind + 1) for row, kind in max(labellings)[1]
    ]
    assert crf.best_segments([candidates]) == best
    expected = np.zeros((len(spans), 2))
    normalizer = sum(np.exp(score) for score, _ in labellings)
    for score, segments in labellings:
        for segment in segments:
            expected[segment] += np.exp(score) / normalizer
    marginals, _ = crf.marginals(candidates, np.array([0, n_tokens]))
    np.testing.assert_allclose(marginals, expected, atol=1e-4)


def test_tags_unseen_sentences():
    texts, expected = zip(*islice(generate_synthetic_examples(seed=99), 1000))
    predicted = default_tagger().tag(texts)
    n_correct = sum(
        len(set(pred) & set(gold))
        for pred, gold in zip(predicted, expected, strict=True)
    )
    assert n_correct >= 0.98 * max(sum(map(len, predicted)), sum(map(len, expected)))


def test_masks_entities_without_false_positives(spark):
    masked = mask_personal_data(make_documents(spark, [*MASKING_CASES, *CLEAN_TEXTS]))
    assert collect_tuples(masked) == collect_tuples(
        make_documents(spark, [*MASKING_CASES.values(), *CLEAN_TEXTS])
    )


def test_masking_preserves_schema_and_edge_case_rows(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (9, "as a@b.example")]).selectExpr(
        "*", "-1 AS n_chars"
    )
    masked = mask_personal_data(docs)
    assert (
        masked.dtypes == docs.dtypes
        and collect_tuples(masked)[:-1] == collect_tuples(docs)[:-1]
    )
    assert collect_tuples(masked.where("doc_id = 9"), "text", "n_chars") == [
        ("as <EMAIL>", 10)
    ]
    assert mask_personal_data(make_documents(spark, [])).collect() == []


def test_learns_new_entity_type_from_custom_labels(spark):
    rng = Random(1)
    words = random_words(rng, 200)
    rows = [
        (f"Q/{rng.randrange(100, 999)}/Z {word}", [("badge", 0, 7)]) for word in words
    ]
    schema = "text string, spans array<struct<kind:string, start:int, end:int>>"
    tagger = train_tagger(
        spark.createDataFrame([*rows, (None, None)], schema), steps=40
    )
    assert tagger.tag(["hello\nQ/555/Z there"]) == [[("badge", 6, 13)]]


def test_learns_names_without_honorifics_from_custom_labels(spark):
    rng = Random(1)

    def make_example() -> tuple[str, list[tuple]]:
        before, name, after = (
            " ".join(random_words(rng, n_words)) for n_words in (5, 2, 5)
        )
        start = len(before) + 1
        return f"{before} {name.title()} {after}", [("name", start, start + len(name))]

    schema = "text string, spans array<struct<kind:string, start:int, end:int>>"
    tagger = train_tagger(
        spark.createDataFrame([make_example() for _ in range(300)], schema), steps=40
    )
    unseen = [make_example() for _ in range(10)] + [
        (text, []) for text in (None, "", " ", "\n", "a b")
    ]
    detections = find_personal_data(
        make_documents(spark, [text for text, _ in unseen]), tagger
    )
    assert [
        [span[:3] for span in spans] for _, spans in sorted(detections.collect())
    ] == [spans for _, spans in unseen]


def test_detection_handles_edge_case_rows(spark):
    long_text = f"{'a' * 500_000} {'7' * 20_000} {'12 x ' * 20_000} a@b.example"
    detections = find_personal_data(
        make_documents(spark, [*EDGE_CASE_ROWS, (9, long_text)])
    )
    assert collect_tuples(detections, "doc_id", "spans.kind") == [
        (doc_id, ["email"] * (doc_id == 9)) for doc_id in (None, 1, 2, 3, 4, 4, 5, 9)
    ]
    assert find_personal_data(make_documents(spark, [])).collect() == []
