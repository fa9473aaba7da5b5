from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barsmith.llm import decontamination
from barsmith.llm.decontamination import LeakLimits, find_contamination, decontaminate
from barsmith.llm.suffix_automaton import SuffixAutomaton
from barsmith.llm.window_sieve import WindowBloomFilter
from barsmith.llm.words import NOT_ALPHANUMERIC, Words
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    reference_contamination,
    random_words,
    table,
)
from tests.support import collect_tuples

QUESTION = "which of the following twelve words is the last one in here"


def make_benchmark(spark, items):
    return table(spark, items, item_id="int64", text="string")


def words_of(texts):
    return Words.of(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc")), st.text("abcd"), st.integers(1, 9))
def test_suffix_automaton_tracks_longest_match(items, text, limit):
    steps = SuffixAutomaton(item.encode() for item in items).walk(text.encode(), limit)
    joined_items = "|".join(items)
    assert [match_length for _, match_length in steps] == [
        max(
            n for n in range(min(end, limit) + 1) if text[end - n : end] in joined_items
        )
        for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize(
    "limits", [LeakLimits(), LeakLimits(automaton_chars=400)], ids=str
)
def test_contamination_matches_reference(spark, limits):
    rng = Random(1)
    item_words = [
        random_words(rng, rng.choice([3, 4, 9, 10, 11, 30]), 6) for _ in range(30)
    ]
    item_words += [
        ["größe"],
        item_words[0] + item_words[1],
        item_words[2][1:],
        ["a"] * 25,
    ]
    items = [(7 * i, " ".join(words)) for i, words in enumerate(item_words)]
    items += [items[3], (None, "lone item"), (1, None), (2, "?!")]
    texts = [None, "a lone item"]
    for _ in range(200):
        words = random_words(rng, 9, 9) + rng.choice(item_words)[rng.randrange(3) :]
        text = "".join(word + rng.choice([" ", ", ", "_\n"]) for word in words)
        texts.append(rng.choice([text, text.title()]))
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), limits
    )
    assert collect_tuples(result_df, "doc_id", "n_words", "n_hit", "items") == [
        (doc_id, *reference_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab ", max_size=60)), st.lists(st.text("abc ", max_size=60)))
def test_bloom_filter_flags_contaminated_texts(items, texts):
    texts = [*texts, *(f"c {item}" for item in items)]
    is_contaminated = [
        reference_contamination(text, list(enumerate(items)))[1] > 0 for text in texts
    ]
    large_filter = WindowBloomFilter(100_000)
    undersized_filter = WindowBloomFilter(0)
    for bloom_filter in (large_filter, undersized_filter):
        bloom_filter.add(
            words_of(items),
            [min(count, 10) for count in words_of(items).counts.tolist()],
        )
    assert large_filter.suspects(words_of(texts)).tolist() == is_contaminated
    assert all(undersized_filter.suspects(words_of(texts)) >= is_contaminated)


def test_split_benchmark_materializes_only_candidate_documents(spark, monkeypatch):
    row_counts = []
    materialize = decontamination.materialize

    def materialize_and_count(df, label):
        row_counts.append((label, (materialized_df := materialize(df, label)).count()))
        return materialized_df

    monkeypatch.setattr(decontamination, "materialize", materialize_and_count)
    benchmark_df = make_benchmark(spark, [(1, QUESTION), (2, "lone item"), (3, None)])
    contaminated_rows = [(8, f"{QUESTION}, a lone item{' more' * 20}"), (9, QUESTION)]
    docs = make_documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    result_df = decontaminate(docs, benchmark_df, LeakLimits(automaton_chars=25))
    assert row_counts == [("items", 3), ("suspects", 2), ("scanned", 2), ("scanned", 2)]
    assert collect_tuples(result_df) == collect_tuples(
        decontaminate(docs, benchmark_df)
    )


@pytest.mark.parametrize(
    "limits", [LeakLimits(), LeakLimits(automaton_chars=20_000)], ids=str
)
def test_benchmark_is_not_read_on_driver(spark, monkeypatch, limits):
    long_item = " ".join(random_words(Random(1), 6000))
    benchmark_df = make_benchmark(
        spark, [(1, QUESTION), (2, "lone item"), (3, long_item)]
    )
    docs = make_documents(spark, [f"{QUESTION}, a lone item", "clean", long_item])
    # These patches only affect the driver; tasks run in separate worker processes.
    for cls, name in (
        (type(benchmark_df), "toArrow"),
        (Words, "of"),
        (WindowBloomFilter, "__init__"),
    ):
        monkeypatch.setattr(cls, name, lambda *_: pytest.fail("called outside a task"))
    assert collect_tuples(
        find_contamination(docs, benchmark_df, limits), "doc_id", "n_hit", "items"
    ) == [
        (0, 14, ["1", "2"]),
        (1, 0, []),
        (2, 6000, ["3"]),
    ]


def test_removes_spans_and_drops_mostly_contaminated_documents(spark):
    padding = " more" * 12
    texts = [
        f"😀 é: {QUESTION.upper()}?{padding}",
        f"{QUESTION} and so",
        QUESTION[:40],
        None,
    ]
    docs = make_documents(spark, texts).withColumn("n_chars", lit(-1))
    cleaned_df = decontaminate(docs, make_benchmark(spark, [(1, QUESTION)]))
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_tuples(cleaned_df, "doc_id", "text", "n_chars") == [
        (0, f"😀 é: …?{padding}", 67),
        (2, QUESTION[:40], -1),
        (3, None, -1),
    ]


def test_item_share_threshold_detects_partial_matches(spark):
    texts = ["so which of the following twelve words is", "twelve words is the last"]
    docs = make_documents(spark, texts)
    result_df = find_contamination(
        docs, make_benchmark(spark, [(1, QUESTION)]), LeakLimits(item_share=0.5)
    )
    assert collect_tuples(result_df, "doc_id", "n_hit", "longest_match") == [
        (0, 7, 7),
        (1, 0, 0),
    ]


def test_handles_edge_cases(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} {QUESTION}")])
    benchmark_df = make_benchmark(spark, [(1, QUESTION)])
    assert collect_tuples(
        find_contamination(docs, benchmark_df), "doc_id", "n_hit"
    ) == [(doc_id, 12 * (doc_id == 9)) for doc_id in (None, 1, 2, 3, 4, 4, 5, 9)]
    assert collect_tuples(
        decontaminate(docs, make_benchmark(spark, []))
    ) == collect_tuples(docs)
    assert find_contamination(make_documents(spark, []), benchmark_df).collect() == []
