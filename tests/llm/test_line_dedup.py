from __future__ import annotations

from itertools import pairwise
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm.line_dedup import dedup_lines
from barsmith.llm.patience import find_common_blocks, find_copied_blocks
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents,
    random_words,
)
from tests.support import collect_tuples


@settings(deadline=None, database=None)
@given(st.text("abcde"), st.text("abcde"))
def test_finds_ordered_matching_blocks_iff_inputs_overlap(a, b):
    blocks = find_common_blocks(a, b)
    assert all(a[i : i + n] == b[j : j + n] for i, j, n in blocks)
    assert all(i + n <= k and j + n <= m for (i, j, n), (k, m, _) in pairwise(blocks))
    assert bool(blocks) == bool(set(a) & set(b))


def test_unique_items_anchor_the_alignment():
    assert find_common_blocks("x..A.y", "z.A...w") == [(2, 1, 3)]
    assert find_common_blocks("xDABCy", "zABCDw") == [(2, 1, 3)]


@settings(deadline=None, database=None)
@given(st.text("1234"), st.text("1234"), st.integers(1, 8))
def test_copied_blocks_cover_every_minimal_common_run(a, b, min_weight):
    weights = [int(item) for item in a]
    blocks = find_copied_blocks(a, b, weights, min_weight)
    assert all(
        a[start:end] in b and sum(weights[start:end]) >= min_weight
        for start, end in blocks
    )
    covered = {pos for block in blocks for pos in range(*block)}
    for start in range(len(a)):
        ends = [
            end for end in range(len(a) + 1) if sum(weights[start:end]) >= min_weight
        ]
        if ends and a[start : ends[0]] in b:
            assert covered >= set(range(start, ends[0]))


def test_removes_reordered_and_repeated_blocks(spark):
    block_a = "first line\nsecond line"
    block_b = "third line\nfourth line\nfifth"
    texts = [
        f"{block_a}\nmiddle\n{block_b}",
        f"{block_b}\nown\n{block_a}\nown too\n{block_a}",
    ]
    results = collect_by_id(
        dedup_lines(make_documents(spark, texts), min_block_chars=15)
    )
    assert [results[0].text, results[1].text] == [texts[0], "own\nown too"]
    assert results[1].blocks == [(0, 2, 0), (4, 5, 0), (7, 8, 0)]


def test_dedup_of_frequent_line_blocks_matches_all_pairs_reference(spark, as_if_large):
    rng = Random(2)
    line_pool = [f"item {letter}" for letter in "abcdefghijklmn"]
    doc_lines = [rng.choices(line_pool, k=rng.randrange(1, 30)) for _ in range(200)]
    first_id_by_block, expected = {}, []
    for doc_id, lines in enumerate(doc_lines):
        blocks = [tuple(lines[i : i + 3]) for i in range(len(lines) - 2)] + [
            (*lines, "whole")
        ]
        source_ids = {
            first_id_by_block.setdefault(block, doc_id) for block in blocks
        } - {doc_id}
        source_lines = {
            line for source_id in source_ids for line in doc_lines[source_id]
        }
        expected.append("\n".join(line for line in lines if line not in source_lines))
    docs = make_documents(spark, ["\n".join(lines) for lines in doc_lines])
    assert collect_tuples(
        dedup_lines(docs, 3 * len(line_pool[0])), "doc_id", "text"
    ) == [*enumerate(expected)]


def test_removes_duplicate_blocks_from_later_document(spark):
    texts = [
        "own\nfirst line\nsecond line\nmenu\nthird long line here",
        "other\n  first line\r\n\nsecond line\nchanged\nthird long line here\nend",
        "menu\nunrelated text that is long",
        "second line\nfirst line",
    ]
    results = collect_by_id(
        dedup_lines(make_documents(spark, texts), min_block_chars=15)
    )
    assert [results[n].text for n in range(4)] == [
        texts[0],
        "other\nchanged\nend",
        texts[2],
        "",
    ]
    assert results[1][2:] == (7, 4, [(1, 3, 0), (5, 5, 0)])


def test_keeps_only_first_occurrence_of_duplicate_passages(spark, as_if_large):
    rng = Random(1)

    def make_lines(count: int) -> list[str]:
        return [" ".join(random_words(rng, 12)) for _ in range(count)]

    passages = [make_lines(3) for _ in range(20)]
    seen = set()
    texts = []
    expected = []
    for _ in range(300):
        passage_id = rng.choice([0, rng.randrange(20)])
        before = ["Home | About", *make_lines(2)]
        after = make_lines(2)
        texts.append("\n".join(before + passages[passage_id] + after))
        expected.append(
            "\n".join(before[1:] + after) if passage_id in seen else texts[-1]
        )
        seen.add(passage_id)
    assert collect_tuples(
        dedup_lines(make_documents(spark, texts)), "doc_id", "text"
    ) == [*enumerate(expected)]


def test_short_rare_line_pairs_all_documents_containing_it(spark):
    texts = [
        "a\nso rare",
        "b\nso rare\nc\nmenu",
        "so rare\nd\nmenu",
        "e\n很少见",
        "很少见\nf",
    ]
    results = collect_by_id(dedup_lines(make_documents(spark, texts)))
    assert [results[n].text for n in range(5)] == [
        texts[0],
        "b\nc\nmenu",
        "d",
        texts[3],
        "f",
    ]


def test_short_duplicates_are_removed_without_inflating_line_frequency(
    spark, as_if_large
):
    texts = ["Hello", "Hello", *["a short note"] * 20, "own\na short note"]
    expected = ["Hello", "", "a short note", *[""] * 19, "own"]
    assert collect_tuples(
        dedup_lines(make_documents(spark, texts)), "doc_id", "text"
    ) == [*enumerate(expected)]


def test_removes_short_blocks_far_from_initial_match(spark):
    unique_bodies = [
        "\n".join(f"line {n} of {name}" for n in range(300)) for name in "ab"
    ]
    texts = [f"{'long ' * 30}\n{body}\nEnd" for body in unique_bodies]
    results = collect_by_id(dedup_lines(make_documents(spark, texts)))
    assert (results[1].text, results[1].blocks) == (
        unique_bodies[1],
        [(0, 0, 0), (301, 301, 0)],
    )


def test_incidental_matches_do_not_pair_unrelated_documents(spark):
    texts = [f"Home | About\npage {n}" for n in range(6)] + [
        f"{n}\n---\nYes.\n(12)" for n in "ab"
    ]
    assert collect_tuples(
        dedup_lines(make_documents(spark, texts)), "doc_id", "text"
    ) == [*enumerate(texts)]


def test_handles_edge_cases(spark):
    multiline_text = LONG_TEXT.replace("x0 ", "\n")
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (8, multiline_text), (9, multiline_text)]
    )
    assert collect_tuples(dedup_lines(docs), "doc_id", "text") == [
        *enumerate(["", "", " \n\t", "a b", "😀\x00"], 1),
        (8, multiline_text),
        (9, ""),
    ]
    assert dedup_lines(make_documents(spark, [])).collect() == []
