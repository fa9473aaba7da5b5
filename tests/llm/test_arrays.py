from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm.arrays import SortedKeys
from barsmith.llm.corpus import deduplicate_by_id
from barsmith.llm.words import WHITE_SPACE, Words
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import collect_tuples

UINT64 = st.integers(0, 2**64 - 2)
TEXTS = st.lists(
    st.lists(st.sampled_from([*"aA \n\x00é😀", "b" * 7, "c" * 60])).map("".join)
)


@settings(deadline=None, database=None)
@given(st.lists(UINT64, unique=True), st.lists(UINT64))
def test_sorted_keys_lookup_matches_list_index(keys, other_keys):
    indices = SortedKeys(np.array(keys, np.uint64)).find(
        np.array(keys + other_keys, np.uint64)
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + other_keys
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:], WHITE_SPACE)
    expected = [text.encode().lower().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_deduplicate_by_id_keeps_one_row_per_id(spark, caplog):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (2, "greater")])
    deduped_df = deduplicate_by_id(docs)
    assert deduped_df.columns == docs.columns
    expected = [None, "greater", " \n\t", "a b", "😀\x00"]
    assert collect_tuples(deduped_df, "doc_id", "text") == list(enumerate(expected, 1))
    assert "1 rows without a doc_id" in caplog.text and "2 rows repeat" in caplog.text
