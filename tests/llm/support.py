"""Test corpus builders and pure-Python reference implementations of the operators."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row spans score hash count bucket items n_words component_id kept first ids".split()
LONG_TEXT = " ".join(f"w{i * i % 9973}x{i % 89}" for i in range(400_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "a b"),
    (4, "a b"),
    (None, "no id"),
    (5, "😀\x00"),
]


def table(spark: SparkSession, rows: list[tuple], **columns: str) -> DataFrame:
    schema = pa.schema(columns)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)) or [[]] * len(schema), schema=schema)
    )


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a three-partition DataFrame with extra columns from ``(doc_id, text)`` or texts."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    docs = table(spark, rows, doc_id="int64", text="string").repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def collect_ids(df: DataFrame) -> list:
    """Collect the first column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(df.columns[0]).orderBy(df.columns[0]).collect()]


def random_words(rng: Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random alphabetic words."""
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return [
        "".join("aeioulmnrs"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    texts: list, threshold_pct: int = 80, width: int = 5
) -> set[tuple]:
    shingles = [shingle_set(text, width) for text in texts]
    pairs = (
        (a, b, len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
    )
    return {
        pair for pair in pairs if pair[2] and 100 * pair[2] >= threshold_pct * pair[3]
    }


def reference_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def reference_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, int, list[str]]:
    """Return the word count, matched word count, and ids of items with an n-gram in the text."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(item)) for item_id, item in items):
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(words) - n + 1):
            if n and tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )
