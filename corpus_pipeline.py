"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last
preserves its input columns, regardless of their names.

Null and empty texts pass the filters and count as duplicates of each other, so one of them reaches
the output, with no tokens. Both deduplication stages drop rows with a null id and keep one row per
id. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.llm.corpus import read_table
from barsmith.llm.decontamination import decontaminate
from barsmith.llm.exact_dedup import drop_exact_duplicates
from barsmith.llm.jaccard import drop_near_duplicates
from barsmith.llm.pieces import PieceModel, encode_pieces
from barsmith.llm.toxicity import drop_toxic, held_out, train_toxicity
from barsmith.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled training split and drop the documents it flags."""
    train_labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return drop_toxic(docs, train_toxicity(docs, train_labels))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by shingle Jaccard similarity >= 0.8."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop mostly contaminated documents."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, ids, n_tokens, lossless``, with SentencePiece ids verified by decoding."""
    return encode_pieces(docs, PieceModel.read(spark), verify=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
