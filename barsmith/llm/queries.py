"""Predefined queries that each apply one operator to a full table in a corpus folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from barsmith.llm.corpus import read_table, select_texts
from barsmith.llm.credentials import STRONG_KINDS, scan_secrets
from barsmith.llm.decontamination import find_contamination
from barsmith.llm.exact_dedup import find_exact_duplicates
from barsmith.llm.jaccard import jaccard_components
from barsmith.llm.line_dedup import dedup_lines
from barsmith.llm.pieces import PieceModel, encode_pieces
from barsmith.llm.pii import find_personal_data
from barsmith.llm.pii_patterns import PATTERN_KINDS
from barsmith.llm.sharding import assign_shards, shard_of
from barsmith.llm.toxicity import THRESHOLD, held_out, score_toxicity, train_toxicity
from barsmith.llm.warc import WarcArchive
from barsmith.sources.scratch import new_scratch_path

SHARDS = 40


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return dedup_lines(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    pii_df = find_personal_data(read_table(spark, folder, "documents"))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return pii_df.select("doc_id", *_span_report(pattern_spans, PATTERN_KINDS))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_components(read_table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back through the index, and summarise each record."""
    pages = read_table(spark, folder, "pages")
    archive = WarcArchive(spark, new_scratch_path(spark, "warc"))
    archive.write(pages)
    return archive.read_pages(pages).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scores = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out())))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "n_windows"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of secrets and their linked identifiers and endpoints in each document."""
    secrets_df = scan_secrets(read_table(spark, folder, "documents"))
    strong_spans = F.filter("spans", lambda span: span.strong)
    num_linked = size(F.filter("spans", lambda span: span.linked)).cast("long")
    return secrets_df.select(
        "doc_id",
        *_span_report(strong_spans, STRONG_KINDS),
        num_linked.alias("n_linked"),
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    docs = read_table(spark, folder, "documents")
    return encode_pieces(docs, PieceModel.read(spark), verify=True)


def sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after adding a 41st."""
    content = col("text").cast("binary")
    records = select_texts(read_table(spark, folder, "documents")).select(
        "doc_id",
        # Each stored record has a header with an 8-byte id and an 8-byte length.
        (octet_length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(records, SHARDS, ties=["text_crc32"])
    return sharded_df.withColumn("grown_shard", shard_of("doc_id", SHARDS + 1))


def _span_report(pattern_spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of the regex-matched spans, plus a list of all spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]
