"""Remove blocks of lines that already appear in an earlier document, using pairwise alignment.

Lines are hashed and counted across the corpus. Two documents form a candidate pair if they share a
rare line of any length, or if one is a full duplicate of the other. Each pair is aligned with
patience diff, and all common blocks are removed from the later document.

Unrelated documents share frequent or trivial lines by chance, so these lines only produce a pair
as part of a sufficiently long window of consecutive lines, matched by their combined hash. This
detects a passage no matter how often it was copied. Each document containing it is paired only
with the first such document, never with the others.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barsmith.llm.batches import map_batches
from barsmith.llm.corpus import deduplicate_by_id, select_texts
from barsmith.llm.patience import find_copied_blocks
from barsmith.plans.joins import lookup_join
from barsmith.sources.scratch import materialize

MIN_BLOCK_CHARS = 100
MAX_RARE_DOC_FREQ = 5

# Punctuation around at most one word or number. Caseless scripts may lack spaces, so are excluded.
_TRIVIAL_LINE_PATTERN = (
    r"^[^\p{L}\p{N}]*+(?:[\p{Lu}\p{Ll}\p{M}]++|\p{N}*+)[^\p{L}\p{N}]*+$"
)
_BLOCK_COLUMNS = ("doc_id", "first_line", "last_line", "source_id")


def dedup_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_holders: int = MAX_RARE_DOC_FREQ,
) -> DataFrame:
    """Remove duplicate line blocks and return ``doc_id, text, n_lines, n_removed, blocks``.

    Each document is compared with its sources. The source of a full duplicate is its original. For
    any other document, the sources are all earlier documents that share a rare line with it, plus
    the first document containing each of its line windows of ``min_block_chars`` characters. A line
    is rare if it occurs in at most ``rare_holders`` documents, excluding full duplicates, and is
    more than a single word, number or punctuation.

    Every block found in a source is removed, even if it is short, moved or repeated. A block is
    ``(first_line, last_line, source_id)`` with zero-based line numbers; blocks from different
    sources may overlap. "Earlier" means a smaller id. Comparisons use the original input texts, so
    the first occurrence of a line is always kept.

    Lines are trimmed and compared by 64-bit hash. Blank lines are ignored during alignment and
    removed with the block that encloses them. The output text is empty if all lines are removed or
    the input text is null. See ``corpus.deduplicate_by_id`` for how null and duplicate ids are
    handled.
    """
    if min_block_chars < 1:
        raise ValueError(f"min_block_chars must be positive, not {min_block_chars}")
    if rare_holders < 2:
        raise ValueError(f"rare_holders must be at least 2, not {rare_holders}")
    docs = select_texts(deduplicate_by_id(docs))
    fingerprints = materialize(
        docs.select("doc_id", _line_fingerprints().alias("lines")), "outlines"
    )
    pairs = materialize(
        _find_candidate_pairs(fingerprints, min_block_chars, rare_holders), "overlaps"
    )
    schema = ", ".join(f"{name} long" for name in _BLOCK_COLUMNS)
    aligned = map_batches(_join_line_hashes(pairs, fingerprints), _align_pairs, schema)

    block = struct(*_BLOCK_COLUMNS[1:])
    blocks = aligned.groupBy("doc_id").agg(
        sort_array(collect_list(block)).alias("blocks")
    )
    return _delete_blocks(lookup_join(docs, blocks, ["doc_id"], "left"))


def _line_fingerprints() -> Column:
    """Return an array of ``(number, hash, chars, trivial)`` structs, one per non-blank line."""

    def fingerprint_line(line: Column, line_number: Column) -> Column:
        line_hash = xxhash64(line).alias("hash")
        n_chars = length(line).alias("chars")
        is_trivial = line.rlike(_TRIVIAL_LINE_PATTERN).alias("trivial")
        return struct(line_number.alias("number"), line_hash, n_chars, is_trivial)

    lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(" \t\x0b\x0c\r"))
    )
    return F.filter(transform(lines, fingerprint_line), lambda line: line.chars > 0)


def _find_candidate_pairs(
    fingerprints: DataFrame, min_block_chars: int, max_doc_freq: int
) -> DataFrame:
    """Return the distinct ``doc_id, source_id`` pairs to align."""
    doc_hashes = fingerprints.where("size(lines) > 0").selectExpr(
        "doc_id", "xxhash64(lines.hash) AS hash"
    )
    duplicates = materialize(_pair_with_first_document(doc_hashes), "copies")
    originals = lookup_join(
        fingerprints, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    lines = materialize(_find_shared_lines(originals), "shared-lines")
    rare_lines = lines.where((col("holders") <= max_doc_freq) & ~col("trivial"))
    window_hashes = materialize(_hash_line_windows(lines, min_block_chars), "stretches")
    return (
        duplicates.union(_pair_with_earlier_documents(rare_lines))
        .union(_pair_with_first_document(window_hashes))
        .distinct()
    )


def _pair_with_first_document(hashes: DataFrame) -> DataFrame:
    """Pair each later ``doc_id`` with the first document (``source_id``) sharing its ``hash``."""
    sources = (
        hashes.groupBy("hash")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("latest"))
        .where("source_id < latest")
        .drop("latest")
    )
    pairs = lookup_join(hashes, sources, ["hash"])
    return pairs.where("source_id < doc_id").select("doc_id", "source_id")


def _pair_with_earlier_documents(hashes: DataFrame) -> DataFrame:
    """Return all ``doc_id, source_id`` pairs sharing a ``hash``. Assumes few documents per hash."""
    return (
        hashes.groupBy("hash")
        .agg(collect_set("doc_id").alias("ids"))
        .withColumn("doc_id", explode("ids"))
        .select("doc_id", explode("ids").alias("source_id"))
        .where("source_id < doc_id")
    )


def _find_shared_lines(fingerprints: DataFrame) -> DataFrame:
    """Return the lines that occur in more than one document.

    ``holders`` is the document frequency and ``pos`` the index among a document's non-blank lines.
    """
    shared_hashes = (
        fingerprints.select(explode(array_distinct("lines.hash")).alias("hash"))
        .groupBy("hash")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    lines = fingerprints.select("doc_id", posexplode("lines")).select(
        "doc_id", "pos", "col.*"
    )
    return lookup_join(lines.drop("number"), shared_hashes, ["hash"])


def _hash_line_windows(lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Hash the shortest run of shared lines reaching ``min_block_chars`` from each start line."""
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    run_window = Window.partitionBy("doc_id", "run").orderBy("offset")
    sliding_window = run_window.rangeBetween(0, min_block_chars - 1)
    return (
        lines.withColumns(
            {
                "run": col("pos") - row_number().over(doc_window),
                "offset": F.sum("chars").over(doc_window) - col("chars"),
            }
        )
        .select(
            "doc_id",
            xxhash64(collect_list("hash").over(sliding_window)).alias("hash"),
            F.sum("chars").over(sliding_window).alias("chars"),
        )
        .where(col("chars") >= min_block_chars)
        .drop("chars")
    )


def _join_line_hashes(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Add the later document's line ``numbers`` and ``hashes``, and the source's ``known`` hashes.

    Sources are joined last to avoid shuffling a long source once for every pair it appears in.
    """
    doc_lines = fingerprints.selectExpr(
        "doc_id", "lines.number AS numbers", "lines.hash AS hashes"
    )
    pairs_with_lines = pairs.join(doc_lines, "doc_id")
    sources = fingerprints.selectExpr("doc_id AS source_id", "lines.hash AS known")
    paired_sources = sources.join(
        pairs.select("source_id").distinct(), "source_id", "left_semi"
    )
    return lookup_join(pairs_with_lines, paired_sources, ["source_id"], sized_by=pairs)


def _align_pairs(pairs: pa.RecordBatch) -> pa.RecordBatch:
    columns = [
        pairs[name].to_numpy(zero_copy_only=False)
        for name in ("numbers", "hashes", "known")
    ]
    blocks = []
    for row, pair in enumerate(pairs.select(["doc_id", "source_id"]).to_pylist()):
        line_numbers, hashes, source_hashes = (
            column[row].tolist() for column in columns
        )
        for start, end in find_copied_blocks(
            hashes, source_hashes, weights=[1] * len(hashes), least=1
        ):
            blocks.append(
                {
                    **pair,
                    "first_line": line_numbers[start],
                    "last_line": line_numbers[end - 1],
                }
            )
    schema = pa.schema((name, pa.int64()) for name in _BLOCK_COLUMNS)
    return pa.RecordBatch.from_pylist(blocks, schema)


def _delete_blocks(docs: DataFrame) -> DataFrame:
    removed_ranges = transform(
        "blocks", lambda block: sequence(block.first_line, block.last_line)
    )
    line_numbers = sequence(lit(0).cast("long"), size("lines") - 1)
    retained_lines = transform("staying", lambda index: get("lines", index.cast("int")))
    return (
        docs.withColumn("lines", split("text", "\n"))
        .withColumn("staying", array_except(line_numbers, flatten(removed_ranges)))
        .select(
            "doc_id",
            coalesce(array_join(retained_lines, "\n"), "text").alias("text"),
            when(col("text") == "", 0)
            .otherwise(size("lines"))
            .cast("long")
            .alias("n_lines"),
            coalesce(size("lines") - array_size("staying"), lit(0))
            .cast("long")
            .alias("n_removed"),
            coalesce("blocks", array()).alias("blocks"),
        )
    )
