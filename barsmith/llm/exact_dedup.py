"""Exact deduplication by Grace hashing.

Records are spilled to shared storage and partitioned by content hash. A bucket that fits in memory
is deduplicated with an open-addressing hash table that compares full contents, so a hash collision
can never merge two different texts. An oversized bucket is salted into sub-partitions, partially
deduplicated, spilled again and repartitioned with a new seed, until every bucket fits.

Hash partitioning cannot split a huge group of duplicates, so partial deduplication handles that
skew: each input batch, and then each sub-partition, forwards one representative per distinct
content, and the other records only store a reference to it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, least, lit, pmod, xxhash64

from barsmith.llm.batches import map_batches, map_groups
from barsmith.llm.corpus import deduplicate_by_id, select_texts, exclude_documents
from barsmith.llm.words import WHITE_SPACE
from barsmith.plans.joins import lookup_join
from barsmith.sources.scratch import materialize

TABLE_BYTES = 16 << 20

# A record represents ``group_size`` documents. Only forwarded records keep their ``content``.
_RECORD_SCHEMA = (
    "doc_id long, chars long, hash long, keep_id long, group_size long, settled boolean,"
    " content binary, bytes long"
)
_RECORD_OVERHEAD = 200
# A hash table accepts this many records of any size, so partial deduplication always progresses.
_MIN_RECORDS = 8


def find_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. The document with the most code points is kept, with ties broken by
    smallest id. ``text_sha256`` is the digest of the text without whitespace; it does not determine
    equality. ``table_bytes`` limits the content a task holds in memory and does not affect the
    result. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``.
    """
    return _find_duplicates(deduplicate_by_id(docs), table_bytes)


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` marks as ``kept``."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, _find_duplicates(docs, table_bytes).where(~col("kept"))
    )


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> list[int]:
    """Return the index of each content's first occurrence, using a linear-probing hash table."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = []
    for idx, (content, hash_code) in enumerate(zip(contents, hashes, strict=True)):
        slot = hash_code & mask
        while (stored_idx := slots[slot]) >= 0 and (
            hashes[stored_idx] != hash_code or contents[stored_idx] != content
        ):
            slot = (slot + 1) & mask
        if stored_idx < 0:
            slots[slot] = stored_idx = idx
        first_indices.append(stored_idx)
    return first_indices


def _find_duplicates(docs: DataFrame, table_bytes: int) -> DataFrame:
    if table_bytes < _MIN_RECORDS:
        raise ValueError(f"a table of {table_bytes} bytes holds nothing")
    records = map_batches(
        select_texts(docs),
        _build_initial_records,
        f"{_RECORD_SCHEMA}, text_sha256 string",
    )
    resolved = _resolve_spill(
        materialize(records, "spill"), table_bytes, carried=["text_sha256"]
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return resolved.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def _resolve_spill(
    spill: DataFrame, table_bytes: int, level: int = 0, carried: Sequence[str] = ()
) -> DataFrame:
    """Recursively resolve the final ``keep_id`` and ``group_size`` of every spilled record."""
    already_resolved = spill.where("settled").select(
        "doc_id", "keep_id", "group_size", *carried
    )
    record_bytes = least(
        col("bytes") + _RECORD_OVERHEAD, lit(table_bytes // _MIN_RECORDS)
    )
    pending = spill.where(col("bytes").isNotNull()).drop(*carried)
    total_bytes = pending.agg(F.sum(record_bytes)).first()[0]
    if total_bytes is None:
        return already_resolved

    num_buckets = math.ceil(2 * total_bytes / table_bytes)
    pending = pending.withColumn(
        "bucket", pmod(xxhash64("hash", lit(level)), num_buckets)
    )
    salt_counts = pending.groupBy("bucket").agg(
        ceil(F.sum(record_bytes) / table_bytes).alias("pieces")
    )
    salted = lookup_join(
        pending, salt_counts.where("pieces > 1"), ["bucket"], "left"
    ).withColumns(
        {
            "piece": pmod(xxhash64("doc_id", lit(level)), coalesce("pieces", lit(1))),
            "settled": col("pieces").isNull(),
        }
    )
    merged = materialize(
        map_groups(salted, ["bucket", "piece"], _merge_partition, _RECORD_SCHEMA),
        "spill",
    )
    representatives = _resolve_spill(merged, table_bytes, level + 1).withColumnRenamed(
        "doc_id", "delegate"
    )
    # A representative covers at most one batch or sub-partition, so this join has no hot key.
    unresolved = spill.where(~col("settled")).withColumnRenamed("keep_id", "delegate")
    newly_resolved = unresolved.select("doc_id", "delegate", *carried).join(
        representatives, "delegate"
    )
    return already_resolved.unionByName(newly_resolved.drop("delegate"))


def _build_initial_records(docs: pa.RecordBatch) -> pa.RecordBatch:
    raw_texts = docs["text"].cast(pa.binary()).to_pylist()
    contents = [text.translate(None, WHITE_SPACE) for text in raw_texts]
    digests = [hashlib.sha256(content).hexdigest() for content in contents]
    records = {
        "doc_id": docs["doc_id"].to_numpy(),
        "chars": pc.utf8_length(docs["text"]).to_numpy().astype(np.int64),
        "hash": np.array([int(digest[:15], 16) for digest in digests], np.int64),
        "group_size": np.ones(len(docs), np.int64),
    }
    merged = _merge_duplicates(records, contents, settled=False)
    return merged.append_column("text_sha256", pa.array(digests, pa.string()))


def _merge_partition(piece: pa.Table) -> pa.Table:
    records = {
        name: piece[name].to_numpy()
        for name in ("doc_id", "chars", "hash", "group_size")
    }
    merged = _merge_duplicates(
        records, piece["content"].to_pylist(), piece["settled"][0].as_py()
    )
    return pa.Table.from_batches([merged])


def _merge_duplicates(
    records: dict[str, np.ndarray], contents: list[bytes], settled: bool
) -> pa.RecordBatch:
    """Map each record to its duplicate group's representative: longest text, then smallest id.

    Unless ``settled``, representatives keep their content and are forwarded to the next level.
    """
    ids = records["doc_id"]
    sort_order = np.lexsort((ids, -records["chars"]))
    first_indices = find_first_occurrences(
        [contents[i] for i in sort_order], records["hash"][sort_order].tolist()
    )
    keep_indices = np.empty_like(sort_order)
    keep_indices[sort_order] = sort_order[first_indices]
    group_sizes = np.zeros_like(ids)
    np.add.at(group_sizes, keep_indices, records["group_size"])
    drop_content = (keep_indices != np.arange(len(ids))) | settled
    forwarded_contents = pa.array(contents, pa.binary(), mask=drop_content)
    return pa.record_batch(
        {
            "doc_id": ids,
            "chars": records["chars"],
            "hash": records["hash"],
            "keep_id": ids[keep_indices],
            "group_size": group_sizes[keep_indices],
            "settled": np.full(len(ids), settled),
            "content": forwarded_contents,
            "bytes": pc.binary_length(forwarded_contents).cast(pa.int64()),
        }
    )
