"""Count the shingles in each document that appear in no other document.

This is the only step of the similarity join that shuffles data for every document, so the payload
is kept small: packed lists of 32-bit keys, covering only half of the hash range. Shingles in the
other half and colliding keys count as shared, so the result is a lower bound and safe for pruning.

On a very large corpus, a batch has too few keys per bucket to pack efficiently. Keys then go
through an intermediate shuffle, where each group merges the keys for a few buckets from many
batches, which keeps the lists long.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barsmith.llm.arrays import list_array, mix64
from barsmith.llm.batches import map_batches, map_groups
from barsmith.llm.shingles import shingle_sets

# Number of corpus shingles per bucket, which bounds task memory.
_BUCKET_SHINGLES = 2_000_000
# Above this many buckets, a batch's lists are so short that per-row overhead exceeds the cost of a
# second shuffle.
_DIRECT_BUCKETS = 30_000

_BUCKETED_SCHEMA = (
    "bucket long, keys array<{key}>, holders array<long>, repeated array<{key}>,"
    " senders array<long>, sent array<int>"
)
_COUNTS_SCHEMA = "tally long, holders array<long>, counts array<int>"


class _Entries(NamedTuple):
    """Partial aggregation state for shingle keys.

    ``keys`` have been seen once so far, in the documents given by ``holders``; ``repeated`` holds
    the duplicate keys. ``senders`` and ``sent`` pair document ids with partial counts. Summed over
    all partitions, these give the number of keys still unique to each document.
    """

    keys: np.ndarray
    holders: np.ndarray
    repeated: np.ndarray
    senders: np.ndarray
    sent: np.ndarray


def count_unshared_shingles(
    docs: DataFrame, width: int, shingles: int, documents: int
) -> DataFrame:
    """Return ``doc_id, unshared``, given the corpus totals ``shingles`` and ``documents``.

    Documents missing from the result have no known unshared shingles. Shingles are deduplicated
    within each batch, so a hot key adds at most one entry per batch to its bucket. The shuffled
    data therefore depends on batch boundaries, and ``docs`` must come from
    ``with_deterministic_batches``.
    """
    buckets = shingles // _BUCKET_SHINGLES + 1
    tallies = min(documents * buckets, shingles) // _BUCKET_SHINGLES + 1
    lanes = 1 if buckets <= _DIRECT_BUCKETS else math.isqrt(buckets)
    bucket_fn = partial(_bucket_shingles, width=width, buckets=buckets, lanes=lanes)
    bucketed = map_batches(
        docs, bucket_fn, _BUCKETED_SCHEMA.format(key="int" if lanes == 1 else "long")
    )
    if lanes > 1:
        merge_fn = partial(_merge_and_forward, buckets=buckets)
        bucketed = map_groups(
            bucketed, ["bucket"], merge_fn, _BUCKETED_SCHEMA.format(key="int")
        )
    partial_counts = map_groups(
        bucketed, ["bucket"], partial(_count_bucket, tallies=tallies), _COUNTS_SCHEMA
    )
    return map_groups(
        partial_counts, ["tally"], _sum_counts, "doc_id long, unshared long"
    )


def _bucket_shingles(
    docs: pa.RecordBatch, width: int, buckets: int, lanes: int
) -> pa.RecordBatch:
    """Partition a batch's entries by final bucket, or by intermediate bucket if ``lanes`` > 1."""
    shingles, offsets = shingle_sets(docs["text"], width)
    in_range = shingles >= 0
    shingles = shingles[in_range]
    row_indices = np.repeat(np.arange(len(docs)), np.diff(offsets))[in_range]
    is_unique = _occurs_once(shingles)
    shingles, row_indices, repeated = (
        shingles[is_unique],
        row_indices[is_unique],
        np.unique(shingles[~is_unique]),
    )
    ids = docs["doc_id"].to_numpy()
    counts = np.bincount(row_indices, minlength=len(docs))
    return _route_entries(
        _Entries(shingles, ids[row_indices], repeated, ids, counts), buckets, lanes
    )


def _merge_and_forward(gathered: pa.Table, buckets: int) -> pa.Table:
    return pa.Table.from_batches(
        [_route_entries(_merge_entries(gathered), buckets, lanes=1)]
    )


def _count_bucket(bucket: pa.Table, tallies: int) -> pa.Table:
    entries = _merge_entries(bucket)
    partition_ids = _hash_partition(entries.senders, tallies)
    partitions = np.unique(partition_ids)
    lists = _pack_by_partition(
        partitions, partition_ids, entries.senders, entries.sent.astype(np.int32)
    )
    return pa.table([partitions, *lists], ["tally", "holders", "counts"])


def _route_entries(entries: _Entries, buckets: int, lanes: int) -> pa.RecordBatch:
    """Pack entries into one row per group of ``lanes`` buckets.

    Each row is routed to one bucket in its group, chosen by hashing the first document id. The
    upper 32 bits of a shingle hash determine its bucket, so they are dropped in the final shuffle.
    """
    keys, key_doc_ids, repeated, count_doc_ids, counts = entries
    bucket_offset = _hash_partition(count_doc_ids[:1], lanes).sum()
    key_type = np.int32 if lanes == 1 else np.int64
    final_buckets = (
        (keys >> 32) % buckets,
        (repeated >> 32) % buckets,
        _hash_partition(count_doc_ids, buckets),
    )
    partition_ids = [
        bucket - bucket % lanes + bucket_offset for bucket in final_buckets
    ]
    partitions = np.unique(np.concatenate(partition_ids))
    lists = [
        *_pack_by_partition(
            partitions, partition_ids[0], keys.astype(key_type), key_doc_ids
        ),
        *_pack_by_partition(partitions, partition_ids[1], repeated.astype(key_type)),
        *_pack_by_partition(
            partitions, partition_ids[2], count_doc_ids, counts.astype(np.int32)
        ),
    ]
    return pa.record_batch([partitions, *lists], ["bucket", *_Entries._fields])


def _merge_entries(rows: pa.Table) -> _Entries:
    """Merge partial entries, subtracting newly found shared keys from their documents' counts."""
    columns = (pc.list_flatten(rows[name]).to_numpy() for name in _Entries._fields)
    keys, key_doc_ids, repeated, count_doc_ids, counts = columns
    is_unique = _occurs_once(np.concatenate([keys, repeated]))[: len(keys)]
    shared_doc_ids, shared_counts = np.unique(
        key_doc_ids[~is_unique], return_counts=True
    )
    return _Entries(
        keys[is_unique],
        key_doc_ids[is_unique],
        np.union1d(repeated, keys[~is_unique]),
        np.concatenate([count_doc_ids, shared_doc_ids]),
        np.concatenate([counts, -shared_counts]),
    )


def _sum_counts(tally: pa.Table) -> pa.Table:
    counts = pa.table(
        {name: pc.list_flatten(tally[name]) for name in ("holders", "counts")}
    )
    sums = counts.group_by("holders", use_threads=False).aggregate([("counts", "sum")])
    return pa.table({"doc_id": sums["holders"], "unshared": sums["counts_sum"]})


def _hash_partition(ids: np.ndarray, num_partitions: int) -> np.ndarray:
    return mix64(ids.view(np.uint64)).view(np.int64) % num_partitions


def _pack_by_partition(
    partitions: np.ndarray, partition_ids: np.ndarray, *columns: np.ndarray
) -> list[pa.ListArray]:
    """Group each column by ``partition_ids`` into one list per partition in ``partitions``."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partitions.max(initial=0))),
        kind="stable",
    )
    offsets = np.append(
        np.searchsorted(partition_ids[order], partitions), len(partition_ids)
    )
    return [list_array(offsets, column[order]) for column in columns]


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_unique = np.ones(len(values), bool)
    is_unique[order[duplicate_indices]] = is_unique[order[duplicate_indices + 1]] = (
        False
    )
    return is_unique
