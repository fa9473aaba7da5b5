"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Size banding alone would still compare a fixed fraction of all pairs, so tiles are built from small
candidate buckets (the ``area`` column). None of the steps can drop a matching pair:

1. Deduplication: documents with identical shingle sets are reduced to one representative.
2. Pruning: documents with too many shingles that occur nowhere else are skipped; most are.
3. Prefix filtering: with shingles ordered from rare to common, two matching documents share one
   of their first few. Documents containing such a shingle are bucketed by the smallest document
   id that contains it and by size band.
4. Verification: buckets are split into tiles of bounded size. Within a tile, popcounts of hashed
   bitmaps give an upper bound on each overlap, and the remaining pairs are intersected exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from barsmith.llm.arrays import list_array
from barsmith.llm.batches import with_deterministic_batches, map_batches, map_groups
from barsmith.llm.components import connected_components
from barsmith.llm.corpus import deduplicate_by_id, select_texts, exclude_documents
from barsmith.llm.shingles import shingle_sets, find_similar_sets
from barsmith.llm.unshared import count_unshared_shingles
from barsmith.plans.joins import lookup_join
from barsmith.plans.sizing import find_skewed_groups
from barsmith.sources.scratch import materialize

_LINK_COLUMNS = ("doc_a", "doc_b", "n_shared", "n_union")
# Fixed overhead added to each document's shingle count, which caps the documents per block.
_DOCUMENT_WEIGHT = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by the Jaccard similarity of ``width``-word shingles.

    Two documents match if their similarity is at least ``threshold``. Text is split on ASCII
    whitespace with A to Z lowercased, and shingles are compared by 64-bit hash. A text shorter
    than ``width`` words is a single shingle. Null, empty and blank texts have no shingles and
    never match. A tile holds two blocks, each limited to roughly ``block_shingles`` shingles; this
    setting does not affect the result.
    """

    threshold: float = 0.8
    width: int = 5
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.ratio <= 1 or self.width < 1 or self.block_shingles < 1:
            raise ValueError(
                f"the threshold must be in (0, 1] and the sizes positive: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly on it."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self) -> Column:
        """Return the minimum overlap that a document with ``n_shingles`` needs for a match."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")


DEFAULT_SIMILARITY = SimilarityConfig()


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest id in the document's connected component. Documents already
    known to be connected are not compared again, so a large cluster of near-duplicates has roughly
    linear rather than quadratic cost. See ``corpus.deduplicate_by_id`` for how null and duplicate
    ids are handled.
    """
    return _SimilarityJoin(deduplicate_by_id(docs), similarity).components()


def jaccard_links(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the matching pairs as ``doc_a, doc_b, n_shared, n_union``, with ``doc_a < doc_b``.

    Documents with identical shingle sets are paired only with the smallest id among them, which
    represents them in all other pairs. Every match between distinct sets is returned, so the
    output can be large.
    """
    return _SimilarityJoin(deduplicate_by_id(docs), similarity).links()


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep only the document with the smallest id in each connected component."""
    docs = deduplicate_by_id(docs)
    components = _SimilarityJoin(docs, similarity).components()
    return exclude_documents(docs, components.where("doc_id != component_id"))


class _SimilarityJoin:
    """A similarity self-join and its materialized intermediate tables.

    ``profiles`` covers all documents; ``sets`` and ``areas`` cover only the candidates.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        docs = with_deterministic_batches(select_texts(docs))
        self.profiles = self._profiles(docs)
        candidates = lookup_join(docs, self._hopeful_ids(docs), ["doc_id"], "left_semi")
        build_sets = partial(_build_shingle_sets, width=similarity.width)
        schema = "doc_id long, n_shingles long, shingles array<long>"
        self.sets = materialize(
            map_batches(candidates, build_sets, schema), "shingle-sets"
        )
        self.areas = self._areas()

    def components(self) -> DataFrame:
        # Assign members of large buckets to two random blocks to connect dense clusters in one pass.
        block = explode(
            array_distinct(array(_block_id("blocks", 0), _block_id("blocks", 1)))
        )
        tiles = self.areas.select(
            "*", block.alias("tile"), col("doc_id").alias("component_id")
        )
        components = connected_components(self._compare(tiles, spanning=True))

        large_buckets = self.areas.where("blocks > 1")
        if not large_buckets.isEmpty():
            tiles = self._remaining_tiles(_with_component_id(large_buckets, components))
            new_links = materialize(self._compare(tiles, spanning=True), "links")
            if not new_links.isEmpty():
                components = connected_components(
                    components.union(new_links["doc_a", "doc_b"])
                )

        labelled = _with_component_id(self.profiles, components, by="set_id")
        return labelled.select("doc_id", "n_shingles", "component_id")

    def links(self) -> DataFrame:
        buckets = self.areas.withColumn("component_id", col("doc_id"))
        multi_block = self._remaining_tiles(buckets.where("blocks > 1"))
        single_block = (
            buckets.where("blocks = 1")
            .withColumn("tile", lit(0))
            .select(*multi_block.columns)
        )
        duplicates = self.profiles.where("doc_id != set_id")
        duplicate_links = duplicates.select(
            "set_id", "doc_id", "n_shingles", "n_shingles"
        )
        return (
            self._compare(single_block.union(multi_block), spanning=False)
            .distinct()
            .union(duplicate_links)
        )

    def _profiles(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same set."""
        profile_batch = partial(_profile_documents, width=self.similarity.width)
        schema = "doc_id long, n_shingles long, fingerprint binary"
        fingerprints = materialize(
            map_batches(docs, profile_batch, schema), "fingerprints"
        )
        duplicate_sets = (
            fingerprints.where("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
            .where("copies > 1")
        )
        joined = lookup_join(fingerprints, duplicate_sets, ["fingerprint"], "left")
        set_id = coalesce("first", "doc_id").alias("set_id")
        return materialize(joined.select("doc_id", "n_shingles", set_id), "profiles")

    def _hopeful_ids(self, docs: DataFrame) -> DataFrame:
        """Return the ids of representatives that may share enough shingles to have a match."""
        total_shingles, n_docs = self.profiles.agg(
            F.sum("n_shingles"), count("*")
        ).first()
        unshared = count_unshared_shingles(
            docs, self.similarity.width, total_shingles or 0, n_docs
        )
        max_overlap = col("n_shingles") - coalesce("unshared", lit(0))
        return (
            self.profiles.where("doc_id = set_id AND n_shingles > 0")
            .join(unshared, "doc_id", "left")
            .where(max_overlap >= self.similarity.least_overlap())
            .select("doc_id")
        )

    def _areas(self) -> DataFrame:
        """Return ``area, doc_id, weight, blocks`` such that every matching pair shares a bucket."""
        shingles = self.sets.select(
            "doc_id", "n_shingles", explode("shingles").alias("shingle")
        )
        min_overlap = self.similarity.least_overlap()
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("holders"), desc("leader")
        )
        # A pair is compared in the band of its smaller set, whose size is at least ``min_overlap``.
        bands = sequence(length(F.bin(min_overlap)), length(F.bin("n_shingles")))
        members = (
            _with_document_frequency(shingles)
            .where("holders > 1")
            .groupBy("doc_id", "n_shingles", "holders", "leader")
            .count()
            .withColumn("from_here_on", F.sum("count").over(frequency_window))
            .where(col("from_here_on") >= min_overlap)
            .withColumn("band", explode(bands))
            .select(
                xxhash64("leader", "band").alias("area"),
                "doc_id",
                (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
            )
            .distinct()
        )
        members = materialize(members, "members")
        n_blocks = self._blocks(F.sum("weight")).alias("blocks")
        bucket_sizes = members.groupBy("area").agg(
            count("*").alias("members"), n_blocks
        )
        multi_doc_buckets = bucket_sizes.where("members > 1").drop("members")
        return materialize(lookup_join(members, multi_doc_buckets, ["area"]), "areas")

    def _remaining_tiles(self, buckets: DataFrame) -> DataFrame:
        """Build tiles covering every pair in a bucket that is not already connected.

        The largest component in each bucket gets its own blocks, which are paired only with blocks
        outside that component.
        """
        weights = buckets.groupBy("area", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        layouts = weights.groupBy("area").agg(
            F.max(struct("weight", "component_id")).component_id.alias("core"),
            self._blocks(F.max("weight")).alias("core_blocks"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
        )
        in_core = col("component_id") == col("core")
        n_other_blocks = col("other_blocks")
        n_blocks = n_other_blocks + col("core_blocks")
        block = when(in_core, n_other_blocks + _block_id("core_blocks")).otherwise(
            _block_id("other_blocks")
        )
        paired_blocks = sequence(
            lit(0), when(in_core, n_other_blocks).otherwise(n_blocks) - 1
        )
        tiles = transform(
            paired_blocks, lambda x: least(block, x) * n_blocks + greatest(block, x)
        )
        members = lookup_join(buckets, layouts.where(n_other_blocks > 0), ["area"])
        return members.select(
            "area", explode(tiles).alias("tile"), "doc_id", "component_id"
        )

    def _compare(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        assignments = tiles.select("area", "tile", "doc_id", "component_id")
        tiled_sets = lookup_join(self.sets, assignments, ["doc_id"])
        compare = partial(
            _find_tile_links, threshold=self.similarity.ratio, spanning=spanning
        )
        schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        return map_groups(tiled_sets, ["area", "tile"], compare, schema)

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self.similarity.block_shingles)


def _with_document_frequency(shingles: DataFrame) -> DataFrame:
    """Add each shingle's document frequency (``holders``) and smallest document id (``leader``).

    This takes one shuffle. Skewed shingles that are too frequent for a single task are aggregated
    separately and joined back.
    """
    aggregates = {"holders": count("*"), "leader": F.min("doc_id")}
    windowed = {
        name: agg.over(Window.partitionBy("shingle"))
        for name, agg in aggregates.items()
    }
    skewed = find_skewed_groups(shingles, ["shingle"])
    if skewed is None:
        return shingles.withColumns(windowed)
    skewed_rows = shingles.where(skewed.condition)
    stats = skewed_rows.groupBy("shingle").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    # Safe to broadcast: there are fewer skewed groups than shuffle partitions.
    joined = skewed_rows.join(broadcast(stats), "shingle")
    return shingles.where(~skewed.condition).withColumns(windowed).unionByName(joined)


def _block_id(count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", "area", lit(seed)), col(count_col))


def _with_component_id(
    df: DataFrame, components: DataFrame, by: str = "doc_id"
) -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("doc_id", by), [by], "left")
    return joined.withColumn("component_id", coalesce("component_id", by))


def _profile_documents(docs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(docs["text"], width)
    digests = [
        xxhash.xxh3_128_digest(hashes)
        for hashes in np.split(shingles, offsets[1:])[:-1]
    ]
    columns = {
        "n_shingles": np.diff(offsets),
        "fingerprint": pa.array(digests, pa.binary()),
    }
    return pa.record_batch({"doc_id": docs["doc_id"], **columns})


def _build_shingle_sets(docs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(docs["text"], width)
    columns = {
        "n_shingles": np.diff(offsets),
        "shingles": list_array(offsets, shingles),
    }
    return pa.record_batch({"doc_id": docs["doc_id"], **columns})


def _find_tile_links(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    tile = tile.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
    ids = tile["doc_id"].to_pylist()
    sizes = tile["n_shingles"].to_pylist()
    sets = np.split(pc.list_flatten(tile["shingles"]).to_numpy(), np.cumsum(sizes)[:-1])
    component_ids = tile["component_id"].to_numpy() if spanning else None
    links = [
        (*sorted((ids[a], ids[b])), overlap, sizes[a] + sizes[b] - overlap)
        for a, b, overlap in find_similar_sets(sets, threshold, component_ids)
    ]
    columns = np.array(links, np.int64).reshape(-1, len(_LINK_COLUMNS)).T
    return pa.table(list(columns), list(_LINK_COLUMNS))
