"""Detect and redact benchmark passages in training text with a generalised suffix automaton.

One task builds the automaton from the normalised benchmark items, and every executor loads it from
shared storage. Documents stream through it word by word, which gives the longest match ending at
each word, and are never shuffled.

A benchmark too large for one automaton is partitioned. In that case a Bloom filter of all its word
windows first filters out clean documents, so the corpus is read twice regardless of the number of
partitions.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    col,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from barsmith.llm.arrays import GOLDEN, SortedKeys, lengths_to_offsets, mix64
from barsmith.llm.batches import (
    Batches,
    repartition_for_compute,
    map_batches,
    map_groups,
)
from barsmith.llm.corpus import text_or_empty, pack_row_without_text, with_new_text
from barsmith.llm.shared_values import SharedValue
from barsmith.llm.suffix_automaton import SuffixAutomaton
from barsmith.llm.window_sieve import WindowBloomFilter
from barsmith.llm.words import NOT_ALPHANUMERIC, Words
from barsmith.sources.scratch import materialize, new_scratch_path

# Replaces a redacted span. It counts as a word, so the surrounding text cannot form a new match.
OMISSION = "…"

_SPANS = "array<struct<first_word:long, end_word:long, start:long, end:long>>"
_CHARS_PER_WORD = 5
_INDEX_CHUNK_BYTES = 64 << 10


@dataclass(frozen=True)
class LeakLimits:
    """Leak thresholds: a match must span ``window`` words or cover ``item_share`` of an item.

    By default, an item of fewer than ten words must therefore match in full. An automaton uses
    about 80 bytes per character of its items, so a benchmark larger than ``automaton_chars`` is
    partitioned. This costs one pass over the candidate documents per partition and does not affect
    the result.
    """

    window: int = 10
    item_share: float = 1.0
    automaton_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if self.window < 1 or self.automaton_chars < 1 or not 0 < self.item_share <= 1:
            raise ValueError(
                f"the sizes must be positive and the share in (0, 1]: {self}"
            )

    def window_of(self, item_words: int) -> int:
        """Return the minimum leak length, in consecutive words, for an item of this length."""
        return min(self.window, math.ceil(self.item_share * item_words))


DEFAULT_LIMITS = LeakLimits()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, limits: LeakLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, longest_match, items, spans`` for every row.

    Words are runs of ASCII letters and digits and of any other script, with A to Z lower-cased.
    ``n_hit`` counts the words inside leaks, and ``longest_match`` the words in the longest leak.
    ``items`` holds the ``item_id`` of each leaked item, as distinct sorted strings. ``spans`` holds
    the merged leaks, as end-exclusive word and code point offsets.

    Rows are processed independently, so null and duplicate ids pass through unchanged. A null text
    in either table is treated as empty. An item with a null id is matched but not listed.
    """
    scanned = _scan_for_leaks(docs, struct("doc_id"), benchmark, limits, cut=False)
    return scanned.select(
        "row.doc_id", "n_words", "n_hit", "longest_match", "items", "spans"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: LeakLimits = DEFAULT_LIMITS,
    max_coverage: float = 0.5,
) -> DataFrame:
    """Replace each span that ``find_contamination`` detects in ``docs`` with an ellipsis.

    A document is dropped if leaks cover more than ``max_coverage`` of its words. The ``n_chars``
    column is updated if present. Clean rows, including those with null text, are unchanged.
    """
    scanned = _scan_for_leaks(
        docs, pack_row_without_text(), benchmark, limits, cut=True
    )
    retained_docs = scanned.where(col("n_hit") <= col("n_words") * max_coverage)
    return with_new_text(retained_docs, changed=col("n_hit") > 0)


class _Span(NamedTuple):
    first_word: int
    end_word: int
    start: int
    end: int


@dataclass
class _Leaks:
    """The leaks found in one text; ``windows`` holds ranges of word offsets."""

    windows: list[tuple[int, int]] = field(default_factory=list)
    items: set[str | None] = field(default_factory=set)
    longest: int = 0


class _ItemIndex:
    """A suffix automaton over benchmark items, with the leak windows that end at each state."""

    def __init__(self, items: pa.Table, limits: LeakLimits):
        words = Words.of(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        hashes = words.hashes()
        vocabulary, symbols = np.unique(hashes, return_inverse=True)
        sequences = [part.tolist() for part in np.split(symbols, words.bounds[1:])[:-1]]
        self.vocabulary = SortedKeys(vocabulary)
        self.pairs = SortedKeys(np.unique(_pair_hashes(hashes)))
        self.automaton = automaton = SuffixAutomaton(sequences)
        # Size of the shortest window ending with each word. The last entry is for unknown words.
        self.shortest = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)

        items_by_state: dict[int, dict[int, set]] = defaultdict(
            lambda: defaultdict(set)
        )
        for item_id, sequence in zip(
            items["item_id"].to_pylist(), sequences, strict=True
        ):
            window_size = limits.window_of(len(sequence))
            np.minimum.at(self.shortest, sequence[window_size - 1 :], window_size)
            for state, match_length in automaton.walk(sequence, limit=window_size):
                if match_length == window_size:
                    items_by_state[state][window_size].add(item_id)
        self.windows: list[tuple] = [()] * len(automaton.link)
        for state in np.argsort(automaton.length)[1:].tolist():
            inherited = self.windows[automaton.link[state]]
            self.windows[state] = inherited + tuple(
                items_by_state.get(state, {}).items()
            )

    def leaks(self, words: Words) -> dict[int, _Leaks]:
        """Return the leaks of each contaminated text, keyed by its row index in the batch."""
        hashes = words.hashes()
        symbols = self.vocabulary.find(hashes)
        leaks_by_row: dict[int, _Leaks] = defaultdict(_Leaks)
        for start, stop in self._promising_runs(words, hashes, symbols):
            row_idx = int(np.searchsorted(words.bounds, start, side="right")) - 1
            steps = self.automaton.walk(symbols[start:stop].tolist())
            for end, (state, match_length) in enumerate(
                steps, start - int(words.bounds[row_idx]) + 1
            ):
                for window_size, item_ids in self.windows[state]:
                    if window_size <= match_length:
                        leaks = leaks_by_row[row_idx]
                        leaks.windows.append((end - window_size, end))
                        leaks.items |= item_ids
                        leaks.longest = max(leaks.longest, match_length)
        return leaks_by_row

    def _promising_runs(
        self, words: Words, hashes: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the ``(start, stop)`` runs of words that are long enough to contain a window.

        A match cannot span a bigram that occurs in no item. The automaton resets at such bigrams,
        so the short runs between them can be skipped in bulk.
        """
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = self.pairs.find(_pair_hashes(hashes)) < 0
        is_boundary[words.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        run_ids = np.cumsum(is_boundary[:-1]) - 1
        position_in_run = np.arange(1, len(hashes) + 1) - bounds[run_ids]
        candidates = np.unique(run_ids[position_in_run >= self.shortest[symbols]])
        return zip(
            bounds[candidates].tolist(), bounds[candidates + 1].tolist(), strict=True
        )


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes[:-1] * GOLDEN + hashes[1:])


def _scan_for_leaks(
    docs: DataFrame, row: Column, benchmark: DataFrame, limits: LeakLimits, cut: bool
) -> DataFrame:
    """Return the pass-through ``row``, its ``text`` and its matches against the whole benchmark."""
    item_id = col("item_id").cast("string").alias("item_id")
    items = benchmark.select(item_id, text_or_empty().alias("text")).distinct()
    total_chars = items.agg(F.sum(length("text") + 1)).first()[0] or 1
    num_parts = math.ceil(total_chars / limits.automaton_chars)
    rows = docs.select(
        row.alias("row"),
        text_or_empty().alias("text"),
        lit(0).cast("long").alias("n_words"),
        lit(0).cast("long").alias("longest_match"),
        array().cast("array<string>").alias("items"),
        array().cast(_SPANS).alias("spans"),
    )
    items = items.withColumn("part", pmod(xxhash64("item_id", "text"), num_parts))
    if num_parts == 1:
        rows = _apply_automata(rows, items, num_parts, limits, cut)
    else:
        items = materialize(items, "items")
        flagged = _prefilter_rows(rows, items, limits, total_chars)
        candidates = materialize(flagged.where("suspect"), "suspects")
        scanned = _apply_automata(candidates, items, num_parts, limits, cut)
        rows = flagged.where("NOT suspect").union(scanned)
    hit_count = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return rows.withColumn("n_hit", hit_count)


def _prefilter_rows(
    rows: DataFrame, items: DataFrame, limits: LeakLimits, chars: int
) -> DataFrame:
    """Count each row's words and flag it as ``suspect`` unless the Bloom filter rules out a leak."""
    spark = rows.sparkSession
    estimated_windows = chars // _CHARS_PER_WORD
    build = partial(_build_bloom_filter, limits=limits, windows=estimated_windows)
    partial_filters = map_groups(
        repartition_for_compute(items, "part"),
        ["part"],
        build,
        "size long, place long, bits long",
    )
    path = new_scratch_path(spark, "sieve")
    partial_filters.groupBy("size", "place").agg(
        bit_or("bits").alias("bits")
    ).write.parquet(path)
    bloom_filter = SharedValue(
        spark, path, partial(_load_bloom_filter, windows=estimated_windows)
    )
    initial_rows = rows.withColumn("suspect", lit(True))
    return map_batches(
        initial_rows, partial(_flag_candidates, sieve=bloom_filter), initial_rows.schema
    )


def _apply_automata(
    rows: DataFrame, items: DataFrame, parts: int, limits: LeakLimits, cut: bool
) -> DataFrame:
    """Scan ``rows`` once per benchmark partition, releasing each automaton before the next loads."""
    spark = rows.sparkSession
    # An empty item matches nothing, but ensures that even an empty partition gets an automaton.
    placeholders = spark.range(parts).selectExpr(
        "string(NULL) AS item_id", "'' AS text", "id AS part"
    )
    items = repartition_for_compute(items.unionByName(placeholders), "part")
    build = partial(_build_index, limits=limits)
    index_chunks = map_groups(
        items, ["part"], build, "part long, start long, chunk binary"
    )
    path = new_scratch_path(spark, "automata")
    index_chunks.write.partitionBy("part").parquet(path)
    for part in range(parts):
        index = SharedValue(spark, f"{path}/part={part}", _load_index)
        is_last = part == parts - 1
        rows = map_batches(
            rows, partial(_scan, index=index, cut=cut and is_last), rows.schema
        )
        if not is_last:
            rows = materialize(rows, "scanned")
            index.destroy()
    return rows


def _build_bloom_filter(items: pa.Table, limits: LeakLimits, windows: int) -> pa.Table:
    bloom_filter = WindowBloomFilter(windows)
    words = Words.of(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    bloom_filter.add(
        words, [limits.window_of(count) for count in words.counts.tolist()]
    )
    return bloom_filter.entries()


def _load_bloom_filter(batches: Batches, windows: int) -> WindowBloomFilter:
    bloom_filter = WindowBloomFilter(windows)
    for entries in batches:
        bloom_filter.merge(entries)
    return bloom_filter


def _build_index(items: pa.Table, limits: LeakLimits) -> pa.Table:
    part = items["part"][0].as_py()
    payload = pickle.dumps(_ItemIndex(items, limits))
    starts = range(0, len(payload), _INDEX_CHUNK_BYTES)
    chunks = [payload[start : start + _INDEX_CHUNK_BYTES] for start in starts]
    return pa.table(
        {"part": [part] * len(chunks), "start": list(starts), "chunk": chunks}
    )


def _load_index(batches: Batches) -> _ItemIndex:
    chunks = {
        row["start"]: row["chunk"] for batch in batches for row in batch.to_pylist()
    }
    return pickle.loads(b"".join(chunks.pop(start) for start in sorted(chunks)))


def _flag_candidates(rows: pa.RecordBatch, sieve: SharedValue) -> pa.RecordBatch:
    words = Words.of(rows["text"], NOT_ALPHANUMERIC)
    return _replace_columns(
        rows, {"n_words": words.counts, "suspect": sieve.value.suspects(words)}
    )


def _scan(rows: pa.RecordBatch, index: SharedValue, cut: bool) -> pa.RecordBatch:
    """Merge the leaks found by one automaton into the results of earlier passes."""
    words = Words.of(rows["text"], NOT_ALPHANUMERIC)
    updates = rows.select(["longest_match", "items", "spans"]).to_pydict()
    longest, items, spans = updates.values()
    for row_idx, leaks in index.value.leaks(words).items():
        longest[row_idx] = max(longest[row_idx], leaks.longest)
        items[row_idx] = sorted({*items[row_idx], *leaks.items} - {None})
        existing_spans = [_Span(**span) for span in spans[row_idx]]
        merged = _merge_spans(
            [*existing_spans, *_windows_to_spans(leaks.windows, words, row_idx)]
        )
        spans[row_idx] = [span._asdict() for span in merged]
    updates["n_words"] = words.counts
    if cut:
        updates["text"] = list(map(_redact_spans, rows["text"].to_pylist(), spans))
    return _replace_columns(rows, updates)


def _replace_columns(rows: pa.RecordBatch, changed: dict) -> pa.RecordBatch:
    columns = [changed.get(name, rows[name]) for name in rows.schema.names]
    return pa.record_batch(columns, schema=rows.schema)


def _windows_to_spans(
    windows: list[tuple[int, int]], words: Words, row: int
) -> list[_Span]:
    text_offset = words.origins[row]
    word_slice = slice(*words.bounds[row : row + 2])
    char_offsets = lengths_to_offsets(
        words.data[text_offset : words.origins[row + 1]] & 0xC0 != 0x80
    )
    starts = char_offsets[words.starts[word_slice] - text_offset].tolist()
    ends = char_offsets[
        words.starts[word_slice] + words.lengths[word_slice] - text_offset
    ].tolist()
    return [_Span(first, end, starts[first], ends[end - 1]) for first, end in windows]


def _merge_spans(spans: list[_Span]) -> list[_Span]:
    merged: list[_Span] = []
    for span in sorted(spans):
        if not merged or span.first_word > merged[-1].end_word:
            merged.append(span)
        elif span.end_word > merged[-1].end_word:
            merged[-1] = merged[-1]._replace(end_word=span.end_word, end=span.end)
    return merged


def _redact_spans(text: str, spans: list[dict]) -> str:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    return OMISSION.join(
        text[start:end] for start, end in zip(starts, ends, strict=True)
    )
