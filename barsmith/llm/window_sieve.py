"""A Bloom filter of word windows (n-grams), used to rule out texts that cannot contain a match."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barsmith.llm.arrays import GOLDEN, mix64
from barsmith.llm.words import Words

_PROBES = 8
_BITS_PER_WINDOW = 32
# 64 MiB. Above 16 million windows the false positive rate rises, but there are no false negatives.
_MAX_ADDRESS_BITS = 29


class WindowBloomFilter:
    """An initially empty Bloom filter, sized for the expected number of ``windows``."""

    def __init__(self, windows: int):
        address_bits = min(
            (_BITS_PER_WINDOW * max(windows, 1)).bit_length(), _MAX_ADDRESS_BITS
        )
        self._shift = 64 - address_bits
        self._table = np.zeros((1 << address_bits) // 8, np.uint8)
        self._sizes: set[int] = set()

    def add(self, words: Words, sizes: list[int]) -> None:
        """Insert every window of ``sizes[i]`` consecutive words in text ``i``."""
        self._sizes.update(sizes)
        target_sizes = np.repeat(sizes, words.counts)
        for size, starts, hashes in self._windows(words):
            hashes = hashes[target_sizes[starts] == size]
            for probe in range(_PROBES):
                np.bitwise_or.at(self._table, *self._address(hashes, probe))

    def entries(self) -> pa.Table:
        """Export a row per window ``size`` and per non-zero 64-bit block (``place``, ``bits``)."""
        blocks = self._table.view("<i8")
        block_indices = np.flatnonzero(blocks)
        size_rows = pa.table({"size": pa.array(sorted(self._sizes), pa.int64())})
        block_rows = pa.table({"place": block_indices, "bits": blocks[block_indices]})
        return pa.concat_tables([size_rows, block_rows], promote_options="default")

    def merge(self, entries: pa.RecordBatch) -> None:
        """Merge the ``entries`` of another filter, which must have the same capacity."""
        self._sizes.update(entries["size"].drop_null().to_pylist())
        block_indices, blocks = (
            entries[name].drop_null().to_numpy() for name in ("place", "bits")
        )
        np.bitwise_or.at(self._table.view("<i8"), block_indices, blocks)

    def suspects(self, words: Words) -> np.ndarray:
        """Return a mask of the texts that may contain an inserted window."""
        is_candidate = np.zeros(len(words.counts), bool)
        for _, starts, hashes in self._windows(words):
            for probe in range(_PROBES):
                byte_indices, masks = self._address(hashes, probe)
                is_set = self._table.take(byte_indices) & masks > 0
                starts, hashes = starts[is_set], hashes[is_set]
            is_candidate[np.searchsorted(words.bounds, starts, side="right") - 1] = True
        return is_candidate

    def _windows(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (size, start indices, hashes) for each window size. Windows never span texts."""
        hashes = words.hashes()
        remaining_words = np.repeat(words.bounds[1:], words.counts) - np.arange(
            len(hashes)
        )
        window_hashes = np.zeros_like(hashes)
        for size in range(1, max(self._sizes, default=0) + 1):
            last_hashes = hashes[size - 1 :]
            window_hashes = window_hashes[: len(last_hashes)] * GOLDEN + last_hashes
            if size in self._sizes:
                starts = np.flatnonzero(remaining_words >= size)
                yield size, starts, window_hashes[starts]

    def _address(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's byte index and bit mask for the given probe."""
        bit_indices = (mix64(hashes + np.uint64(probe)) >> self._shift).view(np.int64)
        return bit_indices >> 3, np.uint8(1) << (bit_indices & 7).astype(np.uint8)
