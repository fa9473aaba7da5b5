"""Word shingle sets as sorted hash arrays, and pairwise Jaccard comparison within one tile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barsmith.llm.arrays import GOLDEN, lengths_to_offsets, mix64, concat_ranges
from barsmith.llm.words import WHITE_SPACE, Words

# At this bitmap size, collisions hide about 5% of the differing shingles.
_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array plus offsets.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = Words.of(texts, WHITE_SPACE)
    word_hashes = words.hashes()
    word_counts = words.counts
    text_starts = words.bounds[:-1]
    rolling_hashes = word_hashes.copy()
    for shift in range(1, width):
        short_starts = text_starts[(word_counts > 0) & (word_counts <= shift)]
        short_hashes = rolling_hashes[short_starts]
        rolling_hashes *= GOLDEN
        rolling_hashes[:-shift] += word_hashes[shift:]
        rolling_hashes[short_starts] = short_hashes

    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mix64(rolling_hashes[concat_ranges(text_starts, sizes)]).view(np.int64)
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[offsets[:-1][sizes > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def find_similar_sets(
    sets: Sequence[np.ndarray],
    threshold: Fraction,
    components: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(a, b, overlap)`` for pairs of sets whose Jaccard similarity meets the threshold.

    ``sets`` must be sorted by ascending size. Each pair goes through three checks of increasing
    cost: a size filter, a bitmap filter and an exact intersection. If ``components`` labels the
    existing connected components, only pairs that merge two components are yielded.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    size_limits = sizes * threshold.denominator // threshold.numerator
    candidate_ends = np.searchsorted(sizes, size_limits, side="right")
    num_bits = -(-_BITS_PER_SHINGLE * sizes[-1] // 64) * 64
    bitmaps = np.stack([bitmap(shingles, num_bits) for shingles in sets])
    # overlap / (total - overlap) >= t is equivalent to overlap >= total * t / (1 + t).
    overlap_ratio = threshold / (1 + threshold)
    labels = np.arange(len(sets)) if components is None else components.copy()

    for a in range(len(sets) - 1):
        candidates = (
            a + 1 + np.flatnonzero(labels[a + 1 : candidate_ends[a]] != labels[a])
        )
        totals = sizes[a] + sizes[candidates]
        min_overlaps = -(-totals * overlap_ratio.numerator // overlap_ratio.denominator)
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[a]).sum(
            axis=1, dtype=np.int64
        )
        may_match = (totals - hamming) // 2 >= min_overlaps
        for b, min_overlap in zip(
            candidates[may_match].tolist(),
            min_overlaps[may_match].tolist(),
            strict=True,
        ):
            if (
                labels[a] != labels[b]
                and (overlap := _overlap(sets[a], sets[b])) >= min_overlap
            ):
                yield a, b, overlap
                if components is not None:
                    labels[labels == labels[b]] = labels[a]


def bitmap(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Build an XOR bitmap signature in which each shingle flips one bit.

    Shared shingles flip the same bits, so the Hamming distance between two signatures is a lower
    bound on the size of the sets' symmetric difference.
    """
    parity = np.bincount(shingles % num_bits, minlength=num_bits).astype(np.uint8) & 1
    return np.packbits(parity).view(np.uint64)


def _overlap(smaller: np.ndarray, larger: np.ndarray) -> int:
    indices = np.searchsorted(larger, smaller)
    return int(np.count_nonzero(larger.take(indices, mode="clip") == smaller))
