"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate

Match = tuple[int, int]
Run = tuple[int, int]


def find_copied_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable], weights: Sequence[int], least: int
) -> list[Run]:
    """Return ``(start, end)`` runs of ``a`` that occur in ``b`` and have total weight >= ``least``.

    Alignment preserves the order of both sequences and matches each item at most once, so it misses
    moved or repeated runs. A second pass searches all of ``b`` for the unaligned runs.
    """
    blocks = [
        (i, i + n)
        for i, _, n in find_common_blocks(a, b)
        if sum(weights[i : i + n]) >= least
    ]
    aligned = {i for block in blocks for i in range(*block)}
    b_items = set(b)
    if all(i in aligned or item not in b_items for i, item in enumerate(a)):
        return blocks
    unaligned_runs = [
        (start, end)
        for start, end in _shortest_runs(weights, least)
        if not aligned.issuperset(range(start, end))
        and b_items.issuperset(a[start:end])
    ]
    if not unaligned_runs:
        return blocks

    weight_by_item = dict(zip(a, weights, strict=True))
    b_runs = _shortest_runs([weight_by_item.get(item, least) for item in b], least)
    b_run_ends = {tuple(b[start:end]): end for start, end in b_runs}
    last_end = 0
    for start, end in unaligned_runs:
        if end > last_end and (j := b_run_ends.get(tuple(a[start:end]))):
            while end < len(a) and j < len(b) and a[end] == b[j]:
                end, j = end + 1, j + 1
            blocks.append((start, end))
            last_end = end
    return sorted(blocks)


def find_common_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the aligned runs of equal items as ``(start in a, start in b, length)``, in order."""
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(_find_matches(a, b)):
        if blocks and i - blocks[-1][0] == j - blocks[-1][1] == blocks[-1][2]:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def _shortest_runs(weights: Sequence[int], least: int) -> Iterator[Run]:
    """Yield the shortest run with total weight >= ``least`` from each start index."""
    prefix_sums = [0, *accumulate(weights)]
    for start, prefix_sum in enumerate(prefix_sums):
        if (end := bisect_left(prefix_sums, prefix_sum + least, start)) < len(
            prefix_sums
        ):
            yield start, end


def _find_matches(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Match the common prefix and suffix, then anchors, and repeat on the gaps between anchors."""
    matches: list[Match] = []
    gaps = [(0, 0, len(a), len(b))]
    while gaps:
        i, j, a_end, b_end = gaps.pop()
        while i < a_end and j < b_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < a_end and j < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if i == a_end or j == b_end:
            continue
        anchors = [
            (i + x, j + y)
            for x, y in _longest_increasing_subsequence(
                _find_anchors(a[i:a_end], b[j:b_end])
            )
        ]
        if anchors:
            matches += anchors
            starts = [(i, j), *((x + 1, y + 1) for x, y in anchors)]
            ends = [*anchors, (a_end, b_end)]
            gaps += [(*start, *end) for start, end in zip(starts, ends, strict=True)]
    return matches


def _find_anchors(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of items that occur exactly once in each sequence.

    If there are none, pair each shared item's nth occurrence in ``a`` with its nth in ``b``.
    """
    b_indices: dict[Hashable, list[int]] = {}
    for j in reversed(range(len(b))):
        b_indices.setdefault(b[j], []).append(j)
    counts = Counter(a)
    shared = [(i, item) for i, item in enumerate(a) if item in b_indices]
    unique = [
        (i, b_indices[item][0])
        for i, item in shared
        if counts[item] == len(b_indices[item]) == 1
    ]
    return unique or [
        (i, b_indices[item].pop()) for i, item in shared if b_indices[item]
    ]


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return a longest subsequence with increasing second indices, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile + 1 : pile + 2] = [(match, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]
