"""Matrix operations that each ``correlated_pairs`` task runs on a pair of symbol tiles."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Timestamps per dense block. Bounds task memory regardless of series length.
_SLAB_TIMES = 2048
# A variance computed by subtraction risks catastrophic cancellation below this fraction of its
# sum of squares.
_CANCELLATION_THRESHOLD = 1e-6
_PAIRS_AT_ONCE = 512


class _Tile(NamedTuple):
    """Log returns in long format; ``rows`` holds each return's index into ``symbols``."""

    symbols: pa.Array
    rows: np.ndarray
    times: np.ndarray
    values: np.ndarray


def close_pairs(runs: pa.Table, min_correlation: float, min_pairs: int) -> pa.Table:
    """Find correlated pairs across the two tiles in ``runs``, or within its only tile."""
    left = _unpack_tile(runs.filter(pc.equal(runs["tile"], runs["low"])))
    right = _unpack_tile(runs.filter(pc.equal(runs["tile"], runs["high"])))
    count, sum_x, sum_y, sum_xx, sum_yy, sum_xy = _moments(left, right)
    is_eligible = (count >= min_pairs) & (sum_xx > 0) & (sum_yy > 0)
    if runs["low"][0] == runs["high"][0]:
        is_eligible = np.triu(is_eligible, 1)

    with np.errstate(divide="ignore", invalid="ignore"):
        centred_xx = sum_xx - sum_x**2 / count
        centred_yy = sum_yy - sum_y**2 / count
        correlation = (sum_xy - sum_x * sum_y / count) / np.sqrt(
            centred_xx * centred_yy
        )
    is_unstable = (centred_xx <= _CANCELLATION_THRESHOLD * sum_xx) | (
        centred_yy <= _CANCELLATION_THRESHOLD * sum_yy
    )
    a, b = np.nonzero(is_eligible & is_unstable)
    if len(a):
        means = np.stack([sum_x[a, b], sum_y[a, b]]) / count[a, b]
        correlation[a, b] = _centred_correlations(left, a, right, b, means)

    a, b = np.nonzero(is_eligible & (correlation >= min_correlation))
    pair_symbols = left.symbols.take(a), right.symbols.take(b)
    return pa.table(
        {
            "symbol_a": pc.min_element_wise(*pair_symbols),
            "symbol_b": pc.max_element_wise(*pair_symbols),
            "pair_count": count[a, b].astype(np.int64),
            "correlation": np.minimum(correlation[a, b], 1.0),
        }
    )


def _unpack_tile(runs: pa.Table) -> _Tile:
    runs = runs.sort_by("symbol")
    encoded_symbols = runs["symbol"].combine_chunks().dictionary_encode()
    rows = np.repeat(
        encoded_symbols.indices.to_numpy(),
        pc.list_value_length(runs["times"]).to_numpy(),
    )
    times, values = (
        pc.list_flatten(runs[name]).to_numpy() for name in ("times", "values")
    )
    return _Tile(encoded_symbols.dictionary, rows, times, values)


def _moments(left: _Tile, right: _Tile) -> np.ndarray:
    """Compute the count and sums of x, y, xx, yy and xy over each pair's shared timestamps."""
    moments = np.zeros((6, len(left.symbols), len(right.symbols)))
    for (has_x, x), (has_y, y) in _iter_dense_blocks(left, right):
        factors = (
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        )
        for moment, (left_factor, right_factor) in zip(moments, factors, strict=True):
            moment += left_factor @ right_factor.T
    return moments


def _iter_dense_blocks(
    left: _Tile, right: _Tile
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield both tiles as dense matrices, in bounded blocks of their shared timestamps."""
    shared_times = np.intersect1d(left.times, right.times)
    for start in range(0, len(shared_times), _SLAB_TIMES):
        times = shared_times[start : start + _SLAB_TIMES]
        yield _to_dense(left, times), _to_dense(right, times)


def _to_dense(tile: _Tile, times: np.ndarray) -> np.ndarray:
    """Build two matrices of symbols by ``times``: a presence mask and zero-filled returns."""
    columns = np.minimum(np.searchsorted(times, tile.times), len(times) - 1)
    in_block = times[columns] == tile.times
    dense = np.zeros((2, len(tile.symbols), len(times)))
    dense[0, tile.rows[in_block], columns[in_block]] = 1.0
    dense[1, tile.rows[in_block], columns[in_block]] = tile.values[in_block]
    return dense


def _centred_correlations(
    left: _Tile, a: np.ndarray, right: _Tile, b: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Compute mean-centred correlations for index pairs ``a, b``; NaN if a series is constant."""
    sum_squares = np.zeros_like(means)
    sum_products = np.zeros(len(a))
    minima = np.full_like(means, np.inf)
    maxima = np.full_like(means, -np.inf)
    for (has_x, x), (has_y, y) in _iter_dense_blocks(left, right):
        for start in range(0, len(a), _PAIRS_AT_ONCE):
            batch = slice(start, start + _PAIRS_AT_ONCE)
            has_both = has_x[a[batch]] * has_y[b[batch]] > 0
            values = np.stack([x[a[batch]], y[b[batch]]])
            minima[:, batch] = np.minimum(
                minima[:, batch], values.min(2, where=has_both, initial=np.inf)
            )
            maxima[:, batch] = np.maximum(
                maxima[:, batch], values.max(2, where=has_both, initial=-np.inf)
            )
            centred = np.where(has_both, values - means[:, batch, None], 0.0)
            sum_squares[:, batch] += (centred**2).sum(axis=2)
            sum_products[batch] += (centred[0] * centred[1]).sum(axis=1)
    has_variance = (minima < maxima).all(axis=0)
    return sum_products / np.where(
        has_variance, np.sqrt(sum_squares).prod(axis=0), np.nan
    )
