from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barsmith.operators import correlation_tiles


def test_correlation_of_near_constant_returns_is_numerically_stable(monkeypatch):
    monkeypatch.setattr(correlation_tiles, "_SLAB_TIMES", 16)
    monkeypatch.setattr(correlation_tiles, "_PAIRS_AT_ONCE", 4)
    rng = np.random.default_rng(1)
    returns = 0.1 + 1e-9 * (rng.normal(size=60) + rng.normal(size=(7, 60)))
    returns[6] = 0.1
    traded_mask = rng.random(returns.shape) < 0.9
    tile_data = {
        **dict.fromkeys(["tile", "low", "high"], [0] * 7),
        "symbol": list("0123456"),
        "times": [np.flatnonzero(mask) for mask in traded_mask],
        "values": [
            series[mask] for series, mask in zip(returns, traded_mask, strict=True)
        ],
    }
    expected = []
    for a, b in combinations(range(6), 2):
        overlap = traded_mask[a] & traded_mask[b]
        correlation = pytest.approx(
            np.corrcoef(returns[a, overlap], returns[b, overlap])[0, 1], abs=1e-9
        )
        expected.append((str(a), str(b), overlap.sum(), correlation))
    actual = correlation_tiles.close_pairs(
        pa.table(tile_data), min_correlation=-1, min_pairs=20
    )
    assert [tuple(pair.values()) for pair in actual.to_pylist()] == expected
