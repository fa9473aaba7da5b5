"""NumPy utilities for hashing, ragged arrays and lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class SortedKeys:
    """A sorted index of distinct, uniformly distributed 64-bit keys for vectorized lookups.

    A prefix table on the leading bits gives the start position, so most lookups take one probe.
    """

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        prefix_bits = len(keys).bit_length() + 3
        self._shift = 64 - prefix_bits
        lower_bounds = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._first = np.searchsorted(self._keys, lower_bounds).astype(np.int32)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return each value's index in the original ``keys`` array, or -1 if not found."""
        flat = values.ravel()
        pos = self._first.take((flat >> self._shift).view(np.int64)).astype(np.int64)
        candidates = self._keys.take(pos)
        pending = np.flatnonzero(candidates < flat)
        while len(pending):
            pos[pending] += 1
            candidates[pending] = self._keys[pos[pending]]
            pending = pending[candidates[pending] < flat[pending]]
        return np.where(candidates == flat, self._places.take(pos), -1).reshape(
            values.shape
        )
