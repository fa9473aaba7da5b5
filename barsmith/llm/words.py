"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barsmith.llm.arrays import GOLDEN, mix64, utf8_bytes

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE_BYTE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with ASCII letters lowercased.

    Text ``i`` has the words ``bounds[i]:bounds[i + 1]`` and begins at ``data[origins[i]]``.
    ``starts`` and ``lengths`` are measured in UTF-8 bytes.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> Words:
        """Split ``texts``, which must be non-null, on the ASCII characters in ``separators``."""
        table = bytes(
            _SPACE_BYTE if code in separators else code for code in range(256)
        ).lower()
        raw, offsets = utf8_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = np.frombuffer(raw.tobytes().translate(table) + b" " * 8, np.uint8)
        edges = np.flatnonzero(np.diff(data != _SPACE_BYTE, prepend=False))
        starts = edges[::2].copy()
        return cls(
            data,
            offsets,
            starts,
            edges[1::2] - starts,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to the first eight bytes of each span of ``data`` into a uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        starts, lengths = self.starts, self.lengths
        hashes = mix64(self.packed(starts, lengths) + lengths.view(np.uint64) * GOLDEN)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ self.packed(starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] :][: lengths[index]]
            )
        return hashes
