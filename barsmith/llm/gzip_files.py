"""Multi-member gzip files that tasks write to shared storage and read by byte range."""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import Self

from pyarrow.fs import FileSystem

# Tells zlib to use the gzip container and its largest window.
_GZIP_WBITS = 31
# Reading through a gap of up to this size is cheaper than another request to remote storage.
_MAX_GAP_BYTES = 64 << 10
_MAX_RANGE_BYTES = 4 << 20

Position = tuple[str, int, int]


class MemberWriter:
    """Writes gzip members to a temporary file and renames it to a unique ``name`` on success.

    Each task attempt writes its own files, so a failed attempt cannot corrupt a retry's output.
    """

    def __init__(self, folder_uri: str, suffix: str):
        self.name = uuid.uuid4().hex + suffix
        self.size = 0
        self._files, folder = resolve_uri(folder_uri)
        self._files.create_dir(folder)
        self._draft = posixpath.join(folder, f".{self.name}.draft")
        self._final = posixpath.join(folder, self.name)
        self._stream = self._files.open_output_stream(self._draft, compression=None)

    def append(self, content: bytes) -> tuple[int, int]:
        """Append one gzip member and return its offset and length."""
        offset = self.size
        member = zlib.compress(content, wbits=_GZIP_WBITS)
        self.size += self._stream.write(member)
        return offset, len(member)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._stream.close()
        if exc_type is None:
            self._files.move(self._draft, self._final)
        else:
            self._files.delete_file(self._draft)


class MemberReader:
    """Reads individual gzip members from files in a folder, keeping the last-used file open."""

    def __init__(self, folder_uri: str):
        self._files, self._folder = resolve_uri(folder_uri)
        self._name = self._file = None

    def read(self, file: str, offset: int, length: int) -> bytes:
        return zlib.decompress(self._range(file, offset, length), wbits=_GZIP_WBITS)

    def read_all(self, positions: Iterable[Position]) -> Iterator[bytes]:
        """Yield the decompressed member at each position, coalescing nearby consecutive reads."""
        for group in _coalesce_ranges(positions):
            (file, start, _), (_, last_offset, last_length) = group[0], group[-1]
            data = memoryview(
                self._range(file, start, last_offset + last_length - start)
            )
            for _, offset, length in group:
                yield zlib.decompress(
                    data[offset - start :][:length], wbits=_GZIP_WBITS
                )

    def _range(self, file: str, offset: int, length: int) -> bytes:
        if file != self._name:
            self.__exit__()
            self._file = self._files.open_input_file(posixpath.join(self._folder, file))
            self._name = file
        return self._file.read_at(length, offset)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._file is not None:
            self._file.close()
        self._name = self._file = None


def _coalesce_ranges(positions: Iterable[Position]) -> Iterator[list[Position]]:
    group: list[Position] = []
    for position in positions:
        if group and not _can_extend_range(group, *position):
            yield group
            group = []
        group.append(position)
    if group:
        yield group


def _can_extend_range(
    group: list[Position], file: str, offset: int, length: int
) -> bool:
    (group_file, start, _), (_, last_offset, last_length) = group[0], group[-1]
    is_within_gap = last_offset <= offset <= last_offset + last_length + _MAX_GAP_BYTES
    return (
        file == group_file
        and is_within_gap
        and offset + length - start <= _MAX_RANGE_BYTES
    )


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
