"""A two-level index that maps reversed-host URL keys to single-line text values.

The lines are sorted by key and compressed in blocks. Each index file ends with a sparse directory
that stores the first key, offset and length of its blocks, and the ``parts`` table stores the first
key and directory position of every file. A lookup binary-searches both levels, range-reads only the
blocks that may contain its keys, and binary-searches within them.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

from barsmith.llm.batches import (
    Batches,
    repartition_for_compute,
    batch_rows,
    map_partitions,
)
from barsmith.llm.gzip_files import MemberReader, MemberWriter
from barsmith.sources.files import Folder
from barsmith.sources.tables import Table

BLOCK_LINES = 1000

_URL = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(:[0-9]+)?([^?#]*)\??([^#]*)"
)
# Upper bound for prefix searches: sorts after every character a key can contain.
_MAX_CODE_POINT = "\U0010ffff"
_POSITION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_PART_SCHEMA = pa.schema({"first_key": pa.string(), **_POSITION_FIELDS})
_BLOCK_SCHEMA = pa.schema({"prefix": pa.string(), **_POSITION_FIELDS})
_ENTRY_SCHEMA = pa.schema(dict.fromkeys(["prefix", "key", "value"], pa.string()))


def url_key(url: Column) -> Column:
    """Normalise a URL to a reversed-host key, so that a site and its subdomains sort together.

    For example, ``https://www.Example.org/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.
    The scheme, user info, a leading ``www``, ports 80 and 443 and the fragment are dropped, and
    spaces and control characters become ``%20``. A null URL is treated as empty.
    """
    host, port, path, query = (
        regexp_extract(trim(coalesce(url, lit(""))), _URL, group)
        for group in range(1, 5)
    )
    labels = split(regexp_replace(lower(host), r"^www[0-9]*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    key = concat(
        array_join(reverse(labels), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )
    return regexp_replace(key, r"[\x00-\x20\x{10FFFF}]", "%20")


class CaptureIndex:
    """An index stored in ``folder``, which must be on a file system that PyArrow can open."""

    def __init__(self, spark: SparkSession, folder: str):
        self._uri = Folder(spark, f"{folder}/blocks").uri
        self._parts = Table(spark, f"{folder}/parts")

    def write(self, entries: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Overwrite the index with ``entries``.

        Each row must have a unique ``key`` and a ``value``, both single-line plain text.
        """
        if block_lines < 1:
            raise ValueError(f"block_lines must be positive, not {block_lines}")
        sorted_entries = entries.repartitionByRange("key").sortWithinPartitions("key")
        lines = sorted_entries.select(concat_ws("\t", "key", "value").alias("line"))
        write = partial(_write_part, uri=self._uri, block_lines=block_lines)
        self._parts.replace(map_partitions(lines, write, _PART_SCHEMA))

    def blocks_for(self, prefixes: DataFrame) -> DataFrame:
        """Return ``prefix, file, offset, length`` for the candidate blocks of each ``prefix``."""
        # Safe to collect: one row per index file, and at most one file per shuffle partition.
        parts = sorted(map(tuple, self._parts.read().collect()))
        distinct_prefixes = prefixes.select("prefix").dropna().distinct()
        sorted_prefixes = distinct_prefixes.repartitionByRange(
            "prefix"
        ).sortWithinPartitions("prefix")
        search = partial(_search_directories, uri=self._uri, parts=parts)
        return map_partitions(sorted_prefixes, search, _BLOCK_SCHEMA)

    def lookup(self, prefixes: DataFrame) -> DataFrame:
        """Return ``prefix, key, value`` for each distinct ``prefix`` and each key starting with it.

        The blocks are repartitioned, so a prefix that covers a huge site is read by many tasks.
        """
        blocks = repartition_for_compute(self.blocks_for(prefixes), "file", "offset")
        sorted_blocks = blocks.sortWithinPartitions("file", "offset")
        search = partial(_search_blocks, uri=self._uri)
        return map_partitions(sorted_blocks, search, _ENTRY_SCHEMA)


def _write_part(batches: Batches, uri: str, block_lines: int) -> Batches:
    blocks = _chunks(
        (line for batch in batches for line in batch["line"].to_pylist()), block_lines
    )
    if (first_block := next(blocks, None)) is None:
        return
    with MemberWriter(uri, ".cdx.gz") as writer:
        directory = [
            (
                block[0].partition("\t")[0],
                *writer.append("\n".join([*block, ""]).encode()),
            )
            for block in chain([first_block], blocks)
        ]
        offset, length = writer.append(json.dumps(directory).encode())
    part = {
        "first_key": directory[0][0],
        "file": writer.name,
        "offset": offset,
        "length": length,
    }
    yield pa.RecordBatch.from_pylist([part], _PART_SCHEMA)


def _search_directories(batches: Batches, uri: str, parts: list[tuple]) -> Batches:
    with MemberReader(uri) as reader:
        read_directory = lru_cache(2)(
            lambda *position: json.loads(reader.read(*position))
        )
        blocks = (
            {"prefix": prefix, "file": file, "offset": offset, "length": length}
            for batch in batches
            for prefix in batch["prefix"].to_pylist()
            for _, file, *position in _find_covering_entries(parts, prefix)
            for _, offset, length in _find_covering_entries(
                read_directory(file, *position), prefix
            )
        )
        yield from batch_rows(blocks, _BLOCK_SCHEMA)


def _search_blocks(batches: Batches, uri: str) -> Batches:
    with MemberReader(uri) as reader:
        read_lines = lru_cache(1)(
            lambda *position: reader.read(*position).decode().split("\n")[:-1]
        )

        def find_entries(
            prefix: str, file: str, offset: int, length: int
        ) -> Iterator[dict]:
            lines = read_lines(file, offset, length)
            for line in lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _MAX_CODE_POINT
                )
            ]:
                key, _, value = line.partition("\t")
                yield {"prefix": prefix, "key": key, "value": value}

        blocks = (block for batch in batches for block in batch.to_pylist())
        yield from batch_rows(
            (entry for block in blocks for entry in find_entries(**block)),
            _ENTRY_SCHEMA,
        )


def _find_covering_entries(
    entries: Sequence[Sequence], prefix: str
) -> Sequence[Sequence]:
    """Return the entries whose key range may contain keys starting with ``prefix``.

    ``entries`` must be sorted, and each must begin with the first key of its range.
    """
    start = bisect_right(entries, prefix, key=lambda entry: entry[0])
    stop = bisect_left(entries, prefix + _MAX_CODE_POINT, key=lambda entry: entry[0])
    return entries[max(start - 1, 0) : stop]


def _chunks(values: Iterable, size: int) -> Iterator[list]:
    values = iter(values)
    return iter(lambda: list(islice(values, size)), [])
