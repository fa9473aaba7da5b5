"""WARC 1.1 archives of web pages, with an index for looking up any capture without a scan.

Archive folder layout::

    records/*.warc.gz    one gzip member per record, to allow random access
    index/               the capture index; publishing it commits the write

Only indexed records are part of the archive. Writing again replaces the index and leaves the old
files in place for concurrent readers.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    from_json,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    to_json,
)

from barsmith.llm.batches import (
    Batches,
    repartition_for_compute,
    batch_rows,
    map_partitions,
)
from barsmith.llm.capture_index import BLOCK_LINES, CaptureIndex, url_key
from barsmith.llm.corpus import deduplicate_by_id, text_or_empty
from barsmith.llm.gzip_files import MemberReader, MemberWriter
from barsmith.plans.joins import lookup_join
from barsmith.sources.files import Folder
from barsmith.sources.scratch import materialize

# Below this payload size, a revisit record would save no space.
MIN_REVISIT_BYTES = 100

_POSITION_TYPE = "struct<file:string, offset:long, length:long>"
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "original": pa.int64(),
        "record": pa.struct(
            {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
        ),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"
# Requested records within a file range of this size are read by a single task, in offset order.
_RANGE_BYTES = 1 << 20
# Each task caches recent responses to avoid re-reading a payload for every one of its revisits.
_RESPONSE_CACHE_SIZE = 16


class WarcArchive:
    """A WARC archive in ``folder``, on a file system accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        folder = str(folder).rstrip("/")
        self._records_uri = Folder(spark, f"{folder}/records").uri
        self.index = CaptureIndex(spark, f"{folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        """Write and index one record per page in ``pages`` (``page_id, url, html``).

        Identical payloads of 100 bytes or more are deduplicated: the smallest id gets a response
        record and the rest get revisit records. Null HTML becomes an empty payload, and a null or
        empty URL is stored as ``about:blank``. Null and duplicate ids are handled by
        ``corpus.deduplicate_by_id``.
        """
        payload = text_or_empty("html").cast("binary")
        pages = deduplicate_by_id(
            pages.select("page_id", "url", "html"), "page_id", "html"
        ).select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            payload.alias("payload"),
            sha2(payload, 256).alias("digest"),
        )
        duplicate_digests = (
            pages.where(octet_length("payload") >= MIN_REVISIT_BYTES)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
            .where("copies > 1")
        )
        records = lookup_join(pages, duplicate_digests, ["digest"], "left").drop(
            "copies"
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        writer = _RecordWriter(self._records_uri, uuid.uuid4().hex, date, file_bytes)
        captures = materialize(
            map_partitions(records, writer.write, _CAPTURE_SCHEMA), "captures"
        )

        originals = captures.where("original = page_id").selectExpr(
            "original", "record AS of"
        )
        captures_with_refs = captures.withColumn(
            "original", nullif("original", "page_id")
        )
        entries = lookup_join(
            captures_with_refs, originals, ["original"], "left"
        ).select(
            _page_key().alias("key"), to_json(struct("record", "of")).alias("value")
        )
        self.index.write(entries, block_lines)

    def read_pages(self, pages: DataFrame) -> DataFrame:
        """Read the records matching each ``url`` and ``page_id``; see ``read``."""
        return self.read(pages.select(_page_key().alias("prefix")))

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Read all captures of each ``url``, matching on its canonical form; see ``read``."""
        return self.read(
            urls.select(concat(url_key(col("url")), lit(" ")).alias("prefix"))
        )

    def read(self, prefixes: DataFrame) -> DataFrame:
        """Read captures by ``prefix``, returning ``page_id, url, record_type, refers_to, payload``.

        Prefixes are matched against ``url_key``: ``org,example)`` selects a site, and an empty
        prefix selects everything. Null and unmatched prefixes return no rows, and duplicates are
        ignored. Revisit records resolve to the payload of the original response. A payload that
        does not match its digest raises an error.
        """
        positions = from_json(
            "value", f"record {_POSITION_TYPE}, of {_POSITION_TYPE}"
        ).alias("positions")
        matches = self.index.lookup(prefixes).select(positions).select("positions.*")
        range_id = floor(col("record.offset") / _RANGE_BYTES)
        partitioned = repartition_for_compute(matches, "record.file", range_id)
        read_fn = partial(_read_records, uri=self._records_uri)
        return map_partitions(
            partitioned.sortWithinPartitions("record"), read_fn, _RECORD_SCHEMA
        )


def _page_key() -> Column:
    """Build the index key. The id makes it unique, spreading a hot URL across blocks and tasks."""
    return concat(
        url_key(col("url")), lit(" "), col("page_id").cast("string"), lit(" ")
    )


@dataclass(frozen=True)
class _RecordWriter:
    uri: str
    run: str
    date: str
    file_bytes: int

    def write(self, batches: Batches) -> Batches:
        """Write a task's pages, rolling over files by size, and return each record's position."""
        pages = (page for batch in batches for page in batch.to_pylist())
        return batch_rows(self._captures(pages), _CAPTURE_SCHEMA)

    def _captures(self, pages: Iterator[dict]) -> Iterator[dict]:
        for first_page in pages:
            with MemberWriter(self.uri, ".warc.gz") as file:
                file.append(self._file_info(file.name))
                for page in chain([first_page], pages):
                    yield {
                        **page,
                        "record": (file.name, *file.append(self._capture(**page))),
                    }
                    if file.size >= self.file_bytes:
                        break

    def _file_info(self, name: str) -> bytes:
        fields = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        block = b"software: barsmith\r\nformat: WARC File Format 1.1\r\n"
        return self._record("warcinfo", name, fields, block)

    def _capture(
        self,
        page_id: int,
        url: str | None,
        payload: bytes,
        digest: str,
        original: int | None,
    ) -> bytes:
        http_header = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload)
        )
        fields = {
            "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if original in (None, page_id):
            return self._record("response", page_id, fields, http_header + payload)
        fields["WARC-Refers-To"] = self._record_id(original)
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        return self._record("revisit", page_id, fields, http_header)

    def _record(
        self, record_type: str, name: int | str, fields: dict[str, str], block: bytes
    ) -> bytes:
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(name),
            "WARC-Date": self.date,
            **fields,
            "Content-Length": len(block),
        }
        lines = ["WARC/1.1", *(f"{field}: {value}" for field, value in header.items())]
        return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE

    def _record_id(self, name: int | str) -> str:
        return f"<urn:barsmith:{self.run}:{name}>"


def _read_records(batches: Batches, uri: str) -> Batches:
    with MemberReader(uri) as record_reader, MemberReader(uri) as response_reader:
        read_response = lru_cache(_RESPONSE_CACHE_SIZE)(response_reader.read)

        def read_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            positions = (
                tuple(position.values()) for position in batch["record"].to_pylist()
            )
            originals = (
                ref and read_response(**ref) for ref in batch["of"].to_pylist()
            )
            return map(_build_page_row, record_reader.read_all(positions), originals)

        yield from batch_rows(
            chain.from_iterable(map(read_batch, batches)), _RECORD_SCHEMA
        )


def _build_page_row(record: bytes, response: bytes | None) -> dict:
    fields, payload = _parse_record(record)
    if response is not None:
        payload = _parse_record(response)[1]
    if fields["WARC-Payload-Digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name][:-1].rpartition(":")[2]) if name in fields else None
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    values = page_id, fields["WARC-Target-URI"], fields["WARC-Type"], refers_to, payload
    return dict(zip(_RECORD_SCHEMA.names, values, strict=True))


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP message body."""
    header, _, rest = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
