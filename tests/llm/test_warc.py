"""WARC archive tests. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from barsmith.llm.capture_index import url_key
from barsmith.llm.gzip_files import MemberReader, MemberWriter
from barsmith.llm.warc import WarcArchive
from tests.llm.support import LONG_TEXT, collect_ids, table
from tests.support import settings, collect_tuples

EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
PAGES = [
    *((n, f"http://site{n % 5}.example.org/{n}", f"<p>{n}</p>") for n in range(200)),
    *((n, "https://www.hot.test/", "é" * 50) for n in range(200, 300)),
    *((n, "http://small.test", "x" * 99) for n in (300, 301)),
    (302, "http://odd.test/a b\r\nWARC-Type: é", EMBEDDED_WARC_HEADER),
    (303, None, None),
    (-304, "", LONG_TEXT),
]


def make_pages(spark, rows):
    df = table(spark, rows, page_id="int64", url="string", html="string").repartition(3)
    return df.withColumns(dict.fromkeys(["payload", "digest", "key", "prefix"], lit(0)))


def make_prefixes(spark, *values):
    return table(spark, [(value,) for value in values], prefix="string")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("archives") / "with blank"


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages = make_pages(spark, [*PAGES, PAGES[0], (None, "http://no.id.test", "")])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        WarcArchive(spark, folder).write(pages, file_bytes=5000, block_lines=7)
    return WarcArchive(spark, folder)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.org/A?y=2&x=1#top": "org,example)/A?x=1&y=2",
        "http://user@a.example.org:80": "org,example,a)/",
        "example.org:8080/a b": "org,example:8080)/a%20b",
        None: ")/",
    }
    urls = make_prefixes(spark, *expected_keys)
    assert (
        dict(urls.select("prefix", url_key(col("prefix"))).collect()) == expected_keys
    )


def test_pages_round_trip(spark, archive):
    records = archive.read_pages(make_pages(spark, PAGES))
    assert collect_tuples(
        records, "page_id", "record_type", "refers_to", "string(payload)"
    ) == sorted(
        (
            page_id,
            *(("revisit", 200) if 200 < page_id < 300 else ("response", None)),
            html or "",
        )
        for page_id, _, html in PAGES
    )


def test_writes_standard_warc_files(archive, folder):
    record_types = []
    files = list(folder.glob("records/*.warc.gz"))
    for rest in (gzip.decompress(file.read_bytes()) for file in files):
        while rest:
            header, _, rest = rest.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            record_types += re.findall(rb"\r\nWARC-Type: (\w+)", header)
            rest = rest[length + 4 :]
    assert len(files) > 3
    assert [*map(record_types.count, [b"warcinfo", b"response", b"revisit"])] == [
        len(files),
        206,
        99,
    ]


def test_lookup_prunes_index_blocks(spark, archive):
    assert archive.index.blocks_for(make_prefixes(spark, "")).count() >= len(PAGES) / 7
    assert (
        archive.index.blocks_for(
            make_prefixes(spark, "org,example,site2)/12 12 ")
        ).count()
        == 1
    )
    prefixes = make_prefixes(
        spark, "org,example,site3)", "org,example,site3)", "zzz", "!", None
    )
    assert collect_ids(archive.read(prefixes)) == list(range(3, 200, 5))
    non_canonical_urls = table(spark, [("HTTP://hot.test#top",)], url="string")
    assert collect_ids(archive.read_urls(non_canonical_urls)) == list(range(200, 300))


def test_write_overwrites_archive_even_with_empty_input(spark, out):
    for rows in (PAGES[:3], PAGES[2:4], []):
        WarcArchive(spark, out).write(make_pages(spark, rows))
        assert collect_ids(WarcArchive(spark, out).read(make_prefixes(spark, ""))) == [
            row[0] for row in rows
        ]


def test_coalesces_range_reads_for_nearby_members(tmp_path, monkeypatch):
    contents = [
        b"a",
        b"",
        b"c",
        Random(1).randbytes(100_000),
        b"e",
        Random(2).randbytes(5 << 20),
    ]
    positions = []
    for members in (contents, contents[:1]):
        with MemberWriter(tmp_path.as_uri(), ".gz") as writer:
            positions += [(writer.name, *writer.append(content)) for content in members]
    ranges, read_range = [], MemberReader._range

    def spy_read_range(reader, *position):
        ranges.append(position)
        return read_range(reader, *position)

    monkeypatch.setattr(MemberReader, "_range", spy_read_range)
    cases = {(): 0, (0, 0, 2, 3, 4): 1, (0, 4): 2, (2, 1): 2, (4, 5): 2, (0, 6): 2}
    with MemberReader(tmp_path.as_uri()) as reader:
        for indices, expected_reads in cases.items():
            ranges.clear()
            actual = list(reader.read_all(positions[i] for i in indices))
            assert (
                actual == [contents[i % 6] for i in indices]
                and len(ranges) == expected_reads
            )


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(InterruptedError), MemberWriter(
        tmp_path.as_uri(), ".gz"
    ) as writer:
        writer.append(b"half")
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []
