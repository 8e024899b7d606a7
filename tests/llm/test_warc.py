"""Tests for WARC round trips, file format and indexing, using synthetic pages."""

import gzip
import re
import shutil
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from flaresight.llm.warc import index_archive, read_domains, read_urls, write_archive
from flaresight.sources.tables import local_table
from tests.llm.corpus import table

PAGES_SCHEMA = "page_id bigint, url string, html string"
ROWS = [
    (5, "https://a.example.org/x?y#z", "<p>é\r\n\r\nWARC/1.1\r\n"),
    (6, "http://Example.org/", "<p>é\r\n\r\nWARC/1.1\r\n"),
    (None, "http://example.org.uk/\r\nPage-ID: 1", "<p>é\r\n\r\nWARC/1.1\r\n"),
    (7, None, None),
    (8, "no address", ""),
    *[(9, "http://notexample.org/" + "é" * 900, "long " * 1_000_000)] * 2,
    *(
        (page_id, "http://hot.example/", f"page number {page_id}")
        for page_id in range(100, 160)
    ),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("web archive") / "new")
    write_archive(
        table(spark, ROWS, PAGES_SCHEMA), path, min_revisit_bytes=1, block_lines=2
    )
    return path


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, archive):
    records = read_urls(table(spark, ROWS, PAGES_SCHEMA), archive).collect()
    actual = Counter(
        (row.page_id, row.url, bytes(row.payload).decode()) for row in records
    )
    assert actual == Counter((page_id, url, html or "") for page_id, url, html in ROWS)
    revisits = [
        (row.page_id, row.refers_to) for row in records if row.record_type == "revisit"
    ]
    assert Counter(revisits) == Counter([(6, 5), (None, 5), (9, 9)])


def test_files_can_be_read_sequentially_without_index(archive):
    headers = []
    for file in Path(archive, "records").glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    digests = {
        header["WARC-Record-ID"]: header["WARC-Payload-Digest"] for header in headers
    }
    assert len(digests) == len(ROWS)
    for revisit in (header for header in headers if header["WARC-Type"] == "revisit"):
        assert digests[revisit["WARC-Refers-To"]] == revisit["WARC-Payload-Digest"]


def test_lookups_return_only_matching_urls_or_domains(spark, archive):
    urls = [
        ("ftp://A.example.org/x?y",),
        ("http://hot.example/",),
        ("http://absent.example/",),
    ]
    matched_df = read_urls(local_table(spark, urls, "url string"), archive)
    assert sorted(row.page_id for row in matched_df.collect()) == [5, *range(100, 160)]
    domains = local_table(spark, [("Example.org",), ("zzz",), (None,)], "domain string")
    assert sorted(row.page_id for row in read_domains(domains, archive).collect()) == [
        5,
        6,
    ]


def test_index_rebuilt_from_files_returns_same_records(spark, archive, output):
    def read_records(path: str) -> list:
        urls = table(
            spark, [row for row in ROWS if row[0] not in (None, 7, 8)], PAGES_SCHEMA
        )
        return read_urls(urls, path).orderBy("page_id", "record_type").collect()

    shutil.copytree(Path(archive, "records"), Path(output, "records"))
    index_archive(spark, output, block_lines=5)
    assert len(actual := read_records(output)) == len(
        ROWS
    ) - 3 and actual == read_records(archive)


def build_warc_record(
    record_type: str, url_path: str, payload: bytes = b"", more: str = ""
) -> bytes:
    """Build a gzipped record using the more lenient syntax allowed by WARC 1.0."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    header = f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Target-URI: <http://example.org/{url_path}>\r\n{more}"
    header += f"Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def test_indexes_crawl_files_and_rejects_truncated_files(spark, tmp_path):
    random_payload = Random(0).randbytes(100_000)
    file = tmp_path / "records" / "crawl 1.warc.gz"
    members = [
        build_warc_record("request", "a"),
        build_warc_record("response", "a", random_payload),
        build_warc_record("response", "b", b"again", "WARC-Payload-Digest: md5:1\r\n"),
        build_warc_record("revisit", "c", more="WARC-Payload-Digest: md5:1\r\n"),
        build_warc_record("revisit", "d", more="WARC-Payload-Digest: md5:2\r\n"),
    ]
    file.parent.mkdir()
    file.write_bytes(b"".join(members)[:-1])
    with pytest.raises(PythonException, match="cut off"):
        index_archive(spark, str(tmp_path))

    file.write_bytes(b"".join(members))
    index_archive(spark, str(tmp_path))
    records = read_domains(
        local_table(spark, [("org",)], "domain string"), str(tmp_path)
    ).collect()
    payloads = sorted(
        (row.url.removeprefix("http://example.org/"), row.payload) for row in records
    )
    assert payloads == [
        ("a", random_payload),
        ("b", b"again"),
        ("c", b"again"),
        ("d", None),
    ]


def test_indexes_empty_directory(spark, tmp_path):
    (tmp_path / "records").mkdir()
    index_archive(spark, str(tmp_path))
    assert read_urls(table(spark, ROWS[:1], PAGES_SCHEMA), str(tmp_path)).count() == 0


def test_writes_empty_archive_and_rejects_overwrite(spark, output):
    write_archive(table(spark, [], PAGES_SCHEMA), output)
    assert read_urls(table(spark, ROWS[:1], PAGES_SCHEMA), output).count() == 0
    with pytest.raises(FileExistsError):
        write_archive(table(spark, [], PAGES_SCHEMA), output)
