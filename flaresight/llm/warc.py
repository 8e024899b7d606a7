"""Read and write WARC 1.1 web archives with payload deduplication.

An archive folder contains ``records`` and their ``index`` (see ``capture_index``). Each record is a
separate gzip member, so it can be fetched with a range read. Every task attempt writes to a unique
filename, and the index references only the files of successful attempts.

Crawler output with the same layout can be indexed and read in the same way.
"""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain, islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.llm.capture_index import (
    CAPTURE_SCHEMA,
    RECORD_LOCATION_SCHEMA,
    lookup_captures_by_domain,
    lookup_captures_by_url,
    write_capture_index,
)
from flaresight.llm.files import SharedFolder
from flaresight.llm.frames import SLICE_BYTES, Batches, slices
from flaresight.operators.joins import salted_join
from flaresight.operators.ordering import top_n_per_group
from flaresight.operators.projection import union_by_name
from flaresight.sources.folders import require_new_path
from flaresight.sources.scratch import materialize, scratch_scope
from flaresight.sources.tables import as_arrow_schema

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string,"
    " payload binary"
)
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 3
# Files are split into byte ranges of this size; records in one range are read by the same task.
READ_SPAN = 2**20

_BLANK_LINE = b"\r\n\r\n"
_MAX_OPEN_FILES = 64
# Compressed chunk size for scans. Each chunk decompresses to about 16 MB at most.
_SCAN_BYTES = 2**14


def _make_record_id(filename: str, offset: int) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{filename}#{offset}')}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _encode_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a gzipped response or revisit record.

    A revisit keeps the HTTP headers and references its ``original`` instead of storing the payload.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + page.get("payload", b"")
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _make_record_id(page["filename"], page["offset"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original := page.get("original"):
        warc_headers["WARC-Profile"] = REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _make_record_id(
            original["filename"], original["offset"]
        )
        warc_headers["WARC-Refers-To-Target-URI"] = _escape_target_uri(
            page["original_url"]
        )
        warc_headers["WARC-Refers-To-Date"] = date
    record = _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse a record's headers into a dict keyed by lowercase field name."""
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _get_page_id(headers: Mapping[str, str]) -> int | None:
    return int(headers["page-id"]) if "page-id" in headers else None


def _get_payload_digest(headers: Mapping[str, str]) -> str | None:
    """Return the payload digest, stripping the algorithm prefix only if it is ``sha1:``."""
    return headers.get("warc-payload-digest", "").removeprefix("sha1:") or None


def _parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC headers and its payload, without HTTP headers."""
    raw_headers, _, body = zlib.decompress(member, wbits=31).partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    return headers, body[: int(headers["content-length"])].partition(_BLANK_LINE)[2]


def _write_records(
    pages: DataFrame, folder: SharedFolder, date: str, bulk: str
) -> DataFrame:
    """Write one file per task and materialize the captures with their payload hash and size."""
    schema = f"{CAPTURE_SCHEMA}, sha1 binary, size int"
    arrow_schema = as_arrow_schema(schema)

    def write_partition(batches: Batches) -> Batches:
        chunks = slices(batches, bulk)
        filename = f"{uuid4().hex}.warc.gz"
        if (first := next(chunks, None)) is None:
            return
        with folder.create(filename) as stream:
            for chunk in chain([first], chunks):
                rows = chunk.to_pylist()
                for page in rows:
                    page["record_type"] = (
                        "revisit" if "original" in page else "response"
                    )
                    page["digest"] = _encode_digest(page["sha1"])
                    page["filename"], page["offset"] = filename, stream.tell()
                    page["length"] = stream.write(_format_record(page, date))
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return materialize(pages.mapInArrow(write_partition, schema))


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    block_lines: int = 3_000,
) -> None:
    """Write a record for each row (``page_id``, ``url``, ``html``) to a new folder, and index it.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the lowest id becomes the response and the
    rest become revisits. Null ids sort last, ties are broken by ascending URL, and exact duplicate
    rows produce a single response. A null or empty URL is written as ``about:blank``. Records are
    timestamped with ``captured_at``, which defaults to the current time.
    """
    spark = pages.sparkSession
    require_new_path(spark, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_records, folder=SharedFolder.new(spark, f"{path}/records"), date=date
    )

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    should_dedupe = (
        F.col("size") >= min_revisit_bytes if min_revisit_bytes > 0 else F.lit(True)
    )
    sort_keys = [F.asc_nulls_last("page_id"), F.asc_nulls_last("url")]
    deduped_df = top_n_per_group(
        hashed_df.filter(should_dedupe), ["sha1"], sort_keys, 1, "place"
    ).drop("place")

    with scratch_scope(spark):
        responses = write(
            deduped_df.union(hashed_df.filter(~should_dedupe)), bulk="payload"
        )
        metadata_df = hashed_df.drop("payload")
        duplicates = materialize(
            metadata_df.exceptAll(responses.select(*metadata_df.columns))
        )
        originals = responses.filter(should_dedupe).select(
            "sha1",
            F.struct("filename", "offset", "length").alias("original"),
            F.col("url").alias("original_url"),
        )
        revisits = write(salted_join(duplicates, originals, ["sha1"]), bulk="url")
        captures = responses.union(revisits).drop("sha1", "size")
        write_capture_index(captures, f"{path}/index", block_lines)


def _iter_gzip_members(
    folder: SharedFolder, filename: str
) -> Iterator[tuple[int, int, bytes]]:
    """Stream a file, yielding the offset, compressed length and raw headers of each record."""
    with pa.BufferedInputStream(folder.open(filename), READ_SPAN) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_SCAN_BYTES):
            decompressor, length, prefix = zlib.decompressobj(wbits=31), 0, b""
            while not decompressor.eof:
                if not (buffer := buffer or stream.read(_SCAN_BYTES)):
                    raise ValueError(f"The record at {filename}:{offset} is cut off")
                content = decompressor.decompress(buffer)
                if _BLANK_LINE not in prefix:
                    prefix += content
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            yield offset, length, prefix.partition(_BLANK_LINE)[0]
            offset += length


def _iter_captures(folder: SharedFolder, filename: str) -> Iterator[tuple]:
    for offset, length, raw_headers in _iter_gzip_members(folder, filename):
        headers = _parse_headers(raw_headers)
        if (record_type := headers.get("warc-type")) in ("response", "revisit"):
            # WARC 1.0 allows angle brackets around the URL.
            url = re.sub(r"\A<(.*)>\Z", r"\1", headers.get("warc-target-uri", ""))
            yield _get_page_id(headers), url, record_type, _get_payload_digest(
                headers
            ), filename, offset, length


def index_archive(spark: SparkSession, path: str, block_lines: int = 3_000) -> None:
    """Build the ``index`` for a folder that has only ``records``, scanning each file in one task.

    Responses and revisits are indexed, including duplicates; other record types are skipped. Each
    revisit is linked to the first response with the same digest, if any, ordered by id, filename
    and offset. A corrupt or truncated file raises an error, and an empty folder produces an empty
    index.
    """
    require_new_path(spark, f"{path}/index")
    folder = SharedFolder.at(spark, f"{path}/records")
    arrow_schema = as_arrow_schema(RECORD_LOCATION_SCHEMA)

    def scan_files(batches: Batches) -> Batches:
        for filename in chain.from_iterable(
            batch["filename"].to_pylist() for batch in batches
        ):
            captures = _iter_captures(folder, filename)
            while rows := list(islice(captures, 10_000)):
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    files = spark.read.load(f"{path}/records", "binaryFile", pathGlobFilter="*.warc.gz")
    filenames = files.select(F.substring_index("path", "/", -1).alias("filename"))
    partitioned_df = filenames.repartition(max(filenames.count(), 1))
    with scratch_scope(spark):
        scanned_df = materialize(
            partitioned_df.mapInArrow(scan_files, RECORD_LOCATION_SCHEMA)
        )
        responses = scanned_df.filter("record_type = 'response'")
        location = F.struct("filename", "offset", "length")
        first_location = F.min_by(
            location, F.struct(F.isnull("page_id"), "page_id", location)
        )
        originals = responses.groupBy("digest").agg(first_location.alias("original"))
        revisits = scanned_df.filter("record_type = 'revisit'")
        captures = union_by_name(
            responses, salted_join(revisits, originals, ["digest"], "left")
        )
        write_capture_index(materialize(captures), f"{path}/index", block_lines)


def _resolve_capture(capture: dict, fetch: Callable[[str, int, int], tuple]) -> dict:
    """Fetch a capture's record, resolving a revisit to the payload and id of its original."""
    headers, payload = fetch(capture["filename"], capture["offset"], capture["length"])
    original_headers = {}
    location = capture["original"]
    if headers["warc-type"] == "revisit":
        original_headers, payload = (
            fetch(*location.values()) if location else ({}, None)
        )
    digest = expected_digest = _get_payload_digest(headers)
    if payload is not None:
        digest = _encode_digest(hashlib.sha1(payload, usedforsecurity=False).digest())
    if expected_digest != digest and re.fullmatch(
        "[A-Z2-7]{32}", expected_digest or ""
    ):
        raise ValueError(
            f"The payload at {capture['filename']}:{capture['offset']} is damaged"
        )
    return {
        "page_id": _get_page_id(headers),
        "url": capture["url"],
        "record_type": headers["warc-type"],
        "refers_to": _get_page_id(original_headers),
        "payload_digest": digest,
        "payload": payload,
    }


def read_records(captures: DataFrame, path: str) -> DataFrame:
    """Fetch each capture's record with a range read, returning rows of :data:`RECORD_SCHEMA`.

    A revisit gets the payload of the response it ``refers_to``, or null if that response is missing
    from the archive. Base32 SHA-1 digests are verified against the payload.
    """
    folder = SharedFolder.at(captures.sparkSession, f"{path}/records")
    arrow_schema = as_arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Batches) -> Batches:
        with ExitStack() as stack:
            open_files = {}

            @lru_cache(maxsize=2)
            def fetch(filename: str, offset: int, length: int) -> tuple:
                if filename not in open_files:
                    if len(open_files) >= _MAX_OPEN_FILES:
                        stack.close()
                        open_files.clear()
                    open_files[filename] = stack.enter_context(folder.open(filename))
                return _parse_record(open_files[filename].read_at(length, offset))

            records, batch_bytes = [], 0
            for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
                records.append(_resolve_capture(capture, fetch))
                batch_bytes += len(records[-1]["payload"] or b"") + capture["length"]
                if batch_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    partitioned_df = captures.repartition(
        "filename", F.floor(F.col("offset") / READ_SPAN)
    )
    return partitioned_df.sortWithinPartitions("filename", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def read_urls(urls: DataFrame, path: str) -> DataFrame:
    """Read the records whose URL key matches any ``url`` in ``urls``, returning each only once."""
    return read_records(lookup_captures_by_url(urls, f"{path}/index"), path)


def read_domains(domains: DataFrame, path: str) -> DataFrame:
    """Read the records for each ``domain`` in ``domains``, including subdomains."""
    return read_records(lookup_captures_by_domain(domains, f"{path}/index"), path)
