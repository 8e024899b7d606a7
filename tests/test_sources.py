"""Test text file I/O, scratch storage, output publishing and the crawler (with mocked HTTP)."""

import gzip
import io
import math
import socket
import urllib.error
import urllib.request
import urllib.response
from email import message_from_string
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from flaresight.sources.folders import publish
from flaresight.sources.scratch import materialize, scratch_path, scratch_scope
from flaresight.sources.tables import local_table
from flaresight.sources.text import (
    scan_csv,
    scan_json_lines,
    scan_lines,
    sink_csv,
    sink_json_lines,
)
from flaresight.sources.web import FetchPolicy, fetch_pages, http_get
from tests.compare import assert_same_rows, column

UNTHROTTLED_POLICY = FetchPolicy(
    requests_per_second=math.inf, attempts=2, backoff_seconds=0.0
)


def test_line_ids_follow_file_order_across_input_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 50 else "" for i in range(3_000)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:2_000]))
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[2_000:]).encode())
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        indexed_rows = (
            scan_lines(spark, str(tmp_path)).select("line_id", "line").collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(indexed_rows) == list(enumerate(lines, start=1))


@pytest.mark.parametrize(
    "sink, scan", [(sink_json_lines, scan_json_lines), (sink_csv, scan_csv)]
)
def test_text_formats_round_trip(spark, output, sink, scan):
    df = local_table(
        spark, [(2**63 - 1, "a, é"), (None, None)], "n bigint, text string"
    )
    sink(df, output)
    assert_same_rows(scan(spark, output, df.schema), df)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        sink(df, output)


def test_publish_rejects_existing_unpublished_directory(spark, tmp_path):
    (tmp_path / "step").mkdir()
    with pytest.raises(FileExistsError, match="not a finished output"):
        publish(spark, str(tmp_path / "step"), spark.range(1).write.parquet)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_scope_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_invalid_url_is_not_retried(spark, tmp_path):
    def fake_http_get(url: str, timeout: float) -> tuple[int, str]:
        with (tmp_path / "requests.log").open("a") as log:
            log.write(url)
        raise ValueError(url)

    pages_df = fetch_pages(
        local_table(spark, [("junk",)], "url string"), UNTHROTTLED_POLICY, fake_http_get
    )
    assert pages_df.select("url", "http_status", "html").collect() == [
        ("junk", None, None)
    ]
    assert (tmp_path / "requests.log").read_text() == "junk"


def test_rate_limit_applies_across_all_tasks(spark):
    count = 10 * spark.sparkContext.defaultParallelism
    urls_df = spark.range(count).selectExpr("string(id) AS url")
    policy = FetchPolicy(requests_per_second=count / 2, connections_per_task=1)
    times = column(
        fetch_pages(urls_df, policy, lambda url, timeout: (200, url)), "fetched_at"
    )
    assert (times[-1] - times[0]).total_seconds() > 1.5


def test_http_get_returns_error_responses_and_rejects_non_http_schemes(monkeypatch):
    def raise_not_found(request, timeout):
        headers = message_from_string("Content-Type: text/html; charset=latin-1")
        raise urllib.error.HTTPError(
            request.full_url, 404, "", headers, io.BytesIO(b"caf\xe9")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    assert http_get("https://photos.example.com/1", 1.0) == (404, "café")
    with pytest.raises(ValueError, match="Not a web address"):
        http_get("file:///notes.txt", 1.0)
