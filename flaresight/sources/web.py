"""Distributed page downloads with a cluster-wide rate limit."""

import http.client
import math
import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.sources.tables import as_arrow_schema

# Takes a URL and a timeout in seconds, and returns the HTTP status code and response body.
Transport = Callable[[str, float], tuple[int, str]]

# HTTP status codes that indicate a transient failure.
RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
URLS_PER_BATCH = 256

_FETCH_SCHEMA = "url string, micros bigint, http_status int, html string, error string"


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit, timeout and retry settings. ``requests_per_second`` applies cluster-wide."""

    requests_per_second: float = 20.0
    connections_per_task: int = 4
    timeout_seconds: float = 20.0
    attempts: int = 3
    backoff_seconds: float = 1.0


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body. HTTP error statuses do not raise."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"Not a web address: {url!r}")
    request = urllib.request.Request(url, headers={"User-Agent": "flaresight"})
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return response.status, response.read().decode(charset, errors="replace")


class _Fetcher:
    """Per-task HTTP client, limited to one request per ``seconds_per_request`` per connection."""

    def __init__(
        self, policy: FetchPolicy, transport: Transport, seconds_per_request: float
    ):
        self.policy = policy
        self.transport = transport
        self.pause = seconds_per_request
        self.unknown_hosts: dict[str, dict] = {}

    def _request(self, url: str) -> tuple[dict, bool]:
        """Make one attempt and return the response or ``error``, and whether it is retryable."""
        next_request_at = time.monotonic() + self.pause
        host = ""
        try:
            host = urlsplit(url).netloc.lower()
            if host in self.unknown_hosts:
                return self.unknown_hosts[host], False
            status, html = self.transport(url, self.policy.timeout_seconds)
            outcome = {
                "http_status": status,
                "html": html,
            }, status in RETRYABLE_STATUSES
        except (ValueError, http.client.InvalidURL) as error:
            return {"error": f"unusable address: {error}"}, False
        except (OSError, LookupError, http.client.HTTPException) as error:
            if isinstance(getattr(error, "reason", error), socket.gaierror):
                self.unknown_hosts[host] = {"error": f"unknown host: {host}"}
                return self.unknown_hosts[host], False
            outcome = {"error": repr(error)}, not isinstance(error, LookupError)
        # Only requests that may have reached the server count towards the rate limit.
        time.sleep(max(0.0, next_request_at - time.monotonic()))
        return outcome

    def fetch(self, url: str) -> dict:
        """Fetch a URL, retrying transient failures with backoff, and return the last result."""
        result, is_retryable = self._request(url)
        for retry in range(self.policy.attempts - 1):
            if not is_retryable:
                break
            time.sleep(self.policy.backoff_seconds * 2**retry)
            result, is_retryable = self._request(url)
        return {"url": url, "micros": time.time_ns() // 1000, **result}


def fetch_pages(
    urls_df: DataFrame,
    policy: FetchPolicy = FetchPolicy(),
    transport: Transport = http_get,
) -> DataFrame:
    """Fetch each ``url`` into a ``post_pages`` row, with an ``error`` column for failures.

    Each task caches DNS failures and skips that host's URLs, leaving them for a later crawl.
    Every action on the result repeats the downloads, so write it to a table before using it.
    """
    # All connections start at once, so cap their number at the per-second request limit.
    parallelism = urls_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(
        min(parallelism, policy.requests_per_second / policy.connections_per_task)
    )
    seconds_per_request = (
        num_tasks * policy.connections_per_task / policy.requests_per_second
    )
    arrow_schema = as_arrow_schema(_FETCH_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetcher = _Fetcher(policy, transport, seconds_per_request)
        with ThreadPoolExecutor(policy.connections_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, URLS_PER_BATCH):
                    urls = batch["url"].slice(start, URLS_PER_BATCH).to_pylist()
                    results = list(pool.map(fetcher.fetch, urls))
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)

    partitioned_df = urls_df.select("url").repartition(num_tasks, "url")
    return partitioned_df.mapInArrow(fetch_partition, _FETCH_SCHEMA).select(
        F.xxhash64("url", "micros").alias("fetch_id"),
        "url",
        F.timestamp_micros("micros").alias("fetched_at"),
        "http_status",
        "html",
        "error",
    )
