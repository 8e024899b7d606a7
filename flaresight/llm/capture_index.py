"""A two-level index that maps URLs to record locations in web archives.

Each capture is a CDXJ line: a key, a space and a JSON object. Keys start with the reversed host
labels, so a domain's captures are contiguous. The lines are sorted and split into gzip blocks, and
a sparse block index stores only the first and last key of each block. A lookup is a binary search
of the block index, one range read per matching block, and a binary search within the block.

The sorted lines are written in parallel as shards, each with its own block index. The ``shards``
table lists their key ranges and is written last.
"""

import gzip
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaresight.llm.arrays import counts_to_segment_ids, concat_ranges
from flaresight.llm.files import SharedFolder
from flaresight.llm.frames import Batches, map_slices
from flaresight.llm.url_filter import null_to_empty, url_host

RECORD_LOCATION_SCHEMA = (
    "page_id bigint, url string, record_type string, digest string,"
    " filename string, offset bigint, length bigint"
)
CAPTURE_SCHEMA = f"{RECORD_LOCATION_SCHEMA}, original struct<filename: string, offset: bigint, length: bigint>"
# Keys are truncated to this many characters to bound block index size. Lines keep the full URL.
MAX_KEY_LENGTH = 500

_SHARD_SCHEMA = "shard string, first binary, last binary"


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def _encode_key(text: Column) -> Column:
    return F.left(
        F.regexp_replace(text, r"[\x00-\x20]", "%20"), F.lit(MAX_KEY_LENGTH)
    ).cast("binary")


def url_key(url: Column) -> Column:
    """Build the SURT-style index key for a URL.

    ``https://Example.org/a?b#c`` becomes ``org,example)/a?b``. A URL with no host becomes ``)``.
    """
    path_and_query = F.regexp_extract(null_to_empty(url), "://[^/?#]*([^#]*)", 1)
    return _encode_key(
        F.concat(_reverse_host(url_host(url)), F.lit(")"), path_and_query)
    )


def _extract_key(line: bytes) -> bytes:
    return line[: line.index(b" ")]


def _write_shard(
    lines: Iterator[bytes], folder: SharedFolder, lines_per_block: int
) -> dict:
    """Write sorted lines as gzip blocks with a block index. Return the shard name and key range."""
    shard, block_index = uuid4().hex, []
    with folder.create(f"{shard}.cdxj.gz") as stream:
        while block := list(islice(lines, lines_per_block)):
            content = gzip.compress(b"\n".join([*block, b""]), compresslevel=6, mtime=0)
            block_index.append(
                (
                    _extract_key(block[0]),
                    _extract_key(block[-1]),
                    stream.tell(),
                    len(content),
                )
            )
            stream.write(content)
    with folder.create(f"{shard}.idx") as stream:
        stream.write(b"".join(b"%b %b %d %d\n" % entry for entry in block_index))
    return {
        "shard": [shard],
        "first": [block_index[0][0]],
        "last": [block_index[-1][1]],
    }


def write_capture_index(
    captures: DataFrame,
    path: str,
    lines_per_block: int = 3_000,
    lines_per_shard: int = 2_000_000,
) -> None:
    """Write an index of a materialized :data:`CAPTURE_SCHEMA` table to a new folder.

    Captures of a frequently fetched URL may span any number of blocks and shards.
    """
    spark = captures.sparkSession
    folder = SharedFolder.new(spark, path)

    def write_partition(batches: Batches) -> Batches:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        if (first := next(lines, None)) is not None:
            yield pa.record_batch(
                _write_shard(chain([first], lines), folder, lines_per_block)
            )

    fields = F.to_json(F.struct(*captures.columns))
    line = F.concat(url_key(F.col("url")), F.lit(b" "), fields.cast("binary"))
    shard_count = max(
        spark.sparkContext.defaultParallelism, captures.count() // lines_per_shard
    )
    lines = captures.select(line.alias("line")).repartitionByRange(shard_count, "line")
    shards = lines.sortWithinPartitions("line").mapInArrow(
        write_partition, _SHARD_SCHEMA
    )
    shards.write.parquet(f"{path}/shards")


def _search_shard(
    folder: SharedFolder, shard: str, key_ranges: Iterable[tuple]
) -> Iterator[bytes]:
    """Yield the shard's lines whose keys fall in each of the sorted ``[low, high)`` ranges."""
    entries = [
        entry.split(b" ")
        for entry in folder.map(f"{shard}.idx").to_pybytes().splitlines()
    ]
    first_keys, last_keys, offsets, lengths = zip(*entries)
    cached_block, lines = None, []
    with folder.open(f"{shard}.cdxj.gz") as file:
        for low, high in key_ranges:
            for block in range(
                bisect_left(last_keys, low), bisect_left(first_keys, high)
            ):
                if block != cached_block:
                    content = file.read_at(int(lengths[block]), int(offsets[block]))
                    cached_block, lines = block, gzip.decompress(content).splitlines()
                start, end = (
                    bisect_left(lines, bound, key=_extract_key) for bound in (low, high)
                )
                yield from lines[start:end]


def _lookup_key_ranges(bounds: DataFrame, path: str) -> DataFrame:
    """Return the captures whose keys fall in each distinct ``[low, high)`` range."""
    spark = bounds.sparkSession
    folder = SharedFolder.at(spark, path)
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").toArrow()
    shards = shards.sort_by([("first", "ascending"), ("last", "ascending")]).to_pydict()

    def route_to_shards(batch: pa.RecordBatch) -> list:
        starts = np.array(
            [bisect_left(shards["last"], low) for low in batch["low"].to_pylist()]
        )
        ends = np.array(
            [bisect_left(shards["first"], high) for high in batch["high"].to_pylist()]
        )
        names = pa.array(shards["shard"], pa.string()).take(
            concat_ranges(starts, ends - starts)
        )
        return [names, *batch.take(counts_to_segment_ids(ends - starts)).columns]

    def search_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            lines = _search_shard(folder, shard, map(itemgetter(1, 2), shard_rows))
            while chunk := list(islice(lines, 10_000)):
                yield pa.record_batch({"line": chunk})

    schema = "shard string, low binary, high binary"
    shard_ranges = map_slices(
        bounds.distinct(), route_to_shards, schema, partial(filter, len)
    )
    shard_ranges = shard_ranges.repartition("shard").sortWithinPartitions(
        "shard", "low"
    )
    lines = shard_ranges.mapInArrow(search_partition, "line binary").select(
        F.col("line").cast("string")
    )
    fields = F.from_json(F.substr("line", F.instr("line", " ") + 1), CAPTURE_SCHEMA)
    return lines.select(F.inline(F.array(fields)))


def lookup_captures_by_url(urls: DataFrame, path: str) -> DataFrame:
    """Return each capture whose key matches an input ``url`` once, ignoring the URL scheme."""
    lower_bounds = urls.select(url_key(F.col("url")).alias("low"))
    return _lookup_key_ranges(
        lower_bounds.withColumn("high", F.concat("low", F.lit(b" "))), path
    )


def lookup_captures_by_domain(domains: DataFrame, path: str) -> DataFrame:
    """Return the captures for each distinct input ``domain``, including its subdomains."""
    host = _reverse_host(url_host(F.concat(F.lit("://"), F.col("domain"))))
    prefixes = F.array(
        *(_encode_key(F.concat(host, F.lit(separator))) for separator in "),")
    )
    lower_bounds = domains.filter(F.isnotnull("domain")).select(
        F.explode(prefixes).alias("low")
    )
    return _lookup_key_ranges(
        lower_bounds.withColumn("high", F.concat("low", F.lit(b"\xff"))), path
    )
