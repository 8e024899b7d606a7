"""Allow or block URLs by host and path rules, looked up in a memory-mapped sorted digest array.

Blocklists have millions of entries. Storing them in files as sorted 64-bit xxhash digests avoids
per-task parsing and heap usage, lets tasks on a machine share one copy, and avoids shuffling URLs.

The index has one entry per rule, keyed by ``host + path``, and one per host listing the path
lengths of its rules. Lookups therefore probe only the path prefixes that could match a rule.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.llm.arrays import counts_to_segment_ids, concat_ranges
from flaresight.llm.files import SharedFolder
from flaresight.operators.projection import union_by_name
from flaresight.sources.tables import local_table

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

# Must match the seed of Spark's xxhash64, which computes the digests stored in the index.
_DIGEST_SEED = 42
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MANIFEST_SCHEMA = (
    "shard_count int, filled_shards array<int>, longest_host int, dropped_bits int"
)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def null_to_empty(text: Column) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def url_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return _lower_ascii(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlIndex:
    """Location and metadata of an index. Entries are sharded by ``digest % shard_count``."""

    folder: SharedFolder
    shard_count: int
    filled_shards: list[int]
    longest_host: int
    dropped_bits: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UrlIndex":
        """Load the index that :func:`build_url_index` wrote to ``path``."""
        manifest = (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest").first()
        )
        return cls(SharedFolder.at(spark, path), *manifest)


def _shard_file(shard: int) -> str:
    return f"digests-{shard:05d}.arrow"


def _entries(rules: DataFrame) -> DataFrame:
    """Build one entry per ``key``, with ``blocked`` for rules and ``path_lengths`` for hosts."""
    valid_df = rules.select(
        "action",
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).filter(F.col("action").isin(ALLOW, BLOCK) & F.col("host").rlike(r"\A[^/?#]+\z"))
    valid_df = valid_df.filter((F.col("path") == "") | F.col("path").startswith("/"))
    rule_entries = valid_df.select(
        F.concat("host", "path").alias("key"),
        (F.col("action") == BLOCK).alias("blocked"),
    )
    host_entries = valid_df.select(
        F.col("host").alias("key"), F.length("path").alias("length")
    )
    return (
        union_by_name(rule_entries, host_entries)
        .groupBy("key")
        .agg(
            F.max("blocked").alias("blocked"),
            F.collect_set("length").alias("path_lengths"),
        )
    )


def build_url_index(
    rules: DataFrame, path: str, rules_per_shard: int = 1_000_000, digest_bits: int = 64
) -> UrlIndex:
    """Write the index of ``rules`` (``action``, ``host``, ``path``) to a new folder.

    A null path is treated as empty and matches every path. Rules are deduplicated, and block takes
    precedence when a rule is both allowed and blocked. Rules with any other action are dropped, as
    are rules that can never match: those without a valid host, or whose path lacks a leading slash.
    Lowering ``digest_bits`` causes hash collisions, which slow lookups but never change results.
    """
    spark = rules.sparkSession
    folder = SharedFolder.new(spark, path)
    n_rules, max_host_length = rules.agg(F.count("*"), F.max(F.length("host"))).first()
    shard_count = n_rules // rules_per_shard + 1
    dropped_bits = 64 - digest_bits

    def write_shard(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        sorted_entries = (
            entries.drop_columns("shard").sort_by("digest").combine_chunks()
        )
        with (
            folder.create(_shard_file(key[0].as_py())) as stream,
            pa.ipc.new_file(stream, sorted_entries.schema) as writer,
        ):
            writer.write_table(sorted_entries)
        return entries.select(["shard"]).slice(0, 1)

    written_shards = (
        _entries(rules)
        .withColumn("digest", F.shiftright(F.xxhash64("key"), dropped_bits))
        .withColumn("shard", F.pmod("digest", F.lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(write_shard, "shard bigint")
    )
    filled_shards = sorted(row.shard for row in written_shards.collect())
    manifest = (shard_count, filled_shards, max_host_length or 0, dropped_bits)
    local_table(spark, [manifest], _MANIFEST_SCHEMA).write.parquet(f"{path}/manifest")
    return UrlIndex(folder, *manifest)


class _MappedIndex:
    """Per-task, memory-mapped view of a :class:`UrlIndex`."""

    def __init__(self, index: UrlIndex):
        self.index = index
        self.shards = {
            shard: pa.ipc.open_file(index.folder.map(_shard_file(shard))).get_batch(0)
            for shard in index.filled_shards
        }

    def probe(self, keys: list[str], column: str) -> Iterator[tuple[int, object]]:
        """Yield the position in ``keys`` and the stored ``column`` value for each key found."""
        hashes = (xxhash.xxh64_intdigest(key.encode(), _DIGEST_SEED) for key in keys)
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        digests >>= self.index.dropped_bits
        key_array = pa.array(keys, pa.string())
        shard_ids = digests % self.index.shard_count
        for shard, entries in self.shards.items():
            probes = np.flatnonzero(shard_ids == shard)
            shard_digests = entries["digest"].to_numpy()
            starts = np.searchsorted(shard_digests, digests[probes], "left")
            counts = np.searchsorted(shard_digests, digests[probes], "right") - starts
            probes = probes[counts_to_segment_ids(counts)]
            hits = entries.take(concat_ranges(starts, counts))
            is_match = pc.equal(hits["key"], key_array.take(probes)).to_numpy(
                zero_copy_only=False
            )
            yield from zip(
                probes[is_match].tolist(), hits[column].filter(is_match).to_pylist()
            )

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, except any longer than the longest rule host."""
        labels = host[-self.index.longest_host - 1 :].split(".")
        first_label = int(len(host) > self.index.longest_host)
        return [".".join(labels[start:]) for start in range(first_label, len(labels))]

    def best_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the longest matching ``rule`` and its ``blocked`` flag for each URL."""
        domains = [
            (h, domain)
            for h in hosts.unique().to_pylist()
            for domain in self._domains(h)
        ]
        probes_by_host = {}
        for i, lengths in self.probe([domain for _, domain in domains], "path_lengths"):
            host, domain = domains[i]
            probes_by_host.setdefault(host, []).extend(
                (domain, length) for length in lengths
            )

        rows = pc.indices_nonzero(pc.is_in(hosts, pa.array(probes_by_host, hosts.type)))
        urls = zip(
            rows.to_pylist(), hosts.take(rows).to_pylist(), paths.take(rows).to_pylist()
        )
        candidates = [
            (row, len(domain), domain + path[:length])
            for row, host, path in urls
            for domain, length in probes_by_host[host]
            if length <= len(path)
        ]
        matches = [
            (len(candidates[i][2]), *candidates[i], blocked)
            for i, blocked in self.probe([key for _, _, key in candidates], "blocked")
            if blocked is not None
        ]
        best_matches = [(None, None)] * len(hosts)
        for _, row, _, rule, blocked in sorted(matches):
            best_matches[row] = rule, blocked
        return pa.array(
            best_matches, pa.struct({"rule": pa.string(), "blocked": pa.bool_()})
        )


def apply_url_rules(
    df: DataFrame, index: UrlIndex, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest ``host + path`` takes precedence, with ties broken by the longer host. If no rule
    matches, as with a null URL or one without ``://``, ``rule`` is null and the verdict is
    ``default``. ``bare_hosts`` strips the userinfo, port and trailing dot from the host first.

    All rows are preserved, including duplicates. Existing columns with these names are overwritten.
    """

    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        mapped_index = _MappedIndex(index)
        for hosts, paths in batches:
            yield mapped_index.best_rules(hosts, paths)

    host = url_host(F.col("url"))
    if bare_hosts:
        host = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    match_rules_udf = F.arrow_udf(match_rules, "rule string, blocked boolean")
    blocked = F.col("rule.blocked")
    verdict = F.when(blocked, BLOCK).when(~blocked, ALLOW).otherwise(default)
    return (
        df.withColumns({"host": host, "path": url_path(F.col("url"))})
        .withColumn("rule", match_rules_udf("host", "path"))
        .withColumns({"rule": F.col("rule.rule"), "verdict": verdict})
    )
