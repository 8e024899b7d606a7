"""Remove substrings that occur earlier in the corpus, using fixed-block anchors to find them.

Each text is split into non-overlapping blocks of half a window, so any duplicate window contains a
complete block of its earlier occurrence.

1. *Probe.* The blocks form the index, and every block-length n-gram probes it. Both are sent as
   four-byte fingerprints, which is the only data shuffled for text without duplicates.
2. *Extend.* Each matching n-gram and block is extended word by word, left and right, into the
   surrounding windows. An extension is a duplicate if an earlier one has the same words. Extensions
   are grouped by content, which compares a hit with all its matches without generating pairs.
3. *Cut.* Overlapping duplicate extensions are merged into maximal repeats and removed.

Texts are stored once, in compressed packs of a few megabytes. Each pack resolves its own duplicates
before each shuffle, so even a passage found in a third of all documents is sent only once per pack.
The number of buckets scales with the corpus and the bucket id adds bits to every fingerprint, so a
window's collision probability stays at about 1e-13 for any corpus size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.llm.arrays import (
    to_list_array,
    coverage_mask,
    concat_ranges,
    run_offsets,
    run_start_mask,
    segment_sums,
)
from flaresight.llm.frames import select_id_and_text, map_slices, slices
from flaresight.llm.packed_shuffle import PACKED_SCHEMA, PackedShuffle, unpack_records
from flaresight.llm.spans import Spans
from flaresight.operators.ordering import get_num_ranges
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import as_arrow_schema

RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint,"
    " repeats array<struct<start: bigint, length: bigint>>"
)
WORDS_PER_BUCKET = 2_000_000

# Flags in the two low bits of a probe. The other 30 bits hold its fingerprint within the bucket.
_IS_BLOCK, _SEEN_TWICE = 1, 2
# Records shuffled between packs and buckets: messages (probe, hit or repeat start) and extensions.
_MESSAGE_DTYPE = np.dtype([("to", "i8"), ("sender", "i8"), ("value", "u4")])
_EXTENSION_DTYPE = np.dtype(
    [
        *_MESSAGE_DTYPE.descr,
        ("words", "u8"),
        ("doc_id", "i8"),
        ("text_hash", "i4"),
        ("settled", "?"),
    ]
)


def _build_records(dtype: np.dtype, **fields) -> np.ndarray:
    records = np.zeros(len(fields["to"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _pack_documents(docs: pa.RecordBatch) -> list:
    """Serialize documents in corpus order and return the compressed blob and total word count."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
        writer.write_batch(
            docs.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        )
    return [[sink.getvalue().to_pybytes()], [len(Spans.of_texts(docs["text"]).words())]]


def _unpack_documents(
    pack: pa.Table | pa.RecordBatch,
) -> tuple[pa.RecordBatch, Spans, Spans]:
    """Deserialize a pack row into its documents, text spans and word spans."""
    docs = pa.ipc.open_stream(pack["docs"][0].as_py()).read_next_batch()
    texts = Spans.of_texts(docs["text"])
    return docs, texts, texts.words()


@dataclass(frozen=True)
class _DedupSteps:
    """The per-pack and per-bucket steps of substring deduplication."""

    window: int
    buckets: int
    shuffle: PackedShuffle
    result_schema: pa.Schema

    @property
    def block(self) -> int:
        """The largest block size for which every window, at any alignment, has a full block."""
        return (self.window + 1) // 2

    def _anchors(self, words: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block-length n-gram's start, bucket-prefixed fingerprint and alignment flag."""
        counts = np.where(words.counts >= self.window, words.counts - self.block + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = words.window_hashes(starts, self.block)
        anchors = ((hashes >> 32) * self.buckets >> 32) << 30 | hashes & (2**30 - 1)
        return starts, anchors, concat_ranges(0, counts) % self.block == 0

    def probe(self, pack: pa.RecordBatch) -> list:
        """Emit the pack's distinct fingerprints, keyed by bucket."""
        _, anchors, is_block = self._anchors(_unpack_documents(pack)[2])
        flagged = np.sort(anchors << 2 | is_block)
        offsets = run_offsets(flagged >> 2)
        probes = flagged[offsets[1:] - 1] | (np.diff(offsets) > 1) * np.uint64(
            _SEEN_TWICE
        )
        sender = pack["pack"][0].as_py()
        messages = _build_records(
            _MESSAGE_DTYPE, to=probes >> 32, sender=sender, value=probes
        )
        return [
            column.combine_chunks()
            for column in self.shuffle.send(messages, sender).columns
        ]

    def find_hits(self, bucket: pa.Table) -> pa.Table:
        """Find repeated fingerprints that match a block and send them back to their packs."""
        probes = unpack_records(bucket, _MESSAGE_DTYPE)
        sender = bucket["address"][0].as_py()
        sorted_keys = np.sort(
            probes["value"].astype(np.int64) << 31 | np.arange(len(probes))
        )
        values = sorted_keys >> 31
        indices = sorted_keys & (2**31 - 1)
        offsets = run_offsets(values >> 2)
        flags = np.bitwise_or.reduceat(values, offsets[:-1])
        pack_counts = np.diff(offsets)
        is_hit = (flags & _IS_BLOCK > 0) & (
            (flags & _SEEN_TWICE > 0) | (pack_counts > 1)
        )
        hits = probes[indices[np.repeat(is_hit, pack_counts)]]
        messages = _build_records(
            _MESSAGE_DTYPE, to=hits["sender"], sender=sender, value=hits["value"] >> 2
        )
        return self.shuffle.send(messages, sender)

    def extend(self, pack: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit the candidate windows around the pack's hits, keyed by bucket."""
        docs, _, words = _unpack_documents(pack)
        hits = unpack_records(messages, _MESSAGE_DTYPE)
        sender = pack["pack"][0].as_py()
        hit_anchors = hits["sender"].astype(np.uint64) << 30 | hits["value"]
        starts, anchors, _ = self._anchors(words)
        hit_starts = starts[pd.Index(hit_anchors).get_indexer(anchors) >= 0]

        starts = words.window_starts(self.window)
        starts = starts[
            coverage_mask(len(words), hit_starts - self.block + 1, self.block)[starts]
        ]
        doc_indices = words.owners[starts]
        hashes = words.window_hashes(starts, self.window)
        # Duplicates within the pack need no comparison, so spread them evenly instead of by content.
        is_local_dup = pd.Series(hashes).duplicated().to_numpy()
        partition_hashes = words.window_hashes(starts, self.window, seed=1)
        extensions = _build_records(
            _EXTENSION_DTYPE,
            to=np.where(is_local_dup, starts.view(np.uint64), partition_hashes)
            % self.buckets,
            sender=sender,
            value=starts,
            words=np.where(is_local_dup, 0, hashes),
            doc_id=docs["doc_id"].fill_null(2**63 - 1).to_numpy()[doc_indices],
            text_hash=docs["text_hash"].to_numpy()[doc_indices],
            settled=is_local_dup,
        )
        return self.shuffle.send(extensions, sender)

    def find_repeats(self, bucket: pa.Table) -> pa.Table:
        """Find extensions that also occur earlier and send their positions back to their packs."""
        extensions = unpack_records(bucket, _EXTENSION_DTYPE)
        has_duplicate = pd.Series(extensions["words"]).duplicated(keep=False).to_numpy()
        extensions = extensions[has_duplicate | extensions["settled"]]
        order = np.lexsort(
            [extensions[name] for name in ("sender", "text_hash", "doc_id", "words")]
        )
        is_repeat = extensions["settled"][order] | ~run_start_mask(
            extensions["words"][order]
        )
        repeats = extensions[np.sort(order[is_repeat])]
        messages = _build_records(
            _MESSAGE_DTYPE, to=repeats["sender"], value=repeats["value"]
        )
        return self.shuffle.send(messages, bucket["address"][0].as_py())

    def cut(self, pack: pa.Table, messages: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from the pack's documents."""
        docs, texts, words = _unpack_documents(pack)
        starts = unpack_records(messages, _MESSAGE_DTYPE)["value"].astype(np.int64)
        is_removed = coverage_mask(len(words), starts, self.window)
        removed = np.flatnonzero(is_removed)
        runs = run_offsets(removed - np.arange(len(removed)), words.owners[removed])
        run_starts = removed[runs[:-1]]
        lengths = np.diff(runs)

        doc_indices = words.owners[run_starts]
        next_word_starts = np.append(words.starts, len(words.raw))[run_starts + lengths]
        ends = np.minimum(next_word_starts, texts.ends[doc_indices])
        deduped = texts.spliced(words.starts[run_starts], ends, [b""] * len(run_starts))
        spans = pa.StructArray.from_arrays(
            [run_starts - words.offsets[doc_indices], lengths], ["start", "length"]
        )
        spans = to_list_array(spans, np.searchsorted(run_starts, words.offsets))
        columns = [
            docs["doc_id"],
            deduped.strings(),
            words.counts,
            segment_sums(is_removed, words.offsets),
        ]
        return pa.table([*columns, spans], schema=self.result_schema)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, pack_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    An occurrence is earlier if it is in a document with a smaller id, or starts earlier in the same
    document. Windows are matched against the original input, not the deduplicated text. Each input
    row produces one row of :data:`RESULT_SCHEMA`: the remaining ``text``, with its whitespace
    preserved, and the maximal ``repeats`` as word positions.

    Null texts become empty strings, and texts shorter than a window are unchanged. Null ids sort
    last. Rows with the same id are ordered by text hash, and if both are equal, one row is treated
    as the first. Other columns are dropped. ``pack_bytes`` only controls the batch size.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    hashed_docs = select_id_and_text(docs).withColumn("text_hash", F.hash("text"))
    split_into_packs = partial(slices, size=pack_bytes)
    packed = map_slices(
        hashed_docs, _pack_documents, "docs binary, n_words bigint", split_into_packs
    )
    materialized = materialize(
        packed.withColumn("pack", F.monotonically_increasing_id())
    )
    n_packs, n_words = (
        materialized.agg(F.count("*"), F.sum("n_words")).fillna(0).first()
    )
    n_buckets = max(get_num_ranges(docs), n_words // WORDS_PER_BUCKET)
    shuffle = PackedShuffle(max(n_buckets, n_packs))
    steps = _DedupSteps(window, n_buckets, shuffle, as_arrow_schema(RESULT_SCHEMA))

    def select_packs() -> DataFrame:
        return materialized.select(
            F.col("pack").alias("pack"), F.col("docs").alias("docs")
        )

    def map_buckets(records: DataFrame, dtype: np.dtype, step: Callable) -> DataFrame:
        by_bucket = shuffle.deliver(records, dtype).groupBy("address")
        return by_bucket.applyInArrow(lambda bucket: step(bucket), PACKED_SCHEMA)

    def map_packs(records: DataFrame, step: Callable, schema: str) -> DataFrame:
        cogrouped = (
            select_packs()
            .groupBy("pack")
            .cogroup(shuffle.deliver(records, _MESSAGE_DTYPE).groupBy("address"))
        )
        return cogrouped.applyInArrow(
            lambda pack, messages: step(pack, messages), schema
        )

    probes = map_slices(
        select_packs(),
        steps.probe,
        PACKED_SCHEMA,
        partial(slices, column="docs", size=1),
    )
    extensions = map_packs(
        map_buckets(probes, _MESSAGE_DTYPE, steps.find_hits),
        steps.extend,
        PACKED_SCHEMA,
    )
    return map_packs(
        map_buckets(extensions, _EXTENSION_DTYPE, steps.find_repeats),
        steps.cut,
        RESULT_SCHEMA,
    )
