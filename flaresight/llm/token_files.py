"""Read and write token ids as flat unsigned integer files that a training loader can memory-map.

The output folder contains a ``manifest`` table and three little-endian files per shard:

- ``.tokens``: the concatenated token ids, as uint16 if the vocabulary fits, otherwise uint32;
- ``.offsets``: the start offset of each document, followed by the total token count, as uint64;
- ``.doc_ids``: the document ids, as int64. Null ids sort last and are omitted from this file.

Shards are range-partitioned by ``doc_id`` and written in parallel. The manifest records each
shard's global offsets, ``doc_base`` and ``token_base``, as prefix sums of the shard sizes. It is
written last, so a folder without a manifest is incomplete.
"""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flaresight.llm.arrays import to_list_array, counts_to_offsets, run_offsets
from flaresight.llm.files import SharedFolder
from flaresight.llm.frames import (
    Batches,
    select_id_and_text,
    release_memory,
    releasing,
    slices,
)
from flaresight.llm.spans import Spans, byte_class
from flaresight.sources.tables import as_arrow_schema, local_table, write_table

MANIFEST_SCHEMA = "shard string, dtype string, n_docs bigint, n_tokens bigint, doc_base bigint, token_base bigint"
# Limits on entry count and word length for the per-task token cache (about 30 MB).
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 40
TOKENS_PER_BATCH = 2**21

_WHITESPACE_CHARS = " \t\r\n"
_WORDS_PER_CALL = 200


def _splits_at_white_space(config: dict) -> bool:
    """Check whether encoding word by word, with leading whitespace, matches whole-text encoding."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in config["model"]["vocab"]) >= 256
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


class _WordTokenCache:
    """Cache of packed token ids by word, using flat arrays for far less memory than a dict."""

    def __init__(self) -> None:
        self.words = pa.array([""])
        self.ids = pa.array([b""], pa.large_binary())
        self.hashes = Spans.of_texts(self.words).hashes
        self.places = np.zeros(1, np.int32)

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's cache index, or -1. Compares text to rule out hash collisions."""
        order = np.argsort(hashes)
        indices = np.empty(len(words), np.int32)
        indices[order] = self.places.take(
            self.hashes.searchsorted(hashes[order]), mode="clip"
        )
        is_cached = pc.equal(self.words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_cached, indices, -1)

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Cache the new words that are within the length limit, unless the cache is full."""
        if len(self.words) > REMEMBERED_WORDS:
            return
        eligible = np.flatnonzero(pc.utf8_length(words).to_numpy() <= REMEMBERED_LENGTH)
        eligible = eligible[np.argsort(hashes[eligible])]
        insert_at = self.hashes.searchsorted(hashes[eligible])
        self.hashes = np.insert(self.hashes, insert_at, hashes[eligible])
        self.places = np.insert(
            self.places, insert_at, len(self.words) + np.arange(len(eligible))
        )
        self.words = pa.concat_arrays(
            [self.words, words.take(eligible).cast(pa.string())]
        )
        self.ids = pa.concat_arrays([self.ids, ids.take(eligible)])
        release_memory()


class TextEncoder:
    """Encoder that matches ``Tokenizer.encode`` exactly but caches the ids of repeated words.

    Byte-level BPE never merges a word with its trailing whitespace, so texts can safely be split
    there. Other tokenizer types encode each text whole.
    """

    def __init__(self, tokenizer_json: str, dtype: str, by_word: bool):
        self.dtype, self.by_word = dtype, by_word
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.known = _WordTokenCache()

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )
        return ids, counts_to_offsets([len(encoding) for encoding in encodings])

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks, recovering word offsets from token byte lengths."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._encode_each(
            ["".join(words[i : i + _WORDS_PER_CALL]) for i in starts]
        )
        word_offsets = counts_to_offsets(
            pc.binary_length(pa.array(words, pa.large_string())).to_numpy()
        )
        return ids, np.searchsorted(
            counts_to_offsets(self.token_bytes[ids]), word_offsets
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        packed = [b""] * len(words)
        joinable = []
        standalone = []
        for i, word in enumerate(words):
            (
                joinable
                if word[0] in _WHITESPACE_CHARS and not word[-1].isspace()
                else standalone
            ).append(i)
        for indices, encode in (
            (joinable, self._encode_joined),
            (standalone, self._encode_each),
        ):
            ids, offsets = encode([words[i] for i in indices])
            id_bytes = ids.tobytes()
            byte_offsets = (offsets * ids.itemsize).tolist()
            for i, start, end in zip(indices, byte_offsets, byte_offsets[1:]):
                packed[i] = id_bytes[start:end]
        return pa.array(packed, pa.large_binary())

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct ``words``, encoding only the cache misses."""
        hashes = Spans.of_texts(words).hashes
        cache_indices = self.known.find(words, hashes)
        hits = np.flatnonzero(cache_indices >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        encoded = self._encode_words(words.take(misses).to_pylist())
        self.known.add(words.take(misses), hashes[misses], encoded)
        combined = pa.concat_arrays([self.known.ids.take(cache_indices[hits]), encoded])
        return combined.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = texts.fill_null("")
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        words, text_offsets = _split_before_white_space(texts)
        dict_encoded = words.dictionary_encode()
        packed = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = (
            counts_to_offsets(pc.binary_length(packed).to_numpy())
            // np.dtype(self.dtype).itemsize
        )
        return (
            np.frombuffer(packed.buffers()[2], self.dtype, offsets[-1]),
            offsets[text_offsets],
        )


def _split_before_white_space(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends. Return the segments and the offsets that delimit each text."""
    utf8_texts = texts.cast(pa.large_binary()).to_pylist()
    raw = b"".join([b"   ", *utf8_texts, b" "])
    text_offsets = 3 + counts_to_offsets([len(text) for text in utf8_texts])
    data = np.frombuffer(raw, np.uint8)
    is_boundary = np.frombuffer(
        raw.translate(byte_class(_WHITESPACE_CHARS.encode())), bool
    ).copy()
    # Never split after a character that could be whitespace, judging by its UTF-8 lead byte.
    is_boundary[3:] &= (
        (data[2:-1] > 0x20) & (data[1:-2] != 0xC2) & (data[:-3] - np.uint8(0xE1) > 2)
    )
    is_boundary[:3], is_boundary[text_offsets] = False, True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(raw)]
    segments = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return segments, np.searchsorted(boundaries, text_offsets)


def _write_shard(
    batches: Batches,
    folder: SharedFolder,
    shard: str,
    encoder: TextEncoder,
    end_id: int,
) -> tuple[int, int]:
    """Write the three files of a shard and return its document and token counts."""
    n_docs = n_tokens = 0
    with (
        folder.create(f"{shard}.tokens") as token_file,
        folder.create(f"{shard}.offsets") as offset_file,
        folder.create(f"{shard}.doc_ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            end_offsets = n_tokens + offsets[1:] + np.arange(1, len(offsets))
            token_file.write(np.insert(ids, offsets[1:], end_id))
            offset_file.write(end_offsets.astype("<u8"))
            id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), int(end_offsets[-1])
    return n_docs, n_tokens


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Tokenize documents into a new folder in ascending id order and return the manifest.

    ``tokenizer_file`` is a JSON file from the ``tokenizers`` library. No special tokens are added
    except ``end_id`` after each document. ``shard_bytes`` is the target input text size per shard.

    A null or empty text produces only ``end_id``. Duplicate rows are preserved. Rows with the same
    id are ordered by text hash, and null ids sort last. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    by_word = _splits_at_white_space(json.loads(tokenizer_json))
    folder = SharedFolder.new(spark, path)

    @releasing
    def write_partition(batches: Batches) -> Batches:
        # Each task has one core, and every extra tokenizer thread would keep its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = slices(batches)
        if (first := next(chunks, None)) is not None:
            shard = f"shard-{TaskContext.get().partitionId():08d}"
            encoder = TextEncoder(tokenizer_json, dtype, by_word)
            n_docs, n_tokens = _write_shard(
                chain([first], chunks), folder, shard, encoder, end_id
            )
            yield pa.record_batch(
                {"shard": [shard], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    text_df = select_id_and_text(docs)
    text_bytes = text_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_count = max(spark.sparkContext.defaultParallelism, text_bytes // shard_bytes)
    # The source partition id acts as a salt, so heavily duplicated rows can span several shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    sorted_df = (
        text_df.withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(shard_count, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    stats_df = sorted_df.mapInArrow(
        write_partition, "shard string, n_docs bigint, n_tokens bigint"
    )
    shards = sorted(stats_df.collect())
    doc_bases = counts_to_offsets([shard.n_docs for shard in shards]).tolist()
    token_bases = counts_to_offsets([shard.n_tokens for shard in shards]).tolist()
    manifest = [
        (name, dtype, n_docs, n_tokens, doc_base, token_base)
        for (name, n_docs, n_tokens), doc_base, token_base in zip(
            shards, doc_bases, token_bases
        )
    ]
    return write_table(
        local_table(spark, manifest, MANIFEST_SCHEMA), f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values.
    """
    folder = SharedFolder.at(spark, path)
    ids_type = "binary" if packed else "array<bigint>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    arrow_schema = as_arrow_schema(schema)

    def read_shard(shard: str, dtype: str, token_base: int) -> Batches:
        tokens = np.frombuffer(folder.map(f"{shard}.tokens"), dtype)
        offsets = np.frombuffer(folder.map(f"{shard}.offsets"), "<u8").astype(np.int64)
        stored_ids = pa.array(np.frombuffer(folder.map(f"{shard}.doc_ids"), "<i8"))
        doc_ids = pa.concat_arrays(
            [stored_ids, pa.nulls(len(offsets) - 1 - len(stored_ids), stored_ids.type)]
        )
        batch_offsets = run_offsets(offsets[:-1] // TOKENS_PER_BATCH)
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            bounds = offsets[start : end + 1]
            if packed:
                ids = [
                    tokens[a:b].astype("<u4").tobytes()
                    for a, b in zip(bounds, bounds[1:])
                ]
            else:
                ids = to_list_array(
                    tokens[bounds[0] : bounds[-1]].astype(np.int64), bounds - bounds[0]
                )
            columns = [
                doc_ids[start:end],
                token_base + bounds[:-1],
                np.diff(bounds),
                ids,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    @releasing
    def read_shards(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from read_shard(**shard)

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    shards = manifest.select("shard", "dtype", "token_base")
    return shards.repartition(max(1, manifest.count())).mapInArrow(read_shards, schema)
