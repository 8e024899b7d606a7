"""Detect documents that contain a benchmark item, verbatim or paraphrased.

``latent_index`` retrieves candidate positions for an item within a document. Each candidate is then
verified at word level, using its longest common subsequence (LCS) with the item, which tolerates
substitutions and insertions, and whether the item's answer appears nearby.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.llm.arrays import run_start_mask
from flaresight.llm.frames import DOC_KEY, doc_key, map_slices, exclude_documents
from flaresight.llm.latent_index import (
    PASSAGE_WORDS,
    LatentIndex,
    build_latent_index,
    compute_idf,
    extract_normalized_words,
)
from flaresight.llm.spans import Spans
from flaresight.operators.joins import broadcast_or_salted_join
from flaresight.operators.projection import union_by_name
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import local_table

LEAK_SCHEMA = (
    f"{DOC_KEY}, item_id bigint, start_word bigint, similarity double, lcs_share double,"
    " longest_run bigint, answer_found boolean"
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for retrieving a candidate passage and classifying it as a leak.

    The LCS with the item must have at least ``min_words`` words. It must also cover ``min_share``
    of the item, or ``min_share_with_answer`` if the answer is present. A contiguous match of
    ``min_run`` words waives the coverage requirement, to catch excerpts quoted from long items.
    """

    min_similarity: float = 0.45
    min_words: int = 8
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    min_run: int = 13

    def is_leak(
        self, lcs_length: int, item_length: int, longest_run: int, answer_found: bool
    ) -> bool:
        """Return whether a match with an LCS of ``lcs_length`` words meets the thresholds."""
        required_share = self.min_share_with_answer if answer_found else self.min_share
        meets_share = lcs_length >= required_share * item_length
        return lcs_length >= self.min_words and (
            meets_share or longest_run >= self.min_run
        )


class WordPattern:
    """A word sequence encoded as position bitmasks for bit-parallel matching."""

    def __init__(self, words: Sequence[int]):
        self.size, self.places = len(words), {}
        for position, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def common_subsequence(self, words: Sequence[int]) -> int:
        """Return the length of the longest common subsequence (Hyyrö, 2004)."""
        unmatched = full_mask = (1 << self.size) - 1
        for mask in filter(None, map(self.places.get, words)):
            matched = unmatched & mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return self.size - unmatched.bit_count()

    def longest_run(self, words: Sequence[int]) -> int:
        """Return the length of the longest contiguous match (longest common substring)."""
        longest, prev_mask, run_starts = 0, 0, {}
        for position, mask in enumerate(
            [*(self.places.get(word, 0) for word in words), 0]
        ):
            changed = prev_mask << 1 ^ mask
            while changed:
                bit = changed.bit_length() - 1
                changed ^= 1 << bit
                if mask >> bit & 1:
                    run_starts[position - bit] = position
                else:
                    longest = max(longest, position - run_starts.pop(position - bit))
            prev_mask = mask
        return longest


def _build_patterns(texts: pa.Array) -> list[WordPattern]:
    words = extract_normalized_words(texts)
    return [
        WordPattern(part.tolist())
        for part in np.split(words.hashes, words.offsets[1:-1])
    ]


@dataclass(frozen=True)
class _LeakFinder:
    """Searches batches of documents for one block of benchmark ``items``."""

    index: LatentIndex
    items: pa.RecordBatch
    rules: LeakThresholds

    @cached_property
    def _questions(self) -> list[WordPattern]:
        return _build_patterns(self.items["text"])

    @cached_property
    def _answers(self) -> list[WordPattern]:
        return _build_patterns(self.items["answer"])

    def _places(self, words: Spans) -> dict[tuple, tuple]:
        """Return the best ``(similarity, start)`` per document, item and position bucket.

        Each bucket spans about half the item's length.
        """
        bucket_widths = np.array([item.size // 2 + 1 for item in self._questions])
        candidates = {}
        for doc_indices, item_indices, starts, similarities in self.index.search(words):
            keys = np.array(
                [doc_indices, item_indices, starts // bucket_widths[item_indices]]
            )
            order = np.lexsort((-starts, -similarities, *keys))
            best = order[run_start_mask(*keys[:, order])]
            hits = zip(similarities[best].tolist(), starts[best].tolist())
            for key, hit in zip(map(tuple, keys[:, best].T.tolist()), hits):
                candidates[key] = max(hit, candidates.get(key, hit))
        return candidates

    def leaks(self, docs: pa.RecordBatch) -> list:
        """Return the best match per document and item as :data:`LEAK_SCHEMA` columns."""
        words = extract_normalized_words(docs["text"])
        best_leaks = {}
        for (doc_idx, item_idx, _), (similarity, start) in self._places(words).items():
            question = self._questions[item_idx]
            answer = self._answers[item_idx]
            doc_hashes = words.hashes[
                words.offsets[doc_idx] : words.offsets[doc_idx + 1]
            ]
            padding = question.size // 2 + PASSAGE_WORDS // 2
            window_start = max(start - padding, 0)
            window_end = start + question.size + padding
            window = doc_hashes[window_start:window_end].tolist()
            if (
                lcs_length := question.common_subsequence(window)
            ) < self.rules.min_words:
                continue
            run_length = question.longest_run(window)
            answer_window = doc_hashes[
                window_start : window_end + answer.size + PASSAGE_WORDS
            ].tolist()
            answer_found = 0 < answer.size == answer.longest_run(answer_window)
            if self.rules.is_leak(lcs_length, question.size, run_length, answer_found):
                leak = (
                    lcs_length / question.size,
                    run_length,
                    answer_found,
                    min(similarity, 1.0),
                    max(start, 0),
                )
                best_leaks[doc_idx, item_idx] = max(
                    leak, best_leaks.get((doc_idx, item_idx), leak)
                )
        doc_indices, item_indices = (
            np.array(list(best_leaks), dtype=np.int64).reshape(-1, 2).T
        )
        shares, run_lengths, answer_flags, similarities, starts = (
            zip(*best_leaks.values()) if best_leaks else [()] * 5
        )
        ids = docs["doc_key"].take(doc_indices), self.items["item_id"].take(
            item_indices
        )
        return [
            *ids,
            *map(list, (starts, similarities, shares, run_lengths, answer_flags)),
        ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds | None = None,
    rank: int = 128,
    block_bytes: int = 2**20,
    seed: int = 0,
) -> DataFrame:
    """Return one :data:`LEAK_SCHEMA` row per row of ``docs`` and benchmark item it contains.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. It is split into blocks of
    about ``block_bytes``. Each block is sent to every task and matched against all documents, so
    no document text is shuffled. Case and punctuation are ignored. Null or empty text on either
    side never matches, nor do items shorter than ``thresholds.min_words``. Items are deduplicated.
    """
    thresholds = thresholds or LeakThresholds()
    texts = docs.select(doc_key(), F.col("text").cast("string"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        F.col("text").cast("string"),
        answer.cast("string").alias("answer"),
    )
    items = items.filter(F.isnotnull("text")).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))).first()[0]
        or 0
    )
    block_count = total_bytes // block_bytes + 1

    idf = compute_idf(texts.select("text").union(items.select("text")))
    leak_dfs = [local_table(docs.sparkSession, [], LEAK_SCHEMA)]
    for block in range(block_count):
        block_items = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(block_count)) == block
        ).toArrow()
        for batch in block_items.sort_by("item_id").combine_chunks().to_batches():
            if len(extract_normalized_words(batch["text"])):
                index = build_latent_index(
                    texts.select("text"),
                    batch["text"],
                    idf,
                    rank,
                    thresholds.min_similarity,
                    seed,
                )
                finder = _LeakFinder(index, batch, thresholds)
                leak_dfs.append(
                    materialize(map_slices(texts, finder.leaks, LEAK_SCHEMA))
                )
    return union_by_name(*leak_dfs)


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and item with the highest LCS share.

    Clean rows have a null ``item_id`` and an ``lcs_share`` of 0. Ties go to the lowest item ID.
    """
    top_item = F.min_by("item_id", F.struct(-F.col("lcs_share"), "item_id")).alias(
        "item_id"
    )
    leaks_by_doc = leaks.groupBy("doc_key").agg(
        top_item, F.max("lcs_share").alias("lcs_share")
    )
    flagged = broadcast_or_salted_join(
        docs.select(doc_key()), leaks_by_doc, leaks.count(), ["doc_key"], "left"
    )
    return flagged.select(
        "doc_key.doc_id",
        F.isnotnull("lcs_share").alias("contaminated"),
        "item_id",
        F.coalesce("lcs_share", F.lit(0.0)).alias("lcs_share"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, thresholds: LeakThresholds | None = None
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` detects an item, leaving other rows unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, thresholds))
