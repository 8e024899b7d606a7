"""A latent semantic index of benchmark passages, used to find similar corpus passages.

Each passage is a TF-IDF vector of word unigrams and bigrams. Corpus and benchmark passages form one
sparse matrix, whose top right singular vectors are computed by randomised SVD (Halko, Martinsson
and Tropp, 2011) with one Spark job per matrix product.

Only benchmark terms can contribute to cosine similarity with the benchmark, so only they get
columns. Other terms just increase a corpus passage's norm: its similarity is the latent cosine
times its *coverage*, the fraction of its norm captured by the columns. Coverage is an upper bound
on similarity, so passages below the threshold are pruned. This skips the matrix operations for most
of the corpus without losing any matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.llm.arrays import (
    to_list_array,
    counts_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_to_bucket,
)
from flaresight.llm.frames import map_slices, aggregate_array
from flaresight.llm.spans import LETTERS_AND_DIGITS, Spans
from flaresight.sources.scratch import materialize, scratch_scope

# Every corpus passage within a copied item starts at most one word away from a benchmark passage.
PASSAGE_WORDS = 12
CORPUS_STRIDE = 6
BENCHMARK_STRIDE = 3
WORD_TABLE_BITS = 20
# Terms beyond this limit share columns, which bounds the size of the singular vectors.
MAX_COLUMNS = 2**16
OVERSAMPLING, POWER_ITERATIONS = 8, 1
PASSAGES_PER_TASK = 100_000

# Limits the number of cosine similarities held in memory at once.
_SCORE_BATCH_SIZE = 2**22


def extract_normalized_words(texts: pa.Array) -> Spans:
    """Split texts into lower-case alphanumeric words, so matching ignores case and punctuation."""
    return Spans.of_texts(pc.utf8_lower(texts)).words(LETTERS_AND_DIGITS)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each word hash bucket's IDF as the smoothed log ratio of passages to occurrences."""

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        buckets = hash_to_bucket(
            extract_normalized_words(batch["text"]).hashes, WORD_TABLE_BITS
        )
        np.add.at(counts, buckets, np.uint32(1))

    word_counts = aggregate_array(
        texts, accumulate_counts, (2**WORD_TABLE_BITS,), np.uint32
    )
    return np.log1p((word_counts.sum() / PASSAGE_WORDS + 1) / (word_counts + 1)).astype(
        np.float32
    )


def _extract_weighted_terms(
    words: Spans, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and IDF weights of unigrams and bigrams, interleaved in text order.

    Bigram IDF assumes that words are independent and is capped at the IDF of an unseen word.
    """
    hashes = np.empty((len(words), 2), np.uint64)
    weights = np.empty((len(words), 2), np.float32)
    hashes[:, 0], hashes[:, 1] = words.hashes, words.hashes * 3 + np.roll(
        words.hashes, -1
    )
    weights[:, 0] = unigram_idf = idf[hash_to_bucket(words.hashes, WORD_TABLE_BITS)]
    bigram_idf = (
        unigram_idf + np.roll(unigram_idf, -1) + np.float32(np.log(PASSAGE_WORDS))
    )
    weights[:, 1] = np.minimum(bigram_idf, idf.max())
    return hashes.ravel(), weights.ravel()


@dataclass(frozen=True)
class Passages:
    """Each passage's text index, word offset, coverage and term IDs (-1 for unknown or padding)."""

    owners: np.ndarray
    starts: np.ndarray
    coverage: np.ndarray
    terms: np.ndarray


@dataclass(frozen=True)
class TermSpace:
    """The ``hashes`` and ``weights`` of the benchmark's terms, and the ``idf`` of all words."""

    idf: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: Spans, idf: np.ndarray) -> "TermSpace":
        """Build a term space from ``words``, sorted by term hash. Term -1 has zero weight."""
        hashes, weights = _extract_weighted_terms(words, idf)
        boundary_idx = 2 * words.offsets[1:][words.counts > 0] - 1
        hashes, first_idx = np.unique(
            np.delete(hashes, boundary_idx), return_index=True
        )
        return cls(
            idf,
            hashes,
            np.append(np.delete(weights, boundary_idx)[first_idx], np.float32(0)),
        )

    @property
    def columns(self) -> int:
        """Number of columns in the passage-term matrix."""
        return min(len(self.hashes), MAX_COLUMNS)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def passages(self, words: Spans, stride: int, min_coverage: float) -> Passages:
        """Slide a window over each entire text and keep the passages that meet ``min_coverage``."""
        last_starts = np.maximum(words.counts - PASSAGE_WORDS, 0)
        counts = (words.counts > 0) - (-last_starts // stride)
        text_idx = counts_to_segment_ids(counts)
        starts = np.minimum(stride * concat_ranges(0, counts), last_starts[text_idx])
        offsets = 2 * (words.offsets[text_idx] + starts)
        sizes = 2 * np.minimum(words.counts, PASSAGE_WORDS)[text_idx] - 1

        hashes, weights = _extract_weighted_terms(words, self.idf)
        terms = self._index.get_indexer(hashes)
        known, total = (
            np.cumulative_sum(np.square(values), dtype=np.float64, include_initial=True)
            for values in (weights * (terms >= 0), weights)
        )
        coverage_sq = (known[offsets + sizes] - known[offsets]) / (
            total[offsets + sizes] - total[offsets]
        )
        selected = np.flatnonzero(coverage_sq >= min_coverage**2)
        slots = np.arange(2 * PASSAGE_WORDS - 1)
        terms = terms.take(offsets[selected, None] + slots, mode="clip")
        terms = np.where(slots < sizes[selected, None], terms, -1).astype(np.int32)
        return Passages(
            text_idx[selected], starts[selected], np.sqrt(coverage_sq[selected]), terms
        )

    def _entries(self, terms: np.ndarray) -> np.ndarray:
        """Return each passage's L2-normalised matrix entries. Repeated terms are additive."""
        entries = self.weights[terms]
        term_freqs = (terms[:, :, None] == terms[:, None, :]).sum(
            axis=2, dtype=np.float32
        )
        return entries / np.sqrt(
            (term_freqs * entries**2).sum(axis=1, keepdims=True)
        ).clip(1e-9)

    def times(self, terms: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Multiply the sparse passage rows by a dense matrix."""
        product = np.empty((len(terms), matrix.shape[1]), np.float32)
        entries = self._entries(terms)
        for rows in (slice(start, start + 256) for start in range(0, len(terms), 256)):
            product[rows] = (
                entries[rows, None, :] @ matrix[terms[rows] % self.columns]
            )[:, 0]
        return product

    def add_gram_product(
        self, basis: np.ndarray, acc: np.ndarray, batch: pa.RecordBatch
    ) -> None:
        """Add ``A.T @ (weight * (A @ basis))`` to ``acc`` for a batch ``A`` of matrix rows."""
        terms = batch["terms"].flatten().to_numpy().reshape(len(batch), -1)
        projected = self.times(terms, basis) * batch["weight"].to_numpy()[:, None]
        passages, slots = np.nonzero(terms >= 0)
        columns = (terms[passages, slots] % self.columns).astype(np.uint16)
        order = np.argsort(columns, kind="stable")
        passages, entries = (
            passages[order],
            self._entries(terms)[passages, slots][order],
        )
        offsets = run_offsets(columns[order]).tolist()
        for column, start, end in zip(
            columns[order[offsets[:-1]]].tolist(), offsets, offsets[1:]
        ):
            acc[column] += entries[start:end] @ projected[passages[start:end]]


def _build_matrix_rows(
    texts: DataFrame, space: TermSpace, stride: int, min_coverage: float
) -> DataFrame:
    """Materialise the passages of ``texts`` as matrix rows with uniform weights that sum to one."""

    def extract_passages(batch: pa.RecordBatch) -> list:
        terms = space.passages(
            extract_normalized_words(batch["text"]), stride, min_coverage
        ).terms
        return [
            to_list_array(terms.ravel(), np.arange(len(terms) + 1) * terms.shape[1])
        ]

    rows_df = materialize(map_slices(texts, extract_passages, "terms array<int>"))
    n_rows = max(rows_df.count(), 1)
    # Each task emits a full dense product, so coalesce to amortise that cost over enough rows.
    rows_df = rows_df.coalesce(n_rows // PASSAGES_PER_TASK + 1)
    return rows_df.withColumn("weight", F.lit(1 / n_rows).cast("float"))


def compute_right_singular_vectors(
    rows_df: DataFrame, space: TermSpace, rank: int, seed: int
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors of the weighted passage matrix as columns."""
    width = min(rank + OVERSAMPLING, space.columns)
    product = np.random.default_rng(seed).standard_normal((space.columns, width))
    for _ in range(POWER_ITERATIONS + 2):
        basis = np.linalg.qr(product.astype(np.float32))[0]
        add_batch = partial(space.add_gram_product, basis)
        product = aggregate_array(
            rows_df, add_batch, basis.shape, np.float32, cut=partial(filter, len)
        )
    _, rotation = np.linalg.eigh(basis.T @ product)
    return (basis @ rotation[:, ::-1][:, :rank]).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)


@dataclass(frozen=True)
class LatentIndex:
    """Benchmark ``passages`` embedded as unit ``vectors`` in the latent space of the SVD ``basis``."""

    space: TermSpace
    basis: np.ndarray
    passages: Passages
    vectors: np.ndarray
    min_similarity: float

    def search(self, words: Spans) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield match arrays: text index, item index, item's implied word offset, similarity."""
        candidates = self.space.passages(words, CORPUS_STRIDE, self.min_similarity)
        batch_size = _SCORE_BATCH_SIZE // max(len(self.vectors), 1024) + 1
        for offset in range(0, len(candidates.owners), batch_size):
            batch = slice(offset, offset + batch_size)
            latent = _l2_normalize(
                self.space.times(candidates.terms[batch], self.basis)
            )
            scores = (
                latent * candidates.coverage[batch, None].astype(np.float32)
            ) @ self.vectors.T
            rows, hits = np.divmod(
                np.flatnonzero(scores >= self.min_similarity), scores.shape[1]
            )
            starts = candidates.starts[offset + rows] - self.passages.starts[hits]
            yield candidates.owners[offset + rows], self.passages.owners[
                hits
            ], starts, scores[rows, hits]


def build_latent_index(
    corpus: DataFrame,
    items: pa.Array,
    idf: np.ndarray,
    rank: int,
    min_similarity: float,
    seed: int,
) -> LatentIndex:
    """Index the benchmark ``items``, giving them the same total weight as ``corpus`` in the SVD."""
    words = extract_normalized_words(items)
    space = TermSpace.of(words, idf)
    benchmark_df = corpus.sparkSession.createDataFrame(pa.table({"text": items}))
    with scratch_scope(corpus.sparkSession):
        rows_df = _build_matrix_rows(corpus, space, CORPUS_STRIDE, min_similarity)
        rows_df = rows_df.union(
            _build_matrix_rows(benchmark_df, space, BENCHMARK_STRIDE, 0)
        )
        basis = compute_right_singular_vectors(rows_df, space, rank, seed)
    passages = space.passages(words, BENCHMARK_STRIDE, 0)
    vectors = _l2_normalize(space.times(passages.terms, basis))
    return LatentIndex(space, basis, passages, vectors, min_similarity)
