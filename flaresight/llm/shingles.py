"""Per-batch steps of the Jaccard join: shingling, profiling, candidate pruning and verification."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flaresight.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
    segment_sums,
    hash_to_bucket,
)
from flaresight.llm.count_tree import Boxes, is_similar, self_join
from flaresight.llm.spans import Spans

# Shingle frequencies are aggregated into a table of 2 ** FREQUENCY_BITS hash buckets.
FREQUENCY_BITS = 21


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()


def compute_rarity_levels(frequencies: np.ndarray) -> np.ndarray:
    """Quantize bucket frequencies to 7-bit levels that order shingles from rare to common."""
    return np.minimum(5 * np.log2(1 + frequencies - frequencies.min()), 127).astype(
        np.uint8
    )


@dataclass(frozen=True)
class Shingling:
    """Builds sets of ``width``-word shingles and compares them against a Jaccard ``threshold``.

    Each set is summarized as a vector of shingle counts over ``groups`` hash buckets.
    """

    width: int
    threshold: Fraction
    groups: int

    def _all_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Spans.of_texts(pc.ascii_lower(texts)).words()
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        widths = np.repeat(np.minimum(words.counts, self.width), counts)
        return (
            words.window_hashes(concat_ranges(words.offsets[:-1], counts), widths),
            counts,
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        shingles, counts = self._all_shingles(texts)
        _sort_segments(shingles, counts_to_offsets(counts))
        is_first = run_start_mask(shingles, counts_to_segment_ids(counts))
        return shingles[is_first], counts_to_offsets(
            segment_sums(is_first, counts_to_offsets(counts))
        )

    def add_frequencies(self, frequencies: np.ndarray, docs: pa.RecordBatch) -> None:
        """Add the batch's shingle counts to ``frequencies`` in place."""
        buckets = hash_to_bucket(self._all_shingles(docs["text"])[0], FREQUENCY_BITS)
        np.add.at(frequencies, buckets, frequencies.dtype.type(1))

    def profile(self, rarity_levels: np.ndarray, docs: pa.RecordBatch) -> list:
        """Return each document's key, 128-bit set digest, set size, count vector and prefix.

        The prefix holds enough of the rarest shingles to guarantee that the prefixes of two
        similar sets overlap (prefix filtering).
        """
        shingles, offsets = self.sets(docs["text"])
        sizes = np.diff(offsets)
        digests = np.column_stack(
            [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
        )

        buckets = (
            counts_to_segment_ids(sizes) * self.groups
            + shingles.astype(np.uint32) % self.groups
        )
        counts = np.bincount(buckets, minlength=len(sizes) * self.groups).reshape(
            -1, self.groups
        )
        min_dtypes = map(np.min_scalar_type, counts.max(axis=1))
        vectors = [
            vector.astype(dtype).tobytes() for vector, dtype in zip(counts, min_dtypes)
        ]

        ranks = (
            rarity_levels[hash_to_bucket(shingles, FREQUENCY_BITS)].astype(np.int64)
            << 56
        )
        ranks |= hash_to_bucket(shingles, 56)
        _sort_segments(ranks, offsets)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        lengths = np.minimum(sizes - min_overlap + 1, sizes)
        prefixes = to_list_array(
            ranks[concat_ranges(offsets[:-1], lengths)], counts_to_offsets(lengths)
        )
        return [
            docs["doc_key"],
            [digest.tobytes() for digest in digests],
            sizes,
            vectors,
            prefixes,
        ]

    def bound(self, batch: pa.RecordBatch) -> list:
        """Index each tile in an R-tree and return candidate pairs with their Jaccard upper bound."""
        tile, node, size, reach, side, component = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("tile", "node", "size", "reach", "side", "component")
        )
        buffers = batch["point"].to_pylist()
        vectors = np.stack(
            [np.frombuffer(buf, f"u{len(buf) // self.groups}") for buf in buffers]
        )
        boxes = Boxes(tile, vectors, size, reach, np.column_stack([side, component]))
        left, right, overlap = self_join(boxes, self.threshold).T
        return [
            tile[left],
            node[left],
            node[right],
            overlap / (size[left] + size[right] - overlap),
        ]

    def verify(self, batch: pa.RecordBatch) -> list:
        """Return the candidate pairs that meet the threshold, with their exact Jaccard similarity.

        Each row's ``partners`` must be in the same batch.
        """
        shingles, offsets = self.sets(batch["text"])
        nodes = batch["node"].to_numpy()
        shingles_by_node = dict(zip(nodes.tolist(), np.split(shingles, offsets[1:-1])))
        left = nodes[pc.list_parent_indices(batch["partners"]).to_numpy()]
        right = batch["partners"].flatten().to_numpy()
        overlaps, sizes = np.zeros((2, len(left)), dtype=np.int64)
        for i, (left_node, right_node) in enumerate(zip(left.tolist(), right.tolist())):
            merged = np.concatenate(
                [shingles_by_node[left_node], shingles_by_node[right_node]]
            )
            merged.sort(kind="stable")
            overlaps[i], sizes[i] = np.count_nonzero(merged[1:] == merged[:-1]), len(
                merged
            )
        is_match = is_similar(overlaps, sizes, self.threshold)
        return [
            left[is_match],
            right[is_match],
            (overlaps / (sizes - overlaps))[is_match],
        ]
