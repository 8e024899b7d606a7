"""Self-join of packed R-trees over count vectors, generating candidate pairs of similar sets.

A set's tokens are hashed into buckets, and its vector holds the token count of each bucket. The
overlap of two sets is at most the sum of the element-wise minima of their vectors. The upper corner
of a bounding box bounds all its vectors, so one such sum can prune all pairs between two subtrees.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from flaresight.llm.arrays import counts_to_segment_ids, concat_ranges, run_offsets

FANOUT = 8
# Sentinel label for a set that may pair with any other, or a box whose sets have mixed labels.
NO_LABEL = -1
# Number of box pairs compared per batch, which bounds the memory usage of a join.
_PAIR_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class Boxes:
    """Bounding boxes for one level of several R-trees. Each leaf box is a single set.

    ``smallest`` is the minimum set size in a box, and ``reach`` is the maximum set size that any
    of its sets could match. Sets with the same value in any column of ``labels`` are never
    paired.
    """

    trees: np.ndarray
    corners: np.ndarray
    smallest: np.ndarray
    reach: np.ndarray
    labels: np.ndarray

    def parents(self) -> tuple["Boxes", np.ndarray]:
        """Build the parent level and return it with the offsets of each parent's children."""
        positions = concat_ranges(0, np.diff(run_offsets(self.trees)))
        offsets = run_offsets(self.trees, positions // FANOUT)
        starts = offsets[:-1]
        corners = self.corners[starts]
        for child in range(1, FANOUT):
            parent_idx = np.flatnonzero(np.diff(offsets) > child)
            corners[parent_idx] = np.maximum(
                corners[parent_idx], self.corners[starts[parent_idx] + child]
            )
        min_labels, max_labels = (
            f.reduceat(self.labels, starts) for f in (np.minimum, np.maximum)
        )
        return (
            Boxes(
                self.trees[starts],
                corners,
                np.minimum.reduceat(self.smallest, starts),
                np.maximum.reduceat(self.reach, starts),
                np.where(min_labels == max_labels, min_labels, NO_LABEL),
            ),
            offsets,
        )

    def promising(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple:
        """Return the box pairs that may contain similar sets, with their overlap upper bounds."""
        labels = self.labels[left]
        is_candidate = ((labels != self.labels[right]) | (labels == NO_LABEL)).all(
            axis=1
        )
        is_candidate &= self.smallest[left] <= self.reach[right]
        is_candidate &= self.smallest[right] <= self.reach[left]
        left = left[is_candidate]
        right = right[is_candidate]
        bounds = np.minimum(self.corners[left], self.corners[right]).sum(
            axis=1, dtype=np.int64
        )
        meets_threshold = is_similar(
            bounds, self.smallest[left] + self.smallest[right], threshold
        )
        return left[meets_threshold], right[meets_threshold], bounds[meets_threshold]


def is_similar(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return (
        overlaps * threshold.denominator
        >= (summed_sizes - overlaps) * threshold.numerator
    )


def _iter_child_pairs(
    left: np.ndarray, right: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple]:
    """Yield the child pairs of the given box pairs in batches, each unordered pair once."""
    widths = offsets[right + 1] - offsets[right]
    counts = (offsets[left + 1] - offsets[left]) * widths
    batch_offsets = run_offsets(np.cumsum(counts) // _PAIR_BATCH_SIZE)
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        parents = start + counts_to_segment_ids(counts[start:end])
        rows, columns = np.divmod(concat_ranges(0, counts[start:end]), widths[parents])
        first = offsets[left[parents]] + rows
        second = offsets[right[parents]] + columns
        yield first[first <= second], second[first <= second]


def self_join(leaves: Boxes, threshold: Fraction) -> np.ndarray:
    """Return ``(i, j, overlap upper bound)`` for each candidate pair ``i < j`` within a tree.

    ``leaves`` must be sorted by tree. Within a tree, adjacent sets share a parent box.
    """
    levels, child_offsets = [leaves], []
    while len(levels[-1].trees) >= len(run_offsets(levels[-1].trees)):
        boxes, offsets = levels[-1].parents()
        levels.append(boxes)
        child_offsets.append(offsets)

    def descend(
        height: int, left: np.ndarray, right: np.ndarray
    ) -> Iterator[np.ndarray]:
        if height == 0:
            is_distinct = left != right
            yield np.column_stack(
                leaves.promising(left[is_distinct], right[is_distinct], threshold)
            )
            return
        left, right, _ = levels[height].promising(left, right, threshold)
        for pairs in _iter_child_pairs(left, right, child_offsets[height - 1]):
            yield from descend(height - 1, *pairs)

    roots = np.arange(len(levels[-1].trees))
    return np.concatenate(
        [np.empty((0, 3), np.int64), *descend(len(child_offsets), roots, roots)]
    )
