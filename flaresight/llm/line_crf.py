"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

Sequences are concatenated into one feature matrix, and each time step is vectorised across them.
"""

from dataclasses import dataclass

import numpy as np

from flaresight.models.optimize import lbfgs


def _rows_by_position(offsets: np.ndarray) -> list[np.ndarray]:
    """Group row indices by position within their sequence, starting at the second position."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    return [
        starts[:count] + position
        for position, count in enumerate(active_counts[1:-1], 1)
    ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    The emission score is ``features @ weights`` for label 1 and zero for label 0.
    ``transitions[a, b]`` is the transition score from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.zeros(len(features)), features @ self.weights])

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels by Viterbi decoding. Ties go to label 0."""
        best_scores = self._emissions(features)
        positions = _rows_by_position(offsets)
        backpointers = np.zeros(best_scores.shape, dtype=np.int64)
        for rows in positions:
            incoming = best_scores[rows - 1, :, None] + self.transitions
            backpointers[rows] = incoming.argmax(axis=1)
            best_scores[rows] += incoming.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for rows in reversed(positions):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return the negative log-likelihood and its gradient. Sequences must be non-empty."""
        emissions = self._emissions(features)
        positions = _rows_by_position(offsets)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for rows in positions:
            forward[rows] += np.logaddexp.reduce(
                forward[rows - 1, :, None] + self.transitions, 1
            )
        log_partition = np.logaddexp.reduce(forward[offsets[1:] - 1], axis=1)
        forward -= np.repeat(log_partition, np.diff(offsets))[:, None]

        expected, observed = np.zeros((2, 2, 2))
        for rows in reversed(positions):
            outgoing = self.transitions + (emissions[rows] + backward[rows])[:, None, :]
            backward[rows - 1] = np.logaddexp.reduce(outgoing, axis=2)
            expected += np.exp(forward[rows - 1, :, None] + outgoing).sum(axis=0)
            np.add.at(observed, (labels[rows - 1], labels[rows]), 1)
        gold_score = emissions[:, 1] @ labels + (self.transitions * observed).sum()
        errors = np.exp(forward + backward)[:, 1] - labels
        return log_partition.sum() - gold_score, np.append(
            errors @ features, expected - observed
        )


def fit_linear_chain_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalty: float = 0.1,
    max_iter: int = 60,
) -> LinearChainCRF:
    """Fit a CRF with L-BFGS, maximising the conditional log-likelihood with an L2 ``penalty``."""

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def evaluate_objective(params: np.ndarray, _) -> tuple[np.ndarray, np.ndarray]:
        loss, gradient = build_model(params[0]).loss(features, offsets, labels)
        return loss + penalty * (params**2).sum(axis=1) / 2, gradient + penalty * params

    curvature = np.append((features**2).sum(axis=0), [len(features)] * 4) / 4 + penalty
    return build_model(
        lbfgs(evaluate_objective, curvature[None], max_iter, tolerance=1e-7)[0][0]
    )
