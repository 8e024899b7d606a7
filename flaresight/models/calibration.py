"""Calibrate margins into class probabilities using multiclass (softmax) Platt scaling."""

from collections.abc import Callable

import numpy as np

from flaresight.models.blocks import TrainingBlocks
from flaresight.models.optimize import newton

L2_PENALTY = 1.0
MAX_ITER = 25
TOLERANCE = 1e-3


def _with_intercept(margins: np.ndarray) -> np.ndarray:
    return np.column_stack([margins, np.ones(len(margins))])


def log_probabilities(margins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return calibrated log-probabilities, one column per class."""
    logits = np.einsum("nm,km->nk", _with_intercept(margins), weights)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def fit_calibration(
    blocks: TrainingBlocks,
    out_of_fold_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    n_classes: int,
) -> np.ndarray:
    """Fit the calibration weights used by :func:`log_probabilities`.

    ``out_of_fold_fn(block)`` returns each row's out-of-fold margins and one-hot encoded label.
    Calibrating on in-sample margins would produce overconfident probabilities.
    """
    shape = (n_classes, n_classes + 1)
    block_diag_mask = np.kron(
        np.eye(n_classes), np.ones((n_classes + 1, n_classes + 1))
    )

    def evaluate_objective(params: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, ...]:
        def compute_loss_and_derivatives(block: np.ndarray) -> np.ndarray:
            margins, labels = out_of_fold_fn(block)
            log_probs = log_probabilities(margins, params.reshape(shape))
            inputs = _with_intercept(margins)
            probs = np.exp(log_probs)
            weighted = (probs[:, :, None] * inputs[:, None, :]).reshape(len(block), -1)
            hessian = (
                block_diag_mask * np.tile(weighted.T @ inputs, n_classes)
                - weighted.T @ weighted
            )
            gradient = (probs - labels).T @ inputs
            return np.concatenate(
                [[-(log_probs * labels).sum()], gradient.ravel(), hessian.ravel()]
            )

        loss, gradient, hessian = np.split(
            blocks.sum(compute_loss_and_derivatives), [1, 1 + params.size]
        )
        return (
            loss + L2_PENALTY * np.square(params).sum() / 2,
            gradient + L2_PENALTY * params,
            hessian.reshape(1, params.size, params.size)
            + L2_PENALTY * np.eye(params.size),
        )

    weights, _ = newton(
        evaluate_objective, np.eye(*shape).reshape(1, -1), MAX_ITER, TOLERANCE
    )
    return weights.reshape(shape)
