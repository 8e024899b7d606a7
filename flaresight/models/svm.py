"""A multiclass support vector classifier with an approximate RBF kernel.

An exact kernel SVM requires all pairs of rows. Instead, rows are mapped to Nystroem features and a
one-vs-rest linear SVM is trained per class, minimising half its squared weight norm plus ``c`` times
the summed squared hinge loss. All candidates, folds and classes share the same passes over the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.functions.numbers import seeded_hash
from flaresight.models.blocks import (
    TrainingBlocks,
    to_list_array,
    to_matrix,
    split_into_blocks,
    training_blocks,
)
from flaresight.models.calibration import fit_calibration, log_probabilities
from flaresight.models.kernel import KernelMap, rbf_kernel, squared_distances
from flaresight.models.optimize import lbfgs
from flaresight.models.tuning import NO_FOLD, Grid, Search, choose
from flaresight.operators.splitting import FOLDS, SEED, assign_stratified_folds
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import local_table

N_LANDMARKS = 256
MAX_ITER = 50
TOLERANCE = 1e-3

# Column indices within a training block.
POINT, LABEL, FOLD = slice(-2), -2, -1

# Decision functions returning per-class margins, indexed by candidate and then by holdout fold.
Machines = list[dict[int, KernelMap]]


@dataclass(frozen=True)
class KernelClassifier:
    """A fitted classifier. Model size depends on the number of landmarks, not on the dataset size."""

    features: Sequence[Column]
    classes: Sequence[int]
    seen: np.ndarray
    landmarks: np.ndarray
    margins: KernelMap
    calibration: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (the class with the largest margin) and per-class ``probabilities``."""
        seen_classes = self.seen
        landmarks = self.landmarks
        calibration = self.calibration
        sigma, weights, offsets = self.margins
        class_mapping = np.equal.outer(seen_classes, self.classes).astype(float)

        def compute_margins(points: np.ndarray) -> np.ndarray:
            kernel = rbf_kernel(squared_distances(points, landmarks), sigma)
            # Unlike matmul, einsum gives bitwise-identical results regardless of row position.
            return np.einsum("nm,km->nk", kernel, weights.T.copy()) + offsets

        @F.arrow_udf("prediction int, probabilities array<double>")
        def score(vectors: pa.Array) -> pa.Array:
            margins = np.vstack(
                [*map(compute_margins, split_into_blocks(to_matrix(vectors)))]
            )
            probs = np.exp(log_probabilities(margins, calibration)) @ class_mapping
            fields = [
                pa.array(seen_classes[margins.argmax(axis=1)], pa.int32()),
                to_list_array(probs),
            ]
            return pa.StructArray.from_arrays(fields, ["prediction", "probabilities"])

        scored_df = df.withColumn("_scored", score(F.array(*self.features)))
        return scored_df.select(*df.columns, "_scored.*")


class UntrainedClassifier:
    """Placeholder model returned when the training data is empty or ``refit`` is disabled."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add null ``prediction`` and ``probabilities`` columns."""
        column_types = {"prediction": "int", "probabilities": "array<double>"}
        return df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
        )


def fit_rbf_svm(
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    classes: Sequence[int],
    c: float,
    sigma: float,
    max_iter: int = MAX_ITER,
) -> KernelClassifier | UntrainedClassifier:
    """Fit and calibrate a single classifier. Input rows must be distinct."""
    return grid_search(
        df, features, label_col, classes, [{"c": c, "sigma": sigma}], max_iter
    ).model


def grid_search(
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    classes: Sequence[int],
    grid: Grid,
    max_iter: int = MAX_ITER,
    n_folds: int = FOLDS,
    n_landmarks: int = N_LANDMARKS,
    seed: int = SEED,
    refit: bool = True,
) -> Search[KernelClassifier | UntrainedClassifier]:
    """Select ``c`` and ``sigma`` by mean accuracy across stratified folds.

    Input rows must be distinct. The best candidate is refitted on all rows and calibrated on its
    out-of-fold margins. Set ``refit=False`` to skip this when only the scores are needed.
    """
    keys = df.columns
    folds_df = materialize(assign_stratified_folds(df, keys, label_col, n_folds))
    with training_blocks(
        folds_df, [*features, F.col(label_col), F.col("fold")], keys
    ) as blocks:
        if not blocks.n_rows:
            _, metrics_df = _select_best_candidate(
                df.sparkSession, grid, np.zeros((len(grid), n_folds, 2))
            )
            return Search(grid[0], UntrainedClassifier(), metrics_df)

        shuffled_df = folds_df.orderBy(seeded_hash(keys, seed, "landmark"), *keys)
        landmarks = np.array(
            shuffled_df.limit(n_landmarks).select(*features).collect(), dtype=float
        )
        seen_classes = np.sort(folds_df.agg(F.collect_set(label_col)).first()[0])
        sigmas = sorted({params["sigma"] for params in grid})
        principal_maps = dict(
            zip(sigmas, _fit_principal_kernel_maps(blocks, landmarks, sigmas))
        )
        models, mean_weights = _train_candidates(
            blocks,
            landmarks,
            seen_classes,
            principal_maps,
            grid,
            range(n_folds),
            max_iter,
        )

        counts = _count_fold_predictions(
            blocks, landmarks, seen_classes, models, n_folds
        )
        best_index, metrics_df = _select_best_candidate(df.sparkSession, grid, counts)
        if not refit:
            return Search(grid[best_index], UntrainedClassifier(), metrics_df)
        calibration = _calibrate(blocks, landmarks, seen_classes, models[best_index])
        (refitted,), _ = _train_candidates(
            blocks,
            landmarks,
            seen_classes,
            principal_maps,
            [grid[best_index]],
            [NO_FOLD],
            max_iter,
            mean_weights[best_index],
        )
    model = KernelClassifier(
        features, classes, seen_classes, landmarks, refitted[NO_FOLD], calibration
    )
    return Search(grid[best_index], model, metrics_df)


def _fit_principal_kernel_maps(
    blocks: TrainingBlocks, landmarks: np.ndarray, sigmas: Sequence[float]
) -> list[tuple[KernelMap, np.ndarray]]:
    """Fit one Nystroem feature map per sigma, rotated onto the data's principal axes.

    Returns each map with its per-feature sums of squares. In this basis the Hessian is nearly
    diagonal, so L-BFGS converges in about a dozen passes.
    """
    kernel_maps = [KernelMap.nystroem(landmarks, sigma) for sigma in sigmas]
    dims = [len(kernel_map.offsets) for kernel_map in kernel_maps]

    def compute_gram_matrices(block: np.ndarray) -> np.ndarray:
        distances = squared_distances(block[:, POINT], landmarks)
        mapped_features = (kernel_map.apply(distances) for kernel_map in kernel_maps)
        return np.concatenate(
            [(values.T @ values).ravel() for values in mapped_features]
        )

    gram_matrices = np.split(
        blocks.sum(compute_gram_matrices), np.cumsum(np.square(dims))[:-1]
    )
    eigenpairs = [
        np.linalg.eigh(gram.reshape(dim, dim)) for gram, dim in zip(gram_matrices, dims)
    ]
    return [
        (m.then(eigenvectors), np.maximum(eigenvalues, 0))
        for m, (eigenvalues, eigenvectors) in zip(kernel_maps, eigenpairs)
    ]


class _TrainingTrial(NamedTuple):
    """Binary SVMs sharing a kernel map, each with its own weights, target class and holdout fold."""

    kernel_map: KernelMap
    weights: np.ndarray
    targets: np.ndarray
    skipped_folds: np.ndarray

    def measure(self, block: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return one row per SVM: its squared hinge loss on the block, followed by the gradient."""
        mapped_features = self.kernel_map.apply(distances)
        dim = mapped_features.shape[1]
        padded_dim = self.weights.shape[1]
        signs = np.where(block[:, LABEL] == self.targets[:, None], 1.0, -1.0)
        slack = np.maximum(1 - signs * (self.weights[:, :dim] @ mapped_features.T), 0)
        slack *= block[:, FOLD] != self.skipped_folds[:, None]
        sums = np.zeros((len(slack), 1 + padded_dim))
        sums[:, 0] = np.einsum("pn,pn->p", slack, slack)
        sums[:, 1 : 1 + dim] = -2 * ((slack * signs) @ mapped_features)
        return sums


def _train_candidates(
    blocks: TrainingBlocks,
    landmarks: np.ndarray,
    seen_classes: np.ndarray,
    principal_maps: Mapping[float, tuple[KernelMap, np.ndarray]],
    grid: Grid,
    holdout_folds: Sequence[int],
    max_iter: int,
    warm_start: np.ndarray | None = None,
) -> tuple[Machines, np.ndarray]:
    """Train one binary SVM per candidate, holdout fold and class, padded to a common dimension.

    Also returns each candidate's mean weights across folds, to use as ``warm_start`` when refitting.
    """
    sigmas = sorted({params["sigma"] for params in grid})
    kernel_maps, eigenvalues = zip(*map(principal_maps.get, sigmas))
    problems = [
        (sigmas.index(params["sigma"]), params["c"], fold, target)
        for params, fold, target in product(grid, holdout_folds, seen_classes)
    ]
    map_ids, costs, skipped_folds, targets = map(np.array, zip(*problems))

    def evaluate_objective(
        trial_weights: np.ndarray, problem_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices_by_map = {
            map_id: np.flatnonzero(map_ids[problem_ids] == map_id)
            for map_id in set(map_ids[problem_ids])
        }
        trials = [
            _TrainingTrial(
                kernel_maps[map_id],
                trial_weights[idx],
                targets[problem_ids[idx]],
                skipped_folds[problem_ids[idx]],
            )
            for map_id, idx in indices_by_map.items()
        ]

        def compute_loss_and_gradients(block: np.ndarray) -> np.ndarray:
            distances = squared_distances(block[:, POINT], landmarks)
            return np.vstack([trial.measure(block, distances) for trial in trials])

        original_order = np.argsort(np.concatenate(list(indices_by_map.values())))
        sums = (
            costs[problem_ids, None]
            * blocks.sum(compute_loss_and_gradients)[original_order]
        )
        return (
            sums[:, 0] + np.square(trial_weights).sum(axis=1) / 2,
            sums[:, 1:] + trial_weights,
        )

    padded_dim = max(map(len, eigenvalues))
    padded_eigenvalues = np.array(
        [np.pad(values, (0, padded_dim - len(values))) for values in eigenvalues]
    )
    curvature = 1 + 2 * costs[:, None] * padded_eigenvalues[map_ids]
    initial_weights = 0.0 if warm_start is None else warm_start[:, :padded_dim]
    weights, _ = lbfgs(
        evaluate_objective, curvature, max_iter, TOLERANCE, initial_weights
    )
    weights = weights.reshape(
        len(grid), len(holdout_folds), len(seen_classes), padded_dim
    )

    models = []
    for params, candidate_weights in zip(grid, weights):
        kernel_map = kernel_maps[sigmas.index(params["sigma"])]
        unpadded = candidate_weights[:, :, : len(kernel_map.offsets)]
        models.append(
            {
                fold: kernel_map.then(fold_weights.T)
                for fold, fold_weights in zip(holdout_folds, unpadded)
            }
        )
    return models, weights.mean(axis=1)


def _out_of_fold_margins(
    distances: np.ndarray, fold_ids: np.ndarray, models_by_fold: dict[int, KernelMap]
) -> np.ndarray:
    margins = np.empty((len(distances), len(models_by_fold[0].offsets)))
    for fold in np.unique(fold_ids):
        margins[fold_ids == fold] = models_by_fold[int(fold)].apply(
            distances[fold_ids == fold]
        )
    return margins


def _count_fold_predictions(
    blocks: TrainingBlocks,
    landmarks: np.ndarray,
    seen_classes: np.ndarray,
    models: Machines,
    n_folds: int,
) -> np.ndarray:
    """Count holdout rows and correct predictions for each candidate and fold."""

    def count_predictions(block: np.ndarray) -> np.ndarray:
        distances = squared_distances(block[:, POINT], landmarks)
        fold_ids = block[:, FOLD].astype(int)
        counts = np.zeros((len(models), n_folds, 2))
        counts[:, :, 0] = np.bincount(fold_ids, minlength=n_folds)
        for candidate, models_by_fold in enumerate(models):
            predicted = seen_classes[
                _out_of_fold_margins(distances, fold_ids, models_by_fold).argmax(axis=1)
            ]
            counts[candidate, :, 1] = np.bincount(
                fold_ids, predicted == block[:, LABEL], n_folds
            )
        return counts

    return blocks.sum(count_predictions)


def _select_best_candidate(
    spark: SparkSession, grid: Grid, counts: np.ndarray
) -> tuple[int, DataFrame]:
    metrics_df = local_table(
        spark,
        [
            (
                candidate,
                fold,
                params["c"],
                params["sigma"],
                int(n),
                n_correct / n if n else None,
            )
            for candidate, params in enumerate(grid)
            for fold, (n, n_correct) in enumerate(counts[candidate].tolist())
        ],
        "candidate int, fold int, c double, sigma double, n bigint, accuracy double",
    )
    return choose(metrics_df, "accuracy")


def _calibrate(
    blocks: TrainingBlocks,
    landmarks: np.ndarray,
    seen_classes: np.ndarray,
    models_by_fold: dict[int, KernelMap],
) -> np.ndarray:
    def get_margins_and_labels(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = squared_distances(block[:, POINT], landmarks)
        margins = _out_of_fold_margins(distances, block[:, FOLD], models_by_fold)
        return margins, block[:, LABEL, None] == seen_classes

    return fit_calibration(blocks, get_margins_and_labels, len(seen_classes))
