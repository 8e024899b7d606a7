"""Binary logistic regression with an L2 penalty and an unpenalised intercept.

With a small number of features, Newton's method converges in about ten passes even when feature
scales differ by twelve orders of magnitude. All candidates and folds of a search share those passes.
Fitting them separately, as ``CrossValidator`` does, would scan the data roughly 500 times.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import product

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.models.blocks import TrainingBlocks, training_blocks
from flaresight.models.optimize import newton
from flaresight.models.tuning import NO_FOLD, Search, choose
from flaresight.operators.metrics import area_under_roc
from flaresight.operators.ordering import compute_range_bounds
from flaresight.operators.projection import select_features
from flaresight.operators.splitting import FOLDS, SEED, assign_random_folds
from flaresight.sources.tables import local_table

# Sufficient for linearly separable data, where the objective decreases by a constant factor per step.
CONVERGENCE_MAX_ITER = 300
TOLERANCE = 1e-11

# Column indices within a training block.
POINT, LABEL, FOLD, WEIGHT = slice(-3), -3, -2, -1

_MODEL_SCHEMA = """
    features array<string>, intercept double, coefficients array<double>, objective double,
    means array<double>, deviations array<double>
"""


@dataclass(frozen=True)
class L2Penalty:
    """L2 regularisation term: ``strength`` times half the sum of squared coefficients.

    If ``standardized``, the penalty applies to standardised coefficients and is added to the mean
    loss. Otherwise it applies on the original feature scale and is added to the summed loss, so that
    ``strength`` is 1 / C.
    """

    strength: float = 1.0
    standardized: bool = False


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients on the original feature scale, with training means and standard deviations.

    A model trained on fewer than two classes has an infinite intercept and predicts a constant label.
    """

    features: list[str]
    intercept: float
    coefficients: list[float]
    objective: float
    means: list[float]
    deviations: list[float]

    @property
    def saw_both_labels(self) -> bool:
        """Whether the training data contained both positive (strong) and negative (weak) labels."""
        return math.isfinite(self.intercept)

    def standardized(self) -> tuple[float, list[float]]:
        """Return the intercept and coefficients for standardised features."""
        intercept = self.intercept + float(np.dot(self.coefficients, self.means))
        return intercept, np.multiply(self.coefficients, self.deviations).tolist()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (of label 1) and ``prediction`` columns."""
        log_odds = _log_odds(F.lit([self.intercept, *self.coefficients]), self.features)
        scored_df = df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        return scored_df.withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table."""
        local_table(spark, [astuple(self)], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by :meth:`save`."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())


def _log_odds(
    params: Column, features: Sequence[str], offset: Column | int = 0
) -> Column:
    """Compute log-odds from the intercept and coefficients starting at ``params[offset]``."""
    products = (
        params[offset + i] * F.col(name) for i, name in enumerate(features, start=1)
    )
    return sum(products, params[offset])


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    penalty: L2Penalty = L2Penalty(),
    max_iter: int = CONVERGENCE_MAX_ITER,
    weight: str | None = None,
) -> LogisticModel:
    """Fit a single model to predict ``label``.

    ``keys`` must uniquely identify each row. ``weight`` names an optional frequency weight column.
    """
    return fit_logistic_batch(
        df, features, keys, [(penalty, NO_FOLD)], max_iter, weight
    )[0]


def fit_logistic_batch(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    fit_specs: Sequence[tuple[L2Penalty, int]],
    max_iter: int = CONVERGENCE_MAX_ITER,
    weight: str | None = None,
) -> list[LogisticModel]:
    """Fit one model per (penalty, holdout fold) pair in ``fit_specs``, sharing passes over the data."""
    holdout_folds = np.array([fold for _, fold in fit_specs])
    fold_col = F.col("fold") if (holdout_folds != NO_FOLD).any() else F.lit(0)
    columns = [
        *map(F.col, features),
        F.col("label"),
        fold_col,
        F.col(weight) if weight else F.lit(1),
    ]
    zeros = [0.0] * len(features)
    with training_blocks(df, columns, keys) as blocks:
        if not blocks.n_rows:
            return [
                LogisticModel(list(features), -math.inf, zeros, 0.0, zeros, zeros)
            ] * len(fit_specs)
        # Centre on an approximate median rather than the mean so that outliers do not dominate.
        centre = blocks.sum(
            lambda block: len(block) * np.median(block[:, POINT], axis=0)
        )
        centre = np.round(centre / blocks.n_rows)
        counts, positive_counts, centred_means, stddevs = _compute_moments(
            blocks, centre, holdout_folds
        )

        standardized = np.array([penalty.standardized for penalty, _ in fit_specs])
        penalty_scales = np.where(
            standardized[:, None] & (stddevs > 0), counts * stddevs**2, 1.0
        )
        l2_weights = (
            np.array([[penalty.strength] for penalty, _ in fit_specs]) * penalty_scales
        )

        params, objectives = np.zeros((len(fit_specs), 1 + len(features))), np.zeros(
            len(fit_specs)
        )
        params[:, :1] = np.where(positive_counts > 0, math.inf, -math.inf)
        if (
            has_both_labels := ((0 < positive_counts) & (positive_counts < counts))[
                :, 0
            ]
        ).any():
            fitted = _minimise_loss(
                blocks,
                centre,
                holdout_folds[has_both_labels],
                l2_weights[has_both_labels],
                max_iter,
            )
            params[has_both_labels], objectives[has_both_labels] = fitted

    objectives /= np.where(standardized, np.maximum(counts[:, 0], 1), 1)
    intercepts = params[:, 0] - params[:, 1:] @ centre
    fields = (intercepts, params[:, 1:], objectives, centre + centred_means, stddevs)
    return [
        LogisticModel(list(features), *model)
        for model in zip(*(f.tolist() for f in fields))
    ]


def _unpack_block(
    block: np.ndarray, centre: np.ndarray, holdout_folds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a block's design matrix (intercept column first), labels and per-fit sample weights."""
    design = np.column_stack([np.ones(len(block)), block[:, POINT] - centre])
    return (
        design,
        block[:, LABEL],
        (block[:, FOLD] != holdout_folds[:, None]) * block[:, WEIGHT],
    )


def _compute_moments(
    blocks: TrainingBlocks, centre: np.ndarray, holdout_folds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute weighted summary statistics for each fit.

    Returns row counts, positive counts, and the centred features' means and sample standard deviations.
    """

    def compute_weighted_sums(block: np.ndarray) -> np.ndarray:
        design, labels, weights = _unpack_block(block, centre, holdout_folds)
        return weights @ np.column_stack([labels, design, design[:, 1:] ** 2])

    positive_counts, counts, sums, sums_sq = np.split(
        blocks.sum(compute_weighted_sums), [1, 2, 2 + len(centre)], axis=1
    )
    means = sums / np.maximum(counts, 1)
    variances = np.maximum(sums_sq - sums * means, 0) / np.maximum(counts - 1, 1)
    return counts, positive_counts, means, np.sqrt(variances)


def _minimise_loss(
    blocks: TrainingBlocks,
    centre: np.ndarray,
    holdout_folds: np.ndarray,
    l2_weights: np.ndarray,
    max_iter: int,
) -> tuple[np.ndarray, np.ndarray]:
    l2_weights = np.column_stack([np.zeros(len(l2_weights)), l2_weights])
    n_params = l2_weights.shape[1]

    def evaluate_objective(
        params: np.ndarray, problem_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        def compute_loss_and_derivatives(block: np.ndarray) -> np.ndarray:
            design, labels, weights = _unpack_block(
                block, centre, holdout_folds[problem_ids]
            )
            signs = 2 * labels - 1
            margins = signs * (params @ design.T)
            losses = np.maximum(-margins, 0) + np.log1p(np.exp(-np.abs(margins)))
            error_probs = -np.expm1(-losses)
            outer_products = (design[:, :, None] * design[:, None, :]).reshape(
                len(block), -1
            )
            return np.column_stack(
                [
                    (weights * losses).sum(axis=1),
                    -(weights * error_probs * signs) @ design,
                    (weights * error_probs * (1 - error_probs)) @ outer_products,
                ]
            )

        losses, gradients, hessians = np.split(
            blocks.sum(compute_loss_and_derivatives), [1, 1 + n_params], axis=1
        )
        penalty_gradients = l2_weights[problem_ids] * params
        return (
            losses[:, 0] + (penalty_gradients * params).sum(axis=1) / 2,
            gradients + penalty_gradients,
            hessians.reshape(-1, n_params, n_params)
            + l2_weights[problem_ids, :, None] * np.eye(n_params),
        )

    return newton(evaluate_objective, np.zeros_like(l2_weights), max_iter, TOLERANCE)


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    reg_params: Sequence[float],
    max_iter: int,
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> Search[LogisticModel]:
    """Select the standardised L2 penalty with the best mean ROC AUC across random folds."""
    folds_df = assign_random_folds(df, keys, n_folds, seed)
    fold_candidates = list(product([*range(n_folds), NO_FOLD], range(len(reg_params))))
    fit_specs = [
        (L2Penalty(reg_params[candidate], standardized=True), fold)
        for fold, candidate in fold_candidates
    ]
    models = fit_logistic_batch(folds_df, features, keys, fit_specs, max_iter)

    params = F.lit(
        np.ravel([[model.intercept, *model.coefficients] for model in models])
    )
    model_index = F.col("fold") * len(reg_params) + F.col("candidate")
    score = _log_odds(params, features, model_index * (1 + len(features)))
    exploded_df = folds_df.withColumn(
        "candidate", F.explode(F.lit(list(range(len(reg_params)))))
    )
    # Sampling one candidate per row preserves the score distribution, which is enough to balance ranges.
    sampled_df = folds_df.withColumn(
        "candidate", F.pmod(F.hash(*keys), F.lit(len(reg_params)))
    )
    range_bounds = compute_range_bounds(sampled_df.withColumn("score", score), "score")
    scored_df = exploded_df.withColumn("score", score)
    fold_metrics = {
        (row.fold, row.candidate): (row.n_strong + row.n_weak, row.n_strong, row.auc)
        for row in area_under_roc(
            scored_df, ["fold", "candidate"], range_bounds
        ).collect()
    }
    metrics_df = local_table(
        df.sparkSession,
        [
            (
                candidate,
                reg_params[candidate],
                fold,
                *fold_metrics.get((fold, candidate), (0, 0, None)),
            )
            for fold, candidate in fold_candidates
            if fold != NO_FOLD
        ],
        "candidate int, reg_param double, fold int, n bigint, n_strong bigint, auc double",
    )
    best_index, metrics_df = choose(metrics_df, "auc")
    return Search(
        {"reg_param": reg_params[best_index]},
        models[fold_candidates.index((NO_FOLD, best_index))],
        metrics_df,
    )


def fit_logistic_pipeline(
    df: DataFrame, features: Sequence[str], reg_param: float, max_iter: int
) -> PipelineModel:
    """Fit one standardised candidate as a native Spark ML pipeline that loads without this library."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(
        family="binomial", regParam=reg_param, maxIter=max_iter
    )
    return Pipeline(stages=[assembler, regression]).fit(
        select_features(df, features, "label")
    )
