"""Tests for the strong/weak flare classifier: optimality, Spark ML parity and held-out accuracy."""

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from flaresight.models import blocks
from flaresight.models.logistic import (
    LogisticModel,
    L2Penalty,
    cross_validate,
    fit_logistic,
    fit_logistic_pipeline,
)
from flaresight.operators.splitting import assign_random_folds
from flaresight.queries import flare_models, flares
from flaresight.schemas import FLARE_FEATURES, MEASURES
from flaresight.sources.tables import local_table
from tests.brute_force import read_table_rows
from tests.compare import assert_same_rows, get_unique_value, run_sql


def valid_flares(data_dir):
    return run_sql("label_flares", data_dir).to_pandas()


def objective(features, labels, intercept, coefficients, l2_strength) -> float:
    margins = (2 * labels - 1) * (intercept + features @ coefficients)
    return (
        np.logaddexp(0, -margins).sum()
        + l2_strength * np.square(coefficients).sum() / 2
    )


def fit_reference_model(features, labels, l2_strength) -> tuple[float, np.ndarray]:
    """Minimise the objective locally using damped iteratively reweighted least squares (IRLS)."""
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    design = np.column_stack([np.ones(len(features)), (features - mean) / std])
    penalty = np.diag([0, *(l2_strength / std**2)])
    weights = np.zeros(design.shape[1])
    for _ in range(400):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + penalty
        weights -= 0.25 * np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty @ weights
        )
    return weights[0] - mean @ (weights[1:] / std), weights[1:] / std


def roc_auc(predictions) -> float:
    ranks = predictions.probability.rank()
    is_strong = predictions.label == 1
    return (ranks[is_strong].mean() - (is_strong.sum() + 1) / 2) / (~is_strong).sum()


def make_synthetic_data(spark, size=600):
    rng = np.random.default_rng(5)
    features = rng.normal(size=(size, 2)) * [1, 1e6] + [0, 1e9]
    labels = features[:, 0] + (features[:, 1] - 1e9) / 1e6 + rng.normal(size=size) > 0.5
    rows = [
        (i, *x, 3.0, int(y)) for i, (x, y) in enumerate(zip(features.tolist(), labels))
    ]
    return local_table(
        spark, rows, "id long, a double, b double, same double, label int"
    )


def test_train_test_split_covers_catalogue_in_expected_proportions(spark, data_dir):
    split_pdf = flares.split_flares(spark, data_dir).toPandas()
    assert sorted(split_pdf.row_id) == sorted(valid_flares(data_dir).row_id)
    for subset in (
        split_pdf,
        split_pdf[split_pdf.label == 0],
        split_pdf[split_pdf.label == 1],
    ):
        assert abs((subset.split == "test").sum() - 0.2 * len(subset)) <= 2 * math.sqrt(
            len(subset)
        )


def test_coefficients_minimise_the_objective(spark, any_dir):
    flares_pdf = valid_flares(any_dir)
    features = flares_pdf[list(FLARE_FEATURES)].to_numpy(float)
    labels = flares_pdf.label.to_numpy()
    terms = (
        flare_models.logistic_coefficients(spark, any_dir).toPandas().set_index("term")
    )
    fitted_params = (
        terms.coefficient["intercept"],
        terms.coefficient[list(FLARE_FEATURES)].to_numpy(),
    )
    loss = objective(features, labels, *fitted_params, 1.0)
    assert list(terms.objective) == pytest.approx([loss] * 7)
    assert loss == pytest.approx(
        objective(features, labels, *fit_reference_model(features, labels, 1.0), 1.0)
    )


def test_each_fit_on_regularisation_path_minimises_the_objective(spark, any_dir):
    flares_pdf = valid_flares(any_dir)
    features = flares_pdf[list(FLARE_FEATURES)].to_numpy(float)
    labels = flares_pdf.label.to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    fits = flare_models.logistic_penalty_path(spark, any_dir).collect()
    assert [fit.reg_param for fit in fits] == [
        Decimal(tenths) / 10 for tenths in range(1, 10)
    ]
    for fit in fits:
        l2_strength = float(fit.reg_param) * len(flares_pdf)
        loss = objective(
            scaled, labels, fit.intercept, np.array(fit.coefficients), l2_strength
        )
        min_loss = objective(
            scaled,
            labels,
            *fit_reference_model(scaled, labels, l2_strength),
            l2_strength,
        )
        assert [fit.objective * len(flares_pdf), loss] == pytest.approx(
            [min_loss, min_loss]
        )


def test_fit_converges_with_extreme_outlier(spark):
    df = make_synthetic_data(spark)
    outlier_df = local_table(spark, [(-1, 9e18, 1e9, 3.0, 1)], df.schema.toDDL())
    outlier_model = fit_logistic(df.union(outlier_df), ["a", "b"], ["id"])
    assert outlier_model.objective == pytest.approx(
        fit_logistic(df, ["a", "b"], ["id"]).objective
    )


def test_standardised_fit_matches_spark_ml(spark):
    df = make_synthetic_data(spark)
    feature_cols = ["a", "b", "same"]
    model = fit_logistic(df, feature_cols, ["id"], L2Penalty(0.3, standardized=True))
    spark_ml_model = fit_logistic_pipeline(df, feature_cols, 0.3, max_iter=100).stages[
        -1
    ]
    assert model.coefficients == pytest.approx(
        list(spark_ml_model.coefficients), rel=1e-3
    )
    assert model.intercept == pytest.approx(spark_ml_model.intercept, rel=1e-3)


def test_fit_is_independent_of_partitioning_and_tree_aggregation(spark, monkeypatch):
    df = make_synthetic_data(spark)
    model = fit_logistic(df, ["a", "b"], ["id"], max_iter=3)
    assert fit_logistic(df.repartition(3, "a"), ["a", "b"], ["id"], max_iter=3) == model
    monkeypatch.setattr(blocks, "MAX_PARTITION_ROWS", 60)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    tree_agg_model = fit_logistic(df, ["a", "b"], ["id"], max_iter=3)
    assert tree_agg_model.coefficients == pytest.approx(model.coefficients, rel=1e-9)


def test_blocks_evicted_during_fit_are_recomputed_exactly(spark, monkeypatch):
    df = make_synthetic_data(spark, 4_000)
    original_sum = blocks.TrainingBlocks.sum
    model = fit_logistic(df, ["a", "b"], ["id"], max_iter=2)

    def sum_after_eviction(self, block_fn):
        self.table.unpersist(blocking=True).persist()
        return original_sum(self, block_fn)

    monkeypatch.setattr(blocks.TrainingBlocks, "sum", sum_after_eviction)
    assert fit_logistic(df, ["a", "b"], ["id"], max_iter=2) == model


def test_fold_scores_match_separate_fits(spark):
    df = make_synthetic_data(spark)
    scores = cross_validate(df, ["a", "b"], ["id"], [0.01, 5.0], max_iter=10).scores
    folds_df = assign_random_folds(df, ["id"])
    for score in scores.where(F.col("fold") == 3).collect():
        penalty = L2Penalty(score.reg_param, standardized=True)
        model = fit_logistic(
            folds_df.where(F.col("fold") != 3), ["a", "b"], ["id"], penalty
        )
        held_out = model.transform(folds_df.where(F.col("fold") == 3)).toPandas()
        assert (score.n, score.auc) == (len(held_out), pytest.approx(roc_auc(held_out)))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, output, label):
    df = make_synthetic_data(spark, 40)
    fit_logistic(df.where(F.col("label") == label), ["a"], ["id"]).save(spark, output)
    model = LogisticModel.load(spark, output)
    assert not model.saw_both_labels
    assert {row.prediction for row in model.transform(df).collect()} == {label}


def test_classifier_learns_rule_based_labels(spark, large_dir):
    result = flare_models.job_classify_flares(spark, large_dir)
    assert_same_rows(
        result.drop("prediction", "accuracy"), flares.split_flares(spark, large_dir)
    )
    for _, subset in result.toPandas().groupby("split"):
        assert get_unique_value(subset.accuracy) == pytest.approx(
            (subset.prediction == subset.label).mean()
        )
        assert subset.accuracy.min() >= 0.85


def test_tuned_classifier_on_held_out_flares(spark, large_dir):
    predictions = flare_models.job_tuned_logistic(spark, large_dir).toPandas()
    test_pdf = predictions[predictions.split == "test"]
    assert predictions.reg_param.nunique() == 1
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    assert get_unique_value(test_pdf.rmse) ** 2 == pytest.approx(
        (test_pdf.prediction != test_pdf.label).mean()
    )
    assert test_pdf.rmse.max() <= 0.42
    assert roc_auc(test_pdf) >= 0.93


def test_exported_model_on_held_out_flares(spark, data_dir):
    predictions = flare_models.exported_model_predictions(spark, data_dir).toPandas()
    assert sorted(predictions.row_id) == sorted(valid_flares(data_dir).row_id)
    assert roc_auc(predictions[predictions.split == "test"]) >= 0.93


def test_cross_validation_covers_the_catalogue(spark, data_dir):
    scores = flare_models.logistic_cv_scores(spark, data_dir).toPandas()
    by_reg_param = scores.groupby("reg_param")
    flares_pdf = valid_flares(data_dir)
    assert set(by_reg_param.n.sum()) == {len(flares_pdf)}
    assert set(by_reg_param.n_strong.sum()) == {flares_pdf.label.sum()}
    assert scores.n.between(0.16 * len(flares_pdf), 0.24 * len(flares_pdf)).all()
    assert scores.auc.min() >= 0.92
    assert Counter(scores[scores.chosen].reg_param) == {
        by_reg_param.auc.mean().idxmax(): 5
    }


def test_saved_model_scores_match_reference_model(spark, data_dir):
    reviews = read_table_rows(data_dir, "reviewed_flares")
    review_values = [[row[name] for name in (*MEASURES, "label")] for row in reviews]
    train_data = np.array(
        [row for row in review_values if None not in row], dtype=float
    )
    intercept, coefficients = fit_reference_model(
        train_data[:, :-1], train_data[:, -1], 1.0
    )
    predictions = flare_models.score_catalogue_saved_model(spark, data_dir).toPandas()
    joined_pdf = valid_flares(data_dir).merge(predictions, how="outer")
    log_odds = intercept + joined_pdf[list(MEASURES)].to_numpy(float) @ coefficients
    assert (
        np.abs(joined_pdf.probability - np.exp(-np.logaddexp(0, -log_odds))).max()
        < 1e-4
    )
    assert (joined_pdf.rule_label == joined_pdf.label).all()
