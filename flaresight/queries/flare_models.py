"""Queries that train and apply the strong/weak flare classifier."""

from pyspark.sql import DataFrame, SparkSession

from flaresight.jobs import flare_models as jobs
from flaresight.plans import flare_models
from flaresight.plans.flares import labelled_flares
from flaresight.queries.running import run_job
from flaresight.sources.scratch import scratch_path
from flaresight.sources.tables import read_table, table_path


def _read_labelled_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_flares(read_table(spark, data_dir, "flare_catalogue"))


def job_classify_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flare's rule-based and predicted labels, with the accuracy of its split."""
    return run_job(jobs.classify_flares, spark, data_dir, "flare_catalogue")


def job_tuned_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flare with the cross-validated classifier and report the RMSE of its split."""
    return run_job(jobs.tune_logistic, spark, data_dir, "flare_catalogue")


def exported_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flare after saving and reloading the classifier in native Spark ML format."""
    return run_job(jobs.export_flare_model, spark, data_dir, "flare_catalogue")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the baseline classifier, fitted to convergence on all flares."""
    return flare_models.coefficient_table(_read_labelled_flares(spark, data_dir))


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularisation path of the standardised coefficients over the tuning grid."""
    return flare_models.regularization_path(_read_labelled_flares(spark, data_dir))


def logistic_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score per penalty and fold from five-fold cross-validation on all flares."""
    return flare_models.cross_validation_scores(_read_labelled_flares(spark, data_dir))


def score_catalogue_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each flare's probability of a manual strong label with a saved and reloaded model."""
    model_path = scratch_path(spark, "model")
    output_path = scratch_path(spark, "scores")
    jobs.train_on_reviews(spark, table_path(data_dir, "reviewed_flares"), model_path)
    return jobs.score_catalogue(
        spark, table_path(data_dir, "flare_catalogue"), model_path, output_path
    ).rows
