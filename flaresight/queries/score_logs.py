"""Queries over the logged predictions of earlier tuning runs."""

from pyspark.sql import DataFrame, SparkSession

from flaresight.plans import score_logs
from flaresight.sources.tables import read_table


def flare_accuracy_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test accuracy and RMSE for each run of the strong/weak flare classifier."""
    return score_logs.accuracy_and_rmse(read_table(spark, data_dir, "flare_scores"))


def flare_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each candidate and fold."""
    return score_logs.compute_fold_auc(read_table(spark, data_dir, "flare_scores"))


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's ROC AUC across all of its folds."""
    return score_logs.estimate_candidate_auc(
        read_table(spark, data_dir, "flare_scores")
    )


def flare_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC curve on its test set."""
    return score_logs.run_roc_curves(read_table(spark, data_dir, "flare_scores"))


def best_month_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best candidate by mean fold accuracy."""
    return score_logs.best_candidates(read_table(spark, data_dir, "month_scores"))


def predicted_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual test counts per run and month, with precision and recall."""
    return score_logs.month_counts(read_table(spark, data_dir, "month_scores"))


def month_probability_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibration bins comparing each run's month probabilities with observed outcomes."""
    return score_logs.calibration_bins(read_table(spark, data_dir, "month_scores"))
