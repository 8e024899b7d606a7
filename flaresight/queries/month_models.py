"""Queries for preparing training data and training month classifiers."""

from pyspark.sql import DataFrame, SparkSession

from flaresight.jobs import month_models as jobs
from flaresight.jobs.all_steps import run_all_steps
from flaresight.operators.splitting import assign_stratified_folds
from flaresight.plans import month_models, records
from flaresight.queries.running import run_job
from flaresight.schemas import RECORD_FIELDS
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import read_table


def _read_valid_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_matches(read_table(spark, data_dir, "match_lines"))


def _read_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(records.distinct_records(_read_valid_matches(spark, data_dir)))


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the training file into typed match records."""
    return run_job(jobs.load_matches, spark, data_dir, "match_lines")


def month_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split matches into train and test sets, then merge duplicates within each set."""
    return run_job(jobs.write_training_set, spark, data_dir, "match_lines")


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test records per month that also appear in the training set."""
    return records.compute_split_leakage(_read_valid_matches(spark, data_dir))


def approx_frequent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavily duplicated records that dominate the training file."""
    lines_df = read_table(spark, data_dir, "match_lines")
    return records.frequent_records(
        records.valid_matches(lines_df), lines_df.rdd.getNumPartitions()
    )


def squared_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct record's features and their squares, both raw and standardised."""
    return records.with_feature_vectors(_read_distinct_records(spark, data_dir))


def stratified_month_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the distinct records to five folds, stratified by month."""
    return assign_stratified_folds(
        records.distinct_records(_read_valid_matches(spark, data_dir)),
        RECORD_FIELDS,
        "imonth",
    )


def approx_kernel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed distinct records as short vectors whose dot products approximate the month kernel."""
    return month_models.with_kernel_embedding(_read_distinct_records(spark, data_dir))


def job_month_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted-month counts and accuracy for tuned bagged trees at four sampling rates."""
    return run_job(jobs.month_bagging, spark, data_dir, "match_lines").drop("repeat")


def job_all_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four steps, from catalogue and pages to predictions, and return counts per month."""
    return run_job(
        run_all_steps, spark, data_dir, "flare_catalogue", "post_links", "post_pages"
    )


def bagged_month_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict months with bagged trees on a split with no train/test overlap."""
    return month_models.leak_free_bagging(_read_valid_matches(spark, data_dir))


def month_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bagged model's permutation feature importance as the drop in test accuracy."""
    return month_models.measure_importance(_read_valid_matches(spark, data_dir))


def bagging_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold accuracy for each sampling rate and forest size on the distinct records."""
    return month_models.bagging_fold_scores(
        records.distinct_records(_read_valid_matches(spark, data_dir))
    )


def job_month_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned kernel classifier's test-set month probabilities and its metrics."""
    return run_job(jobs.month_svm, spark, data_dir, "match_lines")


def svm_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold accuracy for each of the 24 kernel candidates on standardised features."""
    return month_models.svm_fold_scores(_read_distinct_records(spark, data_dir))


def scaled_svm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibrated month probabilities using standardised features and a leak-free split."""
    return month_models.leak_free_svm(_read_valid_matches(spark, data_dir))
