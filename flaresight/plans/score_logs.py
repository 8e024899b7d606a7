"""Evaluate the predictions logged by earlier tuning runs.

A prediction may be logged more than once. Rows are deduplicated after being projected to the
columns that each report needs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaresight.operators import metrics
from flaresight.operators.ordering import compute_range_bounds
from flaresight.operators.validation import drop_null_rows
from flaresight.schemas import MONTHS

PREDICTION_KEY = ("run_id", "split", "candidate", "sample_id")
TIE_TOLERANCE = 1e-9
CONFIDENCE_BINS = 10
MIN_PROBABILITY = 1e-15


def _deduplicate_predictions(log: DataFrame, *columns: Column | str) -> DataFrame:
    return log.select(*PREDICTION_KEY, *columns).distinct()


def _filter_scored_rows(log: DataFrame, split: str) -> DataFrame:
    is_valid = F.col("label").isin(0, 1) & F.isnotnull("score") & ~F.isnan("score")
    return log.filter((F.col("split") == split) & is_valid)


def _filter_validation_rows(log: DataFrame) -> DataFrame:
    return drop_null_rows(_filter_scored_rows(log, "validation"), ["candidate", "fold"])


def accuracy_and_rmse(flare_log: DataFrame) -> DataFrame:
    """Compute error counts, accuracy and RMSE for each run's train and test splits."""
    label = F.col("label")
    prediction = F.col("prediction")
    is_valid = (
        F.col("split").isin("train", "test") & label.isin(0, 1) & prediction.isin(0, 1)
    )
    return (
        _deduplicate_predictions(flare_log.filter(is_valid), label, prediction)
        .groupBy("run_id", "split")
        .agg(
            F.count("*").alias("n"),
            F.count_if(prediction > label).alias("n_false_strong"),
            F.count_if(prediction < label).alias("n_false_weak"),
            metrics.accuracy().alias("accuracy"),
            metrics.rmse().alias("rmse"),
        )
    )


def compute_fold_auc(flare_log: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per run, candidate and fold."""
    rows = _filter_validation_rows(flare_log)
    return metrics.area_under_roc(
        _deduplicate_predictions(rows, "fold", "label", "score"),
        ["run_id", "candidate", "fold"],
        compute_range_bounds(rows, "score"),
    )


def estimate_candidate_auc(flare_log: DataFrame) -> DataFrame:
    """Estimate the ROC AUC per run and candidate, pooling all folds."""
    rows = _deduplicate_predictions(
        _filter_validation_rows(flare_log), "label", "score"
    )
    return metrics.approx_area_under_roc(rows, ["run_id", "candidate"])


def run_roc_curves(flare_log: DataFrame) -> DataFrame:
    """Compute the full ROC curve for each run's test split."""
    rows = _filter_scored_rows(flare_log, "test")
    return metrics.roc_curve(
        _deduplicate_predictions(rows, "label", "score"),
        ["run_id"],
        compute_range_bounds(rows, "score"),
    )


def best_candidates(month_log: DataFrame) -> DataFrame:
    """Select the candidate with the highest mean fold accuracy in each run."""
    validation = month_log.filter(F.col("split") == "validation")
    valid_rows = drop_null_rows(
        validation, ["candidate", "fold", "label", "prediction"]
    )
    fold_scores = (
        _deduplicate_predictions(valid_rows, "fold", "label", "prediction")
        .groupBy("run_id", "candidate", "fold")
        .agg(metrics.accuracy().alias("accuracy"))
    )
    best_params = metrics.select_best_params(
        fold_scores, "accuracy", ["run_id"], TIE_TOLERANCE
    )
    return best_params.withColumnRenamed("mean_score", "mean_accuracy")


def month_counts(month_log: DataFrame) -> DataFrame:
    """Compute test precision and recall per run and month, with the underlying counts."""
    valid_rows = drop_null_rows(
        month_log.filter(F.col("split") == "test"), ["label", "prediction"]
    )
    return (
        metrics.prediction_counts(
            _deduplicate_predictions(valid_rows, "label", "prediction"),
            ["run_id"],
            "month",
        )
        .withColumn("month_precision", F.try_divide("n_correct", "n_predicted"))
        .withColumn("month_recall", F.try_divide("n_correct", "n_actual"))
    )


def calibration_bins(month_log: DataFrame) -> DataFrame:
    """Compute top-1 accuracy and log loss per run across ten equal-width confidence bins."""
    probabilities = F.col("probabilities")
    is_valid = (
        (F.col("split") == "test")
        & F.col("label").isin(*MONTHS)
        & (F.size(probabilities) == len(MONTHS))
        & F.forall(probabilities, lambda probability: probability.between(0, 1))
    )
    confidence = F.array_max(probabilities)
    label_probability = F.try_element_at(probabilities, F.col("label"))
    rows = _deduplicate_predictions(
        month_log.filter(is_valid),
        confidence.alias("confidence"),
        (F.array_position(probabilities, confidence) == F.col("label"))
        .cast("int")
        .alias("hit"),
        (-F.ln(F.greatest(label_probability, F.lit(MIN_PROBABILITY)))).alias("loss"),
    )
    bin_no = F.least(
        F.col("confidence") * CONFIDENCE_BINS, F.lit(CONFIDENCE_BINS - 1)
    ).cast("int")
    return rows.groupBy("run_id", bin_no.alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg("hit").alias("hit_rate"),
        F.avg("loss").alias("log_loss"),
    )
