"""Per-group evaluation metrics. Inputs have a ``label`` and a ``prediction`` or ``score``."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flaresight.operators.ordering import compute_range_bounds, running_totals


def accuracy(label_col: str = "label") -> Column:
    """Return an aggregate expression for the fraction of predictions that match the label."""
    return F.avg((F.col("prediction") == F.col(label_col)).cast("double"))


def rmse(label_col: str = "label") -> Column:
    """Return an aggregate expression for the root mean squared error of the predictions."""
    return F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(label_col), 2)))


def prediction_counts(
    rows: DataFrame, by: Sequence[str], class_col: str = "class"
) -> DataFrame:
    """Count predicted, actual and correctly predicted rows per group and class."""
    confusion = rows.groupBy(*by, "label", "prediction").count()
    predicted = F.col("prediction") == F.col(class_col)
    actual = F.col("label") == F.col(class_col)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        confusion.withColumn(
            class_col, F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy(*by, class_col)
        .agg(
            count_where(predicted).alias("n_predicted"),
            count_where(actual).alias("n_actual"),
            count_where(predicted & actual).alias("n_correct"),
        )
    )


def _label_count_aggregates() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("n_strong"),
        F.count_if(F.col("label") == 0).alias("n_weak"),
    ]


def _roc_points(
    rows: DataFrame, by: Sequence[str], cuts: Sequence[float] | None
) -> DataFrame:
    """Count labels per distinct score, plus cumulative ``n_true``/``n_false`` at or above it."""
    return running_totals(
        rows.groupBy(*by, "score").agg(*_label_count_aggregates()),
        ["score"],
        {"point_no": F.lit(1), "n_true": F.col("n_strong"), "n_false": F.col("n_weak")},
        by,
        descending=True,
        cuts=compute_range_bounds(rows, "score") if cuts is None else cuts,
    )


def roc_curve(
    rows: DataFrame, by: Sequence[str], cuts: Sequence[float] | None = None
) -> DataFrame:
    """Return one ROC point per group and distinct score, numbered by descending ``threshold``."""
    return _roc_points(rows, by, cuts).select(
        *by,
        "point_no",
        F.col("score").alias("threshold"),
        "n_true",
        "n_false",
        F.try_divide("n_true", "n_true_overall").alias("true_rate"),
        F.try_divide("n_false", "n_false_overall").alias("false_rate"),
    )


def area_under_roc(
    rows: DataFrame, by: Sequence[str], cuts: Sequence[float] | None = None
) -> DataFrame:
    """Compute ``n_strong``, ``n_weak`` and the exact ``auc`` per group.

    AUC is the fraction of strong-weak pairs ranked correctly, with ties counting as half, and is
    null if either class is absent. It is computed from cumulative counts without enumerating pairs.
    """
    u_statistic = F.sum(F.col("n_weak") * (F.col("n_true") - F.col("n_strong") / 2))
    n_strong = F.max("n_true")
    n_weak = F.max("n_false")
    return (
        _roc_points(rows, by, cuts)
        .groupBy(*by)
        .agg(
            n_strong.alias("n_strong"),
            n_weak.alias("n_weak"),
            F.try_divide(u_statistic, n_strong.cast("double") * n_weak).alias("auc"),
        )
    )


def approx_area_under_roc(
    rows: DataFrame, by: Sequence[str], error: float = 0.0045
) -> DataFrame:
    """Approximate :func:`area_under_roc` to within ``error`` for any scores, without sorting rows.

    Each label's scores are summarised by evenly spaced quantiles from a mergeable sketch. Quantile
    spacing uses 90% of the ``error`` budget and the sketch uses the rest; the AUC of the two
    summaries is computed exactly.
    """
    num_points = math.ceil(1 / (0.9 * error))
    probabilities = F.lit((np.arange(num_points) + 0.5) / num_points)

    def quantiles(label: int) -> Column:
        scores = F.when(F.col("label") == label, F.col("score"))
        return F.percentile_approx(scores, probabilities, math.ceil(2 / (0.1 * error)))

    def count_greater_pairs(left_col: str, right_col: str) -> Column:
        """Count pairs whose left score is strictly greater, using the left scores' rank sum."""
        left = F.transform(
            left_col, lambda s: F.struct(s.alias("score"), F.lit(0).alias("lost"))
        )
        right = F.transform(
            right_col, lambda s: F.struct(s.alias("score"), F.lit(1).alias("lost"))
        )
        merged = F.sort_array(F.concat(left, right))
        ranks = F.transform(merged, lambda entry, index: index * (1 - entry["lost"]))
        return F.aggregate(ranks, F.lit(0.0), lambda acc, x: acc + x) - math.comb(
            num_points, 2
        )

    pair_diff = count_greater_pairs("strong", "weak") - count_greater_pairs(
        "weak", "strong"
    )
    return (
        rows.groupBy(*by)
        .agg(
            *_label_count_aggregates(),
            quantiles(1).alias("strong"),
            quantiles(0).alias("weak"),
        )
        .select(
            *by,
            "n_strong",
            "n_weak",
            (0.5 + pair_diff / (2 * num_points**2)).alias("auc"),
        )
    )


def select_best_params(
    fold_scores: DataFrame, score_col: str, by: Sequence[str], tolerance: float = 1e-12
) -> DataFrame:
    """Select the ``candidate`` with the highest ``mean_score`` across folds for each group.

    Null scores are excluded from the mean. Means within ``tolerance`` of the best count as ties,
    which go to the smallest candidate. Also returns ``n_folds``, ``n_candidates`` and ``n_tied``.
    """
    means = fold_scores.groupBy(*by, "candidate").agg(
        F.avg(score_col).alias("mean_score"),
        F.count(score_col).cast("int").alias("n_folds"),
    )
    max_mean = F.max("mean_score").over(Window.partitionBy(*by))
    best_candidate = F.min(
        F.when(F.col("tied"), F.struct("candidate", "mean_score", "n_folds"))
    )
    return (
        means.withColumn(
            "tied", max_mean.isNull() | (max_mean - F.col("mean_score") <= tolerance)
        )
        .groupBy(*by)
        .agg(
            best_candidate.alias("winner"),
            F.count("*").cast("int").alias("n_candidates"),
            F.count_if("tied").cast("int").alias("n_tied"),
        )
        .select(*by, "winner.*", "n_candidates", "n_tied")
    )
