"""Settings and training reports for the strong/weak flare classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.models.logistic import (
    LogisticModel,
    L2Penalty,
    cross_validate,
    fit_logistic,
    fit_logistic_batch,
)
from flaresight.models.tuning import GRID_VALUE, NO_FOLD
from flaresight.operators.splitting import deduplicate_with_counts
from flaresight.operators.validation import drop_null_rows
from flaresight.plans.flares import STRONG, WEAK
from flaresight.schemas import FLARE_FEATURES, MEASURES
from flaresight.sources.tables import local_table

ROW_KEY = ("row_id",)
TEST_SHARE = 0.2
MAX_ITER = 10
REG_PARAMS = tuple(tenths / 10 for tenths in range(1, 10))


def coefficient_table(flares: DataFrame) -> DataFrame:
    """Fit the baseline classifier to convergence and return one row per term.

    The result is empty unless both classes are present.
    """
    model = fit_logistic(flares, FLARE_FEATURES, ROW_KEY)
    terms = zip(["intercept", *model.features], [model.intercept, *model.coefficients])
    return local_table(
        flares.sparkSession,
        [(*term, model.objective) for term in terms if model.saw_both_labels],
        "term string, coefficient double, objective double",
    )


def regularization_path(
    flares: DataFrame, reg_params: Sequence[float] = REG_PARAMS
) -> DataFrame:
    """Return the converged, standardized coefficients for each regularization strength.

    The result is empty unless both classes are present.
    """
    fit_configs = [
        (L2Penalty(reg_param, standardized=True), NO_FOLD) for reg_param in reg_params
    ]
    models = fit_logistic_batch(flares, FLARE_FEATURES, ROW_KEY, fit_configs)
    path_df = local_table(
        flares.sparkSession,
        [
            (reg_param, *model.standardized(), model.objective)
            for reg_param, model in zip(reg_params, models)
            if model.saw_both_labels
        ],
        "reg_param double, intercept double, coefficients array<double>, objective double",
    )
    return path_df.withColumn("reg_param", F.col("reg_param").cast(GRID_VALUE))


def cross_validation_scores(
    flares: DataFrame, reg_params: Sequence[float] = REG_PARAMS
) -> DataFrame:
    """Return the held-out ROC AUC for each regularization strength and fold."""
    scores = cross_validate(
        flares, FLARE_FEATURES, ROW_KEY, reg_params, MAX_ITER
    ).scores
    return scores.drop("candidate").withColumn(
        "reg_param", F.col("reg_param").cast(GRID_VALUE)
    )


def fit_reviewed_labels(reviewed: DataFrame) -> LogisticModel:
    """Fit a classifier on the reviewed label sheet, including duplicate and conflicting rows."""
    valid_df = drop_null_rows(reviewed, MEASURES).filter(
        F.col("label").isin(WEAK, STRONG)
    )
    columns = [*MEASURES, "label"]
    return fit_logistic(
        deduplicate_with_counts(valid_df, columns), MEASURES, columns, weight="n_copies"
    )
