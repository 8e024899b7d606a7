"""Jobs that train and apply models to classify flares as strong or weak."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.jobs.flares import load_validated_catalogue
from flaresight.jobs.inputs import load_reviews
from flaresight.jobs.result import JobResult
from flaresight.models.logistic import (
    LogisticModel,
    cross_validate,
    fit_logistic,
    fit_logistic_pipeline,
)
from flaresight.models.tuning import GRID_VALUE
from flaresight.operators.metrics import accuracy, rmse
from flaresight.operators.ordering import add_row_index, preview
from flaresight.operators.splitting import (
    SEED,
    filter_split,
    split_train_test,
    union_splits,
)
from flaresight.plans.flare_models import (
    MAX_ITER,
    REG_PARAMS,
    ROW_KEY,
    TEST_SHARE,
    fit_reviewed_labels,
)
from flaresight.plans.flares import labelled_flares
from flaresight.schemas import FLARE_FEATURES, REVIEW_FIELDS
from flaresight.sources.folders import require_new_path
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import write_table
from flaresight.sources.text import sink_csv


def _split_flares(
    spark: SparkSession, catalogue: str, output: str, strict: bool, seed: int
) -> DataFrame:
    """Assign labelled flares to train and test splits.

    Jobs read the result repeatedly, so it is materialized with only the required columns.
    """
    require_new_path(spark, output)
    flares_df = labelled_flares(
        load_validated_catalogue(spark, catalogue, output, strict)
    )
    projected_df = flares_df.select("row_id", *REVIEW_FIELDS)
    return materialize(split_train_test(projected_df, ROW_KEY, TEST_SHARE, seed))


def _write_predictions_and_metrics(
    predictions_df: DataFrame, metric: Column, output: str
) -> JobResult:
    """Write predictions and per-split metrics, and return predictions joined to their metric."""
    stored_df = write_table(predictions_df, f"{output}/predictions")
    metrics_df = write_table(
        stored_df.groupBy("split").agg(metric), f"{output}/metrics"
    )
    # Broadcast the metrics, which have only one row per split.
    result_df = stored_df.join(F.broadcast(metrics_df), "split").select(
        *stored_df.columns, metrics_df.columns[-1]
    )
    return JobResult(result_df, {"Train and test scores": metrics_df})


def classify_flares(
    spark: SparkSession,
    catalogue: str,
    output: str,
    strict: bool = False,
    seed: int = SEED,
    index: bool = False,
) -> JobResult:
    """Step 1: export rule-labelled flares, train a classifier on them, and report its accuracy.

    If ``index`` is set, the first column of the export is a zero-based row index in sheet order.
    """
    flares_df = _split_flares(spark, catalogue, output, strict, seed)
    export_df = add_row_index(flares_df, ROW_KEY, start=0) if index else flares_df
    sink_csv(export_df.drop("row_id", "split"), f"{output}/labelled_flares")
    model = fit_logistic(
        filter_split(flares_df, "train"), FLARE_FEATURES, ROW_KEY, max_iter=MAX_ITER
    )
    scored_df = model.transform(flares_df).select(
        "row_id", "flareid", "label", "split", "prediction"
    )
    return _write_predictions_and_metrics(
        scored_df, accuracy().alias("accuracy"), output
    )


def tune_logistic(
    spark: SparkSession,
    catalogue: str,
    output: str,
    strict: bool = False,
    seed: int = SEED,
) -> JobResult:
    """Tune the classifier's regularization by cross-validation, and report train and test RMSE."""
    flares_df = _split_flares(spark, catalogue, output, strict, seed)
    train_df = filter_split(flares_df, "train").select("row_id", *REVIEW_FIELDS)
    preview_df = write_table(preview(train_df, ROW_KEY), f"{output}/preview")
    cv_result = cross_validate(
        train_df, FLARE_FEATURES, ROW_KEY, REG_PARAMS, MAX_ITER, seed=seed
    )
    reg_param = F.lit(cv_result.params["reg_param"]).cast(GRID_VALUE).alias("reg_param")
    scored_df = cv_result.model.transform(flares_df).select(
        "row_id", "label", "split", "probability", "prediction", reg_param
    )
    result = _write_predictions_and_metrics(scored_df, rmse().alias("rmse"), output)
    reports = {
        "First train rows": preview_df.orderBy(*ROW_KEY),
        "Fold scores": cv_result.scores,
    }
    return JobResult(result.rows, {**reports, **result.reports})


def export_flare_model(
    spark: SparkSession,
    catalogue: str,
    output: str,
    reg_param: float = REG_PARAMS[0],
    strict: bool = False,
    seed: int = SEED,
) -> JobResult:
    """Save the classifier as a standard Spark ML model, reload it, and evaluate both splits."""
    flares_df = _split_flares(spark, catalogue, output, strict, seed)
    train_df = filter_split(flares_df, "train")
    test_df = filter_split(flares_df, "test")
    if train_df.isEmpty():
        scored_df = flares_df.limit(0).withColumns(
            {"probability": F.lit(0.0), "prediction": F.lit(0)}
        )
    else:
        fit_logistic_pipeline(train_df, FLARE_FEATURES, reg_param, MAX_ITER).save(
            f"{output}/model"
        )
        model = PipelineModel.load(f"{output}/model")
        scored_df = union_splits(model.transform(train_df), model.transform(test_df))
        scored_df = scored_df.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    columns = (
        "row_id",
        "label",
        "split",
        "probability",
        F.col("prediction").cast("int"),
    )
    return _write_predictions_and_metrics(
        scored_df.select(*columns), accuracy().alias("accuracy"), output
    )


def train_on_reviews(spark: SparkSession, reviews: str, model: str) -> None:
    """Train a classifier on the manually reviewed labels and save the model."""
    require_new_path(spark, model)
    fit_reviewed_labels(load_reviews(spark, reviews)).save(spark, model)


def score_catalogue(
    spark: SparkSession, catalogue: str, model: str, output: str, strict: bool = False
) -> JobResult:
    """Score every valid flare with a saved model. A model trained on one class scores no rows."""
    require_new_path(spark, output)
    classifier = LogisticModel.load(spark, model)
    flares_df = labelled_flares(
        load_validated_catalogue(spark, catalogue, output, strict)
    )
    scored_df = classifier.transform(
        flares_df.filter(F.lit(classifier.saw_both_labels))
    ).select("row_id", F.col("label").alias("rule_label"), "probability", "prediction")
    return JobResult(write_table(scored_df, f"{output}/scored_flares"))
