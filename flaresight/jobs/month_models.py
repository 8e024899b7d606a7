"""Jobs that prepare the matches for training and predict their month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.jobs.inputs import load_match_lines
from flaresight.jobs.result import JobResult
from flaresight.models.bagging import sampling_rate_sweep
from flaresight.models.svm import grid_search
from flaresight.models.tuning import GRID_VALUE
from flaresight.operators.metrics import accuracy
from flaresight.operators.projection import union_by_name
from flaresight.operators.splitting import SEED, filter_split
from flaresight.operators.validation import (
    filter_valid_rows,
    drop_null_rows,
    quarantine,
    filter_rejected_rows,
)
from flaresight.plans import records
from flaresight.plans.month_models import (
    FOREST_SIZES,
    MONTH_TARGET,
    SAMPLING_RATES,
    SVM_GRID,
    SVM_TEST_SHARE,
)
from flaresight.schemas import MATCH_FIELDS, MONTHS, RECORD_FIELDS
from flaresight.sources.folders import require_new_path
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import local_table, write_table


def _load_validated_matches(
    spark: SparkSession, matches: str, output: str, strict: bool
) -> DataFrame:
    require_new_path(spark, output)
    parsed_df = materialize(records.parse_match_lines(load_match_lines(spark, matches)))
    quarantine(
        filter_rejected_rows(parsed_df, "line_id", "line"),
        f"{output}/quarantine/matches",
        strict,
    )
    return filter_valid_rows(parsed_df).select("line_id", *MATCH_FIELDS)


def _split_train_test(
    valid_df: DataFrame, test_fraction: float, dedup_first: bool, seed: int
) -> DataFrame:
    split_fn = records.merge_then_split if dedup_first else records.split_then_merge
    return materialize(
        split_fn(valid_df, test_fraction, seed).select("split", *RECORD_FIELDS)
    )


def load_matches(
    spark: SparkSession, matches: str, output: str, strict: bool = False
) -> JobResult:
    """Load the training file into a typed table and report the number of valid matches."""
    valid_df = write_table(
        _load_validated_matches(spark, matches, output, strict), f"{output}/matches"
    )
    metrics = write_table(
        valid_df.agg(F.count("*").alias("n_matches")), f"{output}/metrics"
    )
    return JobResult(valid_df, {"Valid matches": metrics})


def write_training_set(
    spark: SparkSession,
    matches: str,
    output: str,
    strict: bool = False,
    seed: int = SEED,
) -> JobResult:
    """Split the matches into train and test sets, deduplicate within each set, and write both."""
    split_df = records.split_then_merge(
        _load_validated_matches(spark, matches, output, strict), seed=seed
    )
    split_df.write.partitionBy("split").parquet(f"{output}/records")
    stored_df = spark.read.schema(split_df.schema).parquet(f"{output}/records")
    return JobResult(stored_df.select(*split_df.columns))


def count_bagged_predictions(
    split_df: DataFrame, rates: Sequence[float], seed: int
) -> DataFrame:
    """Tune and refit bagged trees per sampling rate, and count test records by predicted month."""
    train_df = filter_split(split_df, "train")
    test_df = filter_split(split_df, "test")
    counts = sampling_rate_sweep(
        train_df, test_df, MONTH_TARGET, rates, FOREST_SIZES, seed
    )
    typed_counts = counts.withColumn(
        "sampling_rate", F.col("sampling_rate").cast(GRID_VALUE)
    )
    return typed_counts.withColumnRenamed("prediction", "predicted_month")


def month_bagging(
    spark: SparkSession,
    matches: str,
    output: str,
    strict: bool = False,
    dedup_first: bool = False,
    repeats: int = 1,
    seed: int = SEED,
) -> JobResult:
    """Step 4: predict the month with tuned bagged trees at four sampling rates.

    ``dedup_first`` deduplicates before the split, so no test record leaks into the training set.
    Each of the ``repeats`` runs draws new bootstrap samples from the same split.
    """
    valid_df = _load_validated_matches(spark, matches, output, strict)
    split_df = _split_train_test(valid_df, records.TEST_SHARE, dedup_first, seed)
    sweeps = (
        count_bagged_predictions(split_df, SAMPLING_RATES, seed + i).withColumn(
            "repeat", F.lit(i)
        )
        for i in range(repeats)
    )
    counts = write_table(union_by_name(*sweeps), f"{output}/predicted_months")
    sorted_counts = counts.orderBy("repeat", "sampling_rate", "predicted_month")
    return JobResult(counts, {"Predicted months": sorted_counts})


def month_svm(
    spark: SparkSession,
    matches: str,
    output: str,
    strict: bool = False,
    dedup_first: bool = False,
    standardize: bool = False,
    seed: int = SEED,
) -> JobResult:
    """Predict the month and class probabilities of each test record with a tuned kernel SVM."""
    valid_df = _load_validated_matches(spark, matches, output, strict)
    split_df = _split_train_test(valid_df, SVM_TEST_SHARE, dedup_first, seed)
    train_df = filter_split(split_df, "train")
    features = (
        records.scaled_kernel_features(train_df)
        if standardize
        else records.kernel_features()
    )
    search = grid_search(train_df, features, "imonth", MONTHS, SVM_GRID, seed=seed)

    predictions = drop_null_rows(search.model.transform(split_df), ["prediction"])
    scored_df = write_table(predictions, f"{output}/predictions")
    accuracy_by_split = dict(
        scored_df.groupBy("split").agg(accuracy("imonth")).collect()
    )
    metric_values = {
        **search.params,
        "train_accuracy": accuracy_by_split.get("train"),
        "test_accuracy": accuracy_by_split.get("test"),
        "n_matches": valid_df.count(),
    }
    schema = "c double, sigma double, train_accuracy double, test_accuracy double, n_matches bigint"
    metrics = write_table(
        local_table(spark, [metric_values.values()], schema), f"{output}/metrics"
    )
    metric_cols = {
        name: F.lit(metric_values[name]).cast(dtype) for name, dtype in metrics.dtypes
    }
    return JobResult(
        filter_split(scored_df, "test").withColumns(metric_cols),
        {"Chosen model": metrics},
    )
