"""Parsing, train/test splitting and duplicate profiling for the month models' training records."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaresight.functions.json_values import LENIENT_INTEGER, read_object
from flaresight.operators.features import Scaler, square_features
from flaresight.operators.projection import prevent_filter_pushdown
from flaresight.operators.splitting import (
    SEED,
    deduplicate_with_counts,
    split_train_test,
)
from flaresight.operators.validation import filter_valid_rows, first_null_field
from flaresight.schemas import MATCH_FIELDS, MONTH_FEATURES, RECORD_FIELDS

TEST_SHARE = 0.2


def parse_match_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into matches. Invalid rows keep the raw ``line`` and get a ``reason``."""
    json_fields = dict.fromkeys(MATCH_FIELDS, LENIENT_INTEGER)
    month = F.col("imonth")
    checks = {"not_json": F.col("_match")} | {
        name: F.col(name) for name in RECORD_FIELDS
    }
    parsed = (
        lines.withColumn("_match", read_object(F.col("line"), json_fields))
        .select("*", "_match.*")
        .withColumn("imonth", F.when(month.between(1, 12), month.cast("int")))
        .withColumn("reason", first_null_field(checks))
        .withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
        .drop("_match")
    )
    return prevent_filter_pushdown(parsed, [*MATCH_FIELDS, "line", "reason"])


def valid_matches(lines: DataFrame) -> DataFrame:
    """Return the valid match records, including duplicates."""
    return filter_valid_rows(parse_match_lines(lines)).drop("line")


def distinct_records(matches: DataFrame) -> DataFrame:
    """Return the distinct combinations of the four features and the month."""
    return matches.select(*RECORD_FIELDS).distinct()


def split_then_merge(
    matches: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Split into train and test sets, then deduplicate each. A record can appear in both."""
    lines = split_train_test(matches, ["line_id"], test_share, seed)
    return deduplicate_with_counts(lines, ["split", *RECORD_FIELDS])


def merge_then_split(
    matches: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Deduplicate before splitting, so that no test record leaks into the training set."""
    return split_train_test(distinct_records(matches), RECORD_FIELDS, test_share, seed)


def compute_split_leakage(
    matches: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Compute the actual and expected train/test overlap of :func:`split_then_merge` per month."""
    line_count = F.col("lines")
    test_count = F.col("in_test")
    overlap_prob = 1 - F.pow(1 - test_share, line_count) - F.pow(test_share, line_count)
    return (
        split_train_test(matches, ["line_id"], test_share, seed)
        .groupBy(*RECORD_FIELDS)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("split") == "test").alias("in_test"),
        )
        .groupBy("imonth")
        .agg(
            F.sum(line_count).alias("n_lines"),
            F.count("*").alias("n_records"),
            F.count_if(test_count < line_count).alias("n_train"),
            F.count_if(test_count > 0).alias("n_test"),
            F.count_if((test_count > 0) & (test_count < line_count)).alias("n_both"),
            F.sum(F.when(line_count > 1, overlap_prob).otherwise(0.0)).alias(
                "expected_both"
            ),
        )
    )


def kernel_features() -> list[Column]:
    """Return the kernel model's eight inputs: each feature followed by its square."""
    return square_features(MONTH_FEATURES)


def scaled_kernel_features(train_records: DataFrame) -> list[Column]:
    """Return :func:`kernel_features`, standardised with a scaler fitted on ``train_records``."""
    features = kernel_features()
    return Scaler.fit(train_records, features).rounded().standardize(features)


def with_feature_vectors(records: DataFrame) -> DataFrame:
    """Add :func:`kernel_features` as the arrays ``features`` (raw) and ``scaled``."""
    features = kernel_features()
    scaled = Scaler.fit(records, features).standardize(features)
    return records.withColumns(
        {"features": F.array(*features), "scaled": F.array(*scaled)}
    )


def frequent_records(
    matches: DataFrame, splits: int, min_support: float = 0.002
) -> DataFrame:
    """Find frequent records (heavy hitters) in a single pass.

    Returns every record that makes up at least ``min_support`` of the rows, and none below half of
    that. Each of the ``splits`` input partitions sends a frequent-items sketch to one of about
    sqrt(``splits``) reducers, whose top-k lists are then summed.
    A sketch that tracks m records miscounts each by less than 4 / m of its rows, and a top-k list
    includes every record above 1 / k of them. Each error is bounded by ``min_support`` / 8.
    """
    top_k = F.lit(math.ceil(8 / min_support))
    max_tracked = F.lit(math.ceil(32 / min_support))
    num_reducers = math.isqrt(max(splits, 1))
    partial_top_k = matches.groupBy(
        (F.spark_partition_id() % num_reducers).alias("merger")
    ).agg(
        F.count("*").alias("n"),
        F.call_function(
            "approx_top_k", F.concat_ws(",", *RECORD_FIELDS), top_k, max_tracked
        ).alias("top"),
    )
    return (
        partial_top_k.agg(
            F.sum("n").alias("n_matches"), F.flatten(F.collect_list("top")).alias("top")
        )
        .select("n_matches", F.inline("top"))
        .groupBy("item", "n_matches")
        .agg(F.sum("count").alias("n_copies"))
        .filter(F.col("n_copies") >= 0.75 * min_support * F.col("n_matches"))
        .withColumn(
            "record", F.from_csv("item", matches.select(*RECORD_FIELDS).schema.toDDL())
        )
        .select("record.*", "n_copies", "n_matches")
    )
