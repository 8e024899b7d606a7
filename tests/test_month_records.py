"""Tests for the month models' train/test splits, cross-validation folds and feature maps."""

import math
from collections import Counter

import numpy as np
import pytest

from flaresight.plans.records import frequent_records
from flaresight.queries import month_models
from flaresight.schemas import RECORD_FIELDS
from tests.brute_force import read_table_rows
from tests.builders import write_tables
from tests.compare import assert_same_rows, run_sql

RECORD_KEY_COLUMNS = list(RECORD_FIELDS)


def count_lines_per_record(data_dir):
    return (
        run_sql("read_matches", data_dir).to_pandas().groupby(RECORD_KEY_COLUMNS).size()
    )


def test_training_set_counts_each_line_exactly_once(spark, any_dir):
    line_counts = count_lines_per_record(any_dir)
    dataset = month_models.month_training_set(spark, any_dir).toPandas()
    assert not dataset.duplicated(["split", *RECORD_KEY_COLUMNS]).any()
    assert (
        dataset.groupby(RECORD_KEY_COLUMNS).n_copies.sum().to_dict()
        == line_counts.to_dict()
    )
    test_counts = (
        dataset[dataset.split == "test"].set_index(RECORD_KEY_COLUMNS).n_copies
    )
    for n_total, n_test in [
        (line_counts.sum(), test_counts.sum()),
        (line_counts.max(), test_counts[line_counts.idxmax()]),
    ]:
        assert abs(n_test - 0.2 * n_total) <= 2 * math.sqrt(n_total)


def test_split_leakage_report_matches_training_set(spark, any_dir):
    expected = []
    for month, month_pdf in (
        month_models.month_training_set(spark, any_dir).toPandas().groupby("imonth")
    ):
        line_counts = month_pdf.groupby(RECORD_KEY_COLUMNS).n_copies.sum()
        split_counts = Counter(month_pdf.split)
        expected.append(
            {
                "imonth": int(month),
                "n_lines": int(line_counts.sum()),
                "n_records": len(line_counts),
                "n_train": split_counts["train"],
                "n_test": split_counts["test"],
                "n_both": len(month_pdf) - len(line_counts),
                "expected_both": float((1 - 0.8**line_counts - 0.2**line_counts).sum()),
            }
        )
    assert_same_rows(month_models.split_leakage(spark, any_dir), expected)
    for row in expected:
        assert (
            abs(row["n_both"] - row["expected_both"])
            <= 2 + 4 * abs(row["expected_both"]) ** 0.5
        )


def test_folds_are_stratified_by_month(spark, any_dir):
    folds_pdf = month_models.stratified_month_folds(spark, any_dir).toPandas()
    assert sorted(folds_pdf.set_index(RECORD_KEY_COLUMNS).index) == sorted(
        count_lines_per_record(any_dir).index
    )
    for _, month_pdf in folds_pdf.groupby("imonth"):
        assert np.ptp(np.bincount(month_pdf.fold, minlength=5)) <= 1


@pytest.mark.parametrize(
    "query",
    [
        month_models.month_training_set,
        month_models.stratified_month_folds,
        month_models.approx_kernel_features,
        month_models.bagged_month_predictions,
        month_models.scaled_svm_probabilities,
    ],
)
def test_results_are_independent_of_input_order(spark, data_dir, tmp_path, query):
    reversed_dir = write_tables(
        tmp_path, match_lines=read_table_rows(data_dir, "match_lines")[::-1]
    )
    assert sorted(query(spark, reversed_dir).collect()) == sorted(
        query(spark, data_dir).collect()
    )


def test_embeddings_approximate_rbf_kernel(spark, any_dir):
    embeddings_pdf = month_models.approx_kernel_features(spark, any_dir).toPandas()
    joined_pdf = embeddings_pdf.merge(
        run_sql("squared_month_features", any_dir).to_pandas(),
        "outer",
        RECORD_KEY_COLUMNS,
    )
    features = np.stack(joined_pdf.scaled)
    embeddings = np.stack(joined_pdf.embedding)
    kernel = np.exp(-np.square(features[:, None] - features).sum(axis=2) / 2)
    assert embeddings.shape[1] <= 256
    assert np.abs(embeddings @ embeddings.T - kernel).mean() < 0.07


def test_frequent_records_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(600_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3 "
        "ELSE id END AS ftpcs",
        *(f"1L AS {name}" for name in RECORD_KEY_COLUMNS[1:-1]),
        "1 AS imonth",
    )
    heavy_hitters = frequent_records(df, splits=8).collect()
    assert {row.n_matches for row in heavy_hitters} == {600_000}
    assert {r.ftpcs: r.n_copies for r in heavy_hitters} == pytest.approx(
        {-1: 200_000, -2: 2_000}, abs=300
    )


def test_approx_frequent_matches_are_within_error_bounds(spark, any_dir):
    line_counts = count_lines_per_record(any_dir)
    heavy_hitters = (
        month_models.approx_frequent_matches(spark, any_dir)
        .toPandas()
        .set_index(RECORD_KEY_COLUMNS)
    )
    frequencies = line_counts / line_counts.sum()
    assert set(heavy_hitters.n_matches) == {line_counts.sum()}
    assert set(line_counts[frequencies >= 0.002].index) <= set(heavy_hitters.index)
    assert set(heavy_hitters.index) <= set(line_counts[frequencies >= 0.001].index)
    assert (
        heavy_hitters.n_copies - line_counts[heavy_hitters.index]
    ).abs().max() <= 0.001 * line_counts.sum()
