"""Queries that read, validate, label and profile flares."""

from pyspark.sql import DataFrame, SparkSession

from flaresight.jobs import flares as jobs
from flaresight.operators.splitting import split_train_test
from flaresight.plans import label_reports
from flaresight.plans.flare_models import ROW_KEY, TEST_SHARE
from flaresight.plans.flares import flare_dates, labelled_flares, strong_flares
from flaresight.queries.running import run_job
from flaresight.sources.tables import read_table


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flare_catalogue")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of each workbook's first sheet, skipping the header."""
    return run_job(jobs.scan_cells, spark, data_dir, "workbooks")


def job_label_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid flare workbook rows with typed columns, a date and a label."""
    return run_job(jobs.label_workbooks, spark, data_dir, "workbooks")


def label_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rule-labelled flares to an indexed CSV and read them back."""
    return run_job(jobs.export_labels, spark, data_dir, "flare_catalogue")


def date_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each flare's spreadsheet serial date to a calendar date."""
    return flare_dates(_catalogue(spark, data_dir))


def quarantine_catalogue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue cells that are missing, non-numeric or out of range."""
    return run_job(jobs.check_catalogue_rows, spark, data_dir, "flare_catalogue")


def split_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled flares deterministically into train and test sets."""
    flares = labelled_flares(_catalogue(spark, data_dir)).select(
        "row_id", "flareid", "label"
    )
    return split_train_test(flares, ROW_KEY, TEST_SHARE)


def repeated_flare_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate flare ids that cause fan-out when labels are joined to dates."""
    reviewed = read_table(spark, data_dir, "reviewed_flares")
    return label_reports.find_duplicate_ids(_catalogue(spark, data_dir), reviewed)


def reviewed_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manually reviewed labels with the rule-based labels."""
    reviewed = read_table(spark, data_dir, "reviewed_flares")
    return label_reports.compute_label_agreement(_catalogue(spark, data_dir), reviewed)


def label_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise flares by energy band and the rule that determined their label."""
    return label_reports.rule_breakdown(labelled_flares(_catalogue(spark, data_dir)))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flares labelled strong under alternative count thresholds."""
    return label_reports.threshold_sweep(labelled_flares(_catalogue(spark, data_dir)))


def strongest_flares_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest strong flares per year and month."""
    return label_reports.strongest_by_month(strong_flares(_catalogue(spark, data_dir)))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the five measures for weak and for strong flares."""
    return label_reports.measure_quantiles(labelled_flares(_catalogue(spark, data_dir)))
