"""Jobs that validate, label and export flares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flaresight.jobs.inputs import LINEAGE_COLUMNS, load_catalogue, load_workbooks
from flaresight.jobs.result import JobResult
from flaresight.operators.ordering import add_row_index, compute_range_bounds
from flaresight.operators.validation import (
    filter_valid_rows,
    quarantine,
    filter_rejected_rows,
)
from flaresight.plans.flares import (
    find_invalid_cells,
    validate_catalogue,
    labelled_flares,
)
from flaresight.plans.sheets import parse_flare_sheets
from flaresight.schemas import FLARE_FEATURES, REVIEW_FIELDS, TABLES
from flaresight.sources.folders import require_new_path
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import read_folders, write_table
from flaresight.sources.text import scan_csv, sink_csv
from flaresight.sources.workbooks import scan_workbooks, sheet_cells


def load_validated_catalogue(
    spark: SparkSession,
    catalogue: str,
    output: str,
    strict: bool,
    fields: Sequence[str] = FLARE_FEATURES,
) -> DataFrame:
    """Quarantine rows that fail validation on any of ``fields``, and return the full catalogue.

    Only those fields and the lineage metadata are quarantined, to avoid scanning every column.
    """
    catalogue_df = load_catalogue(spark, catalogue)
    quarantine_cols = [
        name
        for name in catalogue_df.columns
        if name in (*fields, "datemode", *LINEAGE_COLUMNS)
    ]
    rejected_df = filter_rejected_rows(
        validate_catalogue(catalogue_df, fields), *quarantine_cols
    )
    quarantine(rejected_df, f"{output}/quarantine/catalogue", strict)
    return catalogue_df


def check_catalogue_rows(
    spark: SparkSession, catalogue: str, output: str, strict: bool = False
) -> JobResult:
    """Split the catalogue into valid and rejected rows, and list every invalid cell."""
    require_new_path(spark, output)
    validated_df = validate_catalogue(load_catalogue(spark, catalogue))
    quarantine(
        filter_rejected_rows(validated_df), f"{output}/quarantine/catalogue", strict
    )
    filter_valid_rows(validated_df).write.parquet(f"{output}/clean")
    quarantine_paths = [] if strict else [f"{output}/quarantine/catalogue"]
    invalid_cells_df = find_invalid_cells(
        read_folders(spark, quarantine_paths, TABLES["flare_catalogue"])
    )
    return JobResult(
        invalid_cells_df,
        {"Bad cells": invalid_cells_df.groupBy("field", "problem").count()},
    )


def export_labels(
    spark: SparkSession, catalogue: str, output: str, strict: bool = False
) -> JobResult:
    """Export rule-labelled flares as CSV, with a zero-based row index in sheet order."""
    require_new_path(spark, output)
    catalogue_df = load_validated_catalogue(spark, catalogue, output, strict)
    flares_df = labelled_flares(catalogue_df).select("row_id", *REVIEW_FIELDS)
    indexed_df = add_row_index(
        flares_df,
        ["row_id"],
        start=0,
        cuts=compute_range_bounds(catalogue_df, "row_id"),
    )
    sink_csv(indexed_df, f"{output}/labelled_flares")
    return JobResult(scan_csv(spark, f"{output}/labelled_flares", indexed_df.schema))


def scan_cells(
    spark: SparkSession, workbooks: str, output: str, strict: bool = False
) -> JobResult:
    """Write the cell values from the first sheet of each workbook to a table."""
    require_new_path(spark, output)
    workbooks_df = load_workbooks(spark, workbooks).select(
        "workbook_id", "file_name", "content"
    )
    sheet_rows_df = materialize(scan_workbooks(workbooks_df))
    rejected_df = filter_rejected_rows(sheet_rows_df, "workbook_id", "file_name")
    quarantine(rejected_df, f"{output}/quarantine/workbooks", strict)
    return JobResult(write_table(sheet_cells(sheet_rows_df), f"{output}/cells"))


def label_workbooks(
    spark: SparkSession, workbooks: str, output: str, strict: bool = False
) -> JobResult:
    """Parse flare workbooks into a single typed table with dates and labels."""
    require_new_path(spark, output)
    parsed_df = materialize(
        parse_flare_sheets(load_workbooks(spark, workbooks, "flares"))
    )
    rejected_df = filter_rejected_rows(
        parsed_df, "workbook_id", "file_name", "row_no", *FLARE_FEATURES
    )
    quarantine(rejected_df, f"{output}/quarantine/workbooks", strict)
    flares_df = filter_valid_rows(parsed_df).select(
        "workbook_id", "row_no", *REVIEW_FIELDS, "flare_date"
    )
    return JobResult(write_table(flares_df, f"{output}/labelled_flares"))
