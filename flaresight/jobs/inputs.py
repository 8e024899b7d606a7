"""Loaders for job inputs. A path may contain either a Parquet table or its raw source files."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flaresight.functions.numbers import parse_integer
from flaresight.operators.ordering import add_row_index
from flaresight.operators.validation import enforce_schema
from flaresight.plans.sheets import (
    parse_flare_sheets,
    parse_link_sheets,
    parse_review_sheets,
)
from flaresight.schemas import REVIEW_FIELDS, TABLES
from flaresight.sources.folders import read_leading_bytes
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import input_files, read_parquet
from flaresight.sources.text import scan_lines
from flaresight.sources.workbooks import read_workbook_folder, workbook_files

PARQUET_MAGIC = b"PAR1"
MAX_HEADER_BYTES = 2**16

# Lineage columns for workbook rows, so quarantined rows can be traced to their source file and row.
SHEET_LINEAGE_SCHEMA = "file_name string, row_no int, sheet_problem string"
LINEAGE_COLUMNS = ("row_id", "file_name", "row_no", "sheet_problem")


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return read_leading_bytes(spark, path, len(PARQUET_MAGIC)) == PARQUET_MAGIC


def _sheet_rows_to_table(
    sheet_rows_df: DataFrame, table: str, id_column: str | None = None
) -> DataFrame:
    df = materialize(sheet_rows_df.withColumnRenamed("reason", "sheet_problem"))
    if id_column:
        file_names_df = df.select("file_name").distinct().orderBy("file_name")
        file_ids_df = materialize(
            file_names_df.withColumn("_file", F.monotonically_increasing_id())
        )
        joined_df = df.join(file_ids_df, "file_name")
        df = materialize(add_row_index(joined_df, ["_file", "row_no"], id_column))
    return enforce_schema(df, f"{TABLES[table]}, {SHEET_LINEAGE_SCHEMA}")


def _load_lines(
    spark: SparkSession, path: str, table: str, time_column: str
) -> DataFrame:
    if _is_parquet(spark, path):
        return read_parquet(spark, path, table)
    lines_df = scan_lines(spark, path).withColumnRenamed("modified_at", time_column)
    return enforce_schema(lines_df, TABLES[table])


def load_workbooks(
    spark: SparkSession, path: str, kind: str | None = None
) -> DataFrame:
    """Load the ``workbooks`` table from Parquet or from ``.xlsx`` files of a single ``kind``."""
    if _is_parquet(spark, path):
        return read_parquet(spark, path, "workbooks")
    return read_workbook_folder(spark, path, kind)


def load_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``flare_catalogue`` table from Parquet or flare workbooks."""
    if _is_parquet(spark, path):
        return read_parquet(spark, path, "flare_catalogue")
    sheet_rows_df = parse_flare_sheets(read_workbook_folder(spark, path, "flares"))
    return _sheet_rows_to_table(sheet_rows_df, "flare_catalogue", "row_id")


def _load_label_export(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV files with a shared header and optional index. Non-integer values become null."""
    leading_text = read_leading_bytes(spark, path, MAX_HEADER_BYTES).decode(
        "utf-8-sig", "replace"
    )
    header = next(csv.reader(leading_text.splitlines()), REVIEW_FIELDS)
    schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = spark.read.schema(schema).csv(path, header=True, enforceSchema=False)
    typed_df = raw_df.withColumns(
        {name: parse_integer(F.col(name)) for name in REVIEW_FIELDS}
    )
    return enforce_schema(typed_df, TABLES["reviewed_flares"])


def load_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``reviewed_flares`` table from Parquet, label workbooks, or a CSV label export."""
    if _is_parquet(spark, path):
        return read_parquet(spark, path, "reviewed_flares")
    if not input_files(workbook_files(spark, path))[1]:
        return _load_label_export(spark, path)
    sheet_rows_df = parse_review_sheets(read_workbook_folder(spark, path, "reviews"))
    return _sheet_rows_to_table(sheet_rows_df, "reviewed_flares")


def load_links(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``post_links`` table from Parquet or link workbooks."""
    if _is_parquet(spark, path):
        return read_parquet(spark, path, "post_links")
    sheet_rows_df = parse_link_sheets(read_workbook_folder(spark, path, "links"))
    links_df = sheet_rows_df.withColumnRenamed("received_at", "collected_at")
    return _sheet_rows_to_table(links_df, "post_links", "link_id")


def load_pages(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``post_pages`` table from Parquet."""
    return read_parquet(spark, path, "post_pages")


def load_post_lines(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``post_lines`` table from Parquet or JSON Lines files of posts."""
    return _load_lines(spark, path, "post_lines", "scraped_at")


def load_match_lines(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``match_lines`` table from Parquet or JSON Lines files of matches."""
    return _load_lines(spark, path, "match_lines", "written_at")
