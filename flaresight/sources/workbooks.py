"""Read Excel workbooks into DataFrames. Files are not splittable, so parallelism is per file."""

import re
from collections.abc import Collection, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flaresight.sources.folders import get_filesystem_and_path
from flaresight.sources.tables import input_files
from flaresight.sources.xlsx import UNREADABLE_FILE_ERRORS, read_sheet

SHEET_ROW_SCHEMA = """
    row_no int, datemode int,
    cells array<struct<col_no: int, number_value: double, text_value: string>>, reason string
"""


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the ``.xlsx`` files at or under ``path`` using Spark's ``binaryFile`` source."""
    reader = spark.read.options(
        pathGlobFilter="*.{xlsx,XLSX}", recursiveFileLookup=True
    )
    return reader.load(path, "binaryFile").withColumn("path", F.input_file_name())


def _relative_path(spark: SparkSession, path: str) -> Column:
    """Return each file's path relative to ``path``, or to its base directory for a file or glob."""
    fs, root = get_filesystem_and_path(spark, re.sub(r"[^/]*[*?\[{].*", ".", path))
    depth = fs.makeQualified(root).depth() - fs.getFileStatus(root).isFile()
    return F.regexp_replace("path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", "")


def read_workbook_folder(
    spark: SparkSession, path: str, kind: str | None = None
) -> DataFrame:
    """Read one ``.xlsx`` file, or all under a directory, into the ``workbooks`` table schema.

    ``file_name`` is the path relative to the directory. ``workbook_id`` is a hash of that path and
    the file content, so it stays stable if the directory is moved.
    """
    files_df = workbook_files(spark, path)
    paths_df, num_files = input_files(files_df)
    if not num_files:
        raise FileNotFoundError(f"There is no .xlsx file at {path}")
    # Spark's scan skips zero-byte files, but they must still be reported as unreadable.
    empty_files_df = paths_df.join(files_df, "path", "left_anti")
    file_name = _relative_path(spark, path)
    return files_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        F.xxhash64(file_name, "content").alias("workbook_id"),
        F.lit(kind).cast("string").alias("kind"),
        file_name.alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        "content",
    )


def scan_workbooks(
    workbooks_df: DataFrame,
    columns: Collection[int] | None = None,
    sheet_index: int = 0,
    header_rows: int = 1,
) -> DataFrame:
    """Parse one sheet of each workbook into rows of ``row_no``, ``datemode`` and ``cells``.

    Input columns other than ``content`` are passed through. An unreadable file yields a single row
    whose only non-null parsed field is ``reason``. Spark cannot push column pruning into a
    workbook, so pass the required ``columns`` explicitly.
    """
    selected_columns = None if columns is None else frozenset(columns)
    row_schema = StructType.fromDDL(SHEET_ROW_SCHEMA)
    arrow_type = to_arrow_type(row_schema)

    def parse_sheet(content: bytes | None) -> list[tuple]:
        try:
            datemode, rows = read_sheet(content or b"", sheet_index, selected_columns)
        except UNREADABLE_FILE_ERRORS as error:
            return [(None, None, None, f"unreadable file: {error!r}")]
        return [
            (row_no, datemode, cells, None)
            for row_no, cells in rows
            if row_no > header_rows
        ]

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("content")
            for index, content in enumerate(batch["content"]):
                if rows := parse_sheet(content.as_py()):
                    repeated_columns = passthrough.take([index] * len(rows)).columns
                    arrays = [*repeated_columns, *pa.array(rows, arrow_type).flatten()]
                    yield pa.record_batch(
                        arrays, names=[*passthrough.schema.names, *row_schema.names]
                    )

    return workbooks_df.mapInArrow(
        parse_partition, StructType([*workbooks_df.drop("content").schema, *row_schema])
    )


def sheet_cells(sheet_rows_df: DataFrame) -> DataFrame:
    """Explode rows into one row per non-empty cell, with a ``number_value`` or ``text_value``."""
    cells_df = sheet_rows_df.select(
        "workbook_id", "row_no", "datemode", F.inline("cells")
    )
    return cells_df.select(
        "workbook_id", "row_no", "col_no", "datemode", "number_value", "text_value"
    )


def project_by_position(
    sheet_rows_df: DataFrame, layout: Mapping[str, int]
) -> DataFrame:
    """Replace ``cells`` with one struct column per name in ``layout``. Blank cells become null."""

    def get_cell(col_no: int) -> Column:
        return F.get(
            "cells", (F.array_position("cells.col_no", col_no) - 1).cast("int")
        )

    return sheet_rows_df.withColumns(
        {name: get_cell(col_no) for name, col_no in layout.items()}
    ).drop("cells")
