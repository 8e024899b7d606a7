"""Readers and writers for JSON Lines and CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flaresight.functions.json_values import STRICT_JSON
from flaresight.sources.scratch import materialize


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``line_id``, ``modified_at`` and ``line`` columns.

    Lines are numbered from 1 by file path and then position in the file, regardless of file splits.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.count("*").alias("n"), F.max("place").alias("end")
    )
    # This unpartitioned window has one row per file split, so it is no larger than the scan's listing.
    last_line_id = F.sum("n").over(Window.orderBy("file", "block"))
    offsets_df = blocks_df.select(
        "file", "block", (last_line_id - F.col("end")).alias("shift")
    )
    return lines_df.join(offsets_df, ["file", "block"]).select(
        (F.col("place") + F.col("shift")).alias("line_id"), "modified_at", "line"
    )


def scan_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines files. Missing fields become null and malformed lines raise an error."""
    return spark.read.schema(schema).options(**STRICT_JSON).json(path, mode="FAILFAST")


def sink_json_lines(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON Lines files, including null fields. Fails if ``path`` exists.

    With ``single_file``, the write runs in one task while upstream computation stays parallel.
    """
    (rows.repartition(1) if single_file else rows).write.json(
        path, ignoreNullFields=False
    )


def scan_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, validating their headers against ``schema``."""
    return spark.read.schema(schema).csv(
        path, header=True, enforceSchema=False, mode="FAILFAST"
    )


def sink_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files in parallel, each with a header. Fails if ``path`` exists."""
    rows.write.csv(path, header=True)
