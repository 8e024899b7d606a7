"""Helpers for Parquet tables with explicit schemas and for SQL over temporary views."""

import threading
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flaresight.schemas import TABLES

# Worth repartitioning on read: parsing a row of these tables costs far more than shuffling it.
PARSED_TABLES = frozenset({"workbooks", "post_pages", "post_lines", "match_lines"})

_views_lock = threading.Lock()


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema declared for ``table_name``."""
    df = spark.read.schema(TABLES[table_name]).parquet(path)
    return ensure_min_partitions(df) if table_name in PARSED_TABLES else df


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if no paths are given."""
    if not paths:
        return local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)


def input_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each input file's ``path`` and the file count, reusing Spark's own file listing."""
    spark = df.sparkSession
    java_paths = df._jdf.inputFiles()
    paths_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        java_paths
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    jdf = spark._jsparkSession.createDataset(paths_seq, string_encoder).toDF()
    return DataFrame(jdf, spark).toDF("path"), len(java_paths)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of coefficients or scores, that needs no Python worker."""
    arrow_schema = as_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        1
    )


def sql_over_views(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    query: str,
    result_view: str | None = None,
) -> DataFrame:
    """Create or replace temp views, run ``query`` and optionally register the result as a view."""
    # Temp views are session-scoped, so stop other threads replacing them before the query resolves.
    with _views_lock:
        for view_name, df in views.items():
            df.createOrReplaceTempView(view_name)
        result_df = spark.sql(query)
        if result_view:
            result_df.createOrReplaceTempView(result_view)
    return result_df
