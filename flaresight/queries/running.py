"""Helpers for running jobs and streams on the tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flaresight.jobs.result import JobResult
from flaresight.sources.scratch import scratch_path
from flaresight.sources.tables import table_path
from flaresight.streaming.feeds import replay


def run_job(
    job: Callable[..., JobResult], spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """Run a job on the named input tables, writing to a scratch path. Return its main output."""
    input_paths = (table_path(data_dir, table_name) for table_name in table_names)
    return job(spark, *input_paths, scratch_path(spark, job.__name__)).rows


def replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Replay the named input table as a stream of micro-batches."""
    return replay(spark, table_path(data_dir, table_name), table_name)
