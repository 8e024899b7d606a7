"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flaresight.sources.folders import get_filesystem_and_path
from flaresight.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flaresight-"))
    return sc.getCheckpointDir()


def _new_scratch_folder(spark: SparkSession) -> str:
    parent_dir = _scope_folder.get() or _get_scratch_root(spark).rstrip("/")
    scratch_dir = f"{parent_dir}/flaresight-{uuid4().hex}"
    fs, hadoop_path = get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    return scratch_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new shared path, deleted when the application or :func:`scratch_scope` exits."""
    scratch_dir = _new_scratch_folder(spark)
    if _scope_folder.get() is None:
        fs, hadoop_path = get_filesystem_and_path(spark, scratch_dir)
        fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    scratch_dir = _new_scratch_folder(spark)
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = get_filesystem_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch table to truncate lineage and survive executor loss."""
    return write_table(df, scratch_path(df.sparkSession, "rows"))
