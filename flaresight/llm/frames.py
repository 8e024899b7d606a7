"""Spark helpers shared by the corpus operators."""

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.llm.arrays import counts_to_offsets, run_offsets
from flaresight.operators.joins import broadcast_or_salted_join
from flaresight.operators.ordering import get_shuffle_partitions
from flaresight.sources.scratch import scratch_path, scratch_scope
from flaresight.sources.tables import as_arrow_schema, write_table

Batches = Iterator[pa.RecordBatch]

# Target bytes of text per Arrow batch sent to a task. A longer text is never split.
SLICE_BYTES = 4 * 2**20
# Batches are processed in smaller slices because per-word arrays are many times the text size.
STEP_BYTES = 2**20
# Number of array elements per shuffled row when summing arrays.
BLOCK_CELLS = 2**14
# Above this many shuffle partitions, each block is pre-aggregated with a salted key.
TASKS_PER_LANE = 256


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session has set its own limit.

    Spark's default is 16 times larger, and each task holds a batch in both the JVM and Python.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, SLICE_BYTES)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap ``task`` to call :func:`release_memory` after its last batch.

    Spark reuses Python workers across tasks. Each worker would otherwise retain its peak memory,
    even while it is idle and the executor needs that memory for a join.
    """

    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper


def doc_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with duplicate or null ids."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("doc_key")


DOC_KEY = "doc_key struct<doc_id: bigint, text_hash: bigint>"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a string."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` with the input columns nested in ``row`` to avoid name collisions."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized table ``excluded`` on ``doc_key``."""
    keys = excluded.select("doc_key")
    return broadcast_or_salted_join(
        key_by_document(docs), keys, keys.count(), ["doc_key"], "anti"
    ).select("row.*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` ids by hash, returning ``doc_id``, ``text`` and a boolean ``label``.

    Null ids and labels are skipped. If an id has several labels or texts, the maximum is used.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col(label).cast("boolean").alias("label")
    ).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched = labels_by_id.join(
        select_id_and_text(docs).select("doc_id"), "doc_id", "semi"
    )
    sampled = matched.orderBy(F.xxhash64("doc_id")).limit(limit)
    examples = select_id_and_text(docs).join(F.broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        return write_table(compute(), path)


def _slice_bounds(
    batch: pa.RecordBatch, column: str, size: int, split_points: np.ndarray
) -> np.ndarray:
    """Select the row offsets in ``split_points`` that give slices of about ``size`` bytes each."""
    byte_offsets = counts_to_offsets(
        pc.binary_length(batch[column]).fill_null(0).to_numpy()
    )
    return split_points[run_offsets(byte_offsets[split_points[:-1]] // size)]


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = STEP_BYTES
):
    """Split batches into slices with up to roughly ``size`` bytes in ``column``."""
    for batch in batches:
        bounds = _slice_bounds(batch, column, size, np.arange(len(batch) + 1))
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def group_slices(batches: Iterable[pa.RecordBatch], key: str, column: str) -> Batches:
    """Split batches sorted by ``key`` like :func:`slices`, keeping each key's rows in one slice."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = run_offsets(batch[key].to_numpy())[:-1]
        bounds = _slice_bounds(batch, column, STEP_BYTES, group_starts)
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))
        pending = batch[group_starts[-1] :]
    if pending is not None:
        yield pending


def map_slices(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    cut: Callable[[Batches], Batches] = slices,
) -> DataFrame:
    """Apply ``transform`` to each slice of ``df`` to produce the columns of ``schema``."""
    arrow_schema = as_arrow_schema(schema)

    @releasing
    def apply(batches: Batches) -> Batches:
        for batch in cut(batches):
            yield pa.record_batch(list(transform(batch)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def map_text_column(
    transform: Callable[[pa.Array], pa.Array], kind: str, text: str = "text"
) -> Column:
    """Apply ``transform`` to slices of the ``text`` column in a UDF that is evaluated only once."""
    arrow_type = as_arrow_schema(f"value {kind}").field(0).type

    def transform_batch(texts: pa.Array) -> pa.Array:
        text_slices = slices([pa.record_batch({"text": texts})])
        values = [
            transform(text_slice["text"]).cast(arrow_type) for text_slice in text_slices
        ]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(transform_batch, batches)
        release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in each filter on its result.
    return F.arrow_udf(apply, kind).asNondeterministic()(F.col(text).cast("string"))


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
    cut: Callable[[Batches], Batches] = slices,
) -> np.ndarray:
    """Aggregate ``df`` into an array of fixed ``shape`` by calling ``accumulate`` on each slice.

    Each task builds a partial array of ``dtype``. These are summed block by block in a shuffle, in
    double precision, so the driver collects only one array regardless of the number of tasks.
    """

    @releasing
    def compute_partial_sums(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        for batch in cut(batches):
            accumulate(total, batch)
        values = total.ravel()
        blocks = {
            offset: values[offset : offset + BLOCK_CELLS]
            for offset in range(0, values.size, BLOCK_CELLS)
        }
        if nonzero := {
            offset: block.tobytes() for offset, block in blocks.items() if block.any()
        }:
            yield pa.record_batch(
                {"at": list(nonzero), "cells": list(nonzero.values())}
            )

    def sum_blocks(kind: type, batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for offset, values in zip(batch["at"].to_pylist(), batch["cells"]):
                block = np.frombuffer(values.as_buffer(), kind).astype(np.float64)
                totals[offset] = totals.get(offset, 0) + block
        for offset, block in totals.items():
            yield pa.record_batch({"at": [offset], "cells": [block.tobytes()]})

    schema = "at bigint, cells binary"
    blocks, block_dtype = df.mapInArrow(compute_partial_sums, schema), dtype
    if (num_salts := math.ceil(get_shuffle_partitions(df) / TASKS_PER_LANE)) > 1:
        salted = blocks.repartition("at", F.spark_partition_id() % num_salts)
        blocks, block_dtype = (
            salted.mapInArrow(partial(sum_blocks, block_dtype), schema),
            np.float64,
        )
    summed = blocks.repartition("at").mapInArrow(
        releasing(partial(sum_blocks, block_dtype)), schema
    )
    result = np.zeros(shape)
    for block in summed.toArrow().to_pylist():
        result.ravel()[block["at"] : block["at"] + BLOCK_CELLS] = np.frombuffer(
            block["cells"]
        )
    return result
