"""Cache training data as matrix blocks and aggregate them in one Spark job per solver iteration."""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Small enough that a block's intermediate matrices fit in the CPU cache.
BLOCK_ROWS = 512
MIN_PARTITION_ROWS = 1_000
MAX_PARTITION_ROWS = 1_000_000
# Maximum number of partial sums merged at each node of the tree aggregation.
FAN_IN = 32

_PARTIAL_SUM_SCHEMA = "part bigint, matrix binary"


def split_into_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    """Split a matrix into consecutive blocks of at most ``BLOCK_ROWS`` rows."""
    return np.split(matrix, range(BLOCK_ROWS, len(matrix), BLOCK_ROWS))


def _encode(matrix: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, matrix, allow_pickle=False)
    return buffer.getvalue()


def _decode(encoded: bytes) -> np.ndarray:
    return np.load(io.BytesIO(encoded), allow_pickle=False)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = np.column_stack([column.to_numpy() for column in batch.columns])
        yield pa.record_batch(
            {"matrix": [_encode(block) for block in split_into_blocks(matrix)]}
        )


def _sum_in_order(partial_sums: pa.Table) -> np.ndarray:
    return sum(
        _decode(matrix.as_py()) for matrix in partial_sums.sort_by("part")["matrix"]
    )


def _sum_group(key: tuple, partial_sums: pa.Table) -> pa.Table:
    return pa.table(
        {"part": [key[0].as_py()], "matrix": [_encode(_sum_in_order(partial_sums))]}
    )


@dataclass(frozen=True)
class TrainingBlocks:
    """A cached DataFrame of serialised matrix blocks containing ``n_rows`` training rows."""

    table: DataFrame
    n_rows: int
    n_partitions: int

    def sum(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``block_fn(block)`` over all blocks using a deterministic tree aggregation."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id, total = None, 0
            for batch in batches:
                partition_id = batch["part"][0].as_py()
                total = sum(
                    (block_fn(_decode(matrix.as_py())) for matrix in batch["matrix"]),
                    total,
                )
            if partition_id is not None:
                yield pa.record_batch(
                    {"part": [partition_id], "matrix": [_encode(total)]}
                )

        sums_df = self.table.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)
        n_sums = self.n_partitions
        while n_sums > FAN_IN:
            grouped = sums_df.groupBy(F.floor(F.col("part") / FAN_IN).alias("group"))
            sums_df = grouped.applyInArrow(_sum_group, _PARTIAL_SUM_SCHEMA)
            n_sums = math.ceil(n_sums / FAN_IN)
        return _sum_in_order(sums_df.toArrow())


@contextmanager
def training_blocks(
    rows: DataFrame, columns: Sequence[Column], keys: Sequence[str]
) -> Iterator[TrainingBlocks]:
    """Cache the non-null numeric ``columns`` of ``rows`` as matrix blocks, unpersisting on exit.

    Rows are partitioned and sorted by their unique ``keys``, so sums do not depend on the input
    partitioning and any partition lost to an executor failure is recomputed identically.
    """
    n_rows = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1,
        min(parallelism, n_rows // MIN_PARTITION_ROWS),
        math.ceil(n_rows / MAX_PARTITION_ROWS),
    )
    blocks_df = (
        rows.repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys)
        .select(
            *(column.cast("double").alias(f"c{i}") for i, column in enumerate(columns))
        )
        .mapInArrow(_pack_blocks, "matrix binary")
        .withColumn("part", F.spark_partition_id())
        .persist()
    )
    try:
        yield TrainingBlocks(blocks_df, n_rows, n_partitions)
    finally:
        blocks_df.unpersist()


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
