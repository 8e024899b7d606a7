"""Helpers for micro-batch execution and stream deduplication."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flaresight.operators.ordering import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from flaresight.sources.scratch import scratch_scope

# Maximum number of tasks that rows with the same key are spread across.
SALT_BUCKETS = 256

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class RunningStream:
    """A started streaming ``query`` and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream_df: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    output_dir: str,
    trigger_interval: str,
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval``, or with ``availableNow`` if it is empty.

    State is never evicted and must stay off the heap, so RocksDB is used unless the session already
    configures a state store.
    """
    defaults = STATE_STORE_SETTINGS | {
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(stream_df))
    }
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    with _session_defaults(stream_df.sparkSession, defaults):
        return configure_sink(writer.trigger(**trigger)).start()


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. A stream copies the session config at startup."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` per micro-batch. The last one may be replayed."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation so stateful operators commit even when there is nothing to write.
            batch_df.write.format("noop").mode("append").save()
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return start(
        stream_df,
        lambda writer: writer.foreachBatch(run_batch),
        output_dir,
        trigger_interval,
    )


def repartition_with_salt(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` and an added salt column, ``_lane``, to mitigate hot-key skew."""
    salted_df = stream_df.withColumn("_lane", F.spark_partition_id() % SALT_BUCKETS)
    return salted_df.repartition(*keys, "_lane")


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Streaming ``dropDuplicates`` sends all rows for a key to one task. To limit skew, each task
    first deduplicates within each Arrow batch (thousands of rows), which requires no state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )
