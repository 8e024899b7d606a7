"""Skew-aware equi-joins and row expansion."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaresight.operators.ordering import (
    compute_range_bounds,
    running_totals,
    get_shuffle_partitions,
)
from flaresight.operators.projection import union_by_name
from flaresight.sources.scratch import materialize

# Maximum row count for broadcasting a narrow table. Requires an actual count, not an estimate.
BROADCAST_ROWS = 200_000
# Maximum measured size for broadcasting hot-key rows, which may be wide.
BROADCAST_BYTES = 32 * 2**20
# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS = 2_000
# Sample 1 in N rows to detect hot keys. Sampling affects the join plan, not the result.
HOT_KEY_SAMPLING = 32
SALT_BUCKETS_PER_QUARTER = 4
# Maximum number of copies of a row generated from a single chunk.
COPIES_PER_CHUNK = 10_000


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its estimated size, in quarters of an average shuffle partition.

    A key is hot if it exceeds one quarter. There are fewer than four such keys per partition,
    which bounds the number collected to the driver.
    """
    num_quarters = 4 * get_shuffle_partitions(df)
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(
        1 / HOT_KEY_SAMPLING, seed=0
    )
    top_counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).take(num_quarters + 1)
    )
    quarter_size = top_counts.pop(None, 0) / num_quarters
    threshold = max(quarter_size, MIN_HOT_ROWS / HOT_KEY_SAMPLING)
    return {
        key: count / quarter_size
        for key, count in top_counts.items()
        if count > threshold
    }


def _salt_buckets_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt bucket count, or None if there are no hot keys.

    Each quarter partition gets several buckets so that hashing distributes them evenly. Bucket
    counts are rounded up to a power of two, so each row needs only a few set lookups.
    """
    hashes_by_count = defaultdict(list)
    for key_hash, quarters in _find_hot_keys(df, keys).items():
        hashes_by_count[
            2 ** math.ceil(math.log2(SALT_BUCKETS_PER_QUARTER * quarters))
        ].append(key_hash)
    cases = [
        F.when(F.xxhash64(*keys).isin(hashes), count)
        for count, hashes in hashes_by_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)) if cases else None


def salted_join(
    skewed_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``skewed_df``.

    Only the hot-key rows of ``other_df`` are replicated. Spark's built-in skew handling does not
    apply when ``other_df`` has just been grouped by the join keys, as is typical for a lookup.
    ``skewed_df`` is read twice, and its rows should be distinct, for example by including an id.
    """
    if skewed_df.select(*keys).dtypes != other_df.select(*keys).dtypes:
        raise TypeError(
            f"The keys {keys} must have the same types on both sides to hash alike"
        )
    num_buckets = _salt_buckets_per_key(skewed_df, keys)
    if num_buckets is None:
        return skewed_df.join(other_df, list(keys), how)
    left = skewed_df.withColumn(
        "_salt", F.pmod(F.hash(*skewed_df.columns), num_buckets)
    )
    right = other_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    other_row_count: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``other_row_count`` is small enough, otherwise a salted join."""
    if other_row_count <= BROADCAST_ROWS:
        return skewed_df.join(F.broadcast(other_df), list(keys), how)
    # Spark's size estimate ignores rows replicated by salting, so prevent an automatic broadcast.
    return salted_join(skewed_df, other_df.hint("merge"), keys, how)


def join_aggregated(
    skewed_df: DataFrame,
    wide_df: DataFrame,
    key: str,
    agg_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Left join with ``agg_fn(wide_df)``, an aggregation by ``key``, shuffling wide rows once.

    Non-hot keys reuse the aggregation's partitioning. The few hot-key aggregates are materialized
    first and broadcast if small enough, which avoids shuffling the matching ``skewed_df`` rows.
    """
    if not (hot_keys := _find_hot_keys(skewed_df, [key])):
        return skewed_df.join(agg_fn(wide_df), key, "left")
    is_hot = F.xxhash64(key).isin(list(hot_keys))
    hot_aggregates = materialize(agg_fn(wide_df.filter(is_hot)))
    size_bytes = (
        hot_aggregates.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        hot_joined = skewed_df.filter(is_hot).join(
            F.broadcast(hot_aggregates), key, "left"
        )
    else:
        hot_joined = salted_join(
            skewed_df.filter(is_hot), hot_aggregates.hint("merge"), [key], "left"
        )
    return hot_joined.union(
        skewed_df.filter(~is_hot).join(agg_fn(wide_df.filter(~is_hot)), key, "left")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks, which are repartitioned before being exploded.
    """
    total = F.col(count_col).cast("bigint")
    chunk_starts = F.sequence(F.lit(0), total - 1, F.lit(COPIES_PER_CHUNK))
    chunks = df.filter(total > 0).withColumn("_start", F.explode(chunk_starts))
    chunk_size = F.least(total - F.col("_start"), F.lit(COPIES_PER_CHUNK)).cast("int")
    return (
        chunks.repartition(get_shuffle_partitions(df))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_id_col: str,
    within: int,
) -> DataFrame:
    """Forward as-of join each row to its key's first event 0 to ``within`` time units later.

    Both inputs must have ``key`` and a bigint ``time_col``. Adds ``event_id_col`` (the smallest id
    among simultaneous events) and ``wait``; unmatched rows are dropped. To avoid a many-to-many
    join, the next event is computed as a running minimum over each key's distinct timestamps in
    descending order. Both inputs are read several times.
    """
    combined = union_by_name(
        df.select(key, time_col), events.select(key, time_col, event_id_col)
    )
    timestamps = combined.groupBy(key, time_col).agg(
        F.min(event_id_col).alias(event_id_col)
    )
    event = F.when(F.isnotnull(event_id_col), F.struct(time_col, event_id_col))
    next_events = running_totals(
        timestamps,
        [time_col],
        {"_next": event},
        [key],
        descending=True,
        cuts=compute_range_bounds(combined, time_col),
        combine=F.min,
    )
    wait = F.col("_next")[time_col] - F.col(time_col)
    lookup = next_events.select(
        key, time_col, f"_next.{event_id_col}", wait.alias("wait")
    )
    return salted_join(df, lookup.filter(F.col("wait") <= within), [key, time_col])
