"""Order-dependent operations that avoid sorting an entire table or group in a single task."""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flaresight.operators.projection import union_by_name

Aggregate = Callable[[str], Column]

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or the default parallelism if it is unset."""
    spark = df.sparkSession
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )


def get_num_ranges(df: DataFrame) -> int:
    """Return a range count large enough for hash partitioning to balance the load across tasks."""
    return 4 * get_shuffle_partitions(df)


def compute_range_bounds(
    df: DataFrame, column: str, num_ranges: int | None = None
) -> list[float]:
    """Compute boundaries that split a numeric column into ranges with similar row counts."""
    num_ranges = num_ranges or get_num_ranges(df)
    probs = [i / num_ranges for i in range(1, num_ranges)]
    cuts = (
        df.approxQuantile(column, probs, min(0.5 / num_ranges, 0.01)) if probs else []
    )
    # Adding zero normalizes -0.0 to 0.0, which Spark treats as the same value.
    return sorted({cut + 0.0 for cut in cuts if math.isfinite(cut)})


def _with_range_id(df: DataFrame, column: str, cuts: Sequence[float]) -> DataFrame:
    """Add a ``_range`` bucket id that is monotonically non-decreasing in ``column``."""
    if not cuts:
        return df.withColumn("_range", F.lit(0.0))
    splits = [-math.inf, *cuts, math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="_range").transform(df)


def _compute_range_offsets(
    range_totals: DataFrame, by: Sequence[str], descending: bool, combine: Aggregate
) -> DataFrame:
    """Replace each range's totals with those of all preceding ranges, and add overall totals.

    The input has one row per group and range. Ungrouped input is small enough to sum on the driver.
    """
    total_cols = range_totals.drop(*by, "_range").columns
    if not by and combine is F.sum:
        sums = range_totals.fillna(0).toArrow().to_pandas()
        sums = sums.sort_values("_range", ascending=not descending, ignore_index=True)
        for name in total_cols:
            sums[f"{name}_overall"] = sums[name].sum()
            sums[name] = sums[name].cumsum() - sums[name]
        return range_totals.sparkSession.createDataFrame(pa.table(sums))
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(
        F.desc("_range") if descending else F.asc("_range")
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    overall = {
        f"{name}_overall": combine(name).over(group_window) for name in total_cols
    }
    offsets = {name: combine(name).over(preceding_window) for name in total_cols}
    return range_totals.withColumns(overall | offsets)


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
    descending: bool = False,
    cuts: Sequence[float] | None = None,
    combine: Aggregate = F.sum,
) -> DataFrame:
    """Add exact running sums within each ``by`` group, including the current row.

    Each entry in ``totals`` produces two columns: ``<name>`` for the running sum and
    ``<name>_overall`` for the group total. ``combine`` may also be ``F.min`` or ``F.max``.

    ``order_by`` must be unique within a group and start with a non-null numeric column. That column
    is bucketed into ranges, and each range is summed independently, seeded by an offset row holding
    the total of the preceding ranges. The ``cuts`` boundaries only affect load balancing, so they
    may be computed from a cheaper DataFrame with the same column. ``df`` is read more than once.
    """
    cuts = compute_range_bounds(df, order_by[0]) if cuts is None else cuts
    bucketed = _with_range_id(df, order_by[0], cuts).withColumns(dict(totals))
    range_totals = bucketed.groupBy(*by, "_range").agg(
        *(combine(name).alias(name) for name in totals)
    )
    offsets = _compute_range_offsets(range_totals, by, descending, combine)

    window = (
        Window.partitionBy(*by, "_range")
        .orderBy(
            F.asc_nulls_first("_is_row"),
            *map(F.desc if descending else F.asc, order_by),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = {name: combine(name).over(window) for name in totals}
    overall = {
        f"{name}_overall": F.first(f"{name}_overall").over(window) for name in totals
    }
    return (
        union_by_name(bucketed.withColumn("_is_row", F.lit(True)), offsets)
        .withColumns(running | overall)
        .where("_is_row")
        .drop("_range", "_is_row")
    )


def add_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    index_col: str = "row_index",
    start: int = 1,
    by: Sequence[str] = (),
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers within each ``by`` group."""
    indexed = running_totals(df, order_by, {index_col: F.lit(1)}, by, cuts=cuts)
    return indexed.select(
        (F.col(index_col) + (start - 1)).alias(index_col), *df.columns
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most ``n``
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    last_row = F.max_by(F.struct(*df.drop(*keys).columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("last")).select(*keys, "last.*")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` without a full sort."""
    return df.orderBy(*order_by).limit(n)
