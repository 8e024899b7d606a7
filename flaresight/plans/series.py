"""Daily time series and lag analysis for flares and posts.

Both inputs are first aggregated to daily counts, so later steps scale with the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaresight.operators.projection import union_by_name
from flaresight.operators.validation import drop_null_rows
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import local_table

NEARBY_DAYS = 3


def flares_per_date(flares: DataFrame) -> DataFrame:
    """Count ``n_flares`` and ``n_strong`` for each ``calendar_date`` that has labelled flares."""
    return (
        drop_null_rows(flares, ["flare_date"])
        .groupBy(F.col("flare_date").alias("calendar_date"))
        .agg(F.count("*").alias("n_flares"), F.sum("label").alias("n_strong"))
    )


def _posts_per_date(posts: DataFrame, count_expr: Column) -> DataFrame:
    by_date = posts.groupBy(F.col("post_date").alias("calendar_date"))
    return materialize(by_date.agg(count_expr.alias("n_posts")))


def _get_date_range(daily: DataFrame) -> tuple[int, int]:
    """Return the min and max date as epoch days, or an empty range if there are no rows."""
    epoch_day = F.unix_date("calendar_date")
    first_day, last_day = daily.agg(F.min(epoch_day), F.max(epoch_day)).first()
    return (0, -1) if first_day is None else (first_day, last_day)


def explode_date_shifts(daily: DataFrame, shifts: Sequence[int]) -> DataFrame:
    """Explode ``shifts`` into a ``shift`` column and add that many days to ``calendar_date``."""
    exploded = daily.withColumn("shift", F.explode(F.lit(list(shifts))))
    return exploded.withColumn(
        "calendar_date", F.date_add("calendar_date", F.col("shift"))
    )


def daily_series(
    flares: DataFrame, posts: DataFrame, lookback: int = NEARBY_DAYS
) -> DataFrame:
    """Count flares, strong flares and distinct posts per date.

    ``n_strong_before`` counts the strong flares in the preceding ``lookback`` days.
    """
    is_same_day = F.col("shift") == 0
    flare_counts = (
        explode_date_shifts(flares_per_date(flares), range(lookback + 1))
        .groupBy("calendar_date")
        .agg(
            F.sum(F.when(is_same_day, F.col("n_flares"))).alias("n_flares"),
            F.sum(F.when(is_same_day, F.col("n_strong"))).alias("n_strong"),
            F.sum(F.when(~is_same_day, F.col("n_strong"))).alias("n_strong_before"),
        )
    )
    daily_posts = _posts_per_date(posts, F.count_distinct("urllink"))
    first_day, last_day = _get_date_range(daily_posts)
    date_spine = posts.sparkSession.range(first_day, last_day + 1).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("calendar_date")
    )
    return (
        date_spine.join(daily_posts, "calendar_date", "left")
        .join(flare_counts, "calendar_date", "left")
        .fillna(0)
        .select("calendar_date", "n_flares", "n_strong", "n_posts", "n_strong_before")
    )


def lag_correlation(
    flares: DataFrame, posts: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Compute the Pearson correlation between daily posts and strong flares ``lag_days`` earlier.

    Uses exact sums, so days without posts or flares contribute zero and need no rows.
    """
    daily_posts = _posts_per_date(posts, F.count_distinct("urllink"))
    first_day, last_day = _get_date_range(daily_posts)
    n_days = F.lit(last_day - first_day + 1).cast("bigint")
    in_date_range = F.unix_date("calendar_date").between(first_day, last_day)
    combined = union_by_name(
        daily_posts.withColumn("shift", F.explode(F.lit(list(lags)))),
        explode_date_shifts(flares_per_date(flares), lags).filter(in_date_range),
        local_table(flares.sparkSession, [(lag,) for lag in lags], "shift int"),
    )
    aligned_counts = combined.groupBy("shift", "calendar_date").agg(
        *(
            F.sum(name).cast("decimal(18)").alias(name)
            for name in ("n_posts", "n_strong")
        )
    )

    def comoment(x: str, y: str) -> Column:
        return (n_days * F.sum(F.col(x) * F.col(y)) - F.sum(x) * F.sum(y)).cast(
            "double"
        )

    denominator = F.sqrt(
        comoment("n_posts", "n_posts") * comoment("n_strong", "n_strong")
    )
    correlation = F.try_divide(comoment("n_posts", "n_strong"), denominator)
    return (
        aligned_counts.fillna(0)
        .groupBy(F.col("shift").alias("lag_days"))
        .agg(n_days.alias("n_days"), correlation.alias("correlation"))
    )


def response_by_band(
    flares: DataFrame, posts: DataFrame, window_days: int = NEARBY_DAYS
) -> DataFrame:
    """Average the post line counts in the days before and after a flare, by energy band and label.

    Only flares within the date range of the posts are included.
    """
    daily_posts = _posts_per_date(posts, F.count("*"))
    window_counts = (
        explode_date_shifts(
            daily_posts,
            [shift for shift in range(-window_days, window_days + 1) if shift],
        )
        .groupBy(F.col("calendar_date").alias("flare_date"))
        .agg(
            F.sum(F.when(F.col("shift") > 0, F.col("n_posts"))).alias("before"),
            F.sum(F.when(F.col("shift") < 0, F.col("n_posts"))).alias("after"),
        )
    )
    in_date_range = F.unix_date("flare_date").between(*_get_date_range(daily_posts))
    group_keys = ["lpeakenergy", "hpeakenergy", "label"]
    by_date = flares.filter(in_date_range).groupBy(*group_keys, "flare_date")
    weight = F.col("count").cast("double")
    return (
        by_date.count()
        .join(window_counts, "flare_date", "left")
        .fillna(0, ["before", "after"])
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_flares"),
            (F.sum(weight * F.col("before")) / F.sum(weight)).alias("mean_before"),
            (F.sum(weight * F.col("after")) / F.sum(weight)).alias("mean_after"),
        )
    )
