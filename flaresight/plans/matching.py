"""Join flares to posts by date.

The calendar join has only a few hundred distinct keys, so its output grows quadratically with the
input. Where possible, posts are pre-aggregated by join key, and duplicate matches are expanded last
or not at all. Flares have ``month``, ``day`` and ``flare_date`` columns; posts have ``month``,
``day`` and ``post_date``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flaresight.functions.dates import MAX_DATE, date_literal, max_days_in_month
from flaresight.operators.joins import repeat_rows, broadcast_or_salted_join
from flaresight.operators.projection import project_fields, union_by_name
from flaresight.operators.splitting import deduplicate_with_counts
from flaresight.operators.validation import (
    drop_null_rows,
    first_null_field,
    filter_rejected_rows,
)
from flaresight.plans.flares import filter_strong
from flaresight.schemas import FLARE_FEATURES, MATCH_MEASURES, REVIEW_FIELDS
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import local_table

# A flare matches the posts made this many days before it.
OFFSET_DAYS = 2
CALENDAR_KEY = ("month", "day")
MATCH_MODES = ("month_day", "date")


def filter_strong_reviews(reviewed: DataFrame) -> DataFrame:
    """Return the label sheet rows that are labelled strong and have no missing values."""
    return filter_strong(drop_null_rows(reviewed, REVIEW_FIELDS))


def incomplete_reviews(reviewed: DataFrame) -> DataFrame:
    """Return the label sheet rows that have missing values, with a rejection ``reason``."""
    reason = first_null_field(
        {f"{name}: missing": F.col(name) for name in REVIEW_FIELDS}
    )
    return filter_rejected_rows(reviewed.withColumn("reason", reason))


def join_flare_dates(flares: DataFrame, dates: DataFrame) -> DataFrame:
    """Join flares to their month and day on ``flareid``.

    Both sides are deduplicated first and their duplicate counts are multiplied into ``n_copies``,
    which limits the fan-out to 366 days per id.
    """
    days = deduplicate_with_counts(dates, ["flareid", *CALENDAR_KEY]).withColumnRenamed(
        "n_copies", "n_dates"
    )
    joined = deduplicate_with_counts(flares, FLARE_FEATURES).join(days, "flareid")
    return joined.withColumn("n_copies", F.col("n_copies") * F.col("n_dates")).drop(
        "n_dates"
    )


def match_fields() -> list[Column]:
    """Return the flare measure and month columns, aliased to the match record schema."""
    return project_fields({**MATCH_MEASURES, "imonth": "month"})


def _is_calendar_day(month: Column, day: Column) -> Column:
    return day.between(1, max_days_in_month(month))


def shift_to_flare_day(posts: DataFrame, offset: int = OFFSET_DAYS) -> DataFrame:
    """Add ``offset`` to each post's ``day``, dropping posts that fall outside their month."""
    shifted = posts.withColumn("day", F.col("day") + offset)
    return shifted.filter(_is_calendar_day(F.col("month"), F.col("day")))


def count_matching_posts(
    flares: DataFrame, posts: DataFrame, offset: int = OFFSET_DAYS
) -> DataFrame:
    """Return matched flares with ``n_posts`` and ``n_videos``, without shuffling ``flares``."""
    daily_counts = (
        shift_to_flare_day(posts, offset)
        .groupBy(*CALENDAR_KEY)
        .agg(F.count("*").alias("n_posts"), F.sum("isvideo").alias("n_videos"))
    )
    # Safe to broadcast: at most one row per day of the year.
    return flares.join(F.broadcast(daily_counts), list(CALENDAR_KEY))


def match_records(
    flares: DataFrame, posts: DataFrame, offset: int = OFFSET_DAYS
) -> DataFrame:
    """Return one match record per flare-post pair, counting each flare ``n_copies`` times."""
    match_counts = count_matching_posts(flares, posts, offset)
    n_pairs = (F.col("n_copies") * F.col("n_posts")).alias("n_pairs")
    return repeat_rows(match_counts.select(*match_fields(), n_pairs), "n_pairs")


def join_calendar_offset(
    flares: DataFrame,
    posts: DataFrame,
    offset: int = OFFSET_DAYS,
    mode: str = "month_day",
    flare_count: int | None = None,
) -> DataFrame:
    """Join each post to the flares ``offset`` days after it, keeping columns from both sides.

    ``month_day`` mode ignores the year and never crosses a month boundary; ``date`` mode uses full
    dates. Unless ``flare_count`` is given, ``flares`` is counted to choose the join strategy.
    """
    if mode not in MATCH_MODES:
        raise ValueError(f"mode must be one of {MATCH_MODES}, not {mode!r}")
    if mode == "date":
        keyed_posts = posts.withColumn("flare_date", F.date_add("post_date", offset))
        flares = flares.drop(*CALENDAR_KEY)
        join_keys = ["flare_date"]
    else:
        keyed_posts = shift_to_flare_day(posts, offset)
        join_keys = CALENDAR_KEY
    return broadcast_or_salted_join(
        keyed_posts,
        flares,
        flares.count() if flare_count is None else flare_count,
        join_keys,
    )


def match_by_full_date(
    reviewed: DataFrame, dates: DataFrame, posts: DataFrame, offset: int = OFFSET_DAYS
) -> DataFrame:
    """Join each distinct date of a reviewed strong flare to the posts ``offset`` days earlier."""
    strong_ids = filter_strong_reviews(reviewed).select("flareid").distinct()
    distinct_dates = dates.select("flareid", "flare_date").distinct()
    flares = materialize(distinct_dates.join(strong_ids, "flareid"))
    pairs = join_calendar_offset(
        flares, posts.select("line_id", "post_date", "urllink"), offset, mode="date"
    )
    return pairs.select("flareid", "flare_date", "line_id", "post_date", "urllink")


def posts_without_match(
    flares: DataFrame, posts: DataFrame, offset: int = OFFSET_DAYS
) -> DataFrame:
    """Return unmatched posts with a ``reason``: no flare, or an offset day outside the month."""
    flare_day = F.col("day") + offset
    flare_keys = flares.select(
        F.col("month").alias("fmonth"), F.col("day").alias("fday")
    ).distinct()
    is_match = (F.col("fmonth") == F.col("month")) & (F.col("fday") == flare_day)
    is_valid_day = _is_calendar_day(F.col("month"), flare_day)
    reason = F.when(is_valid_day, "no_strong_flare").otherwise("past_month_end")
    # Safe to broadcast: at most one row per day of the year.
    unmatched = posts.join(F.broadcast(flare_keys), is_match, "left_anti")
    return unmatched.select("line_id", *CALENDAR_KEY, reason.alias("reason"))


def count_both_sides(
    flares: DataFrame, posts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``n_flares`` and ``n_posts`` for every value of ``keys`` in either input."""
    combined = union_by_name(
        flares.select(*keys, F.lit(True).alias("is_flare")),
        posts.select(*keys, F.lit(False).alias("is_flare")),
    )
    return combined.groupBy(*keys).agg(
        F.count_if("is_flare").alias("n_flares"),
        F.count_if(~F.col("is_flare")).alias("n_posts"),
    )


def fanout_by_day(
    flares: DataFrame, posts: DataFrame, offset: int = OFFSET_DAYS
) -> DataFrame:
    """Count flares, posts and pairs per join key, with each key's share of all pairs."""
    counts = count_both_sides(
        flares, posts.withColumn("day", F.col("day") + offset), CALENDAR_KEY
    )
    fanout = counts.withColumn("n_pairs", F.col("n_flares") * F.col("n_posts"))
    share = F.try_divide("n_pairs", fanout.agg(F.sum("n_pairs")).scalar())
    return fanout.withColumn("pair_share", share).withColumnRenamed("day", "flare_day")


def offset_sweep(
    flares: DataFrame, posts: DataFrame, offsets: Sequence[int]
) -> DataFrame:
    """Count pairs, matched flares and matched posts per offset and match mode in a single scan."""

    def explode_join_keys(df: DataFrame, date_column: str) -> DataFrame:
        """Emit a (month, day) key per mode; ``date`` mode uses month 0 and days since the epoch."""
        month_day_key = F.struct(F.lit("month_day").alias("match_mode"), *CALENDAR_KEY)
        date_key = F.struct(
            F.lit("date").alias("match_mode"),
            F.lit(0).alias("month"),
            F.unix_date(date_column).alias("day"),
        )
        return drop_null_rows(df.select(F.inline(F.array(month_day_key, date_key))))

    keys = ["match_mode", *CALENDAR_KEY]
    counts = count_both_sides(
        explode_join_keys(flares, "flare_date"),
        explode_join_keys(posts, "post_date"),
        keys,
    )
    zero = F.lit(0).cast("bigint")
    flare_day = F.col("day") + F.col("offset_days")
    side_counts = F.array(
        F.struct("day", "n_flares", zero.alias("n_posts")),
        F.struct(flare_day.alias("day"), zero.alias("n_flares"), "n_posts"),
    )
    matched = (
        counts.withColumn("offset_days", F.explode(F.lit(list(offsets))))
        .select("match_mode", "offset_days", "month", F.inline(side_counts))
        .groupBy("offset_days", *keys)
        .agg(F.sum("n_flares").alias("n_flares"), F.sum("n_posts").alias("n_posts"))
        .withColumn("n_pairs", F.col("n_flares") * F.col("n_posts"))
        .filter(F.col("n_pairs") > 0)
    )
    zero_counts = local_table(
        flares.sparkSession,
        [(mode, offset, 0, 0, 0) for mode in MATCH_MODES for offset in offsets],
        "match_mode string, offset_days int, n_pairs bigint, n_flares bigint, n_posts bigint",
    )
    totals = [F.sum(name).alias(name) for name in ("n_pairs", "n_flares", "n_posts")]
    return (
        union_by_name(matched, zero_counts)
        .groupBy("match_mode", "offset_days")
        .agg(*totals)
    )


def latest_flare_before(flares: DataFrame, posts: DataFrame) -> DataFrame:
    """As-of join each post to the largest flare on the latest flare date strictly before it.

    Posts with no earlier flare get nulls. Each flare date starts an interval that ends at the next
    one. The intervals are exploded by the months they overlap and broadcast, so posts are not
    shuffled and each is compared with at most 31 intervals.
    """
    flare_date = F.col("flare_date")
    sort_key = F.struct("totalpeakcnts", F.bitwise_not("row_id"))
    largest_flare = F.max_by(F.struct("row_id", "flareid"), sort_key)
    daily = materialize(flares.groupBy("flare_date").agg(largest_flare.alias("flare")))
    year_starts = daily.groupBy(F.year(flare_date)).agg(
        F.min(flare_date).alias("first")
    )
    next_date = F.coalesce(
        F.lead(flare_date).over(
            Window.partitionBy(F.year(flare_date)).orderBy(flare_date)
        ),
        F.array_min(F.filter("year_starts", lambda start: start > flare_date)),
        date_literal(MAX_DATE),
    )

    def to_month_index(date_col: Column) -> Column:
        return 12 * F.year(date_col) + F.month(date_col)

    overlapping_months = F.sequence(
        to_month_index(flare_date), to_month_index(F.col("until"))
    )
    intervals = (
        daily.withColumn(
            "year_starts", year_starts.agg(F.collect_list("first")).scalar()
        )
        .withColumn("until", next_date)
        .withColumn("month_no", F.explode(overlapping_months))
        .select("flare.*", "flare_date", "until", "month_no")
    )
    post_date = F.col("post_date")
    in_interval = (post_date > flare_date) & (post_date <= F.col("until"))
    in_month = to_month_index(post_date) == F.col("month_no")
    # Safe to broadcast: at most one row per calendar day plus one per month.
    joined = posts.join(F.broadcast(intervals), in_month & in_interval, "left")
    days_between = F.datediff(post_date, flare_date).alias("days_between")
    return joined.select(
        "line_id", "post_date", "row_id", "flareid", "flare_date", days_between
    )
