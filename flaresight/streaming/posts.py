"""Extract posts from a page stream and aggregate daily post counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.functions.dates import utc_date
from flaresight.operators.projection import union_by_name
from flaresight.operators.validation import filter_valid_rows, filter_rejected_rows
from flaresight.plans.pages import drop_dead_pages, parse_pages
from flaresight.plans.posts import calendar_posts
from flaresight.schemas import POST_FIELDS
from flaresight.sources.append_table import AppendTable
from flaresight.sources.merge_table import MergeTable
from flaresight.streaming.batches import (
    RunningStream,
    deduplicate_stream,
    repartition_with_salt,
    start_foreach_batch,
)

POST_SCHEMA = """
    fetch_id bigint, url string, metadata string, location string, isvideo int, urllink string
"""
DAILY_SCHEMA = "post_date date, n_lines bigint, n_posts bigint, n_late bigint"
# A line is late if it is scraped more than this many days after the post date.
LATE_AFTER_DAYS = 7


def extract_arriving_posts(
    pages_df: DataFrame, output_dir: str, trigger_interval: str = ""
) -> RunningStream:
    """Append the post from each new fetch as JSON Lines, ignoring duplicate fetches."""
    posts = AppendTable(pages_df.sparkSession, f"{output_dir}/posts", "json")
    quarantine = AppendTable(pages_df.sparkSession, f"{output_dir}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(batch_id, filter_rejected_rows(batch_df, "fetch_id", "url"))
        posts.append(batch_id, filter_valid_rows(batch_df))

    parsed_df = drop_dead_pages(parse_pages(pages_df)).select(
        "fetch_id", "url", *POST_FIELDS, "reason"
    )
    query = start_foreach_batch(
        deduplicate_stream(parsed_df, ["fetch_id"]),
        process_batch,
        output_dir,
        trigger_interval,
    )
    return RunningStream(query, lambda: posts.read(POST_SCHEMA))


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    totals = (
        F.coalesce(F.sum(c), F.lit(0)).alias(c)
        for c in ("n_lines", "n_posts", "n_late")
    )
    return counts.groupBy("post_date").agg(*totals)


def daily_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table that :func:`count_daily_posts` maintains in ``output_dir``."""
    return MergeTable(spark, f"{output_dir}/days", DAILY_SCHEMA, _merge_daily_counts)


def count_daily_posts(
    posts_df: DataFrame, output_dir: str, trigger_interval: str = ""
) -> RunningStream:
    """Maintain exact counts of lines, distinct posts and late lines for each post date."""
    daily_counts = daily_table(posts_df.sparkSession, output_dir)
    is_late = F.datediff(utc_date(F.col("scraped_at")), "post_date") > LATE_AFTER_DAYS
    n_late = is_late.cast("int").alias("n_late")
    dated_df = calendar_posts(posts_df).select("post_date", "urllink", n_late)
    # Both branches reuse this shuffle, so each line is parsed only once.
    lines_df = repartition_with_salt(dated_df, dated_df.columns)
    new_posts_df = deduplicate_stream(lines_df, ["post_date", "urllink"])
    increments_df = union_by_name(
        lines_df.select("post_date", F.lit(1).alias("n_lines"), "n_late"),
        new_posts_df.select("post_date", F.lit(1).alias("n_posts")),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts.apply(f"batch-{batch_id}", batch_df)

    return RunningStream(
        start_foreach_batch(increments_df, process_batch, output_dir, trigger_interval),
        daily_counts.read,
    )
