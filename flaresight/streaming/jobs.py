"""Streaming job entry points that read feed directories and write to an output directory.

Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep a job running. Otherwise, the
job processes the available files and stops.
"""

from pyspark.sql import SparkSession

from flaresight.jobs.inputs import load_catalogue, load_reviews
from flaresight.sources.tables import read_parquet
from flaresight.streaming.feeds import read_feed
from flaresight.streaming.flares import track_labels
from flaresight.streaming.links import queue_new_links, watch_link_fetches
from flaresight.streaming.matches import match_arriving_posts, score_arriving_matches
from flaresight.streaming.posts import count_daily_posts, extract_arriving_posts


def stream_labels(
    spark: SparkSession,
    catalogue: str,
    output: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Label incoming flares and maintain the latest label for each."""
    feed_df = read_feed(spark, catalogue, "flare_catalogue", files_per_batch)
    track_labels(feed_df, output, every).finish()


def stream_posts(
    spark: SparkSession,
    pages: str,
    output: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Extract post records from scraped pages as they arrive."""
    feed_df = read_feed(spark, pages, "post_pages", files_per_batch)
    extract_arriving_posts(feed_df, output, every).finish()


def stream_daily_counts(
    spark: SparkSession,
    posts: str,
    output: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Maintain running counts of sightings per day."""
    feed_df = read_feed(spark, posts, "post_lines", files_per_batch)
    count_daily_posts(feed_df, output, every).finish()


def stream_link_queue(
    spark: SparkSession,
    links: str,
    output: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Enqueue each collected URL for scraping exactly once."""
    feed_df = read_feed(spark, links, "post_links", files_per_batch)
    queue_new_links(feed_df, output, every).finish()


def stream_fetch_waits(
    spark: SparkSession,
    links: str,
    pages: str,
    output: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Join the link and fetch streams and record the links fetched within a day."""
    links_df = read_feed(spark, links, "post_links", files_per_batch)
    pages_df = read_feed(spark, pages, "post_pages", files_per_batch)
    watch_link_fetches(links_df, pages_df, output, every).finish()


def stream_matches(
    spark: SparkSession,
    posts: str,
    labelled: str,
    catalogue: str,
    output: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Match incoming posts against known strong flares and append the matched pairs."""
    feed_df = read_feed(spark, posts, "post_lines", files_per_batch)
    reference_dfs = load_reviews(spark, labelled), load_catalogue(spark, catalogue)
    match_arriving_posts(feed_df, *reference_dfs, output, every).finish()


def stream_predictions(
    spark: SparkSession,
    matches: str,
    since: str,
    output: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Predict the month of matches written from ``since`` onward, training on earlier matches."""
    feed_df = read_feed(spark, matches, "match_lines", files_per_batch)
    history_df = read_parquet(spark, matches, "match_lines")
    score_arriving_matches(feed_df, history_df, since, output, every).finish()
