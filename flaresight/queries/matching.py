"""Queries that join and correlate flares with posts."""

from pyspark.sql import DataFrame, SparkSession

from flaresight.jobs import matching as jobs
from flaresight.models.forecast import forecast_posts
from flaresight.plans import matching, series
from flaresight.plans.flares import flare_dates, labelled_flares, strong_flares
from flaresight.plans.posts import calendar_posts, valid_posts
from flaresight.queries.running import run_job
from flaresight.sources.tables import read_table, table_path

OFFSET_GRID = range(-7, 8)
LAGS = range(-10, 11)


def _read_catalogue_and_post_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "flare_catalogue"), read_table(
        spark, data_dir, "post_lines"
    )


def job_match_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reviewed strong flare to the posts made two calendar days earlier."""
    tables = ("reviewed_flares", "flare_catalogue", "post_lines")
    return run_job(jobs.match_flares, spark, data_dir, *tables)


def strong_dated_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewed strong flares with their month and day, using SQL over named tables."""
    paths = (
        table_path(data_dir, table) for table in ("reviewed_flares", "flare_catalogue")
    )
    return jobs.query_flares(spark, *paths).rows


def catalogue_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one match record per rule-labelled strong flare, with its post count."""
    return run_job(
        jobs.count_catalogue_matches, spark, data_dir, "flare_catalogue", "post_lines"
    )


def match_real_dates(
    spark: SparkSession, data_dir: str, offset: int = matching.OFFSET_DAYS
) -> DataFrame:
    """Join reviewed strong flares to posts on full dates, across month and year boundaries."""
    catalogue, lines = _read_catalogue_and_post_lines(spark, data_dir)
    reviewed = read_table(spark, data_dir, "reviewed_flares")
    dates = flare_dates(catalogue)
    posts = calendar_posts(lines)
    return matching.match_by_full_date(reviewed, dates, posts, offset)


def unmatched_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts dropped by the calendar join, with the reason for each."""
    catalogue, lines = _read_catalogue_and_post_lines(spark, data_dir)
    strong_reviews = matching.filter_strong_reviews(
        read_table(spark, data_dir, "reviewed_flares")
    )
    flares = matching.join_flare_dates(strong_reviews, flare_dates(catalogue))
    return matching.posts_without_match(flares, valid_posts(lines))


def match_fanout_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar join's output size per join key without running the join."""
    catalogue, lines = _read_catalogue_and_post_lines(spark, data_dir)
    return matching.fanout_by_day(strong_flares(catalogue), valid_posts(lines))


def match_offset_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches for offsets from -7 to 7 days, with and without the year in the join key."""
    catalogue, lines = _read_catalogue_and_post_lines(spark, data_dir)
    return matching.offset_sweep(
        strong_flares(catalogue), valid_posts(lines), OFFSET_GRID
    )


def last_flare_before_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to the most recent strong flare before it."""
    catalogue, lines = _read_catalogue_and_post_lines(spark, data_dir)
    return matching.latest_flare_before(strong_flares(catalogue), calendar_posts(lines))


def daily_flares_and_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily flare and post counts, with missing dates filled with zeros."""
    catalogue, lines = _read_catalogue_and_post_lines(spark, data_dir)
    return series.daily_series(labelled_flares(catalogue), calendar_posts(lines))


def flare_post_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily post counts with strong flare counts at lags from -10 to 10 days."""
    catalogue, lines = _read_catalogue_and_post_lines(spark, data_dir)
    return series.lag_correlation(
        labelled_flares(catalogue), calendar_posts(lines), LAGS
    )


def post_response_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean post counts in the days before and after flares, by energy band and label."""
    catalogue, lines = _read_catalogue_and_post_lines(spark, data_dir)
    return series.response_by_band(labelled_flares(catalogue), calendar_posts(lines))


def forecast_daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted post counts for the last year of the daily series."""
    return forecast_posts(daily_flares_and_posts(spark, data_dir))
