"""Queries that build a stored table by incrementally merging a backlog in batches."""

from pyspark.sql import DataFrame, SparkSession

from flaresight.jobs.ledger import update_match_ledger
from flaresight.jobs.merges import (
    CurrentFlares,
    CurrentPosts,
    LinkList,
    split_by_arrival_time,
)
from flaresight.queries.running import run_job
from flaresight.sources.scratch import scratch_path
from flaresight.sources.tables import read_table

NUM_BATCHES = 3


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the workbooks into the catalogue and return the current labelled row per flare."""
    flares = CurrentFlares(spark, scratch_path(spark, "current_flares"))
    flares.add_catalogue("catalogue", read_table(spark, data_dir, "flare_catalogue"))
    workbooks = read_table(spark, data_dir, "workbooks")
    for batch_id, batch in enumerate(
        split_by_arrival_time(workbooks, "received_at", NUM_BATCHES)
    ):
        flares.add_workbooks(f"workbooks-{batch_id}", batch)
    flares.table.compact()
    return flares.read()


def merge_link_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the link workbooks into the collected links and return the distinct URLs to scrape."""
    urls = LinkList(spark, scratch_path(spark, "link_list"))
    urls.add_links("collected", read_table(spark, data_dir, "post_links"))
    urls.add_workbooks("workbooks", read_table(spark, data_dir, "workbooks"))
    urls.table.compact()
    return urls.read()


def upsert_posts_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each page fetch as an insert, update or delete and return the active posts."""
    posts = CurrentPosts(spark, scratch_path(spark, "current_posts"))
    pages = read_table(spark, data_dir, "post_pages")
    for batch_id, batch in enumerate(
        split_by_arrival_time(pages, "fetched_at", NUM_BATCHES)
    ):
        posts.add_pages(f"pages-{batch_id}", batch)
    posts.table.compact()
    return posts.read()


def incremental_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each yearly load and return the ledger of new and total pair counts per month."""
    return run_job(
        update_match_ledger, spark, data_dir, "flare_catalogue", "post_lines"
    )
