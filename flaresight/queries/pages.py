"""Queries over collected links and their fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from flaresight.jobs import posts as jobs
from flaresight.plans import pages
from flaresight.queries.running import run_job
from flaresight.sources.tables import read_table


def _read_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.answered(read_table(spark, data_dir, "post_pages"))


def fetch_link_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each link over the network and return it with its page or fetch error."""
    return run_job(jobs.download_pages, spark, data_dir, "post_links")


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each link to the latest page fetched for its URL."""
    links_df = read_table(spark, data_dir, "post_links").select("link_id", "url")
    resolved_df = pages.resolve_links(links_df, _read_fetched_pages(spark, data_dir))
    return resolved_df.select("link_id", "url", "fetch_id", "http_status", "html")


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and classify the page as live or dead."""
    titles_df = pages.with_title(_read_fetched_pages(spark, data_dir))
    return titles_df.select("fetch_id", "title", "state").distinct()


def page_meta_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's heading, which contains the post date."""
    headings_df = pages.with_heading(_read_fetched_pages(spark, data_dir))
    return headings_df.select("fetch_id", "n_tags", "metadata").distinct()


def page_media_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the image URL, video flag and location from each page's payload."""
    media_df = pages.with_media(_read_fetched_pages(spark, data_dir))
    return media_df.select(
        "fetch_id", "urllink", "isvideo", "location", "place"
    ).distinct()


def job_extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the post for each link whose page contains one."""
    return run_job(jobs.extract_posts, spark, data_dir, "post_links", "post_pages")


def scrape_yield_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drop-off at each stage of the link-to-post funnel, per hashtag."""
    links_df = read_table(spark, data_dir, "post_links")
    return pages.yield_by_hashtag(links_df, _read_fetched_pages(spark, data_dir))


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that a resumed scrape still needs to fetch."""
    return run_job(
        jobs.queue_unsettled_urls, spark, data_dir, "post_links", "post_pages"
    )


def vanished_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removed posts and the time each removal was first detected."""
    return pages.taken_down_posts(_read_fetched_pages(spark, data_dir))


def top_places_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten places by sighting count for each calendar month."""
    return pages.top_places(_read_fetched_pages(spark, data_dir))
