"""Jobs that match strong flares to posts."""

from pyspark.sql import SparkSession

from flaresight.jobs.flares import load_validated_catalogue
from flaresight.jobs.inputs import load_catalogue, load_post_lines, load_reviews
from flaresight.jobs.posts import screened_posts
from flaresight.jobs.result import JobResult
from flaresight.operators.validation import drop_null_rows, quarantine
from flaresight.plans import matching
from flaresight.plans.flares import (
    CHECKED_FIELDS,
    DATE_FIELDS,
    flare_dates,
    strong_flares,
)
from flaresight.schemas import REVIEW_FIELDS
from flaresight.sources.folders import require_new_path
from flaresight.sources.tables import sql_over_views, write_table
from flaresight.sources.text import scan_json_lines, sink_json_lines

MATCHED_POST_FIELDS = (*matching.CALENDAR_KEY, "isvideo")

STRONG_DATED_FLARES_SQL = """
    SELECT dursec AS fdur, peakcpers AS fpeakcountps, totalpeakcnts AS ftpcs,
           lpeakenergy AS flenergy, hpeakenergy AS fhenergy, month AS fmonth, day AS fdate
    FROM labelled_flares JOIN flare_dates USING (flareid)
    WHERE label = 1
"""


def match_flares(
    spark: SparkSession,
    labelled: str,
    catalogue: str,
    posts: str,
    output: str,
    offset: int = matching.OFFSET_DAYS,
    strict: bool = False,
    single_file: bool = False,
) -> JobResult:
    """Step 3: match strong flares to posts from two days earlier and write them as JSON Lines."""
    require_new_path(spark, output)
    reviews = load_reviews(spark, labelled)
    quarantine(
        matching.incomplete_reviews(reviews), f"{output}/quarantine/labelled", strict
    )
    dates = flare_dates(
        load_validated_catalogue(spark, catalogue, output, strict, DATE_FIELDS)
    )
    lines = load_post_lines(spark, posts)
    dated_posts = screened_posts(lines, output, strict, *MATCHED_POST_FIELDS)

    flares = matching.join_flare_dates(matching.filter_strong_reviews(reviews), dates)
    matches = matching.match_records(flares, dated_posts, offset)
    sink_json_lines(matches, f"{output}/matches", single_file)
    return JobResult(scan_json_lines(spark, f"{output}/matches", matches.schema))


def count_catalogue_matches(
    spark: SparkSession,
    catalogue: str,
    posts: str,
    output: str,
    offset: int = matching.OFFSET_DAYS,
    strict: bool = False,
) -> JobResult:
    """Write one match record per rule-labelled strong flare, with its count of matching posts."""
    require_new_path(spark, output)
    flares = strong_flares(
        load_validated_catalogue(spark, catalogue, output, strict, CHECKED_FIELDS)
    )
    lines = load_post_lines(spark, posts)
    dated_posts = screened_posts(lines, output, strict, *MATCHED_POST_FIELDS)
    post_counts = matching.count_matching_posts(flares, dated_posts, offset)
    matches = post_counts.select(
        "row_id", *matching.match_fields(), "n_posts", "n_videos"
    )
    return JobResult(write_table(matches, f"{output}/matches"))


def query_flares(
    spark: SparkSession,
    labelled: str,
    catalogue: str,
    sql: str = STRONG_DATED_FLARES_SQL,
    result_name: str = "strong_dated_flares",
) -> JobResult:
    """Run SQL against the ``labelled_flares`` and ``flare_dates`` views and name the result."""
    views = {
        "labelled_flares": drop_null_rows(
            load_reviews(spark, labelled).select(*REVIEW_FIELDS)
        ),
        "flare_dates": flare_dates(load_catalogue(spark, catalogue)),
    }
    result_df = sql_over_views(spark, views, sql, result_name)
    return JobResult(result_df, {result_name: result_df})
