"""Enqueue incoming links for scraping and track their fetch latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from flaresight.operators.joins import join_next_event, broadcast_or_salted_join
from flaresight.operators.ordering import last_per_key
from flaresight.operators.projection import union_by_name
from flaresight.operators.validation import drop_null_rows
from flaresight.plans.pages import answered
from flaresight.sources.day_log import DayLog
from flaresight.sources.merge_table import MergeTable
from flaresight.sources.scratch import materialize
from flaresight.streaming.batches import (
    RunningStream,
    deduplicate_stream,
    start,
    start_foreach_batch,
)

EVENT_SCHEMA = "url string, day bigint, micros bigint, link_id bigint, fetch_id bigint"
LINK_FETCH_SCHEMA = "link_id bigint, fetch_id bigint, wait bigint"
MAX_WAIT_MICROS = SECONDS_PER_DAY * MICROS_PER_SECOND


def queue_new_links(
    links_df: DataFrame, output_dir: str, trigger_interval: str = ""
) -> RunningStream:
    """Append each URL to the scraper queue exactly once, when it is first seen."""
    valid_df = drop_null_rows(links_df, ["url"]).select(
        "url", "link_id", "collected_at"
    )
    new_links_df = deduplicate_stream(valid_df, ["url"])
    queue_path = f"{output_dir}/queue"
    query = start(
        new_links_df,
        lambda writer: writer.format("parquet").option("path", queue_path),
        output_dir,
        trigger_interval,
    )
    return RunningStream(
        query,
        lambda: links_df.sparkSession.read.schema(new_links_df.schema).parquet(
            queue_path
        ),
    )


def _earliest_fetch_per_link(served: DataFrame) -> DataFrame:
    return last_per_key(
        served, ["link_id"], [-F.col("wait"), F.bitwise_not("fetch_id")]
    )


def _link_fetch_table(spark: SparkSession, output_dir: str) -> MergeTable:
    return MergeTable(
        spark, f"{output_dir}/served", LINK_FETCH_SCHEMA, _earliest_fetch_per_link
    )


def read_link_fetches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of :func:`watch_link_fetches`, with wait times in seconds."""
    wait_seconds = F.floor(F.col("wait") / MICROS_PER_SECOND).alias("wait_seconds")
    return (
        _link_fetch_table(spark, output_dir)
        .read()
        .select("link_id", "fetch_id", wait_seconds)
    )


def _events_in_window(
    batch_df: DataFrame, size: int, days: set[int], event_log: DayLog, batch_id: int
) -> DataFrame:
    """Return batch events and prior events for the same URL within a day, flagged by ``is_new``."""
    history_df = event_log.read(
        {day + offset for day in days for offset in (-1, 0, 1)}, before=batch_id
    )
    window_days = F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1)).alias("day")
    affected_keys_df = batch_df.select("url", window_days).distinct()
    prior_events_df = broadcast_or_salted_join(
        history_df, affected_keys_df, 3 * size, ["url", "day"], "left_semi"
    )
    combined_df = union_by_name(
        batch_df, prior_events_df.withColumn("seen_before", F.lit(True))
    )
    return combined_df.groupBy(*batch_df.columns).agg(
        (F.count("seen_before") == 0).alias("is_new")
    )


def _link_fetch_updates(events_df: DataFrame) -> DataFrame:
    """Return each link's first fetch within the maximum wait, if the link or that fetch is new."""
    links_df = drop_null_rows(events_df.select("link_id", "url", "micros", "is_new"))
    fetch_struct = F.struct("fetch_id", "is_new").alias("fetch")
    fetches_df = drop_null_rows(events_df, ["fetch_id"]).select(
        "url", "micros", fetch_struct
    )
    matched_df = join_next_event(
        links_df, fetches_df, "url", "micros", "fetch", MAX_WAIT_MICROS
    )
    return matched_df.filter("is_new OR fetch.is_new").select(
        "link_id", "fetch.fetch_id", "wait"
    )


def watch_link_fetches(
    links_df: DataFrame,
    pages_df: DataFrame,
    output_dir: str,
    trigger_interval: str = "",
) -> RunningStream:
    """For each link, track the first fetch of its URL that returned a page within a day.

    A stream-stream join would produce every link-fetch pair for a hot URL, so both feeds are
    appended to one event log instead. Each micro-batch runs an as-of join by URL over the days
    around its own events and upserts only changed results. The cost therefore scales with the batch
    size rather than the full history.
    """
    spark = links_df.sparkSession
    event_log = DayLog(spark, f"{output_dir}/events", EVENT_SCHEMA)
    link_fetches = _link_fetch_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_count, days = batch_df.agg(F.count("*"), F.collect_set("day")).first()
        if row_count:
            event_log.append(batch_id, batch_df, days)
            window_events_df = materialize(
                _events_in_window(batch_df, row_count, set(days), event_log, batch_id)
            )
            link_fetches.apply(
                f"batch-{batch_id}", _link_fetch_updates(window_events_df)
            )

    events_df = union_by_name(
        links_df.select(
            "url", F.unix_micros("collected_at").alias("micros"), "link_id"
        ),
        answered(pages_df).select(
            "url", F.unix_micros("fetched_at").alias("micros"), "fetch_id"
        ),
    ).withColumn("day", F.floor(F.col("micros") / MAX_WAIT_MICROS))
    query = start_foreach_batch(
        drop_null_rows(events_df, ["url"]), process_batch, output_dir, trigger_interval
    )
    return RunningStream(query, lambda: read_link_fetches(spark, output_dir))
