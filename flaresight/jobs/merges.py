"""Incremental merges of deliveries into the flare catalogue, link list and post tables.

Invalid flare rows and unparseable pages are skipped. The ``label_workbooks`` and
``extract_posts`` jobs report them.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flaresight.jobs.inputs import (
    load_catalogue,
    load_links,
    load_pages,
    load_workbooks,
)
from flaresight.operators.joins import broadcast_or_salted_join
from flaresight.operators.ordering import compute_range_bounds, last_per_key
from flaresight.operators.validation import (
    filter_valid_rows,
    drop_null_rows,
    filter_rejected_rows,
)
from flaresight.plans.flares import labelled_flares
from flaresight.plans.pages import decisive_fetches, latest_per_url, yields_post
from flaresight.plans.sheets import parse_flare_sheets, parse_link_sheets
from flaresight.schemas import REVIEW_FIELDS
from flaresight.sources.merge_table import MergeTable
from flaresight.sources.scratch import materialize


def split_by_arrival_time(
    df: DataFrame, time_col: str, max_batches: int
) -> list[DataFrame]:
    """Split a backlog by time range into at most ``max_batches`` batches of roughly equal size."""
    bounds = compute_range_bounds(
        df.select(F.unix_micros(time_col).alias("micros")), "micros", max_batches
    )
    is_later = [
        F.col(time_col) > F.timestamp_micros(F.lit(int(bound))) for bound in bounds
    ]
    return [
        df.filter(a & ~b) for a, b in pairwise([F.lit(True), *is_later, F.lit(False)])
    ]


class CurrentFlares:
    """Table of the latest valid labelled row per flare, from the catalogue or a workbook."""

    FIELDS = (*REVIEW_FIELDS, "flare_date", "source", "received_at")
    # "workbook" sorts after "catalogue", so workbooks take precedence when timestamps are equal.
    PRECEDENCE = ("received_at", "source", "source_id", "row_no")
    SCHEMA = """
        flareid bigint, dursec bigint, peakcpers bigint, totalpeakcnts bigint, lpeakenergy bigint,
        hpeakenergy bigint, label int, flare_date date, source string, received_at timestamp,
        source_id bigint, row_no int
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, self.SCHEMA, self._latest)

    def add_catalogue(self, delivery: str, catalogue: DataFrame) -> bool:
        """Upsert catalogue rows under the given delivery name."""
        source_cols = {
            "source": F.lit("catalogue"),
            "source_id": F.col("row_id"),
            "row_no": F.lit(0),
        }
        return self.table.apply(
            delivery, labelled_flares(catalogue).withColumns(source_cols)
        )

    def add_workbooks(self, delivery: str, workbooks: DataFrame) -> bool:
        """Upsert flare workbook rows under the given delivery name, skipping invalid rows."""
        source_cols = {"source": F.lit("workbook"), "source_id": F.col("workbook_id")}
        return self.table.apply(
            delivery,
            filter_valid_rows(parse_flare_sheets(workbooks)).withColumns(source_cols),
        )

    def read(self) -> DataFrame:
        """Return the current version of each flare."""
        return self.table.read().select(*self.FIELDS)

    @classmethod
    def _latest(cls, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, ["flareid"], cls.PRECEDENCE)


class LinkList:
    """Table of distinct URLs to scrape, with occurrence counts and first-seen timestamps."""

    SCHEMA = "url string, n_links bigint, n_sheet_links bigint, first_seen timestamp"
    ATTACHED = {
        "workbooks": "workbook_id bigint",
        "quarantine": "workbook_id bigint, file_name string, reason string",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, self.SCHEMA, self._add_up, self.ATTACHED)

    def add_links(self, delivery: str, links: DataFrame) -> bool:
        """Merge collected links under the given delivery name."""
        valid_links = drop_null_rows(links, ["url"]).withColumnRenamed(
            "collected_at", "first_seen"
        )
        count_cols = {"n_links": F.lit(1), "n_sheet_links": F.lit(0)}
        return self.table.apply(delivery, valid_links.withColumns(count_cols))

    def add_workbooks(self, delivery: str, workbooks: DataFrame) -> bool:
        """Merge link workbooks under the given delivery name, skipping any already ingested."""
        ingested_ids = self.table.attachments("workbooks")
        new_workbooks = broadcast_or_salted_join(
            workbooks, ingested_ids, ingested_ids.count(), ["workbook_id"], "left_anti"
        )
        sheets = materialize(parse_link_sheets(new_workbooks))
        valid_links = filter_valid_rows(sheets).withColumnRenamed(
            "received_at", "first_seen"
        )
        return self.table.apply(
            delivery,
            valid_links.withColumns({"n_links": F.lit(0), "n_sheet_links": F.lit(1)}),
            workbooks=sheets.select("workbook_id").distinct(),
            quarantine=filter_rejected_rows(sheets, "workbook_id", "file_name"),
        )

    def read(self) -> DataFrame:
        """Return the current link list."""
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the files that were quarantined as unreadable."""
        return self.table.attachments("quarantine")

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("url").agg(
            F.sum("n_links").alias("n_links"),
            F.sum("n_sheet_links").alias("n_sheet_links"),
            F.min("first_seen").alias("first_seen"),
        )


class CurrentPosts:
    """Table of the current post per URL, based on its latest conclusive fetch.

    Deletes are stored as tombstones, so a late-arriving older fetch cannot restore the post.
    """

    SCHEMA = """
        url string, fetch_id bigint, fetched_at timestamp, metadata string, isvideo int,
        urllink string, outcome string
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, self.SCHEMA, latest_per_url)

    def add_pages(self, delivery: str, pages: DataFrame) -> bool:
        """Apply fetched pages as inserts, updates and deletes under the given delivery name."""
        return self.table.apply(delivery, decisive_fetches(pages))

    def read(self) -> DataFrame:
        """Return the posts that have not been deleted."""
        return self.table.read().filter(yields_post()).drop("outcome")


def merge_flares(
    spark: SparkSession,
    table: str,
    delivery: str,
    catalogue: str = "",
    workbooks: str = "",
) -> None:
    """Merge catalogue rows, flare workbooks or both into the table of current flares."""
    flares = CurrentFlares(spark, table)
    if catalogue:
        flares.add_catalogue(f"{delivery}-catalogue", load_catalogue(spark, catalogue))
    if workbooks:
        flares.add_workbooks(
            f"{delivery}-workbooks", load_workbooks(spark, workbooks, "flares")
        )


def merge_links(
    spark: SparkSession, table: str, delivery: str, links: str = "", workbooks: str = ""
) -> None:
    """Merge collected links, link workbooks or both into the list of URLs to scrape."""
    link_list = LinkList(spark, table)
    if links:
        link_list.add_links(f"{delivery}-links", load_links(spark, links))
    if workbooks:
        link_list.add_workbooks(
            f"{delivery}-workbooks", load_workbooks(spark, workbooks, "links")
        )


def merge_posts(spark: SparkSession, table: str, delivery: str, pages: str) -> None:
    """Merge fetched pages into the table of current posts."""
    CurrentPosts(spark, table).add_pages(delivery, load_pages(spark, pages))
