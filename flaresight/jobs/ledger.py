"""Match totals updated incrementally with each load, without reparsing earlier loads."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flaresight.functions.dates import utc_date, utc_year_start
from flaresight.jobs.inputs import load_catalogue, load_post_lines
from flaresight.jobs.result import JobResult
from flaresight.operators.projection import union_by_name
from flaresight.operators.validation import BadInputError
from flaresight.plans.flares import strong_flares
from flaresight.plans.matching import CALENDAR_KEY, shift_to_flare_day, count_both_sides
from flaresight.plans.posts import valid_posts
from flaresight.sources.folders import (
    child_names,
    finish_commit,
    is_published,
    publish,
    read_marker_file,
    write_marker_file,
)
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import read_folders


class MatchLedger:
    """Tracks new and cumulative flare-post pair counts per yearly load and month.

    A calendar day's pair count is its flare count times its post count, so the only state needed
    is each load's delta to those two counts per day of the year, stored in ``days``. The state is
    small, so every update writes a new numbered snapshot, along with each load's input row counts.
    """

    SCHEMA = """
        load_year int, imonth int, n_new bigint, n_total bigint,
        days array<struct<day: int, n_flares: bigint, n_posts: bigint>>
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def loads(self) -> dict[int, list[int]]:
        """Return the flare and post row counts of each applied load, keyed and sorted by year."""
        version = self._version()
        manifest_json = (
            read_marker_file(self.spark, f"{self._folder(version)}/_LOADS")
            if version
            else "[]"
        )
        return dict(sorted(json.loads(manifest_json)))

    def apply(self, year: int, counts_df: DataFrame, row_counts: Sequence[int]) -> bool:
        """Upsert a load's ``n_flares`` and ``n_posts`` per calendar day, unless already applied.

        If the input ``row_counts`` have increased, due to late-arriving rows or a previously
        incomplete year, the existing load is replaced. A decrease raises ``BadInputError``.
        """
        finish_commit(self.spark, self._folder(self._version() + 1))
        loads = self.loads()
        if loads.get(year) == list(row_counts):
            return False
        if any(
            current < previous
            for current, previous in zip(row_counts, loads.get(year, ()))
        ):
            raise BadInputError(
                f"The load of {year} had {loads[year]} rows and has {row_counts}"
            )

        other_loads_df = self._state().filter(F.col("load_year") != year)
        other_loads_df = other_loads_df.select(
            "load_year", F.col("imonth").alias("month"), F.inline("days")
        )
        # There is only one row per load and day of the year, so coalesce to avoid a shuffle.
        monthly_df = _aggregate_by_month(
            union_by_name(
                other_loads_df, counts_df.withColumn("load_year", F.lit(year))
            ).coalesce(1)
        )

        def write_snapshot(folder: str) -> None:
            monthly_df.write.parquet(folder)
            manifest = [*(loads | {year: list(row_counts)}).items()]
            write_marker_file(self.spark, f"{folder}/_LOADS", json.dumps(manifest))

        return publish(self.spark, self._folder(self._version() + 1), write_snapshot)

    def read(self) -> DataFrame:
        """Return one row per load and month with at least one new pair."""
        return self._state().filter(F.col("n_new") > 0).drop("days")

    def _state(self) -> DataFrame:
        version = self._version()
        return read_folders(
            self.spark, [self._folder(version)] if version else [], self.SCHEMA
        )

    def _version(self) -> int:
        versions = map(int, reversed(child_names(self.spark, self.path)))
        return next(
            (v for v in versions if is_published(self.spark, self._folder(v))), 0
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:09d}"


def _aggregate_by_month(deltas_df: DataFrame) -> DataFrame:
    """Aggregate each load's daily count deltas into monthly ledger rows."""
    day_window = Window.partitionBy(*CALENDAR_KEY).orderBy("load_year")
    running_flares, running_posts = (
        F.sum(name).over(day_window) for name in ("n_flares", "n_posts")
    )
    previous_pairs = (running_flares - F.col("n_flares")) * (
        running_posts - F.col("n_posts")
    )
    month_window = Window.partitionBy("imonth").orderBy("load_year")
    return (
        deltas_df.withColumn("n_new", running_flares * running_posts - previous_pairs)
        .groupBy("load_year", F.col("month").alias("imonth"))
        .agg(
            F.sum("n_new").alias("n_new"),
            F.collect_list(F.struct("day", "n_flares", "n_posts")).alias("days"),
        )
        .withColumn("n_total", F.sum("n_new").over(month_window))
    )


def _with_load_year(df: DataFrame, arrival_col: str) -> DataFrame:
    return df.withColumn("load_year", F.year(utc_date(F.col(arrival_col))))


def _filter_by_load_years(
    df: DataFrame, arrival_col: str, years: Sequence[int]
) -> DataFrame:
    """Filter to the given load years, using predicate pushdown to skip earlier loads."""
    is_recent = F.col(arrival_col) >= utc_year_start(min(years))
    return _with_load_year(df, arrival_col).filter(
        is_recent & F.col("load_year").isin(*years)
    )


def update_match_ledger(
    spark: SparkSession, catalogue: str, posts: str, ledger: str, last_year: int = 0
) -> JobResult:
    """Apply yearly loads of flares and posts that are new or have gained rows, in year order.

    Other loads may be absent from the inputs; if present, only their arrival times are read, to
    count their rows. If ``last_year`` is set, later loads are deferred to a future run.
    """
    match_ledger = MatchLedger(spark, ledger)
    flares_df = load_catalogue(spark, catalogue)
    lines_df = load_post_lines(spark, posts)
    row_counts_df = count_both_sides(
        _with_load_year(flares_df, "received_at"),
        _with_load_year(lines_df, "scraped_at"),
        ["load_year"],
    )
    applied_loads = match_ledger.loads()
    pending_loads = {
        year: row_counts
        for year, *row_counts in sorted(row_counts_df.collect())
        if row_counts != applied_loads.get(year) and not 0 < last_year < year
    }
    if pending_loads:
        strong_df = _filter_by_load_years(
            strong_flares(flares_df), "received_at", list(pending_loads)
        )
        posts_df = shift_to_flare_day(
            valid_posts(
                _filter_by_load_years(lines_df, "scraped_at", list(pending_loads))
            )
        )
        counts_df = materialize(
            count_both_sides(strong_df, posts_df, ["load_year", *CALENDAR_KEY])
        )
        for year, row_counts in pending_loads.items():
            match_ledger.apply(
                year, counts_df.filter(F.col("load_year") == year), row_counts
            )
    return JobResult(
        match_ledger.read(),
        {"Ledger": match_ledger.read().orderBy("load_year", "imonth")},
    )
