"""Tests for merging duplicate, out-of-order and interrupted batches. All rows are synthetic."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flaresight.jobs.ledger import MatchLedger, update_match_ledger
from flaresight.jobs.merges import CurrentFlares, CurrentPosts, LinkList
from flaresight.operators.validation import BadInputError
from flaresight.sources import folders, merge_table
from flaresight.sources.merge_table import MergeTable
from flaresight.sources.tables import local_table, table_path
from tests import builders as make
from tests.brute_force import read_table_rows
from tests.compare import assert_same_rows, column, run_sql

SCHEMA = "key string, n bigint"


def create_totals_table(spark, path: str) -> MergeTable:
    total = F.sum("n").alias("n")
    return MergeTable(spark, path, SCHEMA, lambda df: df.groupBy("key").agg(total))


def test_merge_is_idempotent_before_and_after_snapshot(spark, output, monkeypatch):
    monkeypatch.setattr(merge_table, "MIN_DELIVERIES_PER_SNAPSHOT", 2)
    applied = [
        create_totals_table(spark, output).apply(
            batch_id, local_table(spark, [("all", 1), (batch_id, 1)], SCHEMA)
        )
        for batch_id in "abacb"
    ]
    assert applied == [True, True, False, True, False]
    assert folders.child_names(spark, f"{output}/snapshots") == ["000000002"]
    assert dict(create_totals_table(spark, output).read().collect()) == {
        "all": 3,
        "a": 1,
        "b": 1,
        "c": 1,
    }


def test_failed_merge_leaves_table_unchanged(spark, output):
    table = create_totals_table(spark, output)
    batch_df = local_table(spark, [("a", 1)], SCHEMA)
    table.apply("first", batch_df)
    failing_df = spark.range(1).select(F.raise_error("stopped").cast("int").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        table.apply("second", batch_df, written_after_the_rows=failing_df)
    assert table.read().collect() == [("a", 1)]
    table.apply("second", batch_df)
    assert table.read().collect() == [("a", 2)]


def simulate_interrupted_rename(file_system, source, target) -> None:
    """Simulate a non-atomic object store rename that fails after copying the first file."""
    source, target = (
        Path(hadoop_path.toUri().getPath()) for hadoop_path in (source, target)
    )
    first_file = min(source.rglob("*.parquet")).relative_to(source)
    (target / first_file).parent.mkdir(parents=True)
    shutil.copy(source / first_file, target / first_file)
    raise InterruptedError


def test_past_batch_directories_are_never_listed(spark, output, monkeypatch):
    def list_snapshots_only(session, path: str) -> list[str]:
        assert path.endswith("snapshots")
        return folders.child_names(session, path)

    monkeypatch.setattr(merge_table, "child_names", list_snapshots_only)
    for batch_id in "abcdea":
        create_totals_table(spark, output).apply(
            batch_id, local_table(spark, [("all", 1)], SCHEMA)
        )
    assert create_totals_table(spark, output).read().collect() == [("all", 5)]


def test_upsert_keeps_latest_flare_version_regardless_of_merge_order(spark, output):
    def make_workbook_df(workbook_id: int, hours: int, *rows):
        workbook = make.workbook(workbook_id, "flares", make.xlsx(rows), hours)
        return make.dataframe(spark, "workbooks", [workbook])

    cells = make.flare_cells
    flares = CurrentFlares(spark, output)
    flares.add_workbooks(
        "later", make_workbook_df(1, 5, cells(1, dursec=11), cells(2, dursec="bad"))
    )
    flares.add_workbooks(
        "tied",
        make_workbook_df(2, 0, cells(1, dursec=12), cells(3, dursec=13), cells(4)),
    )
    catalogue_df = make.dataframe(
        spark, "flare_catalogue", [make.flare(row_id) for row_id in (1, 2, 3)]
    )
    flares.add_catalogue("base", catalogue_df)
    assert sorted(flares.read().select("flareid", "dursec", "source").collect()) == [
        (1, 11, "workbook"),
        (2, 400, "catalogue"),
        (3, 13, "workbook"),
        (4, 400, "workbook"),
    ]


def test_workbooks_are_deduplicated_across_batches(spark, output):
    workbooks = [
        make.workbook(i, "links", make.xlsx([["a"]]), hours=-i) for i in (1, 2)
    ]
    corrupt_workbook = make.workbook(3, "links", b"cut off")
    links = LinkList(spark, output)
    links.add_workbooks(
        "first", make.dataframe(spark, "workbooks", [workbooks[0], corrupt_workbook])
    )
    links.table.compact()
    links.add_workbooks(
        "second", make.dataframe(spark, "workbooks", [*workbooks, corrupt_workbook])
    )
    expected = {
        "url": "a",
        "n_links": 0,
        "n_sheet_links": 2,
        "first_seen": make.at(hours=-2),
    }
    assert_same_rows(links.read(), [expected])
    assert column(links.quarantine(), "workbook_id") == [3]


def test_posts_are_upserted_deleted_and_not_restored_by_late_data(spark, output):
    posts = CurrentPosts(spark, output)
    steps = [
        (make.page_html(display_src="first"), 1, ["first"]),
        (make.page_html(display_src="second"), 3, ["second"]),
        ("<title>Please wait</title>", 4, ["second"]),
        ("<title>Not found</title>", 5, []),
        (make.page_html(display_src="late"), 2, []),
    ]
    for i, (html, hours, expected) in enumerate(steps):
        pages_df = make.dataframe(
            spark, "post_pages", [make.fetch(i, "a", html, hours)]
        )
        posts.add_pages(str(i), pages_df)
        posts.table.compact()
        assert column(posts.read(), "urllink") == expected


def test_ledger_resumes_at_the_first_unfinished_load(
    spark, odd_dir, output, monkeypatch
):
    inputs = [table_path(odd_dir, table) for table in ("flare_catalogue", "post_lines")]
    original_apply = MatchLedger.apply
    ledger = MatchLedger(spark, output)

    def apply_until_2016(self, year, *args):
        if year == 2016:
            raise InterruptedError
        return original_apply(self, year, *args)

    update_match_ledger(spark, *inputs, output, last_year=2014)
    assert max(ledger.loads()) == 2014
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MatchLedger, "apply", apply_until_2016)
        update_match_ledger(spark, *inputs, output)
    assert max(ledger.loads()) == 2015

    update_match_ledger(spark, *inputs, output)
    extra_counts_df = local_table(
        spark, [(3, 12, 1, 1)], "month int, day int, n_flares long, n_posts long"
    )
    assert not ledger.apply(2016, extra_counts_df, ledger.loads()[2016])
    with pytest.raises(BadInputError, match="The load of 2016 had"):
        ledger.apply(2016, extra_counts_df, [0, 0])
    assert_same_rows(ledger.read(), run_sql("incremental_match_counts", odd_dir))


def test_mid_year_run_does_not_drop_rows_that_arrive_later(
    spark, data_dir, tmp_path, output
):
    timestamp_cols = {"flare_catalogue": "received_at", "post_lines": "scraped_at"}
    partial_tables = {
        table: [
            row
            for row in read_table_rows(data_dir, table)
            if row[timestamp_col] < make.at(2016, days=180)
        ]
        for table, timestamp_col in timestamp_cols.items()
    }
    versions = []
    for input_dir in (
        make.write_tables(tmp_path / "in", **partial_tables),
        data_dir,
        data_dir,
    ):
        inputs = [table_path(input_dir, table) for table in timestamp_cols]
        result = update_match_ledger(spark, *inputs, output)
        versions.append(folders.child_names(spark, output))
    assert_same_rows(result.rows, run_sql("incremental_match_counts", data_dir))
    assert versions[0] != versions[1] == versions[2]
