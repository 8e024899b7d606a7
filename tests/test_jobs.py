"""End-to-end job tests covering outputs, input validation, quarantine and resuming runs.

All posts, pages and malformed lines are synthetic.
"""

import csv
import json
from pathlib import Path

import pytest

from flaresight import cli
from flaresight.jobs import all_steps, flare_models, flares, matching
from flaresight.jobs.inputs import load_catalogue, load_post_lines, load_reviews
from flaresight.operators.validation import BadInputError
from flaresight.queries.matching import match_real_dates
from flaresight.schemas import MONTH_FEATURES, POST_FIELDS, REVIEW_FIELDS
from flaresight.sources.tables import table_path
from tests import builders as make
from tests.brute_force import select_fields, read_fetches, read_table_rows
from tests.compare import assert_same_rows, column, to_records, run_sql

ALL_STEPS_INPUTS = ("flare_catalogue", "post_links", "post_pages")


def get_table_paths(data_dir: str, *tables: str) -> list[str]:
    return [table_path(data_dir, table) for table in tables]


def read_json_lines(folder: str) -> list[dict]:
    files = Path(folder).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_csv_rows(folder: str) -> list[dict]:
    files = Path(folder).glob("*.csv")
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    return [{name: int(value) for name, value in row.items()} for row in rows]


def test_invalid_catalogue_rows_are_quarantined_with_original_values(
    spark, tmp_path, output
):
    rows = [
        make.flare(1),
        make.flare(2, dursec=None, peakcpers=2.5, energy_band="12-25"),
    ]
    catalogue_path = table_path(
        make.write_tables(tmp_path, flare_catalogue=rows), "flare_catalogue"
    )
    with pytest.raises(BadInputError, match="dursec: missing"):
        flares.check_catalogue_rows(spark, catalogue_path, output, strict=True)
    flares.check_catalogue_rows(spark, catalogue_path, output)
    valid_row, invalid_row = to_records(make.arrow_table("flare_catalogue", rows))
    assert_same_rows(spark.read.parquet(f"{output}/clean"), [valid_row])
    quarantine_df = spark.read.parquet(f"{output}/quarantine/catalogue")
    assert_same_rows(quarantine_df, [invalid_row | {"reason": "dursec: missing"}])


def test_classify_flares_exports_rule_labels_without_predictions(
    spark, odd_dir, output
):
    result = flare_models.classify_flares(
        spark, *get_table_paths(odd_dir, "flare_catalogue"), output
    )
    expected = select_fields(
        to_records(run_sql("valid_flares", odd_dir)), *REVIEW_FIELDS
    )
    assert_same_rows(read_csv_rows(f"{output}/labelled_flares"), expected)
    assert column(result.reports["Train and test scores"], "split") == ["test", "train"]
    invalid_rows = [
        row
        for row in to_records(run_sql("catalogue_rows", odd_dir))
        if not row["is_valid"]
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine/catalogue")
    assert column(quarantine_df, "row_id") == column(invalid_rows, "row_id")


def test_indexed_export_round_trips_through_load_reviews(spark, odd_dir, output):
    flare_models.classify_flares(
        spark, *get_table_paths(odd_dir, "flare_catalogue"), output, index=True
    )
    expected = to_records(run_sql("label_flares", odd_dir))
    export_path = f"{output}/labelled_flares"
    assert_same_rows(
        read_csv_rows(export_path), select_fields(expected, "row_index", *REVIEW_FIELDS)
    )
    assert_same_rows(
        load_reviews(spark, export_path), select_fields(expected, *REVIEW_FIELDS)
    )


def test_tune_logistic_reports_first_train_rows(spark, odd_dir, output):
    result = flare_models.tune_logistic(
        spark, *get_table_paths(odd_dir, "flare_catalogue"), output
    )
    reported_ids = [row.row_id for row in result.reports["First train rows"].collect()]
    assert reported_ids == column(result.rows.where("split = 'train'"), "row_id")[:20]


def test_cli_steps_chain_through_output_files(spark, tmp_path, capsys):
    def run_cli(command: str, **options) -> None:
        flags = [
            arg for name, value in options.items() for arg in (f"--{name}", str(value))
        ]
        assert cli.main([command, *flags]) == 0

    flare_rows = [make.flare_cells(i, dursec=i, peak=10 * i) for i in range(30)] + [
        ["header again"]
    ]
    workbooks = {
        "flares": flare_rows,
        "links": [["a"], ["a"], ["b"]],
        "labels": [[29, 1, 2, 3, 4, 5, 1]],
    }
    for name, rows in workbooks.items():
        (tmp_path / f"{name}.xlsx").write_bytes(make.xlsx(rows))
    input_dir = make.write_tables(
        tmp_path / "in", post_pages=[make.fetch(1, "a", make.page_html())]
    )
    catalogue_path = tmp_path / "flares.xlsx"
    pages_path = table_path(input_dir, "post_pages")

    run_cli("classify-flares", catalogue=catalogue_path, output=tmp_path / "1")
    run_cli(
        "extract-posts",
        links=tmp_path / "links.xlsx",
        pages=pages_path,
        output=tmp_path / "2",
    )
    for labels_path, output in (("1/labelled_flares", "3"), ("labels.xlsx", "by_hand")):
        inputs = {"labelled": tmp_path / labels_path, "posts": tmp_path / "2/posts"}
        run_cli(
            "match-flares", **inputs, catalogue=catalogue_path, output=tmp_path / output
        )
    run_cli(
        "month-bagging",
        matches=tmp_path / "3/matches",
        repeats=2,
        output=tmp_path / "4",
    )

    assert column(read_json_lines(tmp_path / "3/matches"), "fdur") == sorted(
        [*range(10, 30)] * 2
    )
    assert column(read_json_lines(tmp_path / "by_hand/matches"), "fdur") == [1, 1]
    counts_df = spark.read.parquet(str(tmp_path / "4/predicted_months"))
    assert column(counts_df, "predicted_month") == [3] * 8
    assert "Train and test scores" in capsys.readouterr().out


def test_input_format_is_detected_from_content_and_invalid_input_raises(
    spark, odd_dir, tmp_path
):
    (tmp_path / "000000_0").write_bytes(
        Path(table_path(odd_dir, "post_lines")).read_bytes()
    )
    (tmp_path / "notes.txt").write_text("no workbook")
    lines_df = load_post_lines(spark, f"{tmp_path}/0*")
    assert_same_rows(lines_df, read_table_rows(odd_dir, "post_lines"))
    for name in ("notes.txt", "absent"):
        with pytest.raises(FileNotFoundError):
            load_catalogue(spark, str(tmp_path / name))


def test_cli_reports_bad_input_and_runs_named_queries(spark, odd_dir, output, capsys):
    catalogue_path = table_path(odd_dir, "flare_catalogue")
    export_args = ["export-labels", "--catalogue", catalogue_path, "--output", output]
    assert cli.main([*export_args, "--strict"]) == 1
    assert "Bad input" in capsys.readouterr().err
    assert (
        cli.main(["query", "date_flares", "--data", odd_dir, "--output", output]) == 0
    )
    assert_same_rows(spark.read.parquet(output), run_sql("date_flares", odd_dir))


def test_query_flares_replaces_existing_temp_views(spark, odd_dir):
    spark.range(1).createOrReplaceTempView("flare_dates")
    inputs = get_table_paths(odd_dir, "reviewed_flares", "flare_catalogue")
    matching.query_flares(spark, *inputs, "SELECT * FROM flare_dates", "answer")
    assert_same_rows(spark.table("answer"), run_sql("date_flares", odd_dir))


def test_full_pipeline_counts_match_individual_steps(spark, any_dir, tmp_path, output):
    latest_by_url = {fetch["url"]: fetch for fetch in read_fetches(any_dir)}
    pages = (
        latest_by_url.get(link["url"])
        for link in read_table_rows(any_dir, "post_links")
    )
    posts = select_fields(
        (page for page in pages if page and page["is_post"]), *POST_FIELDS
    )
    staging_dir = make.write_tables(
        tmp_path / "chained",
        flare_catalogue=read_table_rows(any_dir, "flare_catalogue"),
        post_lines=[
            make.post_line(line_id, json.dumps(post))
            for line_id, post in enumerate(posts)
        ],
    )
    flare_months, post_months = (
        column(run_sql(n, staging_dir), "month")
        for n in ("strong_flares", "valid_posts")
    )
    matches = run_sql("catalogue_match_counts", staging_dir).to_pandas()

    inputs = get_table_paths(any_dir, *ALL_STEPS_INPUTS)
    monthly_counts = all_steps.run_all_steps(spark, *inputs, output).rows.collect()
    assert sorted(row.month for row in monthly_counts) == list(range(1, 13))
    assert (
        sum(row.n_test for row in monthly_counts)
        == sum(row.n_predicted for row in monthly_counts)
        > 0
    )
    for row in monthly_counts:
        month_matches = matches[matches.imonth == row.month]
        assert (row.n_strong, row.n_posts) == (
            flare_months.count(row.month),
            post_months.count(row.month),
        )
        assert row.n_matches == month_matches.n_posts.sum()
        assert (
            row.n_test
            <= row.n_distinct
            == len(month_matches.drop_duplicates(list(MONTH_FEATURES)))
        )


def test_resumed_run_skips_completed_steps(
    spark, odd_dir, tmp_path, output, monkeypatch
):
    inputs = get_table_paths(odd_dir, *ALL_STEPS_INPUTS)
    expected_df = all_steps.run_all_steps(spark, *inputs, str(tmp_path / "whole")).rows

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(all_steps.matching, "count_both_sides", interrupt)
        all_steps.run_all_steps(spark, *inputs, output)
    assert sorted(step.name for step in Path(output).glob("[0-9]*")) == [
        "1_labels",
        "2_posts",
    ]

    monkeypatch.setattr(all_steps, "labelled_flares", interrupt)
    monkeypatch.setattr(all_steps, "extract_posts", interrupt)
    assert_same_rows(all_steps.run_all_steps(spark, *inputs, output).rows, expected_df)
