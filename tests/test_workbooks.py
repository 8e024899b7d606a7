"""Test workbook parsing and derived tables using synthetic files, some of them corrupt."""

import re
from collections import defaultdict
from contextlib import suppress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flaresight.jobs.flares import scan_cells
from flaresight.jobs.inputs import load_catalogue, load_workbooks
from flaresight.plans.sheets import FLARE_LAYOUT
from flaresight.queries import flares, merges
from flaresight.schemas import FLARE_FEATURES, REVIEW_FIELDS
from flaresight.sources import xlsx
from flaresight.sources.workbooks import scan_workbooks, sheet_cells
from tests import builders as make
from tests.brute_force import select_fields, read_cells, read_table_rows
from tests.compare import assert_same_rows, column, to_records, run_sql

CELL_COLUMNS = (
    "workbook_id",
    "row_no",
    "col_no",
    "datemode",
    "number_value",
    "text_value",
)


def get_labelled_sheet_rows(data_dir: str, tmp_dir) -> list[dict]:
    """Return the valid flare rows from all workbooks, labelled and dated by the catalogue SQL."""
    rows = defaultdict(dict)
    column_names = {col_no: name for name, col_no in FLARE_LAYOUT.items()}
    for cell in read_cells(data_dir):
        if cell["kind"] == "flares" and (name := column_names.get(cell["col_no"])):
            value = cell["number_value"]
            text = cell["text_value"] or ""
            if name in FLARE_FEATURES and re.fullmatch(r" *[+-]?[0-9]+ *", text):
                value = int(text)
            rows[cell["workbook_id"], cell["row_no"]] |= cell | {name: value}
    indexed_rows = [row | {"row_id": i} for i, row in enumerate(rows.values())]
    valid_flares = run_sql(
        "valid_flares", make.write_tables(tmp_dir, flare_catalogue=indexed_rows)
    )
    return [indexed_rows[row["row_id"]] | row for row in to_records(valid_flares)]


@pytest.mark.parametrize("max_tree_bytes", [0, xlsx.MAX_TREE_BYTES])
def test_parses_all_cell_types(spark, monkeypatch, max_tree_bytes):
    monkeypatch.setattr(xlsx, "MAX_TREE_BYTES", max_tree_bytes)
    shared_strings = "<si><t> padded </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></si>"
    rows_xml = (
        '<row r="1"><c r="A1"><v>1</v></c></row>'
        '<row r="4"><c r="B4" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="E4" t="b"><v>1</v></c>'
        '<c r="F4" t="e"><v>#N/A</v></c><c r="G4"/><c r="H4" t="inlineStr"><is><t/></is></c>'
        '<c r="AB4"><f>1+1</f><v>2</v></c></row>'
        '<row><c t="str"><f>A1</f><v>007</v></c><c><v>0</v></c></row>'
        '<row><c t="d"><v>1904-01-03T12:00:00Z</v></c><c t="d"><v>06:00:00</v></c>'
        '<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c></row>'
    )
    df = make.dataframe(
        spark,
        "workbooks",
        [make.workbook(9, "any", make.xlsx(rows_xml, "1", shared_strings))],
    )
    assert sorted(sheet_cells(scan_workbooks(df)).collect()) == [
        (9, 4, 1, 1, None, " padded "),
        (9, 4, 2, 1, None, "rich"),
        (9, 4, 4, 1, 1.0, None),
        (9, 4, 27, 1, 2.0, None),
        (9, 5, 0, 1, None, "007"),
        (9, 5, 1, 1, 0.0, None),
        (9, 6, 0, 1, 2.5, None),
        (9, 6, 1, 1, 0.25, None),
        (9, 6, 2, 1, None, "a\rb_x000D_"),
    ]


def test_unreadable_workbooks_are_skipped_and_quarantined(spark, tmp_path, output):
    valid_xlsx = make.xlsx([[1, "a"]])
    files = {
        "good.xlsx": valid_xlsx,
        "nested/sent again é.XLSX": valid_xlsx,
        "empty.xlsx": b"",
        "cut.xlsx": valid_xlsx[:-40],
        "bad_end.xlsx": make.xlsx(make.sheet_xml([[1], [2]]) + "<row>"),
        "bad_string.xlsx": make.xlsx('<row r="2"><c t="s"><v>5</v></c></row>'),
        "notes.txt": b"no workbook",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    assert column(scan_cells(spark, str(tmp_path / "in"), output).rows, "col_no") == [
        0,
        0,
        1,
        1,
    ]
    quarantined_paths = column(
        spark.read.parquet(f"{output}/quarantine/workbooks"), "file_name"
    )
    names = [path.split("/")[-1] for path in quarantined_paths]
    assert names == ["bad_end.xlsx", "bad_string.xlsx", "cut.xlsx", "empty.xlsx"]


def test_row_ids_follow_relative_path_order(spark, tmp_path):
    folders = [tmp_path / "here", tmp_path / "moved far" / "away"]
    names = ["a", "b/a", "c"]
    files = {name: make.xlsx([make.flare_cells(i)] * 2) for i, name in enumerate(names)}
    for folder in folders:
        (folder / "b").mkdir(parents=True)
        for name, content in files.items():
            (folder / f"{name}.xlsx").write_bytes(content)
    for path in (*map(str, folders), f"{folders[0]}/*"):
        indexed_rows = load_catalogue(spark, path).select("row_id", "flareid").collect()
        assert sorted(indexed_rows) == [(1, 0), (2, 0), (3, 1), (4, 1), (5, 2), (6, 2)]
    original_df, moved_df = (
        load_workbooks(spark, str(folder)).drop("received_at") for folder in folders
    )
    assert_same_rows(original_df, moved_df)
    assert column(original_df, "file_name") == ["a.xlsx", "b/a.xlsx", "c.xlsx"]


@settings(max_examples=500)
@given(st.randoms(use_true_random=True))
def test_corrupt_file_parses_correctly_or_raises_unreadable_error(rng):
    original = make.xlsx([[1, "a"]])
    corrupted = bytearray(original)
    for offset in rng.sample(range(len(corrupted)), 2):
        corrupted[offset] = rng.randrange(256)
    with suppress(*xlsx.UNREADABLE_FILE_ERRORS):
        assert xlsx.read_sheet(bytes(corrupted)) == xlsx.read_sheet(original)


def test_scan_workbooks_returns_all_cells(spark, any_dir):
    expected = select_fields(read_cells(any_dir), *CELL_COLUMNS)
    assert_same_rows(flares.scan_workbooks(spark, any_dir), expected)


def test_label_workbooks_returns_labelled_flare_rows(spark, any_dir, tmp_path):
    rows = get_labelled_sheet_rows(any_dir, tmp_path)
    expected = select_fields(
        rows, "workbook_id", "row_no", *REVIEW_FIELDS, "flare_date"
    )
    assert_same_rows(flares.job_label_workbooks(spark, any_dir), expected)


def test_upsert_catalogue_keeps_latest_version_per_flare(spark, any_dir, tmp_path):
    versions = {
        (row["received_at"], 0, row["row_id"]): row | {"source": "catalogue"}
        for row in to_records(run_sql("valid_flares", any_dir))
    } | {
        (row["received_at"], 1, row["workbook_id"], row["row_no"]): row
        | {"source": "workbook"}
        for row in get_labelled_sheet_rows(any_dir, tmp_path)
    }
    latest = {versions[key]["flareid"]: versions[key] for key in sorted(versions)}
    expected = select_fields(
        latest.values(), *REVIEW_FIELDS, "flare_date", "source", "received_at"
    )
    assert_same_rows(merges.upsert_catalogue(spark, any_dir), expected)


def test_merge_link_workbooks(spark, any_dir):
    timestamps_by_url = defaultdict(lambda: ([], []))
    for link in read_table_rows(any_dir, "post_links"):
        timestamps_by_url[link["url"]][0].append(link["collected_at"])
    for cell in read_cells(any_dir):
        if (cell["kind"], cell["col_no"]) == ("links", 0):
            timestamps_by_url[cell["text_value"]][1].append(cell["received_at"])
    expected = [
        {
            "url": url,
            "n_links": len(a),
            "n_sheet_links": len(b),
            "first_seen": min(a + b),
        }
        for url, (a, b) in timestamps_by_url.items()
        if url is not None
    ]
    assert_same_rows(merges.merge_link_workbooks(spark, any_dir), expected)
