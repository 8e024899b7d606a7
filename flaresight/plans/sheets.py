"""Parse flare list, label sheet and link list workbooks into typed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaresight.functions.dates import serial_to_date
from flaresight.functions.numbers import to_integer
from flaresight.operators.projection import prevent_filter_pushdown
from flaresight.operators.validation import first_null_field
from flaresight.plans.flares import with_label
from flaresight.schemas import FLARE_FEATURES, REVIEW_FIELDS
from flaresight.sources.workbooks import project_by_position, scan_workbooks

# Zero-based sheet column index of each field.
FLARE_LAYOUT = {
    "flareid": 0,
    "date_serial": 1,
    "dursec": 5,
    "peakcpers": 6,
    "totalpeakcnts": 7,
    "lpeakenergy": 18,
    "hpeakenergy": 19,
}
REVIEW_LAYOUT = {name: col_index for col_index, name in enumerate(REVIEW_FIELDS)}
LINK_LAYOUT = {"url": 0}


def _sheet_fields(workbooks: DataFrame, kind: str, layout: dict[str, int]) -> DataFrame:
    files = workbooks.filter(F.col("kind") == kind).drop("kind")
    return project_by_position(scan_workbooks(files, layout.values()), layout)


def _integer_cell(name: str) -> Column:
    return to_integer(F.col(name)["number_value"], F.col(name)["text_value"])


def parse_flare_sheets(workbooks: DataFrame) -> DataFrame:
    """Parse the ``flares`` workbooks into typed rows with a date and label.

    ``reason`` flags unreadable files and rows with a non-integer id or measure.
    """
    typed = _sheet_fields(workbooks, "flares", FLARE_LAYOUT).withColumns(
        {name: _integer_cell(name) for name in FLARE_FEATURES}
        | {"date_serial": F.col("date_serial.number_value")}
    )
    cell_error = first_null_field(
        {f"{name}: no integer": F.col(name) for name in FLARE_FEATURES}
    )
    validated = typed.withColumns(
        {
            "flare_date": serial_to_date(F.col("date_serial"), F.col("datemode")),
            "reason": F.coalesce("reason", cell_error),
        }
    )
    return with_label(
        prevent_filter_pushdown(validated, [*FLARE_LAYOUT, "flare_date", "reason"])
    )


def parse_review_sheets(workbooks: DataFrame) -> DataFrame:
    """Parse the ``reviews`` workbooks into typed rows. ``reason`` flags unreadable files."""
    fields = _sheet_fields(workbooks, "reviews", REVIEW_LAYOUT)
    typed = fields.withColumns({name: _integer_cell(name) for name in REVIEW_LAYOUT})
    return typed.withColumn("label", F.col("label").try_cast("int"))


def parse_link_sheets(workbooks: DataFrame) -> DataFrame:
    """Extract URL text cells from the ``links`` workbooks. ``reason`` flags unreadable files."""
    fields = _sheet_fields(workbooks, "links", LINK_LAYOUT)
    return fields.withColumn("url", F.col("url.text_value")).filter(
        F.isnotnull("url") | F.isnotnull("reason")
    )
