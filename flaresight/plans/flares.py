"""Flare validation, strong/weak labelling and date parsing."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaresight.functions.dates import extract_day_and_month, serial_to_date
from flaresight.functions.numbers import fits_bigint, truncate
from flaresight.functions.rules import Rule, label_by_rules
from flaresight.operators.validation import drop_null_rows
from flaresight.schemas import FLARE_FEATURES, MEASURES

WEAK, STRONG = 0, 1
DATE_FIELDS = ("flareid", "date_serial")
CHECKED_FIELDS = (*DATE_FIELDS, *MEASURES)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the labelling rules. Each band holds lower and upper peak energy bounds."""

    weak_band: tuple[int, int] = (6, 12)
    strong_band: tuple[int, int] = (25, 50)
    min_peak: int = 100
    min_total: int = 30_000

    def rules(self) -> list[Rule]:
        """Return rules by priority: low energy is weak; high energy or high counts are strong."""
        low = F.col("lpeakenergy")
        high = F.col("hpeakenergy")
        peak = F.col("peakcpers")
        total = F.col("totalpeakcnts")
        return [
            Rule((low < self.weak_band[0]) & (high < self.weak_band[1]), WEAK),
            Rule((low >= self.strong_band[0]) & (high >= self.strong_band[1]), STRONG),
            Rule((peak >= self.min_peak) & (total >= self.min_total), STRONG),
        ]


def with_label(flares: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Add the rule-based ``label``. Expects the five measures as integer columns."""
    return flares.withColumn("label", label_by_rules(thresholds.rules(), default=WEAK))


def is_valid_flare() -> Column:
    """Return a predicate checking that a row has an id and all five measures fit in a bigint."""
    return reduce(
        and_, (fits_bigint(F.col(name)) for name in MEASURES), F.isnotnull("flareid")
    )


def parse_flares(
    catalogue: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Truncate the catalogue's measures and add a ``label`` and a nullable ``flare_date``."""
    flare_date = serial_to_date(F.col("date_serial"), F.col("datemode"))
    parsed_cols = {name: truncate(F.col(name)) for name in MEASURES} | {
        "flare_date": flare_date
    }
    return with_label(catalogue.withColumns(parsed_cols), thresholds)


def labelled_flares(
    catalogue: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Parse and label the valid flares in the catalogue, keeping duplicate ids."""
    return parse_flares(catalogue.filter(is_valid_flare()), thresholds).select(
        "row_id", *FLARE_FEATURES, "label", "flare_date", "received_at"
    )


def with_calendar_day(flares: DataFrame) -> DataFrame:
    """Add ``month`` and ``day`` from ``flare_date``, dropping rows with a null date."""
    return drop_null_rows(flares, ["flare_date"]).withColumns(
        extract_day_and_month(F.col("flare_date"))
    )


def flare_dates(catalogue: DataFrame) -> DataFrame:
    """Return catalogue rows that have an id and a date, even if their measures are invalid."""
    parsed_df = parse_flares(drop_null_rows(catalogue, ["flareid"]))
    return with_calendar_day(parsed_df.select("row_id", "flareid", "flare_date"))


def filter_strong(flares: DataFrame) -> DataFrame:
    """Return the rows labelled strong."""
    return flares.filter(F.col("label") == STRONG)


def strong_flares(catalogue: DataFrame) -> DataFrame:
    """Return valid catalogue rows that are labelled strong by the rules and have a date."""
    return with_calendar_day(filter_strong(labelled_flares(catalogue)))


def _field_error_reason(field: str) -> Column:
    value = F.col(field)
    missing = F.when(value.isNull(), "missing")
    if field == "flareid":
        return missing
    is_date = field == "date_serial"
    in_range = (
        serial_to_date(value, F.col("datemode")).isNotNull()
        if is_date
        else fits_bigint(value)
    )
    return missing.when(F.isnan(value), "not_a_number").when(~in_range, "out_of_range")


def validate_catalogue(
    catalogue: DataFrame, fields: Sequence[str] = CHECKED_FIELDS
) -> DataFrame:
    """Add a ``reason`` naming the first of ``fields`` to fail validation, or null if all pass."""
    reasons = (
        F.concat(F.lit(f"{field}: "), _field_error_reason(field)) for field in fields
    )
    return catalogue.withColumn("reason", F.coalesce(*reasons))


def find_invalid_cells(catalogue: DataFrame) -> DataFrame:
    """Return one row per invalid cell, with ``row_id``, ``field`` and ``problem``."""
    errors = catalogue.select(
        "row_id", *(_field_error_reason(name).alias(name) for name in CHECKED_FIELDS)
    )
    cells = errors.unpivot("row_id", list(CHECKED_FIELDS), "field", "problem")
    return drop_null_rows(cells, ["problem"])
