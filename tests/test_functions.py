"""Edge-case tests for column expressions. All text and pages are synthetic."""

import html
import json
import math
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from flaresight.functions import dates, headings, json_values, numbers
from flaresight.plans.flares import Thresholds, with_label
from flaresight.plans.records import parse_match_lines
from flaresight.sources.tables import local_table
from tests.builders import (
    at,
    dataframe,
    heading,
    match_json,
    match_lines,
    page_html,
    payload,
)


def evaluate(spark, column_fn, types: str, inputs) -> list:
    """Apply a column function to scalar or tuple inputs of the given space-separated SQL types."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types.split()))
    df = local_table(spark, rows, schema)
    return [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()]


def assert_cases(spark, column_fn, types: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, types, cases))) == cases


def test_numbers_are_truncated_toward_zero_within_the_bigint_range(spark):
    valid = {2.9: 2, -1.5: -1, -(2.0**63): -(2**63), 4e9: 4_000_000_000}
    invalid = dict.fromkeys([2.0**63, math.inf, -math.inf, math.nan, None])
    assert_cases(spark, numbers.truncate, "double", valid | invalid)


def test_parse_integer_accepts_only_digits_with_optional_sign_and_spaces(spark):
    valid = {" +12 ": 12, "-007": -7, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(
        ["12.5", "1,204", "", "1e3", "\t1", "1\n", "١٢", str(2**63), None]
    )
    assert_cases(spark, numbers.parse_integer, "string", valid | invalid)


def test_serial_to_date_supports_1900_and_1904_date_systems(spark):
    cases = {
        (37299.75, 0): date(2002, 2, 12),
        (37299.999994, 0): date(2002, 2, 12),
        (37299.999995, 0): date(2002, 2, 13),
        (35837.0, 1): date(2002, 2, 12),
        (61.0, 0): date(1900, 3, 1),
        (60.999999, 0): date(1900, 3, 1),
        (60.9, 0): None,
        (1.0, 1): date(1904, 1, 2),
        (0.9, 1): None,
        (2958465.0, 0): date(9999, 12, 31),
        (2958466.0, 0): None,
        (2958465.0, 1): None,
        (37299.0, 2): None,
        (1e300, 0): None,
        (math.nan, 0): None,
    }
    assert_cases(spark, dates.serial_to_date, "double int", cases)


def test_invalid_dates_return_null(spark):
    invalid = [
        (2015, 2, 29),
        (2015, 4, 31),
        (2015, 1, 0),
        (1899, 12, 31),
        (10_000, 1, 1),
    ]
    valid = {(2016, 2, 29): date(2016, 2, 29), (9999, 12, 31): date(9999, 12, 31)}
    assert_cases(spark, dates.real_date, "int int int", valid | dict.fromkeys(invalid))


def test_utc_date_ignores_the_session_time_zone(spark):
    cases = {
        at(2016): date(2016, 1, 1),
        at(2016, microseconds=-1): date(2015, 12, 31),
        at(1970, microseconds=-1): date(1969, 12, 31),
    }
    assert_cases(spark, dates.utc_date, "timestamp", cases)


def test_heading_token_parsing(spark):
    assert_cases(
        spark, headings.tokenize, "string", {" a b　\n c ": ["a", "b", "c"], " ": []}
    )
    assert_cases(
        spark,
        headings.month_number,
        "string",
        {"Jan": 1, "Dec": 12, "jan": None, "March": None},
    )
    assert_cases(
        spark,
        headings.day_from_token,
        "string",
        {"28,": 28, "7": 7, "3,x,": 3, "4th,": None},
    )
    assert_cases(
        spark,
        headings.trim_white_space,
        "string",
        {" a\nb \t": "a\nb", "x": "x", " ": ""},
    )


def test_first_matching_rule_determines_label(spark):
    cases = {
        (3, 6, 500, 90_000): 0,
        (6, 11, 100, 30_000): 1,
        (5, 12, 100, 30_000): 1,
        (25, 50, 1, 1): 1,
        (25, 49, 1, 1): 0,
        (12, 25, 99, 30_000): 0,
        (12, 25, 100, 29_999): 0,
    }
    schema = (
        "lpeakenergy bigint, hpeakenergy bigint, peakcpers bigint, totalpeakcnts bigint"
    )
    flares_df = local_table(spark, cases, schema)
    assert {row[:4]: row.label for row in with_label(flares_df).collect()} == cases
    low_threshold_df = with_label(flares_df, Thresholds(min_peak=1, min_total=1))
    assert [row.label for row in low_threshold_df.collect()] == [0, 1, 1, 1, 1, 1, 1]


def test_json_text_must_be_exactly_one_object(spark):
    def parse_field(text):
        return json_values.read_object(text, {"a": json_values.INTEGER})["a"]

    valid = {' {"b": [1], "a": 1} ': 1, '{"a": 1, "a": 2}': 2}
    invalid = [
        '{"a": 1} x',
        '{"a": 1},{"a": 1}',
        '{"a": 1}]}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": 01}',
    ]
    invalid += [
        '{"a": 1, "b": NaN}',
        '{"a": 1, "b": [1,,2]}',
        '{"a": 1, "b": "cut',
        '{"A": 1}',
    ]
    invalid += [
        '{"a": 1},null],"x":[0',
        '{"a": 1}],"items":[{"a": 1}',
        '{"a": 1},null]}',
    ]
    assert_cases(spark, parse_field, "string", valid | dict.fromkeys(invalid))


def test_invalid_optional_field_does_not_reject_line(spark):
    template = match_json(fpeakcountps="?")
    invalid_values = ['{"a": 1, "a": 2}', "1e400", "9" * 2_000]
    lines = [
        *(template.replace('"?"', value) for value in invalid_values),
        template + ',null],"x":[0',
    ]
    parsed_df = parse_match_lines(dataframe(spark, "match_lines", match_lines(lines)))
    assert sorted(
        parsed_df.select("line_id", "ftpcs", "fpeakcountps", "reason").collect()
    ) == [
        (1, 1, None, None),
        (2, 1, None, None),
        (3, 1, None, None),
        (4, None, None, "not_json"),
    ]


def test_fuzzed_json_parsing_matches_standard_library(spark):
    def mutate(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *'{}[]",:\\ 0.e-\t'])
        return text[:start] + replacement + text[start + rng.randint(0, 2) :]

    def parse_with_stdlib(text: str):
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        field_types = {"a": str, "n": int}
        return tuple(
            parsed[k] if type(parsed.get(k)) is dtype else None
            for k, dtype in field_types.items()
        )

    def parse_fields(text):
        return json_values.read_object(
            text, {"a": json_values.STRING, "n": json_values.INTEGER}
        )

    rng = Random(7)
    valid_json = r'{"x": [1, {"y": "z\n"}], "a": "15", "n": 10, "b": null}'
    fuzzed_inputs = [mutate(mutate(valid_json)) for _ in range(4_000)]
    assert_cases(
        spark,
        parse_fields,
        "string",
        {text: parse_with_stdlib(text) for text in fuzzed_inputs},
    )


def test_only_json_strings_are_read_as_strings(spark):
    def parse_field(text):
        return json_values.read_object(text, {"a": json_values.STRING})["a"]

    non_strings = ["7", "-7.5", "1e400", "true", "false", "null", "[1]", "{}"]
    quoted = {f'{{"a": "{text}"}}': text for text in [*non_strings, "", "plain"]}
    assert_cases(
        spark,
        parse_field,
        "string",
        quoted | {f'{{"a": {text}}}': None for text in non_strings},
    )


def test_lenient_json_integers(spark):
    def parse_value(text):
        json_object = F.concat(F.lit('{"a": '), text, F.lit("}"))
        return json_values.read_object(json_object, {"a": json_values.LENIENT_INTEGER})[
            "a"
        ]

    valid = {
        "7": 7,
        "-7.9": -7,
        "1e3": 1000,
        '" -7 "': -7,
        "9007199254740993": 2**53 + 1,
    }
    invalid = ['"7.9"', '"1e3"', "true", "null", "[7]", "1e19", "9223372036854775808"]
    assert_cases(spark, parse_value, "string", valid | dict.fromkeys(invalid))


FRAGMENTS = "& &amp &amp; &not &notin; it; lt; &#65 &#x1F30C; &#150; &#0; &#xD800; ; = x é".split()
