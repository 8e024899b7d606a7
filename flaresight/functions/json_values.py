"""Strict JSON parsing that preserves the JSON type of every value.

Spark can read any value as a string, but that makes ``7`` and ``"7"`` indistinguishable, while its
variant type rejects duplicate keys and rounds large numbers. Values are therefore *type-tagged*
before parsing: each string value is prefixed with ``s``, and each number becomes a string prefixed
with ``n``. Tagging keeps valid JSON valid and malformed JSON malformed.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_
from secrets import token_hex
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from flaresight.functions.binding import bind
from flaresight.functions.numbers import parse_integer, truncate

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Possible first characters of a number, boolean, array or object that Spark has read as a string.
# A number that overflows a double is returned as "Infinity", including the quotes.
OTHER_VALUE_STARTS = '-0123456789tf[{"'

# Randomly generated so that input data cannot forge it.
_SENTINEL_KEY = f"k{token_hex(8)}"

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_UP_TO_STRING_VALUE = rf'(?s)\G((?:[^"]++|"{_STRING_CONTENT}"\s*+:)*+)'
_UP_TO_NUMBER = rf'(?s)\G((?:[^"0-9-]++|"{_STRING_CONTENT}")*+)'


def tag_value_types(text: Column) -> Column:
    """Prefix every string value and number in the JSON text with its type tag."""
    tagged = F.regexp_replace(
        text, f'{_UP_TO_STRING_VALUE}"({_STRING_CONTENT})"', '$1"s$2"'
    )
    return F.regexp_replace(tagged, rf"{_UP_TO_NUMBER}({_NUMBER})(?!\s*+:)", '$1"n$2"')


def _strip_type_tag(tag: str, value: Column) -> Column:
    return F.when(value.startswith(tag), F.substr(value, F.lit(2)))


def json_string(value: Column) -> Column:
    """Return the content of a tagged JSON string, or null for any other JSON type."""
    return _strip_type_tag("s", value)


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return F.regexp_extract(F.to_json(F.array(text)), r'(?s)\A\[(".*")\]\z', 1)


def to_untagged_json(value: Column) -> Column:
    """Convert a tagged value back to plain JSON, preserving the original number formatting."""
    tagged_json = F.when(value.rlike(r"\A[sn]"), to_json_string(value)).otherwise(value)
    string_or_number = f'(?:(")s({_STRING_CONTENT}")|"n({_STRING_CONTENT})")'
    return F.regexp_replace(
        tagged_json, _UP_TO_STRING_VALUE + string_or_number, "$1$2$3$4"
    )


def json_integer(value: Column) -> Column:
    """Parse a tagged JSON integer as a bigint. Return null for decimals, strings and booleans."""
    return parse_integer(_strip_type_tag("n", value))


def lenient_json_integer(value: Column) -> Column:
    """Parse a tagged JSON number or string of digits as a bigint.

    Numbers are truncated toward zero. Values outside the bigint range become null.
    """
    number = _strip_type_tag("n", value)
    integer_part = parse_integer(F.substring_index(number, ".", 1))
    truncated = F.when(number.rlike("[eE]"), truncate(number.try_cast("double")))
    return F.coalesce(
        parse_integer(json_string(value)), truncated.otherwise(integer_part)
    )


class JsonField(NamedTuple):
    """A JSON field's Spark type and the function that converts a tagged value to that type."""

    spark_type: str
    from_marked: Callable[[Column], Column]


STRING = JsonField("string", json_string)
INTEGER = JsonField("bigint", json_integer)
LENIENT_INTEGER = JsonField("bigint", lenient_json_integer)


def parse_object(text: Column, types: Mapping[str, str]) -> Column:
    """Parse text into a struct, or return null unless it is a single JSON object of these types.

    Spark stops parsing after the first value and ignores trailing content. Wrapping the text as
    the first of two array elements forces the parser to consume all of it. The array and its last
    element use a random sentinel key, which detects input that closes the array or opens another.
    """
    ddl = ", ".join(
        f"`{name}`: {dtype}" for name, dtype in {**types, _SENTINEL_KEY: "int"}.items()
    )
    parsed = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f',{{"{_SENTINEL_KEY}":1}}]}}')
        ),
        f"{_SENTINEL_KEY} array<struct<{ddl}>>, broken string",
        {**STRICT_JSON, "columnNameOfCorruptRecord": "broken"},
    )

    def unwrap_object(wrapper: Column) -> Column:
        items = wrapper[_SENTINEL_KEY]
        is_valid = wrapper["broken"].isNull() & (F.get(items, 1)[_SENTINEL_KEY] == 1)
        return F.when(is_valid, F.get(items, 0).dropFields(_SENTINEL_KEY))

    return bind(parsed, unwrap_object)


def read_object(text: Column, fields: Mapping[str, JsonField]) -> Column:
    """Parse a JSON object into a struct of ``fields``, with null for any field of the wrong type.

    Returns null if the text is not a JSON object. Most inputs need only a single fast typed parse.
    That parse fails on a type mismatch and coerces any value to fit a string field, so ambiguous
    inputs fall back to being tagged and parsed again.
    """

    def convert_fields(tagged: Column) -> Column:
        values = (
            field.from_marked(tagged[name]).alias(name)
            for name, field in fields.items()
        )
        return F.when(tagged.isNotNull(), F.struct(*values))

    def reparse_if_ambiguous(parsed: Column) -> Column:
        string_checks = (
            ~F.ascii(parsed[name]).isin(*map(ord, OTHER_VALUE_STARTS))
            for name, field in fields.items()
            if field.spark_type == "string"
        )
        fallback = bind(
            parse_object(tag_value_types(text), dict.fromkeys(fields, "string")),
            convert_fields,
        )
        return F.when(
            reduce(and_, string_checks, parsed.isNotNull()), parsed
        ).otherwise(fallback)

    return bind(
        parse_object(text, {name: f.spark_type for name, f in fields.items()}),
        reparse_if_ambiguous,
    )


def row_to_json(*columns: Column | str) -> Column:
    """Serialize columns as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
