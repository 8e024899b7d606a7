"""Date parsing for post headings, which end in the format ``Oct 4, 2015 at 11:02pm UTC``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations used in headings.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Positions of the month, day and year tokens, relative to the end of the heading.
DATE_TOKEN_POSITIONS = (-6, -5, -4)


def tokenize(text: Column) -> Column:
    """Split text into non-empty tokens on Unicode whitespace, including non-breaking spaces."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S++"), 0)


def extract_last_tokens(
    text: Column, count: int = -min(DATE_TOKEN_POSITIONS)
) -> Column:
    """Return a token array whose last ``count`` elements match those of :func:`tokenize`.

    Fast path: if the text ends in ``count`` ASCII words separated by single spaces, only that
    suffix is split.
    """
    suffix = F.substring_index(text, " ", -count)
    is_plain_ascii = suffix.rlike(rf"\A{' '.join(['[!-~]+'] * count)}\z")
    return F.when(is_plain_ascii, F.split(suffix, " ")).otherwise(tokenize(text))


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def extract_date_tokens(tokens: Column) -> tuple[Column, ...]:
    """Return the month, day and year tokens. The month is null if the heading is too short."""
    return tuple(
        F.try_element_at(tokens, F.lit(position)) for position in DATE_TOKEN_POSITIONS
    )


def month_number(token: Column) -> Column:
    """Map exact matches of ``Jan`` to ``Dec`` to 1 to 12, and anything else to null."""
    return F.nullif(F.array_position(F.lit(list(MONTH_NAMES)), token), F.lit(0)).cast(
        "int"
    )


def parse_int_token(token: Column) -> Column:
    """Parse a token of one to nine ASCII digits as an int; return null for anything else."""
    return F.when(token.rlike(r"\A[0-9]{1,9}\z"), token.try_cast("int"))


def day_from_token(token: Column) -> Column:
    """Parse the number before the token's first comma, without validating it as a day of month."""
    return parse_int_token(F.substring_index(token, ",", 1))
