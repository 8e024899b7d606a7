"""Integer conversion and deterministic pseudo-random numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT_LIMIT = 2.0**63


def fits_bigint(number: Column) -> Column:
    """Check whether a double is within the bigint range. False for NaN and infinities."""
    return (number >= -BIGINT_LIMIT) & (number < BIGINT_LIMIT)


def truncate(number: Column) -> Column:
    """Truncate a double toward zero, or return null if it is outside the bigint range."""
    return F.when(fits_bigint(number), number.try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces; otherwise return null."""
    return F.when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("bigint"))


def to_integer(number: Column, text: Column) -> Column:
    """Convert a value stored as either a number or text to a bigint."""
    return F.coalesce(truncate(number), parse_integer(text))


def seeded_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a 64-bit hash of ``keys``. Different seeds or salts give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def deterministic_uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) derived from the row's ``keys`` rather than its position.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(seeded_hash(keys, seed, salt), 11) / 2.0**53
