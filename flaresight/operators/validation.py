"""Row validation, quarantine and schema enforcement.

Parsers return every input row with a ``reason`` column, which is null for valid rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


class BadInputError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


def first_null_field(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first null field, or null if all fields are present."""
    return F.coalesce(*(F.when(value.isNull(), name) for name, value in checks.items()))


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows without the ``reason`` column."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected_rows(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Return the rejected rows. If ``columns`` are given, select only those and ``reason``."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull())
    return rejected_df.select(*columns, "reason") if columns else rejected_df


def quarantine(rejected_df: DataFrame, path: str, strict: bool = False) -> None:
    """Write rejected rows to a quarantine table or, in strict mode, raise if there are any."""
    if not strict:
        rejected_df.write.parquet(path)
    elif example := rejected_df.first():
        raise BadInputError(f"Bad input ({example.reason}): {example!r:.500}")


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default).

    Unlike ``dropna``, this filter can be pushed down to the scan.
    """
    return df.filter(
        reduce(and_, (F.col(name).isNotNull() for name in columns or df.columns))
    )


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast and reorder columns to match ``schema``. A null in a ``NOT NULL`` field fails the query.

    Nullable fields missing from ``df`` are filled with null.
    """
    existing_cols = set(df.columns)

    def cast_field(field: StructField) -> Column:
        fill_null = field.nullable and field.name not in existing_cols
        value = (F.lit(None) if fill_null else F.col(field.name)).cast(field.dataType)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(f"The required field {field.name} is null")
            )
        return value.alias(field.name)

    return df.select(*map(cast_field, StructType.fromDDL(schema)))
