"""Helpers for column selection, renaming and unions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_fields(mapping: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a ``{new: old}`` name mapping."""
    return [F.col(old).alias(new) for new, old in mapping.items()]


def select_features(
    df: DataFrame, features: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Select ``features`` cast to double, plus any ``passthrough_cols`` such as the label."""
    return df.select(
        *(F.col(name).cast("double") for name in features), *passthrough_cols
    )


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from duplicating the expensive expressions behind ``columns``.

    Spark pushes a filter below a projection by inlining its expressions, which repeats a parse for
    every reference. Filters on generator output are not pushed down. Column pruning and predicate
    pushdown still apply to the other columns.
    """
    other_cols = (name for name in df.columns if name not in columns)
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns))))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
