"""Query registry, with independent SQL reference implementations for some of the queries."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from flaresight.queries import (
    flare_models,
    flares,
    matching,
    merges,
    month_models,
    pages,
    posts,
    score_logs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    flares,
    pages,
    posts,
    matching,
    flare_models,
    month_models,
    score_logs,
    merges,
    streams,
)
_SQL_FOLDER = resources.files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_equivalent_sql(name: str) -> bool:
    """Return whether the query ``name`` has an equivalent SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Load a query's DuckDB SQL, inlining each ``${other}`` file reference as a subquery."""
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{equivalent_sql(match[1])})", template
    )
