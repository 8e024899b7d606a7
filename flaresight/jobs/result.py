"""Return type for jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's main output ``rows`` and small ``reports``, keyed by title, that the CLI prints."""

    rows: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
