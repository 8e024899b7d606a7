"""Feature engineering: vector assembly, squared terms and standardisation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble_features(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into a single array of doubles."""
    return F.array(*(F.col(name).cast("double") for name in columns))


def square_features(columns: Sequence[str]) -> list[Column]:
    """Return each column followed by its square, casting to double to avoid integer overflow."""
    values = [F.col(name).cast("double") for name in columns]
    return [term for value in values for term in (value, value * value)]


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that stores each feature's mean and sample standard deviation."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[Column]) -> "Scaler":
        """Compute feature means and standard deviations in a single pass over ``df``."""
        stddevs = [F.when(F.min(f) < F.max(f), F.stddev_samp(f)) for f in features]
        moments = df.agg(F.array(*map(F.avg, features)), F.array(*stddevs)).first()
        return cls(*(tuple(value or 0.0 for value in moment) for moment in moments))

    def rounded(self) -> "Scaler":
        """Return a copy rounded to seven significant digits so summation order does not affect models."""
        moments = (self.means, self.deviations)
        return Scaler(
            *(tuple(float(f"{value:.7g}") for value in moment) for moment in moments)
        )

    def standardize(self, features: Sequence[Column]) -> list[Column]:
        """Return the z-score of each feature. Constant features map to 0."""
        return [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(
                features, self.means, self.deviations, strict=True
            )
        ]
