"""Feature scaling for numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import sample_deviation


@dataclass(frozen=True)
class Standardizer:
    """Reusable z-score scaler holding the column means and sample standard deviations fitted on ``rows`` rows."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    rows: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        """Fit the scaler in one pass. ``columns`` must not contain nulls."""
        means = F.array(*[F.zeroifnull(F.avg(name)) for name in columns])
        stddevs = F.array(*map(sample_deviation, columns))
        return cls(list(columns), *df.agg(means, stddevs, F.count("*")).first())

    @property
    def outputs(self) -> list[str]:
        """The names of the standardised columns."""
        return [f"{name}_z" for name in self.columns]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the standardised columns. Columns that were constant during fitting get a z-score of 0."""
        z_scores = [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        ]
        return df.withColumns(dict(zip(self.outputs, z_scores)))

    def restore(self, point: Sequence[float]) -> list[float]:
        """Convert a standardised point back to the original units."""
        return [
            mean + stddev * value
            for value, mean, stddev in zip(point, self.means, self.deviations)
        ]


def scale_to_unit_range(value: Column, low: float | None, high: float | None) -> Column:
    """Scale ``value`` from ``[low, high]`` to [0, 1], clipping outliers. Return 0.5 if the bounds are equal."""
    if low == high:
        return F.lit(0.5)
    return F.greatest(F.least((value - low) / (high - low), F.lit(1.0)), F.lit(0.0))


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns``, which must not contain nulls, to [0, 1]. Scans ``df`` twice."""
    ranges = df.agg(
        *[F.array(F.min(name), F.max(name)).cast("array<double>") for name in columns]
    ).first()
    return df.withColumns(
        {
            name: scale_to_unit_range(F.col(name), *bounds)
            for name, bounds in zip(columns, ranges)
        }
    )
