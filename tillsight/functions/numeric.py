"""Small arithmetic helpers that stay inside generated code."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """A quotient that is 0 where the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sample_deviation(value: Column | str) -> Column:
    """Aggregate: the sample standard deviation, exactly 0 for a constant, a single value or none."""
    return F.when(F.min(value) < F.max(value), F.stddev_samp(value)).otherwise(0.0)


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """The squared Euclidean distance from the row's ``columns`` to a fixed point."""
    gaps = [
        f"(`{name}` - {_double_literal(value)})"
        for name, value in zip(columns, point, strict=True)
    ]
    return F.expr(" + ".join(f"{gap} * {gap}" for gap in gaps))


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """The dot product of the row's ``columns`` with fixed weights."""
    return F.expr(
        " + ".join(
            f"`{name}` * {_double_literal(weight)}"
            for name, weight in zip(columns, weights, strict=True)
        )
    )


def nearest_point_index(
    columns: Sequence[str], points: Sequence[Sequence[float]]
) -> Column:
    """The position of the point nearest to the row's ``columns``; ties go to the lowest position."""
    distances = F.array(*[squared_distance(columns, point) for point in points])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def array_argmax(values: Column) -> Column:
    """The position, from 0, of an array's largest element; ties go to the lowest position."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def dot_product(left: Column, right: Column) -> Column:
    """The dot product of two arrays in double precision; null if either is null."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"
