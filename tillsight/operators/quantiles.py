"""Quartiles for groups of any size, computed exactly from distributed counts or approximated with sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import with_running_totals
from tillsight.operators.statistics import as_doubles, stack, summarize_columns
from tillsight.sources.literals import create_literal_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def exact_summary(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group, ignoring nulls.

    Spark's ``percentile`` collects all distinct values of a group in one task. To avoid that, this counts the rows
    per distinct value and locates the quartiles from the cumulative counts.
    """
    value = F.col("number")
    frequency = F.col("rows")
    total = F.max("rows_total")
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).cast("double").alias("number"))
        .agg(F.count("*").alias("rows"))
        .withColumn("mass", value * frequency)
    )
    mean = F.col("mass_total") / F.col("rows_total")
    sum_squares = F.when(
        F.min(value) < F.max(value), F.sum(frequency * (value - mean) * (value - mean))
    ).otherwise(0.0)
    return (
        with_running_totals(value_counts, ["number"], ["rows", "mass"], group_cols)
        .groupBy(*group_cols)
        .agg(
            F.zeroifnull(total).alias("value_count"),
            F.max(mean).alias("mean_value"),
            F.sqrt(F.try_divide(sum_squares, total - 1)).alias("stddev_value"),
            F.min(value).alias("min_value"),
            *[
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )


def exact_column_summaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`exact_summary` for several columns in one pass: one row per column, even if it has no values."""
    summaries = exact_summary(
        stack(df, as_doubles(columns), "column_name", "value"), "value", ["column_name"]
    )
    names_df = create_literal_df(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    # Safe to broadcast: there is at most one summary row per column.
    return names_df.join(F.broadcast(summaries), "column_name", "left").fillna(
        {"value_count": 0}
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0002
) -> DataFrame:
    """Return each column's count and approximate quartiles, with a rank error of at most ``relative_error * count``."""

    def build_aggs(value: Column) -> list[Column]:
        estimates = F.percentile_approx(
            value.cast("double"), list(QUARTILES.values()), round(1 / relative_error)
        )
        return [
            F.count(value).alias("value_count"),
            *[estimates[i].alias(name) for i, name in enumerate(QUARTILES)],
        ]

    return summarize_columns(df, columns, build_aggs)


def _quantile(probability: float) -> Column:
    """Build an aggregate for the linearly interpolated value at position ``probability * (n - 1)``."""
    position = probability * (F.col("rows_total") - 1)
    lower = F.max(F.when(F.col("rows_before") <= F.floor(position), F.col("number")))
    upper = F.max(F.when(F.col("rows_before") <= F.ceil(position), F.col("number")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
