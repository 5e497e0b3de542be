"""Single-pass descriptive statistics."""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import sample_deviation

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def stack(
    df: DataFrame,
    values: Mapping[str, Column],
    name: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``values`` to long format, with keys in ``name`` and values in ``value_col``, retaining ``keep``."""
    return df.unpivot(
        list(keep),
        [column.alias(label) for label, column in values.items()],
        name,
        value_col,
    )


def as_doubles(columns: Sequence[str]) -> dict[str, Column]:
    """Cast numeric columns to double so they share a common type for :func:`stack`."""
    return {name: F.col(name).cast("double") for name in columns}


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[Column], list[Column]],
    name: str = "column_name",
) -> DataFrame:
    """Return one summary row per column, even if ``df`` is empty. ``build_aggs`` returns a column's named aggregates."""
    structs = [
        F.struct(F.lit(column).alias(name), *build_aggs(F.col(column)))
        for column in columns
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def describe(
    df: DataFrame, columns: Sequence[str], name: str = "column_name"
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min and max as numeric values, ignoring nulls."""

    def build_aggs(value: Column) -> list[Column]:
        return [
            F.count(value).alias("value_count"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
            F.min(value).cast("double").alias("min_value"),
            F.max(value).cast("double").alias("max_value"),
        ]

    return summarize_columns(df, columns, build_aggs, name)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type and null count, plus the table's row and column counts."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*profiles).alias("rows")).select(F.inline("rows"))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of null-free columns; null if either is constant."""
    moments = df.agg(
        *[sample_deviation(name).alias(name) for name in columns],
        *[
            F.covar_samp(a, b).alias(f"{a}*{b}")
            for a, b in combinations(sorted(columns), 2)
        ],
    )

    def compute_correlation(a: str, b: str) -> Column:
        stddev_product = F.col(a) * F.col(b)
        correlation = (
            F.lit(1.0) if a == b else F.col("*".join(sorted((a, b)))) / stddev_product
        )
        return F.when(
            stddev_product > 0,
            F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0)),
        )

    cells = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            compute_correlation(a, b).alias("correlation"),
        )
        for a, b in product(columns, repeat=2)
    ]
    return moments.select(F.inline(F.array(*cells)))


def percent_of_total(count: Column) -> Column:
    """Return ``count`` as a percentage of its column total. Use only on small summary tables."""
    return 100 * count / F.sum(count).over(Window.partitionBy())


def with_label_distribution(
    counts: DataFrame, count_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each label's count and percentage, and the class imbalance ratio, to a small table of counts by ``label``."""
    group_window = Window.partitionBy(*group_cols)
    return counts.withColumn(
        "label_count", F.sum(count_col).over(Window.partitionBy(*group_cols, "label"))
    ).withColumns(
        {
            "label_pct": 100
            * F.col("label_count")
            / F.sum(count_col).over(group_window),
            "imbalance_ratio": F.max("label_count").over(group_window)
            / F.min("label_count").over(group_window),
        }
    )


def clipped_histogram(
    df: DataFrame, value_col: str, low: float, high: float, num_bins: int
) -> DataFrame:
    """Build an equal-width histogram over ``[low, high]``, keeping empty bins and clipping outliers to the end bins."""
    bin_width = (high - low) / num_bins
    clipped = F.greatest(F.least(F.col(value_col), F.lit(high)), F.lit(low))
    bin_index = F.least(F.floor((clipped - low) / bin_width), F.lit(num_bins - 1))
    counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(bin_index.alias("id")).count()
    )
    # Safe to broadcast: there is at most one row per bin.
    return (
        df.sparkSession.range(0, num_bins, numPartitions=1)
        .join(F.broadcast(counts), "id", "left")
        .select(
            F.col("id").cast("int").alias("bin"),
            (low + bin_width * F.col("id")).alias("lower_edge"),
            (low + bin_width * (F.col("id") + 1)).alias("upper_edge"),
            F.zeroifnull("count").alias("count"),
        )
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], name: str = "column_name"
) -> DataFrame:
    """Estimate each column's non-null distinct count with fixed-size HyperLogLog sketches, without shuffling values."""

    def build_aggs(value: Column) -> list[Column]:
        # Hash the values first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return [F.hll_sketch_estimate(sketch).alias("estimate")]

    return summarize_columns(df, columns, build_aggs, name)
