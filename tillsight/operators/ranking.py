"""Ranking and running totals that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.workspace import checkpoint_df

Ordering = Sequence[Column | str]
_RANGE_COL = "_range"
_SLICE_COL = "_slice"


def with_rank(
    df: DataFrame, order_by: Ordering, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group. Use only for small groups, such as one row per model."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )


def with_best_flag(
    df: DataFrame, order_by: Ordering, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_best``, true for the top-ranked row of each group. Use only for small groups."""
    return (
        with_rank(df, order_by, group_cols)
        .withColumn("is_best", F.col("rank") == 1)
        .drop("rank")
    )


def select_top_n(
    df: DataFrame, order_by: Ordering, n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows overall or per group, with the group columns and ``rank`` first.

    Spark limits each task to ``n`` rows per group before the shuffle, so groups may be of any size.
    """
    candidates = df if group_cols else df.orderBy(*order_by).limit(n)
    ranked = with_rank(candidates, order_by, group_cols).filter(F.col("rank") <= n)
    return ranked.select(
        *group_cols, "rank", *[name for name in df.columns if name not in group_cols]
    )


def with_running_totals(
    df: DataFrame,
    order_by: Ordering,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """For each value column, add ``<name>_before`` (its sum over the group's preceding rows) and ``<name>_total``.

    ``order_by`` must be unique within a group. Rows are split into range partitions of roughly equal size; each is
    summed independently and offset by the totals of the preceding partitions. Checkpointing pins the sampled range
    boundaries, so both steps see the same partitions even if a task is retried.
    """
    partitioned = checkpoint_df(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _RANGE_COL, F.spark_partition_id()
        )
    )
    num_ranges = max(partitioned.rdd.getNumPartitions(), 1)
    # A slice is one group's rows within one range partition. Using a struct makes the join key null-safe.
    sliced = partitioned.withColumn(_SLICE_COL, F.struct(_RANGE_COL, *group_cols))
    group_window = Window.partitionBy(*[F.col(_SLICE_COL)[name] for name in group_cols])
    preceding_slices = group_window.orderBy(_RANGE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(_RANGE_COL, _SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    offsets = (
        sliced.groupBy(_RANGE_COL, _SLICE_COL)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            _RANGE_COL,
            _SLICE_COL,
            *[
                F.zeroifnull(F.sum(name).over(preceding_slices)).alias(f"{name}_before")
                for name in value_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ],
        )
    )
    running_totals = {
        f"{name}_before": F.col(f"{name}_before")
        + F.zeroifnull(F.sum(name).over(preceding_rows))
        for name in value_cols
    }
    joined = sliced.repartitionById(num_ranges, _RANGE_COL).join(
        offsets.repartitionById(num_ranges, _RANGE_COL), [_RANGE_COL, _SLICE_COL]
    )
    return joined.withColumns(running_totals).drop(_RANGE_COL, _SLICE_COL)


def with_index(
    df: DataFrame, order_by: Ordering, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 0-based ``index`` within groups of any size. ``order_by`` must be unique within a group."""
    numbered = with_running_totals(
        df.withColumn("_one", F.lit(1)), order_by, ["_one"], group_cols
    )
    return numbered.select(*df.columns, F.col("_one_before").alias("index"))
