"""Dashboard views for any segmentation. Each takes customers with RFM metrics and a ``segment`` column."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.draws import SEED
from tillsight.operators.quantiles import QUARTILES, exact_summary
from tillsight.operators.sampling import sample_exactly
from tillsight.operators.segment_quality import evaluate_segmentation
from tillsight.operators.statistics import as_doubles, percent_of_total, stack
from tillsight.plans.customers import RFM_COLUMNS, ScaledCustomers
from tillsight.sources.literals import create_literal_df
from tillsight.sources.schemas import CUSTOMER

PLOT_SAMPLE_SIZE = 3000


class SegmentPersona(NamedTuple):
    """A segment's name and marketing strategy."""

    name: str
    strategy: str


# Personas for segments 0 to 3, indexed by segment ID.
SEGMENT_PERSONAS = (
    SegmentPersona("new_or_lapsed", "win_back"),
    SegmentPersona("loyal", "vip_programme"),
    SegmentPersona("potential", "upsell"),
    SegmentPersona("big_ticket", "retention"),
)


def profile_segments(customers: DataFrame) -> DataFrame:
    """Return each segment's persona, customer count and percentage, and RFM means and standard deviations.

    Segments without a persona are named ``Cluster <id>``.
    """
    agg_funcs = {"mean": F.avg, "stddev": F.stddev_samp}
    agg_exprs = {
        f"{name}_{stat}": agg_func(name)
        for name in RFM_COLUMNS
        for stat, agg_func in agg_funcs.items()
    }
    segment_stats = customers.groupBy("segment").agg(
        F.count("*").alias("customers"),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    return segment_stats.select(
        "segment",
        *_build_persona_columns(),
        "customers",
        percent_of_total(F.col("customers")).alias("pct"),
        *agg_exprs,
    )


def build_segment_report(customers: DataFrame) -> DataFrame:
    """Return summary statistics per segment and RFM metric, with the segment's persona, size and percentage."""
    unpivoted_df = stack(
        customers, as_doubles(RFM_COLUMNS), "metric", "value", keep=["segment"]
    )
    customer_count = F.col("value_count")
    return exact_summary(unpivoted_df, "value", ["segment", "metric"]).select(
        "segment",
        "metric",
        *_build_persona_columns(),
        customer_count.alias("customers"),
        (
            100
            * customer_count
            / F.sum(customer_count).over(Window.partitionBy("metric"))
        ).alias("pct"),
        F.col("mean_value").alias("mean"),
        F.col("stddev_value").alias("stddev"),
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_box_plot_stats(customers: DataFrame) -> DataFrame:
    """Compute the exact five-number summary per segment and RFM metric for box plots."""
    unpivoted_df = stack(
        customers, as_doubles(RFM_COLUMNS), "metric", "value", keep=["segment"]
    )
    summaries = exact_summary(unpivoted_df, "value", ["segment", "metric"])
    return summaries.select("segment", "metric", "min_value", *QUARTILES, "max_value")


def score_segmentation(customers: DataFrame) -> DataFrame:
    """Return one row with the exact WSSSE and silhouette score over all customers' standardised RFM metrics."""
    scaled = ScaledCustomers.of(customers.select("segment", *RFM_COLUMNS))
    evaluation = evaluate_segmentation(
        scaled.rows, scaled.scaling.outputs, F.col("segment")
    )
    return create_literal_df(
        customers.sparkSession,
        [
            (
                evaluation.rows,
                len(evaluation.segments),
                evaluation.squared_error(),
                evaluation.silhouette,
            )
        ],
        "customers bigint, segments int, wssse double, silhouette double",
    )


def sample_segments(
    customers: DataFrame,
    segments: Sequence[int] | None = None,
    size: int = PLOT_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic uniform sample of customers in ``segments`` (all by default) for scatter plots."""
    filtered_df = (
        customers
        if segments is None
        else customers.filter(F.col("segment").isin(*segments))
    )
    return sample_exactly(
        filtered_df.select(CUSTOMER, "segment", *RFM_COLUMNS), CUSTOMER, size, seed
    )


def _build_persona_columns() -> list[Column]:
    name, strategy = (
        F.get(F.lit(list(field_values)), "segment")
        for field_values in zip(*SEGMENT_PERSONAS)
    )
    fallback_name = F.format_string("Cluster %d", "segment")
    return [
        F.coalesce(name, fallback_name).alias("segment_name"),
        F.coalesce(strategy, F.lit("")).alias("strategy"),
    ]
