"""Summary statistics for the order master. Numeric nulls are filled with 0, as they are for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.quantiles import (
    estimate_quartiles,
    exact_column_summaries,
    exact_summary,
)
from tillsight.operators.statistics import (
    correlations,
    with_label_distribution,
    percent_of_total,
)
from tillsight.plans.master import load_master_orders

CORRELATION_COLUMNS = (
    "total_price",
    "total_freight",
    "item_count",
    "payment_value",
    "payment_installments",
    "product_weight_g",
)
SUMMARY_COLUMNS = (*CORRELATION_COLUMNS, "delivery_days", "review_score")


def order_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the eight main numeric order columns."""
    return exact_column_summaries(
        load_master_orders(spark, data_dir, *SUMMARY_COLUMNS).fillna(0), SUMMARY_COLUMNS
    )


def order_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the eight main numeric order columns in one pass, without shuffling their values."""
    return estimate_quartiles(
        load_master_orders(spark, data_dir, *SUMMARY_COLUMNS).fillna(0), SUMMARY_COLUMNS
    )


def order_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for six numeric order columns."""
    return correlations(
        load_master_orders(spark, data_dir, *CORRELATION_COLUMNS).fillna(0),
        CORRELATION_COLUMNS,
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of review scores and labels across orders. A score of 0 means no valid review."""
    counts = (
        load_master_orders(spark, data_dir, "review_score", "label")
        .groupBy("review_score", "label")
        .agg(F.count("*").alias("order_count"))
    )
    return with_label_distribution(
        counts.withColumn("pct", percent_of_total(F.col("order_count"))), "order_count"
    )


def order_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the regression target (positive payment values), including the exact median."""
    values = load_master_orders(spark, data_dir, "payment_value").filter(
        F.col("payment_value") > 0
    )
    return exact_summary(values, "payment_value").select(
        F.col("value_count").alias("order_count"),
        "mean_value",
        "stddev_value",
        "min_value",
        "max_value",
        "median",
    )
