"""Aggregate source tables with multiple rows per key to one row per key.

These are all plain aggregations, so skewed keys are partially aggregated within each task before the shuffle. Each
column is a separate aggregate, which lets Spark prune the ones a job doesn't use.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.marketplace import parse_score
from tillsight.functions.money import money_sum
from tillsight.sources.catalog import Catalog

REVIEW_COLUMNS = (
    "review_id",
    "review_score",
    "review_comment_message",
    "review_creation_date",
)


def roll_up_lines(items: DataFrame) -> DataFrame:
    """Return each order's total price, total freight, item count, and the product and seller of its first item."""
    return items.groupBy("order_id").agg(
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight"),
        F.count("*").alias("item_count"),
        F.min_by("product_id", "order_item_id").alias("product_id"),
        F.min_by("seller_id", "order_item_id").alias("seller_id"),
    )


def roll_up_payments(payments: DataFrame) -> DataFrame:
    """Return each order's total payment value, total installments, first payment type and payment count."""
    return payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("payment_value"),
        F.sum("payment_installments").alias("payment_installments"),
        F.min_by("payment_type", "payment_sequential").alias("payment_type"),
        F.count("*").alias("payment_count"),
    )


def latest_review_aggregates() -> dict[str, Column]:
    """Return aggregates for the latest review's columns. Null dates sort as oldest; the highest ID breaks ties."""
    sort_key = F.struct("review_creation_date", "review_id")
    return {name: F.max_by(name, sort_key) for name in REVIEW_COLUMNS}


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each order, leaving its values unchanged."""
    agg_exprs = [expr.alias(name) for name, expr in latest_review_aggregates().items()]
    return (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*agg_exprs)
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review for each order, with its score parsed as a number (null if invalid)."""
    return get_latest_reviews(
        reviews.withColumn("review_score", parse_score(F.col("review_score")))
    )


def compute_zip_prefix_centroids(points: DataFrame) -> DataFrame:
    """Return each ZIP prefix's centroid and the city/state pair with the fewest nulls among its points."""
    city = F.col("geolocation_city")
    state = F.col("geolocation_state")
    null_count = city.isNull().cast("int") + state.isNull().cast("int")
    return (
        points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.avg("geolocation_lat").alias("lat"),
            F.avg("geolocation_lng").alias("lng"),
            F.min(
                F.struct(
                    null_count.alias("gaps"), city.alias("city"), state.alias("state")
                )
            ).alias("place"),
        )
        .select("zip_code_prefix", "lat", "lng", "place.city", "place.state")
    )


def lines_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order's line items into totals, with the product and seller of its first item."""
    return roll_up_lines(Catalog(spark, data_dir)["order_items"])


def payments_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per order."""
    return roll_up_payments(Catalog(spark, data_dir)["order_payments"])


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the most recent review of each order."""
    return latest_reviews(Catalog(spark, data_dir)["order_reviews"])


def zip_prefix_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geolocation points to one centroid, city and state per ZIP prefix."""
    return compute_zip_prefix_centroids(Catalog(spark, data_dir)["geolocation"])
