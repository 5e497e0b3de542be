"""Exploratory summaries of the raw source tables, and the dashboard KPIs. Rows are not deduplicated."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently
from tillsight.functions.marketplace import parse_score, year_month
from tillsight.functions.money import money_sum
from tillsight.operators.ranking import select_top_n
from tillsight.operators.statistics import profile_columns, describe, percent_of_total
from tillsight.plans.rollups import roll_up_payments
from tillsight.sources.catalog import Catalog, table_path
from tillsight.sources.schemas import CATEGORY, SOURCE_TABLES


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table size, stored data type and null count for every column of the nine source tables."""

    def profile_table(table: str) -> DataFrame:
        raw_df = spark.read.parquet(table_path(data_dir, table))
        return profile_columns(raw_df).select(F.lit(table).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, profile_table, SOURCE_TABLES)
    )


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by score, with percentages. Missing and invalid scores are grouped into one null row."""
    counts = (
        _get_review_scores(Catalog(spark, data_dir))
        .groupBy(F.col("review_score").alias("score"))
        .count()
    )
    return counts.select(
        "score",
        F.col("count").alias("review_count"),
        percent_of_total(F.col("count")).alias("pct"),
    )


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and average their value by payment type."""
    by_type = Catalog(spark, data_dir)["order_payments"].groupBy("payment_type")
    return by_type.agg(
        F.count("*").alias("payment_count"),
        F.avg("payment_value").alias("average_value"),
    )


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status."""
    return (
        Catalog(spark, data_dir)["shop_orders"]
        .groupBy("order_status")
        .agg(F.count("*").alias("order_count"))
    )


def top_product_categories(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Find the categories with the most units sold. Lines without a known category are ranked as one null category."""
    tables = Catalog(spark, data_dir)
    line_count_sum = F.sum("line_count").alias("line_count")
    # Pre-aggregate to one row per join key so that best-selling products can't skew the joins.
    category_counts = (
        tables["order_items"]
        .groupBy("product_id")
        .agg(F.count("*").alias("line_count"))
        .join(tables["products"], "product_id", "left")
        .groupBy("product_category_name")
        .agg(line_count_sum)
        .join(tables["category_translation"], "product_category_name", "left")
        .groupBy(F.col(CATEGORY).alias("category"))
        .agg(line_count_sum)
    )
    return select_top_n(
        category_counts, [F.desc("line_count"), F.asc_nulls_last("category")], count
    )


def payment_and_score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric payment columns and the valid review scores."""
    tables = Catalog(spark, data_dir)
    payment_stats = describe(
        tables["order_payments"],
        ["payment_sequential", "payment_installments", "payment_value"],
    )
    return payment_stats.unionByName(
        describe(_get_review_scores(tables), ["review_score"])
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: order count, revenue, mean review score and distinct customer ID count."""
    tables = Catalog(spark, data_dir)
    counts = tables["shop_orders"].agg(
        F.count("*").alias("total_orders"), F.count_distinct("customer_id").alias("ids")
    )
    return counts.select(
        "total_orders",
        tables["order_payments"]
        .agg(F.zeroifnull(money_sum("payment_value")))
        .scalar()
        .alias("total_revenue"),
        _get_review_scores(tables)
        .agg(F.avg("review_score"))
        .scalar()
        .alias("average_score"),
        F.col("ids").alias("customer_count"),
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by month of purchase. A month with orders but no payment values has revenue 0."""
    tables = Catalog(spark, data_dir)
    orders = purchase_months(tables["shop_orders"]).join(
        roll_up_payments(tables["order_payments"]), "order_id", "left"
    )
    return orders.groupBy("year_month").agg(
        F.zeroifnull(money_sum("payment_value")).alias("revenue")
    )


def purchase_months(orders: DataFrame) -> DataFrame:
    """Return the ``year_month`` of every order with a non-null purchase timestamp."""
    purchase_ts = F.col("order_purchase_timestamp")
    return orders.filter(purchase_ts.isNotNull()).select(
        "order_id", year_month(purchase_ts).alias("year_month")
    )


def _get_review_scores(tables: Catalog) -> DataFrame:
    return tables["order_reviews"].select(
        parse_score(F.col("review_score")).alias("review_score")
    )
