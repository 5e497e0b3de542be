"""Marketplace live tables. Each converges to the batch result regardless of micro-batch boundaries or restarts.

A live table keeps bucketed copies of the static tables it needs, so a micro-batch reads only the buckets for its keys.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.money import money_sum
from tillsight.learning.predictor import Predictor
from tillsight.plans.customers import (
    PURCHASE_COLUMNS,
    REFERENCE_DATE,
    aggregate_purchases,
    with_recency,
)
from tillsight.plans.exploration import purchase_months
from tillsight.plans.master import build_master, build_catalog_for_orders
from tillsight.plans.request_scoring import answer_satisfaction
from tillsight.plans.rollups import (
    latest_reviews,
    latest_review_aggregates,
    roll_up_payments,
)
from tillsight.sources.buckets import read_rows_by_keys
from tillsight.sources.catalog import Catalog
from tillsight.sources.files import join_path
from tillsight.sources.keyed_table import VERSION_COLUMN, KeyedTable
from tillsight.sources.schemas import CUSTOMER
from tillsight.streaming.live_table import LiveTable, read_table_stream

_BUCKETED_SOURCES_FOLDER = "bucketed_sources"


def live_latest_reviews(spark: SparkSession, table_dir: str) -> LiveTable:
    """Build a live table of the latest review per order. A late-arriving review never overwrites a newer one."""
    return LiveTable(
        "order_reviews",
        KeyedTable(spark, table_dir, "order_id", latest_review_aggregates()),
        latest_reviews,
    )


def live_monthly_revenue(catalog: Catalog, table_dir: str) -> LiveTable:
    """Build a live table of payment count and revenue by purchase month, looked up in the static orders table."""

    def aggregate_by_month(payments_df: DataFrame) -> DataFrame:
        orders_df = read_rows_by_keys(
            catalog,
            "shop_orders",
            "order_id",
            payments_df,
            join_path(table_dir, _BUCKETED_SOURCES_FOLDER),
        )
        months_df = purchase_months(orders_df)
        revenue_df = (
            roll_up_payments(payments_df)
            .join(months_df, "order_id")
            .withColumnRenamed("payment_value", "revenue")
        )
        return revenue_df.groupBy("year_month").agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )

    aggregates = {
        "payment_count": F.sum("payment_count"),
        "revenue": F.zeroifnull(money_sum("revenue")),
    }
    return LiveTable(
        "order_payments",
        KeyedTable(catalog.spark, table_dir, "year_month", aggregates),
        aggregate_by_month,
    )


def live_customer_rfm(
    catalog: Catalog, table_dir: str, reference_date: date = REFERENCE_DATE
) -> LiveTable:
    """Build a live table of customer RFM metrics. Recency is computed on read, so stored rows need no daily update."""

    def aggregate_by_customer(orders_df: DataFrame) -> DataFrame:
        batch_catalog = build_catalog_for_orders(
            catalog, orders_df, join_path(table_dir, _BUCKETED_SOURCES_FOLDER)
        )
        return aggregate_purchases(build_master(batch_catalog, PURCHASE_COLUMNS))

    aggregates = {
        "last_purchase_date": F.max("last_purchase_date"),
        "frequency": F.sum("frequency"),
        "monetary": money_sum("monetary"),
    }
    table = KeyedTable(catalog.spark, table_dir, CUSTOMER, aggregates)
    return LiveTable(
        "shop_orders",
        table,
        aggregate_by_customer,
        lambda df: with_recency(df, reference_date),
    )


def live_request_predictions(
    spark: SparkSession, model_dir: str, table_dir: str
) -> LiveTable:
    """Build a live table keeping each request's first satisfaction prediction, even if a newer model rescores it."""
    predictor = Predictor.load(spark, model_dir)
    aggregates = {
        name: F.min_by(name, VERSION_COLUMN) for name in ("probability", "prediction")
    }
    table = KeyedTable(spark, table_dir, "request_id", aggregates)
    return LiveTable(
        "prediction_requests",
        table,
        lambda requests_df: answer_satisfaction(requests_df, predictor),
    )


def follow_stream(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str,
    table_dir: str,
    data_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a landing folder into a live ``table``, until caught up or every ``interval``.

    Supported tables are latest_reviews; monthly_revenue and customer_rfm, which require the ``data_dir`` of the static
    tables; and request_answers, which requires the ``model_dir`` of a saved satisfaction form model.
    """
    if table == "latest_reviews":
        live_table = live_latest_reviews(spark, table_dir)
    elif table == "monthly_revenue" and data_dir:
        live_table = live_monthly_revenue(Catalog(spark, data_dir), table_dir)
    elif table == "customer_rfm" and data_dir:
        live_table = live_customer_rfm(Catalog(spark, data_dir), table_dir)
    elif table == "request_answers" and model_dir:
        live_table = live_request_predictions(spark, model_dir, table_dir)
    else:
        raise ValueError(
            f"{table!r} is no live table, or the data_dir or model_dir that it needs is missing"
        )
    live_table.follow(
        read_table_stream(spark, landing_dir, live_table.source, files_per_batch),
        interval,
    ).awaitTermination()
    return live_table.read()
