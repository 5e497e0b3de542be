"""Incremental refresh of a stored order master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.marketplace import satisfaction_label
from tillsight.plans.master import (
    DEFAULTS,
    MASTER_COLUMNS,
    MASTER_SOURCES,
    REVIEW_FIELDS,
    build_master,
    get_master_table,
    record_sources,
    build_catalog_for_orders,
)
from tillsight.plans.rollups import (
    latest_reviews,
    latest_review_aggregates,
    get_latest_reviews,
)
from tillsight.reporting import log
from tillsight.sources.buckets import read_rows_by_keys
from tillsight.sources.catalog import Catalog
from tillsight.sources.files import join_path
from tillsight.sources.keyed_table import KeyedTable
from tillsight.sources.workspace import materialize


def merge_into_master(
    catalog: Catalog, master_dir: str, new_orders: DataFrame, new_reviews: DataFrame
) -> DataFrame:
    """Upsert new or changed orders and late-arriving reviews into the master stored in ``master_dir``.

    ``catalog`` provides the reviews known when the master was built, plus line items, payments and lookup tables for
    the new orders. Only changed rows are written, in one atomic step, so the merge is idempotent and safe to
    interrupt. It reads only the affected orders' buckets, both in the master and in bucketed copies of the large
    tables. Returns every stored order with its ``change_type``.
    """
    table = get_master_table(catalog.spark, master_dir)
    bucketed_dir = join_path(master_dir, "bucketed_sources")
    signature = catalog.signature(*MASTER_SOURCES)
    new_orders = materialize(new_orders)
    incoming_reviews = materialize(get_latest_reviews(new_reviews))
    affected_ids = materialize(
        new_orders.select("order_id")
        .union(incoming_reviews.select("order_id"))
        .distinct()
    )
    existing_orders = materialize(table.read(keys=affected_ids))
    existing_reviews = read_rows_by_keys(
        catalog, "order_reviews", "order_id", affected_ids, bucketed_dir
    )
    reviews = materialize(
        existing_reviews.unionByName(
            _upsert_latest_reviews(incoming_reviews, master_dir).read(keys=affected_ids)
        )
    )

    sources = build_catalog_for_orders(catalog, new_orders, bucketed_dir).with_tables(
        order_reviews=reviews
    )
    review_updates = _with_latest_reviews(
        existing_orders.join(new_orders, "order_id", "left_anti"), reviews
    )
    changes = materialize(
        _detect_changes(
            build_master(sources).unionByName(review_updates), existing_orders
        )
    )
    if change_count := changes.count():
        table.upsert(changes.drop("change_type"))
    record_sources(catalog, signature, master_dir)
    log.info("Upserted %d orders into %s", change_count, table.path)

    merged_orders = table.read().select(
        "order_id", "payment_value", *REVIEW_FIELDS, "label"
    )
    orders_with_change_type = merged_orders.join(
        changes.select("order_id", "change_type"), "order_id", "left"
    )
    return orders_with_change_type.fillna({"change_type": "unchanged"})


def refresh_order_master(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str,
    master_dir: str | None = None,
) -> DataFrame:
    """Merge ``shop_orders`` and ``order_reviews`` from ``arrivals_dir`` into the data directory's stored master.

    Any rows added to the source tables since the master was stored must belong to the incoming orders and reviews.
    """
    catalog = Catalog(spark, data_dir)
    incoming = Catalog(spark, arrivals_dir)
    return merge_into_master(
        catalog,
        master_dir or data_dir,
        incoming["shop_orders"],
        incoming["order_reviews"],
    )


def _upsert_latest_reviews(reviews: DataFrame, master_dir: str) -> KeyedTable:
    """Upsert ``reviews`` into the table of latest reviews per order, and return that table.

    Reviews are retained across merges because a review may arrive before its order.
    """
    table = KeyedTable(
        reviews.sparkSession,
        join_path(master_dir, "merged_reviews"),
        "order_id",
        latest_review_aggregates(),
    )
    table.upsert(reviews)
    return table


def _with_latest_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the reviewed orders with their score, comment and label updated from the latest review."""
    review_updates = (
        latest_reviews(reviews)
        .select(
            "order_id",
            *REVIEW_FIELDS,
            satisfaction_label(F.col("review_score")).alias("label"),
        )
        .fillna({name: DEFAULTS[name] for name in REVIEW_FIELDS})
    )
    return orders.drop(*REVIEW_FIELDS, "label").join(review_updates, "order_id")


def _detect_changes(candidates: DataFrame, master: DataFrame) -> DataFrame:
    """Return the candidate rows that are new or differ from the master, with their ``change_type``."""
    existing_orders = master.select(
        "order_id", F.struct(*MASTER_COLUMNS).alias("present")
    )
    change_type = F.when(F.col("present").isNull(), "inserted").otherwise("updated")
    return (
        candidates.join(existing_orders, "order_id", "left")
        .filter(~F.struct(*MASTER_COLUMNS).eqNullSafe(F.col("present")))
        .select(*MASTER_COLUMNS, change_type.alias("change_type"))
    )
