"""The order master table: one cleaned, enriched row per complete order, used by all downstream analyses.

An order is complete if it has a line item, a purchase timestamp, a payment value and a known customer. Jobs request
columns with :func:`load_master_orders`, which reads the stored table if the data directory has one and otherwise
joins only the required source tables. Reading a stored master fails if its sources have changed.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently
from tillsight.functions.marketplace import UNKNOWN, satisfaction_label
from tillsight.operators.joins import HotKeySample, fits_broadcast, lookup
from tillsight.plans.rollups import (
    latest_reviews,
    compute_zip_prefix_centroids,
    roll_up_lines,
    roll_up_payments,
)
from tillsight.reporting import log
from tillsight.sources.buckets import read_rows_by_keys
from tillsight.sources.catalog import Catalog, table_path
from tillsight.sources.files import (
    exists,
    join_path,
    read_json_document,
    write_json_document,
)
from tillsight.sources.keyed_table import KeyedTable
from tillsight.sources.schemas import CATEGORY, COLUMNS, SOURCE_TABLES
from tillsight.sources.versions import (
    has_version,
    get_latest_version_path,
    publish_version,
)
from tillsight.sources.workspace import resolve_output_folder

PRODUCT_NUMERIC_COLUMNS = tuple(
    name for name, data_type in COLUMNS["products"].items() if data_type == "int"
)
_PRODUCT_COLUMNS = ("product_category_name", CATEGORY, *PRODUCT_NUMERIC_COLUMNS)
_SELLER_COLUMNS = ("seller_city", "seller_state")
REVIEW_FIELDS = ("review_score", "review_comment_message")

MASTER_COLUMNS = (
    *COLUMNS["shop_orders"],
    *("total_price", "total_freight", "item_count", "product_id", "seller_id"),
    *_PRODUCT_COLUMNS,
    *("customer_unique_id", "customer_zip_code_prefix", "customer_state"),
    *("payment_value", "payment_installments", "payment_type", "payment_count"),
    *REVIEW_FIELDS,
    *_SELLER_COLUMNS,
    *(
        "purchase_date",
        "purchase_year",
        "purchase_month",
        "purchase_dow",
        "delivery_days",
        "label",
    ),
)

# Fill values for master columns that are null in the source.
DEFAULTS = {
    **dict.fromkeys(
        ("product_category_name", CATEGORY, "payment_type", *_SELLER_COLUMNS), UNKNOWN
    ),
    **dict.fromkeys(("review_score", *PRODUCT_NUMERIC_COLUMNS), 0),
    "review_comment_message": "",
}
MASTER_SOURCES = tuple(name for name in SOURCE_TABLES if name != "geolocation")
# Maps each large source table to the key that joins it to orders.
_ORDER_JOIN_KEYS = {
    "order_items": "order_id",
    "order_payments": "order_id",
    "shop_customers": "customer_id",
}
_SOURCES_FOLDER = "order_master/sources"
_SOURCES_MANIFEST = "sources.json"


def get_master_table(spark: SparkSession, master_dir: str) -> KeyedTable:
    """Return the master table stored in ``master_dir``."""
    return KeyedTable(spark, join_path(master_dir, "order_master"), "order_id")


def has_stored_master(spark: SparkSession, master_dir: str) -> bool:
    """Return whether a master table and its source manifest were stored in ``master_dir``."""
    return has_version(spark, join_path(master_dir, _SOURCES_FOLDER))


def load_master_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the given master columns for all complete orders, using the stored master if ``data_dir`` has one."""
    if not has_stored_master(spark, data_dir):
        return build_master(Catalog(spark, data_dir), columns)
    _require_unchanged_sources(spark, data_dir)
    table = get_master_table(spark, data_dir)
    log.info("Reading %s", table.path)
    return table.read().select(*columns)


def build_master(
    catalog: Catalog, columns: Sequence[str] = MASTER_COLUMNS
) -> DataFrame:
    """Build the given master ``columns``, joining only the required source tables."""
    return _enrich_orders(
        _join_order_sources(catalog, columns).filter(_is_complete())
    ).select(*columns)


def record_sources(catalog: Catalog, signature: int, master_dir: str) -> None:
    """Write a manifest recording the ``signature`` of the source files that the stored master reflects."""
    spark = catalog.spark
    manifest = {"data_dir": str(catalog.data_dir), "signature": signature}

    def write_manifest(path: str) -> None:
        write_json_document(spark, join_path(path, _SOURCES_MANIFEST), manifest)

    publish_version(spark, join_path(master_dir, _SOURCES_FOLDER), write_manifest)


def build_catalog_for_orders(
    catalog: Catalog, orders: DataFrame, bucketed_dir: str
) -> Catalog:
    """Build a catalog limited to ``orders``, reading their line items, payments and customers from ``bucketed_dir``."""

    def read_matching_rows(name: str) -> DataFrame:
        return read_rows_by_keys(
            catalog, name, _ORDER_JOIN_KEYS[name], orders, bucketed_dir
        )

    filtered_tables = map_concurrently(
        catalog.spark, read_matching_rows, _ORDER_JOIN_KEYS
    )
    return catalog.with_tables(
        shop_orders=orders, **dict(zip(_ORDER_JOIN_KEYS, filtered_tables))
    )


def with_product_details(
    df: DataFrame,
    catalog: Catalog,
    *,
    spread_by: str,
    keys_like: HotKeySample | None = None,
    translate: bool = True,
) -> DataFrame:
    """Add each row's product attributes and, if ``translate`` is set, the English category name."""
    join_products = partial(
        lookup, df, key="product_id", spread_by=spread_by, keys_like=keys_like
    )
    if not translate:
        return join_products(catalog["products"])
    products = catalog["products"]
    translations = catalog["category_translation"]
    if fits_broadcast(translations):
        # Join translations last so the products table keeps its size estimate and is also broadcast if small.
        return join_products(products).join(
            translations, "product_category_name", "left"
        )
    return join_products(
        lookup(products, translations, "product_category_name", spread_by="product_id")
    )


def order_master(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join, clean and enrich the source tables, and write one row per complete order.

    If ``output_dir`` is the data directory, downstream jobs read the stored table instead of repeating the joins.
    """
    catalog = Catalog(spark, data_dir)
    master_dir = resolve_output_folder(spark, output_dir)
    signature = catalog.signature(*MASTER_SOURCES)
    input_metrics = Observation()
    output_metrics = Observation()
    orders = _join_order_sources(catalog, MASTER_COLUMNS).observe(
        input_metrics, F.count("*").alias("orders")
    )
    master = _enrich_orders(orders.filter(_is_complete())).select(*MASTER_COLUMNS)
    table = get_master_table(spark, master_dir)
    table.replace(
        master.observe(
            output_metrics,
            F.count("*").alias("orders"),
            F.count_if(F.col("label") == 1).alias("ones"),
        )
    )
    record_sources(catalog, signature, master_dir)

    complete_count = output_metrics.get["orders"]
    satisfied_count = output_metrics.get["ones"]
    log.info(
        "Orders with lines: %d; after dropping incomplete ones: %d",
        input_metrics.get["orders"],
        complete_count,
    )
    log.info(
        "Label 0: %d orders; label 1: %d orders",
        complete_count - satisfied_count,
        satisfied_count,
    )
    log.info("Wrote %s", table.path)
    return table.read()


def order_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the centroid coordinates of the customer's zip code prefix to every master order."""
    catalog = Catalog(spark, data_dir)
    join_key = "customer_zip_code_prefix"
    orders = load_master_orders(spark, data_dir, "order_id", join_key, "customer_state")
    centroids = compute_zip_prefix_centroids(catalog["geolocation"]).select(
        F.col("zip_code_prefix").alias(join_key), "lat", "lng"
    )
    geocoded_orders = lookup(
        orders,
        centroids,
        join_key,
        spread_by="order_id",
        keys_like=catalog["shop_customers"],
    )
    return geocoded_orders.select(*orders.columns, "lat", "lng")


def _require_unchanged_sources(spark: SparkSession, master_dir: str) -> None:
    """Raise ``ValueError`` if the source tables have changed since the master was stored.

    Checks the sources in ``master_dir`` if present, otherwise those in the directory recorded in the manifest.
    """
    latest_version_path = get_latest_version_path(
        spark, join_path(master_dir, _SOURCES_FOLDER)
    )
    manifest = read_json_document(
        spark, join_path(latest_version_path, _SOURCES_MANIFEST)
    )
    data_dir = (
        master_dir
        if exists(spark, table_path(master_dir, "shop_orders"))
        else manifest["data_dir"]
    )
    if Catalog(spark, data_dir).signature(*MASTER_SOURCES) != manifest["signature"]:
        raise ValueError(
            f"the tables in {data_dir} have changed since the master in {master_dir} was stored; "
            "run order_master or refresh_order_master first"
        )


def _join_order_sources(catalog: Catalog, columns: Collection[str]) -> DataFrame:
    """Join the source tables. Lookups on other keys run first, so wide rows are shuffled only once, by ``order_id``."""
    orders = (
        lookup(
            catalog["shop_orders"],
            catalog["shop_customers"],
            "customer_id",
            spread_by="order_id",
        )
        .join(_enrich_order_lines(catalog, columns), "order_id")
        .join(roll_up_payments(catalog["order_payments"]), "order_id", "left")
    )
    if any(name in columns for name in (*REVIEW_FIELDS, "label")):
        reviews = latest_reviews(catalog["order_reviews"]).select(
            "order_id", *REVIEW_FIELDS
        )
        orders = orders.join(reviews, "order_id", "left")
    return orders


def _enrich_order_lines(catalog: Catalog, columns: Collection[str]) -> DataFrame:
    items = catalog["order_items"]
    lines = roll_up_lines(items)
    key_sample = HotKeySample(items, "product_id", "seller_id")
    if any(name in columns for name in _PRODUCT_COLUMNS):
        translate = CATEGORY in columns
        lines = with_product_details(
            lines,
            catalog,
            spread_by="order_id",
            keys_like=key_sample,
            translate=translate,
        )
    if any(name in columns for name in _SELLER_COLUMNS):
        lines = lookup(
            lines,
            catalog["sellers"],
            "seller_id",
            spread_by="order_id",
            keys_like=key_sample,
        )
    return lines


def _is_complete() -> Column:
    # Separate predicates let Spark push each one down to its table and convert the outer joins to inner joins.
    return (
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("payment_value").isNotNull()
        & F.col("customer_unique_id").isNotNull()
    )


def _enrich_orders(orders: DataFrame) -> DataFrame:
    purchase_date = F.col("order_purchase_timestamp").cast("date")
    derived_columns = {
        "purchase_date": purchase_date,
        "purchase_year": F.year(purchase_date),
        "purchase_month": F.month(purchase_date),
        "purchase_dow": F.dayofweek(purchase_date),
        "delivery_days": F.datediff(
            F.col("order_delivered_customer_date").cast("date"), purchase_date
        ),
    }
    input_columns = orders.columns
    if "review_score" in input_columns:
        derived_columns["label"] = satisfaction_label(F.col("review_score"))
    return orders.fillna(
        {name: value for name, value in DEFAULTS.items() if name in input_columns}
    ).withColumns(derived_columns)
