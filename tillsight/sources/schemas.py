"""Explicit schemas for the input tables. No job uses schema inference."""

from collections.abc import Mapping

# Long column names shared by many jobs. CUSTOMER identifies the person, who gets a new customer_id with each order.
CUSTOMER = "customer_unique_id"
PRODUCT = "product_id"
CATEGORY = "product_category_name_english"
COMMENT = "review_comment_message"

COLUMNS: dict[str, dict[str, str]] = {
    "shop_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "shop_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_state": "string",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
    },
    # The "lenght" misspelling comes from the marketplace's export.
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "prediction_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "product_category_name_english": "string",
        "payment_type": "string",
        "customer_state": "string",
        "total_price": "double",
        "total_freight": "double",
        "payment_installments": "int",
        "item_count": "int",
        "product_weight_g": "int",
        "delivery_days": "int",
    },
    "segment_uploads": {"upload_id": "bigint", "line_no": "int", "line_text": "string"},
}

DASHBOARD_INPUTS = ("prediction_requests", "segment_uploads")
SOURCE_TABLES = tuple(name for name in COLUMNS if name not in DASHBOARD_INPUTS)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )


def get_table_schema(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return to_ddl(COLUMNS[table])
