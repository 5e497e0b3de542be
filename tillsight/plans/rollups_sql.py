"""DuckDB SQL equivalents of the rollup jobs."""

VALID_SCORE = "CASE WHEN review_score IN ('1', '2', '3', '4', '5') THEN TRY_CAST(review_score AS INTEGER) END"

LINES_PER_ORDER = """
SELECT order_id, sum(price) AS total_price, sum(freight_value) AS total_freight, count(*) AS item_count,
       first(product_id ORDER BY order_item_id) AS product_id, first(seller_id ORDER BY order_item_id) AS seller_id
FROM order_items
GROUP BY order_id
"""

PAYMENTS_PER_ORDER = """
SELECT order_id, sum(payment_value) AS payment_value, sum(payment_installments)::BIGINT AS payment_installments,
       first(payment_type ORDER BY payment_sequential) AS payment_type, count(*) AS payment_count
FROM order_payments
GROUP BY order_id
"""

LATEST_REVIEW_PER_ORDER = f"""
SELECT order_id, review_id, {VALID_SCORE} AS review_score, review_comment_message, review_creation_date
FROM order_reviews
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC NULLS LAST, review_id DESC) = 1
"""

ZIP_PREFIX_CENTROIDS = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       avg(geolocation_lat) OVER prefix AS lat, avg(geolocation_lng) OVER prefix AS lng,
       geolocation_city AS city, geolocation_state AS state
FROM geolocation
WINDOW prefix AS (PARTITION BY geolocation_zip_code_prefix)
QUALIFY row_number() OVER (
    prefix ORDER BY (city IS NULL)::INTEGER + (state IS NULL)::INTEGER, city NULLS FIRST, state NULLS FIRST
) = 1
"""
