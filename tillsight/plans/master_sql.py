"""DuckDB SQL equivalents of the order master jobs."""

from tillsight.plans.rollups_sql import (
    LATEST_REVIEW_PER_ORDER,
    LINES_PER_ORDER,
    PAYMENTS_PER_ORDER,
    ZIP_PREFIX_CENTROIDS,
)

ORDER_MASTER = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       total_price, total_freight, item_count, product_id, seller_id,
       coalesce(products.product_category_name, 'unknown') AS product_category_name,
       coalesce(product_category_name_english, 'unknown') AS product_category_name_english,
       coalesce(product_name_lenght, 0) AS product_name_lenght,
       coalesce(product_description_lenght, 0) AS product_description_lenght,
       coalesce(product_photos_qty, 0) AS product_photos_qty,
       coalesce(product_weight_g, 0) AS product_weight_g,
       coalesce(product_length_cm, 0) AS product_length_cm,
       coalesce(product_height_cm, 0) AS product_height_cm,
       coalesce(product_width_cm, 0) AS product_width_cm,
       customer_unique_id, customer_zip_code_prefix, customer_state,
       payment_value, payment_installments, coalesce(payment_type, 'unknown') AS payment_type, payment_count,
       coalesce(review_score, 0) AS review_score, coalesce(review_comment_message, '') AS review_comment_message,
       coalesce(seller_city, 'unknown') AS seller_city, coalesce(seller_state, 'unknown') AS seller_state,
       order_purchase_timestamp::DATE AS purchase_date,
       year(order_purchase_timestamp)::INTEGER AS purchase_year,
       month(order_purchase_timestamp)::INTEGER AS purchase_month,
       (dayofweek(order_purchase_timestamp) + 1)::INTEGER AS purchase_dow,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INTEGER AS delivery_days,
       CASE WHEN reviews.review_score >= 4 THEN 1 ELSE 0 END AS label
FROM shop_orders
JOIN ({LINES_PER_ORDER}) AS lines USING (order_id)
LEFT JOIN ({PAYMENTS_PER_ORDER}) AS payments USING (order_id)
LEFT JOIN ({LATEST_REVIEW_PER_ORDER}) AS reviews USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN sellers USING (seller_id)
WHERE order_purchase_timestamp IS NOT NULL AND payment_value IS NOT NULL AND customer_unique_id IS NOT NULL
"""

ORDER_LOCATIONS = f"""
SELECT order_id, customer_zip_code_prefix, customer_state, lat, lng
FROM ({ORDER_MASTER}) AS master
LEFT JOIN ({ZIP_PREFIX_CENTROIDS}) AS centroids ON customer_zip_code_prefix = zip_code_prefix
"""
