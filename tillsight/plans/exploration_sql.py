"""DuckDB SQL equivalents of the source table summaries."""

from tillsight.plans.rollups_sql import VALID_SCORE
from tillsight.sources.schemas import COLUMNS, SOURCE_TABLES

SOURCE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
           count(*) AS row_count, {len(COLUMNS[table])} AS column_count,
           count(*) FILTER ({column} IS NULL) AS null_count
    FROM {table}
    """
    for table in SOURCE_TABLES
    for ordinal, (column, data_type) in enumerate(COLUMNS[table].items(), start=1)
)

REVIEW_SCORE_DISTRIBUTION = f"""
SELECT {VALID_SCORE} AS score, count(*) AS review_count, 100 * count(*) / (SELECT count(*) FROM order_reviews) AS pct
FROM order_reviews
GROUP BY score
"""

PAYMENT_TYPE_SUMMARY = """
SELECT payment_type, count(*) AS payment_count, avg(payment_value) AS average_value
FROM order_payments
GROUP BY payment_type
"""

ORDER_STATUS_COUNTS = "SELECT order_status, count(*) AS order_count FROM shop_orders GROUP BY order_status"

TOP_PRODUCT_CATEGORIES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_category_name_english NULLS LAST)::INTEGER AS rank,
       product_category_name_english AS category, count(*) AS line_count
FROM order_items
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
GROUP BY product_category_name_english
QUALIFY rank <= 10
"""

PAYMENT_AND_SCORE_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT ({value})::DOUBLE AS x FROM {table})
    """
    for name, value, table in (
        ("payment_sequential", "payment_sequential", "order_payments"),
        ("payment_installments", "payment_installments", "order_payments"),
        ("payment_value", "payment_value", "order_payments"),
        ("review_score", VALID_SCORE, "order_reviews"),
    )
)

DASHBOARD_KPIS = f"""
SELECT count(*) AS total_orders,
       (SELECT coalesce(sum(payment_value), 0) FROM order_payments) AS total_revenue,
       (SELECT avg({VALID_SCORE}) FROM order_reviews) AS average_score,
       count(DISTINCT customer_id) AS customer_count
FROM shop_orders
"""

MONTHLY_REVENUE = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, coalesce(sum(payment_value), 0) AS revenue
FROM shop_orders
LEFT JOIN order_payments USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY year_month
"""
