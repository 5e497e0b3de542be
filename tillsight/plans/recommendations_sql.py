"""DuckDB SQL equivalents of the jobs that prepare the recommender's input."""

from tillsight.plans.master_sql import ORDER_MASTER

PRODUCT_RATINGS = f"""
SELECT order_id, customer_unique_id, product_id, review_score AS rating
FROM ({ORDER_MASTER})
WHERE review_score > 0 AND product_id IS NOT NULL
"""

RATING_ID_DICTIONARIES = f"WITH ratings AS MATERIALIZED ({PRODUCT_RATINGS})" + " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, {column} AS original_id,
           row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS id_index, count(*) AS rating_count
    FROM ratings
    GROUP BY {column}
    """
    for kind, column in (("customer", "customer_unique_id"), ("product", "product_id"))
)
