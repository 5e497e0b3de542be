"""DuckDB SQL equivalents of the order summary statistics jobs."""

from itertools import product

from tillsight.plans.master_sql import ORDER_MASTER

_CORRELATION_COLUMNS = "total_price total_freight item_count payment_value payment_installments product_weight_g".split()

ORDER_STATISTICS = f"WITH master AS MATERIALIZED ({ORDER_MASTER})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
           min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT coalesce({name}, 0)::DOUBLE AS x FROM master)
    """ for name in (*_CORRELATION_COLUMNS, "delivery_days", "review_score")
)

ORDER_CORRELATIONS = f"WITH master AS MATERIALIZED ({ORDER_MASTER})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT coalesce({a}, 0) AS x, coalesce({b}, 0) AS y FROM master)
    """ for a, b in product(_CORRELATION_COLUMNS, repeat=2)
)

LABEL_BALANCE = f"""
WITH master AS ({ORDER_MASTER}),
scores AS (SELECT review_score, label, count(*) AS order_count FROM master GROUP BY ALL),
sides AS (SELECT label, count(*) AS label_count FROM master GROUP BY ALL)
SELECT review_score, label, order_count, 100 * order_count / (SELECT count(*) FROM master) AS pct,
       label_count, 100 * label_count / (SELECT count(*) FROM master) AS label_pct,
       (SELECT max(label_count) / min(label_count) FROM sides) AS imbalance_ratio
FROM scores
JOIN sides USING (label)
"""

ORDER_VALUE_SUMMARY = f"""
SELECT count(*) AS order_count, avg(payment_value) AS mean_value, stddev_samp(payment_value) AS stddev_value,
       min(payment_value) AS min_value, max(payment_value) AS max_value, median(payment_value) AS median
FROM ({ORDER_MASTER})
WHERE payment_value > 0
"""
