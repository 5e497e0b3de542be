"""DuckDB SQL equivalents of the customer recency, frequency and monetary value (RFM) plans."""

from tillsight.plans.master_sql import ORDER_MASTER

CUSTOMER_RFM = f"""
SELECT customer_unique_id, (DATE '2018-10-17' - max(purchase_date))::INTEGER AS recency,
       count(*) AS frequency, sum(payment_value) AS monetary
FROM ({ORDER_MASTER})
GROUP BY customer_unique_id
"""

_STANDARD_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0), 0) AS {name}_z"
    for name in ("recency", "frequency", "monetary")
)

RFM_STANDARDIZED = (
    f"SELECT customer_unique_id, {_STANDARD_SCORES} FROM ({CUSTOMER_RFM})"
)
