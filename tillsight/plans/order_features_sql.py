"""DuckDB SQL equivalents of the order feature jobs, using a dense feature matrix."""

from collections.abc import Sequence

from tillsight.plans.master_sql import ORDER_MASTER

_CATEGORICAL_COLUMNS = "product_category_name_english payment_type customer_state seller_state purchase_month".split()
_BASE_NUMERIC_COLUMNS = """
    item_count payment_installments product_weight_g product_photos_qty purchase_year purchase_dow
    product_name_lenght product_description_lenght
""".split()
_SATISFACTION_NUMERIC_COLUMNS = [
    "total_price",
    "total_freight",
    _BASE_NUMERIC_COLUMNS[0],
    "payment_value",
    *_BASE_NUMERIC_COLUMNS[1:],
]

_CATEGORY_VALUES = " UNION ALL ".join(
    f"SELECT order_id, '{name}' AS column_name, coalesce({name}::VARCHAR, 'unknown') AS category_value FROM master"
    for name in _CATEGORICAL_COLUMNS
)


def _build_matrix_cte(numeric_columns: Sequence[str], condition: str = "true") -> str:
    """Build a WITH clause whose ``matrix`` CTE holds the value ``x`` of every feature for every order."""
    numeric_features_sql = " UNION ALL ".join(
        f"SELECT order_id, '{name}' AS feature, round(coalesce({name}, 0)::DOUBLE, 2) AS x FROM master"
        for name in numeric_columns
    )
    return f"""
    WITH master AS MATERIALIZED (SELECT * FROM ({ORDER_MASTER}) WHERE {condition}),
    held AS MATERIALIZED ({_CATEGORY_VALUES}),
    matrix AS MATERIALIZED (
        {numeric_features_sql}
        UNION ALL
        SELECT order_id, column_name || '=' || known.category_value,
               (held.category_value = known.category_value)::DOUBLE
        FROM held
        JOIN (SELECT DISTINCT column_name, category_value FROM held) AS known USING (column_name)
    )
    """


_SCALED_MATRIX = """
SELECT order_id, feature, x / deviation AS feature_value
FROM matrix
JOIN (SELECT feature, stddev_samp(x) AS deviation FROM matrix GROUP BY feature HAVING min(x) < max(x)) USING (feature)
WHERE x <> 0
"""

SATISFACTION_FEATURES = (
    _build_matrix_cte(_SATISFACTION_NUMERIC_COLUMNS) + _SCALED_MATRIX
)

ORDER_VALUE_FEATURES = (
    _build_matrix_cte([*_BASE_NUMERIC_COLUMNS, "delivery_days"], "payment_value > 0")
    + _SCALED_MATRIX
)

CHI_SQUARE_TESTS = f"""
{_build_matrix_cte(_SATISFACTION_NUMERIC_COLUMNS)},
observed AS (
    SELECT feature, x, sum(label) AS ones, sum(1 - label) AS zeros,
           count(*) * (SELECT avg(label) FROM master) AS expected_ones,
           count(*) * (SELECT avg(1 - label) FROM master) AS expected_zeros
    FROM matrix
    JOIN master USING (order_id)
    GROUP BY feature, x
)
SELECT feature,
       sum((ones - expected_ones) ^ 2 / expected_ones + (zeros - expected_zeros) ^ 2 / expected_zeros) AS chi_square,
       count(*) - 1 AS degrees_of_freedom
FROM observed
WHERE (SELECT count(DISTINCT label) FROM master) = 2
GROUP BY feature
HAVING count(*) > 1
"""

CATEGORY_VALUE_INDEX = f"""
WITH master AS MATERIALIZED ({ORDER_MASTER}),
counted AS (
    SELECT column_name, category_value, count(*) AS order_count FROM ({_CATEGORY_VALUES}) GROUP BY ALL
    UNION ALL
    SELECT unnest({_CATEGORICAL_COLUMNS}), NULL, 0
)
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY order_count DESC, category_value) - 1)::INTEGER
           AS value_index,
       category_value, order_count
FROM counted
"""

_IMPUTED_COLUMNS = ", ".join(
    f"round(coalesce({name}, 0)::DOUBLE, 2) AS {name}"
    for name in _SATISFACTION_NUMERIC_COLUMNS
)
_MINMAX_SCALED_COLUMNS = ", ".join(f"""
    coalesce((f.{name} - min(f.{name}) OVER ()) / nullif(max(f.{name}) OVER () - min(f.{name}) OVER (), 0), 0.5)
        AS {name}
    """ for name in _SATISFACTION_NUMERIC_COLUMNS)

MINMAX_ORDER_FEATURES = f"SELECT order_id, {_MINMAX_SCALED_COLUMNS} FROM (SELECT order_id, {_IMPUTED_COLUMNS} FROM ({ORDER_MASTER})) AS f"
