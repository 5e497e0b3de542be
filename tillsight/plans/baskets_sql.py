"""DuckDB SQL equivalents of the basket, frequent itemset and rule plans, enumerating every subset of each basket."""

from tillsight.plans.master_sql import ORDER_MASTER

CUSTOMER_BASKETS = f"""
SELECT customer_unique_id, list_sort(list(DISTINCT product_category_name_english)) AS categories
FROM ({ORDER_MASTER})
WHERE product_category_name_english <> 'unknown'
GROUP BY customer_unique_id
HAVING len(categories) >= 2
"""

BASKET_SIZE_HISTOGRAM = f"""
SELECT len(categories)::INTEGER AS basket_size, count(*) AS basket_count FROM ({CUSTOMER_BASKETS}) GROUP BY ALL
"""

TOP_BASKET_CATEGORIES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS rank, category, count(*) AS basket_count
FROM (SELECT unnest(categories) AS category FROM ({CUSTOMER_BASKETS}))
GROUP BY category
QUALIFY rank <= 15
"""

_WITH_SETS = f"""
WITH baskets AS MATERIALIZED ({CUSTOMER_BASKETS}),
subsets AS MATERIALIZED (
    SELECT customer_unique_id, categories AS basket,
           list_filter(categories, lambda name, place: (bits >> (place - 1)) & 1 = 1) AS subset
    FROM (SELECT *, unnest(range(1, 1::BIGINT << len(categories))) AS bits FROM baskets)
),
frequent AS MATERIALIZED (
    SELECT subset AS categories, count(*) AS basket_count, count(*) / (SELECT count(*) FROM baskets) AS support
    FROM subsets
    GROUP BY subset
    HAVING 500 * count(*) >= (SELECT count(*) FROM baskets)
)
"""

_WITH_RULES = f"""
{_WITH_SETS},
rules AS MATERIALIZED (
    SELECT antecedent, consequent, split.basket_count / head.basket_count AS confidence,
           split.basket_count / head.basket_count / tail.support AS lift, split.support
    FROM (
        SELECT *, list_filter(categories, lambda name: name <> consequent) AS antecedent
        FROM (SELECT *, unnest(categories) AS consequent FROM frequent)
    ) AS split
    JOIN frequent AS head ON head.categories = antecedent
    JOIN frequent AS tail ON tail.categories = [consequent]
    WHERE 10 * split.basket_count >= head.basket_count
)
"""

FREQUENT_ITEMSETS = f"{_WITH_SETS} SELECT categories, basket_count FROM frequent"

TOP_FREQUENT_ITEMSETS = f"""
{_WITH_SETS}
SELECT len(categories)::INTEGER AS set_size,
       row_number() OVER (PARTITION BY len(categories) ORDER BY basket_count DESC, categories)::INTEGER AS rank,
       categories, basket_count, support
FROM frequent
QUALIFY rank <= 15
"""

ASSOCIATION_RULES = f"{_WITH_RULES} SELECT * FROM rules"

ASSOCIATION_RULE_STATISTICS = _WITH_RULES + " UNION ALL ".join(f"""
    SELECT '{name}' AS measure, count(*) AS rule_count, avg({name}) AS mean_value,
           stddev_samp({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value
    FROM rules
    """ for name in ("confidence", "lift", "support"))

TOP_ASSOCIATION_RULES = _WITH_RULES + " UNION ALL ".join(f"""
    SELECT '{name}' AS ranked_by,
           row_number() OVER (ORDER BY round({name}, 9) DESC, antecedent_text, consequent)::INTEGER AS rank,
           antecedent_text, consequent, support, confidence, lift
    FROM (SELECT *, array_to_string(antecedent, ', ') AS antecedent_text FROM rules)
    QUALIFY rank <= 15
    """ for name in ("lift", "confidence"))

FILTERED_RULES = f"""
{_WITH_RULES}
SELECT row_number() OVER (ORDER BY round(lift, 9) DESC, antecedent_text, consequent)::INTEGER AS rank,
       antecedent_text, consequent AS consequent_text, support, confidence, lift,
       round(confidence, 9) >= 0.6 AS high_confidence, round(lift, 9) >= 3 AS high_lift
FROM (SELECT *, array_to_string(antecedent, ' + ') AS antecedent_text FROM rules)
WHERE round(confidence, 9) >= 0.3 AND round(lift, 9) >= 1.5
QUALIFY rank <= 20
"""

BASKET_SUGGESTIONS = f"""
{_WITH_RULES}
SELECT customer_unique_id, basket AS categories, list_sort(list(DISTINCT consequent)) AS suggestions
FROM subsets
JOIN rules ON subset = antecedent
WHERE NOT list_contains(basket, consequent)
GROUP BY customer_unique_id, basket
"""
