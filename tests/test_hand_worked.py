"""Test jobs against hand-calculated results for a synthetic marketplace of six orders."""

import math
from datetime import datetime

import pytest

from tests.support import Results, write_tables
from tillsight.plans.baskets import basket_suggestions
from tillsight.plans.customers import customer_rfm
from tillsight.plans.exploration import dashboard_kpis, top_product_categories
from tillsight.plans.master import order_locations
from tillsight.plans.order_features import category_value_index
from tillsight.plans.order_summaries import label_balance, order_correlations
from tillsight.plans.recommendations import rating_id_dictionaries
from tillsight.plans.review_text import review_tfidf, top_terms_by_label

# Fields: order, customer, product, price, payment, score and comment. Order n is purchased on 2018-10-n.
ORDERS = [
    ("o1", "ana", "toy", 10.0, 20.0, "5", "lindo lindo pacote"),
    ("o2", "ana", "book", 20.0, 10.0, "4", "Lindo pacote!"),
    ("o3", "bia", "toy", 30.0, 40.0, "5", "lindo pacote"),
    ("o4", "bia", "book", 40.0, 30.0, "5", "lindo pacote"),
    ("o5", "bia", "tool", 50.0, 60.0, "1", "lindo? pacote ruim"),
    ("o6", "caio", "stray", 60.0, 50.0, "junk", "pacote"),
]
ADDRESSES = {"ana": (1, "SP"), "bia": (2, "RJ"), "caio": (None, "SP")}
# "lindo" appears in five of the six comments.
LINDO_IDF = math.log(7 / 6)

EXPECTED = {
    dashboard_kpis: [(6, 210, 4, 6)],
    top_product_categories: [
        (1, "books", 2),
        (2, "toys", 2),
        (3, "tools", 1),
        (4, None, 1),
    ],
    customer_rfm: [("ana", 15, 2, 30), ("bia", 12, 3, 130), ("caio", 11, 1, 50)],
    label_balance: [
        (0, 0, 1, 100 / 6, 2, 100 / 3, 2),
        (1, 0, 1, 100 / 6, 2, 100 / 3, 2),
        (4, 1, 1, 100 / 6, 4, 200 / 3, 2),
        (5, 1, 3, 50, 4, 200 / 3, 2),
    ],
    top_terms_by_label: [
        (0, 1, "lindo", 1, LINDO_IDF),
        (0, 2, "pacote", 2, 0),
        (1, 1, "lindo", 4, 5 * LINDO_IDF),
        (1, 2, "pacote", 4, 0),
    ],
    order_locations: [
        *[(order_id, 1, "SP", -23, -46.5) for order_id in ("o1", "o2")],
        *[(order_id, 2, "RJ", None, None) for order_id in ("o3", "o4", "o5")],
        ("o6", None, "SP", None, None),
    ],
    rating_id_dictionaries: [
        ("customer", "ana", 1, 2),
        ("customer", "bia", 0, 3),
        ("product", "book", 0, 2),
        ("product", "tool", 2, 1),
        ("product", "toy", 1, 2),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    product_ids = ("toy", "book", "tool")
    tables = {
        "products": [
            (product_id, f"{product_id}_pt", *[1] * 7) for product_id in product_ids
        ],
        "category_translation": [
            (f"{product_id}_pt", f"{product_id}s") for product_id in product_ids
        ],
        "geolocation": [
            (1, -22.0, -46.0, "a", "SP"),
            (1, -24.0, -47.0, "a", "SP"),
            (None, 0.0, 0.0, "b", "SP"),
        ],
    }
    for day, (
        order_id,
        customer,
        product_id,
        price,
        payment,
        score,
        comment,
    ) in enumerate(ORDERS, start=1):
        purchased_at = datetime(2018, 10, day)
        rows = {
            "shop_orders": (
                order_id,
                f"for {order_id}",
                "delivered",
                purchased_at,
                None,
            ),
            "shop_customers": (f"for {order_id}", customer, *ADDRESSES[customer]),
            "order_items": (order_id, 1, product_id, "seller", None, price, 70 - price),
            "order_payments": (order_id, 1, "card", 1, payment),
            "order_reviews": (f"of {order_id}", order_id, score, comment, purchased_at),
        }
        for name, row in rows.items():
            tables.setdefault(name, []).append(row)
    data_dir = write_tables(tmp_path_factory.mktemp("six_orders"), tables)
    jobs = [
        basket_suggestions,
        *EXPECTED,
        order_correlations,
        category_value_index,
        review_tfidf,
    ]
    return Results.of(spark, data_dir, jobs)


def get_job_rows(results, job):
    return sorted(tuple(row.values()) for row in results.table(job).to_pylist())


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_calculated_rows(results, job):
    assert get_job_rows(results, job) == [pytest.approx(row) for row in EXPECTED[job]]


def test_correlations(results):
    price_correlations = {
        col_b: value
        for col_a, col_b, value in get_job_rows(results, order_correlations)
        if col_a == "total_price"
    }
    # Price and payment both have mean 35. Their centred cross-products sum to 1,450; each sum of squares is 1,750.
    expected = {
        "total_price": 1,
        "total_freight": -1,
        "payment_value": 29 / 35,
        "product_weight_g": -math.sqrt(3 / 7),
    }
    assert price_correlations == pytest.approx(
        expected | {"item_count": None, "payment_installments": None}
    )


def test_only_the_smaller_basket_gets_a_suggestion(results):
    assert get_job_rows(results, basket_suggestions) == [
        ("ana", ["books", "toys"], ["tools"])
    ]


def test_category_values_are_indexed_by_descending_frequency_then_name(results):
    index_by_value = {
        row[2]: row[1]
        for row in get_job_rows(results, category_value_index)
        if row[2] not in (None, "unknown")
    }
    assert index_by_value == {
        "card": 0,
        "10": 0,
        "RJ": 0,
        "SP": 1,
        "books": 0,
        "toys": 1,
        "tools": 2,
    }


def test_reports(results):
    assert (
        "column_name=monetary, value_count=3, mean_value=70.0000, stddev_value=52.9150"
        in results.reports
    )
    assert "Vocabulary: 2 terms; the most frequent are lindo, pacote" in results.reports
    assert (
        "kind=customer, count=2" in results.reports
        and "kind=product, count=3" in results.reports
    )
