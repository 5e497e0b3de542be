"""A small marketplace dataset of edge cases. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta

ORDERS = [
    (
        "plain",
        "c1",
        "delivered",
        datetime(2018, 3, 4, 23, 59, 59),
        datetime(2018, 3, 5, 0, 0, 1),
    ),
    (
        "repeats",
        "c2",
        "delivered",
        datetime(2018, 6, 30, 23, 59, 59, 999999),
        datetime(2018, 7, 20),
    ),
    ("bare", "c3", None, datetime(2017, 10, 15, 0, 30), None),
    (
        "early_delivery",
        "c3",
        "Delivered ",
        datetime(2018, 7, 1),
        datetime(2018, 6, 28, 12),
    ),
    ("future", "c4", "billed", datetime(2018, 10, 20, 8), None),
    ("no_lines", "c1", "cancelled", datetime(2018, 1, 1), None),
    ("no_payment", "c1", "packing", datetime(2016, 12, 31, 23, 30), None),
    ("null_payment", "c1", "packing", datetime(2017, 2, 1), None),
    ("no_time", "c1", "delivered", None, datetime(2018, 2, 2)),
    ("no_customer", None, "delivered", datetime(2018, 2, 1), None),
    ("unknown_customer", "c404", "", datetime(2018, 2, 1), None),
    ("no_person", "c5", "delivered", datetime(2018, 2, 1), None),
]
COMPLETE_ORDERS = {"plain", "repeats", "bare", "early_delivery", "future"}

_SINGLE_DEFECT_ORDER_IDS = (
    "no_time",
    "no_customer",
    "unknown_customer",
    "no_person",
    "unknown_order",
)

ITEMS = [
    ("plain", 1, "p0", "s1", datetime(2018, 3, 9), 100.10, 14.90),
    ("repeats", 7, "p2", "s2", None, 0.20, None),
    ("repeats", 3, "p1", "s1", None, 0.10, 5.0),
    ("repeats", 3, "p1", "s1", None, 0.10, 5.0),
    ("bare", 2, "p0", "s1", None, None, None),
    ("bare", 1, None, None, None, None, None),
    ("early_delivery", 1, "p404", "s404", None, 9_999_999.99, 0.0),
    ("future", 1, "p_untranslated", "s2", None, 0.0, 0.0),
    *[
        (order_id, 1, "p_blank", "s1", None, 5.0, 1.0)
        for order_id in ("no_payment", "null_payment", *_SINGLE_DEFECT_ORDER_IDS)
    ],
]

PAYMENTS = [
    ("plain", 1, "card", 3, 115.0),
    ("repeats", 4, "gift_code", None, 0.20),
    ("repeats", 2, "wallet", 2, 5.10),
    ("repeats", 2, "wallet", 2, 5.10),
    ("bare", 2, "card", None, 630.0),
    ("bare", 1, None, None, None),
    ("early_delivery", 1, "Card", 24, 9_999_999.99),
    ("future", 1, "unspecified", 0, 0.0),
    ("null_payment", 1, "never_valued", 1, None),
    *[
        (order_id, 1, "bank_slip", 1, 6.0)
        for order_id in ("no_lines", *_SINGLE_DEFECT_ORDER_IDS)
    ],
]

REVIEWS = [
    (
        "r1",
        "plain",
        "5",
        'ÓTIMO produto, "chegou"\r\nrápido\\ 10x2 café Kelvin 😀ótimo',
        datetime(2018, 3, 6),
    ),
    ("r0", "plain", "1", "older", datetime(2018, 3, 5)),
    ("r9", "plain", "1", "undated", None),
    ("r2", "repeats", "2", "loses the tie", datetime(2018, 7, 21)),
    ("r3", "repeats", "4", " wins\tthe tie\r", datetime(2018, 7, 21)),
    ("r3", "repeats", "4", " wins\tthe tie\r", datetime(2018, 7, 21)),
    ("r4", "early_delivery", "5", None, datetime(2018, 6, 29)),
    ("r3", "early_delivery", " 5", "", datetime(2018, 6, 30)),
    ("r5", "future", "3", "ruim " * 4000 + "fim", None),
    ("r6", None, "2018-01-01", "#no order\n\n", datetime(2018, 1, 1)),
    ("r7", "unknown_order", "10", "\\", None),
    ("r8", "no_lines", None, '"', None),
]

CUSTOMERS = [
    ("c1", "ana", 1000, "AA"),
    ("c2", "ana", 2000, "BB"),
    ("c3", "Ana", None, None),
    ("c4", "bruno", 404, "unknown"),
    ("c5", None, 1000, "AA"),
    ("c6", "no_orders", 1000, "AA"),
]

# The last two names sort one way by code point and the other way in UTF-16.
CATEGORY_NAMES = [
    "toys",
    'kid\'s, "best"',
    "a\\b + [c]",
    "toys",
    "unknown",
    None,
    "Zoo",
    "～",
    "😀",
]
TRANSLATIONS = [(f"categoria_{i}", name) for i, name in enumerate(CATEGORY_NAMES)]

PRODUCTS = [
    *[
        (f"p{n}", name, 40, 100 + n, 1, 250 * n, 20, 10, 15)
        for n, (name, _) in enumerate(TRANSLATIONS)
    ],
    ("p_untranslated", "sem_nome", 40, 300, 1, 0, 1, 1, 1),
    ("p_blank", *[None] * 8),
]

SELLERS = [("s1", "SÃO JOÃO ", "AA"), ("s2", None, None)]

GEOLOCATION = [
    (1000, -10.0, -40.0, "vila b", "AA"),
    (1000, -10.0, -40.0, "vila b", "AA"),
    (1000, 50.0, None, "vila a", None),
    (2000, None, -41.5, None, "BB"),
    (None, 1.0, 2.0, "nowhere", "ZZ"),
    (None, None, None, None, None),
]

_REQUESTED_AT = datetime(2018, 10, 1, 12)
REQUESTS = [
    (1, _REQUESTED_AT, "toys", "card", "AA", 120.0, 15.0, 1, 1, 500, 10),
    (1, _REQUESTED_AT, "toys", "card", "AA", 120.0, 15.0, 1, 1, 500, 10),
    (2, None, None, None, None, 10.0, 0.0, 1, 1, 100, 1),
    (3, _REQUESTED_AT, "unknown", "unknown", "unknown", 10.0, 0.0, 1, 1, 100, 1),
    (4, _REQUESTED_AT, "never seen", "CARD", "??", 10_000.0, 500.0, 24, 20, 50_000, 90),
    (5, _REQUESTED_AT, "toys", "card", "AA", 9.99, 200.0, 1, 1, 500, 10),
    (6, _REQUESTED_AT, "toys", "card", "AA", 120.0, 15.0, 1, None, 500, 10),
    (7, _REQUESTED_AT, "toys", "card", "AA", 120.0, 15.0, 25, 1, 500, 10),
    (8, _REQUESTED_AT, "toys", "card", "AA", 120.0, float("nan"), 1, 1, 500, 10),
]

VALID_UPLOAD_LINES = [
    "a,1,2,3",
    "a,1,2,3",
    ' "B b" , "007" ,0, 12.50 \r',
    '" ",999999999,999999999,999999999999.125',
]
INVALID_UPLOAD_LINES = [
    *(
        None,
        "",
        ",1,2,3",
        "  ,1,2,3",
        '"",1,2,3',
        '"a,b",1,2,3',
        'a"b,1,2,3',
        '""a"",1,2,3',
        '",1,2,3',
    ),
    *(
        "a,1,2",
        "a,1,2,3,",
        "a;1;2;3",
        "a," * 3000,
        "customer_unique_id,Recency,Frequency,Monetary",
    ),
    *(
        "a,-1,2,3",
        "a,1234567890,2,3",
        "a,١,2,3",
        "a,\t1,2,3",
        'a," 1",2,3',
        "a,1,2.0,3",
    ),
    *(
        "a,1,2,NaN",
        "a,1,2,1e3",
        "a,1,2,3.",
        "a,1,2,.5",
        "a,1,2,3\r\r",
        "a,1,2,3\n",
        "a,1,2,1234567890123",
    ),
]
UPLOADS = [
    (1, line_number, line)
    for line_number, line in enumerate(
        ["h,1,1,1", *VALID_UPLOAD_LINES, *INVALID_UPLOAD_LINES], 1
    )
]


def build_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows plus enough regular orders to mine association rules and build a vocabulary.

    A single customer accounts for a third of the generated orders.
    """
    orders, items, payments, reviews, customers = map(
        list, (ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMERS)
    )
    rng = random.Random(7)
    for i in range(150):
        order_id = f"o{i}"
        purchased_at = datetime(2018, 1, 1) + timedelta(hours=rng.randrange(6000))
        price = rng.randrange(100, 40_000) / 100
        comment = " ".join(
            rng.choices(
                ["ótimo", "Ruim", "chegou", "de", "não", "a×b", "42"],
                k=rng.randrange(5),
            )
        )
        orders.append(
            (
                order_id,
                order_id,
                "delivered",
                purchased_at,
                purchased_at + timedelta(days=rng.randrange(35)),
            )
        )
        items.append(
            (
                order_id,
                1,
                rng.choice(PRODUCTS)[0],
                rng.choice(SELLERS)[0],
                None,
                price,
                10.0,
            )
        )
        payments.append(
            (
                order_id,
                1,
                rng.choice(["card", "wallet"]),
                rng.randrange(4),
                round(price + 10, 2),
            )
        )
        reviews.append(
            (
                order_id,
                order_id,
                rng.choice("1234555"),
                comment,
                purchased_at + timedelta(days=40),
            )
        )
        customers.append(
            (order_id, f"person{rng.randrange(45)}" if i % 3 else "regular", 1000, "AA")
        )
    return {
        "shop_orders": orders,
        "order_items": items,
        "order_payments": payments,
        "order_reviews": reviews,
        "shop_customers": customers,
        "products": PRODUCTS,
        "category_translation": TRANSLATIONS,
        "sellers": SELLERS,
        "geolocation": GEOLOCATION,
        "prediction_requests": REQUESTS,
        "segment_uploads": UPLOADS,
    }
