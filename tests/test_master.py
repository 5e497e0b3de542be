"""Tests for building, storing and refreshing the order master table."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import odd_marketplace
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_physical_plan,
    query,
    write_tables,
)
from tillsight.plans.customers import load_customer_rfm
from tillsight.plans.master import load_master_orders, get_master_table, order_master
from tillsight.plans.master_refresh import refresh_order_master
from tillsight.plans.master_sql import ORDER_MASTER
from tillsight.sources import buckets


def collect_changes(refreshed_df):
    return dict(
        refreshed_df.filter("change_type <> 'unchanged'")
        .select("order_id", "change_type")
        .collect()
    )


def test_cleans_edge_case_orders_and_drops_incomplete_orders(spark, odd_dir, reports):
    orders = {row.order_id: row for row in order_master(spark, odd_dir).collect()}
    assert (
        orders.keys() & {order[0] for order in odd_marketplace.ORDERS}
        == odd_marketplace.COMPLETE_ORDERS
    )
    assert "Orders with lines: 161; after dropping incomplete ones: 155" in reports.text

    expected = {
        "plain": {
            "purchase_date": date(2018, 3, 4),
            "purchase_dow": 1,
            "delivery_days": 1,
            "review_score": 5,
        },
        "repeats": {
            "total_price": 0.4,
            "item_count": 3,
            "product_id": "p1",
            "payment_type": "wallet",
            "label": 1,
        },
        "bare": {
            "total_price": None,
            "product_id": None,
            "payment_type": "unknown",
            "review_comment_message": "",
        },
        "early_delivery": {
            "delivery_days": -3,
            "review_score": 0,
            "product_weight_g": 0,
            "seller_city": "unknown",
        },
        "future": {
            "product_category_name": "sem_nome",
            "product_category_name_english": "unknown",
            "label": 0,
        },
    }
    assert {
        order: {name: orders[order][name] for name in values}
        for order, values in expected.items()
    } == expected


def test_job_reads_only_required_tables_and_columns(spark, sample_dir):
    rfm_df = load_customer_rfm(spark, sample_dir)
    tables = {Path(path).stem for path in rfm_df.inputFiles()}
    assert tables == {"shop_orders", "order_items", "order_payments", "shop_customers"}
    assert "ReadSchema: struct<order_id:string>" in get_physical_plan(rfm_df)
    assert "IsNotNull(order_purchase_timestamp)" in get_physical_plan(rfm_df)


@pytest.fixture
def stored_dir(spark, tmp_path):
    """Return a data directory with a stored master table that excludes the orders "plain" and "bare"."""
    tables = odd_marketplace.build_tables()
    tables["shop_orders"] = [
        order for order in tables["shop_orders"] if order[0] not in ("plain", "bare")
    ]
    data_dir = write_tables(tmp_path / "data", tables)
    order_master(spark, data_dir, output_dir=data_dir)
    return data_dir


def test_rejects_stale_master_after_sources_change(spark, stored_dir):
    assert load_master_orders(spark, stored_dir, "order_id").count() == 153
    all_orders = make_arrow_table(
        "shop_orders", odd_marketplace.build_tables()["shop_orders"]
    )
    pq.write_table(all_orders, Path(stored_dir, "shop_orders.parquet"))
    with pytest.raises(ValueError, match="have changed since the master"):
        load_customer_rfm(spark, stored_dir)
    order_master(spark, stored_dir, output_dir=stored_dir)
    assert load_master_orders(spark, stored_dir, "order_id").count() == 155


def test_incremental_merges_match_full_rebuild(spark, stored_dir, tmp_path):
    plain_order, _, bare_order, *_ = odd_marketplace.ORDERS
    late_reviews = [
        ("l1", "repeats", "1", "newer", datetime(2018, 8, 1)),
        (
            "l2",
            "early_delivery",
            "1",
            "older than the stored one",
            datetime(2018, 1, 1),
        ),
        ("l3", "bare", "4", "comes a merge before its order", datetime(2018, 1, 1)),
    ]
    first_batch_dir = write_tables(
        tmp_path / "first",
        {"shop_orders": [plain_order], "order_reviews": late_reviews},
    )
    second_batch_dir = write_tables(tmp_path / "second", {"shop_orders": [bare_order]})

    refreshed_df = refresh_order_master(spark, stored_dir, arrivals_dir=first_batch_dir)
    assert collect_changes(refreshed_df) == {"plain": "inserted", "repeats": "updated"}
    assert collect_changes(
        refresh_order_master(spark, stored_dir, arrivals_dir=second_batch_dir)
    ) == {"bare": "inserted"}
    version = get_master_table(spark, stored_dir).version()
    assert (
        collect_changes(
            refresh_order_master(spark, stored_dir, arrivals_dir=first_batch_dir)
        )
        == {}
    )
    assert get_master_table(spark, stored_dir).version() == version

    full_tables = odd_marketplace.build_tables()
    full_tables["order_reviews"] += late_reviews
    expected = query(write_tables(tmp_path / "whole", full_tables), ORDER_MASTER)
    assert_same_rows(
        load_master_orders(spark, stored_dir, *expected.column_names).toArrow(),
        expected,
    )


def test_interrupted_merge_leaves_table_readable_and_can_be_retried(
    spark, stored_dir, tmp_path, monkeypatch
):
    batch_dir = write_tables(
        tmp_path / "arrivals", {"shop_orders": odd_marketplace.ORDERS[:1]}
    )
    original_publish = buckets.publish

    def interrupt_master_publish(session, path, write):
        def write_then_interrupt(staging_path):
            write(staging_path)
            raise InterruptedError

        original_publish(
            session, path, write_then_interrupt if "/order_master/" in path else write
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(buckets, "publish", interrupt_master_publish)
        refresh_order_master(spark, stored_dir, arrivals_dir=batch_dir)
    assert get_master_table(spark, stored_dir).read().count() == 153
    assert collect_changes(
        refresh_order_master(spark, stored_dir, arrivals_dir=batch_dir)
    ) == {"plain": "inserted"}
