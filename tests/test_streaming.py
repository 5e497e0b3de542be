"""Tests that live tables converge to the batch results despite crashes, batch replays and late-arriving data."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_marketplace
from tests.support import make_arrow_table, assert_same_rows, query
from tillsight.plans.customers_sql import CUSTOMER_RFM
from tillsight.plans.exploration_sql import MONTHLY_REVENUE
from tillsight.plans.request_scoring import (
    score_satisfaction_requests,
    train_satisfaction_form_model,
)
from tillsight.plans.rollups_sql import LATEST_REVIEW_PER_ORDER
from tillsight.streaming.live_table import LiveTable, read_table_stream
from tillsight.streaming.marketplace import follow_stream, live_latest_reviews


def run_stream_with_crash(spark, base_dir, source, **options):
    """Stream the edge-case rows of ``source``, crash after writing the second batch, then restart.

    Rows are distributed round-robin across three files so that duplicates arrive in different batches.
    """
    rows = odd_marketplace.build_tables()[source]
    landing_dir = base_dir / "landing"
    landing_dir.mkdir()
    apply_batch = LiveTable.apply_batch

    def write_input_file(index):
        pq.write_table(
            make_arrow_table(source, rows[index::3]), landing_dir / f"{index}.parquet"
        )

    def run_stream():
        return follow_stream(
            spark,
            str(landing_dir),
            table_dir=str(base_dir / "live"),
            files_per_batch=1,
            **options,
        )

    def crash_after_write(live_table, batch_df, batch_id):
        apply_batch(live_table, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up crash")

    write_input_file(0)
    write_input_file(1)
    with patch.object(LiveTable, "apply_batch", crash_after_write), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    write_input_file(2)
    return run_stream()


def test_latest_reviews(spark, odd_dir, tmp_path):
    live_df = run_stream_with_crash(
        spark, tmp_path, "order_reviews", table="latest_reviews"
    )
    assert_same_rows(live_df.toArrow(), query(odd_dir, LATEST_REVIEW_PER_ORDER))


def test_running_stream_ingests_new_files_and_ignores_older_review(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    live_table = live_latest_reviews(spark, str(tmp_path / "live"))
    landing_dir.mkdir()
    stream_query = live_table.follow(
        read_table_stream(spark, str(landing_dir), live_table.source),
        interval="200 milliseconds",
    )
    latest, older, undated = odd_marketplace.REVIEWS[:3]
    try:
        for review, expected in ((older, older), (latest, latest), (undated, latest)):
            pq.write_table(
                make_arrow_table(live_table.source, [review]), tmp_path / "arriving"
            )
            (tmp_path / "arriving").rename(landing_dir / f"{review[0]}.parquet")
            stream_query.processAllAvailable()
            assert [row.review_id for row in live_table.read().collect()] == [
                expected[0]
            ]
    finally:
        stream_query.stop()


def test_monthly_revenue(spark, odd_dir, tmp_path):
    live_df = run_stream_with_crash(
        spark, tmp_path, "order_payments", table="monthly_revenue", data_dir=odd_dir
    )
    actual = live_df.toPandas().set_index("year_month")
    expected = query(odd_dir, MONTHLY_REVENUE).to_pandas().set_index("year_month")
    # December 2016 has an order but no payment; two payments cannot be assigned to a month.
    assert actual.revenue.to_dict() == pytest.approx(
        expected.revenue.drop("2016-12").to_dict()
    )
    assert (
        actual.payment_count.sum()
        == len(odd_marketplace.build_tables()["order_payments"]) - 2
    )


def test_customer_rfm(spark, odd_dir, tmp_path):
    live_df = run_stream_with_crash(
        spark, tmp_path, "shop_orders", table="customer_rfm", data_dir=odd_dir
    )
    assert_same_rows(
        live_df.drop("last_purchase_date").toArrow(), query(odd_dir, CUSTOMER_RFM)
    )


def test_request_answers(spark, odd_dir, tmp_path):
    model_dir = train_satisfaction_form_model(spark, odd_dir, model="logistic")
    live_df = run_stream_with_crash(
        spark,
        tmp_path,
        "prediction_requests",
        table="request_answers",
        model_dir=model_dir,
    )
    batch_df = score_satisfaction_requests(spark, odd_dir, model_dir=model_dir)
    assert_same_rows(live_df.drop("requested_at").toArrow(), batch_df.toArrow())


def test_live_table_rejects_missing_inputs(spark, tmp_path):
    with pytest.raises(ValueError, match="data_dir"):
        follow_stream(
            spark, str(tmp_path), table="customer_rfm", table_dir=str(tmp_path)
        )
