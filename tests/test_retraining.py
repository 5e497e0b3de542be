"""Tests for on-demand model retraining."""

import pytest

from tests.support import query
from tillsight.learning.predictor import Predictor
from tillsight.plans.master_sql import ORDER_MASTER
from tillsight.plans.retraining import RetrainSettings, retrain_models

MINIMAL_SETTINGS = RetrainSettings(
    test_share=0.4, boosting_trees=10, boosting_depth=3, forest_trees=50, forest_depth=5
)


@pytest.mark.parametrize(
    ("name", "values"),
    [
        ("test_share", [0.09, 0.41]),
        ("boosting_trees", [9, 101]),
        ("boosting_depth", [2, 9]),
        ("boosting_step", [0.15]),
        ("forest_trees", [49, 301]),
        ("forest_depth", [4, 16]),
    ],
)
def test_rejects_invalid_settings(name, values):
    for value in values:
        with pytest.raises(ValueError, match=name):
            RetrainSettings(**{name: value})


def test_rejects_unsupported_label_columns_and_malformed_uploads(
    spark, sample_dir, tmp_path
):
    with pytest.raises(ValueError, match="label column"):
        retrain_models(spark, sample_dir, label_column="delivery_days")
    csv_path = tmp_path / "orders.csv"
    csv_path.write_text("order_id,payment_value,item_count\na,much,1\n")
    with pytest.raises(ValueError, match="lacks the columns review_score"):
        retrain_models(spark, sample_dir, training_csv=str(csv_path))
    with pytest.raises(ValueError, match="a,much,1"):
        retrain_models(
            spark, sample_dir, training_csv=str(csv_path), label_column="payment_value"
        )


@pytest.mark.slow
def test_retraining_applies_settings_and_replaces_saved_models(
    spark, sample_dir, tmp_path
):
    results = retrain_models(
        spark, sample_dir, output_dir=tmp_path, settings=MINIMAL_SETTINGS
    ).toPandas()
    assert results[["label_column", "model", "metric"]].to_numpy().tolist() == [
        ["review_score", "boosted_trees", "auc"],
        ["review_score", "forest", "auc"],
        ["payment_value", "forest", "r2"],
    ]
    assert list(results.test_rows / results.total_rows) == pytest.approx(
        [0.4] * 3, abs=0.03
    )
    assert (results.metric_value > [0.6, 0.6, 0.4]).all()
    assert (
        Predictor.load(
            spark, str(tmp_path / "models/satisfaction_boosted_trees")
        ).model.getNumTrees
        == 10
    )

    csv_path = str(tmp_path / "orders.csv")
    query(sample_dir, ORDER_MASTER).to_pandas()[
        ["item_count", "payment_value", "order_id"]
    ].to_csv(csv_path, index=False)
    options = {
        "output_dir": tmp_path,
        "training_csv": csv_path,
        "label_column": "payment_value",
        "settings": MINIMAL_SETTINGS,
    }
    assert (
        retrain_models(spark, "unused", **options).first().total_rows
        == results.total_rows[2]
    )
    assert Predictor.load(
        spark, str(tmp_path / "models/order_value_forest")
    ).encoder.names == ["item_count"]


@pytest.mark.slow
def test_default_settings_reach_expected_metrics_without_label_leakage(
    spark, sample_dir
):
    results = retrain_models(spark, sample_dir).toPandas()
    assert list(results.test_rows / results.total_rows) == pytest.approx(
        [0.2] * 3, abs=0.03
    )
    assert results.metric_value.between([0.6, 0.6, 0.4], [0.9, 0.9, 0.98]).all()


def test_upload_accepts_float_formatted_scores_and_reports_invalid_scores(
    spark, tmp_path, reports
):
    csv_path = tmp_path / "orders.csv"
    scores = ["5", "5.0", "4.00", "2.0", "4.5", ""]
    options = {
        "training_csv": str(csv_path),
        "label_column": "review_score",
        "settings": MINIMAL_SETTINGS,
    }
    lines = [f"o{i},{scores[i % 6]},{i % 6 < 3:d}" for i in range(120)]
    csv_path.write_text("\n".join(["order_id,review_score,item_count", *lines]))
    assert [
        row.metric_value for row in retrain_models(spark, "unused", **options).collect()
    ] == [1, 1]
    assert "40 of 120 orders have no review_score" in reports.text
    csv_path.write_text("order_id,review_score,item_count\no1,five,1")
    with pytest.raises(ValueError, match="none of the 1 orders has a review_score"):
        retrain_models(spark, "unused", **options)
