"""Tests for the order value regression models."""

from functools import partial

import numpy as np
import pytest

from tests.support import Results, feature_matrix, query, r_squared
from tillsight.plans import order_value
from tillsight.plans.master_sql import ORDER_MASTER
from tillsight.plans.order_features import AMOUNT_COLUMNS, ORDER_VALUE_FEATURES
from tillsight.sources.text_files import read_csv
from tillsight.sources.versions import get_latest_version_path

pytestmark = pytest.mark.slow

PREDICTION_JOBS = {
    "forest": order_value.order_value_forest,
    "linear": order_value.order_value_linear,
    "tree": order_value.order_value_tree,
}


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("order_value")


@pytest.fixture(scope="module")
def results(spark, sample_dir, output_dir):
    jobs = {
        **PREDICTION_JOBS,
        "comparison": partial(
            order_value.order_value_model_comparison, output_dir=output_dir
        ),
        "importance": order_value.order_value_feature_importance,
    }
    return Results(
        {name: partial(job, spark, sample_dir) for name, job in jobs.items()}
    )


@pytest.fixture(scope="module")
def orders(sample_dir):
    return query(sample_dir, ORDER_MASTER).to_pandas().query("payment_value > 0")


@pytest.mark.parametrize("model", PREDICTION_JOBS)
def test_predicts_all_paid_orders_with_expected_holdout_r2(results, orders, model):
    predictions = results[model].merge(orders)
    assert len(predictions) == len(results[model]) == len(orders)
    np.testing.assert_allclose(
        predictions.residual,
        predictions.payment_value - predictions.predicted,
        atol=1e-6,
    )
    test_df = predictions.query("is_test")
    assert 0.4 < r_squared(test_df.actual, test_df.predicted) < 0.98


def test_linear_model_approximates_ordinary_least_squares(results, orders):
    train_df = results["linear"].merge(orders).query("not is_test")
    features = feature_matrix(train_df, ORDER_VALUE_FEATURES, ~train_df.is_test).assign(
        intercept=1.0
    )
    weights = np.linalg.lstsq(features, train_df.actual)[0]
    assert train_df.residual.mean() == pytest.approx(0, abs=0.1)
    assert train_df.residual.std() == pytest.approx(
        (train_df.actual - features @ weights).std(), rel=0.03
    )


def test_tree_leaves_predict_mean_of_at_least_five_training_rows(results):
    leaves = (
        results["tree"]
        .query("not is_test")
        .groupby("predicted")
        .actual.agg(["size", "mean"])
    )
    assert results["tree"].predicted.nunique() == len(leaves) <= 256
    assert leaves["size"].min() >= 5
    np.testing.assert_allclose(leaves.index, leaves["mean"])


def test_forest_predictions_are_unbiased_and_within_training_range(results):
    train_df = results["forest"].query("not is_test")
    assert train_df.predicted.mean() == pytest.approx(train_df.actual.mean(), rel=0.03)
    assert (
        results["forest"]
        .predicted.between(train_df.actual.min(), train_df.actual.max())
        .all()
    )


def test_item_count_is_a_top_feature_and_amount_columns_are_excluded(results):
    top_features = results["importance"].sort_values("rank")
    assert len(top_features) == 10 and top_features.importance.is_monotonic_decreasing
    assert "item_count" in list(top_features.feature[:3])
    assert not set(AMOUNT_COLUMNS) & set(ORDER_VALUE_FEATURES.columns)


def test_comparison_matches_individual_models_and_saves_best_predictions(
    spark, results, output_dir
):
    comparison = results["comparison"].set_index("model")
    for model in PREDICTION_JOBS:
        test_df = results[model].query("is_test")
        row = comparison.loc[model]
        assert (row.total_rows, row.test_rows) == (len(results[model]), len(test_df))
        assert row.r2 == pytest.approx(
            r_squared(test_df.actual, test_df.predicted), abs=0.002
        )
    assert list(comparison.index[comparison.is_best]) == [comparison.r2.idxmax()]

    saved_df = spark.read.parquet(
        get_latest_version_path(
            spark, str(output_dir / order_value.BEST_PREDICTIONS_FOLDER)
        )
    ).toPandas()
    assert r_squared(saved_df.actual, saved_df.predicted) == pytest.approx(
        comparison.r2.max()
    )
    exported_df = read_csv(
        spark, str(output_dir / order_value.RESULTS_FILE), order_value.RESULTS_SCHEMA
    )
    assert (
        dict(exported_df.where("train_time > 0").select("model", "rmse").collect())
        == comparison.rmse.to_dict()
    )


def test_reports_intercept_and_forest_residuals(results):
    residuals = results["forest"].query("is_test").residual
    assert (
        f"residual_mean={residuals.mean():.4f}, residual_stddev={residuals.std():.4f}"
        in results.reports
    )
    assert "Intercept: " in results.reports
