"""Tests for scoring prediction form requests with saved models and explaining the predictions."""

from functools import partial

import numpy as np
import pytest

from tests.support import Results, fit_reference_logistic, query
from tillsight.plans import request_scoring
from tillsight.plans.master_sql import ORDER_MASTER
from tillsight.plans.request_scoring import (
    explain_satisfaction_trees,
    score_order_value_requests,
    score_satisfaction_requests,
)

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("forms")


@pytest.fixture(scope="module")
def results(spark, sample_dir, output_dir):
    jobs = {
        "satisfaction": partial(score_satisfaction_requests, output_dir=output_dir),
        "value": partial(score_order_value_requests, output_dir=output_dir),
        "calibration": request_scoring.order_value_calibration,
        "linear_explanation": request_scoring.explain_satisfaction_linear,
        **{
            name: partial(score_satisfaction_requests, model=name)
            for name in ("forest", "logistic")
        },
        **{
            name: partial(score_order_value_requests, model=name)
            for name in ("tree", "linear")
        },
    }
    return Results(
        {name: partial(job, spark, sample_dir) for name, job in jobs.items()}
    )


@pytest.fixture(scope="module")
def models_dir(results, output_dir):
    """Return the directory of the models saved by the scoring jobs."""
    return output_dir / "models"


@pytest.fixture(scope="module")
def requests(sample_dir):
    return query(sample_dir, "SELECT DISTINCT * FROM prediction_requests").to_pandas()


@pytest.mark.parametrize("name", ["satisfaction", "forest", "logistic"])
def test_satisfaction_scoring_returns_one_row_per_request(results, requests, name):
    scored_df = results[name]
    assert sorted(scored_df.request_id) == sorted(requests.request_id)
    assert (scored_df.probability.between(0, 1) == scored_df.accepted).all()
    assert scored_df.prediction.equals(
        (scored_df.probability >= 0.5).astype(float).where(scored_df.accepted)
    )


def test_fast_deliveries_have_higher_satisfaction_probability(results, requests):
    scored_df = results["satisfaction"].merge(requests)
    fast_df = scored_df.query("delivery_days <= 7")
    slow_df = scored_df.query("delivery_days >= 15")
    assert fast_df.probability.mean() - slow_df.probability.mean() >= 0.1


@pytest.mark.parametrize("name", ["value", "tree", "linear"])
def test_predicted_values_are_positive_and_correlate_with_excluded_price_column(
    results, requests, name
):
    scored_df = results[name].merge(requests)
    assert len(scored_df) == len(requests)
    assert ((scored_df.predicted_value > 0) == scored_df.accepted).all()
    np.testing.assert_allclose(
        scored_df[["lower_value", "upper_value"]],
        np.outer(scored_df.predicted_value, [0.8, 1.2]),
    )
    assert (
        scored_df[["predicted_value", "total_price"]].dropna().rank().corr().iloc[0, 1]
        >= 0.7
    )


def test_validates_edge_case_requests_against_form_limits(spark, odd_dir, models_dir):
    for job, model, output_col, accepted_ids in (
        (
            score_satisfaction_requests,
            "satisfaction_form_boosted_trees",
            "probability",
            [1, 2, 3, 4],
        ),
        (
            score_order_value_requests,
            "order_value_form_forest",
            "predicted_value",
            [1, 2, 3, 5],
        ),
    ):
        scored_df = (
            job(spark, odd_dir, model_dir=str(models_dir / model))
            .toPandas()
            .set_index("request_id")
            .sort_index()
        )
        assert list(scored_df.index) == list(range(1, 9))
        assert (
            list(scored_df.index[scored_df.accepted])
            == list(scored_df[output_col].dropna().index)
            == accepted_ids
        )
        assert scored_df[output_col][2] == scored_df[output_col][3]


def test_rejects_unsupported_model(spark, sample_dir):
    with pytest.raises(ValueError, match="offers the models"):
        score_satisfaction_requests(spark, sample_dir, model="linear_svm")


def test_calibration_bins_holdout_orders_into_ascending_deciles(results):
    deciles = results["calibration"].sort_values("decile")
    assert len(deciles) == 10 and np.ptp(deciles.order_count) <= 1
    assert deciles.mean_predicted.is_monotonic_increasing
    assert deciles.mean_predicted.corr(deciles.mean_actual) > 0.95


def test_linear_contributions_use_optimal_standardised_weights(
    results, requests, sample_dir
):
    explanations = results["linear_explanation"]
    feature_cols = list(request_scoring.SATISFACTION_FORM.limits)
    orders = query(sample_dir, ORDER_MASTER).to_pandas()
    features = orders[feature_cols].fillna(0)
    means, stddevs = features.mean(), features.std()
    weights, intercept = fit_reference_logistic(
        ((features - means) / stddevs).to_numpy(), orders.label.to_numpy()
    )

    wide_df = explanations.pivot(index="request_id", columns="feature")
    assert list(wide_df.index) == sorted(
        results["satisfaction"].query("accepted").request_id
    )
    request_features = requests.set_index("request_id").loc[wide_df.index, feature_cols]
    np.testing.assert_allclose(
        wide_df.standardized_value[feature_cols], (request_features - means) / stddevs
    )
    np.testing.assert_allclose(
        wide_df.weight[feature_cols], np.tile(weights, (len(wide_df), 1)), atol=0.002
    )
    np.testing.assert_allclose(explanations.intercept, intercept, atol=0.002)
    np.testing.assert_allclose(
        explanations.contribution, explanations.weight * explanations.standardized_value
    )


def test_tree_contributions_reconstruct_predicted_probability(
    spark, results, requests, sample_dir, models_dir
):
    model_dir = str(models_dir / "satisfaction_form_boosted_trees")
    explanations = explain_satisfaction_trees(
        spark, sample_dir, model_dir=model_dir
    ).toPandas()
    probabilities = (
        results["satisfaction"]
        .query("accepted")
        .set_index("request_id")
        .sort_index()
        .probability
    )
    by_request = explanations.groupby("request_id")
    assert (by_request.size() == 8).all()
    log_odds = by_request.contribution.sum() + by_request.base_log_odds.first()
    np.testing.assert_allclose(1 / (1 + np.exp(-log_odds)), probabilities)
    np.testing.assert_allclose(by_request.probability.first(), probabilities)
    delivery_df = explanations.query("field == 'delivery_days'").merge(requests)
    assert delivery_df.contribution.corr(delivery_df.delivery_days) < -0.3


def test_tree_explanation_rejects_non_boosted_models(spark, sample_dir, models_dir):
    with pytest.raises(ValueError, match="not boosted trees"):
        explain_satisfaction_trees(
            spark, sample_dir, model_dir=str(models_dir / "order_value_form_forest")
        )
