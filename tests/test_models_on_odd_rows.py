"""Test the model jobs on synthetic edge-case data with nulls, rare categories and one extremely large order."""

import numpy as np
import pytest

from tests.support import (
    Results,
    feature_matrix,
    logistic_chances,
    naive_bayes_chances,
    query,
)
from tillsight.plans import order_value, recommendations, request_scoring, satisfaction
from tillsight.plans.master_sql import ORDER_MASTER
from tillsight.plans.order_features import ORDER_VALUE_FEATURES, SATISFACTION_FEATURES
from tillsight.sources.schemas import CATEGORY, CUSTOMER, PRODUCT

pytestmark = pytest.mark.slow

CLASSIFICATION_JOBS = (
    satisfaction.satisfaction_boosted_trees,
    satisfaction.satisfaction_linear_svm,
    satisfaction.satisfaction_forest,
    satisfaction.satisfaction_logistic,
    satisfaction.satisfaction_naive_bayes,
    satisfaction.satisfaction_with_review_text,
)
REGRESSION_JOBS = (
    order_value.order_value_forest,
    order_value.order_value_linear,
    order_value.order_value_tree,
)
IMPORTANCE_JOBS = {
    satisfaction.satisfaction_feature_importance: SATISFACTION_FEATURES,
    order_value.order_value_feature_importance: ORDER_VALUE_FEATURES,
}
EXPLANATION_JOBS = (
    request_scoring.explain_satisfaction_trees,
    request_scoring.explain_satisfaction_linear,
)
RATING_JOBS = (
    recommendations.recommendation_cards,
    recommendations.rating_model_holdout,
)


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    jobs = [
        *EXPLANATION_JOBS,
        *CLASSIFICATION_JOBS,
        *REGRESSION_JOBS,
        *IMPORTANCE_JOBS,
        *RATING_JOBS,
    ]
    return Results.of(spark, odd_dir, jobs)


@pytest.fixture(scope="module")
def orders(odd_dir):
    return query(odd_dir, ORDER_MASTER).to_pandas()


@pytest.mark.parametrize("job", [*CLASSIFICATION_JOBS, *REGRESSION_JOBS])
def test_each_eligible_order_has_one_finite_prediction(results, orders, job):
    eligible_orders = (
        orders.query("payment_value > 0") if job in REGRESSION_JOBS else orders
    )
    assert sorted(results[job].order_id) == sorted(eligible_orders.order_id)
    assert np.isfinite(results[job].select_dtypes("number")).all(axis=None)


@pytest.mark.parametrize(
    ("job", "exact"),
    [
        (satisfaction.satisfaction_logistic, logistic_chances),
        (satisfaction.satisfaction_naive_bayes, naive_bayes_chances),
    ],
)
def test_probabilities_match_exact_reference_model(results, orders, job, exact):
    scored = results[job].merge(orders)
    features = feature_matrix(scored, SATISFACTION_FEATURES, ~scored.is_test)
    np.testing.assert_allclose(
        scored.probability, exact(features, scored.label, ~scored.is_test), atol=0.005
    )


@pytest.mark.parametrize("job", IMPORTANCE_JOBS)
def test_feature_importance_preserves_unusual_feature_names(results, orders, job):
    feature_names = feature_matrix(
        orders, IMPORTANCE_JOBS[job], orders.order_id.notna()
    ).columns
    assert len(set(results[job].feature) & set(feature_names)) == 10


@pytest.mark.parametrize("job", EXPLANATION_JOBS)
def test_explains_each_accepted_request_once_and_treats_null_categories_as_unknown(
    results, job
):
    explanations = results[job]
    contributions = explanations.pivot(
        index="request_id", columns=explanations.columns[1], values="contribution"
    )
    assert list(contributions.index) == [1, 2, 3, 4]
    assert np.isfinite(contributions).all(axis=None)
    np.testing.assert_allclose(contributions.loc[2], contributions.loc[3])


def test_recommendation_cards_include_product_category_or_unknown(results, orders):
    cards = results[recommendations.recommendation_cards]
    rated_orders = orders.query("review_score > 0")
    assert cards.groupby(CUSTOMER)[PRODUCT].nunique().to_dict() == dict.fromkeys(
        rated_orders[CUSTOMER], 10
    )
    assert set(zip(cards[PRODUCT], cards.category)) <= set(
        zip(rated_orders[PRODUCT], rated_orders[CATEGORY])
    )
    assert "unknown" in set(cards.category)


def test_duplicate_customer_product_pairs_have_same_prediction(results, orders):
    by_pair = (
        results[recommendations.rating_model_holdout]
        .merge(orders)
        .groupby([CUSTOMER, PRODUCT])
    )
    assert by_pair.size().max() > 1
    assert (by_pair.predicted.nunique(dropna=False) == 1).all()
