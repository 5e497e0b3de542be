"""Tests that the recommender's factors solve the least squares problem and its top-N results are exact."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.support import Results, assert_same_rows, query
from tillsight.learning import factorization
from tillsight.learning.recommender import Recommender
from tillsight.operators.inner_product import top_inner_products
from tillsight.plans import recommendations
from tillsight.plans.recommendations_sql import PRODUCT_RATINGS
from tillsight.plans.uploads_sql import UPLOADED_CUSTOMER_VALIDATION
from tillsight.sources.schemas import CUSTOMER, PRODUCT
from tillsight.sources.workspace import materialize

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("recommendations")


@pytest.fixture(scope="module")
def results(spark, sample_dir, output_dir):
    jobs = {
        "products": partial(
            recommendations.product_recommendations, output_dir=output_dir
        ),
        "cards": partial(recommendations.recommendation_cards, output_dir=output_dir),
        "audiences": recommendations.product_audiences,
        "answers": recommendations.answer_recommendation_requests,
        "holdout": recommendations.rating_model_holdout,
    }
    return Results(
        {name: partial(job, spark, sample_dir) for name, job in jobs.items()}
    )


@pytest.fixture(scope="module")
def ratings(sample_dir):
    return query(sample_dir, PRODUCT_RATINGS).to_pandas()


@pytest.fixture(scope="module")
def model_dir(results, output_dir):
    """Return the directory of the model saved by the recommendation job."""
    return str(output_dir / recommendations.MODEL_FOLDER)


@pytest.fixture(scope="module")
def all_scores(spark, model_dir):
    """Return the saved model's predicted rating for every customer-product pair."""
    model = Recommender.load(spark, model_dir)
    return factors(model.customers, CUSTOMER) @ factors(model.products, PRODUCT).T


def factors(factors_df, key):
    pandas_df = factors_df.toPandas()
    return pd.DataFrame(
        np.stack(pandas_df.factors).astype(float), pandas_df[key]
    ).sort_index()


def root_mean_square(errors):
    return np.sqrt((errors**2).mean())


@pytest.mark.parametrize("name", ["products", "audiences"])
def test_recommendations_match_brute_force_top_n_and_fit_ratings(
    results, ratings, all_scores, name
):
    scores, top_n = (
        (all_scores.round(4), 10) if name == "products" else (all_scores.T.round(4), 5)
    )
    query_key = scores.index.name
    candidate_key = scores.columns.name
    ranked_df = results[name].pivot(index=query_key, columns="rank")
    top_indices = np.argsort(-scores.to_numpy(), axis=1, kind="stable")[:, :top_n]
    assert list(ranked_df.index) == list(scores.index)
    assert (
        ranked_df[candidate_key].to_numpy() == scores.columns.to_numpy()[top_indices]
    ).all()
    np.testing.assert_allclose(
        ranked_df.score, np.take_along_axis(scores.to_numpy(), top_indices, axis=1)
    )

    assert (
        ranked_df.score[1] >= ratings.groupby(query_key).rating.mean() - 1
    ).mean() >= 0.95
    rated_df = results[name].merge(ratings)
    assert root_mean_square(rated_df.score - rated_df.rating) <= 1


def test_small_tile_size_does_not_change_recommendations(spark, results, model_dir):
    model = Recommender.load(spark, model_dir)
    tiled_df = top_inner_products(
        model.customers, CUSTOMER, model.products, PRODUCT, 10, 4, tile_rows=500
    )
    assert_same_rows(tiled_df.toArrow(), results.table("products"))


def test_returns_all_requested_ids_with_empty_lists_for_unknown_customers(
    results, ratings, sample_dir
):
    ids_sql = f"SELECT {CUSTOMER} FROM shop_customers UNION SELECT {CUSTOMER} FROM ({UPLOADED_CUSTOMER_VALIDATION})"
    expected = dict.fromkeys(
        query(sample_dir, ids_sql).drop_null()[CUSTOMER].to_pylist(), (False, [], [])
    )
    for customer_id, customer_recs in (
        results["products"].sort_values("rank").groupby(CUSTOMER)
    ):
        expected[customer_id] = (
            True,
            list(customer_recs[PRODUCT]),
            list(customer_recs.score),
        )
    responses = [tuple(row.values()) for row in results.table("answers").to_pylist()]
    assert sorted(responses) == sorted(
        (customer_id, *response) for customer_id, response in expected.items()
    )
    num_known = ratings[CUSTOMER].nunique()
    assert (
        f"{len(expected) - num_known} of {len(expected)} requested customers have no ratings"
        in results.reports
    )
    assert (
        f"Ratings: {len(ratings)}; customers: {num_known}; products: {ratings[PRODUCT].nunique()}"
        in results.reports
    )


def test_cards_default_to_top_100_customers_by_rating_count(
    spark, results, ratings, all_scores, output_dir
):
    cards = results["cards"].sort_values([CUSTOMER, "rank"])
    top_ids = sorted(
        ratings.groupby(CUSTOMER)
        .size()
        .sort_values(ascending=False, kind="stable")
        .index[:100]
    )
    assert list(cards[CUSTOMER]) == list(np.repeat(top_ids, 10))
    top_scores = -np.sort(-all_scores.loc[top_ids].to_numpy())[:, :10].ravel()
    np.testing.assert_allclose(cards.predicted_rating, top_scores.round(3))
    np.testing.assert_allclose(cards.score_pct, (top_scores * 20).round(1))
    assert (
        cards.band
        == np.select(
            [cards.score_pct >= 80, cards.score_pct >= 65], ["high", "medium"], "low"
        )
    ).all()
    assert (
        top_scores[::10] >= ratings.groupby(CUSTOMER).rating.mean()[top_ids] - 1
    ).mean() >= 0.9
    assert cards.category.notna().all()
    assert (
        spark.read.csv(
            str(output_dir / recommendations.CARDS_FILE), header=True
        ).count()
        == 1000
    )


def test_cards_for_requested_customers_use_saved_model(
    spark, sample_dir, ratings, model_dir, reports
):
    known_id = ratings[CUSTOMER][0]
    get_cards = partial(
        recommendations.recommendation_cards, spark, sample_dir, model_dir=model_dir
    )
    assert [
        row[CUSTOMER]
        for row in get_cards(
            customers=[known_id, known_id, "stranger"], count=5
        ).collect()
    ] == [known_id] * 5
    assert "1 of 2 requested customers have no ratings" in reports.text
    with pytest.raises(ValueError, match="5 to 20"):
        get_cards(count=21)


def test_holdout_predictions_are_null_only_for_cold_start_rows(results, ratings):
    scored_df = results["holdout"].merge(ratings)
    assert len(scored_df) == len(results["holdout"]) == len(ratings)
    train_df = scored_df.query("not is_test")
    errors = scored_df.rating - scored_df.predicted
    is_known = scored_df[CUSTOMER].isin(train_df[CUSTOMER]) & scored_df[PRODUCT].isin(
        train_df[PRODUCT]
    )
    assert (scored_df.predicted.notna() == is_known).all()
    assert root_mean_square(errors[~scored_df.is_test]) <= 0.7
    np.testing.assert_allclose(
        scored_df.test_rmse, root_mean_square(errors[scored_df.is_test])
    )
    assert scored_df.test_rmse[0] <= 2.6


def test_customer_factors_match_ridge_solution_regardless_of_partitioning(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(factorization, "RATINGS_PER_PART", 4)
    monkeypatch.setattr(factorization, "_RATINGS_PER_BLOCK", 50)
    ratings_df = materialize(recommendations.product_ratings(spark, odd_dir))
    model = Recommender.fit(ratings_df)
    customer_factors = factors(model.customers, CUSTOMER)
    product_factors = factors(model.products, PRODUCT)
    for customer_id, group_df in ratings_df.toPandas().groupby(CUSTOMER):
        features = product_factors.loc[group_df[PRODUCT]].to_numpy()
        expected = np.linalg.solve(
            features.T @ features + 0.1 * len(group_df) * np.eye(20),
            features.T @ group_df.rating,
        )
        np.testing.assert_allclose(
            customer_factors.loc[customer_id], expected, atol=1e-4
        )


def test_empty_ratings_return_no_recommendations(spark, empty_dir):
    assert recommendations.product_recommendations(spark, empty_dir).isEmpty()
