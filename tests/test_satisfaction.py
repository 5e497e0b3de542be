"""Tests for the satisfaction classifiers, using exact solutions where available and holdout metrics otherwise."""

import re
from functools import partial

import numpy as np
import pytest

from tests.support import (
    Results,
    feature_matrix,
    logistic_chances,
    naive_bayes_chances,
    pairwise_auc,
    query,
)
from tillsight.plans import satisfaction, satisfaction_search
from tillsight.plans.master_sql import ORDER_MASTER
from tillsight.plans.order_features import SATISFACTION_FEATURES
from tillsight.plans.review_text_sql import REVIEW_TOKENS
from tillsight.sources.text_files import read_csv

pytestmark = pytest.mark.slow

SCORING_JOBS = {
    "boosted_trees": satisfaction.satisfaction_boosted_trees,
    "forest": satisfaction.satisfaction_forest,
    "linear_svm": satisfaction.satisfaction_linear_svm,
    "logistic": satisfaction.satisfaction_logistic,
    "naive_bayes": satisfaction.satisfaction_naive_bayes,
}


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("satisfaction")


@pytest.fixture(scope="module")
def results(spark, sample_dir, output_dir):
    jobs = {
        "gains": satisfaction_search.tuned_against_baseline,
        "full_search": satisfaction_search.tune_boosting_cross_validation,
        "tuning": satisfaction_search.satisfaction_tuning,
        "comparison": partial(
            satisfaction.satisfaction_model_comparison, output_dir=output_dir
        ),
        "overfit": satisfaction.satisfaction_overfit_check,
        **SCORING_JOBS,
        "text": satisfaction.satisfaction_with_review_text,
        "selection": satisfaction.satisfaction_selection_check,
        "importance": satisfaction.satisfaction_feature_importance,
    }
    return Results(
        {name: partial(job, spark, sample_dir) for name, job in jobs.items()}
    )


@pytest.fixture(scope="module")
def orders(sample_dir):
    return query(sample_dir, ORDER_MASTER).to_pandas()


def held_out_auc(scored_df):
    test_df = scored_df[scored_df.is_test]
    return pairwise_auc(
        test_df.label, test_df.margin if "margin" in test_df else test_df.probability
    )


@pytest.mark.parametrize("model", [*SCORING_JOBS, "text"])
def test_scores_all_orders_with_holdout_auc_above_chance(results, orders, model):
    scored_df = results[model]
    assert (
        len(scored_df)
        == len(scored_df.merge(orders, on=["order_id", "label"]))
        == len(orders)
    )
    assert (
        scored_df.prediction
        == (
            scored_df.margin > 0
            if "margin" in scored_df
            else scored_df.probability > 0.5
        )
    ).all()
    assert 0.6 < held_out_auc(scored_df) < 0.9


@pytest.mark.parametrize(
    ("model", "exact", "tolerance"),
    [
        ("logistic", logistic_chances, 0.005),
        ("naive_bayes", naive_bayes_chances, 0.001),
    ],
)
def test_probabilities_match_reference_model_fit_on_training_set(
    results, orders, model, exact, tolerance
):
    scored_df = results[model].merge(orders)
    features = feature_matrix(scored_df, SATISFACTION_FEATURES, ~scored_df.is_test)
    np.testing.assert_allclose(
        scored_df.probability,
        exact(features, scored_df.label, ~scored_df.is_test),
        atol=tolerance,
    )


def test_each_model_fits_its_training_objective(results):
    svm, forest, boosted = (
        results[name].query("not is_test")
        for name in ("linear_svm", "forest", "boosted_trees")
    )
    positive_rate = svm.label.mean()
    assert np.maximum(0, 1 - (2 * svm.label - 1) * svm.margin).mean() <= 2.1 * min(
        positive_rate, 1 - positive_rate
    )
    assert forest.probability.mean() == pytest.approx(positive_rate, abs=0.02)
    log_loss = -np.log(
        np.where(boosted.label == 1, boosted.probability, 1 - boosted.probability)
    ).mean()
    assert log_loss < -positive_rate * np.log(positive_rate) - (
        1 - positive_rate
    ) * np.log(1 - positive_rate)


def test_reviewed_only_excludes_orders_without_valid_review(spark, sample_dir, orders):
    data = satisfaction.prepare_satisfaction_data(spark, sample_dir, reviewed_only=True)
    assert data.total_count == (orders.review_score > 0).sum() < len(orders)


def test_text_model_meets_higher_auc_threshold_on_orders_with_comments(
    results, sample_dir
):
    scored_df = results["text"].merge(query(sample_dir, REVIEW_TOKENS).to_pandas())
    assert (scored_df.has_comment == (scored_df.tokens.map(len) > 0)).all()
    assert held_out_auc(scored_df) >= 0.62
    assert held_out_auc(scored_df[scored_df.has_comment]) >= 0.7


def test_feature_selection_is_compared_with_full_logistic_model(results):
    variants = results["selection"].set_index("model")
    assert (
        variants.feature_count["all_features"]
        > variants.feature_count["selected_features"]
        == 40
    )
    assert variants.auc["all_features"] == pytest.approx(
        held_out_auc(results["logistic"]), abs=1e-4
    )
    assert 0.6 < variants.auc["selected_features"] != variants.auc["all_features"]


def test_feature_importance_returns_ranked_feature_names(results):
    top_features = results["importance"].sort_values("rank")
    assert list(top_features["rank"]) == list(range(1, 11))
    assert (
        top_features.importance.is_monotonic_decreasing
        and 0 < top_features.importance.sum() <= 1
    )
    assert {"item_count", "total_freight"} <= set(top_features.feature)


def test_overfit_check_evaluates_boosted_trees_on_train_and_test_sets(results):
    scored_df = results["boosted_trees"]
    metrics = results["overfit"].set_index("metric")
    for column, split_df in (
        ("train_value", scored_df[~scored_df.is_test]),
        ("test_value", scored_df[scored_df.is_test]),
    ):
        assert metrics[column]["accuracy"] == pytest.approx(
            (split_df.label == split_df.prediction).mean(), abs=0.002
        )
        assert metrics[column]["auc"] == pytest.approx(
            pairwise_auc(split_df.label, split_df.probability), abs=0.002
        )
    assert metrics.test_value.between(0.6, 0.9).all() and (metrics.gap >= -0.05).all()


def test_comparison_matches_individual_models_and_is_exported(
    spark, results, output_dir
):
    comparison = results["comparison"].set_index("model").sort_index()
    assert list(comparison.index) == list(SCORING_JOBS)
    assert list(comparison.index[comparison.is_best]) == [
        comparison.weighted_f1.idxmax()
    ]
    for model, row in comparison.iterrows():
        test_df = results[model].query("is_test")
        assert (row.tn + row.fp, row.fn + row.tp) == (
            (test_df.label == 0).sum(),
            (test_df.label == 1).sum(),
        )
        assert row.auc == pytest.approx(held_out_auc(test_df), abs=0.002)

    path = str(output_dir / satisfaction.RESULTS_FILE)
    exported_df = (
        read_csv(spark, path, satisfaction.RESULTS_SCHEMA).toPandas().set_index("model")
    )
    assert exported_df.f1.to_dict() == comparison.weighted_f1.to_dict()
    assert (exported_df.train_time > 0).all()


def assert_single_best_setting(trials):
    best_index = trials.sort_values(
        ["trees", "depth", "step_size"]
    ).validation_auc.idxmax()
    assert (
        list(trials.index[trials.is_best])
        == list(trials.test_auc.dropna().index)
        == [best_index]
    )
    assert trials.validation_auc.is_unique


def test_tuning_compares_best_hyperparameters_with_baseline(results):
    tuning = results["tuning"]
    assert (
        tuning[["validation_auc", "test_auc", "baseline_auc"]]
        .stack()
        .between(0.57, 0.9)
        .all()
    )
    assert tuning.model.value_counts().to_dict() == {"forest": 4, "boosted_trees": 4}
    for model, trials in tuning.groupby("model"):
        assert_single_best_setting(trials)
        assert list(trials.baseline_auc) == pytest.approx(
            [held_out_auc(results[model])] * 4, abs=0.002
        )


def test_full_grid_search_evaluates_eight_boosting_configurations(results):
    trials = results["full_search"]
    assert len(trials.drop_duplicates(["trees", "depth", "step_size"])) == 8
    assert trials[["validation_auc", "test_auc"]].stack().between(0.6, 0.9).all()
    assert_single_best_setting(trials)


def test_tuning_summary_includes_tuned_and_baseline_metrics(results):
    gains = results["gains"].set_index(["model", "stage"])
    comparison = results["comparison"].set_index("model")
    assert dict(zip(gains.index, zip(gains.method, gains.settings_tried))) == {
        ("forest", "baseline"): ("none", 1),
        ("forest", "tuned"): ("cross_validation", 4),
        ("boosted_trees", "baseline"): ("none", 1),
        ("boosted_trees", "tuned"): ("validation_split", 4),
    }
    assert (gains.tn + gains.fp).nunique() == 1 and (gains.train_time > 0).all()
    for best in results["tuning"].query("is_best").itertuples():
        tuned = gains.loc[best.model, "tuned"]
        baseline = gains.loc[best.model, "baseline"]
        assert (tuned.trees, tuned.depth, tuned.auc) == pytest.approx(
            (best.trees, best.depth, best.test_auc)
        )
        assert list(baseline["tn":"auc"]) == pytest.approx(
            list(comparison.loc[best.model, "tn":"auc"])
        )


def test_jobs_report_metrics(results):
    test_df = results["boosted_trees"].query("is_test")
    tn, fp, fn, tp = np.bincount(2 * test_df.label + test_df.prediction)
    assert (
        f"Confusion matrix of the test rows:\n  tn={tn}, fp={fp}, fn={fn}, tp={tp}"
        in results.reports
    )
    assert (
        f"label=1, label_count={test_df.label.sum()}, label_pct={100 * test_df.label.mean():.4f}"
        in results.reports
    )
    for model, method in (
        ("forest", "cross_validation"),
        ("boosted_trees", "validation_split"),
    ):
        assert re.search(
            rf"Tuned {model} by {method}: 4 settings, [\d.]+ s", results.reports
        )
        for name in (model, f"{model}_tuned"):
            assert re.search(
                rf"model={name}, .*accuracy=0.*precision=0.*recall=0.*f1=0",
                results.reports,
            )
    assert results.reports.count("model=boosted_trees_tuned,") == 2
