"""Test that histogram-based random forests match MLlib on synthetic data with noisy, feature-dependent labels."""

import re
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tests.test_boosting import (
    FEATURES,
    force_mllib_training,
    force_histogram_training,
    labelled,
    scores,
)
from tillsight.functions.draws import uniform_draw
from tillsight.learning import forest_draws, learners
from tillsight.learning.binning import build_crosstab_indices, marginalise_crosstabs
from tillsight.learning.encoder import Encoder
from tillsight.learning.layout import TASKS_SETTING
from tillsight.learning.predictor import Predictor
from tillsight.learning.training import TrainingData
from tillsight.learning.tuning import (
    GridSearch,
    Setting,
    ValidationResult,
    build_param_grid,
    refit_best_with_others,
    validate,
)
from tillsight.operators.features import FeatureSet
from tillsight.plans.request_scoring import ORDER_VALUE_FORM, answer_order_value


def forbid_mllib_fit(learner):
    return patch.object(
        type(learner),
        "fit",
        side_effect=AssertionError("a visit per row, tree and level"),
    )


def priced(spark, row_count):
    """Build regression training data whose labels are skewed amounts rounded to cents, with many ties."""
    amount = F.round(F.exp(3 * F.col("size") + 2 * uniform_draw("id", "amount")), 2)
    df = labelled(spark, row_count).rows.drop("is_test")
    labels = F.when(F.col("label") == 1, amount).otherwise(19.9)
    return TrainingData.prepare(df.withColumn("label", labels), "id", FEATURES)


def assert_forest_matches_mllib(data, learner):
    with forbid_mllib_fit(learner):
        histogram_fit = data.fit(learner)
    with force_mllib_training():
        fits = histogram_fit, data.fit(learner)
    actual, expected = (
        re.findall(r"(?:If|Else|Predict).*", fit.model.toDebugString) for fit in fits
    )
    assert actual and actual == expected
    actual, expected = (data.predictions(fit).toArrow().sort_by("id") for fit in fits)
    assert actual.equals(expected)
    np.testing.assert_allclose(
        *[fit.model.featureImportances.toArray() for fit in fits], atol=1e-12, rtol=0
    )


def test_classifier_matches_mllib_on_large_multi_block_partition(spark):
    session = spark.newSession()
    session.conf.set(TASKS_SETTING, "1")
    assert_forest_matches_mllib(
        labelled(session, 330_000), learners.forest(trees=3, depth=3)
    )


def test_deep_trees_match_mllib_with_small_nodes_and_over_256_categories(spark):
    with force_histogram_training():
        assert_forest_matches_mllib(
            labelled(spark, 9_000, shops=300), learners.forest(trees=40, depth=8)
        )


def test_regression_forest_matches_mllib_with_tied_splits_and_pure_nodes(spark):
    with force_histogram_training():
        assert_forest_matches_mllib(
            priced(spark, 15_000), learners.regression_forest(trees=35, depth=8)
        )


def test_trees_stop_early_without_leaking_cached_rdds(spark):
    df = spark.range(200).withColumns(
        {"label": F.col("id") % 2, "colour": (F.col("id") % 2).cast("string")}
    )
    data = TrainingData.prepare(df, "id", FeatureSet([], ["colour"]))
    get_cached_rdds = spark._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with force_histogram_training():
        for learner in (
            learners.forest(trees=2, depth=4),
            learners.regression_forest(trees=2, depth=4),
        ):
            assert_forest_matches_mllib(data, learner)
    assert set(get_cached_rdds()) <= cached_before


def test_falls_back_to_mllib_for_large_histograms_or_unsupported_params(spark):
    data = labelled(spark, 9_000, shops=999)
    with force_histogram_training():
        assert data.can_bin(learners.forest(trees=50, depth=5))
        assert not data.can_bin(learners.forest(trees=300, depth=8))
        assert not data.can_bin(learners.forest(trees=2, depth=9))
        assert not data.can_bin(RandomForestClassifier(subsamplingRate=0.5))


def test_grid_search_aucs_match_separate_mllib_fits(spark):
    data = labelled(spark, 9_000)
    search = GridSearch(build_param_grid(trees=[3, 6], depths=[2, 4]), folds=2)
    with force_histogram_training(), forbid_mllib_fit(learners.forest()):
        histogram_aucs = validate(data, search).areas
    assert histogram_aucs == pytest.approx(
        validate(data, search).areas, abs=1e-12, rel=0
    )


@pytest.mark.parametrize(
    ("rows", "forest"),
    [(labelled, learners.forest), (priced, learners.regression_forest)],
)
def test_saved_forest_predictions_match_mllib(spark, tmp_path, rows, forest):
    data = rows(spark, 3_000)
    learner = forest(trees=5, depth=3)
    with force_histogram_training(), forbid_mllib_fit(learner):
        data.fit(learner).save(spark, str(tmp_path))
    fits = Predictor.load(spark, str(tmp_path)), data.fit(learner)
    actual, expected = (data.predictions(fit).toArrow().sort_by("id") for fit in fits)
    assert actual.equals(expected)


def test_bootstrap_counts_are_reused_across_folds_and_fits_until_more_are_needed(spark):
    data = labelled(spark, 6_000)
    with force_histogram_training(), patch.object(
        forest_draws, "resample_counts", wraps=forest_draws.resample_counts
    ) as resample_spy:
        validate(data, GridSearch(build_param_grid(trees=[3, 11], depths=[1]), folds=2))
        assert_forest_matches_mllib(data, learners.forest(trees=11, depth=2))
        assert resample_spy.call_count == 1
        assert_forest_matches_mllib(data, learners.forest(trees=23, depth=1))
        assert resample_spy.call_count == 2


def test_marginalised_crosstabs_match_per_column_histograms():
    bin_counts = [3, 32, 5, 300, 2]
    rng = np.random.default_rng(0)
    bins = np.array(
        [rng.integers(num_bins, size=2_000) for num_bins in bin_counts], np.uint16
    )
    shapes, cell_indices = build_crosstab_indices(bin_counts, bins, max_cells=600)
    assert shapes == [[3, 32, 5], [300, 2]]
    crosstabs = [
        np.bincount(indices, minlength=np.prod(shape))
        for indices, shape in zip(cell_indices, shapes)
    ]
    histograms = [
        np.bincount(indices, minlength=num_bins)
        for indices, num_bins in zip(bins, bin_counts)
    ]
    assert marginalise_crosstabs(shapes, crosstabs).tolist() == [
        np.concatenate(histograms).tolist()
    ]


@pytest.mark.parametrize(
    ("best", "baseline"),
    [(Setting(4, 1), Setting(4, 2)), (Setting(2, 1, 0.05), Setting(3, 2, 0.1))],
)
def test_best_and_baseline_share_training_passes_and_match_separate_fits(
    spark, best, baseline
):
    data = labelled(spark, 3_000)
    with force_histogram_training(), patch.object(
        data, "fit_binned", wraps=data.fit_binned
    ) as fit_binned_spy:
        joint_fits = refit_best_with_others(
            data, ValidationResult({best: 0.7}, seconds=0.0), baseline.learner()
        )
    assert fit_binned_spy.call_count == 1
    for fit, setting in zip(joint_fits, (best, baseline), strict=True):
        np.testing.assert_allclose(
            scores(data, fit),
            scores(data, data.fit(setting.learner())),
            atol=1e-12,
            rtol=0,
        )


@pytest.mark.parametrize(
    ("rows", "forest"),
    [(labelled, learners.forest), (priced, learners.regression_forest)],
)
def test_loaded_forest_batch_scoring_matches_mllib_on_edge_cases(
    spark, tmp_path, rows, forest
):
    data = rows(spark, 3_000)
    with force_histogram_training():
        data.fit(forest(trees=6, depth=4)).save(spark, str(tmp_path))
    predictor = Predictor.load(spark, str(tmp_path))
    sizes = [None, np.nan, np.inf, -np.inf, *predictor.scorer.binning.thresholds[-1]]
    size = F.get(F.lit(sizes), (F.col("id") % len(sizes)).cast("int"))
    edge_case_df = data.rows.withColumns({"size": size, "shop": F.col("shop") * 2})
    with patch.object(
        type(predictor.model),
        "transform",
        side_effect=AssertionError("a walk per row and tree"),
    ):
        actual_df = predictor.predict(edge_case_df).select(
            "id", "score" if rows is labelled else "predicted"
        )
    expected_df = (
        replace(predictor, scorer=None).predict(edge_case_df).select(*actual_df.columns)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_regression_forest_matches_mllib_on_mixed_sign_labels_without_feature_vectors(
    spark,
):
    df = priced(spark, 3_000).rows.drop("is_test")
    data = TrainingData.prepare(
        df.withColumn("label", F.col("label") - 25), "id", FEATURES
    )
    with force_histogram_training():
        assert_forest_matches_mllib(data, learners.regression_forest(trees=21, depth=4))
        with patch.object(
            Encoder, "encode", side_effect=AssertionError("a vector per row")
        ):
            predictions_df = data.predictions(
                data.fit(learners.regression_forest(trees=2, depth=1))
            )
    assert predictions_df.filter(F.col("residual").isNotNull()).count() == 3_000


def test_loaded_forest_batch_scoring_matches_mllib_on_order_value_requests(
    spark, tmp_path
):
    form = replace(
        ORDER_VALUE_FORM,
        models={"forest": lambda: learners.regression_forest(trees=4, depth=3)},
    )
    fields = {
        name: F.round(1.1 * high * uniform_draw("id", name))
        for name, (_, high) in form.limits.items()
    }
    fields |= {
        name: (F.col("id") % (3 + i)).cast("string")
        for i, name in enumerate(form.categories)
    }
    df = spark.range(300).withColumns(
        fields | dict.fromkeys(["order_id", "request_id"], F.col("id"))
    )
    with force_histogram_training():
        form.train(
            df.withColumn("label", F.col("item_count") + 9.9 * (1 + F.col("id") % 3)),
            "forest",
            str(tmp_path),
        )
    predictor = Predictor.load(spark, str(tmp_path))
    requests_df = df.union(df)
    with patch.object(
        type(predictor.model),
        "transform",
        side_effect=AssertionError("a walk per row and tree"),
    ):
        responses = sorted(answer_order_value(requests_df, predictor).collect())
    assert len(responses) == 300 and {response.accepted for response in responses} == {
        True,
        False,
    }
    assert responses == sorted(
        answer_order_value(requests_df, replace(predictor, scorer=None)).collect()
    )
