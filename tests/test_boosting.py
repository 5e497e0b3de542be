"""Tests that histogram-based gradient boosting matches MLlib on synthetic data with noisy, feature-dependent labels."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillsight.functions.draws import uniform_draw
from tillsight.learning import learners, training
from tillsight.learning.explanations import boosted_tree_contributions
from tillsight.learning.training import TrainingData
from tillsight.learning.tuning import GridSearch, build_param_grid, validate
from tillsight.operators.features import FeatureSet

FEATURES = FeatureSet(["size", "balance", "count"], ["colour", "shop"])


def labelled(spark, row_count, shops=5):
    """Generate labelled training data.

    Covers continuous, zero-inflated signed and low-cardinality numeric features, plus categorical features with nulls.
    """
    features = {
        "size": uniform_draw("id", "size"),
        "balance": F.when(F.col("id") % 4 > 0, uniform_draw("id", "balance") - 0.4),
        "count": F.col("id") % 7,
        "colour": F.when(F.col("id") % 3 == 0, "red").when(
            F.col("id") % 3 == 1, "blue"
        ),
        "shop": F.least(
            F.floor(uniform_draw("id", "shop") * shops * 1.25), F.lit(shops)
        ),
    }
    indicators = [
        F.col("colour").eqNullSafe("red"),
        F.col("colour").isNull(),
        F.col("shop") == shops,
    ]
    numeric_effect = (
        F.col("size") / 4 + F.zeroifnull("balance") / 4 + F.col("count") / 30
    )
    probability = (
        numeric_effect + sum(indicator.cast("int") for indicator in indicators) / 5
    )
    label = (uniform_draw("id", "label") < probability).cast("int")
    return TrainingData.prepare(
        spark.range(row_count).withColumns(features).withColumn("label", label),
        "id",
        FEATURES,
    )


def force_mllib_training():
    return patch.object(training, "MIN_BINNED_ROWS", 10**12)


def force_histogram_training():
    return patch.object(training, "MIN_BINNED_ROWS", 0)


def scores(data, predictor):
    return (
        data.predictions(predictor)
        .select("id", "score")
        .toArrow()
        .sort_by("id")["score"]
        .to_numpy()
    )


@pytest.fixture(scope="module")
def large(spark):
    return labelled(spark, 260_000)


@pytest.fixture(scope="module")
def fits(large):
    """Fit a histogram-based model and an MLlib model, each with more trees than the checkpoint interval."""
    learner = learners.boosted_trees(trees=12, depth=4)
    with patch.object(
        GBTClassifier,
        "fit",
        side_effect=AssertionError("a pass over every feature of every row"),
    ):
        histogram_predictor = large.fit(learner)
    with force_mllib_training():
        return histogram_predictor, large.fit(learner)


def test_histogram_training_matches_mllib_on_large_data(large, fits):
    np.testing.assert_allclose(
        *[scores(large, predictor) for predictor in fits], atol=1e-10, rtol=0
    )
    np.testing.assert_allclose(
        *[predictor.model.featureImportances.toArray() for predictor in fits],
        atol=1e-10,
    )


def test_saved_model_feature_contributions_match_mllib(large, fits, tmp_path):
    model_dirs = [str(tmp_path / name) for name in ("ours", "theirs")]
    sample_df = large.rows.filter("id < 50")
    for predictor, model_dir in zip(fits, model_dirs):
        predictor.save(sample_df.sparkSession, model_dir)
    assert_same_rows(
        *[
            boosted_tree_contributions(
                sample_df, "id", path, FEATURES.columns
            ).toArrow()
            for path in model_dirs
        ]
    )


def test_supports_categorical_features_with_more_than_256_values(spark):
    data = labelled(spark, 9_000, shops=999)
    learner = learners.boosted_trees(trees=3, depth=2)
    with force_histogram_training():
        histogram_scores = scores(data, data.fit(learner))
    np.testing.assert_allclose(
        histogram_scores, scores(data, data.fit(learner)), atol=1e-10, rtol=0
    )


def test_does_not_split_pure_nodes_or_leak_cached_rdds(spark):
    df = spark.range(200).withColumns(
        {"label": F.col("id") % 2, "colour": (F.col("id") % 2).cast("string")}
    )
    data = TrainingData.prepare(df, "id", FeatureSet([], ["colour"]))
    get_cached_rdds = spark._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with force_histogram_training():
        predictor = data.fit(learners.boosted_trees(trees=2, depth=3))
    assert (
        predictor.model.totalNumNodes == 6 and set(get_cached_rdds()) <= cached_before
    )
    assert data.predictions(predictor).filter("prediction != label").isEmpty()


def test_grid_search_shares_data_passes_and_matches_auc_of_separate_fits(large):
    search = GridSearch(
        build_param_grid(trees=[2, 3], depths=[1, 2], step_sizes=[0.05, 0.1]), folds=2
    )
    with patch.object(
        RDD, "reduce", autospec=True, side_effect=RDD.reduce
    ) as reduce_spy:
        batched_aucs = validate(large, search).areas
    assert len(reduce_spy.call_args_list) == 2 * 3 * 2
    with force_mllib_training():
        assert batched_aucs == pytest.approx(validate(large, search).areas, abs=1e-10)
