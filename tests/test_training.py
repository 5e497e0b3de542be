"""Tests for encoding, training, persistence and tuning, on synthetic data with a label derived from the features."""

import time

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import assert_same_rows, pairwise_auc
from tillsight.functions.draws import uniform_draw
from tillsight.learning import learners
from tillsight.learning.encoder import MAX_FEATURES, Encoder
from tillsight.learning.layout import (
    TASKS_SETTING,
    make_fit_semaphore,
    repartition_deterministically,
    light_task_count,
    tree_task_count,
)
from tillsight.learning.predictor import Predictor
from tillsight.learning.training import TrainingData
from tillsight.learning.tuning import (
    GridSearch,
    Setting,
    ValidationResult,
    build_param_grid,
    refit_best,
    validate,
)
from tillsight.operators.features import FeatureSet
from tillsight.operators.sampling import fold_number, with_test_flag
from tillsight.sources.literals import create_literal_df

FEATURES = FeatureSet(["size", "constant"], ["colour"])


@pytest.fixture(scope="module")
def rows(spark):
    """Build synthetic data where the label is 1 for large red rows and small non-red rows."""
    colour = F.when(F.col("id") % 3 == 0, "red").when(F.col("id") % 3 == 1, "blue")
    features = {
        "size": uniform_draw("id", "size"),
        "constant": F.lit(7),
        "colour": colour,
    }
    label = (F.col("size") > 0.3) == F.col("colour").eqNullSafe("red")
    return (
        spark.range(7000).withColumns(features).withColumn("label", label.cast("int"))
    )


@pytest.fixture(scope="module")
def data(rows):
    return TrainingData.prepare(rows, "id", FEATURES)


def test_encoder_drops_constants_and_handles_unseen_or_missing_values(spark, data):
    assert data.encoder.names == ["size", "colour=blue", "colour=red", "colour=unknown"]
    new_rows = [(0.5, 1, "red"), (None, None, "RED"), (float("nan"), 7, None)]
    encoded = data.encoder.encode(
        create_literal_df(spark, new_rows, "size double, constant int, colour string")
    ).collect()
    assert [list(row.features.toArray()) for row in encoded] == [
        [0.5, 0, 1, 0],
        [0, 0, 0, 0],
        [0, 0, 0, 1],
    ]


def test_paired_and_one_hot_encodings_give_same_boosted_tree_predictions(spark, data):
    paired_model = data.fit(learners.boosted_trees(trees=3, depth=2))
    assert paired_model.encoder.names == [
        "size",
        "colour=blue or colour=red",
        "colour=unknown",
    ]
    new_df = create_literal_df(
        spark,
        [(0.5, name) for name in ("blue", "red", None, "new")],
        "size double, colour string",
    )
    vectors = [
        list(row.features.toArray())
        for row in paired_model.encoder.encode(new_df).collect()
    ]
    assert vectors == [[0.5, -1, 0], [0.5, 1, 0], [0.5, 0, -1], [0.5, 0, 0]]

    train_df = repartition_deterministically(
        data.encoder.encode(data.training_rows),
        "id",
        tree_task_count(spark, data.training_count),
    )
    one_hot_model = Predictor(
        data.encoder, learners.boosted_trees(trees=3, depth=2).fit(train_df), 0.0
    )
    assert_same_rows(
        data.predictions(paired_model).toArrow(),
        data.predictions(one_hot_model).toArrow(),
    )


def test_fit_is_independent_of_test_set_and_row_order(rows, data):
    corrupted_columns = {
        "size": F.lit(99.0),
        "colour": F.lit("leaked"),
        "label": 1 - F.col("label"),
    }
    corrupted_df = with_test_flag(rows, "id").withColumns(
        {
            name: F.when(F.col("is_test"), value).otherwise(F.col(name))
            for name, value in corrupted_columns.items()
        }
    )
    corrupted_data = TrainingData.prepare(
        corrupted_df.repartition(5).drop("is_test"), "id", FEATURES
    )
    assert corrupted_data.encoder == data.encoder
    predictors = [
        dataset.fit(learners.forest(trees=5, depth=3))
        for dataset in (data, corrupted_data)
    ]
    assert_same_rows(
        *[data.predictions(predictor).toArrow() for predictor in predictors]
    )


def test_model_learns_feature_derived_label_but_not_random_label(rows, data):
    noise_data = TrainingData.prepare(
        rows.withColumn("label", F.round(uniform_draw("id", "noise"))), "id", FEATURES
    )
    for dataset, min_auc, max_auc in ((data, 0.99, 1), (noise_data, 0.44, 0.56)):
        predictions = dataset.test_predictions(
            {"forest": dataset.fit(learners.forest(trees=10, depth=5))}
        ).toPandas()
        assert len(predictions) == dataset.test_count
        assert min_auc <= pairwise_auc(predictions.label, predictions.score) <= max_auc


def test_predictor_save_load_round_trip_after_observation(spark, data, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    fitted = data.fit(learners.logistic())
    fitted.save(spark, str(tmp_path))
    loaded = Predictor.load(spark, str(tmp_path))
    assert_same_rows(
        data.predictions(loaded).toArrow(), data.predictions(fitted).toArrow()
    )


def test_grid_search_scores_and_best_model_match_independent_fits(data):
    validation = validate(
        data,
        GridSearch(
            build_param_grid(trees=[2, 5], depths=[2]), folds=4, cross_validate=False
        ),
    )
    is_held_out = fold_number("id", 4) == 0
    for setting, auc in validation.areas.items():
        scored_df = data.predictions(
            data.fit(setting.learner(), ~is_held_out, one_of_many=True)
        )
        held_out = scored_df.where(is_held_out & ~F.col("is_test")).toPandas()
        assert auc == pytest.approx(pairwise_auc(held_out.label, held_out.score))
    best_model = refit_best(data, validation)
    reference_model = data.fit(validation.best.learner())
    assert_same_rows(
        data.predictions(best_model).toArrow(),
        data.predictions(reference_model).toArrow(),
    )


def test_timed_fits_do_not_overlap(data):
    start_time = time.perf_counter()
    predictors = data.fit_all(
        {name: learners.forest(trees=3, depth=3) for name in "abc"}
    )
    assert (
        sum(predictor.seconds for predictor in predictors.values())
        <= time.perf_counter() - start_time
    )


def test_validation_selects_sufficient_tree_depth(data):
    validation = validate(
        data,
        GridSearch(
            build_param_grid(trees=[1, 2], depths=[1, 2], step_sizes=[0.1]), folds=2
        ),
    )
    assert len(validation.areas) == 4
    assert validation.best.depth == 2 and validation.areas[validation.best] > 0.97


def test_auc_tie_selects_smallest_hyperparameters():
    auc_by_setting = dict.fromkeys(
        build_param_grid(trees=[50, 30], depths=[5, 4], step_sizes=[0.1, 0.05]), 0.7
    )
    assert ValidationResult(auc_by_setting, 0.0).best == Setting(30, 4, 0.05)


def test_rejects_constant_label_or_all_constant_features(rows):
    with pytest.raises(ValueError, match="label doesn't vary"):
        TrainingData.prepare(rows.where("label = 1"), "id", FEATURES)
    with pytest.raises(ValueError, match="no feature varies"):
        TrainingData.prepare(rows, "id", FeatureSet(["constant"]))


def test_encoder_rejects_high_cardinality_categorical_column(spark):
    with pytest.raises(ValueError, match="too many for categories"):
        Encoder.fit(
            spark.range(MAX_FEATURES + 1), FeatureSet([], ["id"]), MAX_FEATURES + 1
        )


def test_large_inputs_scale_task_count_and_disable_concurrent_fits(spark):
    assert tree_task_count(spark, 0) == light_task_count(spark, 10) == 1
    assert tree_task_count(spark, 10**10) == light_task_count(spark, 10**10) == 50_000
    semaphore = make_fit_semaphore(spark, 10**10)
    assert semaphore.acquire(blocking=False) and not semaphore.acquire(blocking=False)


def test_session_config_overrides_task_count(spark):
    session = spark.newSession()
    session.conf.set(TASKS_SETTING, "300")
    assert tree_task_count(session, 10) == light_task_count(session, 10) == 300
