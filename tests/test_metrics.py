"""Test evaluation metrics against brute-force calculations and MLlib's evaluators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from tests.support import pairwise_auc, collect_sorted_rows
from tillsight.operators import metrics
from tillsight.sources.literals import create_literal_df


@pytest.fixture(scope="module")
def scored():
    """Return classifier predictions in which about a third of the scores are tied and a tenth are missing."""
    rng = np.random.default_rng(3)
    labels = (rng.random(6000) < 0.7).astype(int)
    selector = rng.random(6000)
    scores = np.select(
        [selector < 0.1, selector < 0.43], [np.nan, 0.25], rng.normal(labels, 1.5)
    )
    return pd.DataFrame(
        {"label": labels, "score": scores, "prediction": (scores > 0).astype(int)}
    )


@pytest.fixture(scope="module")
def valued():
    rng = np.random.default_rng(4)
    predicted = rng.choice([20.0, 20.0, 55.0, 90.0, 300.0], 1000)
    actual = predicted * rng.lognormal(0, 0.3, 1000)
    return pd.DataFrame(
        {
            "id": range(1000),
            "actual": actual,
            "predicted": predicted,
            "residual": actual - predicted,
        }
    )


def test_exact_and_binned_auc_match_pairwise_auc(spark, scored):
    expected = pairwise_auc(scored.label, scored.score.fillna(-np.inf))
    score_with_nulls = F.when(~F.isnan("score") | (F.col("label") == 1), F.col("score"))
    df = spark.createDataFrame(scored).withColumn("score", score_with_nulls)
    class_counts = (scored.label.sum(), (1 - scored.label).sum())
    assert collect_sorted_rows(metrics.exact_auc(df)) == [
        (*class_counts, pytest.approx(expected, abs=1e-12))
    ]
    assert collect_sorted_rows(metrics.binned_auc(df)) == [
        (*class_counts, pytest.approx(expected, abs=0.001))
    ]


def test_auc_is_null_for_single_class(spark, scored):
    positives_df = spark.createDataFrame(scored).where("label = 1")
    assert metrics.exact_auc(positives_df).first().auc is None
    assert metrics.binned_auc(positives_df).first().auc is None


def test_weighted_metrics_match_mllib(spark, scored):
    df = spark.createDataFrame(scored)
    result = metrics.evaluate_classifier(df).first()
    mllib_df = df.withColumn("prediction", F.col("prediction").cast("double"))
    for name, mllib_name in zip(
        metrics.WEIGHTED_SCORES,
        ["accuracy", "weightedPrecision", "weightedRecall", "f1"],
    ):
        assert result[name] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(mllib_df)
        )


def test_precision_is_zero_without_positive_predictions(spark):
    predictions_df = create_literal_df(
        spark, [(1, 0), (0, 0)], "label int, prediction int"
    )
    scores = metrics.with_confusion_scores(
        metrics.confusion_matrix(predictions_df)
    ).first()
    assert (
        scores.positive_precision,
        scores.positive_f1,
        scores.weighted_precision,
    ) == (0, 0, 0.25)


def test_overfitted_model_is_flagged(spark):
    rows = [
        (False, 1, 0.9, 1),
        (False, 0, 0.1, 0),
        (True, 1, 0.9, 1),
        (True, 0, 0.8, 1),
    ]
    gaps_df = metrics.overfit_gaps(
        create_literal_df(
            spark, rows, "is_test boolean, label int, score double, prediction int"
        )
    )
    assert collect_sorted_rows(gaps_df) == [
        ("accuracy", 1.0, 0.5, 0.5, True),
        ("auc", 1.0, 1.0, 0.0, False),
    ]


def test_regression_metrics_match_mllib(spark, valued):
    df = spark.createDataFrame(valued)
    result = metrics.evaluate_regressor(df).first()
    for name in ("rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(
            labelCol="actual", predictionCol="predicted", metricName=name
        )
        assert result[name] == pytest.approx(evaluator.evaluate(df))


def test_calibration_splits_tied_predictions_into_equal_deciles(spark, valued):
    deciles = sorted(
        metrics.calibration(spark.createDataFrame(valued), "id", (0.8, 1.2)).collect()
    )
    sorted_pdf = valued.sort_values(["predicted", "id"])
    assert [(row.decile, row.rows) for row in deciles] == [
        (decile, 100) for decile in range(1, 11)
    ]
    for row in deciles:
        decile_pdf = sorted_pdf[100 * (row.decile - 1) : 100 * row.decile]
        ratios = decile_pdf.actual / decile_pdf.predicted
        assert row.mean_actual == pytest.approx(decile_pdf.actual.mean())
        assert row.pct_in_band == pytest.approx(100 * ratios.between(0.8, 1.2).mean())
        assert 0.94 <= ratios.between(row.lower_factor, row.upper_factor).mean() <= 0.97


def test_leaderboard_respects_metric_direction(spark):
    results_df = create_literal_df(
        spark,
        [("b", 0.5, 9.0), ("a", 0.5, 12.0)],
        "model string, r2 double, rmse double",
    )
    leaderboard_df = metrics.leaderboard(
        results_df, ["r2", "rmse"], lower_is_better=["rmse"]
    )
    assert collect_sorted_rows(
        leaderboard_df.where("is_best").select("metric", "model")
    ) == [("r2", "a"), ("rmse", "b")]
