"""Predict whether an order gets a satisfied review. All jobs use the same deterministic 80/20 train/test split."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently
from tillsight.learning import learners
from tillsight.learning.predictor import Predictor, training_seconds
from tillsight.learning.training import TrainingData
from tillsight.operators.chi_square import chi_square_tests, select_most_significant
from tillsight.operators.metrics import (
    evaluate_classifier,
    confusion_matrix,
    overfit_gaps,
    aliased_weighted_scores,
)
from tillsight.operators.ranking import with_best_flag
from tillsight.operators.tfidf import fit_vocabulary, count_terms
from tillsight.plans.master import load_master_orders
from tillsight.plans.order_features import (
    SATISFACTION_FEATURES,
    NUM_SELECTED_FEATURES,
    report_label_balance,
)
from tillsight.plans.review_text import with_tokens
from tillsight.reporting import log_summary
from tillsight.sources.files import join_path
from tillsight.sources.schemas import COMMENT
from tillsight.sources.text_files import write_csv
from tillsight.sources.workspace import checkpoint_df, resolve_output_folder

RESULTS_FILE = "clf_results.csv"
RESULTS_SCHEMA = "model string, accuracy double, precision double, recall double, f1 double, auc double, train_time double"


def prepare_satisfaction_data(
    spark: SparkSession, data_dir: str, reviewed_only: bool = False
) -> TrainingData:
    """Split and encode the master orders.

    Orders without a valid review count as unsatisfied, unless ``reviewed_only`` excludes them.
    """
    orders = load_master_orders(
        spark,
        data_dir,
        "order_id",
        "review_score",
        "label",
        *SATISFACTION_FEATURES.columns
    )
    if reviewed_only:
        orders = orders.filter(F.col("review_score") > 0)
    return TrainingData.prepare(
        orders.drop("review_score"), "order_id", SATISFACTION_FEATURES
    )


def evaluate_on_test_set(
    data: TrainingData, predictors: Mapping[str, Predictor]
) -> DataFrame:
    """Return one row per model with its confusion matrix, weighted metrics and ROC AUC on the test set."""
    return checkpoint_df(
        evaluate_classifier(data.test_predictions(predictors), ["model"])
    )


def write_results(
    metrics_df: DataFrame, predictors: Mapping[str, Predictor], results_dir: str
) -> None:
    """Write the :func:`evaluate_on_test_set` metrics and training times in the dashboard's CSV format."""
    results = metrics_df.select(
        "model",
        *aliased_weighted_scores(),
        "auc",
        training_seconds(predictors).alias("train_time")
    )
    write_csv(
        results.coalesce(1).sortWithinPartitions("model"),
        join_path(results_dir, RESULTS_FILE),
    )


def satisfaction_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order with regularised logistic regression."""
    return _score_orders(
        prepare_satisfaction_data(spark, data_dir), learners.logistic()
    )


def satisfaction_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order with a random forest."""
    return _score_orders(prepare_satisfaction_data(spark, data_dir), learners.forest())


def satisfaction_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order with multinomial naive Bayes, using min-max scaling fitted on the training set."""
    return _score_orders(
        prepare_satisfaction_data(spark, data_dir), learners.naive_bayes()
    )


def satisfaction_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order with a linear support vector machine, which gives a margin rather than a probability."""
    return _score_orders(
        prepare_satisfaction_data(spark, data_dir),
        learners.linear_svm(),
        score_name="margin",
    )


def satisfaction_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order with gradient-boosted trees and log the confusion matrix for the test set."""
    predictions = checkpoint_df(
        _score_orders(
            prepare_satisfaction_data(spark, data_dir), learners.boosted_trees()
        )
    )
    log_summary(
        "Confusion matrix of the test rows",
        confusion_matrix(predictions.filter("is_test")),
    )
    return predictions


def satisfaction_with_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order with logistic regression on its features and the TF-IDF weights of its comment."""
    orders = with_tokens(
        load_master_orders(
            spark,
            data_dir,
            "order_id",
            "label",
            COMMENT,
            *SATISFACTION_FEATURES.columns
        )
    )
    data = TrainingData.prepare(orders, "order_id", SATISFACTION_FEATURES)
    vocabulary = fit_vocabulary(
        count_terms(data.training_rows, "order_id"), data.training_count
    )
    idf_by_term = dict(sorted(vocabulary.select("term", "idf").collect()))
    data = data.with_encoder(replace(data.encoder, term_weights=idf_by_term))
    return data.predictions(data.fit(learners.logistic())).select(
        "order_id",
        "label",
        (F.size("tokens") > 0).alias("has_comment"),
        "is_test",
        F.col("score").alias("probability"),
        "prediction",
    )


def satisfaction_selection_check(
    spark: SparkSession, data_dir: str, *, count: int = NUM_SELECTED_FEATURES
) -> DataFrame:
    """Compare logistic regression test metrics with and without chi-square feature selection."""
    data = prepare_satisfaction_data(spark, data_dir)
    selected_features = select_most_significant(
        chi_square_tests(data.training_rows, SATISFACTION_FEATURES), count
    )
    selected_data = data.with_encoder(
        data.encoder.keeping({row.feature for row in selected_features.collect()})
    )
    variants = {"all_features": data, "selected_features": selected_data}
    predictors = map_concurrently(
        spark, lambda variant: variant.fit(learners.logistic()), variants.values()
    )
    feature_count = F.when(
        F.col("model") == "all_features", len(data.encoder.names)
    ).otherwise(len(selected_data.encoder.names))
    return evaluate_on_test_set(data, dict(zip(variants, predictors))).withColumn(
        "feature_count", feature_count
    )


def satisfaction_feature_importance(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` features by importance in the satisfaction random forest."""
    return (
        prepare_satisfaction_data(spark, data_dir)
        .fit(learners.forest())
        .top_features(spark, count)
    )


def satisfaction_overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag overfitting of the boosted trees by comparing accuracy and ROC AUC on the training and test sets."""
    data = prepare_satisfaction_data(spark, data_dir)
    return overfit_gaps(data.predictions(data.fit(learners.boosted_trees())))


def satisfaction_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    reviewed_only: bool = False
) -> DataFrame:
    """Train five classifiers, compare them on the test set, flag the best by weighted F1 and export the results."""
    results_dir = resolve_output_folder(spark, output_dir, RESULTS_FILE)
    data = prepare_satisfaction_data(spark, data_dir, reviewed_only)
    report_label_balance(data.rows)
    predictors = data.fit_all(
        {name: factory() for name, factory in learners.CLASSIFIERS.items()}
    )
    metrics_df = evaluate_on_test_set(data, predictors)
    write_results(metrics_df, predictors, results_dir)
    return with_best_flag(metrics_df, [F.desc("weighted_f1"), "model"])


def _score_orders(
    data: TrainingData, estimator: Estimator, score_name: str = "probability"
) -> DataFrame:
    predictions = data.predictions(data.fit(estimator))
    return predictions.select(
        "order_id", "label", "is_test", F.col("score").alias(score_name), "prediction"
    )
