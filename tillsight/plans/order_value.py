"""Regression jobs that predict payment value. All use the same deterministic 20% holdout of the paid orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.learning import learners
from tillsight.learning.predictor import Predictor, training_seconds
from tillsight.learning.training import TrainingData
from tillsight.operators.metrics import evaluate_regressor
from tillsight.operators.ranking import with_best_flag
from tillsight.operators.statistics import clipped_histogram
from tillsight.plans.order_features import (
    ORDER_VALUE_FEATURES,
    load_orders_with_value_label,
)
from tillsight.reporting import log, log_summary
from tillsight.sources.files import join_path
from tillsight.sources.text_files import write_csv
from tillsight.sources.versions import publish_version
from tillsight.sources.workspace import checkpoint_df, resolve_output_folder

RESULTS_FILE = "reg_results.csv"
RESULTS_SCHEMA = "model string, rmse double, mae double, r2 double, train_time double"
BEST_PREDICTIONS_FOLDER = "best_order_value_predictions"
_PREDICTION_COLUMNS = ("order_id", "actual", "predicted", "residual")


def prepare_order_value_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Load, split and encode the master orders with a positive payment value."""
    return TrainingData.prepare(
        load_orders_with_value_label(spark, data_dir), "order_id", ORDER_VALUE_FEATURES
    )


def summarize_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with regression metrics, residual statistics and the proportions of small and large errors."""
    return evaluate_regressor(predictions).withColumnRenamed("rows", "order_count")


def bin_residuals(
    predictions: DataFrame, limit: float = 500.0, num_bins: int = 80
) -> DataFrame:
    """Build a histogram of the prediction residuals, clipped to plus or minus ``limit``."""
    return clipped_histogram(
        predictions, "residual", -limit, limit, num_bins
    ).withColumnRenamed("count", "order_count")


def order_value_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every paid order's value with elastic-net linear regression."""
    data = prepare_order_value_data(spark, data_dir)
    predictor = data.fit(learners.linear_regression())
    log.info("Intercept: %.4f", predictor.model.intercept)
    return _predict_order_values(data, predictor)


def order_value_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every paid order's value with a decision tree regressor."""
    data = prepare_order_value_data(spark, data_dir)
    return _predict_order_values(data, data.fit(learners.regression_tree()))


def order_value_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every paid order's value with a random forest and log error metrics for the test set."""
    data = prepare_order_value_data(spark, data_dir)
    predictions = checkpoint_df(
        _predict_order_values(data, data.fit(learners.regression_forest()))
    )
    log_summary(
        "Errors on the test rows", summarize_errors(predictions.filter("is_test"))
    )
    return predictions


def order_value_feature_importance(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` features by importance in the order value random forest."""
    return (
        prepare_order_value_data(spark, data_dir)
        .fit(learners.regression_forest())
        .top_features(spark, count)
    )


def order_value_model_comparison(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train three regressors, compare them on the test set, and export the metrics and the best model's predictions."""
    output_folder = resolve_output_folder(spark, output_dir, RESULTS_FILE)
    data = prepare_order_value_data(spark, data_dir)
    predictors = data.fit_all(
        {name: learner() for name, learner in learners.REGRESSORS.items()}
    )
    predictions = data.test_predictions(predictors).select(
        "model", *_PREDICTION_COLUMNS
    )
    metrics = checkpoint_df(
        with_best_flag(
            evaluate_regressor(predictions, ["model"]), [F.desc("r2"), "model"]
        )
    )

    best_predictions = predictions.filter(
        F.col("model") == metrics.filter("is_best").select("model").scalar()
    )
    publish_version(
        spark,
        join_path(output_folder, BEST_PREDICTIONS_FOLDER),
        best_predictions.write.parquet,
    )
    results = metrics.select(
        "model", "rmse", "mae", "r2", training_seconds(predictors).alias("train_time")
    )
    write_csv(results, join_path(output_folder, RESULTS_FILE))
    row_count_columns = [
        F.lit(data.total_count).cast("long").alias("total_rows"),
        F.col("rows").alias("test_rows"),
    ]
    return metrics.select("model", *row_count_columns, "rmse", "mae", "r2", "is_best")


def _predict_order_values(data: TrainingData, predictor: Predictor) -> DataFrame:
    return data.predictions(predictor).select(
        "order_id", "actual", "is_test", "predicted", "residual"
    )
