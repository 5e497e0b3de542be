"""Retrain the satisfaction and order value models on demand, within the dashboard's parameter limits."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently
from tillsight.functions.marketplace import parse_score, satisfaction_label
from tillsight.learning import learners
from tillsight.learning.predictor import Predictor
from tillsight.learning.training import TrainingData
from tillsight.operators.metrics import exact_auc, evaluate_regressor
from tillsight.operators.sampling import TEST_FRACTION
from tillsight.plans.master import load_master_orders
from tillsight.plans.order_features import (
    CATEGORICAL_COLUMNS,
    ORDER_VALUE_FEATURES,
    SATISFACTION_FEATURES,
    with_value_label,
)
from tillsight.reporting import log
from tillsight.sources.files import join_path
from tillsight.sources.literals import create_literal_df
from tillsight.sources.text_files import (
    CORRUPT_RECORD_COLUMN,
    read_csv_header,
    read_csv_by_name,
)
from tillsight.sources.workspace import checkpoint_df, resolve_output_folder

LABEL_COLUMNS = ("review_score", "payment_value")
TRAINING_COLUMNS = {
    "order_id": "string",
    "review_score": "string",
    **dict.fromkeys(
        (*SATISFACTION_FEATURES.numbers, *ORDER_VALUE_FEATURES.numbers), "double"
    ),
    **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
}
# Inclusive bounds for each setting, followed by the allowed boosting step sizes.
SETTING_LIMITS = {
    "test_share": (0.1, 0.4),
    "boosting_trees": (10, 100),
    "boosting_depth": (3, 8),
    "forest_trees": (50, 300),
    "forest_depth": (5, 15),
}
BOOSTING_STEP_SIZES = (0.01, 0.05, 0.1, 0.2)
_RESULT_SCHEMA = "label_column string, model string, total_rows bigint, test_rows bigint, metric string, metric_value double"


@dataclass(frozen=True)
class RetrainSettings:
    """Test fraction and model hyperparameters. Values outside the allowed limits raise ``ValueError``."""

    test_share: float = TEST_FRACTION
    boosting_trees: int = 50
    boosting_depth: int = 5
    boosting_step: float = 0.1
    forest_trees: int = 100
    forest_depth: int = 8

    def __post_init__(self) -> None:
        for name, (low, high) in SETTING_LIMITS.items():
            if not low <= getattr(self, name) <= high:
                raise ValueError(
                    f"{name} must be from {low} to {high}, not {getattr(self, name)}"
                )
        if self.boosting_step not in BOOSTING_STEP_SIZES:
            raise ValueError(
                f"boosting_step must be one of {BOOSTING_STEP_SIZES}, not {self.boosting_step}"
            )


def read_training_csv(
    spark: SparkSession, path: str, labels: tuple[str, ...] = LABEL_COLUMNS
) -> DataFrame:
    """Read ``order_id``, the ``labels`` and any available feature columns from an uploaded training CSV."""
    column_names = {"order_id", *labels, *read_csv_header(spark, path)}
    column_types = {
        name: dtype for name, dtype in TRAINING_COLUMNS.items() if name in column_names
    }
    records = checkpoint_df(read_csv_by_name(spark, path, column_types))
    if invalid_row := records.where(
        F.col(CORRUPT_RECORD_COLUMN).isNotNull() | F.col("order_id").isNull()
    ).first():
        raise ValueError(
            f"{path} has records that don't fit or lack an order_id, such as: {invalid_row[CORRUPT_RECORD_COLUMN] or invalid_row}"
        )
    return records.drop(CORRUPT_RECORD_COLUMN)


def retrain_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    training_csv: str | None = None,
    label_column: str | None = None,
    settings: RetrainSettings = RetrainSettings(),
) -> DataFrame:
    """Retrain and save the models for one or both label columns, then reload and evaluate them on the test set.

    Training uses the master orders unless ``training_csv`` is given. Each model overwrites its previous version in
    ``<output_dir>/models``.
    """
    if label_column not in (None, *LABEL_COLUMNS):
        raise ValueError(
            f"the label column must be {' or '.join(LABEL_COLUMNS)}, not {label_column!r}"
        )
    labels = LABEL_COLUMNS if label_column is None else (label_column,)
    if training_csv is None:
        orders = checkpoint_df(load_master_orders(spark, data_dir, *TRAINING_COLUMNS))
    else:
        orders = read_training_csv(spark, training_csv, labels)
    models_dir = join_path(resolve_output_folder(spark, output_dir), "models")
    retrainers = {
        "review_score": _retrain_satisfaction,
        "payment_value": _retrain_order_value,
    }
    results = map_concurrently(
        spark, lambda label: retrainers[label](orders, settings, models_dir), labels
    )
    return create_literal_df(
        spark,
        [(label, *row) for label, rows in zip(labels, results) for row in rows],
        _RESULT_SCHEMA,
    )


def _retrain_satisfaction(
    orders: DataFrame, settings: RetrainSettings, models_dir: str
) -> list[tuple]:
    features = SATISFACTION_FEATURES.among(orders.columns)
    # Spreadsheets and pandas write integers as floats (e.g. 5.0) when the column has missing values.
    score = parse_score(
        F.regexp_replace(F.trim(F.col("review_score").cast("string")), r"\.0*\z", "")
    )
    total_count, valid_count = orders.agg(F.count("*"), F.count(score)).first()
    if not valid_count:
        raise ValueError(
            f"none of the {total_count} orders has a review_score from 1 to 5"
        )
    if valid_count < total_count:
        log.warning(
            "%d of %d orders have no review_score from 1 to 5 and count as unsatisfied",
            total_count - valid_count,
            total_count,
        )
    labelled_df = orders.select(
        "order_id", satisfaction_label(score).alias("label"), *features.columns
    )
    data = TrainingData.prepare(labelled_df, "order_id", features, settings.test_share)
    gbt = learners.boosted_trees(
        settings.boosting_trees, settings.boosting_depth, settings.boosting_step
    )
    estimators = {
        "boosted_trees": gbt,
        "forest": learners.forest(settings.forest_trees, settings.forest_depth),
    }
    predictions = _fit_save_and_score(
        data, estimators, join_path(models_dir, "satisfaction")
    )
    return _build_result_rows(data, exact_auc(predictions, ["model"]), "auc")


def _retrain_order_value(
    orders: DataFrame, settings: RetrainSettings, models_dir: str
) -> list[tuple]:
    features = ORDER_VALUE_FEATURES.among(orders.columns)
    labelled_df = with_value_label(orders).select(
        "order_id", "label", *features.columns
    )
    data = TrainingData.prepare(labelled_df, "order_id", features, settings.test_share)
    estimators = {
        "forest": learners.regression_forest(
            settings.forest_trees, settings.forest_depth
        )
    }
    predictions = _fit_save_and_score(
        data, estimators, join_path(models_dir, "order_value")
    )
    return _build_result_rows(data, evaluate_regressor(predictions, ["model"]), "r2")


def _fit_save_and_score(
    data: TrainingData, estimators: Mapping[str, Estimator], path_prefix: str
) -> DataFrame:
    """Fit and save each model, then score the test set with the reloaded copy to verify that it is usable."""
    spark = data.rows.sparkSession

    def fit_save_and_reload(name: str) -> Predictor:
        data.fit(estimators[name]).save(spark, f"{path_prefix}_{name}")
        return Predictor.load(spark, f"{path_prefix}_{name}")

    return data.test_predictions(
        dict(zip(estimators, map_concurrently(spark, fit_save_and_reload, estimators)))
    )


def _build_result_rows(
    data: TrainingData, metrics_df: DataFrame, metric: str
) -> list[tuple]:
    metric_rows = sorted(metrics_df.select("model", metric).collect())
    return [
        (model, data.total_count, data.test_count, metric, value)
        for model, value in metric_rows
    ]
