"""Score requests from the dashboard's two prediction forms using saved models.

Scoring jobs accept a ``model_dir`` containing a model saved by an earlier run. If it is omitted, the job first
trains on all master orders and saves the model under its output directory. Scoring always uses the loaded model.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.learning import learners
from tillsight.learning.explanations import (
    boosted_tree_contributions,
    linear_contributions,
)
from tillsight.learning.predictor import Predictor
from tillsight.learning.training import TrainingData
from tillsight.operators.features import FeatureSet
from tillsight.operators.metrics import calibration
from tillsight.operators.scaling import Standardizer
from tillsight.plans.master import load_master_orders
from tillsight.plans.order_features import load_orders_with_value_label
from tillsight.sources.catalog import Catalog
from tillsight.sources.files import join_path
from tillsight.sources.schemas import CATEGORY
from tillsight.sources.workspace import checkpoint_df, resolve_output_folder

VALUE_BAND = (0.8, 1.2)
# A linear model can predict negative values, but an order is worth at least one cent.
MIN_PREDICTED_VALUE = 0.01


@dataclass(frozen=True)
class Form:
    """A prediction form's categorical fields, inclusive numeric field bounds and supported models."""

    categories: Sequence[str]
    limits: Mapping[str, tuple[float, float]]
    models: Mapping[str, Callable[[], Estimator]]

    @property
    def features(self) -> FeatureSet:
        """The form's fields as a feature set."""
        return FeatureSet(list(self.limits), self.categories)

    def accepts(self) -> Column:
        """Return a predicate that is true when all numeric fields are non-null and within bounds."""
        range_checks = [
            F.col(name).between(low, high) for name, (low, high) in self.limits.items()
        ]
        return F.coalesce(reduce(and_, range_checks), F.lit(False))

    def learner(self, model: str) -> Estimator:
        """Return an unfitted estimator for one of the form's supported models."""
        if model not in self.models:
            raise ValueError(
                f"the form offers the models {', '.join(self.models)}, but not {model!r}"
            )
        return self.models[model]()

    def train(self, orders: DataFrame, model: str, model_dir: str) -> None:
        """Fit ``model`` on all labelled ``orders`` and save it with its feature encoder."""
        estimator = self.learner(model)
        data = TrainingData.prepare(orders, "order_id", self.features, test_share=0.0)
        data.fit(estimator).save(orders.sparkSession, model_dir)


SATISFACTION_FORM = Form(
    categories=(CATEGORY, "payment_type"),
    limits={
        "total_price": (10, 10_000),
        "total_freight": (0, 500),
        "payment_installments": (1, 24),
        "item_count": (1, 20),
        "product_weight_g": (100, 50_000),
        "delivery_days": (1, 90),
    },
    models={
        name: learners.CLASSIFIERS[name]
        for name in ("boosted_trees", "forest", "logistic")
    },
)
ORDER_VALUE_FORM = Form(
    categories=(CATEGORY, "customer_state"),
    limits={
        "total_freight": (0, 200),
        "item_count": (1, 20),
        "product_weight_g": (100, 50_000),
        "payment_installments": (1, 24),
    },
    models=learners.REGRESSORS,
)


def answer_satisfaction(requests: DataFrame, predictor: Predictor) -> DataFrame:
    """Return one row per request ID with its validation flag and, if valid, the probability of a satisfied review."""
    is_valid = SATISFACTION_FORM.accepts()
    return predictor.predict(_deduplicate_requests(requests)).select(
        "request_id",
        "requested_at",
        is_valid.alias("accepted"),
        F.when(is_valid, F.col("score")).alias("probability"),
        F.when(is_valid, F.col("score") >= 0.5).cast("int").alias("prediction"),
    )


def answer_order_value(requests: DataFrame, predictor: Predictor) -> DataFrame:
    """Return one row per request ID with its validation flag and, if valid, the predicted value and its bounds."""
    is_valid, (lower_factor, upper_factor) = ORDER_VALUE_FORM.accepts(), VALUE_BAND
    predicted_value = F.when(is_valid, _clipped_prediction())
    return predictor.predict(_deduplicate_requests(requests)).select(
        "request_id",
        is_valid.alias("accepted"),
        predicted_value.alias("predicted_value"),
        (lower_factor * predicted_value).alias("lower_value"),
        (upper_factor * predicted_value).alias("upper_value"),
    )


def train_satisfaction_form_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "boosted_trees",
) -> str:
    """Train and save a model for the satisfaction form, and return the model directory."""
    model_dir = join_path(
        resolve_output_folder(spark, output_dir), "models", f"satisfaction_form_{model}"
    )
    orders = load_master_orders(
        spark, data_dir, "order_id", "label", *SATISFACTION_FORM.features.columns
    )
    SATISFACTION_FORM.train(orders, model, model_dir)
    return model_dir


def train_order_value_form_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "forest",
) -> str:
    """Train and save a model for the order value form, and return the model directory."""
    model_dir = join_path(
        resolve_output_folder(spark, output_dir), "models", f"order_value_form_{model}"
    )
    ORDER_VALUE_FORM.train(
        load_orders_with_value_label(spark, data_dir, ORDER_VALUE_FORM.features),
        model,
        model_dir,
    )
    return model_dir


def score_satisfaction_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "boosted_trees",
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate and score each request with a saved satisfaction ``model``: boosted_trees, forest or logistic."""
    predictor = Predictor.load(
        spark,
        model_dir or train_satisfaction_form_model(spark, data_dir, output_dir, model),
    )
    return answer_satisfaction(
        Catalog(spark, data_dir)["prediction_requests"], predictor
    ).drop("requested_at")


def score_order_value_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "forest",
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate each request and predict its value and bounds with a saved ``model``: forest, tree or linear."""
    predictor = Predictor.load(
        spark,
        model_dir or train_order_value_form_model(spark, data_dir, output_dir, model),
    )
    return answer_order_value(
        Catalog(spark, data_dir)["prediction_requests"], predictor
    )


def order_value_calibration(
    spark: SparkSession, data_dir: str, *, model: str = "forest"
) -> DataFrame:
    """Report the order value form's prediction error and band coverage by decile on the test set."""
    form = ORDER_VALUE_FORM
    estimator = form.learner(model)
    data = TrainingData.prepare(
        load_orders_with_value_label(spark, data_dir, form.features),
        "order_id",
        form.features,
    )
    test_predictions = data.predictions(data.fit(estimator), F.col("is_test"))
    clipped_df = checkpoint_df(
        test_predictions.select(
            "order_id", "actual", _clipped_prediction().alias("predicted")
        )
    )
    return calibration(clipped_df, "order_id", VALUE_BAND).withColumnRenamed(
        "rows", "order_count"
    )


def explain_satisfaction_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's contribution to the logistic regression log odds for every valid request."""
    numeric_columns = list(SATISFACTION_FORM.limits)
    orders = load_master_orders(
        spark, data_dir, "order_id", "label", *numeric_columns
    ).fillna(0)
    data = TrainingData.prepare(
        orders, "order_id", FeatureSet(numeric_columns), test_share=0.0
    )
    predictor = data.fit(learners.logistic())
    scaler = Standardizer.fit(data.rows, numeric_columns)
    return linear_contributions(
        _load_valid_requests(spark, data_dir), "request_id", predictor, scaler
    )


def explain_satisfaction_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each feature's contribution to the boosted-tree log odds for every valid request."""
    model_dir = model_dir or train_satisfaction_form_model(spark, data_dir, output_dir)
    feature_columns = SATISFACTION_FORM.features.columns
    return boosted_tree_contributions(
        _load_valid_requests(spark, data_dir), "request_id", model_dir, feature_columns
    )


def _clipped_prediction() -> Column:
    return F.greatest("predicted", F.lit(MIN_PREDICTED_VALUE))


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deduplicate_requests(
        Catalog(spark, data_dir)["prediction_requests"].filter(
            SATISFACTION_FORM.accepts()
        )
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by request ID. Resent requests have identical IDs and fields, so any copy can be kept."""
    return requests.dropDuplicates(["request_id"])
