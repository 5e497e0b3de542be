"""A fitted classifier or regressor bundled with the feature encoder it was trained with."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml import Model, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.learning.binning import Binning
from tillsight.learning.encoder import Encoder
from tillsight.learning.forest_scorer import ForestScorer
from tillsight.learning.mllib_models import load_forest_trees
from tillsight.operators.ranking import select_top_n
from tillsight.reporting import log
from tillsight.sources.files import join_path, read_json_document, write_json_document
from tillsight.sources.literals import create_literal_df
from tillsight.sources.versions import get_latest_version_path, publish_version

MLLIB_FOLDER = "mllib"
_METADATA_FILE = "predictor.json"
_MODEL_TYPES = {
    model_type.__name__: model_type
    for model_type in (
        classification.GBTClassificationModel,
        classification.LinearSVCModel,
        classification.LogisticRegressionModel,
        classification.NaiveBayesModel,
        classification.RandomForestClassificationModel,
        regression.DecisionTreeRegressionModel,
        regression.LinearRegressionModel,
        regression.RandomForestRegressionModel,
    )
}


@dataclass(frozen=True)
class Predictor:
    """An MLlib model with its encoder and training time in seconds.

    Histogram-based forests also have a ``scorer``, which produces the same scores at a lower cost per row.
    """

    encoder: Encoder
    model: Model
    seconds: float
    scorer: ForestScorer | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame.

        A regressor adds ``predicted``. A classifier adds ``prediction`` and ``score``, which is the probability of
        label 1, or the signed margin for a support vector machine.
        """
        is_classifier = isinstance(self.model, classification.ClassificationModel)
        threshold = 0.5
        scored_df = df if self.scorer else self.model.transform(self.encoder.encode(df))
        if self.scorer:
            score = self.scorer.column(self.encoder.compact_columns())
        elif is_classifier:
            score_col, threshold = (
                ("probability", 0.5)
                if "probability" in scored_df.columns
                else ("rawPrediction", 0.0)
            )
            score = vector_to_array(F.col(score_col))[1]
        else:
            score = F.col("prediction")
        if not is_classifier:
            # Predictions are never null; the coalesce keeps the column non-nullable in the schema.
            return scored_df.select(
                *df.columns, F.coalesce(score, F.lit(math.nan)).alias("predicted")
            )
        scored_df = scored_df.select(*df.columns, score.alias("score"))
        return scored_df.withColumn(
            "prediction", (F.col("score") > threshold).cast("int")
        )

    def top_features(self, spark: SparkSession, n: int) -> DataFrame:
        """Return the names and impurity-based importances of a tree model's top ``n`` features."""
        importances = zip(
            self.encoder.names,
            self.model.featureImportances.toArray().tolist(),
            strict=True,
        )
        importances_df = create_literal_df(
            spark, importances, "feature string, importance double"
        )
        return select_top_n(importances_df, [F.desc("importance"), "feature"], n)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new version in ``folder``, which becomes the one that :meth:`load` returns."""

        def write_version(path: str) -> None:
            self.model.save(join_path(path, MLLIB_FOLDER))
            metadata = {
                "type": type(self.model).__name__,
                "encoder": asdict(self.encoder),
                "seconds": self.seconds,
            }
            write_json_document(
                spark,
                join_path(path, _METADATA_FILE),
                metadata | {"has_scorer": self.scorer is not None},
            )

        publish_version(spark, folder, write_version)
        log.info("Saved %s", folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Predictor":
        """Load the latest version saved in ``folder``."""
        return cls.load_version(spark, get_latest_version_path(spark, folder))

    @classmethod
    def load_version(cls, spark: SparkSession, path: str) -> "Predictor":
        """Load the version saved at ``path``."""
        metadata = read_json_document(spark, join_path(path, _METADATA_FILE))
        model = _MODEL_TYPES[metadata["type"]].load(join_path(path, MLLIB_FOLDER))
        encoder = Encoder(**metadata["encoder"])
        scorer = None
        if metadata.get("has_scorer"):
            is_classifier = isinstance(model, classification.ClassificationModel)
            trees = load_forest_trees(
                spark, join_path(path, MLLIB_FOLDER), is_classifier
            )
            scorer = ForestScorer.of(
                Binning.of_trees(trees, encoder), trees, is_classifier
            )
        return cls(encoder, model, metadata["seconds"], scorer)


def training_seconds(predictors: Mapping[str, Predictor]) -> Column:
    """Return a column with the training time of the predictor named in each row's ``model`` column."""
    seconds = [round(predictor.seconds, 2) for predictor in predictors.values()]
    return F.map_from_arrays(F.lit(list(predictors)), F.lit(seconds))[F.col("model")]
