"""Labelled data that is split and encoded once, then reused by every model trained on it."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import zip_longest

from pyspark.ml import Estimator
from pyspark.ml.classification import Classifier, GBTClassifier, NaiveBayes
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently, once_per_item
from tillsight.learning.boosting import (
    BoostedFits,
    fit_boosted_trees,
    supports_histogram_boosting,
)
from tillsight.learning.encoder import FeatureEncoding, Encoder
from tillsight.learning.forest_draws import BootstrapSampler
from tillsight.learning.forests import (
    ForestFits,
    fit_forests,
    supports_histogram_forest,
)
from tillsight.learning.layout import (
    make_fit_semaphore,
    repartition_deterministically,
    light_task_count,
    tree_task_count,
)
from tillsight.learning.mllib_models import drop_training_summary
from tillsight.learning.predictor import Predictor
from tillsight.operators.features import FeatureSet
from tillsight.operators.sampling import TEST_FRACTION, with_test_flag
from tillsight.sources.workspace import checkpoint_df

# Below this row count MLlib is fast enough, and nodes are so small that its tie-breaking between splits affects scores.
MIN_BINNED_ROWS = 200_000
# Declaring two classes in the label metadata saves each classifier a pass over the data to count them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_ENCODING_BY_LEARNER = {
    NaiveBayes: FeatureEncoding.UNIT_RANGE,
    GBTClassifier: FeatureEncoding.PAIRED,
}


class TrainingData:
    """Checkpointed ``rows`` with a unique ``key``, ``label`` and ``is_test``. Test rows are never used for fitting."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        encoder: Encoder,
        training_count: int,
        test_count: int,
    ) -> None:
        self.rows = rows
        self.key = key
        self.encoder = encoder
        self.training_count = training_count
        self.test_count = test_count
        self._fit_slots = make_fit_semaphore(rows.sparkSession, training_count)
        self._examples = once_per_item(self._encode_examples)
        self._compact_examples = once_per_item(self._lay_out_compactly)
        self._resample_draws = BootstrapSampler(rows.sparkSession, training_count)

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        key: str,
        features: FeatureSet,
        test_share: float = TEST_FRACTION,
    ) -> "TrainingData":
        """Hold out a deterministic ``test_share`` of the rows and fit the encoder on the rest."""
        split_df = checkpoint_df(with_test_flag(rows, key, test_share))
        is_test = F.col("is_test")
        train_label = F.when(~is_test, F.col("label"))
        stats_df = split_df.agg(
            F.count_if(~is_test),
            F.count_if(is_test),
            F.min(train_label) < F.max(train_label),
        )
        n_train, n_test, label_varies = stats_df.first()
        if not label_varies:
            raise ValueError(
                f"the label doesn't vary over the {n_train} training rows, so there is nothing to learn"
            )
        return cls(
            split_df,
            key,
            Encoder.fit(split_df.filter(~is_test), features, n_train),
            n_train,
            n_test,
        )

    @property
    def total_count(self) -> int:
        """The total number of training and test rows."""
        return self.training_count + self.test_count

    @property
    def training_rows(self) -> DataFrame:
        """The training split, used to fit encoders and models."""
        return self.rows.filter(~F.col("is_test"))

    def with_encoder(self, encoder: Encoder) -> "TrainingData":
        """Return a copy with the same rows and train/test split but a different encoder."""
        return TrainingData(
            self.rows, self.key, encoder, self.training_count, self.test_count
        )

    def fit(
        self,
        estimator: Estimator,
        subset: Column | None = None,
        one_of_many: bool = False,
    ) -> Predictor:
        """Fit an estimator on the training rows, optionally filtered by ``subset``, a predicate on the key.

        Set ``one_of_many`` for concurrent fits. Each then uses fewer tasks, since together they saturate the cores.
        """
        if self.can_bin(estimator):
            return self._binned_predictors(
                self.compact_examples(subset, one_of_many), [estimator]
            )[0]
        encoder = self._encoder_for(estimator)
        train_df = self._chosen(
            self._examples(encoder.coding),
            subset,
            one_of_many or not estimator.hasParam("maxDepth"),
        )
        if isinstance(estimator, Classifier):
            train_df = train_df.withMetadata("label", _BINARY_LABEL_METADATA)
        with self._fit_slots:
            start_time = time.perf_counter()
            model = drop_training_summary(estimator.fit(train_df))
            return Predictor(encoder, model, time.perf_counter() - start_time)

    def fit_together(self, estimators: Sequence[Estimator]) -> list[Predictor]:
        """Fit ensembles of the same type and seed concurrently. Histogram fits share data passes and training time."""
        if all(map(self.can_bin, estimators)):
            return self._binned_predictors(self.compact_examples(), estimators)
        return map_concurrently(self.rows.sparkSession, self.fit, estimators)

    def can_bin(self, estimator: Estimator) -> bool:
        """Return whether the estimator is fitted by :meth:`fit_binned` rather than by MLlib."""
        is_supported = supports_histogram_boosting(
            estimator
        ) or supports_histogram_forest(estimator, self.encoder)
        return (
            self.training_count >= MIN_BINNED_ROWS
            and is_supported
            and not self.encoder.term_weights
        )

    def fit_binned(
        self, train_df: DataFrame, estimators: Sequence[Estimator]
    ) -> BoostedFits | ForestFits:
        """Fit histogram-based ensembles of the same type on the output of :meth:`compact_examples`."""
        if isinstance(estimators[0], GBTClassifier):
            return fit_boosted_trees(train_df, self.encoder, estimators)
        with self._fit_slots:
            return fit_forests(train_df, self.encoder, estimators, self._resample_draws)

    def compact_examples(
        self, subset: Column | None = None, one_of_many: bool = False
    ) -> DataFrame:
        """Return the label and compact feature columns, with the same rows and partitioning that :meth:`fit` uses."""
        train_df = self._compact_examples(
            tree_task_count(self.rows.sparkSession, self.training_count)
        )
        return self._chosen(train_df, subset, one_of_many).drop(self.key)

    def fit_all(self, estimators: Mapping[str, Estimator]) -> dict[str, Predictor]:
        """Fit estimators sequentially, so that each training time is measured in isolation."""
        return {name: self.fit(estimator) for name, estimator in estimators.items()}

    def predictions(
        self, predictor: Predictor, subset: Column | None = None
    ) -> DataFrame:
        """Score all rows, or those matching ``subset``. For regressors, also add ``actual`` and ``residual``."""
        scored_df = predictor.predict(
            self.rows if subset is None else self.rows.filter(subset)
        )
        if "predicted" not in scored_df.columns:
            return scored_df
        return scored_df.withColumns(
            {"actual": F.col("label"), "residual": F.col("label") - F.col("predicted")}
        )

    def test_predictions(self, predictors: Mapping[str, Predictor]) -> DataFrame:
        """Return the test set's keys, labels and predictions for each predictor, with its name in ``model``."""
        input_cols = [
            name for name in self.rows.columns if name not in (self.key, "label")
        ]

        def score_test_set(name: str) -> DataFrame:
            # Run one job per model so that each task doesn't have to load every model.
            scored_df = self.predictions(predictors[name], F.col("is_test")).drop(
                *input_cols
            )
            return checkpoint_df(scored_df).withColumn("model", F.lit(name))

        return reduce(
            DataFrame.unionByName,
            map_concurrently(self.rows.sparkSession, score_test_set, predictors),
        )

    def _encoder_for(self, estimator: Estimator) -> Encoder:
        return replace(
            self.encoder,
            coding=_ENCODING_BY_LEARNER.get(type(estimator), FeatureEncoding.PLAIN),
        )

    def _binned_predictors(
        self, train_df: DataFrame, estimators: Sequence[Estimator]
    ) -> list[Predictor]:
        encoder = self._encoder_for(estimators[0])
        start_time = time.perf_counter()
        fits = self.fit_binned(train_df, estimators)
        pairs = list(
            zip_longest(
                fits.models(), fits.scorers() if isinstance(fits, ForestFits) else ()
            )
        )
        return [
            Predictor(encoder, model, time.perf_counter() - start_time, scorer)
            for model, scorer in pairs
        ]

    def _chosen(
        self, train_df: DataFrame, subset: Column | None, should_coalesce: bool
    ) -> DataFrame:
        if should_coalesce:
            train_df = train_df.coalesce(
                light_task_count(self.rows.sparkSession, self.training_count)
            )
        return train_df if subset is None else train_df.filter(subset)

    def _lay_out_compactly(self, num_partitions: int) -> DataFrame:
        return repartition_deterministically(
            self.training_rows.select(
                self.key, "label", *self.encoder.compact_columns()
            ),
            self.key,
            num_partitions,
        )

    def _encode_examples(self, coding: FeatureEncoding) -> DataFrame:
        train_df = (
            replace(self.encoder, coding=coding)
            .encode(self.training_rows)
            .select(self.key, "label", "features")
        )
        # Naive Bayes makes a single pass and does no random sampling, so it needs no deterministic repartition.
        if coding == FeatureEncoding.UNIT_RANGE:
            return train_df
        return repartition_deterministically(
            train_df,
            self.key,
            tree_task_count(self.rows.sparkSession, self.training_count),
        )
