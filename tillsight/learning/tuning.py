"""Hyperparameter tuning for random forest and gradient-boosted classifiers, using ROC AUC on validation folds."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently
from tillsight.learning import learners
from tillsight.learning.predictor import Predictor
from tillsight.learning.training import TrainingData
from tillsight.operators.metrics import exact_auc
from tillsight.operators.sampling import fold_number
from tillsight.sources.workspace import materialize


class Setting(NamedTuple):
    """Hyperparameters for gradient-boosted trees if ``step_size`` is set, otherwise for a random forest."""

    trees: int
    depth: int
    step_size: float | None = None

    @classmethod
    def of(cls, estimator: Estimator) -> "Setting":
        """Extract the hyperparameters from an ensemble estimator."""
        if isinstance(estimator, GBTClassifier):
            return cls(
                estimator.getMaxIter(), estimator.getMaxDepth(), estimator.getStepSize()
            )
        return cls(estimator.getNumTrees(), estimator.getMaxDepth())

    def learner(self) -> Estimator:
        """Create an unfitted classifier with these hyperparameters."""
        return (
            learners.forest(self.trees, self.depth)
            if self.step_size is None
            else learners.boosted_trees(*self)
        )


def build_param_grid(
    trees: Sequence[int],
    depths: Sequence[int],
    step_sizes: Sequence[float | None] = (None,),
) -> list[Setting]:
    """Return every combination of the given hyperparameter values."""
    return [Setting(*values) for values in product(trees, depths, step_sizes)]


@dataclass(frozen=True)
class GridSearch:
    """A parameter grid to evaluate on the training rows, by k-fold cross-validation or on the first fold only."""

    settings: Sequence[Setting]
    folds: int
    cross_validate: bool = True

    @property
    def method(self) -> str:
        """The name of the validation method."""
        return "cross_validation" if self.cross_validate else "validation_split"


@dataclass(frozen=True)
class ValidationResult:
    """The mean validation ROC AUC of each setting in a grid search, and the elapsed time in seconds."""

    areas: Mapping[Setting, float]
    seconds: float

    @property
    def best(self) -> Setting:
        """The setting with the highest AUC. Ties are broken by fewer trees, then lower depth, then smaller step size."""
        return min(self.areas, key=lambda setting: (-self.areas[setting], setting))


def validate(data: TrainingData, search: GridSearch) -> ValidationResult:
    """Fit all settings and folds concurrently, then compute their exact ROC AUCs in one job."""
    start_time = time.perf_counter()
    spark = data.rows.sparkSession
    fold = fold_number(data.key, search.folds)
    settings = sorted(set(search.settings))
    estimators = [setting.learner() for setting in settings]

    def fit_and_score(trial: tuple[int, int]) -> DataFrame:
        index, val_fold = trial
        predictor = data.fit(
            settings[index].learner(), fold != val_fold, one_of_many=True
        )
        scored_df = data.predictions(predictor, ~F.col("is_test") & (fold == val_fold))
        # Run one job per model so that each task doesn't have to load every model.
        return materialize(
            scored_df.select(
                F.lit(index).alias("setting"),
                F.lit(val_fold).alias("fold"),
                "label",
                "score",
            )
        )

    def fit_and_score_binned(val_fold: int) -> DataFrame:
        train_df = data.compact_examples(fold != val_fold, one_of_many=True)
        fits = data.fit_binned(train_df, estimators)
        scored_df = fits.scores(data.compact_examples(fold == val_fold))
        return materialize(
            scored_df.select(
                F.col("model").alias("setting"),
                F.lit(val_fold).alias("fold"),
                "label",
                "score",
            )
        )

    val_folds = range(search.folds if search.cross_validate else 1)
    if len(set(map(type, estimators))) == 1 and all(map(data.can_bin, estimators)):
        scored_dfs = map_concurrently(spark, fit_and_score_binned, val_folds)
    else:
        scored_dfs = map_concurrently(
            spark, fit_and_score, product(reversed(range(len(settings))), val_folds)
        )
    auc_df = exact_auc(reduce(DataFrame.unionByName, scored_dfs), ["setting", "fold"])
    mean_aucs = auc_df.groupBy("setting").agg(F.avg("auc").alias("auc")).collect()
    if len(mean_aucs) < len(settings) or any(row.auc is None for row in mean_aucs):
        raise ValueError("too few training rows: no validation fold holds both labels")
    return ValidationResult(
        {settings[row.setting]: row.auc for row in mean_aucs},
        time.perf_counter() - start_time,
    )


def refit_best(data: TrainingData, validation: ValidationResult) -> Predictor:
    """Refit the best setting on the full training set. The reported training time includes validation."""
    return refit_best_with_others(data, validation)[0]


def refit_best_with_others(
    data: TrainingData, validation: ValidationResult, *others: Estimator
) -> list[Predictor]:
    """Return the :func:`refit_best` model followed by ``others`` of the same type, fitted in the same data passes."""
    best_predictor, *other_predictors = data.fit_together(
        [validation.best.learner(), *others]
    )
    return [
        replace(best_predictor, seconds=validation.seconds + best_predictor.seconds),
        *other_predictors,
    ]
