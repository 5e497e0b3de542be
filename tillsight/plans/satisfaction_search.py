"""Hyperparameter tuning for the satisfaction random forest and boosted trees.

The test set is used only for evaluation, never for model selection.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tillsight.concurrency import map_concurrently
from tillsight.learning.learners import CLASSIFIERS
from tillsight.learning.predictor import Predictor, training_seconds
from tillsight.learning.training import TrainingData
from tillsight.learning.tuning import (
    GridSearch,
    Setting,
    ValidationResult,
    build_param_grid,
    refit_best,
    refit_best_with_others,
    validate,
)
from tillsight.plans.satisfaction import evaluate_on_test_set, prepare_satisfaction_data
from tillsight.reporting import log, log_summary
from tillsight.sources.literals import create_literal_df

SEARCHES = {
    "forest": GridSearch(build_param_grid(trees=[50, 100], depths=[5, 8]), folds=3),
    "boosted_trees": GridSearch(
        build_param_grid(trees=[30], depths=[4, 5], step_sizes=[0.05, 0.1]),
        folds=5,
        cross_validate=False,
    ),
}
FULL_BOOSTING_SEARCH = GridSearch(
    build_param_grid(trees=[30, 50], depths=[4, 5], step_sizes=[0.05, 0.1]), folds=3
)
_SETTINGS_SCHEMA = "trees int, depth int, step_size double, validation_auc double, is_best boolean, test_auc double"
_STAGES_SCHEMA = (
    "model string, family string, stage string, method string, settings_tried int, "
    "trees int, depth int, step_size double"
)


def fit_and_tune(
    data: TrainingData, model_names: Sequence[str]
) -> tuple[dict[str, Predictor], dict[str, ValidationResult]]:
    """Fit the named baselines and refit each search's best model as ``<model>_tuned``, timing each fit separately."""
    search_results = _run_hyperparameter_searches(data)
    baselines = data.fit_all({name: CLASSIFIERS[name]() for name in model_names})
    return (
        baselines
        | {
            f"{name}_tuned": refit_best(data, result)
            for name, result in search_results.items()
        },
        search_results,
    )


def tuned_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tuned classifier with its baseline, reporting tuning method, test metrics and training time."""
    data = prepare_satisfaction_data(spark, data_dir)
    predictors, search_results = fit_and_tune(data, list(SEARCHES))
    stage_rows = []
    for name, search in SEARCHES.items():
        stage_rows.append(
            (name, name, "baseline", "none", 1, *Setting.of(CLASSIFIERS[name]()))
        )
        stage_rows.append(
            (
                f"{name}_tuned",
                name,
                "tuned",
                search.method,
                len(search.settings),
                *search_results[name].best,
            )
        )
    metrics_df = create_literal_df(spark, stage_rows, _STAGES_SCHEMA).join(
        evaluate_on_test_set(data, predictors), "model"
    )
    comparison_df = metrics_df.withColumn("train_time", training_seconds(predictors))
    return comparison_df.drop("model").withColumnRenamed("family", "model")


def satisfaction_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest and boosted trees, and compare each best model with its baseline."""
    data = prepare_satisfaction_data(spark, data_dir)
    search_results = _run_hyperparameter_searches(data)

    def fit_tuned_and_baseline(name: str) -> list[tuple[str, Predictor]]:
        return list(
            zip(
                (f"{name}_tuned", name),
                refit_best_with_others(data, search_results[name], CLASSIFIERS[name]()),
            )
        )

    # Training times aren't reported here, so the fits can run concurrently and share passes over the data.
    auc_by_model = _compute_test_auc(
        data, dict(chain(*map_concurrently(spark, fit_tuned_and_baseline, SEARCHES)))
    )
    rows = [
        (name, *row, auc_by_model.get(name))
        for name, result in sorted(search_results.items())
        for row in _build_search_result_rows(result, auc_by_model.get(f"{name}_tuned"))
    ]
    return create_literal_df(
        spark, rows, f"model string, {_SETTINGS_SCHEMA}, baseline_auc double"
    )


def tune_boosting_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the full boosted-tree parameter grid and evaluate the best model on the test set."""
    data = prepare_satisfaction_data(spark, data_dir)
    result = validate(data, FULL_BOOSTING_SEARCH)
    best_model = refit_best(data, result)
    test_auc = _compute_test_auc(data, {"boosted_trees_tuned": best_model}).get(
        "boosted_trees_tuned"
    )
    return create_literal_df(
        spark, _build_search_result_rows(result, test_auc), _SETTINGS_SCHEMA
    )


def _run_hyperparameter_searches(data: TrainingData) -> dict[str, ValidationResult]:
    search_results = {}
    for name, search in SEARCHES.items():
        result = search_results[name] = validate(data, search)
        log.info(
            "Tuned %s by %s: %d settings, %.1f s",
            name,
            search.method,
            len(search.settings),
            result.seconds,
        )
    return search_results


def _compute_test_auc(
    data: TrainingData, predictors: Mapping[str, Predictor]
) -> dict[str, float]:
    metrics_df = evaluate_on_test_set(data, predictors)
    log_summary("Quality on the test rows", metrics_df.orderBy("model"))
    return dict(metrics_df.select("model", "auc").collect())


def _build_search_result_rows(
    result: ValidationResult, test_auc: float | None
) -> list[tuple]:
    return [
        (
            *params,
            validation_auc,
            params == result.best,
            test_auc if params == result.best else None,
        )
        for params, validation_auc in sorted(result.areas.items())
    ]
