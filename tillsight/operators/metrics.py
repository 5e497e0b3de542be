"""Model evaluation metrics. Functions that take ``group_cols`` can evaluate multiple models in one pass.

Classification inputs have binary ``label`` and ``prediction`` columns and a ``score`` that increases with the
likelihood of label 1; null and NaN scores rank lowest. Regression inputs have ``actual``, ``predicted`` and
``residual`` columns.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import ratio_or_zero
from tillsight.operators.ranking import (
    Ordering,
    select_top_n,
    with_rank,
    with_running_totals,
)
from tillsight.operators.statistics import as_doubles, stack, summarize_columns
from tillsight.sources.workspace import checkpoint_df

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
WEIGHTED_SCORES = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
OVERFIT_GAP = 0.05
_COMPARISON_DECIMALS = 9


def confusion_matrix(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``tn``, ``fp``, ``fn`` and ``tp`` counts."""
    return predictions.groupBy(*group_cols).agg(*_confusion_counts(F.col("prediction")))


def with_confusion_scores(confusion: DataFrame) -> DataFrame:
    """Add accuracy, plus positive-class and support-weighted precision, recall and F1."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    total = tn + fp + fn + tp
    positive = _class_scores(tp, fp, fn)
    negative = _class_scores(tn, fn, fp)
    weighted = {
        name: (tp + fn) * positive[name] + (tn + fp) * negative[name]
        for name in positive
    }
    return confusion.withColumns(
        {
            "accuracy": ratio_or_zero(tn + tp, total),
            **{f"positive_{name}": score for name, score in positive.items()},
            **{
                f"weighted_{name}": ratio_or_zero(score, total)
                for name, score in weighted.items()
            },
        }
    )


def balanced_accuracy() -> Column:
    """Return the mean per-class recall of a confusion matrix, which equals the ROC AUC of binary predictions."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return (ratio_or_zero(tp, tp + fn) + ratio_or_zero(tn, tn + fp)) / 2


def exact_auc(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ROC AUC, which is null if either class is missing."""
    per_score = predictions.groupBy(*group_cols, _score_or_null()).agg(*_label_counts())
    return (
        with_running_totals(per_score, ["score"], ["negatives"], group_cols)
        .groupBy(*group_cols)
        .agg(*_auc_aggregates())
    )


def binned_auc(predictions: DataFrame, num_thresholds: int = 1000) -> DataFrame:
    """Approximate :func:`exact_auc` to within about ``1 / num_thresholds`` without sorting the scores.

    Thresholds are score quantiles. Each threshold also gets its own bin, so a heavily tied score is not merged with
    neighbouring scores.
    """
    score = F.coalesce(_score_or_null().cast("double"), F.lit(-math.inf))
    scores = checkpoint_df(predictions.select("label", score.alias("score")))
    cutoffs = scores.approxQuantile(
        "score",
        [i / num_thresholds for i in range(num_thresholds)],
        0.1 / num_thresholds,
    )
    splits = sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *cutoffs,
            *(math.nextafter(cutoff, math.inf) for cutoff in cutoffs),
        }
    )
    binned = Bucketizer(splits=splits, inputCol="score", outputCol="bin").transform(
        scores
    )
    lower_bins_window = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    return (
        binned.groupBy("bin")
        .agg(*_label_counts())
        .withColumn(
            "negatives_before", F.zeroifnull(F.sum("negatives").over(lower_bins_window))
        )
        .agg(*_auc_aggregates())
    )


def evaluate_classifier(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, weighted metrics and exact ROC AUC in one pass over ``predictions``."""
    counts = [*_label_counts(), *_confusion_counts(F.col("prediction"))]
    per_score = predictions.groupBy(*group_cols, _score_or_null()).agg(*counts)
    totals = (
        with_running_totals(per_score, ["score"], ["negatives"], group_cols)
        .groupBy(*group_cols)
        .agg(*[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS], *_auc_aggregates())
    )
    return with_confusion_scores(totals).select(
        *group_cols, *CONFUSION_CELLS, *WEIGHTED_SCORES, "auc"
    )


def overfit_gaps(predictions: DataFrame, max_gap: float = OVERFIT_GAP) -> DataFrame:
    """Compare accuracy and ROC AUC by ``is_test``, flagging where train exceeds test by more than ``max_gap``."""
    split_metrics = evaluate_classifier(predictions, ["is_test"])
    is_test = F.col("is_test")
    gap = F.col("train_value") - F.col("test_value")
    return (
        stack(
            split_metrics,
            as_doubles(["accuracy", "auc"]),
            "metric",
            "value",
            keep=["is_test"],
        )
        .groupBy("metric")
        .agg(
            F.max(F.when(~is_test, F.col("value"))).alias("train_value"),
            F.max(F.when(is_test, F.col("value"))).alias("test_value"),
        )
        .withColumns({"gap": gap, "overfit": gap > max_gap})
    )


def evaluate_regressor(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE, R-squared, signed residual statistics and the percentages of small and large errors."""
    residual = F.col("residual")
    abs_error = F.abs(residual)
    mse = F.avg(residual * residual)
    error_bands = {
        "pct_under_50": abs_error < 50,
        "pct_under_100": abs_error < 100,
        "pct_over_200": abs_error > 200,
    }
    return predictions.groupBy(*group_cols).agg(
        F.count(residual).alias("rows"),
        F.sqrt(mse).alias("rmse"),
        F.avg(abs_error).alias("mae"),
        F.when(
            F.min("actual") < F.max("actual"),
            1 - F.try_divide(mse, F.var_pop("actual")),
        ).alias("r2"),
        F.avg(residual).alias("residual_mean"),
        F.stddev_samp(residual).alias("residual_stddev"),
        F.min(residual).alias("residual_min"),
        F.max(residual).alias("residual_max"),
        *[
            (100 * F.avg(in_band.cast("double"))).alias(name)
            for name, in_band in error_bands.items()
        ],
    )


def calibration(
    predictions: DataFrame, key: str, band: tuple[float, float], coverage: float = 0.95
) -> DataFrame:
    """Compute calibration statistics by ascending decile of predicted value. Predictions must be positive.

    ``pct_in_band`` is the percentage of rows whose actual-to-predicted ratio is within ``band``. ``lower_factor`` and
    ``upper_factor`` are the approximate bounds of the central interval containing ``coverage`` of those ratios.
    """
    numbered = with_running_totals(
        predictions.withColumn("row", F.lit(1)), ["predicted", key], ["row"]
    )
    decile = F.floor(10 * F.col("row_before") / F.col("row_total")).cast("int") + 1
    ratio = F.col("actual") / F.col("predicted")
    ratio_bounds = F.percentile_approx(ratio, [(1 - coverage) / 2, (1 + coverage) / 2])
    return numbered.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("rows"),
        F.avg("predicted").alias("mean_predicted"),
        F.avg("actual").alias("mean_actual"),
        F.stddev_samp(F.col("actual") - F.col("predicted")).alias("residual_stddev"),
        (100 * F.avg(ratio.between(*band).cast("double"))).alias("pct_in_band"),
        ratio_bounds[0].alias("lower_factor"),
        ratio_bounds[1].alias("upper_factor"),
    )


def smallest_errors(predictions: DataFrame, key: str, n: int = 20) -> DataFrame:
    """Return the ``n`` rows with the smallest absolute error, breaking ties by ascending key."""
    errors = predictions.select(
        key, "actual", "predicted", F.abs("residual").alias("abs_error")
    )
    return select_top_n(
        errors.filter(F.col("abs_error").isNotNull()), ["abs_error", key], n
    )


def leaderboard(
    results: DataFrame,
    metrics: Sequence[str],
    lower_is_better: Sequence[str] = (),
    ties: Ordering = ("model",),
) -> DataFrame:
    """Unpivot to one row per ``model`` and non-null metric, rank the models on each metric and flag the best."""
    id_cols = [name for name in results.columns if name not in metrics]
    scores = stack(
        results, as_doubles(metrics), "metric", "score", keep=id_cols
    ).dropna(subset="score")
    sort_key = F.round("score", _COMPARISON_DECIMALS) * F.when(
        F.col("metric").isin(*lower_is_better), -1
    ).otherwise(1)
    ranked = with_rank(scores, [sort_key.desc(), *ties], ["metric"])
    return ranked.select(
        "model", "metric", "score", "rank", (F.col("rank") == 1).alias("is_best")
    )


def classifier_leaderboard(
    predictions: DataFrame, model_cols: Sequence[str]
) -> DataFrame:
    """Build a :func:`leaderboard` from one binary prediction column per model. Ties go to the model listed first."""
    confusion = summarize_columns(
        predictions, model_cols, _confusion_counts, name="model"
    )
    auc = balanced_accuracy().alias("auc")
    results = with_confusion_scores(confusion).select(
        "model", *aliased_weighted_scores(), auc
    )
    return leaderboard(
        results,
        results.columns[1:],
        ties=[F.array_position(F.lit(list(model_cols)), F.col("model"))],
    )


def aliased_weighted_scores() -> list[Column]:
    """Return the weighted metric columns aliased for reporting as accuracy, precision, recall and f1."""
    return [
        F.col(name).alias(name.removeprefix("weighted_")) for name in WEIGHTED_SCORES
    ]


def _score_or_null() -> Column:
    return F.when(~F.isnan("score"), F.col("score")).alias("score")


def _confusion_counts(prediction: Column) -> list[Column]:
    return [
        F.count_if((F.col("label") == label) & (prediction == predicted)).alias(cell)
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]


def _label_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ]


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _auc_aggregates() -> list[Column]:
    """Build AUC aggregates over per-score counts using the Mann-Whitney U statistic, where tied pairs count as half."""
    positives = F.zeroifnull(F.sum("positives"))
    negatives = F.zeroifnull(F.sum("negatives"))
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_before") + F.col("negatives") / 2)
    )
    auc = F.try_divide(u_statistic, positives.cast("double") * negatives)
    return [
        positives.alias("positives"),
        negatives.alias("negatives"),
        auc.alias("auc"),
    ]
