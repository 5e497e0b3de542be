"""Build the dashboard's six export files and the report tables derived from them."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently, run_concurrently
from tillsight.learning.learners import CLASSIFIERS
from tillsight.operators.metrics import leaderboard, evaluate_regressor, smallest_errors
from tillsight.plans import (
    baskets,
    order_value,
    recommendations,
    satisfaction,
    segments,
)
from tillsight.plans.customers import RFM_COLUMNS, REFERENCE_DATE, load_scaled_customers
from tillsight.plans.master import MASTER_SOURCES, has_stored_master, order_master
from tillsight.plans.satisfaction_search import fit_and_tune
from tillsight.plans.segment_views import (
    PLOT_SAMPLE_SIZE,
    profile_segments,
    sample_segments,
    score_segmentation,
    compute_box_plot_stats,
    build_segment_report,
)
from tillsight.reporting import log
from tillsight.sources.catalog import Catalog
from tillsight.sources.files import (
    exists,
    join_path,
    publish,
    read_json_document,
    write_json_document,
)
from tillsight.sources.literals import create_literal_df
from tillsight.sources.schemas import CUSTOMER, to_ddl
from tillsight.sources.text_files import read_csv_header, read_csv, read_json, write_csv
from tillsight.sources.versions import get_latest_version_path
from tillsight.sources.workspace import resolve_output_folder, materialize

SEGMENTS_FILE = "rfm_clusters.csv"
# The header that the dashboard expects in the segments file.
SEGMENTS_COLUMNS = {
    CUSTOMER: "string",
    "Recency": "int",
    "Frequency": "bigint",
    "Monetary": "double",
    "prediction": "int",
}
FILE_SCHEMAS = {
    satisfaction.RESULTS_FILE: satisfaction.RESULTS_SCHEMA,
    order_value.RESULTS_FILE: order_value.RESULTS_SCHEMA,
    SEGMENTS_FILE: to_ddl(SEGMENTS_COLUMNS),
    baskets.RULES_FILE: baskets.RULES_SCHEMA,
    **dict.fromkeys(
        recommendations.DICTIONARY_FILES.values(), recommendations.DICTIONARY_SCHEMA
    ),
}
CLOSEST_PREDICTIONS_FILE = "closest_predictions.csv"
SAMPLE_FILE = "segment_sample.csv"
_INPUTS_FOLDER = "inputs"
_INPUTS_MANIFEST = "inputs.json"


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    reference_date: date = REFERENCE_DATE,
) -> DataFrame:
    """Run the full pipeline, export the dashboard's six files and return their record counts.

    Each file is published only once it is complete. Rerunning an interrupted export with the same ``output_dir``
    builds only the missing files, from the same stored master table. Raises ``ValueError`` if the folder was
    initialised with different source files or a different reference date.
    """
    folder = _ensure_exports(
        spark, data_dir, output_dir, list(FILE_SCHEMAS), reference_date
    )
    if missing := find_missing_files(spark, folder):
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")
    counts = map_concurrently(
        spark, lambda name: read_export(spark, folder, name).count(), FILE_SCHEMAS
    )
    return create_literal_df(
        spark, zip(FILE_SCHEMAS, counts), "file_name string, record_count bigint"
    )


def find_missing_files(spark: SparkSession, export_dir: str) -> list[str]:
    """Return the names of the dashboard files missing from ``export_dir``."""
    return [
        name for name in FILE_SCHEMAS if not exists(spark, join_path(export_dir, name))
    ]


def read_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read a dashboard export file with its declared schema."""
    reader = read_json if name.endswith(".json") else read_csv
    return reader(spark, join_path(export_dir, name), FILE_SCHEMAS[name])


def exported_leaderboard(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Rank the exported classifiers and regressors on each of their metrics and flag the best.

    Without an ``export_dir``, the models are first trained and their two result files written. Missing metrics and
    non-positive AUC values are not ranked.
    """
    export_dir = export_dir or _ensure_exports(
        spark, data_dir, None, [satisfaction.RESULTS_FILE, order_value.RESULTS_FILE]
    )

    def rank_models(task: str, name: str) -> DataFrame:
        results = read_export(spark, export_dir, name)
        if "auc" in results.columns:
            results = results.withColumn("auc", F.when(F.col("auc") > 0, F.col("auc")))
        rankings = leaderboard(
            results, results.columns[1:], lower_is_better=["rmse", "mae", "train_time"]
        )
        return rankings.select(F.lit(task).alias("task"), "*")

    classifiers = rank_models("satisfaction", satisfaction.RESULTS_FILE)
    return classifiers.unionByName(rank_models("order_value", order_value.RESULTS_FILE))


def best_regressor_residual_report(
    spark: SparkSession,
    data_dir: str,
    *,
    export_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Bin and summarise the test residuals of the best order value model, and write its 20 closest predictions.

    Without an ``export_dir``, the regressors are first compared, which stores the best one's test predictions.
    """
    folder = resolve_output_folder(spark, output_dir, CLOSEST_PREDICTIONS_FILE)
    if export_dir is None:
        order_value.order_value_model_comparison(spark, data_dir, output_dir=folder)
    predictions = _read_best_predictions(spark, export_dir or folder)
    write_csv(
        smallest_errors(predictions, "order_id"),
        join_path(folder, CLOSEST_PREDICTIONS_FILE),
    )
    metrics = evaluate_regressor(predictions, ["model"]).withColumnRenamed(
        "rows", "test_rows"
    )
    bins = order_value.bin_residuals(predictions)
    return bins.withColumn("quality", metrics.select(F.struct("*")).scalar()).select(
        *bins.columns, "quality.*"
    )


def exported_segment_report(
    spark: SparkSession,
    data_dir: str,
    *,
    segments_file: str | None = None,
    output_dir: str | None = None,
    chosen: Sequence[int] | None = None,
) -> DataFrame:
    """Summarise each exported segment's RFM features and write a plotting sample of the ``chosen`` segments, or all.

    ``segments_file`` comes from ``customer_segmentation`` or ``dashboard_export``. Without one, the customers are
    first segmented.
    """
    folder = resolve_output_folder(spark, output_dir, SAMPLE_FILE)
    if segments_file is None:
        segments.customer_segmentation(spark, data_dir, output_dir=folder)
        segments_file = join_path(folder, segments.SEGMENTS_FILE)
    customers = materialize(_read_segments(spark, segments_file))
    write_csv(sample_segments(customers, chosen), join_path(folder, SAMPLE_FILE))
    return build_segment_report(customers)


def exported_value_errors(spark: SparkSession, export_dir: str) -> DataFrame:
    """Summarise the errors of the best order value model on the test set."""
    return order_value.summarize_errors(_read_best_predictions(spark, export_dir))


def exported_residual_histogram(spark: SparkSession, export_dir: str) -> DataFrame:
    """Bin the residuals of the best order value model on the test set."""
    return order_value.bin_residuals(_read_best_predictions(spark, export_dir))


def exported_closest_predictions(
    spark: SparkSession, export_dir: str, *, count: int = 20
) -> DataFrame:
    """List the test orders on which the best order value model has the smallest errors."""
    return smallest_errors(_read_best_predictions(spark, export_dir), "order_id", count)


def exported_segment_quality(spark: SparkSession, export_dir: str) -> DataFrame:
    """Score the exported segmentation by exact silhouette and squared error."""
    return score_segmentation(_read_exported_customers(spark, export_dir))


def exported_segment_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile each exported segment by role, size, and the mean and spread of its RFM features."""
    return profile_segments(_read_exported_customers(spark, export_dir))


def exported_segment_boxes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute the five-number summary of each RFM feature in each exported segment."""
    return compute_box_plot_stats(_read_exported_customers(spark, export_dir))


def exported_segment_sample(
    spark: SparkSession,
    export_dir: str,
    *,
    chosen: Sequence[int] | None = None,
    size: int = PLOT_SAMPLE_SIZE,
) -> DataFrame:
    """Draw a deterministic sample of the exported customers in the ``chosen`` segments (all by default)."""
    return sample_segments(_read_exported_customers(spark, export_dir), chosen, size)


def _read_best_predictions(spark: SparkSession, export_dir: str) -> DataFrame:
    return spark.read.parquet(
        get_latest_version_path(
            spark, join_path(export_dir, order_value.BEST_PREDICTIONS_FOLDER)
        )
    )


def _read_exported_customers(spark: SparkSession, export_dir: str) -> DataFrame:
    return _read_segments(spark, join_path(export_dir, SEGMENTS_FILE))


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read a segments file with the library's or the dashboard's header, normalising to the library's column names."""
    columns = [CUSTOMER, *RFM_COLUMNS, "segment"]
    header = columns if "segment" in read_csv_header(spark, path) else SEGMENTS_COLUMNS
    return read_csv(
        spark, path, to_ddl(dict(zip(header, SEGMENTS_COLUMNS.values())))
    ).toDF(*columns)


def _ensure_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    names: Sequence[str],
    reference_date: date = REFERENCE_DATE,
) -> str:
    """Build any of the named files that are missing from the output folder, and return the folder."""
    folder = resolve_output_folder(spark, output_dir)
    inputs = {
        "sources": Catalog(spark, data_dir).signature(*MASTER_SOURCES),
        "reference date": str(reference_date),
    }
    inputs_dir = join_path(folder, _INPUTS_FOLDER)
    if not exists(spark, inputs_dir):
        publish(
            spark,
            inputs_dir,
            lambda path: write_json_document(
                spark, join_path(path, _INPUTS_MANIFEST), inputs
            ),
        )
    if changed := sorted(
        dict(
            inputs.items()
            - read_json_document(spark, join_path(inputs_dir, _INPUTS_MANIFEST)).items()
        )
    ):
        raise ValueError(
            f"the {' and the '.join(changed)} changed since {folder} was begun; choose another folder"
        )
    if missing := [name for name in find_missing_files(spark, folder) if name in names]:
        log.info("To build: %s", ", ".join(missing))
        _build(
            spark,
            _ensure_stored_master(spark, data_dir, folder),
            folder,
            missing,
            reference_date,
        )
    return folder


def _ensure_stored_master(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Return a folder with a stored master table, building it if needed, so the sources are joined only once."""
    for candidate in (folder, data_dir):
        if has_stored_master(spark, candidate):
            return candidate
    order_master(spark, data_dir, output_dir=folder)
    return folder


def _build(
    spark: SparkSession,
    master_dir: str,
    folder: str,
    names: Sequence[str],
    reference_date: date,
) -> None:
    """Build the named files. If one builder fails, the others still complete and their output is kept.

    Builders that record training times run sequentially, after the others have run concurrently.
    """

    def export_classifier_results() -> None:
        data = satisfaction.prepare_satisfaction_data(spark, master_dir)
        predictors, _ = fit_and_tune(data, list(CLASSIFIERS))
        satisfaction.write_results(
            satisfaction.evaluate_on_test_set(data, predictors), predictors, folder
        )

    def export_regressor_results() -> None:
        order_value.order_value_model_comparison(spark, master_dir, output_dir=folder)

    def export_segments() -> None:
        customers = load_scaled_customers(spark, master_dir, reference_date)
        segmented = segments.segment_customers(
            customers, join_path(folder, segments.MODEL_FOLDER)
        )
        write_csv(segmented.toDF(*SEGMENTS_COLUMNS), join_path(folder, SEGMENTS_FILE))

    def export_rules() -> None:
        baskets.association_rules_export(spark, master_dir, output_dir=folder)

    def export_dictionaries() -> None:
        kinds = [
            kind
            for kind, name in recommendations.DICTIONARY_FILES.items()
            if name in names
        ]
        recommendations.export_dictionaries(
            recommendations.product_ratings(spark, master_dir), folder, kinds
        )

    builders = {
        satisfaction.RESULTS_FILE: export_classifier_results,
        order_value.RESULTS_FILE: export_regressor_results,
        SEGMENTS_FILE: export_segments,
        baskets.RULES_FILE: export_rules,
        **dict.fromkeys(recommendations.DICTIONARY_FILES.values(), export_dictionaries),
    }
    pending = dict.fromkeys(builders[name] for name in names)
    timed = (export_classifier_results, export_regressor_results)
    with ExitStack() as exit_stack:
        for builder in pending.keys() & timed:
            exit_stack.callback(builder)
        run_concurrently(
            spark, *[builder for builder in pending if builder not in timed]
        )
