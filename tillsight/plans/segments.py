"""Customer segmentation on standardised recency, frequency and monetary (RFM) features."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.concurrency import map_concurrently, run_concurrently
from tillsight.functions.numeric import nearest_point_index
from tillsight.learning.clustering import (
    Clustering,
    KMeansClustering,
    Point,
    fit_bisecting,
    fit_kmeans,
    fit_mixture,
    quality_of,
)
from tillsight.operators.principal_components import with_principal_components
from tillsight.operators.scaling import Standardizer
from tillsight.operators.segment_quality import Quality
from tillsight.plans.customers import (
    RFM_COLUMNS,
    REFERENCE_DATE,
    ScaledCustomers,
    load_scaled_customers,
)
from tillsight.plans.segment_views import profile_segments
from tillsight.reporting import log, log_summary
from tillsight.sources.files import join_path, read_json_document, write_json_document
from tillsight.sources.literals import create_literal_df
from tillsight.sources.schemas import CUSTOMER
from tillsight.sources.text_files import write_csv
from tillsight.sources.versions import get_latest_version_path, publish_version
from tillsight.sources.workspace import resolve_output_folder

SEGMENT_COUNTS = range(2, 9)
DEFAULT_SEGMENTS = 4
SWEEP_ITERATIONS = 50
SEGMENTS_FILE = "customer_segments.csv"
MODEL_FOLDER = "models/segments"
_METADATA_FILE = "segments.json"

# (segment ID, RFM feature, min or max) rules, applied in order. Each selects one of the unassigned centroids.
_PERSONA_ASSIGNMENT_RULES = (
    (3, "monetary", max),
    (1, "frequency", max),
    (0, "recency", max),
    (2, "recency", min),
)


@dataclass(frozen=True)
class SegmentModel:
    """The fitted scaler and k-means centroids needed to assign new customers to segments."""

    scaling: Standardizer
    centres: Sequence[Point]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid after standardising with the fitted scaler."""
        nearest_index = nearest_point_index(self.scaling.outputs, self.centres)
        return self.scaling.apply(customers).select(
            *customers.columns, nearest_index.alias("segment")
        )

    def with_centres(self, segmented_df: DataFrame) -> DataFrame:
        """Add the centroid of each row's segment, in the original feature units."""
        values_by_feature = zip(
            self.scaling.columns, zip(*map(self.scaling.restore, self.centres))
        )
        centroid_columns = {
            f"centre_{name}": F.get(F.lit(list(values)), "segment")
            for name, values in values_by_feature
        }
        return segmented_df.withColumns(centroid_columns)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``, making it the one :meth:`load` returns."""
        publish_version(
            spark,
            folder,
            lambda path: write_json_document(
                spark, join_path(path, _METADATA_FILE), asdict(self)
            ),
        )
        log.info("Saved %s", folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SegmentModel":
        """Load the latest model version from ``folder``."""
        metadata = read_json_document(
            spark, join_path(get_latest_version_path(spark, folder), _METADATA_FILE)
        )
        return cls(Standardizer(**metadata["scaling"]), metadata["centres"])


@dataclass(frozen=True)
class Sweep:
    """A k-means model and its quality metrics for each candidate number of segments, k."""

    models: Mapping[int, KMeansClustering]
    qualities: Mapping[int, Quality]

    @classmethod
    def run(
        cls, customers: ScaledCustomers, k_values: Sequence[int] = SEGMENT_COUNTS
    ) -> "Sweep":
        """Fit and evaluate a model for each k concurrently."""
        points = customers.points

        def fit_and_evaluate(k: int) -> tuple[KMeansClustering, Quality]:
            model = fit_kmeans(points, k, SWEEP_ITERATIONS)
            return model, quality_of(points, model)

        models, metrics = zip(
            *map_concurrently(points.rows.sparkSession, fit_and_evaluate, k_values)
        )
        return cls(dict(zip(k_values, models)), dict(zip(k_values, metrics)))

    @property
    def best_count(self) -> int:
        """The k with the highest silhouette score; ties go to the smaller k."""
        scored_k_values = [
            k
            for k in sorted(self.qualities)
            if self.qualities[k].silhouette is not None
        ]
        return max(
            scored_k_values,
            key=lambda k: self.qualities[k].silhouette,
            default=min(self.qualities),
        )

    def best_model(self, customers: ScaledCustomers) -> KMeansClustering:
        """Return the model for the best k, refitted with the full iteration limit unless it already converged."""
        model = self.models[self.best_count]
        if model.iterations >= SWEEP_ITERATIONS:
            model = fit_kmeans(customers.points, self.best_count)
        return order_centroids_by_persona(model)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the sweep metrics with one row per k."""
        rows = [
            (k, q.rows, q.squared_error(), q.silhouette, k == self.best_count)
            for k, q in self.qualities.items()
        ]
        return create_literal_df(
            spark,
            rows,
            "k int, customers bigint, wssse double, silhouette double, is_best boolean",
        )


def order_centroids_by_persona(model: KMeansClustering) -> KMeansClustering:
    """Reorder the centroids so segment IDs match the dashboard's four personas; any extra centroids come last."""
    unassigned, assigned = list(model.centres), {}
    for segment, feature, selector in _PERSONA_ASSIGNMENT_RULES:
        if segment < len(model.centres):
            values = [centroid[RFM_COLUMNS.index(feature)] for centroid in unassigned]
            assigned[segment] = unassigned.pop(values.index(selector(values)))
    return replace(
        model, centres=[assigned[segment] for segment in sorted(assigned)] + unassigned
    )


def segment_customers(customers: ScaledCustomers, model_dir: str) -> DataFrame:
    """Select the number of segments, save the model and return each customer's RFM features and ``segment``."""
    spark = customers.rows.sparkSession
    sweep = Sweep.run(customers)
    log_summary("Segment counts tried", sweep.table(spark))
    model = SegmentModel(customers.scaling, sweep.best_model(customers).centres)
    model.save(spark, model_dir)
    segmented_df = model.assign(customers.rows.select(CUSTOMER, *RFM_COLUMNS))
    log_summary("Segments", profile_segments(segmented_df).orderBy("segment"))
    return segmented_df


def customer_segmentation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    reference_date: date = REFERENCE_DATE,
) -> DataFrame:
    """Segment all customers with k-means, selecting k by silhouette score, and save the segments and model."""
    folder = resolve_output_folder(spark, output_dir, SEGMENTS_FILE)
    segmented_df = segment_customers(
        load_scaled_customers(spark, data_dir, reference_date),
        join_path(folder, MODEL_FOLDER),
    )
    write_csv(segmented_df, join_path(folder, SEGMENTS_FILE))
    return segmented_df


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 8 and report the silhouette score and squared error (WSSSE) of each."""
    return Sweep.run(load_scaled_customers(spark, data_dir)).table(spark)


def segment_bisecting(
    spark: SparkSession, data_dir: str, *, segments: int = DEFAULT_SEGMENTS
) -> DataFrame:
    """Segment customers with bisecting k-means."""
    customers = load_scaled_customers(spark, data_dir)
    segment = fit_bisecting(customers.points, segments).segment(
        customers.scaling.outputs
    )
    return customers.rows.select(CUSTOMER, *RFM_COLUMNS, segment.alias("segment"))


def segment_gaussian_mixture(
    spark: SparkSession, data_dir: str, *, segments: int = DEFAULT_SEGMENTS
) -> DataFrame:
    """Fit a Gaussian mixture and return each customer's membership probabilities and most likely segment."""
    customers = load_scaled_customers(spark, data_dir)
    mixture = fit_mixture(customers.points, segments)
    feature_columns = customers.scaling.outputs
    memberships_df = mixture.with_memberships(customers.rows, feature_columns)
    return memberships_df.select(
        CUSTOMER,
        *RFM_COLUMNS,
        mixture.segment(feature_columns).alias("segment"),
        "memberships",
    )


def segment_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means, bisecting k-means and a Gaussian mixture, all using the best k from the k-means sweep."""
    customers = load_scaled_customers(spark, data_dir)
    k, models = _fit_candidate_models(customers)
    quality_by_model = dict(
        zip(
            models,
            map_concurrently(
                spark, partial(quality_of, customers.points), models.values()
            ),
        )
    )
    sizes = [
        (name, segment.segment, segment.size, *customers.scaling.restore(segment.mean))
        for name, quality in quality_by_model.items()
        for segment in quality.segments
    ]
    sizes_schema = "model string, segment int, customers bigint, recency double, frequency double, monetary double"
    log_summary(
        "Segment sizes and means", create_literal_df(spark, sizes, sizes_schema)
    )
    results = [
        (
            name,
            k,
            quality.rows,
            len(quality.segments),
            quality.silhouette,
            quality.squared_error(models[name].centres),
        )
        for name, quality in quality_by_model.items()
    ]
    schema = "model string, k int, customers bigint, segments int, silhouette double, wssse double"
    return create_literal_df(spark, results, schema)


def segment_model_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project customers onto two shared principal components, with their segment under each of the three models."""
    customers = load_scaled_customers(spark, data_dir)
    _, models = _fit_candidate_models(customers)
    segments = {
        name: model.segment(customers.scaling.outputs) for name, model in models.items()
    }
    projected_df = with_principal_components(customers.rows, customers.scaling.outputs)
    unpivoted_df = projected_df.withColumns(segments).unpivot(
        [CUSTOMER, "pc1", "pc2"], list(segments), "model", "segment"
    )
    return unpivoted_df.select("model", CUSTOMER, "segment", "pc1", "pc2")


def _fit_candidate_models(
    customers: ScaledCustomers,
) -> tuple[int, dict[str, Clustering]]:
    sweep = Sweep.run(customers)
    fit_tasks = {
        "kmeans": lambda: sweep.best_model(customers),
        "bisecting": lambda: fit_bisecting(customers.points, sweep.best_count),
        "gaussian_mixture": lambda: fit_mixture(customers.points, sweep.best_count),
    }
    return sweep.best_count, dict(
        zip(
            fit_tasks,
            run_concurrently(customers.rows.sparkSession, *fit_tasks.values()),
        )
    )
