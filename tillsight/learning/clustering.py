"""K-means, bisecting k-means and Gaussian mixtures over a few standardised columns.

K-means is fitted with MLlib. Fitted models store plain numeric parameters and assign segments with a column expression,
so all three types are applied and evaluated the same way. Segment IDs are derived deterministically from the centres.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice
from threading import Semaphore
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.draws import SEED
from tillsight.functions.numeric import (
    nearest_point_index,
    array_argmax,
    squared_distance,
    weighted_sum,
)
from tillsight.learning.layout import (
    make_fit_semaphore,
    repartition_deterministically,
    light_task_count,
)
from tillsight.operators.scaling import Standardizer
from tillsight.operators.segment_quality import (
    Quality,
    SegmentMoments,
    compute_segment_moments,
    evaluate_segmentation,
)

Point = Sequence[float]

MAX_ITERATIONS = 100
# Minimum variance of a component in any direction. When many rows share a value, such as a count of 1, the
# likelihood would otherwise grow without bound as a Gaussian collapses onto it.
VARIANCE_FLOOR = 1e-3
# EM has converged once an iteration improves the mean log-likelihood by less than this.
_MIXTURE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Points:
    """Clustering input: ``count`` rows with a unique ``key`` and standardised feature ``columns``."""

    rows: DataFrame
    key: str
    columns: Sequence[str]
    count: int
    all_equal: bool
    slots: Semaphore

    @classmethod
    def of(cls, df: DataFrame, key: str, scaler: Standardizer) -> "Points":
        """Repartition ``df`` once for all fits. ``scaler`` must already have been fitted and applied to it."""
        if not scaler.rows:
            raise ValueError("there are no rows to segment")
        partitioned_df = repartition_deterministically(
            df.select(key, *scaler.outputs),
            key,
            light_task_count(df.sparkSession, scaler.rows),
        )
        semaphore = make_fit_semaphore(df.sparkSession, scaler.rows)
        return cls(
            partitioned_df,
            key,
            scaler.outputs,
            scaler.rows,
            not any(scaler.deviations),
            semaphore,
        )

    def fit(
        self, estimator: Estimator, feature_columns: Sequence[Column | str]
    ) -> Model:
        """Fit an MLlib estimator to all rows using the given feature columns."""
        with self.slots:
            return estimator.fit(
                self.rows.select(
                    array_to_vector(F.array(*feature_columns)).alias("features")
                )
            )


class Clustering(Protocol):
    """Common interface for fitted clustering models."""

    centres: Sequence[Point]

    def segment(self, columns: Sequence[str]) -> Column:
        """Return each row's segment as an index into ``centres``."""


@dataclass(frozen=True)
class KMeansClustering:
    """A fitted k-means model and its number of training iterations."""

    centres: Sequence[Point]
    iterations: int

    def segment(self, columns: Sequence[str]) -> Column:
        """Return the index of the nearest centre."""
        return nearest_point_index(columns, self.centres)


@dataclass(frozen=True)
class BisectingClustering:
    """A bisecting k-means model. In split ``i``, the first child keeps the parent's ID and the second gets ``i + 1``."""

    splits: Sequence[tuple[int, KMeansClustering]]
    centres: Sequence[Point] = ()

    def segment(self, columns: Sequence[str]) -> Column:
        """Return the segment reached by following the nearer child centre at every split."""

        def descend(segment: int, start: int) -> Column:
            for step, (parent_segment, bisection) in enumerate(
                self.splits[start:], start + 1
            ):
                if parent_segment == segment:
                    first_distance, second_distance = (
                        squared_distance(columns, centre)
                        for centre in bisection.centres
                    )
                    return F.when(
                        first_distance <= second_distance, descend(segment, step)
                    ).otherwise(descend(step, step))
            return F.lit(segment)

        return descend(0, 0)


@dataclass(frozen=True)
class Mixture:
    """A Gaussian mixture model with component means, full covariance matrices and weights."""

    centres: Sequence[Point]
    covariances: Sequence[Sequence[Point]]
    weights: Sequence[float]

    def segment(self, columns: Sequence[str]) -> Column:
        """Return the index of the most probable component."""
        return array_argmax(self._log_densities(columns))

    def with_memberships(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``memberships``, the components' posterior probabilities. Uses log space to avoid underflow on outliers."""
        memberships = F.col("memberships")
        scale = F.col("_scale")
        return (
            df.withColumn("memberships", self._log_densities(columns))
            .withColumn("_scale", F.array_max(memberships))
            .withColumn(
                "memberships",
                F.transform(
                    memberships, lambda log_density: F.exp(log_density - scale)
                ),
            )
            .withColumn(
                "_scale", F.aggregate(memberships, F.lit(0.0), lambda acc, x: acc + x)
            )
            .withColumn("memberships", F.transform(memberships, lambda x: x / scale))
            .drop("_scale")
        )

    def expected_sums(self, points: np.ndarray) -> tuple[np.ndarray, float]:
        """E-step: return each component's weighted sum of outer products of (1, *point), and the log-likelihood."""
        residuals = [
            ((points - centre) @ whitening.T, log_peak)
            for centre, whitening, log_peak in self._whitened()
        ]
        log_densities = np.array(
            [
                log_peak - (residual**2).sum(axis=1) / 2
                for residual, log_peak in residuals
            ]
        )
        log_likelihoods = np.logaddexp.reduce(log_densities)
        augmented = np.column_stack([np.ones(len(points)), points])
        sufficient_stats = [
            (augmented.T * posteriors) @ augmented
            for posteriors in np.exp(log_densities - log_likelihoods)
        ]
        return np.array(sufficient_stats), float(log_likelihoods.sum())

    @classmethod
    def of_sums(cls, sufficient_stats: np.ndarray) -> "Mixture":
        """M-step: return the maximum-likelihood components, subject to the variance floor and sorted by mean."""
        components = []
        for stats in sufficient_stats:
            effective_count = max(stats[0, 0], 1e-300)
            mean = stats[0, 1:] / effective_count
            variances, eigenvectors = np.linalg.eigh(
                stats[1:, 1:] / effective_count - np.outer(mean, mean)
            )
            covariance = (
                eigenvectors * np.maximum(variances, VARIANCE_FLOOR)
            ) @ eigenvectors.T
            components.append(
                (
                    mean.tolist(),
                    covariance.tolist(),
                    float(effective_count / sufficient_stats[:, 0, 0].sum()),
                )
            )
        return cls(*zip(*sorted(components)))

    def _whitened(self) -> Iterator[tuple[Point, np.ndarray, float]]:
        """Yield each component's mean, whitening matrix and weighted log density at the mean."""
        for centre, covariance, weight in zip(
            self.centres, self.covariances, self.weights
        ):
            variances, eigenvectors = np.linalg.eigh(covariance)
            yield centre, (eigenvectors / np.sqrt(variances)).T, math.log(
                weight
            ) - float(np.log(variances).sum()) / 2

    def _log_densities(self, columns: Sequence[str]) -> Column:
        """Return each component's weighted log density, up to a shared constant."""
        log_densities = [
            log_peak
            - sum(
                F.pow(weighted_sum(columns, axis) - float(axis @ centre), 2)
                for axis in whitening
            )
            / 2
            for centre, whitening, log_peak in self._whitened()
        ]
        return F.array(*log_densities)


def fit_kmeans(
    points: Points, k: int, max_iterations: int = MAX_ITERATIONS
) -> KMeansClustering:
    """Fit up to ``k`` non-empty clusters, sorted by centre. Too few distinct points result in fewer clusters."""
    if points.all_equal:
        # MLlib fails when initialisation finds only one centre.
        return KMeansClustering([[0.0] * len(points.columns)], iterations=0)
    model = points.fit(KMeans(k=k, maxIter=max_iterations, seed=SEED), points.columns)
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
    return KMeansClustering(
        sorted(centre.tolist() for centre, size in clusters if size),
        model.summary.numIter,
    )


def fit_bisecting(
    points: Points, k: int, max_iterations: int = MAX_ITERATIONS
) -> BisectingClustering:
    """Bisect the segment with the largest squared error until there are ``k`` segments or none can be split.

    MLlib's bisecting k-means can't make its first split on centred data, and has no early stopping within a split.
    """
    splits: list[tuple[int, KMeansClustering]] = []
    segments = _compute_moments(points, BisectingClustering(splits))
    for _ in range(k - 1):
        worst_segment = max(segments, key=lambda segment: segment.squared_error)
        if not worst_segment.squared_error:
            break
        segment_df = points.rows.filter(
            BisectingClustering(splits).segment(points.columns) == worst_segment.segment
        )
        bisection = fit_kmeans(
            replace(points, rows=segment_df, count=worst_segment.size),
            2,
            max_iterations,
        )
        splits.append((worst_segment.segment, bisection))
        segments = _compute_moments(points, BisectingClustering(splits))
    return BisectingClustering(splits, [segment.mean for segment in segments])


def fit_mixture(
    points: Points, k: int, max_iterations: int = MAX_ITERATIONS
) -> Mixture:
    """Fit a ``k``-component Gaussian mixture by expectation-maximisation, initialised from the k-means centres.

    With fewer than ``k`` distinct points, some components are identical.
    """
    centres = list(islice(cycle(fit_kmeans(points, k).centres), k))
    mixture = Mixture(centres, [np.eye(len(points.columns)) / k] * k, [1 / k] * k)
    log_likelihood = -math.inf
    for _ in range(max_iterations):
        previous_log_likelihood = log_likelihood
        mixture, log_likelihood = run_em_step(points, mixture)
        if log_likelihood - previous_log_likelihood < _MIXTURE_TOLERANCE:
            break
    return mixture


def run_em_step(points: Points, mixture: Mixture) -> tuple[Mixture, float]:
    """Run one EM step and return the updated mixture and the mean log-likelihood before the update.

    Each task returns only a few sufficient statistics per component.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_sums = [
            np.append(*mixture.expected_sums(batch.to_tensor().to_numpy()))
            for batch in batches
        ]
        if batch_sums:
            yield pa.record_batch({"sums": [sum(batch_sums)]})

    partition_sums = (
        points.rows.select(*points.columns)
        .mapInArrow(aggregate_partition, "sums array<double>")
        .collect()
    )
    totals = np.sum([row.sums for row in partition_sums], axis=0)
    augmented_dim = len(points.columns) + 1
    return (
        Mixture.of_sums(totals[:-1].reshape(-1, augmented_dim, augmented_dim)),
        float(totals[-1]) / points.count,
    )


def quality_of(points: Points, clustering: Clustering) -> Quality:
    """Evaluate how well a clustering separates the points."""
    return evaluate_segmentation(
        points.rows, points.columns, clustering.segment(points.columns)
    )


def _compute_moments(points: Points, clustering: Clustering) -> list[SegmentMoments]:
    return compute_segment_moments(
        points.rows, points.columns, clustering.segment(points.columns)
    )
