"""Exact silhouette score and sum of squared errors for a segmentation, computed in two passes.

The mean squared Euclidean distance from a point to a segment's members equals its squared distance to the centroid
plus the segment's variance. Each segment's size, centroid and squared error are therefore sufficient, and no pairwise
distances are needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import ratio_or_zero, squared_distance

MAX_SEGMENTS = 1000


@dataclass(frozen=True)
class SegmentMoments:
    """A segment's size, centroid and sum of squared distances to that centroid."""

    segment: int
    size: int
    mean: Sequence[float]
    squared_error: float


@dataclass(frozen=True)
class Quality:
    """A segmentation's non-empty segments and mean silhouette score, which is None for fewer than two segments."""

    segments: Sequence[SegmentMoments]
    silhouette: float | None

    @property
    def rows(self) -> int:
        """The number of segmented rows."""
        return sum(segment.size for segment in self.segments)

    def squared_error(
        self, centroids: Sequence[Sequence[float]] | None = None
    ) -> float:
        """Return the sum of squared distances to each segment's mean, or to its entry in ``centroids`` if given."""
        total = 0.0
        for segment in self.segments:
            centroid = segment.mean if centroids is None else centroids[segment.segment]
            total += segment.squared_error + segment.size * sum(
                (a - b) ** 2 for a, b in zip(segment.mean, centroid)
            )
        return total


def compute_segment_moments(
    df: DataFrame, columns: Sequence[str], segment_id: Column
) -> list[SegmentMoments]:
    """Compute each segment's moments, ordered by ``segment_id``, which must be a non-null expression over ``df``."""
    # Use the value itself for constant columns, so distances between identical points stay exactly 0.
    varies = {name: F.min(name) < F.max(name) for name in columns}
    mean = F.array(
        *[F.when(varies[name], F.avg(name)).otherwise(F.min(name)) for name in columns]
    )
    variance = sum(
        F.when(varies[name], F.var_pop(name)).otherwise(0.0) for name in columns
    )
    moments = df.groupBy(segment_id.alias("_segment")).agg(
        F.count("*"), mean, F.count("*") * variance
    )
    moment_rows = moments.orderBy("_segment").limit(MAX_SEGMENTS + 1).collect()
    if len(moment_rows) > MAX_SEGMENTS:
        raise ValueError(
            f"more than {MAX_SEGMENTS} segments; is the segment column an id?"
        )
    return [SegmentMoments(*row) for row in moment_rows]


def evaluate_segmentation(
    df: DataFrame, columns: Sequence[str], segment_id: Column
) -> Quality:
    """Compute quality metrics for a segmentation of ``df``, which should be checkpointed."""
    segments = compute_segment_moments(df, columns, segment_id)
    return Quality(
        segments,
        (
            _mean_silhouette(df, columns, segment_id, segments)
            if len(segments) > 1
            else None
        ),
    )


def _mean_silhouette(
    df: DataFrame,
    columns: Sequence[str],
    segment_id: Column,
    segments: Sequence[SegmentMoments],
) -> float:
    mean_distances = [
        squared_distance(columns, seg.mean) + seg.squared_error / seg.size
        for seg in segments
    ]
    # Exclude the row itself from its intra-segment mean distance, which is undefined for singleton segments.
    correction_factors = [
        seg.size / (seg.size - 1) if seg.size > 1 else None for seg in segments
    ]
    segment_index = (
        F.array_position(F.lit([seg.segment for seg in segments]), segment_id).cast(
            "int"
        )
        - 1
    )
    distances_df = df.select(
        segment_index.alias("position"), F.array(*mean_distances).alias("distances")
    )

    own_distance = F.get("distances", "position")
    sorted_distances = F.sort_array("distances")
    intra_distance = own_distance * F.get(
        F.lit(correction_factors).cast("array<double>"), "position"
    )
    nearest_distance = F.when(
        sorted_distances[0] < own_distance, sorted_distances[0]
    ).otherwise(sorted_distances[1])
    silhouette_df = distances_df.select(
        intra_distance.alias("own"), nearest_distance.alias("other")
    )
    return silhouette_df.agg(
        F.avg(ratio_or_zero(F.col("other") - F.col("own"), F.greatest("own", "other")))
    ).first()[0]
