"""Candidate tree splits and feature binning, which maps each input column to a small bin index.

Input rows have a ``label`` and the columns of :meth:`Encoder.compact_columns`. The candidate splits match those MLlib
would try on plain or paired feature vectors, but each categorical feature is one column regardless of cardinality.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.learning.encoder import Encoder
from tillsight.learning.mllib_models import TreeNode, sample_threshold_rows

_THRESHOLD_SAMPLE_ROWS = 10_000


class Split(NamedTuple):
    """A ``threshold`` on a feature vector position that routes a column's bins ``low`` to ``high`` to one child."""

    position: int
    threshold: float
    column: int
    low: int
    high: int
    to_right: bool

    def goes_right(self, bins: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that exceed the threshold. ``bins`` has shape (columns, rows)."""
        if self.to_right:
            return bins[self.column] == self.high
        return (
            bins[self.column] != self.high
            if self.low
            else bins[self.column] > self.high
        )


@dataclass(frozen=True)
class Binning:
    """Thresholds per numeric feature, bin counts per column, ordered candidate splits and the feature vector size."""

    thresholds: list[list[float]]
    widths: list[int]
    splits: list[Split]
    positions: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        row_count: int,
        encoder: Encoder,
        max_bins: int,
        seed: int,
        paired: bool = True,
    ) -> "Binning":
        """Compute split thresholds from the quantiles of a bounded sample."""
        fraction = min(max(max_bins**2, _THRESHOLD_SAMPLE_ROWS) / row_count, 1.0)
        sample = [
            column.to_numpy()
            for column in sample_threshold_rows(df.drop("label"), fraction, seed)
            .toArrow()
            .columns
        ]

        def find_thresholds(values: np.ndarray) -> list[float]:
            return _quantile_thresholds(
                values, fraction * row_count, min(max_bins, row_count)
            )

        thresholds = [
            find_thresholds(values) for values in sample[: len(encoder.ranges)]
        ]
        splits = [
            Split(column, threshold, column, 0, high, False)
            for column, column_thresholds in enumerate(thresholds)
            for high, threshold in enumerate(column_thresholds)
        ]
        category_sizes = dict(enumerate(encoder.category_sizes, len(thresholds)))
        first_indicators = [
            (column, first)
            for column, size in category_sizes.items()
            for first in range(1, size + 1, 1 + paired)
        ]
        for position, (column, first) in enumerate(first_indicators, len(thresholds)):
            is_first = (sample[column] == first) * 1.0
            for threshold in find_thresholds(
                (sample[column] == first + 1) - is_first if paired else is_first
            ):
                value = first + (paired and threshold >= 0)
                splits.append(
                    Split(position, threshold, column, value, value, threshold >= 0)
                )
        widths = [
            size + 1 for size in (*map(len, thresholds), *category_sizes.values())
        ]
        return cls(thresholds, widths, splits, len(thresholds) + len(first_indicators))

    @classmethod
    def of_trees(
        cls, trees: Iterable[Mapping[int, TreeNode]], encoder: Encoder
    ) -> "Binning":
        """Build a binning from only the splits that fitted trees use on the encoder's plain vectors."""
        used_splits = {
            (node.position, node.threshold)
            for tree in trees
            for node in tree.values()
            if node.position >= 0
        }
        thresholds = [[] for _ in encoder.ranges]
        splits = []
        category_sizes = dict(enumerate(encoder.category_sizes, len(thresholds)))
        indicators = [
            (column, value)
            for column, size in category_sizes.items()
            for value in range(1, size + 1)
        ]
        for position, threshold in sorted(used_splits):
            if position < len(thresholds):
                splits.append(
                    Split(
                        position,
                        threshold,
                        position,
                        0,
                        len(thresholds[position]),
                        False,
                    )
                )
                thresholds[position].append(threshold)
            else:
                column, value = indicators[position - len(thresholds)]
                splits.append(Split(position, threshold, column, value, value, True))
        widths = [
            size + 1 for size in (*map(len, thresholds), *category_sizes.values())
        ]
        return cls(thresholds, widths, splits, len(thresholds) + len(indicators))

    @cached_property
    def cell_ranges(self) -> np.ndarray:
        """A (3, splits) array: ``low`` and ``high`` as indices into all columns' concatenated bins, and ``to_right``."""
        offsets = np.cumsum([0, *self.widths])
        ranges = [
            (
                offsets[split.column] + split.low,
                offsets[split.column] + split.high,
                split.to_right,
            )
            for split in self.splits
        ]
        return np.array(ranges, int).reshape(-1, 3).T

    @property
    def bin_type(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(max(self.widths))

    def bins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the bin indices of a record batch, with shape (columns, rows)."""
        return self.column_bins(batch.drop_columns("label").columns)

    def column_bins(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return the bin indices of the encoder's compact columns, with shape (columns, rows)."""
        arrays = [column.to_numpy() for column in columns]
        arrays[: len(self.thresholds)] = map(np.searchsorted, self.thresholds, arrays)
        return np.array(arrays).astype(self.bin_type)


class TreeRouter:
    """Routes binned rows through trees using bit masks, traversing depth first to keep the masks in the CPU cache.

    A tree's route holds each node's 1-based split index, or 0 for a leaf. A negative index swaps the children.
    """

    def __init__(
        self, splits: Sequence[Split], bins: np.ndarray, routes: Iterable[np.ndarray]
    ) -> None:
        self._size = bins.shape[1]
        signed_ids = set(np.unique(np.concatenate(list(routes))).tolist()) - {0}
        right_masks = {
            split_id: np.packbits(splits[split_id - 1].goes_right(bins))
            for split_id in set(map(abs, signed_ids))
        }
        self._sides = {
            signed_id: (
                right_masks[signed_id] if signed_id > 0 else ~right_masks[-signed_id]
            )
            for signed_id in signed_ids
        }

    def places(self, route: np.ndarray) -> np.ndarray:
        """Return each row's 0-based node offset in the level below the route. Rows that reach a leaf continue left."""
        signed_ids = route.tolist()
        root_mask = np.full(math.ceil(self._size / 8), 255, np.uint8)
        right_masks_by_level = [
            np.zeros_like(root_mask) for _ in range(len(signed_ids).bit_length() - 1)
        ]
        stack = [(1, root_mask)] if right_masks_by_level else []
        while stack:
            node, node_mask = stack.pop()
            if signed_ids[node]:
                right_mask = node_mask & self._sides[signed_ids[node]]
                right_masks_by_level[node.bit_length() - 1] |= right_mask
                if 2 * node < len(signed_ids):
                    node_mask ^= right_mask
                    stack += (2 * node, node_mask), (2 * node + 1, right_mask)
        node_offsets = np.zeros(self._size, np.uint8)
        for right_mask in right_masks_by_level:
            node_offsets += node_offsets
            node_offsets += np.unpackbits(right_mask, count=self._size)
        return node_offsets


def build_crosstab_indices(
    widths: Sequence[int], bins: np.ndarray, max_cells: int
) -> tuple[list[list[int]], list[np.ndarray]]:
    """Group all columns into small crosstabs of adjacent columns. Return the shapes and each row's cell index in each."""
    shapes, cell_indices = [], []
    for width, column_bins in zip(widths, bins):
        if shapes and math.prod(shapes[-1]) * width <= max_cells:
            shapes[-1].append(width)
            cell_indices[-1] = cell_indices[-1] * np.uint16(width) + column_bins
        else:
            shapes.append([width])
            cell_indices.append(column_bins)
    return shapes, cell_indices


def marginalise_crosstabs(
    shapes: Sequence[Sequence[int]], crosstabs: Iterable[np.ndarray]
) -> np.ndarray:
    """Reduce each node's crosstabs (see :func:`build_crosstab_indices`) to per-bin sums for every column."""
    marginals = [
        np.einsum(crosstab.reshape(-1, *shape), range(len(shape) + 1), [0, axis + 1])
        for crosstab, shape in zip(crosstabs, shapes)
        for axis in range(len(shape))
    ]
    return np.hstack(marginals)


def _quantile_thresholds(
    sample: np.ndarray, expected_size: float, bins: int
) -> list[float]:
    """Return midpoints that give roughly equal-frequency bins. Any shortfall from ``expected_size`` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 1e-9:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < bins:
        return midpoints
    thresholds = []
    cumulative_counts = np.cumsum(counts).tolist()
    target_count = expected_size / bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += expected_size / bins
    return thresholds
