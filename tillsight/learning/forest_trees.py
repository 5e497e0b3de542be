"""Random forest trees, grown level by level from complex-valued histograms (row count + i * label sum)."""

from typing import NamedTuple

import numpy as np

from tillsight.learning.binning import Binning
from tillsight.learning.mllib_models import TreeNode

# Gain differences below this fraction of a node's mean squared label may be due to rounding error alone.
_TIE_TOLERANCE = 1e-9


class SplitCandidates(NamedTuple):
    """Candidate split features for a routing table's leaves. ``values`` holds the category, or 0 if numeric."""

    route: np.ndarray
    places: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class Tree:
    """A tree being trained. The root is node 1, node n has children 2n and 2n + 1, and ``open`` nodes may split.

    Each node's statistics are its row count, label sum and sum of squared labels.
    """

    def __init__(self, binning: Binning, depth: int, is_classifier: bool) -> None:
        self.open = np.array([1])
        self._binning = binning
        self._depth = depth
        self._classifies = is_classifier
        self._level = 0
        self._sums = np.zeros((3, 2 ** (depth + 1)))
        self._choices = np.zeros(2**depth, np.int32)
        self._gains = np.zeros(2**depth)
        self._histograms = self._contenders = self._children = self._listed_as = None

    def route(self, depth: int) -> np.ndarray:
        """Return the routing table for nodes above ``depth``: a 1-based split id each, or 0 to send all rows left."""
        return self._choices[: 2**depth].copy()

    def route_to_count(self) -> np.ndarray:
        """Return the current routing table. Negative last-level ids swap sides to put the smaller child right."""
        route = self.route(self._level)
        if self._level:
            left_counts, right_counts = (
                self._sums[0, len(route) : 2 * len(route)].reshape(-1, 2).T
            )
            route[len(route) // 2 :][left_counts < right_counts] *= -1
        return route

    def shortlist(
        self, histograms: np.ndarray, feature_subsets: np.ndarray
    ) -> SplitCandidates:
        """Record each open node's best splits, given the :meth:`route_to_count` histograms and its feature subset."""
        self._histograms = (
            self._with_siblings(histograms) if self._level else histograms
        )
        parent, left, right = self._sides(self._histograms[self.open - 2**self._level])
        if not self._level:
            self._sums[:2, 1] = parent.item().real, parent.item().imag
        feature_idx = np.array([split.position for split in self._binning.splits], int)
        sample_ranks = np.full((len(feature_subsets), self._binning.positions), -1)
        np.put_along_axis(
            sample_ranks, feature_subsets, np.arange(feature_subsets.shape[1]), axis=1
        )
        sample_ranks = sample_ranks[:, feature_idx]
        is_valid = (sample_ranks >= 0) & (left.real > 0) & (right.real > 0)
        with np.errstate(invalid="ignore", divide="ignore"):
            gains = (
                left.real
                * right.real
                * ((left.imag / left.real - right.imag / right.real) / parent.real) ** 2
            )
            max_gain = gains.max(axis=1, initial=0, where=is_valid, keepdims=True)
            scale = np.maximum(
                max_gain + (parent.imag / parent.real) ** 2,
                self._sums[2, self.open, None] / parent.real,
            )
        node_idx, split_idx = np.nonzero(
            is_valid & (gains >= max_gain - _TIE_TOLERANCE * scale)
        )
        sample_order = np.argsort(sample_ranks[node_idx, split_idx], kind="stable")
        node_idx, split_idx = node_idx[sample_order], split_idx[sample_order]
        self._contenders = self.open[node_idx], split_idx
        # Binary labels equal their squares; for regression, recount() overwrites these sums.
        self._children = np.array(
            [
                [child.real, child.imag, child.imag]
                for child in (left[node_idx, split_idx], right[node_idx, split_idx])
            ]
        )
        features = np.array(
            [(split.column, split.low) for split in self._binning.splits], int
        ).reshape(-1, 2)
        candidates = np.column_stack(
            [self.open[node_idx] - 2**self._level, features[split_idx]]
        )
        unique_candidates, self._listed_as = np.unique(
            candidates, axis=0, return_inverse=True
        )
        return SplitCandidates(self.route(self._level), *unique_candidates.T)

    def recount(self, histograms: np.ndarray) -> None:
        """Update child statistics from each candidate feature's histogram (label sum + i * sum of squared labels)."""
        splits = [self._binning.splits[split_idx] for split_idx in self._contenders[1]]
        cumulative = histograms.cumsum(axis=1)
        candidate_idx = self._listed_as.ravel()
        left = cumulative[candidate_idx, [split.high - split.low for split in splits]]
        self._children[:, 1:] = [
            [child.real, child.imag]
            for child in (left, cumulative[candidate_idx, -1] - left)
        ]

    def grow(self) -> None:
        """Add a level using the best candidate splits. Ties go to the feature that was sampled first."""
        (node_ids, split_idx), (left, right) = self._contenders, self._children
        parent = self._sums[:, node_ids] if self._level else (left + right)[:, :1]
        gains = self._impurity(parent)
        for child in (left, right):
            gains = gains - child[0] / parent[0] * self._impurity(child)
        ranked = np.argsort(-gains, kind="stable")[: np.count_nonzero(gains > 0)]
        parent_ids, first_idx = np.unique(node_ids[ranked], return_index=True)
        best = ranked[first_idx]
        self._choices[parent_ids], self._gains[parent_ids] = (
            split_idx[best] + 1,
            gains[best],
        )
        self._sums[:, 2 * parent_ids], self._sums[:, 2 * parent_ids + 1] = (
            left[:, best],
            right[:, best],
        )
        self._level += 1
        child_ids = (
            2 * self.open[self._choices[self.open] > 0, None] + [0, 1]
        ).ravel()[::-1]
        is_impure = abs(self._impurity(self._sums[:, child_ids])) >= np.finfo(float).eps
        self.open = child_ids[is_impure & (self._level < self._depth)]
        if not len(self.open):
            self._histograms = None

    def nodes(self, depth: int) -> dict[int, TreeNode]:
        """Return the nodes down to ``depth`` by id, merging sibling leaves that have the same prediction."""
        (row_counts, label_sums, _), split_ids = (
            self._sums.tolist(),
            self.route(depth).tolist(),
        )
        nodes_by_id = {
            node_id: TreeNode(row_counts[node_id], label_sums[node_id])
            for node_id in range(1, 2 * len(split_ids))
            if node_id == 1 or split_ids[node_id // 2]
        }
        for node_id in reversed(np.flatnonzero(split_ids).tolist()):
            left = nodes_by_id[2 * node_id]
            right = nodes_by_id[2 * node_id + 1]
            if left.threshold is right.threshold is None and self._prediction(
                left
            ) == self._prediction(right):
                del nodes_by_id[2 * node_id], nodes_by_id[2 * node_id + 1]
                nodes_by_id[node_id] = TreeNode(
                    row_counts[node_id],
                    label_sums[node_id],
                    merged_mean=None if self._classifies else left.mean,
                )
            else:
                split = self._binning.splits[split_ids[node_id] - 1]
                nodes_by_id[node_id] = TreeNode(
                    row_counts[node_id],
                    label_sums[node_id],
                    split.position,
                    split.threshold,
                    float(self._gains[node_id]),
                )
        return nodes_by_id

    def _with_siblings(self, child_histograms: np.ndarray) -> np.ndarray:
        """Return both children's histograms, deriving each sibling's by subtraction from the parent's."""
        pairs = np.stack(
            [self._histograms - child_histograms, child_histograms], axis=1
        )
        is_swapped = self.route_to_count()[len(child_histograms) :] < 0
        pairs[is_swapped] = pairs[is_swapped, ::-1]
        return pairs.reshape(2 * len(child_histograms), -1)

    def _sides(
        self, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's totals, and the left and right child totals for every split."""
        lows, highs, to_right = self._binning.cell_ranges
        cumulative = histograms.cumsum(axis=1)
        parent = cumulative[:, [self._binning.widths[0] - 1]]
        in_range = cumulative[:, highs] - (cumulative - histograms)[:, lows]
        out_of_range = parent - in_range
        return (
            parent,
            np.where(to_right, out_of_range, in_range),
            np.where(to_right, in_range, out_of_range),
        )

    def _impurity(self, stats: np.ndarray) -> np.ndarray:
        """Return Gini impurity for classification, or variance for regression."""
        row_count, label_sum, sum_squares = stats
        if self._classifies:
            return (
                1
                - ((row_count - label_sum) / row_count) ** 2
                - (label_sum / row_count) ** 2
            )
        return (sum_squares - label_sum * label_sum / row_count) / row_count

    def _prediction(self, leaf: TreeNode) -> float:
        return float(leaf.mean > 0.5) if self._classifies else leaf.mean
