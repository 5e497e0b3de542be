"""Vectorized batch scoring for shallow random forests. Scores match MLlib's exactly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.learning.binning import Binning, TreeRouter
from tillsight.learning.mllib_models import TreeNode


@dataclass(frozen=True)
class ForestScorer:
    """A forest stored as arrays with one row per tree: its routing table and the output at each leaf position.

    A regressor outputs the leaf mean. A classifier outputs the leaf's class probabilities, packed as P(0) + i * P(1).
    """

    binning: Binning
    routes: np.ndarray
    outputs: np.ndarray

    @classmethod
    def of(
        cls,
        binning: Binning,
        trees: Sequence[Mapping[int, TreeNode]],
        is_classifier: bool,
    ) -> "ForestScorer":
        """Build a scorer from trees of depth 8 or less whose splits all appear in ``binning``."""
        split_ids = {
            (split.position, split.threshold): split_id
            for split_id, split in enumerate(binning.splits, 1)
        }
        max_leaves = 2 ** (max(map(max, trees)).bit_length() - 1)
        routes = np.zeros((len(trees), max_leaves), np.int32)
        outputs = np.zeros(routes.shape, complex if is_classifier else float)
        for tree, route, output in zip(trees, routes, outputs):
            for node_id, node in tree.items():
                if node.threshold is not None:
                    route[node_id] = split_ids[node.position, node.threshold]
                elif node.rows:
                    leaf_span = 2 * max_leaves >> node_id.bit_length()
                    class_probs = complex(
                        (node.rows - node.total) / node.rows, node.mean
                    )
                    output[node_id * leaf_span - max_leaves :][:leaf_span] = (
                        class_probs if is_classifier else node.mean
                    )
        return cls(binning, routes, outputs)

    def scores(self, bins: np.ndarray) -> np.ndarray:
        """Return each binned row's predicted value (regression) or probability of label 1 (classification)."""
        router = TreeRouter(self.binning.splits, bins, self.routes)
        total = np.zeros(bins.shape[1], self.outputs.dtype)
        for route, output in zip(self.routes, self.outputs):
            total += output.take(router.places(route))
        return (
            total.imag / (total.real + total.imag)
            if np.iscomplexobj(total)
            else total / len(self.routes)
        )

    def column(self, compact_columns: Sequence[Column]) -> Column:
        """Return a column that computes :meth:`scores` from the encoder's ``compact_columns``."""

        @F.arrow_udf("double")
        def forest_score(*columns: pa.Array) -> pa.Array:
            return pa.array(self.scores(self.binning.column_bins(columns)))

        return forest_score(*compact_columns)
