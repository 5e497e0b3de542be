"""Histogram-based gradient boosting with logistic loss, aggregated by Spark over cached blocks of binned rows.

The trees match those of MLlib's ``GBTClassifier`` and are returned as MLlib models. Only tie-breaking differs: the
first of several equally good splits is chosen here, whereas rounding error decides in MLlib. Each pass over the data
is much cheaper than in MLlib: a categorical feature is a single column, only the smaller child of a split is
aggregated, and several models can share the pass.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Row, SparkSession

from tillsight.learning.binning import (
    Binning,
    Split,
    build_crosstab_indices,
    marginalise_crosstabs,
)
from tillsight.learning.encoder import Encoder
from tillsight.learning.layout import histogram_task_count
from tillsight.learning.mllib_models import TreeNode, build_boosted_model
from tillsight.sources.workspace import get_shared_folder

_TUNABLE_PARAMS = ("maxIter", "maxDepth", "stepSize", "seed")
_BATCHES_PER_BLOCK = 12
_MAX_CROSSTAB_CELLS = 2_048
_TREES_PER_CHECKPOINT = 10
# Gains within this relative tolerance are ties, and gains below the minimum are rounding error.
_TIE_TOLERANCE = 1e-9
_MIN_GAIN = 1e-18


class _Block(NamedTuple):
    """A block of rows: bin indices of shape (columns, rows), labels of -1 or 1, and each model's current margins."""

    bins: np.ndarray
    signs: np.ndarray
    margins: Mapping[int, np.ndarray]

    def targets(self, model: int, row_indices: np.ndarray | slice) -> np.ndarray:
        """Return the regression targets: the labels for the first tree, then the negative gradient of the loss."""
        signs = self.signs[row_indices]
        return (
            4 * signs / (1 + np.exp(2 * signs * self.margins[model][row_indices]))
            if self.margins
            else signs
        )


class _GrowingTree:
    """A tree being built level by level. The root is node 1, and the children of node n are 2n and 2n + 1."""

    def __init__(self, binning: Binning, depth: int) -> None:
        self.nodes: dict[int, TreeNode] = {}
        self.splits: dict[int, Split] = {}
        self.to_count = [1]
        self._binning = binning
        self._depth = depth
        self._histograms = {}
        offsets = np.cumsum([0, *binning.widths])
        self._lows = np.array(
            [offsets[split.column] + split.low for split in binning.splits], int
        )
        self._highs = np.array(
            [offsets[split.column] + split.high for split in binning.splits], int
        )

    def grow(self, histograms: Sequence[np.ndarray]) -> None:
        """Add a level from the histograms of the ``to_count`` nodes, deriving siblings by subtraction from the parent."""
        parent_histograms, self._histograms = self._histograms, dict(
            zip(self.to_count, histograms)
        )
        self._histograms |= {
            node ^ 1: parent_histograms[node // 2] - histogram
            for node, histogram in self._histograms.items()
            if node > 1
        }
        self.to_count = []
        for node, histogram in self._histograms.items():
            self._split(node, histogram)

    def _split(self, node: int, histogram: np.ndarray) -> None:
        cumulative = histogram.cumsum(axis=1)
        node_stats = cumulative[:, self._binning.widths[0] - 1]
        inside_stats = (
            cumulative[:, self._highs] - (cumulative - histogram)[:, self._lows]
        )
        outside_stats = node_stats[:, None] - inside_stats
        mean_diff = inside_stats[1] / np.maximum(inside_stats[0], 1) - outside_stats[
            1
        ] / np.maximum(outside_stats[0], 1)
        gains = inside_stats[0] * outside_stats[0] * (mean_diff / node_stats[0]) ** 2
        if not self._depth or gains.max(initial=0) < _MIN_GAIN:
            self.nodes[node] = TreeNode(*node_stats.tolist())
            return
        best = int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE)))
        split = self.splits[node] = self._binning.splits[best]
        self.nodes[node] = TreeNode(
            *node_stats.tolist(), split.position, split.threshold, float(gains[best])
        )
        child = 2 * node + split.to_right
        self.nodes[child], self.nodes[child ^ 1] = (
            TreeNode(*stats[:, best].tolist())
            for stats in (inside_stats, outside_stats)
        )
        if node.bit_length() < self._depth:
            self.to_count.append(
                child if inside_stats[0, best] <= outside_stats[0, best] else child ^ 1
            )


class _FittedTree(NamedTuple):
    """A fitted tree and its weight in the ensemble."""

    nodes: Mapping[int, TreeNode]
    splits: Mapping[int, Split]
    weight: float

    def outputs(self, bins: np.ndarray) -> np.ndarray:
        node_predictions = np.zeros(max(self.nodes) + 1)
        node_predictions[list(self.nodes)] = [
            self.weight * node.mean for node in self.nodes.values()
        ]
        return node_predictions.take(_route_to_nodes(bins, self.splits))


@dataclass(frozen=True)
class BoostedFits:
    """The tree ensembles of several estimators fitted to the same training data."""

    spark: SparkSession
    binning: Binning
    learners: Sequence[GBTClassifier]
    ensembles: Sequence[Sequence[_FittedTree]]

    def models(self) -> Iterator[GBTClassificationModel]:
        """Yield an MLlib model for each estimator. The models expect paired feature vectors."""
        for estimator, trees in zip(self.learners, self.ensembles):
            nodes, _, weights = zip(*trees)
            yield build_boosted_model(
                self.spark, estimator, nodes, weights, self.binning.positions
            )

    def scores(self, df: DataFrame) -> DataFrame:
        """Score compact rows with every model, returning ``model`` (index), ``label`` and ``score`` (probability of 1)."""
        binning, ensembles = self.binning, self.ensembles

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins, labels = binning.bins(batch), batch["label"].cast(pa.int32())
                for model, trees in enumerate(ensembles):
                    probabilities = 1 / (
                        1 + np.exp(-2 * sum(tree.outputs(bins) for tree in trees))
                    )
                    yield pa.record_batch(
                        {
                            "model": np.full(len(batch), model),
                            "label": labels,
                            "score": probabilities,
                        }
                    )

        return df.mapInArrow(score_batches, "model long, label int, score double")


def supports_histogram_boosting(estimator: object) -> bool:
    """Return whether :func:`fit_boosted_trees` can fit the estimator: a GBT with only ``_TUNABLE_PARAMS`` set."""
    return isinstance(estimator, GBTClassifier) and all(
        param.name in _TUNABLE_PARAMS or not estimator.isSet(param)
        for param in estimator.params
    )


def fit_boosted_trees(
    df: DataFrame, encoder: Encoder, estimators: Sequence[GBTClassifier]
) -> BoostedFits:
    """Fit supported estimators sharing a seed to all of ``df``, which has a ``label`` and the encoder's compact columns."""
    spark, row_count = df.sparkSession, df.count()
    if not row_count:
        raise ValueError("there are no training rows to boost trees on")
    get_shared_folder(spark)
    binning = Binning.fit(
        df, row_count, encoder, estimators[0].getMaxBins(), estimators[0].getSeed()
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("every label must be 0 or 1")
            signs = (2 * labels - 1).astype(np.int8)
            yield pa.record_batch(
                {"bins": [binning.bins(batch).tobytes()], "signs": [signs.tobytes()]}
            )

    packed_df = df.mapInArrow(pack_batches, "bins binary, signs binary").repartition(
        histogram_task_count(spark, row_count)
    )
    blocks = packed_df.rdd.mapPartitions(
        partial(_build_blocks, binning.bin_type, len(binning.widths))
    )
    return BoostedFits(
        spark, binning, estimators, _grow_trees(blocks, binning, estimators)
    )


def _grow_trees(
    blocks: RDD, binning: Binning, estimators: Sequence[GBTClassifier]
) -> list[list[_FittedTree]]:
    """Train all ensembles together, growing every model's current tree with one Spark job per level."""
    ensembles = [[] for _ in estimators]
    cached_rdds = []
    try:
        for iteration in range(max(estimator.getMaxIter() for estimator in estimators)):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            active_models = [
                model
                for model, estimator in enumerate(estimators)
                if iteration < estimator.getMaxIter()
            ]
            trees = {
                model: _GrowingTree(binning, estimators[model].getMaxDepth())
                for model in active_models
            }
            while requests := {
                model: (tree.splits, tree.to_count)
                for model, tree in trees.items()
                if tree.to_count
            }:
                histograms = iter(
                    blocks.map(partial(_histograms, binning.widths, requests)).reduce(
                        np.add
                    )
                )
                for model, (_, nodes) in requests.items():
                    trees[model].grow(list(islice(histograms, len(nodes))))
            if iteration:
                cached_rdds.pop(0).unpersist()
            for model, tree in trees.items():
                ensembles[model].append(
                    _FittedTree(
                        tree.nodes,
                        tree.splits,
                        estimators[model].getStepSize() if iteration else 1.0,
                    )
                )
            blocks = blocks.map(
                partial(
                    _update_margins, {model: ensembles[model][-1] for model in trees}
                )
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return ensembles


def _build_blocks(
    bin_type: np.dtype, columns: int, packed: Iterator[Row]
) -> Iterator[_Block]:
    while chunk := list(islice(packed, _BATCHES_PER_BLOCK)):
        bins = np.hstack(
            [np.frombuffer(row.bins, bin_type).reshape(columns, -1) for row in chunk]
        )
        yield _Block(
            bins,
            np.concatenate([np.frombuffer(row.signs, np.int8) for row in chunk]),
            {},
        )


def _route_to_nodes(bins: np.ndarray, splits: Mapping[int, Split]) -> np.ndarray:
    """Return the ID of the node that each row reaches."""
    node_ids = np.ones(
        bins.shape[1], np.min_scalar_type(2 * max(splits, default=0) + 1)
    )
    for node, split in sorted(splits.items()):
        node_ids += (node_ids == node).view(np.uint8) * (
            node_ids + split.goes_right(bins).view(np.uint8)
        )
    return node_ids


def _histograms(
    widths: Sequence[int], wanted: Mapping[int, tuple], block: _Block
) -> np.ndarray:
    """Compute the row count and target sum per bin for each requested node of each model.

    Adjacent columns are aggregated together in a crosstab. Its cells are complex numbers, so a single addition
    updates both the count and the sum.
    """
    shapes, cell_indices = build_crosstab_indices(
        widths, block.bins, _MAX_CROSSTAB_CELLS
    )
    node_count = sum(len(nodes) for _, nodes in wanted.values())
    crosstabs = [np.zeros((node_count, math.prod(shape)), complex) for shape in shapes]
    crosstabs_by_node = zip(*crosstabs)
    for model, (splits, nodes) in wanted.items():
        node_ids = _route_to_nodes(block.bins, splits)
        for node in nodes:
            row_indices = np.flatnonzero(node_ids == node) if splits else slice(None)
            increments = 1 + 1j * block.targets(model, row_indices)
            for crosstab, cells in zip(next(crosstabs_by_node), cell_indices):
                np.add.at(
                    crosstab,
                    (cells.take(row_indices) if splits else cells).astype(np.intp),
                    increments,
                )
    sums = marginalise_crosstabs(shapes, crosstabs)
    return np.stack([sums.real, sums.imag], axis=1)


def _update_margins(trees: Mapping[int, _FittedTree], block: _Block) -> _Block:
    margins = {
        model: block.margins.get(model, 0.0) + tree.outputs(block.bins)
        for model, tree in trees.items()
    }
    return block._replace(margins=margins)
