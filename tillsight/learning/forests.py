"""Random forests trained level by level from histograms that Spark aggregates over cached blocks of binned rows.

Thresholds, bootstrap samples and feature subsets match MLlib's, and forests are returned as MLlib models. Each pass is
much cheaper than in MLlib: rows are routed with bit masks, a categorical feature takes one column, and only the smaller
child of each split is aggregated. Each histogram cell is a complex number: row count + i * label sum.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession

from tillsight.learning.binning import (
    Binning,
    TreeRouter,
    build_crosstab_indices,
    marginalise_crosstabs,
)
from tillsight.learning.encoder import Encoder
from tillsight.learning.forest_draws import (
    BootstrapSampler,
    sample_feature_subsets,
    next_level_tree_order,
)
from tillsight.learning.forest_scorer import ForestScorer
from tillsight.learning.forest_trees import SplitCandidates, Tree
from tillsight.learning.layout import histogram_task_count
from tillsight.learning.mllib_models import TreeNode, build_forest_model

Forest = RandomForestClassifier | RandomForestRegressor

_TUNABLE_PARAMS = ("numTrees", "maxDepth", "featureSubsetStrategy", "seed")
_ROWS_PER_BLOCK = 250_000
_ROWS_PER_CHUNK = 8_192
_CROSSTAB_CELLS_PER_LEVEL = 8_192
# Far larger than a block's total bootstrap count, so two such counts can be packed exactly into one double.
_COUNT_BASE = 2.0**26
# A row's node index within a level must fit in a byte, and a level's histograms in 128 MB.
_MAX_DEPTH = 8
_MAX_LEVEL_CELLS = 2**23


class _Block(NamedTuple):
    """A block of training rows: bin indices with shape (columns, rows), and labels."""

    bins: np.ndarray
    labels: np.ndarray


class _BootstrapSample(NamedTuple):
    """A block's partition index and its bootstrap counts, with shape (trees, rows)."""

    partition: int
    counts: np.ndarray


@dataclass(frozen=True)
class ForestFits:
    """The tree ensembles of several learners fitted to the same training data."""

    spark: SparkSession
    binning: Binning
    learners: Sequence[Forest]
    ensembles: Sequence[Sequence[Mapping[int, TreeNode]]]

    def models(self) -> Iterator[Model]:
        """Yield each learner's MLlib model, which takes plain feature vectors."""
        for learner, trees in zip(self.learners, self.ensembles):
            yield build_forest_model(self.spark, learner, trees, self.binning.positions)

    def scorers(self) -> Iterator[ForestScorer]:
        """Yield a scorer per learner that reproduces its model's scores without building feature vectors."""
        for learner, trees in zip(self.learners, self.ensembles):
            yield ForestScorer.of(
                self.binning, trees, isinstance(learner, RandomForestClassifier)
            )

    def scores(self, df: DataFrame) -> DataFrame:
        """Return the ``model`` index, ``label`` and ``score`` (probability of label 1) per compact row and model."""
        binning = self.binning
        scorers = list(self.scorers())

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _build_blocks(binning, batches):
                labels = block.labels.astype(np.int32)
                for model_idx, scorer in enumerate(scorers):
                    probabilities = scorer.scores(block.bins)
                    yield pa.record_batch(
                        {
                            "model": np.full(len(labels), model_idx),
                            "label": labels,
                            "score": probabilities,
                        }
                    )

        return df.mapInArrow(score_batches, "model long, label int, score double")


def supports_histogram_forest(learner: object, encoder: Encoder) -> bool:
    """Return whether :func:`fit_forests` supports ``learner``: a forest with standard params and small histograms."""
    if not isinstance(learner, Forest) or learner.getFeatureSubsetStrategy() not in (
        "auto",
        "sqrt",
    ):
        return False
    num_bins = len(encoder.ranges) * learner.getMaxBins() + sum(
        size + 1 for size in encoder.category_sizes
    )
    return (
        all(
            param.name in _TUNABLE_PARAMS or not learner.isSet(param)
            for param in learner.params
        )
        and 1 <= learner.getMaxDepth() <= _MAX_DEPTH
        and learner.getNumTrees() > 1
        and learner.getNumTrees() * 2 ** (learner.getMaxDepth() - 1) * num_bins
        <= _MAX_LEVEL_CELLS
    )


def fit_forests(
    df: DataFrame,
    encoder: Encoder,
    learners: Sequence[Forest],
    sampler: BootstrapSampler,
) -> ForestFits:
    """Fit standard forests that differ only in size to all of ``df`` (``label`` plus the encoder's compact columns).

    Forests with the same number of trees use the same random samples, so they share the passes for common levels.
    """
    spark, row_count = df.sparkSession, df.count()
    if not row_count:
        raise ValueError("there are no training rows to grow a forest on")
    binning = Binning.fit(
        df,
        row_count,
        encoder,
        learners[0].getMaxBins(),
        learners[0].getSeed(),
        paired=False,
    )
    is_classifier = isinstance(learners[0], RandomForestClassifier)

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, labels in _build_blocks(binning, batches):
            if not (
                np.isin(labels, (0, 1)) if is_classifier else np.isfinite(labels)
            ).all():
                raise ValueError(
                    f"every label must be {'0 or 1' if is_classifier else 'a finite number'}"
                )
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def deserialize_block(row: Row) -> _Block:
        labels = np.frombuffer(row.labels)
        return _Block(
            np.frombuffer(row.bins, binning.bin_type).reshape(-1, len(labels)), labels
        )

    blocks = (
        df.mapInArrow(serialize_blocks, "bins binary, labels binary")
        .rdd.map(deserialize_block)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        partition_sizes = blocks.mapPartitions(
            lambda partition: [sum(len(block.labels) for block in partition)]
        ).collect()
        deepest_learners = {
            learner.getNumTrees(): learner
            for learner in sorted(learners, key=lambda x: x.getMaxDepth())
        }
        counts_rdd = sampler.covering(
            partition_sizes, max(deepest_learners), learners[0].getSeed()
        )
        forests_by_size = {
            num_trees: _grow_trees(
                _bootstrap_blocks(
                    spark, blocks, partition_sizes, num_trees, counts_rdd
                ),
                binning,
                learner,
            )
            for num_trees, learner in deepest_learners.items()
        }
    finally:
        blocks.unpersist()
    ensembles = [
        [
            tree.nodes(learner.getMaxDepth())
            for tree in forests_by_size[learner.getNumTrees()]
        ]
        for learner in learners
    ]
    return ForestFits(spark, binning, learners, ensembles)


def _grow_trees(resampled: RDD, binning: Binning, learner: Forest) -> list[Tree]:
    num_trees = learner.getNumTrees()
    depth = learner.getMaxDepth()
    seed = learner.getSeed()
    is_classifier = isinstance(learner, RandomForestClassifier)
    use_one_third = not is_classifier and learner.getFeatureSubsetStrategy() == "auto"
    subset_size = math.ceil(
        binning.positions / 3 if use_one_third else math.sqrt(binning.positions)
    )
    feature_subsets = sample_feature_subsets(
        num_trees * 2**depth, binning.positions, subset_size, seed
    )
    trees, active_tree_ids = [
        Tree(binning, depth, is_classifier) for _ in range(num_trees)
    ], list(reversed(range(num_trees)))
    resampled.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    num_tasks = min(resampled.getNumPartitions(), num_trees)
    try:
        while active_tree_ids:
            routes = {
                tree_id: trees[tree_id].route_to_count() for tree_id in active_tree_ids
            }
            partial_histograms = resampled.mapPartitions(
                partial(_histograms, binning, routes, is_classifier)
            )
            histograms, candidates_by_tree = (
                partial_histograms.reduceByKey(np.add, num_tasks).collectAsMap(),
                {},
            )
            for tree_id in active_tree_ids:
                node_subsets, feature_subsets = np.split(
                    feature_subsets, [len(trees[tree_id].open)]
                )
                candidates = trees[tree_id].shortlist(
                    histograms.pop(tree_id), node_subsets
                )
                if len(candidates.places) and not is_classifier:
                    candidates_by_tree[tree_id] = candidates
            if candidates_by_tree:
                by_partition = resampled.mapPartitions(
                    partial(
                        _recompute_candidate_histograms, binning, candidates_by_tree
                    )
                ).groupByKey(num_tasks)
                for tree_id, candidate_histograms in by_partition.mapValues(
                    _sum_in_partition_order
                ).collect():
                    trees[tree_id].recount(candidate_histograms)
            for tree_id in active_tree_ids:
                trees[tree_id].grow()
            active_tree_ids = [
                tree_id
                for tree_id in next_level_tree_order(active_tree_ids)
                if len(trees[tree_id].open)
            ]
    finally:
        resampled.unpersist()
    return trees


def _bootstrap_blocks(
    spark: SparkSession,
    blocks: RDD,
    partition_sizes: list[int],
    num_trees: int,
    counts_rdd: RDD,
) -> RDD:
    """Zip each block with its bootstrap sample and coalesce to an equal number of input partitions per task."""

    def split_counts_by_block(
        partition_id: int, arrays: Iterator[np.ndarray]
    ) -> Iterator[_BootstrapSample]:
        buffer = np.empty(0, np.uint8)
        for start in range(0, partition_sizes[partition_id], _ROWS_PER_BLOCK):
            counts = np.empty(
                (
                    num_trees,
                    min(_ROWS_PER_BLOCK, partition_sizes[partition_id] - start),
                ),
                np.uint8,
            )
            offset = 0
            while offset < counts.shape[1]:
                while len(buffer) < num_trees:
                    buffer = np.concatenate([buffer, next(arrays)])
                num_rows = min(len(buffer) // num_trees, counts.shape[1] - offset)
                counts[:, offset : offset + num_rows] = (
                    buffer[: num_rows * num_trees].reshape(num_rows, num_trees).T
                )
                buffer = buffer[num_rows * num_trees :]
                offset = offset + num_rows
            yield _BootstrapSample(partition_id, counts)
        # Drain the iterator: Spark only reuses a Python worker that has consumed all its input.
        deque(arrays, maxlen=0)

    partitions_per_task = math.ceil(
        len(partition_sizes)
        / histogram_task_count(spark, sum(partition_sizes), worth_a_task=40_000)
    )
    return blocks.zip(
        counts_rdd.mapPartitionsWithIndex(split_counts_by_block)
    ).coalesce(math.ceil(len(partition_sizes) / partitions_per_task))


def _build_blocks(
    binning: Binning, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Block]:
    """Bin a partition's rows into blocks, in order. All but the last are full, to align with the bootstrap counts."""
    chunks, remaining = [], _ROWS_PER_BLOCK
    for batch in batches:
        while len(batch):
            chunk = batch[:remaining]
            batch = batch[remaining:]
            chunks.append(
                (
                    binning.bins(chunk),
                    chunk["label"].to_numpy(zero_copy_only=False).astype(float),
                )
            )
            remaining -= len(chunk)
            if not remaining:
                yield _Block(*map(np.hstack, zip(*chunks)))
                chunks, remaining = [], _ROWS_PER_BLOCK
    if chunks:
        yield _Block(*map(np.hstack, zip(*chunks)))


def _histograms(
    binning: Binning,
    routes: Mapping[int, np.ndarray],
    classifies: bool,
    resampled: Iterator[tuple],
) -> Iterator[tuple]:
    """Yield per-tree histograms for the root, or for the smaller child of each last-level node in its routing table."""
    num_nodes = math.ceil(max(map(len, routes.values())) / 2)
    histograms = {
        tree_id: np.zeros((num_nodes, sum(binning.widths)), complex)
        for tree_id in routes
    }
    for block, (_, counts) in resampled:
        router = TreeRouter(binning.splits, block.bins, routes.values())
        shapes, cells = build_crosstab_indices(
            binning.widths, block.bins, _CROSSTAB_CELLS_PER_LEVEL // num_nodes
        )
        cells_by_row = np.stack(cells, axis=1).astype(
            np.min_scalar_type(num_nodes * max(map(math.prod, shapes)))
        )
        values = 1 + _COUNT_BASE * block.labels if classifies else block.labels
        for tree_id, route in routes.items():
            node_idx = router.places(route)
            is_sampled = counts[tree_id] > 0
            row_idx = np.flatnonzero(
                is_sampled & (node_idx & 1).view(bool) if len(route) > 1 else is_sampled
            )
            weights = counts[tree_id].take(row_idx).astype(float)
            terms = (
                [weights * values.take(row_idx)]
                if classifies
                else [weights * values.take(row_idx), weights]
            )
            sums = _compute_histograms(
                shapes,
                cells_by_row.take(row_idx, axis=0),
                node_idx.take(row_idx) >> 1,
                num_nodes,
                terms,
            )
            label_sums, row_counts = (
                np.divmod(sums[0].astype(int), int(_COUNT_BASE)) if classifies else sums
            )
            histograms[tree_id].real += row_counts
            histograms[tree_id].imag += label_sums
    for tree_id in routes:
        yield tree_id, histograms.pop(tree_id)


def _compute_histograms(
    shapes: Sequence[Sequence[int]],
    cells_by_row: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    terms: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Sum each array in ``terms`` by node and bin, given each row's node and its cell in every crosstab."""
    node_idx = node_idx.astype(cells_by_row.dtype)
    crosstabs = []
    for size, cells in zip(map(math.prod, shapes), cells_by_row.T):
        flat_idx = (node_idx * size + cells).astype(np.intp)
        crosstabs.append(
            [np.bincount(flat_idx, weights, num_nodes * size) for weights in terms]
        )
    return [
        marginalise_crosstabs(shapes, term_crosstabs)
        for term_crosstabs in zip(*crosstabs)
    ]


def _recompute_candidate_histograms(
    binning: Binning,
    shortlists: Mapping[int, SplitCandidates],
    resampled: Iterator[tuple],
) -> Iterator[tuple]:
    """Yield candidate feature histograms (label sum + i * sum of squared labels) per tree and partition.

    With continuous labels, rounding error breaks ties between equally good splits. The sums are therefore accumulated
    row by row, as in MLlib, and don't depend on how partitions are assigned to tasks.
    """
    num_bins = max([2, *binning.widths[: len(binning.thresholds)]])
    for partition_id, blocks in groupby(resampled, lambda pair: pair[1].partition):
        histograms = {
            tree_id: np.zeros((len(candidates.places) + 1, num_bins), complex)
            for tree_id, candidates in shortlists.items()
        }
        for block, (_, counts) in blocks:
            router = TreeRouter(
                binning.splits,
                block.bins,
                (candidates.route for candidates in shortlists.values()),
            )
            for tree_id, candidates in shortlists.items():
                _accumulate_candidate_histograms(
                    histograms[tree_id],
                    block,
                    counts[tree_id],
                    router.places(candidates.route),
                    candidates,
                )
        yield from (
            (tree_id, (partition_id, tree_histograms[:-1]))
            for tree_id, tree_histograms in histograms.items()
        )


def _accumulate_candidate_histograms(
    histograms: np.ndarray,
    block: _Block,
    counts: np.ndarray,
    node_idx: np.ndarray,
    candidates: SplitCandidates,
) -> None:
    """Add each row to the histograms of its node's candidate features, or to a trailing dummy if there are none.

    Most nodes have one candidate, so the first pass skips filtering. Out-of-bag rows contribute zero.
    """
    candidates_per_node = np.bincount(
        candidates.places, minlength=len(candidates.route)
    )
    node_offsets, row_idx, labels = (
        candidates_per_node.cumsum() - candidates_per_node,
        np.arange(len(node_idx)),
        block.labels,
    )
    for rank in range(candidates_per_node.max()):
        if rank:
            active_idx = np.flatnonzero(
                (candidates_per_node > rank).take(node_idx) & (counts > 0)
            )
            row_idx, labels, counts, node_idx = (
                array.take(active_idx) for array in (row_idx, labels, counts, node_idx)
            )
        candidate_idx = np.where(
            candidates_per_node > rank, node_offsets + rank, len(candidates.places)
        )
        histogram_offsets = candidate_idx * histograms.shape[1]
        column_offsets = candidates.columns.take(candidate_idx, mode="clip") * len(
            block.labels
        )
        categories = candidates.values.take(candidate_idx, mode="clip").astype(
            block.bins.dtype
        )
        for start in range(0, len(row_idx), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            chunk_nodes = node_idx[chunk].astype(np.intp)
            bins = block.bins.take(column_offsets.take(chunk_nodes) + row_idx[chunk])
            category = categories.take(chunk_nodes)
            terms = np.empty(len(chunk_nodes), complex)
            terms.real = weighted_labels = counts[chunk] * labels[chunk]
            terms.imag = weighted_labels * labels[chunk]
            bins = bins * (category == 0) + ((bins == category) & (category > 0))
            np.add.at(
                histograms.ravel(), histogram_offsets.take(chunk_nodes) + bins, terms
            )


def _sum_in_partition_order(
    by_partition: Iterable[tuple[int, np.ndarray]],
) -> np.ndarray:
    return sum(histograms for _, histograms in sorted(by_partition))
