"""What MLlib offers only through its JVM classes or its saved models."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.files import join_path, write_json_document
from tillsight.sources.literals import create_literal_df
from tillsight.sources.workspace import scratch_folder

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


class TreeNode(NamedTuple):
    """The number of rows in a node, the sum of their targets and, unless it is a leaf, how it splits them.

    A leaf that replaces two with the same mean keeps that as ``merged_mean``, since its own may round otherwise.
    """

    rows: float
    total: float
    position: int = -1
    threshold: float | None = None
    gain: float = -1.0
    merged_mean: float | None = None

    @property
    def mean(self) -> float:
        """What the node predicts."""
        if self.merged_mean is not None:
            return self.merged_mean
        return self.total / self.rows if self.rows else 0.0


def drop_training_summary(model: Model) -> Model:
    """Drop a model's training summary.

    A summary holds the session and travels with the model to every scoring task. In Spark 4.1 that fails once the
    session has been used with an ``Observation``.
    """
    if isinstance(model, HasTrainingSummary):
        model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    return model


def sample_threshold_rows(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """The rows from which a tree learner with this seed takes its thresholds. ``DataFrame.sample`` draws others."""
    if share >= 1:
        return rows
    spark = rows.sparkSession
    draw = SparkContext._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample = rows._jdf.javaRDD().sample(False, share, draw)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, rows._jdf.schema()), spark
    )


def build_boosted_model(
    spark: SparkSession,
    learner: GBTClassifier,
    trees: Sequence[Mapping[int, TreeNode]],
    weights: Sequence[float],
    feature_count: int,
) -> GBTClassificationModel:
    """The boosted model that consists of ``trees``."""
    return _build_ensemble_model(
        spark, GBTClassificationModel, learner, trees, weights, feature_count
    )


def build_forest_model(
    spark: SparkSession,
    learner: Estimator,
    trees: Sequence[Mapping[int, TreeNode]],
    feature_count: int,
) -> Model:
    """The classifying or regressing forest that consists of ``trees``."""
    classifies = isinstance(learner, RandomForestClassifier)
    model_type = (
        RandomForestClassificationModel if classifies else RandomForestRegressionModel
    )
    return _build_ensemble_model(
        spark, model_type, learner, trees, [1.0] * len(trees), feature_count
    )


def load_forest_trees(
    spark: SparkSession, path: str, by_class: bool
) -> list[dict[int, TreeNode]]:
    """The trees of the forest that MLlib saved in ``path``."""
    table = (
        spark.read.schema(_NODE_DATA_SCHEMA).parquet(join_path(path, "data")).toArrow()
    )
    saved = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"]
        for row in table.to_pylist()
    }

    def nodes(tree: int, number: int, at: int) -> Iterator[tuple[int, TreeNode]]:
        node = saved[tree, number]
        (first, total, *_), split = node["impurityStats"], node["split"]
        rows = first + total if by_class else first
        if node["leftChild"] < 0:
            yield at, TreeNode(
                rows, total, merged_mean=None if by_class else node["prediction"]
            )
        else:
            yield at, TreeNode(
                rows,
                total,
                split["featureIndex"],
                split["leftCategoriesOrThreshold"][0],
                node["gain"],
            )
            yield from nodes(tree, node["leftChild"], 2 * at)
            yield from nodes(tree, node["rightChild"], 2 * at + 1)

    return [dict(nodes(tree, 0, 1)) for tree in sorted({tree for tree, _ in saved})]


def _build_ensemble_model(
    spark: SparkSession,
    model_type: type,
    learner: Estimator,
    trees: Sequence[Mapping[int, TreeNode]],
    weights: Sequence[float],
    feature_count: int,
) -> Model:
    """An ensemble, loaded from the tables in which MLlib saves one.

    A tree's root is node 1, and the children of node n are 2n and 2n + 1. The variance within a node is left as NaN;
    neither scores nor importances depend on it.
    """
    by_class = model_type is RandomForestClassificationModel
    impurity = "gini" if by_class else "variance"
    member_type = (
        DecisionTreeClassificationModel if by_class else DecisionTreeRegressionModel
    )

    def described(kind: type, **settings: float) -> dict:
        name = (
            f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}"
        )
        names = {"class": name, "uid": learner.uid, "sparkVersion": spark.version}
        return {
            **names,
            "timestamp": 0,
            "paramMap": settings,
            "defaultParamMap": {"impurity": impurity},
        }

    chosen = {
        param.name: learner.getOrDefault(param)
        for param in learner.params
        if learner.isSet(param)
    }
    sizes = {"numFeatures": feature_count, "numTrees": len(trees)} | (
        {"numClasses": 2} if by_class else {}
    )
    ensemble = described(model_type, **chosen) | sizes
    member = json.dumps(described(member_type, maxDepth=learner.getMaxDepth()))
    members = [(number, member, weight) for number, weight in enumerate(weights)]
    nodes = [
        (number, node)
        for number, tree in enumerate(trees)
        for node in _serialise_nodes(tree, by_class)
    ]
    with scratch_folder(spark) as path:
        write_json_document(spark, join_path(path, "metadata", "part-00000"), ensemble)
        for name, rows, schema in (
            ("treesMetadata", members, _TREE_METADATA_SCHEMA),
            ("data", nodes, _NODE_DATA_SCHEMA),
        ):
            create_literal_df(spark, rows, schema).coalesce(1).write.parquet(
                join_path(path, name)
            )
        return model_type.load(path)


def _serialise_nodes(tree: Mapping[int, TreeNode], by_class: bool) -> list[tuple]:
    """Saved nodes are numbered depth first, which is the text order of the binary node numbers."""
    ids = {at: number for number, at in enumerate(sorted(tree, key=bin))}
    saved = []
    for at, number in ids.items():
        node = tree[at]
        children = (ids.get(2 * at, -1), ids.get(2 * at + 1, -1))
        split = node.position, [] if node.threshold is None else [node.threshold], -1
        if by_class:
            labels = (
                float(node.mean > 0.5),
                2 * node.mean * (1 - node.mean),
                [node.rows - node.total, node.total],
            )
        else:
            labels = node.mean, math.nan, [node.rows, node.total, math.nan]
        saved.append((number, *labels, int(node.rows), node.gain, *children, split))
    return saved
