"""Feature attribution: decompose a row's log odds of label 1 into one contribution per input column."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillsight.learning.predictor import MLLIB_FOLDER, Predictor
from tillsight.operators.features import source_column
from tillsight.operators.scaling import Standardizer
from tillsight.operators.statistics import as_doubles, stack
from tillsight.sources.files import join_path
from tillsight.sources.literals import create_literal_df
from tillsight.sources.schemas import to_ddl
from tillsight.sources.versions import get_latest_version_path

# The margin of an MLlib GBT model is half the log odds.
_MARGIN_TO_LOG_ODDS = 2.0


def linear_contributions(
    df: DataFrame, key: str, predictor: Predictor, scaler: Standardizer
) -> DataFrame:
    """Return the standardised value, weight, contribution (their product) and intercept per row and numeric feature.

    The logistic model's coefficients apply to raw values. The weights and intercept are rescaled for standardised
    values, so a contribution is how far the feature shifts the log odds from those of an average row.
    """
    coefs_by_name = dict(
        zip(
            predictor.encoder.names,
            predictor.model.coefficients.toArray().tolist(),
            strict=True,
        )
    )
    coefs = [coefs_by_name.get(name, 0.0) for name in scaler.columns]
    intercept = predictor.model.intercept + sum(
        coef * mean for coef, mean in zip(coefs, scaler.means)
    )
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(output_column).alias("standardized_value"),
            F.lit(coef * stddev).alias("weight"),
        )
        for name, output_column, coef, stddev in zip(
            scaler.columns, scaler.outputs, coefs, scaler.deviations
        )
    ]
    return (
        scaler.apply(df)
        .select(key, F.inline(F.array(*feature_structs)))
        .withColumns(
            {
                "contribution": F.col("weight") * F.col("standardized_value"),
                "intercept": F.lit(intercept),
            }
        )
    )


def boosted_tree_contributions(
    df: DataFrame, key: str, model_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Return the ``contribution`` per row and input ``field`` for the GBT model saved in ``model_dir``.

    Each split on a row's decision path changes the expected prediction, and the change is attributed to the split
    column. Contributions are precomputed per leaf, so each row only needs a lookup of the leaves it reaches.
    ``base_log_odds`` plus a row's contributions equals the log odds of its ``probability``.
    """
    spark = df.sparkSession
    version_path = get_latest_version_path(spark, model_dir)
    predictor = Predictor.load_version(spark, version_path)
    if not isinstance(predictor.model, GBTClassificationModel):
        raise ValueError(
            f"{model_dir} holds a {type(predictor.model).__name__}, not boosted trees"
        )
    # Safe to collect: the node table scales with the model, not the data.
    nodes_df = spark.read.parquet(join_path(version_path, MLLIB_FOLDER, "data")).select(
        "treeID", "nodeData"
    )
    trees: dict[int, dict[int, Row]] = {}
    for tree_id, node in nodes_df.collect():
        trees.setdefault(tree_id, {})[node.id] = node

    scales = [_MARGIN_TO_LOG_ODDS * weight for weight in predictor.model.treeWeights]
    columns = [source_column(name) for name in predictor.encoder.names]
    leaf_rows = [
        [tree_id, leaf_id, *[scales[tree_id] * contributions[name] for name in fields]]
        for tree_id, nodes in trees.items()
        for leaf_id, contributions in enumerate(
            _leaf_contributions(nodes, nodes[0], columns, Counter())
        )
    ]
    leaves_df = create_literal_df(
        spark,
        leaf_rows,
        to_ddl({"tree": "int", "leaf": "double", **dict.fromkeys(fields, "double")}),
    )
    base_log_odds = sum(
        scales[tree_id] * nodes[0].prediction
        for tree_id, nodes in sorted(trees.items())
    )

    predictions_df = predictor.model.setLeafCol("leaves").transform(
        predictor.encoder.encode(df)
    )
    totals_df = (
        predictions_df.select(
            key, F.posexplode(vector_to_array(F.col("leaves"))).alias("tree", "leaf")
        )
        .join(F.broadcast(leaves_df), ["tree", "leaf"])
        .groupBy(key)
        .agg(*[F.sum(name).alias(name) for name in fields])
        .withColumns(
            {
                "base_log_odds": F.lit(base_log_odds),
                "probability": 1 / (1 + F.exp(-sum(map(F.col, fields), base_log_odds))),
            }
        )
    )
    contributions_df = stack(
        totals_df,
        as_doubles(fields),
        "field",
        "contribution",
        keep=[key, "base_log_odds", "probability"],
    )
    return contributions_df.select(
        key, "field", "contribution", "base_log_odds", "probability"
    )


def _leaf_contributions(
    nodes: Mapping[int, Row], node: Row, columns: Sequence[str], contributions: Counter
) -> Iterator[Counter]:
    """Yield per-column contributions for each leaf under ``node``, left to right to match MLlib's leaf indices."""
    if node.leftChild < 0:
        yield contributions
        return
    for child in (nodes[node.leftChild], nodes[node.rightChild]):
        child_contributions = contributions.copy()
        child_contributions[columns[node.split.featureIndex]] += (
            child.prediction - node.prediction
        )
        yield from _leaf_contributions(nodes, child, columns, child_contributions)
