"""Alternating least squares (ALS) on explicit ratings, with each id's regularization weighted by its rating count.

The input has dense ``user`` and ``item`` indices, their ``user_count`` and ``item_count``, and a ``rating``.
The result is a table of ``id`` and ``factors`` for each side.

Each id is assigned to one block, which stores its ratings and solves for its factors. In each half-iteration, a block
sends every other block one serialized message with the factors that block needs.

MLlib would put all ratings of a very popular item in one task. To avoid this skew, the ratings of such a hot id stay
in the other side's blocks, which send partial normal equations. The hot id's own block only has to sum them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillsight.functions.arrays import matrix_to_list_array, iter_run_slices
from tillsight.functions.draws import uniform_draw
from tillsight.sources.workspace import materialize

RATINGS_PER_PART = 250
_RATINGS_PER_BLOCK = 200_000
_MIN_RATINGS_PER_TASK = 4_000
_RATINGS_PER_BATCH = 4_096
# Partial equations are only smaller than the factors they replace if each block has a few dozen of the id's ratings.
_BLOCKS_PER_PART = 8
_ITERATIONS_PER_TABLE = 5
# Initialize all factors near a common direction. With independent directions, ids that share few ratings would
# predict about 0 for each other regardless of the number of iterations.
_COMMON_START = 2.0
_OTHER_SIDE = {"item": "user", "user": "item"}
_MESSAGE_SCHEMA = "task int, sender int, is_equations boolean, number_type string, ids binary, numbers binary"
_MESSAGE_ARROW_TYPES = {
    "task": pa.int32(),
    "sender": pa.int32(),
    "is_equations": pa.bool_(),
    "number_type": pa.string(),
    "ids": pa.binary(),
    "numbers": pa.binary(),
}


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: the number of latent factors, the iteration count and the regularization per rating."""

    rank: int = 20
    iterations: int = 15
    penalty: float = 0.1


class _FactorBlock(NamedTuple):
    """A block's sorted ids, their factors, and a mask of hot ids, which have ratings stored only in other blocks."""

    ids: np.ndarray
    factors: np.ndarray
    is_hot: np.ndarray


def factorize(ratings: DataFrame, settings: AlsSettings) -> tuple[DataFrame, DataFrame]:
    """Fit user and item factors to materialized ``ratings``. The block count affects only the summation order."""
    num_ratings = ratings.count()
    num_cores = ratings.sparkSession.sparkContext.defaultParallelism
    if not num_ratings:
        empty_df = ratings.select(
            F.col("user").alias("id"), F.array().cast("array<float>").alias("factors")
        )
        return empty_df, empty_df
    blocks = max(
        math.ceil(num_ratings / _RATINGS_PER_BLOCK),
        min(num_cores, num_ratings // _MIN_RATINGS_PER_TASK),
    )
    hot_threshold = min(
        RATINGS_PER_PART * max(blocks / _BLOCKS_PER_PART, 1), _RATINGS_PER_BLOCK
    )

    # Duplicate ratings of a user-item pair are equivalent to their mean, weighted by their count.
    agg_exprs = F.avg("rating").alias("rating"), F.count("*").alias("weight")
    larger_side = F.when(F.col("item_count") >= F.col("user_count"), "item").otherwise(
        "user"
    )
    hot_side = (
        F.when(F.greatest("item_count", "user_count") > hot_threshold, larger_side)
        .otherwise("")
        .alias("hot_side")
    )
    pairs_df = materialize(ratings.groupBy("user", "item", hot_side).agg(*agg_exprs))

    def group_by_block(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(blocks, "task").groupBy("task")

    def assign_block(rows: DataFrame) -> DataFrame:
        return rows.withColumn("task", (F.col("id") % blocks).cast("int"))

    def group_ratings(side: str) -> GroupedData:
        other_side = _OTHER_SIDE[side]
        hot_side_col = F.col("hot_side")
        side_df = pairs_df.filter(hot_side_col != side).select(
            side, other_side, "rating", "weight", hot_side_col == other_side
        )
        return group_by_block(
            assign_block(
                side_df.toDF("id", "other", "rating", "weight", "other_is_hot")
            )
        )

    def run_half_iteration(side: str, messages_df: DataFrame) -> DataFrame:
        return (
            group_ratings(side)
            .cogroup(group_by_block(messages_df))
            .applyInArrow(
                lambda block_ratings, messages: _build_messages(
                    block_ratings,
                    _solve_factor_block(block_ratings, messages, settings),
                    blocks,
                    settings.penalty,
                ),
                _MESSAGE_SCHEMA,
            )
        )

    def solve_factors(side: str, messages_df: DataFrame) -> DataFrame:
        return (
            group_ratings(side)
            .cogroup(group_by_block(messages_df))
            .applyInArrow(
                lambda block_ratings, messages: _to_factor_table(
                    _solve_factor_block(block_ratings, messages, settings)
                ),
                "id long, factors array<float>",
            )
        )

    first, *rest = [
        uniform_draw("id", f"factor {position}") - 0.5
        for position in range(settings.rank)
    ]
    users_df = (
        ratings.select("user", F.col("user_count") > hot_threshold)
        .toDF("id", "is_hot")
        .distinct()
    )
    initial_df = (
        assign_block(users_df)
        .repartitionById(blocks, "task")
        .withColumn("factors", F.array(first + _COMMON_START, *rest))
    )
    messages_to_items = (
        group_ratings("user")
        .cogroup(initial_df.groupBy("task"))
        .applyInArrow(
            lambda block_ratings, initial_factors: _build_messages(
                block_ratings,
                _init_factor_block(initial_factors),
                blocks,
                settings.penalty,
            ),
            _MESSAGE_SCHEMA,
        )
    )
    for remaining in reversed(range(settings.iterations - 1)):
        messages_to_users = run_half_iteration("item", messages_to_items)
        messages_to_items = run_half_iteration(
            "user",
            (
                messages_to_users
                if remaining % _ITERATIONS_PER_TABLE
                else materialize(messages_to_users)
            ),
        )
    return solve_factors(
        "user", run_half_iteration("item", messages_to_items)
    ), solve_factors("item", messages_to_items)


def _init_factor_block(initial_factors: pa.Table) -> _FactorBlock:
    initial_factors = initial_factors.sort_by("id")
    factors = (
        pc.list_flatten(initial_factors["factors"])
        .to_numpy()
        .reshape(initial_factors.num_rows, -1)
    )
    return _FactorBlock(
        initial_factors["id"].to_numpy(), factors, initial_factors["is_hot"].to_numpy()
    )


def _solve_factor_block(
    ratings: pa.Table, messages: pa.Table, settings: AlsSettings
) -> _FactorBlock:
    """Solve for a block's factors. Ids with the same rating count are solved together in small batches."""
    rank = settings.rank
    ratings = ratings.sort_by([("id", "ascending"), ("other", "ascending")])
    other_ids, other_factors = _decode_messages(messages, False, (rank,))
    equation_ids, partial_equations = _decode_messages(messages, True, (rank, rank + 1))
    hot_ids, hot_idx = np.unique(equation_ids, return_inverse=True)
    hot_equations = np.zeros((len(hot_ids), rank, rank + 1))
    np.add.at(hot_equations, hot_idx, partial_equations)

    sort_order = np.argsort(other_ids)
    other_idx = sort_order[
        np.searchsorted(other_ids[sort_order], ratings["other"].to_numpy())
    ]
    values = ratings["rating"].to_numpy()
    weights = ratings["weight"].to_numpy()
    local_ids, offsets, counts = np.unique(
        ratings["id"].to_numpy(), return_index=True, return_counts=True
    )
    ids = np.union1d(local_ids, hot_ids)
    group_keys = 2 * counts + np.isin(local_ids, hot_ids)
    factors = np.empty((len(ids), rank), np.float32)
    for group_key in np.unique(group_keys).tolist():
        (count, is_hot), group_idx = divmod(group_key, 2), np.flatnonzero(
            group_keys == group_key
        )
        for batch in np.array_split(
            group_idx,
            min(math.ceil(len(group_idx) * count / _RATINGS_PER_BATCH), len(group_idx)),
        ):
            row_idx = offsets[batch, None] + np.arange(count)
            rows = _weighted_rows(
                other_factors[other_idx[row_idx]], values[row_idx], weights[row_idx]
            )
            design_matrix = rows[..., :rank]
            penalty = settings.penalty * weights[row_idx].sum(axis=1)[:, None, None]
            if is_hot:
                hot_equations[
                    np.searchsorted(hot_ids, local_ids[batch])
                ] += _build_normal_equations(rows, penalty)
            elif count < rank:
                # With fewer ratings than factors, the dual form is a smaller system with the same solution.
                duals = np.linalg.solve(
                    design_matrix @ design_matrix.mT + penalty * np.eye(count),
                    rows[..., rank:],
                )
                factors[np.searchsorted(ids, local_ids[batch])] = (
                    design_matrix.mT @ duals
                )[..., 0]
            else:
                factors[np.searchsorted(ids, local_ids[batch])] = (
                    _solve_normal_equations(_build_normal_equations(rows, penalty))
                )
    factors[np.searchsorted(ids, hot_ids)] = _solve_normal_equations(hot_equations)
    return _FactorBlock(ids, factors, np.isin(ids, hot_ids))


def _decode_messages(
    messages: pa.Table, is_equations: bool, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ids and payloads of one message type, ordered by sender so that sums are deterministic."""
    ids = [np.empty(0, np.int64)]
    payloads = [np.empty(0, np.float32)]
    for i in np.argsort(messages["sender"].to_numpy()).tolist():
        if messages["is_equations"][i].as_py() == is_equations:
            ids.append(np.frombuffer(messages["ids"][i].as_buffer(), np.int64))
            payloads.append(
                np.frombuffer(
                    messages["numbers"][i].as_buffer(),
                    messages["number_type"][i].as_py(),
                )
            )
    return np.concatenate(ids), np.concatenate(payloads).reshape(-1, *shape)


def _build_messages(
    ratings: pa.Table, block: _FactorBlock, blocks: int, penalty: float
) -> pa.Table:
    """Build the factor and equation messages that this block sends to the other side's blocks."""
    schema = pa.schema(_MESSAGE_ARROW_TYPES)

    def encode_message(
        task: int, ids: np.ndarray, payload: np.ndarray
    ) -> pa.RecordBatch:
        values = (
            task,
            int(block.ids[0] % blocks),
            payload.ndim == 3,
            payload.dtype.str,
            ids.tobytes(),
            payload.tobytes(),
        )
        return pa.record_batch([[value] for value in values], schema=schema)

    message_groups = _factor_messages(ratings, block, blocks), _equation_messages(
        ratings, block, blocks, penalty
    )
    return pa.Table.from_batches(
        [
            encode_message(*message)
            for messages in message_groups
            for message in messages
        ],
        schema,
    )


def _factor_messages(
    ratings: pa.Table, block: _FactorBlock, blocks: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each id's factors once per block that stores one of its ratings. Hot ids go to every block."""
    is_shared = ~ratings["other_is_hot"].to_numpy()
    num_ids = len(block.ids)
    routing_keys = ratings["other"].to_numpy() % blocks * num_ids + np.searchsorted(
        block.ids, ratings["id"].to_numpy()
    )
    broadcast_keys = np.arange(blocks)[:, None] * num_ids + np.flatnonzero(block.is_hot)
    tasks, factor_idx = np.divmod(
        np.union1d(routing_keys[is_shared], broadcast_keys), num_ids
    )
    for task, task_slice in iter_run_slices(tasks):
        yield task, block.ids[factor_idx[task_slice]], block.factors[
            factor_idx[task_slice]
        ]


def _equation_messages(
    ratings: pa.Table, block: _FactorBlock, blocks: int, penalty: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield this block's partial normal equations for the other side's hot ids."""
    ratings = ratings.filter(ratings["other_is_hot"])
    ids, other_ids, values, weights = (
        ratings[name].to_numpy() for name in ("id", "other", "rating", "weight")
    )
    order = np.lexsort((ids, other_ids, other_ids % blocks))
    factor_idx = np.searchsorted(block.ids, ids)

    def build_partial_equations(row_idx: np.ndarray) -> np.ndarray:
        return _build_normal_equations(
            _weighted_rows(
                block.factors[factor_idx[row_idx]], values[row_idx], weights[row_idx]
            ),
            penalty * weights[row_idx].sum(),
        )

    for task, task_slice in iter_run_slices(other_ids[order] % blocks):
        equations = {
            other_id: build_partial_equations(order[task_slice][id_slice])
            for other_id, id_slice in iter_run_slices(other_ids[order[task_slice]])
        }
        yield task, np.array(list(equations), np.int64), np.stack(
            list(equations.values())
        )


def _weighted_rows(
    factors: np.ndarray, ratings: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return (
        np.concatenate([factors, ratings[..., None]], axis=-1)
        * np.sqrt(weights)[..., None]
    )


def _build_normal_equations(
    rows: np.ndarray, penalty: np.ndarray | float
) -> np.ndarray:
    rank = rows.shape[-1] - 1
    return rows[..., :rank].mT @ rows + penalty * np.eye(rank, rank + 1)


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    return np.linalg.solve(equations[..., :-1], equations[..., -1:])[..., 0]


def _to_factor_table(block: _FactorBlock) -> pa.Table:
    return pa.table({"id": block.ids, "factors": matrix_to_list_array(block.factors)})
