"""Tests that blocked ALS matches a reference implementation, with bounded shuffle size and memory usage."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from tillsight.functions.draws import uniform_draw
from tillsight.learning import factorization
from tillsight.learning.factorization import AlsSettings, factorize
from tillsight.sources.workspace import materialize


def solve_ridge(ratings, id_col, other_id_col, fixed_factors):
    def solve_group(group):
        design = fixed_factors[group[other_id_col]]
        return np.linalg.solve(
            design.T @ design + 0.1 * len(group) * np.eye(fixed_factors.shape[1]),
            design.T @ group.rating,
        )

    return np.stack([solve_group(group) for _, group in ratings.groupby(id_col)])


def make_ratings_block(ids, other_ids):
    ones = np.ones(len(ids), int)
    return pa.table(
        {
            "id": ids,
            "other": other_ids,
            "rating": 4.0 * ones,
            "weight": ones,
            "other_is_hot": ones == 0,
        }
    )


def build_block_messages(users, items, blocks):
    ids = np.unique(users)
    factor_block = factorization._FactorBlock(
        ids, np.random.default_rng(1).random((len(ids), 20), np.float32), ids < 0
    )
    return factorization._build_messages(
        make_ratings_block(users, items), factor_block, blocks, 0.1
    )


def test_factors_match_reference_with_hot_keys_on_both_sides_and_duplicate_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(factorization, "RATINGS_PER_PART", 12)
    monkeypatch.setattr(factorization, "_RATINGS_PER_BLOCK", 100)
    rng = np.random.default_rng(2)
    ids = {
        side: np.unique(rng.zipf(1.5, 400), return_inverse=True)[1]
        for side in ("user", "item")
    }
    counts = {
        f"{side}_count": np.bincount(side_ids)[side_ids]
        for side, side_ids in ids.items()
    }
    ratings = pd.DataFrame({**ids, **counts, "rating": rng.integers(1, 6, 400)})
    initial_factors_df = spark.range(int(ratings.user.max()) + 1).select(
        *[uniform_draw("id", f"factor {i}") for i in range(3)]
    )
    user_factors = np.array(initial_factors_df.collect()) + [1.5, -0.5, -0.5]
    for _ in range(3):
        item_factors = solve_ridge(ratings, "item", "user", user_factors)
        user_factors = solve_ridge(ratings, "user", "item", item_factors)
    factor_dfs = factorize(
        materialize(spark.createDataFrame(ratings)), AlsSettings(rank=3, iterations=3)
    )
    for factor_df, expected in zip(factor_dfs, (user_factors, item_factors)):
        np.testing.assert_allclose(
            [row.factors for row in sorted(factor_df.collect())], expected, atol=1e-4
        )


def test_factors_are_sent_once_per_block_as_float32():
    messages = build_block_messages(
        np.repeat(np.arange(1000), 6), np.tile(np.arange(6), 1000), blocks=2
    )
    assert messages["task"].to_pylist() == [0, 1]
    assert messages.nbytes < 2 * 1000 * 90


def test_solves_full_block_without_copying_factors_per_rating():
    users, items = np.divmod(np.arange(200_000), 40)
    ratings_block = make_ratings_block(users, items)
    messages = build_block_messages(items, users, blocks=1)
    tracemalloc.start()
    try:
        factor_block = factorization._solve_factor_block(
            ratings_block, messages, AlsSettings()
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert factor_block.factors.shape == (5000, 20) and peak_bytes < 200_000 * 80
