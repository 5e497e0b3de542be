"""Test that top-k inner product search matches brute-force scoring of all pairs."""

import re

import numpy as np
import pytest

from tests.support import get_physical_plan, collect_sorted_rows
from tillsight.operators.inner_product import top_inner_products
from tillsight.sources.literals import create_literal_df


def vectors(seed, count):
    """Generate vectors with widely varying norms; a third are identical, and one is the zero vector."""
    rng = np.random.default_rng(seed)
    values = (rng.normal(size=(count, 6)) * rng.lognormal(size=(count, 1))).astype(
        np.float32
    )
    values[::3], values[1:2] = values[:1], 0
    return values


def make_factors_df(spark, id_col, factors):
    rows = [(f"{id_col}{i:04d}", vector.tolist()) for i, vector in enumerate(factors)]
    return create_literal_df(spark, rows, f"{id_col} string, factors array<float>")


@pytest.mark.parametrize(
    ("queries", "candidates", "tile_rows", "decimals"),
    [
        (600, 5000, 9000, 4),
        (150, 700, 9, 4),
        (150, 700, 100, 0),
        (20, 3, 100, 4),
        (0, 9, 100, 4),
        (9, 0, 100, 4),
    ],
    ids=[
        "large_tiles",
        "small_tiles",
        "many_ties",
        "few_candidates",
        "no_queries",
        "no_candidates",
    ],
)
def test_top_k_matches_brute_force(spark, queries, candidates, tile_rows, decimals):
    query_vectors = vectors(6, queries)
    candidate_vectors = vectors(7, candidates)
    scores = (query_vectors.astype(float) @ candidate_vectors.astype(float).T).round(
        decimals
    )
    expected = [
        (f"q{query:04d}", rank, f"c{candidate:04d}", pytest.approx(row[candidate]))
        for query, row in enumerate(scores)
        for rank, candidate in enumerate(np.argsort(-row, kind="stable")[:5], start=1)
    ]
    inputs = (
        make_factors_df(spark, "q", query_vectors),
        "q",
        make_factors_df(spark, "c", candidate_vectors),
        "c",
    )
    matches_df = top_inner_products(
        *inputs, count=5, decimals=decimals, tile_rows=tile_rows
    )
    assert collect_sorted_rows(matches_df) == expected
    assert "NestedLoop" not in get_physical_plan(
        matches_df
    ) and "Cartesian" not in get_physical_plan(matches_df)


def test_duplicate_vectors_are_ranked_by_candidate_id(spark):
    ones = np.ones((300, 6), np.float32)
    matches_df = top_inner_products(
        make_factors_df(spark, "q", ones[:1]),
        "q",
        make_factors_df(spark, "c", ones),
        "c",
        2,
        4,
        100,
    )
    assert collect_sorted_rows(matches_df) == [
        ("q0000", 1, "c0000", 6.0),
        ("q0000", 2, "c0001", 6.0),
    ]


def test_prunes_candidates_not_aligned_with_queries(spark, reports):
    rng = np.random.default_rng(8)
    factors = (np.tile(np.eye(6), (100, 1)) + rng.normal(0, 0.02, (600, 6))).astype(
        np.float32
    )
    inputs = (
        make_factors_df(spark, "q", factors[::60]),
        "q",
        make_factors_df(spark, "c", factors),
        "c",
    )
    matches_df = top_inner_products(*inputs, count=3, decimals=4, tile_rows=32)
    assert {int(row.c[1:]) % 6 for row in matches_df.collect()} == {0}
    pair_count, _, shuffled_count = map(int, re.findall(r"\d+", reports.messages[-1]))
    assert pair_count <= 10 * 100 and shuffled_count < 300


def test_query_is_shuffled_once_regardless_of_candidate_block_count(spark, reports):
    factors = np.random.default_rng(9).normal(size=(6000, 20)).astype(np.float32)
    inputs = (
        make_factors_df(spark, "q", factors[:900]),
        "q",
        make_factors_df(spark, "c", factors),
        "c",
    )
    assert top_inner_products(*inputs, count=3, decimals=4).count() == 900 * 3
    pair_count, _, shuffled_count = map(int, re.findall(r"\d+", reports.messages[-1]))
    assert pair_count > 900 * 3000 and shuffled_count <= 900 + 6000
