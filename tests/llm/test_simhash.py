"""Test SimHash fingerprints, pigeonhole Hamming search and connected components against brute force."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    reference_connected_components,
)
from tests.support import collect_sorted_rows
from tillsight.llm import hamming
from tillsight.llm.components import connected_components
from tillsight.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tillsight.sources.literals import create_literal_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(codes_by_id, max_distance):
    """Cluster codes by pairwise Hamming distance and map each id to the smallest id in its cluster."""
    xor_by_pair = {
        (left, right): (codes_by_id[left] ^ codes_by_id[right]) % 2**64
        for left, right in combinations(codes_by_id, 2)
    }
    return reference_connected_components(
        codes_by_id,
        (
            pair
            for pair, bits in xor_by_pair.items()
            if bits.bit_count() <= max_distance
        ),
    )


def make_codes_df(spark, codes):
    return create_literal_df(spark, [[code] for code in codes], "code long")


def to_signed_int64(code):
    return (code + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(("distance", "partitions"), [(4, 3), (4, 2), (3, 6)])
def test_spanning_edges_produce_same_clusters_as_brute_force(
    spark, distance, partitions
):
    rng, codes = random.Random(partitions), {0, -1}
    for _ in range(150):
        base_code = rng.getrandbits(rng.choice([24, 64]))
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
        )
        codes |= {
            to_signed_int64(base_code),
            to_signed_int64(base_code ^ flip_mask),
            rng.getrandbits(14) << 30,
        }
    edges = hamming.find_spanning_edges(
        make_codes_df(spark, codes), distance, partitions, tile_codes=16
    ).collect()
    assert reference_connected_components(codes, edges) == brute_force_clusters(
        {code: code for code in codes}, distance
    )


def test_dense_cluster_produces_few_edges(spark):
    edges = hamming.find_spanning_edges(make_codes_df(spark, range(2048)), 4).collect()
    assert set(reference_connected_components(range(2048), edges).values()) == {0}
    assert len(edges) < 20 * 2048


def test_thresholds_minimise_cost_with_full_recall():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 40)).cumsum(axis=1)
    allocations = [
        thresholds
        for thresholds in product(range(-1, 5), repeat=3)
        if sum(thresholds) == 4 - 3 + 1
    ]
    for code_idx, actual in enumerate(hamming.optimise_thresholds(costs).T):
        assert tuple(actual) == min(
            allocations,
            key=lambda thresholds: costs[
                range(3), np.add(thresholds, 1), code_idx
            ].sum(),
        )


def test_correlated_bits_are_grouped_into_a_skipped_partition(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 3))
    codes = np.array(
        [
            to_signed_int64(
                rng.getrandbits(64) & ~correlated_mask | correlated_mask * (i % 2)
            )
            for i in range(20_000)
        ]
    )
    plan = hamming.plan_probes(make_codes_df(spark, codes.tolist()), 4, 3)
    assert sorted(plan.partitions[0]) == list(range(0, 64, 3))
    costs = plan.costs(hamming.bit_matrix(codes))
    assert set(hamming.optimise_thresholds(costs)[0]) == {-1}
    # Each of the partition's two cells matches half of the codes, and the cost model assumes cells are independent.
    assert costs[0, 1] == pytest.approx(len(codes) / 4, rel=0.01)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(999, i) for i in range(100, 400)]
        + [(7, 7), (1, 0)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_literal_df(spark, edges, "one long, other long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A B C",
        "a\tb  c",
        "É b c",
        "é b c",
        "1 2 3 4 5",
        random_text("long", 20_000),
    ]
    texts += [f"{random_text(i % 5, 300)} {random_text(i, i // 5)}" for i in range(60)]
    rows = list(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    codes = {doc_id: to_signed_int64(reference_simhash(text)) for doc_id, text in rows}
    groups = brute_force_clusters(codes, 4)
    assert len(set(groups.values())) < len(set(codes.values())) - 10
    rows += rows[:9]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, [*rows, (None, "")])
    )
    assert collect_sorted_rows(groups_df) == [
        (None, 0, groups[rows[0][0]]),
        *sorted((doc_id, codes[doc_id], groups[doc_id]) for doc_id, _ in rows),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark_without_broadcasts):
    rows = [
        (5, "copy"),
        (4, "COPY"),
        (4, "COPY"),
        (None, "copy"),
        (4, "other"),
        (None, "no id"),
        (7, None),
        (8, ""),
    ]
    docs = make_documents_df(spark_without_broadcasts, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (None, "no id"),
        (4, "COPY"),
        (4, "other"),
        (7, None),
    ]
