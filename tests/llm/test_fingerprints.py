"""Test fingerprint sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillsight.llm.fingerprints import (
    sketch_to_hex,
    containment,
    merge_sketches,
    downsample_sketch,
    jaccard_similarity,
    with_sketches,
)
from tillsight.sources.literals import create_literal_df

SIDES = ("left", "right")


def shingles(text):
    words = split_words(text and text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def sketch_pairs(spark, pairs, scale):
    pairs_df = create_literal_df(spark, pairs, "left string, right string")
    for column in pairs_df.columns:
        pairs_df = with_sketches(
            pairs_df, text_col=column, sketch_col=column, scale=scale
        )
    return pairs_df


def test_similarity_metrics_are_exact_at_scale_one(spark):
    pairs = [
        (random_text(1, 90), random_text(1, 40) + " " + random_text(2, 200)),
        ("A b\tc", "a B\nc"),
    ]
    pairs += [("a b", "b a"), ("a " * 9, "a " * 5)]
    metrics_df = sketch_pairs(spark, pairs, 1).select(
        F.size("left"), containment(*SIDES), jaccard_similarity(*SIDES)
    )
    shingle_sets = [(shingles(left), shingles(right)) for left, right in pairs]
    assert metrics_df.collect() == [
        (len(a), len(a & b) / len(a), len(a & b) / len(a | b)) for a, b in shingle_sets
    ]


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    pair = [(random_text(1, 2000), "short")]
    full, sampled = (sketch_pairs(spark, pair, scale).first() for scale in (1, 8))
    assert sampled.left == [value for value in full.left if value < 2**60]
    assert sampled.right == full.right
    assert (
        sketch_pairs(spark, pair, 2).select(downsample_sketch("left", 8)).first()[0]
        == sampled.left
    )


def test_containment_detects_excerpt_in_long_document(spark):
    book = " ".join(random_text(chapter, 1000) for chapter in range(100))
    excerpt = random_text(57, 1000)
    pairs = [
        (excerpt, book),
        (excerpt + " " + random_text("own", 1000), book),
        (random_text("own", 1000), book),
    ]
    metrics = (
        sketch_pairs(spark, pairs, 8)
        .select(containment(*SIDES), jaccard_similarity(*SIDES))
        .collect()
    )
    assert [row[0] for row in metrics] == [1, pytest.approx(0.5, abs=0.1), 0]
    assert metrics[0][1] == pytest.approx(0.01, abs=0.003)


def test_merging_sketches_equals_sketching_the_union(spark):
    pairs = [
        (random_text(seed, n_words), random_text(-seed, 6))
        for seed in range(1, 9)
        for n_words in (0, 3, 400)
    ]
    expected_df = sketch_pairs(spark, pairs, 1).select(
        downsample_sketch(F.array_union(*SIDES), 8)
    )
    assert (
        sketch_pairs(spark, pairs, 8).select(merge_sketches(*SIDES)).collect()
        == expected_df.collect()
    )


def test_sketches_edge_case_and_duplicate_rows_without_udfs_or_shuffle(spark):
    docs = with_sketches(
        make_documents_df(
            spark,
            [(i, text, 0) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2,
            "sketch int",
        )
    )
    sketch = F.col("sketch")
    empty_sketch = F.array().cast("array<long>")
    result = docs.select(
        "doc_id",
        sketch_to_hex(sketch),
        containment(sketch, sketch),
        containment(empty_sketch, sketch),
    )
    assert not any(
        name in get_physical_plan(result) for name in ("Python", "Arrow", "Exchange")
    )
    rows = collect_sorted_rows(result)
    assert rows[::2] == rows[1::2]
    assert [(len(row[1]), *row[2:]) for row in rows[::2]] == [(0, 1, 1)] * 3 + [
        (16, 1, 0)
    ] * 5
