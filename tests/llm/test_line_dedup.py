"""Test boilerplate removal against exact distinct site counts per line."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
)
from tests.support import collect_sorted_rows
from tillsight.llm.line_dedup import remove_boilerplate_lines, find_boilerplate_lines
from tillsight.sources.literals import create_literal_df


def run_line_dedup(spark, rows, **options):
    result = remove_boilerplate_lines(
        make_documents_df(spark, rows, "source string"), min_sites=3, **options
    )
    return collect_sorted_rows(result.select("doc_id", "text", "n_lines", "n_removed"))


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_threshold_counts_distinct_sites_not_occurrences(request, session):
    rows = [
        (1, "menu\nfirst\n\nslogan\nmenu", "a"),
        (2, " menu\r\n\nslogan", "b"),
        (3, "menu", "c"),
        (3, "menu", "c"),
        (3, "other text\n", "c"),
        (None, "slogan\nmenu", None),
        *[(doc_id, "slogan", "a") for doc_id in range(10, 14)],
    ]
    assert run_line_dedup(request.getfixturevalue(session), rows) == [
        (None, "slogan", 2, 1),
        (1, "first\n\nslogan", 5, 2),
        (2, "\nslogan", 3, 1),
        *[(3, "", 1, 1)] * 2,
        (3, "other text\n", 2, 0),
        *[(doc_id, "slogan", 1, 0) for doc_id in range(10, 14)],
    ]


def test_keep_first_preserves_lines_in_lowest_id_document(spark):
    rows = [(7, "story\nend", "a"), (5, "story\nend", "b"), (None, "story\nend", "c")]
    assert run_line_dedup(spark, rows, keep_first=True) == [
        (None, "", 2, 2),
        (5, "story\nend", 2, 0),
        (7, "", 2, 2),
    ]


def test_removes_all_shared_lines_from_long_documents(spark):
    shared_text = "\n".join(map(str, range(100_000)))
    rows = [
        (doc_id, f"{shared_text}\nby {site}", site) for doc_id, site in enumerate("abc")
    ]
    assert run_line_dedup(spark, rows) == [
        (doc_id, f"by {site}", 100_001, 100_000) for doc_id, site in enumerate("abc")
    ]


def test_preserves_edge_case_texts_and_extra_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "\n".join(map(str, range(50_000)))]
    docs = make_documents_df(
        spark,
        [(doc_id, text, "a", "old") for doc_id, text in enumerate(texts)],
        "source string, n_lines string",
    )
    result = remove_boilerplate_lines(docs, min_sites=2)
    assert result.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_removed",
    ]
    assert [(row[1], *row[-2:]) for row in collect_sorted_rows(result)] == [
        (t, len(t.split("\n")) if t else 0, 0) for t in texts
    ]


def test_threshold_is_exact_despite_hll_estimation_error(spark):
    rng = random.Random(1)
    sites_by_line = defaultdict(set)
    for line, n_sites in enumerate([3, 40, *range(390, 411), 2500]):
        sites_by_line[line].update(map(str, rng.sample(range(10**6), n_sites)))
    rows = [(line, site, 0) for line, sites in sites_by_line.items() for site in sites]
    lines_df = create_literal_df(spark, rows * 2, "line long, site string, id long")
    expected = {line for line, sites in sites_by_line.items() if len(sites) >= 400}
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", 7)).alias(
        "sites"
    )
    approx_boilerplate_df = (
        lines_df.groupBy("line").agg(approx_site_count).filter("sites >= 400")
    )
    assert {row.line for row in approx_boilerplate_df.collect()} != expected
    assert {
        row.line
        for row in find_boilerplate_lines(lines_df, 400, sketch_bits=7).collect()
    } == expected


def test_site_count_includes_empty_string_but_excludes_null(spark):
    rows = [
        (1, "shared\nalmost", "a"),
        (2, "shared\nalmost", "b"),
        (3, "shared\nown", ""),
        (4, "almost", None),
    ]
    assert [row[1] for row in run_line_dedup(spark, rows)] == [
        "almost",
        "almost",
        "own",
        "almost",
    ]
