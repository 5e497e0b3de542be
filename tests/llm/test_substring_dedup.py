"""Test substring deduplication against a brute-force index of each window's first occurrence."""

import math
import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillsight.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows, window):
    """Yield each row's id, retained words, total word count and removed word count."""
    windows = []
    for doc_id, text in rows:
        words, rank = split_words(text), math.inf if doc_id is None else doc_id
        windows.append(
            [
                (tuple(words[i : i + window]), (rank, i))
                for i in range(len(words) - window + 1)
            ]
        )
    first_seen = dict(
        sorted(
            (entry for doc_windows in windows for entry in doc_windows),
            key=lambda entry: entry[1],
            reverse=True,
        )
    )
    for (doc_id, text), doc_windows in zip(rows, windows):
        removed_indices = {
            pos[1] + offset
            for words, pos in doc_windows
            if first_seen[words] < pos
            for offset in range(window)
        }
        retained_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]
        yield doc_id, retained_words, len(split_words(text)), len(removed_indices)


def make_overlapping_texts(window):
    """Build rows sharing passages of about ``window`` words at every alignment, plus periodic texts and edge cases."""
    rng = random.Random(window)
    shared_words = split_words(random_text("shared", 120))

    def sample_passage():
        start = rng.randrange(100)
        copied_words = shared_words[start : start + window + rng.randint(-1, 3)]
        return " ".join([*copied_words, random_text(rng.random(), rng.randrange(9))])

    texts = ["\n".join(sample_passage() for _ in range(3)) for _ in range(70)]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 30_000,
        "a b c " * 25,
        *[random_text("copy", 50)] * 30,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        *rows[:4],
        (rows[5][0], rows[6][1]),
        (None, texts[7]),
        (None, random_text("alone", 30) * 2),
    ]


@pytest.mark.parametrize(
    ("window", "chunk_bytes"), [(20, 2**22), (20, 12_000), (7, 2**22), (1, 2**22)]
)
def test_removed_words_match_brute_force(spark, window, chunk_bytes):
    rows = make_overlapping_texts(window)
    result = remove_repeated_passages(
        make_documents_df(spark, rows), window=window, chunk_bytes=chunk_bytes
    ).collect()
    actual = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, window), key=repr)


def test_removes_maximal_span_reports_source_and_preserves_whitespace(spark):
    passage = random_text("passage", 57)
    rows = [
        (8, f"Intro:\n\n{passage}\tThe  end.\n"),
        (3, f"one two three {passage} four"),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == [
        (3, rows[1][1], 61, 0, []),
        (8, "Intro:\n\nThe  end.\n", 60, 57, [(1, 57, 3, 3)]),
    ]


def test_input_is_scanned_once(spark, tiny_dir):
    result = remove_repeated_passages(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )
    result.collect()
    assert get_physical_plan(result).split("Initial Plan")[0].count("FileScan") == 1
