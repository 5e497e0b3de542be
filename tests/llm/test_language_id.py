"""Test code lengths against a reference PPM coder, and language predictions on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillsight.llm.language_id import fit_language_model, identify_languages

ALPHABETS = {"north": "abcdefgä", "south": "abcdehiñ"}
TRAINING_ROWS = [
    (i, random_text(i, 150, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for i in range(8)
]


@pytest.fixture(scope="module")
def labelled(spark):
    return make_documents_df(
        spark,
        [
            *TRAINING_ROWS,
            (20, None, "north"),
            (21, "", "west"),
            (22, "unlabelled", None),
        ],
        "lang string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def reference_code_length(training_texts, text, order):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusion."""
    context_counts = defaultdict(Counter)
    for padded in (
        b"\xff" * order + training_text.encode() for training_text in training_texts
    ):
        for i in range(order, len(padded)):
            for length in range(order + 1):
                context_counts[padded[i - length : i]][padded[i]] += 1
    bits, padded = 0.0, b"\xff" * order + text.encode()
    for i in range(order, len(padded)):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts.get(padded[i - length : i])
                for length in range(order, -1, -1)
            ),
        ):
            total = len(counts) + sum(
                count for byte, count in counts.items() if byte not in excluded
            )
            bits -= math.log2(counts.get(padded[i], len(counts)) / total)
            if padded[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_coder(model):
    texts = [
        "",
        "a",
        random_text("new", 60, ALPHABETS["north"]),
        "",
        TRAINING_ROWS[9][1],
        "unseen 日本語\0",
        "",
    ]
    expected = [
        [
            reference_code_length(
                [sample for _, sample, label in TRAINING_ROWS if label == lang],
                text,
                model.order,
            )
            for lang in ALPHABETS
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


def test_pruned_tree_respects_max_edges_and_probabilities_sum_to_one(labelled):
    pruned_model = fit_language_model(labelled, order=6, max_edges=600)
    assert [0 < len(tree.edges) <= 300 for tree in pruned_model.trees.values()] == [
        True,
        True,
    ]
    for context in (b"abc ab", b"zzzzz ", b"zzzzzz", b"\xff" * 6):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(
            -pruned_model.trees["north"].code_lengths(ngrams, 6)
        ).sum() == pytest.approx(1)


def test_prediction_uses_full_text_without_shuffle(spark, model):
    north_text, south_text = (
        random_text("test", 30, alphabet) for alphabet in ALPHABETS.values()
    )
    rows = [
        (1, north_text),
        (2, south_text),
        (2, south_text),
        (3, " ".join([north_text] * 8000 + [south_text] * 20_000)),
    ]
    result = identify_languages(make_documents_df(spark, rows), model)
    assert collect_sorted_rows(result.select("doc_id", "lang_pred")) == [
        (1, "north"),
        (2, "south"),
        (2, "south"),
        (3, "south"),
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(
        make_documents_df(
            spark, [(None, text, "old") for text in EDGE_CASE_TEXTS], "Score string"
        ),
        model,
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "lang_pred",
        "score",
        "bits_per_byte",
    ]
    for row in result.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


@pytest.mark.parametrize(
    ("languages", "expected"), [("ba", ("a", 0.5)), ("", ("und", 0))]
)
def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(
    spark, languages, expected
):
    tied_model = fit_language_model(
        make_documents_df(
            spark, [(1, "same", lang) for lang in languages], "lang string"
        )
    )
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), tied_model).select(
            "lang_pred", "score"
        )
    ) == [expected]
