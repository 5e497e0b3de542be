"""Test text normalisation, term matching and lexicon fitting. The insults are synthetic and target no one."""

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
)
from tillsight.llm.folding import TextNormaliser
from tillsight.llm.toxicity import ENGLISH_ABUSE, Lexicon, fit_lexicon, score_toxicity


def score_texts(spark, texts, lexicon=ENGLISH_ABUSE):
    return sorted(
        score_toxicity(make_documents_df(spark, enumerate(texts)), lexicon).collect(),
        key=lambda row: row.doc_id,
    )


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t", "idiot"),
        ("ID!OT!!! 1oser", "idiot loser"),
        ("іdіоt ТRАSH", "idiot trash"),
        ("ｍｏｒｏｎ 𝐬𝐜𝐮𝐦", "moron scum"),
        ("mo\u200bro\u00adn s\u0336c\u0336um", "moron scum"),
        ("$cum tr@sh$$$ !dumb", "scum trash dumb"),
        ("room 455, $5", "room"),
        ("cafe\u0301", "CAFÉ"),
    ],
)
def test_obfuscated_text_normalises_to_plain_words(disguised, plain):
    assert TextNormaliser().words(disguised) == TextNormaliser().words(plain)


def test_normalisation_preserves_accents():
    assert TextNormaliser().words("año") != TextNormaliser().words("ano")


def test_terms_match_words_stems_and_phrases_outside_exceptions(spark):
    expected = {
        "What an 1D10T, what idiots": ["idiot*"],
        "Scunthorpe has a trashy classic": [],
        "Take out the trash. The trash-can is idiot proof": [],
        "trash can, you trash": ["trash"],
        "piece of\nshit": ["piece of shit"],
        "loser loser clown": ["clown", "loser"],
    }
    assert {row.text: row.terms for row in score_texts(spark, expected)} == expected


def test_score_depends_on_weighted_term_density(spark):
    lexicon = Lexicon({"grr": 1.0, "meh": 0.25}, midpoint=0.01)
    texts = [
        "grr grr " + "ok " * 98,
        "grr meh " + "ok " * 98,
        "grr grr " + "ok " * 298,
        "ok " * 199_899 + "grr",
    ]
    rows = score_texts(spark, texts, lexicon)
    assert [row.density for row in rows] == pytest.approx([0.01, 0.00625, 0.005, 5e-6])
    assert (rows[0].score, rows[2].score) == pytest.approx((0.5, 0.2))


@pytest.mark.parametrize("lexicon", [ENGLISH_ABUSE, Lexicon({})])
def test_edge_case_and_duplicate_rows_score_zero(spark, lexicon):
    result = score_toxicity(
        make_documents_df(
            spark, [(None, text, "old") for text in EDGE_CASE_TEXTS] * 2, "score string"
        ),
        lexicon,
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "terms",
        "density",
        "score",
    ]
    assert [row.score for row in result.collect()] == [0] * 2 * len(EDGE_CASE_TEXTS)


def test_learned_stem_matches_unseen_word_forms(spark):
    rows = [
        (i, random_text(i, 80) + f" zorvuk{random_text(i, 1)}" * 2, 1)
        for i in range(20)
    ]
    rows += [(i, random_text(i, 80), 0) for i in range(20, 160)]
    labelled_df = make_documents_df(
        spark, [*rows, (1, None, 1), (2, "zorvuk", None), (3, "zorvuk", 7)], "toxic int"
    )
    held_out = [
        random_text("a", 80) + " Z0RVUKyy zorvukww",
        random_text("b", 80) + " idiot moron",
        random_text("c", 80),
    ]
    assert [
        row.score >= 0.5
        for row in score_texts(spark, held_out, fit_lexicon(labelled_df))
    ] == [True, True, False]
    assert fit_lexicon(labelled_df.filter("toxic = 0")) == ENGLISH_ABUSE
