"""Test the corpus pipeline end to end on a synthetic corpus that exercises every stage."""

import os

import pytest

import corpus_pipeline
from tests.llm.support import random_text, with_conflicting_columns, write_corpus
from tests.llm.test_bpe import load_reference_tokenizer
from tillsight.llm.jobs import read_table
from tillsight.sources.workspace import materialize

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

FOOTER = random_text("footer", 8)
ITEM = random_text("item", 30)
ARTICLE = random_text("article", 20_000)
TEXTS = {
    **{doc_id: f"{random_text(doc_id, 100)}\n{FOOTER}" for doc_id in range(6)},
    10: None,
    11: "",
    12: "12 + 3 = 15",
    13: "完全に別の言語",
    20: FOOTER,
    30: ARTICLE,
    31: f"{ARTICLE} indeed",
    40: f"{random_text('before', 50)} {ITEM} {random_text('after', 50)}",
    None: random_text("no id", 100),
}


def test_chained_stages_produce_expected_output(spark, tmp_path):
    rows = [
        (
            doc_id,
            text,
            None if doc_id in (2, 13) else "en",
            f"site{doc_id}",
            len(text or ""),
        )
        for doc_id, text in TEXTS.items()
    ]
    data_dir = write_corpus(
        tmp_path, {"documents": [*rows, rows[3]], "benchmark": [(1, ITEM), (2, None)]}
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    docs, remaining_ids = read_table(spark, data_dir, "documents"), set(TEXTS)
    for (_, stage), dropped_ids in zip(
        filter_stages, [{10, 11, 12, 13}, {20}, {31}, {40}], strict=True
    ):
        input_docs, docs = docs, materialize(
            stage(spark, with_conflicting_columns(docs), data_dir)
        )
        remaining_ids -= dropped_ids
        assert (
            docs.dtypes == input_docs.dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )

    text_by_id = {
        row.doc_id: row.text
        for row in docs.filter("lang = 'en' AND n_chars = length(text)").collect()
    }
    assert text_by_id == {
        doc_id: random_text(doc_id, 100) if doc_id in range(1, 6) else TEXTS[doc_id]
        for doc_id in remaining_ids
    }
    tokenized_rows = tokenize(spark, with_conflicting_columns(docs), data_dir).collect()
    tokenizer = load_reference_tokenizer()
    assert len(tokenized_rows) == len(text_by_id)
    assert all(
        row.token_ids == tokenizer.encode(text_by_id[row.doc_id]).ids
        for row in tokenized_rows
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, {"benchmark": [(1, ITEM)]})
    ).isEmpty()
