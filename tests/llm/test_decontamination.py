"""Test leak detection on injected quotes and paraphrases, and its components against dense reference computations."""

import random
from functools import cache
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillsight.llm import latent_space
from tillsight.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    weighted_lcs,
)
from tillsight.llm.latent_space import Passages
from tillsight.llm.words import tokenize_normalized
from tillsight.sources.literals import create_literal_df

BENCHMARK_ITEMS = [random_text(f"item {i}", 15 + i % 45) for i in range(150)]


def make_benchmark_df(spark, rows, extra_schema=""):
    return with_conflicting_columns(
        create_literal_df(spark, rows, f"item_id long, text string{extra_schema}")
    )


def embed_in_random_text(seed, passage, before=None):
    return f"{random_text(f'before {seed}', seed if before is None else before)} {passage} {random_text(f'after {seed}', 70)}"


def paraphrase(text, interval):
    """Replace every ``interval``-th word with two random words."""
    return " ".join(
        random_text((text, i), 2) if i % interval == 1 else word
        for i, word in enumerate(text.split())
    )


def to_dense(matrix, n_columns):
    dense = np.zeros((matrix.height, n_columns))
    dense[matrix.rows, matrix.columns] = matrix.values
    return dense


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(rank=48)], ids=["one_block", "two_blocks"]
)
def test_flags_quotes_and_paraphrases_but_not_clean_texts(spark, rules):
    transforms = [
        str,
        lambda item: "“" + item.upper().replace(" ", ",\n") + "”",
        lambda item: paraphrase(item, 6),
    ]
    rows = [
        (i, embed_in_random_text(i, transforms[i % 3](item)))
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    rows += [
        (150, embed_in_random_text(0, BENCHMARK_ITEMS[0], before=60_000)),
        (151, embed_in_random_text(5, " ".join(BENCHMARK_ITEMS[44].split()[20:38]))),
    ]
    shuffled_item = " ".join(random.Random(0).sample(BENCHMARK_ITEMS[40].split(), 55))
    clean_texts = [
        *EDGE_CASE_TEXTS,
        shuffled_item,
        "too short",
        *(random_text(i, 300) for i in range(100)),
    ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (200, None),
        (201, ""),
        (202, "too short"),
    ]

    leaks_df = find_leaks(
        make_documents_df(spark, [*rows, rows[1], *enumerate(clean_texts, 200)]),
        make_benchmark_df(spark, items),
        rules,
    )
    expected = [
        (doc_id, True, [item_id])
        for doc_id, item_id in [*enumerate([*range(150), 0, 44]), (1, 1)]
    ]
    expected += [(doc_id, False, []) for doc_id, _ in enumerate(clean_texts, 200)]
    assert [
        (doc_id, flag, [leak.item_id for leak in leaks])
        for doc_id, flag, leaks in collect_sorted_rows(leaks_df)
    ] == sorted(expected)


def test_batching_blocks_finds_same_leaks_in_fewer_scans(spark, monkeypatch):
    docs = make_documents_df(
        spark,
        [
            (i, embed_in_random_text(i, f"{item} {BENCHMARK_ITEMS[i + 30]}"))
            for i, item in enumerate(BENCHMARK_ITEMS[:30])
        ],
    )
    benchmark_df = make_benchmark_df(spark, list(enumerate(BENCHMARK_ITEMS[:60])))
    sum_spy = Mock(wraps=latent_space.distributed_sum)
    monkeypatch.setattr(latent_space, "distributed_sum", sum_spy)

    def run_and_count_scans(blocks_per_pass):
        sum_spy.reset_mock()
        leaks_df = find_leaks(
            docs, benchmark_df, LeakRules(rank=12, blocks_per_pass=blocks_per_pass)
        )
        return (
            collect_sorted_rows(
                leaks_df.select("doc_id", F.sort_array("leaks.item_id"))
            ),
            sum_spy.call_count,
        )

    (leaks_1, scans_1), (leaks_2, scans_2), (leaks_8, scans_8) = map(
        run_and_count_scans, (1, 2, 8)
    )
    assert leaks_1 == leaks_2 == leaks_8 == [(i, [i, i + 30]) for i in range(30)]
    assert (scans_1, scans_2, scans_8) == (4, 3, 2)
    with pytest.raises(ValueError, match="blocks_per_pass"):
        LeakRules(blocks_per_pass=0)


def test_drops_loose_paraphrase_with_answer_and_excerpt_of_long_item(spark):
    question = " ".join(f"word{i}" for i in range(30))
    long_item = random_text("long", 3000)
    loose_paraphrase = " ".join(question.split()[::2])
    items = [(1, question, "Forty-two!"), (None, long_item, None)]
    rows = [
        (1, embed_in_random_text(3, loose_paraphrase + " forty two")),
        (2, embed_in_random_text(3, loose_paraphrase)),
        (None, long_item[4000:5000]),
        (None, None),
    ]
    docs = make_documents_df(
        spark, rows + [rows[1]] + [(9, random_text(i, 2000)) for i in range(20)]
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, items, ", answer string")
    )
    assert clean_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(clean_df)] == [None, 2, 2, *[9] * 20]


def test_distributed_svd_matches_dense_svd(spark):
    texts = [random_text(i, 10 * i, "abc") for i in range(30)]
    texts_df = create_literal_df(spark, [[text] for text in texts], "text string")
    idf = latent_space.compute_passage_idf(texts_df)
    passages = Passages.of_texts(pa.array(texts))
    passage_freq = sum(
        "a" in texts[text_idx].split()[start : start + 32]
        for text_idx, start in zip(passages.text, passages.start)
    )
    (term,) = tokenize_normalized(pa.array(["a"])).hashes() % latent_space.TERMS
    assert idf[term] == pytest.approx(
        1 + np.log((1 + len(passages.text)) / (1 + passage_freq))
    )

    queries = Passages.of_texts(
        pa.array([random_text(-i, 30, "abc") for i in range(12)])
    ).tfidf(idf)
    other_queries = Passages.of_texts(
        pa.array([random_text("other", 50, "abcd")])
    ).tfidf(idf)
    _, space = latent_space.fit_latent_spaces(
        texts_df, [other_queries, queries], idf, rank=8, power_iterations=2
    )
    tfidf_matrices = passages.tfidf(idf), queries
    dense_corpus, dense_queries = (
        to_dense(matrix.restricted(space.column_of_term), len(space.axes))
        for matrix in tfidf_matrices
    )
    _, singular_values, axes = np.linalg.svd(
        np.vstack(
            [
                dense_corpus * np.sqrt(len(dense_queries) / len(dense_corpus)),
                dense_queries,
            ]
        )
    )
    np.testing.assert_allclose(space.singular_values, singular_values[:8], rtol=1e-3)
    np.testing.assert_allclose(
        np.abs(space.project(queries)[:, 0]), np.abs(dense_queries @ axes[0]), atol=1e-3
    )


@pytest.mark.parametrize("seed", range(10))
def test_weighted_lcs_matches_recursive_reference(seed):
    rng = np.random.default_rng(seed)
    item = rng.integers(3, size=12)
    region = rng.integers(4, size=3 * seed)
    weights = rng.random(12)

    @cache
    def reference_lcs(i, j):
        if i == len(item) or j == len(region):
            return 0
        match_score = weights[i] * (item[i] == region[j]) + reference_lcs(i + 1, j + 1)
        return max(match_score, reference_lcs(i + 1, j), reference_lcs(i, j + 1))

    item_str = "".join(map(str, item))
    region_str = "".join(map(str, region))
    longest_run = max(
        stop - start
        for start in range(13)
        for stop in range(start, 13)
        if item_str[start:stop] in region_str
    )
    assert weighted_lcs(item, weights, region) == (
        pytest.approx(reference_lcs(0, 0)),
        longest_run,
    )


def test_tokenize_normalized_ignores_case_and_punctuation_and_respects_text_boundaries():
    words = tokenize_normalized(pa.array(["«Été», it’s—42", "", "日本。go"]))
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert (tokens, words.counts.tolist()) == (
        ["été", "it", "s", "42", "日", "本", "go"],
        [4, 0, 3],
    )


def test_word_hash_depends_on_every_byte_but_not_on_adjacent_words():
    words = [
        ("a" * i + "b").ljust(length, "a")
        for length in range(1, 27)
        for i in range(length)
    ]
    hashes = tokenize_normalized(pa.array([" ".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert tokenize_normalized(pa.array(words[::-1])).hashes().tolist() == hashes[::-1]
