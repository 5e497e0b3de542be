"""Test BPE encoding and decoding against the tokenizers library and a naive merge loop."""

import os
import random
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
)
from tillsight.llm import bpe
from tillsight.llm.bpe_words import WORD_END, WordEncoder
from tillsight.sources.literals import create_literal_df

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def load_reference_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE)
    )


def test_encode_and_decode_match_reference_tokenizer(spark, vocabulary):
    rng = random.Random(2)
    tokenizer = load_reference_tokenizer()
    fragments = [*"aab'stdΣİß日😀.!=1²٣ \t\n\x1c\x85\xa0\u0301\u200b\u2028\ufeff"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "'ll"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        random_text(1, 30_000),
        " ".join(vocabulary.tokens[::7]).replace("</w>", ""),
    ]
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(200)]
    texts += [
        " ".join(symbol * length for length in range(1, 40))
        for symbol in ("a", "!", "-", "ha", "😂")
    ]
    texts += [
        "".join(
            chr(codepoint)
            for codepoint in range(start, 0x32000, 23)
            if codepoint >> 11 != 27
        )
        for start in range(2)
    ]
    texts += [" ".join(f"a{chr(codepoint) * 2}1" for codepoint in range(0x3100))]

    result = bpe.decode(
        bpe.encode(make_documents_df(spark, enumerate(texts)), vocabulary), vocabulary
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        expected_ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.decoded) == (
            expected_ids,
            tokenizer.decode(expected_ids, skip_special_tokens=False),
        )


@pytest.mark.parametrize("seed", range(25))
def test_word_encoder_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "a$", "b$"]
    merges = {}
    while len(merges) < 40:
        left, right = rng.choices(
            range(len(tokens)), [len(token) ** -2 for token in tokens], k=2
        )
        if "$" not in tokens[left] and tokens[left] + tokens[right] not in tokens:
            merges[len(tokens)] = left, right
            tokens.append(tokens[left] + tokens[right])
    token_by_pair = {pair: token for token, pair in merges.items()}
    encoder = WordEncoder(
        dict(enumerate([*b"ab", ord("a") + WORD_END, ord("b") + WORD_END])), merges
    )
    words = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(200)]
    words += sorted(words)
    actual_ids, offsets = encoder.encode(word.encode() for word in words)
    for word, (start, stop) in zip(words, pairwise(offsets), strict=True):
        ids = [tokens.index(symbol) for symbol in (*word[:-1], word[-1] + "$")]
        while candidates := [
            (token_by_pair[pair], i)
            for i, pair in enumerate(pairwise(ids))
            if pair in token_by_pair
        ]:
            token, i = min(candidates)
            ids[i : i + 2] = [token]
        assert list(actual_ids[start:stop]) == ids


def test_readable_decode_returns_normalised_input(spark, vocabulary):
    docs = make_documents_df(
        spark,
        [(None, "Déjà  VU,\n日本語 😀<|endoftext|>ok", "old")],
        "token_ids string",
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary, readable=True)
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "token_ids",
        "decoded",
    ]
    assert result.first().decoded == "déjà vu , 日本語 😀 <|endoftext|> ok"


def test_decode_skips_unknown_ids(spark, vocabulary):
    token_ids_df = create_literal_df(
        spark, [[[0, -1, None, 10**6, 256]], [None]], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, vocabulary).collect()] == [
        "! !</w>",
        None,
    ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
