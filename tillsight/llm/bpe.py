"""Text encoding and decoding with a lowercasing, byte-level BPE tokenizer that uses an end-of-word suffix.

Token ids match the tokenizers library exactly. The words in each batch are deduplicated, and only the distinct
words are encoded, by :mod:`tillsight.llm.bpe_words`.
"""

import json
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tillsight.llm.batches import TextBatches, make_text_udf
from tillsight.llm.bpe_words import WORD_END, WordEncoder
from tillsight.llm.columns import quoted_col, text_or_empty, with_struct_fields

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
# Larger batches have a higher proportion of repeated words, so they gain more from deduplication.
_BATCH_BYTES = 2**24
# Byte-level vocabularies map these bytes to the same code points, and all others to code points from 256 upwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Matches anything outside Latin (minus dotted capital I), Cyrillic, dashes, quotes, kana, and common ideographs and
# Hangul. Those ranges never compose, and have the same character class and lowercase form in every Unicode library.
_UNSTABLE_CHARACTER_PATTERN = "[^!-~¡-įı-ɏЀ-ѿ‐-‧ぁ-ゖァ-ヺ一-龥가-힣]"
_SUPPORTED_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` by id, the merge pair of each merged token, and the regex ``pattern`` for words."""

    tokens: Sequence[str]
    parts: Mapping[int, tuple[int, int]]
    special: Mapping[str, int]
    word_end: str
    pattern: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizer.json`` (default: ``$TOKENIZER_DIR/word_bpe_49k.json``). Only the driver needs the file."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        model = config["model"]
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        normalizer = config["normalizer"] or {}
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = {
            step["type"]: step
            for step in (
                *normalizer.get("normalizers", []),
                *pre_tokenizer.get("pretokenizers", []),
            )
        }
        if list(steps) != _SUPPORTED_STEPS or not model["end_of_word_suffix"]:
            raise ValueError(
                "the tokenizer must compose and lower the text, drop white space and mark word ends"
            )
        token_to_id = {**model["vocab"], **special}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_pairs = {
            token_to_id[left + right]: (token_to_id[left], token_to_id[right])
            for left, right in merges
        }
        if list(merge_pairs) != list(
            range(2 * WORD_END, len(token_to_id) - len(special))
        ):
            raise ValueError(
                "the tokenizer must number its tokens in the order of their merges"
            )
        pattern = steps["Split"]["pattern"]["Regex"]
        return cls(
            sorted(token_to_id, key=token_to_id.get),
            merge_pairs,
            special,
            model["end_of_word_suffix"],
            pattern,
        )

    def contents(self) -> Iterator[tuple[bytes, bool]]:
        """Yield each token's bytes and whether it ends a word."""
        code_point_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 256)
        )
        for token in self.tokens:
            if token in self.special:
                yield token.encode(), True
            else:
                subword = token.removesuffix(self.word_end)
                yield subword.translate(code_point_to_byte).encode(
                    "latin-1"
                ), subword != token


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text into ``token_ids`` without a shuffle. No special tokens are added, and nothing is truncated.

    Null, empty and blank texts produce no tokens. Special tokens that appear in a text map to their ids. Duplicate
    rows get the same ids. An existing ``token_ids`` column is replaced, and all other columns are preserved.
    """
    base_tokens = zip(range(2 * WORD_END), vocabulary.contents())
    encoder = WordEncoder(
        {
            token_id: byte + WORD_END * ends_word
            for token_id, ((byte,), ends_word) in base_tokens
        },
        vocabulary.parts,
    )
    process_batches = partial(
        _encode_batches, encoder, vocabulary.pattern, vocabulary.special
    )
    tokenize_udf = make_text_udf(process_batches, "token_ids array<int>", _BATCH_BYTES)
    return with_struct_fields(
        docs_df, tokenize_udf(F.make_valid_utf8(text_or_empty(text_col)))
    )


def decode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Add or replace a ``decoded`` column containing the raw vocabulary tokens, separated by spaces.

    With ``readable``, it contains the normalised text instead, with a space between words. Null and
    out-of-vocabulary ids are skipped, and a null array decodes to null.
    """
    hex_tokens = (
        [
            (content + b" " * ends_word).hex()
            for content, ends_word in vocabulary.contents()
        ]
        if readable
        else None
    )
    token_lookup = F.split(F.lit("\n".join(hex_tokens or vocabulary.tokens)), "\n")
    tokens = F.transform(
        quoted_col(ids_col), lambda token_id: F.get(token_lookup, token_id)
    )
    if readable:
        return docs_df.withColumn(
            "decoded",
            F.rtrim(
                F.make_valid_utf8(F.unhex(F.array_join(tokens, "")).cast("string"))
            ),
        )
    return docs_df.withColumn("decoded", F.array_join(tokens, " "))


def _encode_batches(
    encoder: WordEncoder, pattern: str, special: Mapping[str, int], batches: TextBatches
) -> Iterator[dict]:
    """Yield token ids per batch. Whitespace always ends a word, so each distinct span is pre-tokenized separately."""
    special_ids = pa.array(
        [[token_id] for token_id in special.values()], pa.list_(pa.int32())
    )
    special_tokens = pa.array(special.keys(), pa.string())
    for texts in batches:
        spans_by_text = pc.ascii_split_whitespace(texts.cast(pa.string()))
        spans = spans_by_text.flatten().dictionary_encode()
        words_by_span = _words(spans.dictionary, pattern, special)
        words = words_by_span.flatten().unique().sort()
        words = words.filter(
            pc.and_not(pc.not_equal(words, ""), pc.is_in(words, special_tokens))
        )
        token_ids, offsets = map(
            np.asarray,
            encoder.encode(words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        )

        ids_by_word = pa.concat_arrays(
            [pa.ListArray.from_arrays(offsets, token_ids), special_ids]
        )
        word_indices = pc.index_in(
            words_by_span.flatten(), pa.concat_arrays([words, special_tokens])
        )
        ids_by_span = _concat_lists_by_group(
            ids_by_word.take(word_indices), words_by_span
        )
        yield {
            "token_ids": _concat_lists_by_group(
                ids_by_span.take(spans.indices), spans_by_text
            )
        }


def _words(spans: pa.Array, pattern: str, special: Mapping[str, int]) -> pa.ListArray:
    """Split each span into normalised words and special tokens. The result may include empty strings.

    Spans with special tokens or characters that may vary by Unicode version fall back to the tokenizers library.
    """
    special_pattern = (
        "|".join(map(re.escape, sorted(special, key=len, reverse=True))) or " "
    )
    normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    splitter = pre_tokenizers.Split(Regex(pattern), "removed", True)
    special_regex = re.compile(f"({special_pattern})")

    def split_with_tokenizers(span: str) -> Iterator[str]:
        for part in special_regex.split(span):
            if part in special:
                yield part
            else:
                yield from (
                    word
                    for word, _ in splitter.pre_tokenize_str(
                        normalizer.normalize_str(part)
                    )
                )

    needs_fallback = pc.match_substring_regex(
        spans, f"{_UNSTABLE_CHARACTER_PATTERN}|{special_pattern}"
    )
    fallback_indices = np.flatnonzero(needs_fallback.to_numpy(zero_copy_only=False))
    arrow_words = pc.split_pattern(
        pc.replace_substring_regex(pc.utf8_lower(spans), pattern, r"\0 "), " "
    )
    fallback_words = pa.array(
        [
            list(split_with_tokenizers(span))
            for span in spans.take(fallback_indices).to_pylist()
        ],
        arrow_words.type,
    )
    take_indices = np.arange(len(arrow_words))
    take_indices[fallback_indices] = len(arrow_words) + np.arange(len(fallback_indices))
    return pa.concat_arrays([arrow_words, fallback_words]).take(take_indices)


def _concat_lists_by_group(lists: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate ``lists``, one per flattened element of ``groups``, into a single list per row of ``groups``."""
    return pa.ListArray.from_arrays(lists.offsets.take(groups.offsets), lists.values)
