"""Benchmark decontamination: detect documents that quote or paraphrase benchmark items.

Corpus passages are compared with benchmark passages by cosine similarity in a latent semantic space. The words
around each candidate are then verified against the item by longest common subsequence (LCS) and answer matching.

The benchmark is the query set. It is split into blocks of bounded size, each with its own latent space. Each pass
sends several blocks to the executors, so the corpus texts are never shuffled.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.batches import rebatch_texts
from tillsight.llm.columns import to_keyed_rows, quoted_col, row_key, text_or_empty
from tillsight.llm.latent_space import (
    PASSAGE_WORDS,
    TERMS,
    LatentSpace,
    Passages,
    SparseMatrix,
    fit_latent_spaces,
    compute_passage_idf,
    count_passages,
)
from tillsight.llm.words import tokenize_normalized
from tillsight.sources.workspace import materialize_union

_PASSAGES_PER_AXIS = 4
# Longer items are split into evenly sized parts of at most this many words.
_PART_WORDS = 256
_ANSWER_MARKER_PATTERN = re.compile(r"\banswer\s*:|####", re.IGNORECASE)
_CLOSING_WORDS = 4
_EVIDENCE_SCHEMA = (
    "cosine double, lcs_share double, longest_run long, answer_found boolean"
)


@dataclass(frozen=True)
class LeakRules:
    """Search settings and thresholds for leak detection.

    A passage is a candidate if it scores at least ``min_cosine``, scaled so that the item's own passage scores 1.
    It is a leak if its LCS with the item covers ``min_share`` of the item's IDF weight (``min_share_with_answer``
    if the answer appears nearby), or if the two share ``min_run`` consecutive words. Items shorter than
    ``min_item_words`` are skipped because a match would be inconclusive.

    ``blocks_per_pass`` doesn't affect the result. It sets how many blocks of ``4 * rank`` benchmark passages share
    the cost of reading and splitting the corpus; at the default rank, each uses up to about 50 MB per task.
    """

    rank: int = 128
    power_iterations: int = 0
    min_cosine: float = 0.25
    min_share: float = 0.55
    min_share_with_answer: float = 0.4
    min_run: int = 13
    min_item_words: int = 8
    blocks_per_pass: int = 8

    def __post_init__(self) -> None:
        if self.rank < 1 or self.blocks_per_pass < 1 or self.power_iterations < 0:
            raise ValueError(
                "rank and blocks_per_pass must be at least 1, and power_iterations at least 0"
            )


class _ItemPart(NamedTuple):
    """Word hashes of a benchmark item (or one part of a long item) and of its answer."""

    item_id: Any
    words: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of item parts and its latent space. ``directions`` has one column per passage."""

    parts: Sequence[_ItemPart]
    passages: Passages
    space: LatentSpace
    directions: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, a ``contaminated`` flag, and its ``leaks`` with their evidence, strongest first.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. A missing answer defaults to the text after
    "Answer:" or "####", or else to the item's last four words. Matching ignores case and punctuation.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Null and short items are skipped.
    Duplicate rows and null ids each get a result, duplicate items count once, and other columns are ignored.
    """
    leak = F.struct("lcs_share", "longest_run", "cosine", "answer_found", "item_id")
    best_per_item = (
        _find_leaked_parts(docs, benchmark, rules, id_col, text_col)
        .groupBy("key", "item_id")
        .agg(F.max(leak).alias("leak"))
    )
    leaks_per_doc = best_per_item.groupBy("key").agg(
        F.sort_array(F.collect_list("leak"), asc=False).alias("leaks")
    )
    return (
        docs.select(row_key(id_col, text_col).alias("key"))
        .join(leaks_per_doc, "key", "left")
        .select(
            F.col("key.id").alias(id_col),
            F.col("leaks").isNotNull().alias("contaminated"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    leaks = _find_leaked_parts(docs, benchmark, rules, id_col, text_col)
    return (
        to_keyed_rows(docs, id_col, text_col)
        .join(leaks.select("key"), "key", "left_anti")
        .select("row.*")
    )


def weighted_lcs(
    item: np.ndarray, weights: np.ndarray, region: np.ndarray
) -> tuple[float, int]:
    """Return the maximum weight of a common subsequence of ``item`` and ``region``, and the longest run's length."""
    scores = np.zeros(len(region) + 1)
    run_lengths = np.zeros(len(region) + 1, np.int64)
    longest_run = 0
    for is_match, weight in zip(item[:, None] == region, weights):
        np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weight * is_match), out=scores[1:]
        )
        run_lengths[1:] = (run_lengths[:-1] + 1) * is_match
        longest_run = max(longest_run, run_lengths.max())
    return float(scores[-1]), int(longest_run)


def _find_leaked_parts(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules, id_col: str, text_col: str
) -> DataFrame:
    """Return one row per document and leaked item part."""
    keyed_texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    schema = StructType(
        [
            keyed_texts.schema["key"],
            benchmark.schema["item_id"],
            *StructType.fromDDL(_EVIDENCE_SCHEMA),
        ]
    ).toNullable()
    texts = keyed_texts.select("text")
    idf = compute_passage_idf(texts)

    def run_search_pass(part_sets: Sequence[Sequence[_ItemPart]]) -> DataFrame:
        blocks = list(_fit_blocks(part_sets, texts, idf, rules))
        return keyed_texts.mapInArrow(
            partial(_search_batches, blocks, idf, rules, to_arrow_schema(schema)),
            schema,
        )

    pending_blocks = _iter_part_blocks(benchmark, rules)
    passes = iter(lambda: list(islice(pending_blocks, rules.blocks_per_pass)), [])
    return materialize_union(docs.sparkSession, map(run_search_pass, passes), schema)


def _fit_blocks(
    part_sets: Sequence[Sequence[_ItemPart]],
    texts: DataFrame,
    idf: np.ndarray,
    rules: LeakRules,
) -> Iterator[_BenchmarkBlock]:
    def build_passages(parts: Sequence[_ItemPart]) -> Passages:
        offsets = np.cumsum([0, *(len(part.words) for part in parts)])
        return Passages.of_words(
            np.concatenate([part.words for part in parts]), offsets
        )

    passage_sets = [build_passages(parts) for parts in part_sets]
    query_sets = [passages.tfidf(idf) for passages in passage_sets]
    spaces = fit_latent_spaces(
        texts, query_sets, idf, rules.rank, rules.power_iterations
    )
    for parts, passages, queries, space in zip(
        part_sets, passage_sets, query_sets, spaces
    ):
        embeddings = space.project(queries)
        yield _BenchmarkBlock(
            parts,
            passages,
            space,
            embeddings.T / np.maximum((embeddings**2).sum(axis=1), 1e-9),
        )


def _iter_part_blocks(
    benchmark: DataFrame, rules: LeakRules
) -> Iterator[list[_ItemPart]]:
    """Yield the benchmark's item parts in blocks, each sized to a few passages per latent dimension."""
    answer = quoted_col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        "item_id",
        text_or_empty("text").alias("text"),
        answer.cast("string").alias("answer"),
    )
    block, num_passages = [], 0
    for item in items.distinct().orderBy(*items.columns).toLocalIterator():
        for part in _parts(*item, rules.min_item_words):
            block.append(part)
            num_passages += count_passages(len(part.words))
            if num_passages >= _PASSAGES_PER_AXIS * rules.rank:
                yield block
                block, num_passages = [], 0
    if block:
        yield block


def _parts(
    item_id: Any, text: str, answer: str | None, min_words: int
) -> list[_ItemPart]:
    *question, last_segment = _ANSWER_MARKER_PATTERN.split(text)
    tokenized = tokenize_normalized(
        pa.array([text, answer or (last_segment if question else "")])
    )
    words, answer_words = np.split(tokenized.hashes(), tokenized.bounds[1:2])
    if len(words) < max(min_words, 1):
        return []
    answer_words = (
        answer_words[-_PART_WORDS:] if len(answer_words) else words[-_CLOSING_WORDS:]
    )
    return [
        _ItemPart(item_id, part, answer_words)
        for part in np.array_split(words, math.ceil(len(words) / _PART_WORDS))
    ]


def _search_batches(
    blocks: Sequence[_BenchmarkBlock],
    idf: np.ndarray,
    rules: LeakRules,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"]
        for texts in rebatch_texts([batch["text"]]):
            words = tokenize_normalized(texts)
            hashes, best_leaks = words.hashes(), {}
            hashes_by_text = [
                hashes[start:stop] for start, stop in pairwise(words.bounds)
            ]
            passages = Passages.of_words(hashes, words.bounds)
            tfidf = passages.tfidf(idf)
            for block_idx, block in enumerate(blocks):
                for text_idx, part_idx, start, cosine in _find_candidates(
                    block, passages, tfidf, rules
                ):
                    best_share = best_leaks.get(
                        (text_idx, block_idx, part_idx), {}
                    ).get("lcs_share", 0)
                    leak = best_share < 1 and _verify_candidate(
                        block.parts[part_idx],
                        hashes_by_text[text_idx],
                        start,
                        idf,
                        rules,
                    )
                    if leak and leak["lcs_share"] > best_share:
                        best_leaks[text_idx, block_idx, part_idx] = {
                            "key": keys[text_idx].as_py(),
                            "cosine": min(cosine, 1.0),
                            **leak,
                        }
            yield pa.RecordBatch.from_pylist(list(best_leaks.values()), schema)
            keys = keys[len(texts) :]


def _find_candidates(
    block: _BenchmarkBlock, passages: Passages, tfidf: SparseMatrix, rules: LeakRules
) -> Iterator[tuple[int, int, int, float]]:
    """Return (text index, part index, estimated word offset in the text, cosine) tuples, most similar first."""
    cosines = block.space.project(tfidf) @ block.directions
    corpus_idx, query_idx = np.divmod(
        np.flatnonzero(cosines >= rules.min_cosine), cosines.shape[1]
    )
    order = np.argsort(-cosines[corpus_idx, query_idx], kind="stable")
    corpus_idx = corpus_idx[order]
    query_idx = query_idx[order]
    starts = passages.start[corpus_idx] - block.passages.start[query_idx]
    candidates = np.column_stack(
        [passages.text[corpus_idx], block.passages.text[query_idx], starts]
    )
    unique_idx = np.sort(np.unique(candidates, axis=0, return_index=True)[1])
    return zip(
        *candidates[unique_idx].T.tolist(),
        cosines[corpus_idx[unique_idx], query_idx[unique_idx]]
        .astype(float)
        .round(4)
        .tolist(),
    )


def _verify_candidate(
    part: _ItemPart,
    word_hashes: np.ndarray,
    start: int,
    idf: np.ndarray,
    rules: LeakRules,
) -> dict | None:
    """Return evidence if the words around ``start`` leak the part, else None. Allows paraphrases to be 50% longer."""
    padding = PASSAGE_WORDS + len(part.words) // 2
    begin = max(start - padding, 0)
    end = max(start + len(part.words) + padding, 0)
    region = word_hashes[begin:end]
    weights = idf[part.words % TERMS].astype(float)
    weights /= weights.sum()
    in_region = (part.words[:, None] == region).any(axis=1)
    if weights[in_region].sum() < min(rules.min_share, rules.min_share_with_answer):
        if b"\x01" * rules.min_run not in in_region.tobytes():
            return None
    lcs_share, longest_run = weighted_lcs(part.words, weights, region)
    answer_found = (
        part.answer.tobytes() in word_hashes[begin : end + len(part.answer)].tobytes()
    )
    if (
        lcs_share >= rules.min_share
        or longest_run >= rules.min_run
        or (answer_found and lcs_share >= rules.min_share_with_answer)
    ):
        return {
            "item_id": part.item_id,
            "lcs_share": round(lcs_share, 6),
            "longest_run": longest_run,
            "answer_found": answer_found,
        }
    return None
