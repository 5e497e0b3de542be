"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, after an escape from every longer context (escape method C, with exclusion). The counts are fixed after
training, and the predicted language is the one whose tree encodes the text in the fewest bits.

An n-gram of up to seven bytes is packed into an integer with a leading 0x01 sentinel byte. Shifting it right by one
byte gives its context.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    TextBatches,
    rebatch_texts,
    find,
    make_text_udf,
    unpack_binary_column,
)
from tillsight.llm.columns import quoted_col, text_or_empty, with_struct_fields
from tillsight.sources.workspace import materialize

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 2000
_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class ContextTree:
    """Code lengths in bits for each observed (context, byte) pair in ``edges`` and for each context's escape."""

    edges: np.ndarray
    edge_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, edges: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from n-gram counts. ``edges`` must be sorted and include every suffix of each n-gram."""
        contexts, context_idx, escape_counts = np.unique(
            edges >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + escape_counts
        # After an escape, the bytes observed in the context are excluded from the next shorter one. This scales all
        # remaining probabilities there by the same factor, which is folded into the escape probability.
        lengths = np.searchsorted(
            256 ** np.arange(1, MAX_ORDER + 2), edges, side="right"
        )
        suffix_idx = np.searchsorted(edges, _last_bytes(edges, lengths - 1))
        excluded_probs = np.where(
            lengths > 1, counts[suffix_idx] / totals[context_idx[suffix_idx]], 1 / 256
        )
        escape_probs = (
            escape_counts / totals / (1 - np.bincount(context_idx, excluded_probs))
        )
        return cls(
            edges,
            np.log2(totals[context_idx] / counts),
            contexts,
            -np.log2(escape_probs),
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            suffixes = _last_bytes(ngrams[pending], length)
            has_edge, edge_idx = find(self.edges, suffixes)
            bits[pending[has_edge]] += self.edge_bits[edge_idx]
            pending = pending[~has_edge]
            has_context, context_idx = find(self.contexts, suffixes[~has_edge] >> 8)
            bits[pending[has_context]] += self.escape_bits[context_idx]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name, with contexts of up to ``order`` bytes."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (row) under each language (column)."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pc.dictionary_encode(pa.array(ngrams))
        distinct, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        inverse = rank[encoded.indices.to_numpy()]
        nonempty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self.trees)))
        for col, tree in enumerate(self.trees.values()):
            bits[nonempty, col] = np.add.reduceat(
                tree.code_lengths(distinct, self.order).take(inverse), offsets[nonempty]
            )
        return bits


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    max_edges: int = 1_000_000,
) -> LanguageModel:
    """Fit a PPM model on labelled texts. Rows without a text or language are ignored; duplicates count each time.

    ``max_edges`` is split evenly across languages and bounds the model size, at 32 bytes per edge. A language over
    its budget has its rarest edges pruned, so its tree stays deep only where the counts are high.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}, not {order}")
    labelled = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    ).filter(F.col("lang").isNotNull())
    ngrams = labelled.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, n long"
    )
    suffixes = F.array(
        *[F.col("gram") % 256**length + 256**length for length in range(1, order + 2)]
    )
    total = F.sum("n").alias("n")
    suffix_counts = (
        ngrams.groupBy("lang", "gram")
        .agg(total)
        .select("lang", F.explode(suffixes).alias("edge"), "n")
    )
    edges = materialize(suffix_counts.groupBy("lang", "edge").agg(total))

    thresholds = _min_count_thresholds(edges, max_edges)
    if not thresholds:
        return LanguageModel(order, {})
    min_count = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )[F.col("lang")]
    frequent_edges = edges.filter(F.col("n") >= min_count).toArrow().sort_by("edge")
    tables = {
        lang: frequent_edges.filter(pc.equal(frequent_edges["lang"], lang))
        for lang in sorted(thresholds)
    }
    trees = {
        lang: ContextTree.from_counts(tbl["edge"].to_numpy(), tbl["n"].to_numpy())
        for lang, tbl in tables.items()
    }
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` under a uniform prior, and ``bits_per_byte``, without a shuffle.

    Ties go to the first language by name. Null texts, texts without letters, and all texts if the model is empty
    get "und" with score 0 and null ``bits_per_byte``. Rows are scored independently, so duplicates get the same
    result. Other columns pass through unless their names collide with the three output columns.
    """
    predict = make_text_udf(
        partial(_predict_batches, model),
        "lang_pred string, score double, bits_per_byte double",
    )
    text = F.make_valid_utf8(text_or_empty(text_col))
    return with_struct_fields(docs, predict(F.when(text.rlike(r"\p{L}"), text)))


def _predict_batches(model: LanguageModel, batches: TextBatches) -> Iterator[dict]:
    labels = pa.array([*model.trees, UNDETERMINED])
    for texts in batches:
        byte_lengths = pc.binary_length(texts).to_numpy()
        bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
        is_undetermined = (byte_lengths == 0) | (not model.trees)
        min_bits = bits.min(axis=1)
        yield {
            "lang_pred": labels.take(
                np.where(is_undetermined, len(model.trees), bits.argmin(axis=1))
            ),
            "score": np.where(
                is_undetermined, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(byte_lengths, 1), mask=is_undetermined
            ),
        }


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in rebatch_texts(
                [batch["text"].filter(pc.equal(batch["lang"], lang))]
            ):
                ngrams, counts = pc.value_counts(
                    pa.array(_extract_ngrams(texts, order)[0])
                ).flatten()
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )


def _min_count_thresholds(edges: DataFrame, max_edges: int) -> dict[str, int]:
    """Return the lowest count threshold that keeps each language within its edge budget.

    An n-gram is never more frequent than its suffix, so pruning by count preserves the suffixes of retained edges.
    """
    languages = edges.select("lang").distinct().count()
    if languages > MAX_LANGUAGES:
        raise ValueError(
            f"there are {languages} language labels, but at most {MAX_LANGUAGES} are supported"
        )
    bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2("n")).alias("level")
    buckets = edges.groupBy("lang", bucket).agg(
        F.count("*").alias("edges"), F.min("n").alias("n")
    )
    buckets = buckets.withColumn(
        "edges",
        F.sum("edges").over(Window.partitionBy("lang").orderBy(F.desc("level"))),
    )
    return dict(
        buckets.filter(F.col("edges") * languages <= max_edges)
        .groupBy("lang")
        .agg(F.min("n"))
        .collect()
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its ``order`` preceding bytes, along with the text offsets.

    Texts are left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = unpack_binary_column(texts)
    pad_positions = np.repeat(offsets[:-1], order)
    padded = np.concatenate(
        [np.zeros(8, np.uint8), np.insert(data, pad_positions, 0xFF)]
    )
    int64_windows = np.ndarray(len(padded) - 8, ">i8", padded, offset=1, strides=1)
    ngrams = int64_windows.astype(np.int64) & (256 ** (order + 1) - 1)
    return np.delete(ngrams, pad_positions + np.arange(len(pad_positions))), offsets


def _last_bytes(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel = np.int64(1) << 8 * length
    return ngrams & (sentinel - 1) | sentinel
