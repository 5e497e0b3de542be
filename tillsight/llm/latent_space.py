"""TF-IDF vectors of passages and latent semantic analysis using a distributed randomised SVD.

The passage-term matrix is never materialised. Each pass recomputes its rows from the texts, and each task emits only
a partial product whose size depends on the vocabulary and the rank (Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.batches import (
    TextBatches,
    rebatch_texts,
    distributed_sum,
    ragged_indices,
    run_start_mask,
)
from tillsight.llm.words import tokenize_normalized

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2
# Number of buckets for feature hashing. Must be a power of two.
TERMS = 2**18
_OVERSAMPLING = 8
_GROUP_ENTRIES = 16
_BATCH_GROUPS = 32


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, padding each row's entries into fixed-size groups so BLAS can sum them."""
        row_nnz = np.bincount(self.rows, minlength=self.height)
        groups_per_row = -(-row_nnz // _GROUP_ENTRIES)
        group_offsets = np.cumsum(groups_per_row) - groups_per_row
        padded_idx = (
            group_offsets[self.rows] * _GROUP_ENTRIES + ragged_indices(row_nnz)[1]
        )
        columns = np.zeros((groups_per_row.sum(), _GROUP_ENTRIES), np.intp)
        values = np.zeros((len(columns), 1, _GROUP_ENTRIES), dense.dtype)
        columns.ravel()[padded_idx], values.ravel()[padded_idx] = (
            self.columns,
            self.values,
        )
        partial_sums = np.empty((len(columns), 1, dense.shape[1]), dense.dtype)
        for start in range(0, len(columns), _BATCH_GROUPS):
            batch = slice(start, start + _BATCH_GROUPS)
            np.matmul(
                values[batch],
                dense.take(columns[batch], axis=0),
                out=partial_sums[batch],
            )
        product = np.zeros((self.height, dense.shape[1]), dense.dtype)
        rows = np.arange(self.height)
        for group in range(groups_per_row.max(initial=0)):
            rows = rows[groups_per_row[rows] > group]
            product[rows] += partial_sums[group_offsets[rows] + group, 0]
        return product

    def gram_product(self, dense: np.ndarray) -> np.ndarray:
        """Return ``A.T @ A @ dense``, where ``A`` is this matrix."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(len(dense))), kind="stable"
        )
        return SparseMatrix(
            len(dense), self.columns[order], self.rows[order], self.values[order]
        ) @ (self @ dense)

    def restricted(self, term_index: np.ndarray) -> "SparseMatrix":
        """Remap columns through ``term_index``, dropping terms that map to a negative index."""
        columns = term_index.take(self.columns)
        valid_idx = np.flatnonzero(columns >= 0)
        return SparseMatrix(
            self.height,
            self.rows[valid_idx],
            columns[valid_idx],
            self.values[valid_idx],
        )


@dataclass(frozen=True)
class Passages:
    """Passages covering each text with 50% overlap: their ``text`` index, ``start`` word and term ``counts``."""

    text: np.ndarray
    start: np.ndarray
    counts: SparseMatrix

    @classmethod
    def of_words(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Passages":
        """Build passages from word ``hashes``, with text boundaries given by ``offsets``."""
        lengths = np.diff(offsets)
        passages_per_text = count_passages(lengths)
        strides_per_text = passages_per_text + (lengths > 0)
        stride_offsets = np.cumsum(strides_per_text) - strides_per_text
        padded = np.full((strides_per_text.sum(), STRIDE), TERMS, np.int32)
        padded_idx = np.arange(len(hashes)) + (
            stride_offsets * STRIDE - offsets[:-1]
        ).repeat(lengths)
        padded.ravel()[padded_idx] = hashes.astype(np.int32) & (TERMS - 1)
        text_idx, passage_idx = ragged_indices(passages_per_text)
        stride_pairs = (stride_offsets[text_idx] + passage_idx)[:, None] + np.arange(2)
        terms = np.sort(
            padded.take(stride_pairs, axis=0).reshape(-1, PASSAGE_WORDS), axis=1
        ).ravel()
        is_run_start = run_start_mask(terms)
        is_run_start[::PASSAGE_WORDS] = True
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(terms))
        is_term = terms[run_starts] < TERMS
        run_starts = run_starts[is_term]
        counts = SparseMatrix(
            len(text_idx),
            run_starts // PASSAGE_WORDS,
            terms[run_starts],
            run_lengths[is_term],
        )
        return cls(text_idx, passage_idx * STRIDE, counts)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Passages":
        """Split texts into passages of normalised words."""
        words = tokenize_normalized(texts)
        return cls.of_words(words.hashes(), words.bounds)

    def tfidf(self, idf: np.ndarray) -> SparseMatrix:
        """Return L2-normalised TF-IDF rows with sublinear term frequencies."""
        counts = self.counts
        weights = (1 + np.log(counts.values.astype(np.float32))) * idf.take(
            counts.columns
        )
        norms = np.sqrt(np.bincount(counts.rows, weights * weights)).astype(np.float32)
        return SparseMatrix(
            counts.height, counts.rows, counts.columns, weights / norms[counts.rows]
        )


@dataclass(frozen=True)
class LatentSpace:
    """The leading right singular vectors, stored in ``axes`` with one row per indexed term."""

    column_of_term: np.ndarray
    axes: np.ndarray
    singular_values: np.ndarray

    def project(self, tfidf: SparseMatrix) -> np.ndarray:
        """Project TF-IDF rows into the latent space."""
        return tfidf.restricted(self.column_of_term) @ self.axes


def count_passages(num_words: np.ndarray | int) -> np.ndarray:
    """Return the number of passages in a text of ``num_words`` words."""
    return np.maximum(-(-num_words // STRIDE) - 1, np.minimum(num_words, 1))


def compute_passage_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term over all passages of a text column."""

    def count_frequencies(batches: TextBatches) -> Iterator[np.ndarray]:
        for counts in (
            Passages.of_texts(batch).counts for batch in rebatch_texts(batches)
        ):
            yield np.append(np.bincount(counts.columns, minlength=TERMS), counts.height)

    totals = distributed_sum(texts, count_frequencies, TERMS + 1)
    return (1 + np.log((1 + totals[TERMS]) / (1 + totals[:TERMS]))).astype(np.float32)


def fit_latent_spaces(
    texts: DataFrame,
    query_sets: Sequence[SparseMatrix],
    idf: np.ndarray,
    rank: int,
    power_iterations: int = 0,
    seed: int = 0,
) -> list[LatentSpace]:
    """Fit one truncated SVD per query set, on its TF-IDF rows stacked with all passages of ``texts``.

    The vocabulary is restricted to the query terms, since no other term can add to the cosine similarity with a
    query. Corpus rows are scaled to the same total weight as the queries, so the space separates the queries
    regardless of corpus size. The Nystrom sketches of all Gram matrices share a single pass over the texts, and each
    power iteration adds another pass.
    """
    term_indexes = [_build_term_index(queries) for queries in query_sets]

    def compute_gram_products(bases: Sequence[np.ndarray]) -> list[np.ndarray]:
        bases_f32 = [basis.astype(np.float32) for basis in bases]

        def compute_partial_products(batches: TextBatches) -> Iterator[np.ndarray]:
            for batch in rebatch_texts(batches):
                tfidf = Passages.of_texts(batch).tfidf(idf)
                partials = [
                    tfidf.restricted(idx).gram_product(basis).ravel()
                    for idx, basis in zip(term_indexes, bases_f32)
                ]
                yield np.concatenate([*partials, [tfidf.height]], dtype=np.float32)

        end_offsets = np.cumsum([basis.size for basis in bases])
        *totals, (num_passages,) = np.split(
            distributed_sum(texts, compute_partial_products, int(end_offsets[-1]) + 1),
            end_offsets,
        )
        return [
            total.reshape(basis.shape) * queries.height / max(num_passages, 1)
            + queries.restricted(idx).gram_product(basis)
            for total, basis, queries, idx in zip(
                totals, bases, query_sets, term_indexes
            )
        ]

    sketches = [
        np.random.default_rng(seed).standard_normal(
            (idx.max() + 1, rank + _OVERSAMPLING)
        )
        for idx in term_indexes
    ]
    for _ in range(power_iterations + 1):
        bases = [np.ascontiguousarray(np.linalg.qr(sketch).Q) for sketch in sketches]
        sketches = compute_gram_products(bases)
    return [
        _latent_space_from_sketch(idx, basis, sketch, rank)
        for idx, basis, sketch in zip(term_indexes, bases, sketches)
    ]


def _build_term_index(queries: SparseMatrix) -> np.ndarray:
    """Map each query term to a column index and all other terms to -1."""
    terms = np.unique(queries.columns)
    term_index = np.full(TERMS, -1, np.int32)
    term_index[terms] = np.arange(len(terms))
    return term_index


def _latent_space_from_sketch(
    term_index: np.ndarray, basis: np.ndarray, sketch: np.ndarray, rank: int
) -> LatentSpace:
    """Approximate the leading eigenvectors of a Gram matrix ``G`` from ``sketch = G @ basis`` (orthonormal basis)."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    factor = (
        sketch
        @ eigenvectors[:, above_tolerance]
        / np.sqrt(eigenvalues[above_tolerance])
    )
    axes, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return LatentSpace(
        term_index,
        np.ascontiguousarray(axes[:, :rank], np.float32),
        singular_values[:rank],
    )
