"""Vocabulary fitting and TF-IDF weighting for documents with a unique key and a ``tokens`` array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import lookup
from tillsight.operators.ranking import select_top_n

VOCABULARY_SIZE = 5000
MIN_DOCUMENTS = 5


def count_terms(
    documents: DataFrame, key: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per document and distinct ``term``, with its frequency in that document as ``term_count``.

    Each document's tokens are sorted and run-length encoded, which avoids a shuffle.
    """
    tokens = F.col("tokens")
    run_starts = F.col("starts")

    def mark_run_start(term: Column, position: Column) -> Column:
        return F.when(~term.eqNullSafe(F.get(tokens, position - 1)), position)

    def encode_run(start: Column, run_index: Column) -> Column:
        end = F.coalesce(F.get(run_starts, run_index + 1), F.size(tokens))
        return F.struct(tokens[start].alias("term"), (end - start).alias("term_count"))

    return (
        documents.select(key, *keep_cols, F.sort_array("tokens").alias("tokens"))
        .withColumn("starts", F.array_compact(F.transform(tokens, mark_run_start)))
        .select(key, *keep_cols, F.inline(F.transform(run_starts, encode_run)))
    )


def fit_vocabulary(
    term_counts: DataFrame,
    documents: int,
    size: int = VOCABULARY_SIZE,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the ``size`` most frequent terms that appear in at least ``min_documents`` documents, with IDF weights.

    ``term_counts`` comes from :func:`count_terms`; ``documents`` is the total document count, including empty ones.
    """
    terms = (
        term_counts.groupBy("term")
        .agg(
            F.sum("term_count").alias("occurrences"),
            F.count("*").alias("document_count"),
        )
        .filter(F.col("document_count") >= min_documents)
    )
    return select_top_n(terms, [F.desc("occurrences"), "term"], size).select(
        "term",
        (F.col("rank") - 1).alias("term_index"),
        "occurrences",
        "document_count",
        F.log((documents + 1) / (F.col("document_count") + 1)).alias("idf"),
    )


def compute_tfidf(term_counts: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """Drop out-of-vocabulary terms and add ``tfidf``, the term count times the inverse document frequency."""
    matched_terms = lookup(
        term_counts,
        vocabulary.select("term", "idf"),
        "term",
        spread_by=key,
        how="inner",
    )
    return matched_terms.select(
        *term_counts.columns, (F.col("term_count") * F.col("idf")).alias("tfidf")
    )
