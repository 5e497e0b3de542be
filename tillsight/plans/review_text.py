"""Tokenization and TF-IDF for review comments. Each master order is one document, even if its comment is empty."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.text import words
from tillsight.operators.ranking import select_top_n
from tillsight.operators.tfidf import fit_vocabulary, count_terms, compute_tfidf
from tillsight.plans.master import load_master_orders
from tillsight.reporting import log
from tillsight.sources.schemas import COMMENT
from tillsight.sources.workspace import checkpoint_df, materialize

_NUM_TOP_TERMS = 10
_COMPARISON_DECIMALS = 6


def with_tokens(orders: DataFrame) -> DataFrame:
    """Tokenize each order's comment, replacing the comment column with ``tokens``."""
    return orders.withColumn("tokens", words(F.col(COMMENT))).drop(COMMENT)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each order's full comment into lowercase tokens and remove stop words."""
    return with_tokens(load_master_orders(spark, data_dir, "order_id", COMMENT))


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 5,000 most frequent terms found in at least 5 comments, with counts and inverse document frequency."""
    return _build_counts_and_vocabulary(spark, data_dir)[1]


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF (raw term count times IDF) for every vocabulary term in each order's comment."""
    term_counts, vocabulary = _build_counts_and_vocabulary(spark, data_dir)
    vocabulary = materialize(vocabulary)
    terms = [
        row.term for row in sorted(vocabulary.select("term_index", "term").collect())
    ]
    log.info(
        "Vocabulary: %d terms; the most frequent are %s",
        len(terms),
        ", ".join(terms[:_NUM_TOP_TERMS]),
    )
    return compute_tfidf(term_counts, vocabulary, "order_id")


def top_terms_by_label(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` terms by total TF-IDF weight for each satisfaction label."""
    term_counts, vocabulary = _build_counts_and_vocabulary(
        spark, data_dir, keep=["label"]
    )
    totals = (
        term_counts.groupBy("label", "term")
        .agg(F.count("*").alias("order_count"), F.sum("term_count").alias("term_count"))
        .join(vocabulary.select("term", "idf"), "term")
        .select(
            "label",
            "term",
            "order_count",
            (F.col("term_count") * F.col("idf")).alias("total_tfidf"),
        )
    )
    return select_top_n(
        totals,
        [F.round("total_tfidf", _COMPARISON_DECIMALS).desc(), "term"],
        count,
        ["label"],
    )


def _build_counts_and_vocabulary(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    documents = checkpoint_df(
        with_tokens(load_master_orders(spark, data_dir, "order_id", COMMENT, *keep))
    )
    term_counts = count_terms(documents, "order_id", keep)
    return term_counts, fit_vocabulary(term_counts, documents.count())
