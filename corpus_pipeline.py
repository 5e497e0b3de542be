"""Pipeline that cleans, deduplicates and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last stage
return the ``documents`` schema. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe
from tillsight.llm.decontamination import drop_contaminated
from tillsight.llm.jobs import read_table, with_tokens
from tillsight.llm.language_id import fit_language_model, identify_languages
from tillsight.llm.line_dedup import remove_boilerplate_lines
from tillsight.llm.simhash import drop_near_duplicates
from tillsight.reporting import log
from tillsight.sources.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
# If even the best-matching language model can't compress a text, its language is treated as unknown.
MAX_BITS_PER_BYTE = 8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop texts that clearly match none of its languages.

    Null texts and texts without letters are always dropped. A null ``lang`` is filled with the prediction. If no
    document is labelled, no further filtering is applied. Duplicate rows are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.trees:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    identified_df = identify_languages(docs, model).filter(is_known)
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and drop documents this leaves blank.

    ``n_chars`` is recomputed for modified texts. Texts with no lines removed, including null and empty ones, are
    unchanged. Duplicate rows are kept or dropped together.
    """
    cleaned_df = remove_boilerplate_lines(
        docs.select(*DOCUMENT_COLUMNS), keep_first=True
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per SimHash group. Duplicate rows form one group, as do texts without words."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that quote or paraphrase a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, and add SHA-256 digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Duplicate rows produce identical tokens.
    """
    tokenized_df = with_tokens(docs, bpe.Vocabulary.load())
    return tokenized_df.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
        "lang",
        "source",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        log.info("After %s: %d documents", name, docs.count())
    return docs
