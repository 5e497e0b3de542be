"""Corpus jobs. Each applies one operator to the tables in a data directory and returns per-row results.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, toxic). Long outputs are reported as SHA-256 digests, which is enough to
compare two runs; call the operators directly to get the full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe
from tillsight.llm.columns import WHITESPACE_PATTERN, assign_fold
from tillsight.llm.decontamination import LeakRules, find_leaks
from tillsight.llm.fingerprints import SCALE, with_sketches
from tillsight.llm.language_id import fit_language_model, identify_languages
from tillsight.llm.line_dedup import remove_boilerplate_lines
from tillsight.llm.secret_scan import BASE_RULES, scan_secrets
from tillsight.llm.simhash import SimHash, find_near_duplicate_groups
from tillsight.llm.substring_dedup import remove_repeated_passages
from tillsight.llm.toxicity import fit_lexicon, score_toxicity
from tillsight.llm.warc import read_archives, write_archives
from tillsight.operators.sampling import sample_exactly
from tillsight.sources.catalog import table_path
from tillsight.sources.files import join_path
from tillsight.sources.workspace import resolve_output_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def archive_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then verify the files and list their records."""
    path = join_path(resolve_output_folder(spark, output_dir, "archives"), "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path, with_content=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Flag whether each document quotes or paraphrases benchmark items, and report its best-matching item."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        rules,
    )
    best_leak = F.get("leaks", 0)
    return leaks.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        best_leak["item_id"].alias("item_id"),
        *[
            F.coalesce(best_leak[name], F.lit(0.0)).alias(name)
            for name in ("cosine", "lcs_share")
        ],
        F.coalesce(best_leak["answer_found"], F.lit(False)).alias("answer_found"),
    )


def boilerplate_removal(
    spark: SparkSession, data_dir: str, *, min_sites: int = 5
) -> DataFrame:
    """Return each document's text after removing lines that appear in at least ``min_sites`` sources."""
    cleaned = remove_boilerplate_lines(
        read_table(spark, data_dir, "documents"), min_sites=min_sites
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold("doc_id", 4).eqNullSafe(2)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_sketches(
    spark: SparkSession, data_dir: str, *, scale: int = SCALE
) -> DataFrame:
    """Compute each document's sketch, for estimating overlap between documents without their full text."""
    return with_sketches(read_table(spark, data_dir, "documents"), scale=scale).select(
        "doc_id", "sketch"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``, and count those classified as live or as examples."""
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_secrets("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *[
            F.size(filter_secrets("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, *, window: int = 20
) -> DataFrame:
    """Count the words removed from each document as duplicates of an earlier passage, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=window
    )
    normalised_text = F.trim(F.regexp_replace("text", WHITESPACE_PATTERN, " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, *, max_examples: int = 100_000
) -> DataFrame:
    """Score each document's toxicity with a lexicon, excluding the 20% marked ``held_out`` from training.

    The lexicon is fitted on a deterministic sample of at most ``max_examples`` labelled documents. The labels are
    broadcast to avoid shuffling the text. A document with multiple labels is toxic if any of them is positive.
    """
    held_out = assign_fold("doc_id", 5).eqNullSafe(0)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(
        ~held_out & F.col("toxic").isNotNull()
    )
    sampled_labels = sample_exactly(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        "doc_id",
        max_examples,
    )
    scored = score_toxicity(
        docs, fit_lexicon(docs.join(F.broadcast(sampled_labels), "doc_id"))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    tokenized = with_tokens(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary.load(tokenizer_path)
    )
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_tokens(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Add ``token_ids``, the token count, and digests that let consumers verify the ids and their decoded text."""
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), settings
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


JOBS = (
    archive_pages,
    document_languages,
    boilerplate_removal,
    near_duplicates,
    repeated_passage_removal,
    benchmark_leaks,
    document_sketches,
    document_secrets,
    document_toxicity,
    document_tokens,
)
