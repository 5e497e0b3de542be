"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.catalog import table_path
from tillsight.sources.literals import create_literal_df

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "toxic": "int32"},
}
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "?!",
    "naïve 😀 日本語\u00a0x\u2028y",
    "nul\0byte",
    "x" * 70_000,
)
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "id",
    "line",
    "site",
    "code",
    "chunk",
    "label",
    "payload",
    "first",
    "_salt",
    "a.b",
)


def random_text(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate seeded random text in which about a third of the words are high-frequency single letters."""
    rng = random.Random(str(seed))

    def random_word() -> str:
        return "".join(
            rng.choices(alphabet, k=1 if rng.random() < 1 / 3 else rng.randint(3, 6))
        )

    return " ".join(random_word() for _ in range(n_words))


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, the ``extra_schema`` columns and the conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_conflicting_columns(create_literal_df(spark, rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).select(
        "*", *[F.lit("passenger").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def write_corpus(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(list(columns.items()))),
            table_path(data_dir, name),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
