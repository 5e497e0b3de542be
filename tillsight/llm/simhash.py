"""Near-duplicate detection with SimHash: similar texts get 64-bit fingerprints with a small Hamming distance."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillsight.llm.batches import (
    TextBatches,
    ragged_indices,
    make_text_udf,
    unpack_binary_column,
)
from tillsight.llm.columns import to_keyed_rows, row_key, text_or_empty
from tillsight.llm.components import connected_components
from tillsight.llm.hamming import BITS, bit_matrix, find_spanning_edges
from tillsight.llm.words import tokenize_on_whitespace
from tillsight.operators.joins import lookup
from tillsight.sources.workspace import materialize


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Fingerprints match within Hamming distance ``max_distance``, inclusive.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including
    duplicates. A shingle is ``shingle_words`` whitespace-separated words with A-Z lowercased, or the whole text if
    it is shorter. ``partitions`` only tunes search performance.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    partitions: int = 3


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Fingerprints are deduplicated
    for the search, but every input row is returned, including duplicates. A group with only null ids has a null
    ``component_id``. Other columns are ignored.
    """
    fingerprints, groups = _compute_fingerprints_and_groups(
        docs, settings, id_col, text_col
    )
    grouped = lookup(fingerprints, groups, "code", spread_by="key")
    return grouped.select("key.id", "code", "first.key.id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids sorted last. Remaining ties are broken by row hash.
    """
    _, groups = _compute_fingerprints_and_groups(docs, settings, id_col, text_col)
    canonical = groups.filter(F.col("code") == F.col("root")).select("first.key")
    # Cast the join keys to exactly the same type so the window can reuse the join's partitioning.
    rows = to_keyed_rows(docs, id_col, text_col).withColumn(
        "key", F.col("key").cast(canonical.schema["key"].dataType)
    )
    rows = rows.join(canonical, "key")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return (
        rows.withColumn("copy", row_number).filter(F.col("copy") == 1).select("row.*")
    )


def _compute_fingerprints_and_groups(
    docs: DataFrame, settings: SimHash, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``code``, and each distinct code's ``root`` and canonical row (``first``)."""
    fingerprint = make_text_udf(partial(_compute_fingerprints, settings), "code long")(
        text_or_empty(text_col)
    )["code"]
    fingerprints = materialize(
        docs.select(row_key(id_col, text_col).alias("key"), fingerprint.alias("code"))
    )
    sort_key = F.struct(F.col("key.id").isNull().alias("has_no_id"), "key")
    vertices = materialize(
        fingerprints.groupBy("code").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(
        find_spanning_edges(vertices, settings.max_distance, settings.partitions)
    )
    members = materialize(
        vertices.join(roots.toDF("code", "root"), "code", "left").withColumn(
            "root", F.nvl("root", "code")
        )
    )
    canonical = materialize(members.groupBy("root").agg(F.min("first").alias("first")))
    return fingerprints, materialize(
        lookup(members.drop("first"), canonical, "root", spread_by="code")
    )


def _compute_fingerprints(settings: SimHash, batches: TextBatches) -> Iterator[dict]:
    for texts in batches:
        # Collapse whitespace to single spaces so that each shingle is a contiguous slice of the text.
        normalized = [
            b" ".join(text.lower().split())
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        words = tokenize_on_whitespace(
            *unpack_binary_column(pa.array(normalized, pa.large_binary()))
        )
        widths = np.minimum(words.counts, settings.shingle_words)
        shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        text_idx, shingle_idx = ragged_indices(shingle_counts)
        first_word = words.bounds[text_idx] + shingle_idx
        slices = map(
            slice,
            words.starts[first_word].data,
            words.ends[first_word + widths[text_idx] - 1].data,
        )
        hashes = map(
            xxh64_intdigest,
            map(words.data.tobytes().__getitem__, slices),
            repeat(settings.seed),
        )
        hashes_by_text = np.split(
            np.fromiter(hashes, np.uint64, len(first_word)),
            np.cumsum(shingle_counts)[:-1],
        )
        bit_counts = np.array(
            [bit_matrix(h).sum(axis=0, dtype=np.int32) for h in hashes_by_text]
        ).reshape(-1, BITS)
        yield {
            "code": np.packbits(
                bit_counts > shingle_counts[:, None] // 2, bitorder="little"
            ).view(np.int64)
        }
