"""Substring deduplication across a corpus, using fixed-size anchor blocks to find repeated passages.

Each document is split into non-overlapping blocks of half a window, called anchors. Every window contains a full
anchor, so probing the anchor index with the rolling block hash at each word yields a hit for every repeated window.
Each hit is extended to the surrounding windows, these are matched to their first occurrence, and consecutive matches
are merged into maximal repeats. Occurrences of an anchor are never compared pairwise.

The texts are shuffled once into chunks of bounded size, and the shuffle output is read three times. Each chunk sends
one row of packed keys to each index shard. Keys are deduplicated per chunk, so even a hot key is sent only once.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    find,
    pack_binary_column,
    ragged_indices,
    run_start_mask,
    unpack_binary_column,
)
from tillsight.llm.columns import quoted_col, text_or_empty
from tillsight.llm.words import Words, tokenize_on_whitespace, rolling_hashes

# The two lowest bits of a block key flag whether it is an anchor and whether it is repeated within its chunk.
_IS_ANCHOR, _IS_REPEATED, _FLAG_BITS = 1, 2, 2
_MAX_TASKS = 100_000
_MAX_ID = np.iinfo(np.int64).max
_BLOCKS_SCHEMA = "chunk int, shard int, keys binary"
_HITS_SCHEMA = "chunk int, shard int, hits binary"
_WINDOWS_SCHEMA = (
    "chunk int, shard int, hashes binary, spots binary, ids binary, shifts binary"
)
_SOURCES_SCHEMA = "chunk int, shard int, spots binary, ids binary, shifts binary"
_RESULT_SCHEMA = (
    "id long, text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, length: long, source_id: long, source_start: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 20,
    chunk_bytes: int = 2**22,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the input.

    Occurrences are ordered by integer document id, then by word position. Words are split on ASCII whitespace.
    Returns each row's id, its remaining text with formatting preserved, ``n_words``, ``n_removed`` and ``repeats``:
    the maximal spans, measured in words, whose windows all first occur in one contiguous source passage.

    Null texts are treated as empty, and null ids sort last. Rows with the same id and text get the same result, since
    neither is earlier. Other columns are ignored. Windows are considered equal if they have the same 64-bit hash
    within one shard of bounded size. A task needs about 40 times ``chunk_bytes`` of memory; larger chunks produce
    fewer, larger shuffle rows.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    rows = docs.select(
        quoted_col(id_col).cast("long").alias("id"),
        text_or_empty(text_col).alias("text"),
    )
    (total_bytes,) = rows.agg(
        F.zeroifnull(F.sum(F.octet_length("text").cast("long") + 8))
    ).first()
    num_partitions = max(
        math.ceil(total_bytes / chunk_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    layout = _Layout(window, (window + 1) // 2, num_partitions)

    def group_by(partition_col: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(
            min(num_partitions, _MAX_TASKS), partition_col
        ).groupBy(partition_col)

    def chunk_docs() -> GroupedData:
        chunk_id = F.pmod(F.xxhash64("id", "text"), F.lit(num_partitions)).cast("int")
        return group_by(
            "chunk", rows.withColumn("chunk", chunk_id).toDF("id", "text", "chunk")
        )

    blocks = chunk_docs().applyInArrow(
        lambda chunk: _compute_block_keys(layout, chunk), _BLOCKS_SCHEMA
    )
    hits = group_by(
        "chunk", group_by("shard", blocks).applyInArrow(_probe_anchors, _HITS_SCHEMA)
    )
    windows = (
        chunk_docs()
        .cogroup(hits)
        .applyInArrow(
            lambda chunk, responses: _extend_hits(layout, chunk, responses),
            _WINDOWS_SCHEMA,
        )
    )
    sources = group_by(
        "chunk",
        group_by("shard", windows).applyInArrow(_find_repeat_sources, _SOURCES_SCHEMA),
    )
    cleaned = (
        chunk_docs()
        .cogroup(sources)
        .applyInArrow(
            lambda chunk, responses: _remove_repeats(layout, chunk, responses),
            _RESULT_SCHEMA,
        )
    )
    return cleaned.toDF(id_col, text_col, *cleaned.columns[2:])


@dataclass(frozen=True)
class _Layout:
    window: int
    block: int
    shards: int


class _Chunk:
    """A tokenized chunk, ordered deterministically across passes and retries.

    A word's *offset* (``spots``) is its index in the chunk; its *position* (``place``) is its index in its document.
    """

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        data, self.text_bounds = unpack_binary_column(self.rows["text"])
        self.words = tokenize_on_whitespace(data, self.text_bounds)
        self.hashes = self.words.hashes()
        self.row, self.place = ragged_indices(self.words.counts)
        self.ids = self.rows["id"].fill_null(_MAX_ID).to_numpy()

    def spots(self, width: int) -> np.ndarray:
        """Return the start offsets of all ``width``-word sequences that fit within a single document."""
        return np.flatnonzero(self.place + width <= self.words.counts[self.row])

    def blocks(self, layout: _Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets of all rolling blocks, their distinct keys, and each block's index into those keys.

        The upper 32 bits of a key hold its shard id.
        """
        offsets = self.spots(layout.block)
        hashes = rolling_hashes(self.hashes, layout.block)[offsets] % np.uint64(
            layout.shards << 32
        )
        return offsets, *np.unique(
            hashes >> _FLAG_BITS << _FLAG_BITS, return_inverse=True
        )

    def messages(self, shards: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Build one row per shard, holding its packed slice of every column. ``shards`` must be sorted."""
        starts = np.flatnonzero(run_start_mask(shards))
        routing = {
            "chunk": pa.repeat(self.rows["chunk"][0], len(starts)),
            "shard": shards[starts].astype(np.int32),
        }
        bounds = np.append(starts, len(shards))
        return pa.table(
            routing
            | {
                name: pack_binary_column(values, bounds)
                for name, values in columns.items()
            }
        )


def _compute_block_keys(layout: _Layout, rows: pa.Table) -> pa.Table:
    """Compute a chunk's flagged block keys. Short keys suffice, since false positives are dropped after extension."""
    chunk = _Chunk(rows)
    offsets, keys, key_idx = chunk.blocks(layout)
    keys[key_idx[chunk.place[offsets] % layout.block == 0]] |= _IS_ANCHOR
    keys[np.bincount(key_idx) > 1] |= _IS_REPEATED
    return chunk.messages(keys >> 32, keys=keys.astype(np.uint32))


def _probe_anchors(messages: pa.Table) -> pa.Table:
    """Flag each key in a shard that matches an anchor and occurs more than once."""
    flagged_keys, bounds = unpack_binary_column(messages["keys"], np.uint32)
    keys = flagged_keys >> _FLAG_BITS
    hits, anchor_idx = find(np.sort(keys[flagged_keys & _IS_ANCHOR > 0]), keys)
    hits[hits.copy()] = (
        np.bincount(anchor_idx, 1 + (flagged_keys[hits] & _IS_REPEATED))[anchor_idx] > 1
    )
    return messages.select(["chunk", "shard"]).append_column(
        "hits", pack_binary_column(hits, bounds)
    )


def _extend_hits(layout: _Layout, rows: pa.Table, responses: pa.Table) -> pa.Table:
    """Emit the chunk's first occurrence of each window that has a hit where its first anchor could start.

    A word's document position is encoded as a delta from its chunk offset, which is constant across a passage and
    so compresses well. A window repeated within the chunk is flagged by the bitwise complement of its offset.
    """
    chunk = _Chunk(rows)
    block_offsets, _, key_idx = chunk.blocks(layout)
    hit_offsets = block_offsets[
        unpack_binary_column(responses.sort_by("shard")["hits"], np.bool_)[0][key_idx]
    ]
    near_hit = _build_range_mask(
        len(chunk.hashes),
        np.maximum(hit_offsets - layout.block + 1, 0),
        hit_offsets + 1,
    )
    offsets = chunk.spots(layout.window)
    offsets = offsets[near_hit[offsets]]

    hashes = rolling_hashes(chunk.hashes, layout.window)
    first_idx = _find_first_occurrences(
        hashes[offsets], chunk.ids[chunk.row[offsets]], chunk.place[offsets]
    )
    counts = np.bincount(first_idx, minlength=len(offsets))
    shards = rolling_hashes(chunk.hashes, layout.window, seed=1)[offsets] % np.uint64(
        layout.shards
    )
    unique_idx = np.flatnonzero(counts)[np.argsort(shards[counts > 0], kind="stable")]
    offsets = offsets[unique_idx]
    return chunk.messages(
        shards[unique_idx],
        hashes=hashes[offsets],
        spots=np.where(counts[unique_idx] > 1, ~offsets, offsets).astype(np.int32),
        ids=chunk.ids[chunk.row[offsets]],
        shifts=(chunk.place[offsets] - offsets).astype(np.int32),
    )


def _find_repeat_sources(messages: pa.Table) -> pa.Table:
    """For each chunk, find the global first occurrence of every window with a duplicate to remove in that chunk."""
    hashes, bounds = unpack_binary_column(messages["hashes"], np.uint64)
    flagged_offsets = unpack_binary_column(messages["spots"], np.int32)[0]
    ids = unpack_binary_column(messages["ids"], np.int64)[0]
    offsets = np.maximum(flagged_offsets, ~flagged_offsets)
    positions = offsets + unpack_binary_column(messages["shifts"], np.int32)[0]
    first_idx = _find_first_occurrences(hashes, ids, positions)
    dup_idx = np.flatnonzero(
        (first_idx != np.arange(len(first_idx))) | (flagged_offsets < 0)
    )
    columns = {
        "spots": offsets[dup_idx],
        "ids": ids[first_idx[dup_idx]],
        "shifts": positions[first_idx[dup_idx]] - offsets[dup_idx],
    }
    responses = {
        name: pack_binary_column(values, np.searchsorted(dup_idx, bounds))
        for name, values in columns.items()
    }
    return pa.table(
        {"chunk": messages["chunk"], "shard": messages["shard"], **responses}
    )


def _remove_repeats(layout: _Layout, rows: pa.Table, responses: pa.Table) -> pa.Table:
    chunk = _Chunk(rows)
    dup_offsets = unpack_binary_column(responses["spots"], np.int32)[0]
    source_ids = unpack_binary_column(responses["ids"], np.int64)[0]
    source_positions = (
        dup_offsets.astype(np.int64)
        + unpack_binary_column(responses["shifts"], np.int32)[0]
    )
    hashes = rolling_hashes(chunk.hashes, layout.window)
    offsets = chunk.spots(layout.window)
    hash_order = np.argsort(hashes[dup_offsets])
    is_match, match_idx = find(hashes[dup_offsets[hash_order]], hashes[offsets])
    offsets = offsets[is_match]
    source_ids = source_ids[hash_order[match_idx]]
    source_positions = source_positions[hash_order[match_idx]]
    is_later = (source_ids != chunk.ids[chunk.row[offsets]]) | (
        source_positions != chunk.place[offsets]
    )
    offsets = offsets[is_later]
    source_ids = source_ids[is_later]
    source_positions = source_positions[is_later]

    indices = np.arange(len(offsets))
    run_starts = np.flatnonzero(
        run_start_mask(
            chunk.row[offsets],
            offsets - indices,
            source_ids,
            source_positions - indices,
        )
    )
    starts = offsets[run_starts]
    lengths = np.diff(run_starts, append=len(offsets)) + layout.window - 1
    sources = (
        pa.array(source_ids[run_starts], mask=source_ids[run_starts] == _MAX_ID),
        source_positions[run_starts],
    )
    repeats = pa.StructArray.from_arrays(
        [chunk.place[starts], lengths, *sources],
        ["start", "length", "source_id", "source_start"],
    )
    is_removed = _build_range_mask(len(chunk.hashes), starts, starts + lengths)
    return pa.table(
        {
            "id": chunk.rows["id"],
            "text": _remove_words(
                chunk.words, chunk.text_bounds, chunk.row, is_removed
            ),
            "n_words": chunk.words.counts,
            "n_removed": np.bincount(chunk.row[is_removed], minlength=len(rows)),
            "repeats": pa.ListArray.from_arrays(
                np.searchsorted(starts, chunk.words.bounds).astype(np.int32), repeats
            ),
        }
    )


def _remove_words(
    words: Words, text_bounds: np.ndarray, row_idx: np.ndarray, is_removed: np.ndarray
) -> pa.Array:
    """Return the texts without the words flagged in ``is_removed`` and their trailing whitespace."""
    size = len(words.data)
    stops = np.minimum(
        np.append(words.starts, size)[1:][is_removed],
        text_bounds[row_idx[is_removed] + 1],
    )
    bytes_removed = np.bincount(
        row_idx[is_removed] + 1, stops - words.starts[is_removed], len(text_bounds)
    ).astype(np.int64)
    remaining_data = words.data[
        ~_build_range_mask(size, words.starts[is_removed], stops)
    ]
    return pack_binary_column(
        remaining_data, text_bounds - np.cumsum(bytes_removed)
    ).view(pa.string())


def _find_first_occurrences(
    hashes: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """For each window, return the index of the earliest window with the same hash."""
    order = np.lexsort((positions, ids, hashes))
    is_first = run_start_mask(hashes[order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_first][np.cumsum(is_first) - 1]
    return first_idx


def _build_range_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any ``[start, stop)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
