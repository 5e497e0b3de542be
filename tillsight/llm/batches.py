"""Utilities for running NumPy code on text columns in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 2**21
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = "8m"
_SEGMENT_VALUES = 2**14
_PARTIAL_SUMS_PER_CORE = 3

TextBatches = Iterator[pa.Array]


def batch_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size, excluding the last item, is less than ``limit``."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [*np.flatnonzero(run_start_mask(start_offsets // limit)).tolist(), len(sizes)]
    )


def rebatch_texts(
    arrays: Iterable[pa.Array], batch_bytes: int = BATCH_BYTES
) -> TextBatches:
    """Yield batches of about ``batch_bytes`` bytes, replacing nulls with empty strings. Texts are never split."""
    for array in arrays:
        texts = array.fill_null("")
        for start, stop in batch_ranges_by_size(
            pc.binary_length(texts).to_numpy(), batch_bytes
        ):
            yield texts[start:stop]
        # Python workers are reused, so Arrow's memory pool would otherwise retain its peak allocation indefinitely.
        pa.default_memory_pool().release_unused()


def make_text_udf(
    process_batches: Callable[[TextBatches], Iterator[dict]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create a text-to-struct Arrow UDF. ``process_batches`` yields a dict of the ``schema`` fields for each batch.

    Several copies of each Arrow batch are held off-heap, so this lowers the session's batch size limit to 8 MB
    unless it was set explicitly.
    """
    conf = SparkSession.active().conf
    conf.set(_TRANSFER_SETTING, conf.get(_TRANSFER_SETTING, _TRANSFER_BYTES))

    def process_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in process_batches(rebatch_texts(arrays, batch_bytes)):
            yield pa.record_batch(columns).to_struct_array()

    return F.arrow_udf(process_texts, f"struct<{schema}>")


def distributed_sum(
    values: DataFrame, terms: Callable[[TextBatches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``terms`` yields for the batches of a single-column DataFrame.

    Each partition computes a partial sum. These are aggregated by segment on the executors, so the driver collects
    only the total.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(size)
        for vector in terms(batch[0] for batch in batches):
            partial_sum += vector
        for start in range(0, size, _SEGMENT_VALUES):
            if (segment := partial_sum[start : start + _SEGMENT_VALUES]).any():
                yield pa.record_batch({"start": [start], "values": [segment.tobytes()]})

    def sum_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            unpack_binary_column(batch["values"], np.float64)[0]
            .reshape(len(batch), -1)
            .sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"start": [key[0].as_py()], "values": [total.tobytes()]})

    schema = "start long, values binary"
    num_partitions = (
        _PARTIAL_SUMS_PER_CORE * values.sparkSession.sparkContext.defaultParallelism
    )
    sums_df = (
        values.coalesce(num_partitions)
        .mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_segment, schema)
    )
    result = np.zeros(size)
    for start, segment in sums_df.collect():
        result[start : start + _SEGMENT_VALUES] = np.frombuffer(segment)
    return result


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat array of ``dtype`` and the row offsets into that array."""
    binary_array = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    if not len(binary_array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, split into rows at ``offsets``. Inverse of :func:`unpack_binary_column`."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for consecutive groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_keys`` for ``keys``. Return a match mask and the positions of the matched keys only."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool), np.empty(0, np.int64)
    positions = np.searchsorted(sorted_keys, keys)
    is_match = sorted_keys.take(positions, mode="clip") == keys
    return is_match, positions[is_match]
