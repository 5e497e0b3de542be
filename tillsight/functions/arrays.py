"""Small NumPy helpers for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def iter_run_slices(ordered: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array of whole numbers, with the positions that it fills."""
    for value, start, count in zip(
        *np.unique(ordered, return_index=True, return_counts=True)
    ):
        yield int(value), slice(int(start), int(start + count))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """An Arrow column with one list per row of the matrix."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
