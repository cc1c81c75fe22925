"""Helpers for processing fixed-length numeric array columns as NumPy matrices within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, concat, expr


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list and NaN for null elements. The result may be read-only."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``n_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def split_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is below ``max_size``."""
    starts = run_starts((np.cumsum(sizes) - sizes) // max_size)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values of an array in ascending order."""
    sorted_values = np.sort(values.ravel("K"))
    return sorted_values[run_starts(sorted_values)]


def factorize(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers below ``limit`` as their sorted unique values and codes, using the smallest dtype for codes."""
    values = np.ascontiguousarray(values, np.intp)
    is_present = np.zeros(limit, bool)
    is_present[values.ravel()] = True
    uniques = np.flatnonzero(is_present)
    code_lookup = np.zeros(limit, np.min_scalar_type(len(uniques)))
    code_lookup[uniques] = np.arange(len(uniques))
    return uniques, code_lookup.take(values)


def downcast(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned dtype if all values are integers in ``[0, 2**32)``."""
    fits_uint32 = (
        len(values)
        and values.min() >= 0
        and values.max() < 2**32
        and (values == np.floor(values)).all()
    )
    return (
        values.astype(np.min_scalar_type(int(values.max()))) if fits_uint32 else values
    )


def map_matrix(
    column: Column | str,
    width: int,
    func: Callable[[np.ndarray], np.ndarray],
    result_type: str,
) -> Column:
    """Apply ``func`` to each batch of an array column as a matrix. It must return one scalar or vector per row."""

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        result = func(to_matrix(batch, width))
        return to_list_array(result) if result.ndim == 2 else pa.array(result)

    return arrow_udf(apply_to_batch, result_type)(column)


def replace_element(column: str, index: int, value: Column) -> Column:
    """Replace the element at a zero-based index in an array of doubles."""
    before = f"slice({column}, 1, {index})"
    after = f"slice({column}, {index + 2}, size({column}))"
    return concat(expr(before), array(value), expr(after))
