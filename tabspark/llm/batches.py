"""Helpers for running NumPy code over Arrow batches of text with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tabspark.session import ship_package

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_session(spark: SparkSession) -> None:
    """Configure a session for Python text-processing tasks.

    Spark's default Arrow batch size assumes short rows, while this code needs working memory many times the batch size.
    The limit is therefore set to ``BATCH_BYTES`` unless already configured. It does not affect results; a text that
    exceeds it forms its own batch.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    slice_bytes: int | None = None,
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to an array of the same length.

    If ``slice_bytes`` is set, each call receives about that many bytes of the first argument, to fit in the CPU cache.
    """
    configure_session(spark)

    def run(*columns: pa.Array) -> pa.Array:
        n_rows = len(columns[0])
        step = (
            math.ceil(n_rows / (1 + columns[0].nbytes // slice_bytes))
            if slice_bytes
            else n_rows
        )
        slices = (
            [column.slice(start, step) for column in columns]
            for start in range(0, n_rows, step)
        )
        return pa.concat_arrays([func(*args).cast(result_type) for args in slices])

    # Mark as nondeterministic, or Spark would re-evaluate the UDF in every filter on its result.
    return arrow_udf(run, from_arrow_type(result_type)).asNondeterministic()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets; the inverse of ``to_utf8_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element covered by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is several times faster than hashing."""
    values = np.sort(values)
    return values[run_start_mask(values)]
