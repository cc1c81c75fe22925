"""Apply a user-defined Python function to a column."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_function(
    column: Column | str, func: Callable[[Any], Any], result_type: DataType | str
) -> Column:
    """Apply a scalar function to a column. It receives null as ``None`` and may return ``None``.

    Values are transferred in Arrow batches, and each distinct non-nested value is evaluated once per batch, so the
    function must depend only on its argument. Prefer a built-in expression where one exists.
    """
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return pa.array([func(value) for value in values.to_pylist()], arrow_type)
        encoded = values.dictionary_encode(null_encoding="encode")
        results = pa.array(
            [func(value) for value in encoded.dictionary.to_pylist()], arrow_type
        )
        return results.take(encoded.indices)

    return arrow_udf(apply_to_batch, spark_type)(column)
