"""Building and unpacking ``pyspark.ml`` sparse vectors in the JVM, at a cost independent of their dimension."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructField, StructType

from tabspark.functions.sql import quote

# Spark SQL type of an array of vector entries, each an index (``place``) and its value.
ENTRIES_TYPE = "ARRAY<STRUCT<place: INT, value: DOUBLE>>"

_SPARSE_TYPE = 0


def sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from entries sorted by index. Zeros and null indices are dropped; null values become NaN.

    ``VectorAssembler`` would write column metadata for every index, and Spark has no cast to a vector, so the vector's
    fields are round-tripped through JSON.
    """
    nonzero_entries = F.filter(
        entries, lambda entry: entry.place.isNotNull() & ~entry.value.eqNullSafe(0)
    )

    def to_vector_struct(entry_array: Column) -> Column:
        values = transform(
            entry_array.value, lambda value: coalesce(value, lit(float("nan")))
        )
        fields = {
            "type": lit(_SPARSE_TYPE),
            "size": lit(size),
            "indices": entry_array.place,
            "values": values,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    wrapped = struct(
        transform(array(nonzero_entries), to_vector_struct)[0].alias("vector")
    )
    return from_json(
        to_json(wrapped), StructType([StructField("vector", VectorUDT())])
    ).vector


def array_entries(values: Column) -> Column:
    """Convert a numeric array to (index, value) entries."""
    return transform(values, lambda value, index: struct(index, value)).cast(
        ENTRIES_TYPE
    )


def vector_entries(df: DataFrame, column: str) -> Column:
    """Return the (index, value) entries of a column of sparse vectors, dense vectors or numeric arrays."""
    if not isinstance(df.schema[column].dataType, VectorUDT):
        return array_entries(col(quote(column)))
    vector = unwrap_udt(col(quote(column)))
    sparse_entries = arrays_zip(vector["indices"], vector["values"]).cast(ENTRIES_TYPE)
    return when(vector["type"] == _SPARSE_TYPE, sparse_entries).otherwise(
        array_entries(vector["values"])
    )


def vector_size(df: DataFrame, column: str) -> Column:
    """Return the size of each vector or array in a column."""
    if not isinstance(df.schema[column].dataType, VectorUDT):
        return F.size(quote(column))
    vector = unwrap_udt(col(quote(column)))
    return coalesce(vector["size"], F.size(vector["values"]))


def shifted(entries: Column, offset: int) -> Column:
    """Add ``offset`` to the index of every entry."""
    return transform(
        entries, lambda entry: entry.withField("place", entry.place + offset)
    )
