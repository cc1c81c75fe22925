"""Data quality checks that fail a job before it publishes invalid output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import DataType, StructType


class DataValidationError(ValueError):
    """Raised when data violates a constraint that the job depends on."""


def require_columns(
    df: DataFrame, columns: Iterable[str], what: str = "the table"
) -> None:
    """Raise if any of the given columns is missing."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise DataValidationError(f"{what} lacks the columns {missing}")


def _type_name(data_type: DataType) -> str:
    return data_type.simpleString().removesuffix("_ntz")


def require_schema(actual: StructType, expected: StructType, what: str) -> None:
    """Raise if an expected column is missing or has the wrong type. Timestamps match with or without a time zone."""
    actual_types = {field.name: _type_name(field.dataType) for field in actual}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {_type_name(field.dataType)}"
        for field in expected
        if actual_types.get(field.name) != _type_name(field.dataType)
    ]
    if mismatches:
        raise DataValidationError(
            f"{what} does not match its schema: {'; '.join(mismatches)}"
        )


def require_row_count(df: DataFrame, expected: int, what: str) -> None:
    """Raise unless the DataFrame has exactly ``expected`` rows."""
    actual = df.count()
    if actual != expected:
        raise DataValidationError(f"{what} has {actual} rows, not {expected}")


def require_same_keys(
    actual: DataFrame, expected: DataFrame, key: Sequence[str], what: str
) -> None:
    """Raise unless ``actual`` and ``expected`` have the same keys, with no duplicates."""
    tagged = actual.select(*key, lit(True).alias("_actual")).unionByName(
        expected.select(*key, lit(False).alias("_actual"))
    )
    key_counts = tagged.groupBy(*key).agg(
        count_if("_actual").alias("times_found"),
        count_if(~col("_actual")).alias("times_expected"),
    )
    require_no_rows(
        key_counts.filter("times_found != 1 OR times_expected != 1"),
        f"{what} has wrong keys",
    )


def require_no_rows(violations: DataFrame, message: str) -> None:
    """Raise with a few example rows if ``violations`` is not empty."""
    examples = violations.take(3)
    if examples:
        raise DataValidationError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
