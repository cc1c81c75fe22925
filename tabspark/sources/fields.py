"""CSV field parsing rules: missing-value tokens, numeric formats and type inference."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.types import DataType, IntegralType, NumericType

from tabspark.functions import sql

# Case-sensitive tokens treated as missing, in addition to the empty field.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "None",
    "NULL",
    "null",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Plain numbers have no plus sign, exponent or padding. Machine-generated files may use scientific notation.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
ANY_NUMBER_PATTERN = (
    r"\A[-+]?(([0-9]++\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?|inf|Infinity)\z"
)


def null_if_missing_sql(field: str, missing_tokens: Collection[str]) -> str:
    """Build a SQL expression that returns ``field``, or null if it is empty or in ``missing_tokens``."""
    return f"if({field} IN ({', '.join(map(sql.literal, ['', *missing_tokens]))}), NULL, {field})"


def try_cast_sql(
    field: str, data_type: DataType, number_pattern: str = PLAIN_NUMBER_PATTERN
) -> str:
    """Build a SQL expression that casts ``field`` to ``data_type``, returning null for invalid values."""
    cast_sql = f"try_cast({field} AS {data_type.simpleString()})"
    if not isinstance(data_type, NumericType):
        return cast_sql
    pattern = INTEGER_PATTERN if isinstance(data_type, IntegralType) else number_pattern
    return f"if({field} RLIKE {sql.literal(pattern)}, {cast_sql}, NULL)"


def infer_types(
    cells: DataFrame, by: Sequence[str], number_pattern: str = PLAIN_NUMBER_PATTERN
) -> DataFrame:
    """Infer a type for each group from its ``value`` column. Missing values must already be null.

    The type is 'bigint' if all values are non-null 64-bit integers, 'double' if all non-null values are numeric,
    and 'string' otherwise. Returns ``n_fields``, ``n_missing``, ``n_text`` and ``inferred_type``.
    """
    is_integer = (
        col("value").rlike(INTEGER_PATTERN)
        & col("value").try_cast("bigint").isNotNull()
    )
    counts = cells.groupBy(*by).agg(
        count("*").alias("n_fields"),
        count_if(col("value").isNull()).alias("n_missing"),
        count_if(~col("value").rlike(number_pattern)).alias("n_text"),
        count_if(is_integer).alias("n_integers"),
    )
    type_sql = "CASE WHEN n_integers = n_fields THEN 'bigint' WHEN n_text = 0 THEN 'double' ELSE 'string' END"
    return counts.withColumn("inferred_type", expr(type_sql)).drop("n_integers")
