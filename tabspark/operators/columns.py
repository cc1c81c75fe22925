"""Helpers for selecting, dropping and unpivoting columns, and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType, StringType

from tabspark.functions import sql
from tabspark.functions.missing import is_missing, value_or_null
from tabspark.operators.checks import require_columns


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns in the given order. Names are quoted, so dots are not treated as nested field access."""
    require_columns(df, columns)
    return df.selectExpr(*map(sql.quote, columns))


def drop_columns(
    df: DataFrame, columns: Collection[str], ignore_absent: bool = False
) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises on unknown names unless ``ignore_absent`` is set."""
    if not ignore_absent:
        require_columns(df, columns)
    return select_columns(df, [name for name in df.columns if name not in columns])


def unique_column_name(df: DataFrame, base_name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of the given DataFrames."""
    existing = {name.lower() for table in (df, *other_dfs) for name in table.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all columns."""
    return df.selectExpr(
        *(f"{value_or_null(field)} AS {sql.quote(field.name)}" for field in df.schema)
    )


def drop_unlabelled(df: DataFrame, label: str) -> DataFrame:
    """Drop the rows whose label is missing."""
    return df.filter(col(sql.quote(label)).isNotNull() & ~is_missing(df.schema[label]))


def split_label(df: DataFrame, key: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Split into feature and label DataFrames that can be joined on ``key``."""
    return drop_columns(df, [label]), select_columns(df, [key, label])


def stack(dfs: Mapping[str | int, DataFrame], source_col: str = "origin") -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source.

    Columns missing from an input are filled with null.
    """
    tagged = (
        df.selectExpr(f"{sql.literal(name)} AS {sql.quote(source_col)}", "*")
        for name, df in dfs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, ``column_no`` (the index into ``columns``) and ``value``.

    This lets one aggregation profile all columns in a single scan. Missing values are retained as null.
    """
    values = sql.array((value_or_null(df.schema[name]) for name in columns), value_type)
    return df.selectExpr(
        *map(sql.quote, keep), f"posexplode({values}) AS (column_no, value)"
    )


def column_name(columns: Sequence[str]) -> Column:
    """Map the ``column_no`` produced by ``unpivot_columns`` back to a ``column_name``."""
    return expr(f"{sql.literal_array(columns, 'STRING')}[column_no]").alias(
        "column_name"
    )
