"""Vocabularies that map the training values of string columns to integer codes.

A value's code is its index among the column's distinct training values, sorted by code point. Null is encoded as null
if the column contained nulls during training. Any other value not seen during training is encoded as ``UNSEEN``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, row_number

from tabspark.functions import sql
from tabspark.operators.checks import DataValidationError, require_columns
from tabspark.operators.columns import unpivot_columns, column_name
from tabspark.operators.joins import lookup_join
from tabspark.operators.ranking import rank_in_groups
from tabspark.storage import pin_columnar

UNSEEN = -1

# Vocabularies up to this size are kept on the driver and inlined into the query plan as literals.
LISTED_VALUES = 500

# Columns above this cardinality are neither one-hot encoded densely nor collected into a list.
MOST_DENSE_INDICATORS = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Per-column vocabularies. Small ones are in ``listed`` and need no join; large ones stay distributed in ``table``."""

    sizes: dict[str, int]
    saw_null: dict[str, bool]
    listed: dict[str, list[str]]
    table: DataFrame | None

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Fit all columns in one scan, with a second scan for high-cardinality columns."""
        values, has_null = _lowest_values(df, columns, LISTED_VALUES + 1)
        sizes = {name: len(values[name]) for name in columns}
        high_cardinality = [name for name in columns if sizes[name] > LISTED_VALUES]
        table = _build_code_table(df, high_cardinality) if high_cardinality else None
        if table is not None:
            sizes |= dict(table.groupBy("column_name").count().collect())
        return cls(
            sizes,
            has_null,
            {name: values[name] for name in columns if name not in high_cardinality},
            table,
        )

    @classmethod
    def learn_few_valued(
        cls, df: DataFrame, columns: Sequence[str], threshold: int
    ) -> Vocabulary:
        """Fit only the columns with fewer than ``threshold`` distinct values."""
        values, has_null = _lowest_values(df, columns, threshold)
        low_cardinality = {
            name: values[name] for name in columns if len(values[name]) < threshold
        }
        return cls(
            {name: len(categories) for name, categories in low_cardinality.items()},
            has_null,
            low_cardinality,
            None,
        )

    def n_categories(self, column: str) -> int:
        """Return the column's category count for one-hot encoding, including null if it was seen in training."""
        return self.sizes[column] + self.saw_null[column]

    def n_dense_categories(self, column: str) -> int:
        """Return ``n_categories``, raising ``DataValidationError`` if there are too many for a dense encoding."""
        if self.sizes[column] > MOST_DENSE_INDICATORS:
            raise DataValidationError(
                f"{column} has {self.sizes[column]} values: use sparse features, and their table of names"
            )
        return self.n_categories(column)

    def categories(self, column: str) -> list[str | None]:
        """Return the column's categories in code order, with null last."""
        n_categories = self.n_dense_categories(column)
        values = self.listed.get(column)
        if values is None:
            values = sorted(
                row.category
                for row in self.table.filter(col("column_name") == column).collect()
            )
        return [*values, None][:n_categories]

    def category_table(self, spark: SparkSession, column: str) -> DataFrame:
        """Return the categories as a DataFrame of index (``place``) and ``category``, with no cardinality limit."""
        n_stored = 0 if column in self.listed else self.sizes[column]
        inline_values = sql.literal_array(
            self.listed.get(column, []) + [None] * self.saw_null[column], "STRING"
        )
        inline_df = spark.sql(
            f"SELECT {n_stored}L + pos AS place, col AS category FROM posexplode({inline_values})"
        )
        if column in self.listed:
            return inline_df
        return inline_df.union(
            self.table.filter(col("column_name") == column).select("code", "category")
        )

    def with_codes(self, df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Encode each input column into its output column, which may overwrite the input."""
        require_columns(df, output_cols)
        select_exprs = {name: sql.quote(name) for name in df.columns}
        for i, (column, output_col) in enumerate(output_cols.items()):
            value_sql = f"string({sql.quote(column)})"
            if column in self.listed:
                code_sql = f"array_position({sql.literal_array(self.listed[column], 'STRING')}, {value_sql}) - 1"
            else:
                codes = self.table.filter(col("column_name") == column)
                codes = codes.selectExpr("category AS _category", f"code AS _code{i}")
                df = lookup_join(
                    df.withColumn("_category", F.expr(value_sql)), codes, ["_category"]
                )
                code_sql = f"coalesce(_code{i}, {UNSEEN})"
            null_code = "NULL" if self.saw_null[column] else UNSEEN
            select_exprs[output_col] = (
                f"int(if({value_sql} IS NULL, {null_code}, {code_sql}))"
            )
        return df.selectExpr(
            *(f"{expr} AS {sql.quote(name)}" for name, expr in select_exprs.items())
        )


def _lowest_values(
    df: DataFrame, columns: Sequence[str], n: int
) -> tuple[dict[str, list[str]], dict[str, bool]]:
    """Return each column's ``n`` smallest distinct values, and whether it contains nulls."""
    rank = row_number().over(
        Window.partitionBy("column_no").orderBy(asc_nulls_first("value"))
    )
    smallest_df = (
        unpivot_columns(df, columns, "STRING")
        .distinct()
        .withColumn("place", rank)
        .filter(col("place") <= n + 1)
    )
    values: dict[str, set[str | None]] = {name: set() for name in columns}
    for row in smallest_df.collect():
        values[columns[row.column_no]].add(row.value)
    return {c: sorted(values[c] - {None})[:n] for c in columns}, {
        c: None in values[c] for c in columns
    }


def _build_code_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    distinct_values = (
        unpivot_columns(df, columns, "STRING").filter("value IS NOT NULL").distinct()
    )
    ranked = rank_in_groups(distinct_values, ["value"], by=["column_no"])
    return pin_columnar(
        ranked.select(
            column_name(columns),
            col("value").alias("category"),
            col("position").alias("code"),
        )
    )
