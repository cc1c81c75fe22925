"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    transform,
    unhex,
)

from tabspark.functions.sql import quote
from tabspark.operators.columns import unique_column_name
from tabspark.operators.joins import lookup_join


def clean_text(name: str) -> Column:
    """Cast the named column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(quote(name)).cast("string"), lit("")))


def content_hash(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, used as its content address."""
    return unhex(sha2(text, 256))


def nest_columns(df: DataFrame, text: str) -> DataFrame:
    """Select ``text`` and nest all other columns in the struct ``row``, to avoid collisions with temporary columns."""
    row = struct(*map(quote, df.columns)).withField(quote(text), lit(""))
    return df.select(row.alias("row"), col(quote(text)).alias("text"))


def unnest_columns(
    nested_df: DataFrame, text: str, edited_text: Column | None = None
) -> DataFrame:
    """Reverse ``nest_columns``, replacing the text with ``edited_text`` wherever that is not null."""
    updated_df = nested_df.select(
        "row",
        (col("text") if edited_text is None else coalesce(edited_text, "text")).alias(
            "text"
        ),
    )
    return updated_df.select(
        col("row").withField(quote(text), col("text")).alias("row")
    ).select("row.*")


def join_by_content_hash(
    df: DataFrame, text: str, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add the ``lookup_df`` row whose ``address`` is the text's content hash as the struct ``name``, null if unmatched."""
    join_key = unique_column_name(df, "address")
    fields = [column for column in lookup_df.columns if column != "address"]
    nested_lookup = lookup_df.select(
        col("address").alias(join_key), struct(*fields).alias(name)
    )
    return lookup_join(
        df.withColumn(join_key, content_hash(clean_text(text))),
        nested_lookup,
        [join_key],
    ).drop(join_key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element of a loop there."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(items: Column, amount: Callable[[Column], Column]) -> Column:
    """Sum an integer-valued ``amount`` over the elements of an array."""
    return aggregate(items, lit(0).cast("long"), lambda acc, item: acc + amount(item))
