"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
)

from tabspark.functions.sql import quote
from tabspark.operators.columns import unique_column_name
from tabspark.storage import checkpoint

# Maximum estimated size of a lookup table that is broadcast.
BROADCAST_BYTES = 32 * 2**20

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 1_000_000

# Maximum number of hot keys to salt, broadcast at 16 bytes each. Any other key accounts for less than
# 1 / HOT_KEYS of the rows and is joined without salting.
HOT_KEYS = 100_000


def lookup_join(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join the lookup ``table`` to ``df``, whose join keys may be skewed, unmatched or null.

    The table is materialised first to estimate its size. A small one is broadcast; otherwise the join is salted.
    """
    table = checkpoint(table)
    if fits_a_broadcast(table):
        return df.join(broadcast(table), list(on), "left")
    return salted_lookup_join(df, table, on)


def salted_lookup_join(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join with a shuffle, salting hot keys in ``df`` and replicating their rows in ``table``.

    The salt is a hash of the row's content, so partitioning is deterministic across task retries. Include a
    row id column, or duplicate rows will all land in the same partition.
    """
    hash_col, n_salts_col, salt_col = (
        unique_column_name(df, name, table) for name in ("key_hash", "salts", "salt")
    )
    key_hash = xxhash64(*map(quote, on))
    hot_keys = broadcast(
        df.groupBy(key_hash.alias(hash_col))
        .agg(ceil(count("*") / ROWS_PER_SALT).alias(n_salts_col))
        .filter(col(n_salts_col) > 1)
        .orderBy(desc(n_salts_col), hash_col)
        .limit(HOT_KEYS)
    )
    n_salts = coalesce(n_salts_col, lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.withColumn(hash_col, key_hash).join(
            hot_keys, hash_col, "left"
        )
        return joined.withColumn(salt_col, salt).drop(hash_col, n_salts_col)

    row_hash = xxhash64(
        *(quote(f.name) for f in df.schema if not isinstance(f.dataType, MapType))
    )
    cast_table = table.withColumns(
        {name: col(quote(name)).cast(df.schema[name].dataType) for name in on}
    )
    salted = with_salt(df, pmod(row_hash, n_salts))
    replicated = with_salt(
        cast_table, explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*on, salt_col], "left").drop(salt_col)


def fits_a_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` is small enough to broadcast, estimating 8 bytes per value plus any variable-length data."""
    row_bytes = " + ".join(
        f"8L + coalesce({_variable_size_sql(field)}, 0)" for field in df.schema
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= BROADCAST_BYTES


def _variable_size_sql(field: StructField) -> str:
    name = quote(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"octet_length({name})"
    if isinstance(data_type, AtomicType):
        return "0"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8L * array_size({name})"
    return f"octet_length(CAST({name} AS STRING))"


def join_column_blocks(blocks: Sequence[DataFrame], key: str) -> DataFrame:
    """Full outer join blocks of columns on ``key``, which must be unique within each block."""
    return reduce(lambda left, right: left.join(right, key, "full"), blocks)


def find_orphans(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or not in ``parents``. Keys are deduplicated before the anti join to avoid skew."""
    unmatched_keys = (
        df.select(key)
        .distinct()
        .join(parents, key, "left_anti")
        .withColumn("_orphan", lit(True))
    )
    return (
        lookup_join(df, unmatched_keys, [key])
        .filter(col("_orphan") | col(key).isNull())
        .select(df.columns)
    )
