"""Row numbers and cumulative sums over a global ordering, without shuffling a table or a group to a single task.

Rows are range-partitioned by the sort keys, ranked within each partition, and offset by the totals of the preceding
partitions. Range boundaries come from a sample, so the partitioned rows are checkpointed: both steps must see
the same partitions, even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tabspark.functions import sql
from tabspark.storage import checkpoint

Order = Sequence[Column | str]

# Up to this many rows, a per-partition top-k is cheaper than a global sort.
TOP_K_ROWS = 10_000

# monotonically_increasing_id stores the row index in this many low bits, and the partition ID in the bits above.
_ROW_BITS = 33


def add_row_number(df: DataFrame, order: Order, name: str, start: int = 0) -> DataFrame:
    """Add consecutive row numbers sorted by ``order``. The ordering should have no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = checkpoint(
        sorted_df.withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright(_slot, {_ROW_BITS}) AS INT)"
    sizes = dict(indexed_df.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    row_number = f"{sql.literal_array(offsets, 'BIGINT')}[{partition_id}] + (_slot & {2**_ROW_BITS - 1})"
    return indexed_df.withColumn(name, expr(row_number)).drop("_slot")


def top_n_rows(
    df: DataFrame, order: Order, n: int, name: str, start: int = 0
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with their row numbers. ``n`` may be as large as the table."""
    if n > TOP_K_ROWS:
        return add_row_number(df, order, name, start).filter(col(name) < start + n)
    top_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn(name, monotonically_increasing_id() + start)


def rank_in_groups(
    df: DataFrame, order: Order, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the group's ``size``.

    With a ``weight`` column, also add ``before``, the cumulative weight of the group's preceding rows, and the
    group's ``total`` weight. Large groups span multiple partitions. Null keys form their own group.
    """
    if not by:
        return rank_in_groups(
            df.withColumn("_group", lit(0)), order, ["_group"], weight
        ).drop("_group")
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    partition_keys = [*by, "_range"]
    measures = [("position", "size", lit(1))] + (
        [("before", "total", col(weight))] if weight else []
    )
    local_window = Window.partitionBy(*partition_keys)
    group_window = Window.partitionBy(*by)
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return partitioned_df.withColumns(
            _running_sums(measures, local_window, order)
        ).drop("_range")

    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(total) for _, total, value in measures))
        .withColumns(
            _running_sums(
                [(cum, total, col(total)) for cum, total, _ in measures],
                group_window,
                ["_range"],
            )
        )
        .withColumnsRenamed({name: f"_of_{name}" for name in partition_keys})
    )
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(f"_of_{name}")) for name in partition_keys)
    )
    local_sums = _running_sums(measures, local_window, order)
    return (
        partitioned_df.join(offsets_df, join_condition)
        .withColumns({cum: col(cum) + local_sums[cum] for cum, _, _ in measures})
        .drop("_range", *(f"_of_{name}" for name in partition_keys))
    )


def _running_sums(
    measures: Sequence[tuple[str, str, Column]], window: WindowSpec, order: Order
) -> dict[str, Column]:
    """Build the exclusive cumulative sum and the total for each ``(cumulative name, total name, value)`` measure."""
    running_window = window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for cum, total, value in measures:
        sums |= {
            cum: F.sum(value).over(running_window) - value,
            total: F.sum(value).over(full_window),
        }
    return sums
