"""A Parquet table with exactly-once streaming updates that rewrite only the key ranges affected by each batch."""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, expr, spark_partition_id
from pyspark.sql.types import IntegralType

from tabspark import storage
from tabspark.functions import sql

MergeFunction = Callable[[DataFrame], DataFrame]

# A partition above this row limit is split into partitions of about half the limit. It can be changed between runs.
PART_ROWS_SETTING = "spark.tabspark.stream.partRows"
DEFAULT_PART_ROWS = 100_000

MANIFEST_FILE = "manifest.json"

_VERSION_PATTERN = re.compile(r"\d{10}")
_PARTITION_COLUMN = "key_range"


class RangePartition(NamedTuple):
    """A directory of at most ``n_rows`` rows, with sort keys from ``low`` up to the next partition's lower bound."""

    low: str
    path: str
    n_rows: int


def get_current_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """Return the Parquet directories of the current version. Any reader can use them directly, without merging."""
    return [
        f"{table_dir}/{partition.path}"
        for partition in _read_manifest(spark, table_dir)
    ]


def _read_manifest(spark: SparkSession, table_dir: str) -> list[RangePartition]:
    for name in reversed(storage.list_names(spark, table_dir)):
        if _VERSION_PATTERN.fullmatch(name) and storage.is_complete(
            spark, f"{table_dir}/{name}"
        ):
            return [
                RangePartition(**entry)
                for entry in json.loads(
                    storage.read_bytes(spark, f"{table_dir}/{name}/{MANIFEST_FILE}")
                )
            ]
    return []


@dataclass(frozen=True)
class VersionedTable:
    """A copy-on-write table with one version per batch: its rewritten partitions and a manifest of all current ones.

    A version is committed by writing its ``_SUCCESS`` marker, so an interrupted batch has no effect and retries are
    idempotent. ``merge`` reduces rows to one per ``key`` and must be associative and commutative, e.g. the latest
    version for an upsert or a sum for counts. Without a key the table is append-only.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str] = ()
    merge: MergeFunction | None = None

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge one batch's changes into the table."""
        version = f"{batch_id:010d}"
        if storage.is_complete(self.spark, f"{self.folder}/{version}"):
            return
        partitions, attempt_dir = (
            _read_manifest(self.spark, self.folder),
            f"{version}/rows-{uuid.uuid4().hex}",
        )
        if self.key:
            partitions = self._rewritten(
                storage.checkpoint(self.merge(changes_df)), partitions, attempt_dir
            )
        else:
            changes_df.write.parquet(f"{self.folder}/{attempt_dir}")
            partitions.append(RangePartition(version, attempt_dir, 0))
        manifest = json.dumps(
            [partition._asdict() for partition in partitions]
        ).encode()
        storage.write_bytes(
            self.spark, f"{self.folder}/{version}/{MANIFEST_FILE}", manifest
        )
        storage.write_bytes(self.spark, f"{self.folder}/{version}/_SUCCESS", b"")

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.spark.read.parquet(*get_current_paths(self.spark, self.folder))

    def joined_to(self, df: DataFrame) -> DataFrame:
        """Inner join the table with ``df`` on the key, reading only the partitions that cover the keys in ``df``."""
        partitions = _read_manifest(self.spark, self.folder)
        paths = [
            f"{self.folder}/{partitions[index].path}"
            for index in self._rows_by_part(df, partitions)
        ]
        return df.join(
            self.spark.read.parquet(*paths) if paths else self.read().limit(0),
            list(self.key),
        )

    def superseded(self) -> list[str]:
        """Return the paths of old versions that the current manifest no longer references, for retention cleanup."""
        referenced = {
            partition.path.split("/")[0]
            for partition in _read_manifest(self.spark, self.folder)
        }
        versions = filter(
            _VERSION_PATTERN.fullmatch, storage.list_names(self.spark, self.folder)
        )
        return [
            f"{self.folder}/{name}"
            for name in versions
            if name not in referenced and name < max(referenced, default="")
        ]

    def _sort_key(self, df: DataFrame) -> str:
        """Return a SQL expression that encodes the key as ASCII, preserving the order of integers and strings."""

        def encode_column(name: str) -> str:
            if isinstance(df.schema[name].dataType, IntegralType):
                return (
                    f"lpad(hex(bigint({sql.quote(name)}) ^ shiftleft(1L, 63)), 16, '0')"
                )
            return f"hex(string({sql.quote(name)}))"

        return f"concat_ws(',', {', '.join(map(encode_column, self.key))})"

    def _part_number(
        self, df: DataFrame, partitions: Sequence[RangePartition]
    ) -> Column:
        """Binary search for the index of the last partition whose lower bound is at or below each row's key."""
        lower_bounds = f"split({sql.literal(' '.join(partition.low for partition in partitions))}, ' ')"
        steps = sql.literal_array(
            [2**bit for bit in reversed(range(len(partitions).bit_length()))], "INT"
        )
        search_sql = f"aggregate({steps}, 0, (_at, _step) -> if(get({lower_bounds}, _at + _step) <= _key, _at + _step, _at))"
        return expr(f"transform(array({self._sort_key(df)}), _key -> {search_sql})[0]")

    def _rows_by_part(
        self, df: DataFrame, partitions: Sequence[RangePartition]
    ) -> dict[int, int]:
        return dict(df.groupBy(self._part_number(df, partitions)).count().collect())

    def _rewritten(
        self, changes_df: DataFrame, partitions: list[RangePartition], attempt_dir: str
    ) -> list[RangePartition]:
        """Merge the changes into the affected partitions, and return the table's full partition list."""
        change_counts = self._rows_by_part(changes_df, partitions)
        merged_df = changes_df
        if not change_counts:
            if not partitions:
                # An empty table still needs a file to record its schema.
                changes_df.write.parquet(f"{self.folder}/{attempt_dir}")
            return partitions or [RangePartition("", attempt_dir, 0)]
        if partitions:
            affected_paths = (
                f"{self.folder}/{partitions[index].path}" for index in change_counts
            )
            merged_df = self.merge(
                changes_df.unionByName(
                    self.spark.read.schema(changes_df.schema).parquet(*affected_paths)
                )
            )
        partitions = partitions or [RangePartition("", "", 0)]
        merged_df = merged_df.withColumn(
            _PARTITION_COLUMN, self._part_number(merged_df, partitions).cast("string")
        )
        stats = {
            str(index): (partitions[index].low, partitions[index].n_rows + n)
            for index, n in change_counts.items()
        }
        max_rows = int(self.spark.conf.get(PART_ROWS_SETTING, str(DEFAULT_PART_ROWS)))
        if any(n_rows > max_rows for _, n_rows in stats.values()):
            merged_df, stats = self._split(
                storage.checkpoint(merged_df), partitions, max_rows
            )
        merged_df.repartition(_PARTITION_COLUMN).write.parquet(
            f"{self.folder}/{attempt_dir}", partitionBy=_PARTITION_COLUMN
        )
        new_partitions = (
            RangePartition(low, f"{attempt_dir}/{_PARTITION_COLUMN}={name}", n_rows)
            for name, (low, n_rows) in stats.items()
        )
        return sorted(
            [
                *new_partitions,
                *(
                    partition
                    for index, partition in enumerate(partitions)
                    if index not in change_counts
                ),
            ]
        )

    def _split(
        self, df: DataFrame, partitions: Sequence[RangePartition], max_rows: int
    ) -> tuple[DataFrame, dict[str, tuple[str, int]]]:
        """Split oversized partitions by key range. Also return each partition's lower bound and exact row count."""
        row_counts = dict(df.groupBy(_PARTITION_COLUMN).count().collect())
        stats = {
            name: (partitions[int(name)].low, n_rows)
            for name, n_rows in row_counts.items()
            if n_rows <= max_rows
        }
        if len(stats) == len(row_counts):
            return df, stats
        within_limit = (
            f"array_contains({sql.literal_array(stats, 'STRING')}, {_PARTITION_COLUMN})"
        )
        sort_key = self._sort_key(df)
        n_ranges = math.ceil(
            2
            * sum(n_rows for n_rows in row_counts.values() if n_rows > max_rows)
            / max_rows
        )
        repartitioned_df = df.filter(f"NOT {within_limit}").repartitionByRange(
            n_ranges, expr(sort_key)
        )
        split_df = storage.checkpoint(
            repartitioned_df.withColumn(
                _PARTITION_COLUMN,
                concat_ws("_", _PARTITION_COLUMN, spark_partition_id()),
            )
        )
        parent_bounds = {name: partitions[int(name)].low for name in row_counts}
        for name, low, n_rows in (
            split_df.groupBy(_PARTITION_COLUMN)
            .agg(expr(f"min({sort_key})"), count("*"))
            .sort(2)
            .collect()
        ):
            stats[name] = parent_bounds.pop(name.split("_")[0], low), n_rows
        return df.filter(within_limit).union(split_df), stats
