"""Batch and streaming inference from a stored node table of any size.

A small enough node table is broadcast, which avoids a shuffle and supports streaming. Otherwise only the top levels of
the trees are broadcast. They route each distinct feature vector to the shards that hold its subtrees, payloads of
vectors are cogrouped with those shards, and the partial sums are aggregated per block. A task therefore holds one shard
at a time, and a vector is shuffled at most once per tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    expr,
    from_json,
    least,
    lit,
    to_json,
    zip_with,
)

from tabspark.functions import sql
from tabspark.functions.matrices import (
    distinct,
    split_by_size,
    run_starts,
    to_list_array,
)
from tabspark.ml.trees.nodes import (
    TRAVERSALS_PER_BATCH,
    LinkedNodes,
    NodeTable,
    init_root_traversals,
    iter_parts_by_tree,
    rows_per_part,
    to_feature_matrix,
)
from tabspark.ml.trees.parcels import (
    BLOCK_CELLS,
    RankEncodedMatrix,
    SubtreeRows,
    iter_row_blocks,
    pack,
    sealed,
    unpack,
    deserialize_payload,
)
from tabspark.ml.trees.pieces import TreeShard, from_chunks
from tabspark.ml.trees.twigs import (
    get_task_count,
    sum_subtree_gains,
    decode_subtree_nodes,
)
from tabspark.operators.columns import unique_column_name
from tabspark.operators.joins import lookup_join, salted_lookup_join
from tabspark.session import ship_package
from tabspark.storage import checkpoint, checkpoint_with_ids

# A shard gets one replica per this many cells (rows x features) routed to it. A task unpacks only a few at a time.
CELLS_PER_SCORING_BATCH = 2**26


@dataclass(frozen=True)
class ForestView:
    """A contiguous range of the stored trees, pruned by maximum depth and minimum split size."""

    first_tree: int
    n_trees: int
    max_depth: int
    min_split: float

    def sums(
        self,
        nodes: LinkedNodes,
        points: np.ndarray,
        row_idx: np.ndarray,
        start_nodes: np.ndarray,
    ) -> np.ndarray:
        """Sum the leaf values reached by each point's traversals. Pruned start nodes contribute nothing."""
        tree_idx = nodes["tree"][start_nodes] - self.first_tree
        is_reachable = (nodes["depth"][start_nodes] <= self.max_depth) & (
            nodes["parent_rows"][start_nodes] >= self.min_split
        )
        active = np.flatnonzero(
            (tree_idx >= 0) & (tree_idx < self.n_trees) & is_reachable
        )
        if not len(active):
            return np.zeros(len(points))
        is_split = (
            nodes.is_split
            & (nodes["depth"] < self.max_depth)
            & (nodes["n_rows"] >= self.min_split)
        )
        return np.bincount(
            row_idx[active],
            nodes["value"][
                nodes.walk(points, row_idx[active], start_nodes[active], is_split)
            ],
            len(points),
        )


@dataclass(frozen=True)
class StoredTrees:
    """Trees over ``width`` features, stored as ``top`` nodes (down to the subtree roots) and shard ``chunks``."""

    top: DataFrame
    chunks: DataFrame
    n_nodes: int
    n_pieces: int
    width: int

    @property
    def nodes(self) -> DataFrame:
        """The full node table, with one row per node."""
        return (
            self.top.filter("piece IS NULL").union(decode_subtree_nodes(self._by_piece))
            if self.n_pieces
            else self.top
        )

    @property
    def gains(self) -> DataFrame:
        """The total ``gain`` per ``tree`` and ``feature``, omitting pairs with no gain."""
        gains = self.top.filter("piece IS NULL").select("tree", "feature", "gain")
        if self.n_pieces:
            gains = gains.union(sum_subtree_gains(self._by_piece))
        return (
            gains.filter("gain > 0")
            .groupBy("tree", "feature")
            .agg(F.sum("gain").alias("gain"))
        )

    @property
    def _by_piece(self) -> DataFrame:
        return self.chunks.repartitionById(
            get_task_count(self.chunks, self.n_pieces), "piece"
        )

    @property
    def fits_a_broadcast(self) -> bool:
        return self.n_nodes <= rows_per_part(_select_traversal_columns(self.top))

    def with_means(
        self,
        df: DataFrame,
        features: Column,
        views: Sequence[ForestView],
        output_col: str,
    ) -> DataFrame:
        """Add an array column with each view's mean prediction. Streaming requires trees small enough to broadcast."""
        if self.fits_a_broadcast:
            return df.withColumn(output_col, self._means_in_place(features, views))
        if df.isStreaming:
            raise ValueError(
                f"{self.n_nodes} nodes are too many to send to a stream: score it with foreachBatch"
            )
        # A vector's JSON is a lossless key, and is much faster to group and join on than an array of doubles.
        join_key = unique_column_name(df, "point")
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        keyed_df = checkpoint(df.withColumn(join_key, to_json(features)))
        n_tasks = n_cores * max(
            1,
            math.ceil(
                keyed_df.count() * self.width / (n_cores * CELLS_PER_SCORING_BATCH)
            ),
        )
        distinct_keys = (
            keyed_df.select(join_key)
            .distinct()
            .repartition(n_tasks, join_key)
            .sortWithinPartitions(join_key)
        )
        points = checkpoint_with_ids(
            distinct_keys.withColumn("point", from_json(join_key, "array<double>")),
            "id",
        )
        means = points.select("id", join_key).join(
            self.means(points, views, points.count()), "id"
        )
        return salted_lookup_join(
            keyed_df, means.select(join_key, col("means").alias(output_col)), [join_key]
        ).drop(join_key)

    def means(
        self, points: DataFrame, views: Sequence[ForestView], n_points: int
    ) -> DataFrame:
        """Return ``id`` and ``means`` for up to ``n_points`` materialized rows of a unique ``id`` and a ``point``."""
        if self.fits_a_broadcast:
            return points.select(
                "id", self._means_in_place(col("point"), views).alias("means")
            )
        ship_package(points.sparkSession)
        # Within the top levels, treat each subtree root as a leaf with value zero.
        top_nodes = self.top.selectExpr(
            "* EXCEPT (feature, value, gain)",
            "if(piece IS NULL, feature, NULL) AS feature",
            "if(piece IS NULL, value, 0) AS value",
        )
        parts = [
            points.sparkSession.sparkContext.broadcast(NodeTable(part))
            for part in iter_parts_by_tree(top_nodes)
        ]
        partial_sums = [
            points.select(
                "id", _sum_leaves_from_roots(part, "point", self.width, views)
            )
            for part in parts
        ]
        if self.n_pieces:
            partial_sums.append(self._sums_in_pieces(points, parts, views, n_points))
        # Sum in sorted order so that identical rows get bit-identical floating-point results.
        total_sql = f"""aggregate(sort_array(collect_list(sums)), array_repeat(0D, {len(views)}),
            (so_far, more) -> zip_with(so_far, more, (a, b) -> a + b))"""
        by_id = reduce(DataFrame.union, partial_sums).toDF("id", "sums").groupBy("id")
        return by_id.agg(_average_over_trees(expr(total_sql), views).alias("means"))

    def _means_in_place(self, features: Column, views: Sequence[ForestView]) -> Column:
        spark = self.nodes.sparkSession
        ship_package(spark)
        broadcast_nodes = spark.sparkContext.broadcast(
            NodeTable(_select_traversal_columns(self.nodes).toArrow())
        )
        return _average_over_trees(
            _sum_leaves_from_roots(broadcast_nodes, features, self.width, views), views
        )

    def _sums_in_pieces(
        self,
        points: DataFrame,
        parts: Sequence[Broadcast],
        views: Sequence[ForestView],
        n_points: int,
    ) -> DataFrame:
        width, n_groups, chunks_df = self.width, self.n_pieces, self.chunks
        payload_dfs = (
            _build_shard_payloads(points, part, width).withColumn("part", lit(i))
            for i, part in enumerate(parts)
        )
        payloads_df = reduce(DataFrame.union, payload_dfs)
        if n_points * width > CELLS_PER_SCORING_BATCH:
            counts = reduce(
                DataFrame.union,
                (_count_traversals_by_shard(points, part, width) for part in parts),
            )
            n_routed_rows = least(F.sum("n_walks"), lit(n_points))
            replica_counts = checkpoint(
                counts.groupBy("piece").agg(
                    ceil(n_routed_rows * width / CELLS_PER_SCORING_BATCH).alias(
                        "shares"
                    )
                )
            )
            n_groups = replica_counts.agg(F.sum("shares")).first()[0] or 1
            payloads_df = lookup_join(
                payloads_df, replica_counts, ["piece"]
            ).withColumn("share", expr("pmod(xxhash64(block), shares)"))
            chunks_df = lookup_join(chunks_df, replica_counts, ["piece"]).withColumn(
                "share", expr("explode(sequence(0L, shares - 1))")
            )
        group_key = expr(
            f"piece + share * {self.n_pieces}"
            if "share" in chunks_df.columns
            else "piece"
        ).cast("long")
        payloads_df, chunks_df = (
            side.withColumn("tile", group_key).drop("share", "shares")
            for side in (payloads_df, chunks_df)
        )

        def score_shard(payloads: pa.Table, shard_chunks: pa.Table) -> pa.Table:
            shard = from_chunks(shard_chunks) if len(payloads) else None
            sums = []
            for batch_slice in split_by_size(
                payloads["n_rows"].to_numpy() * width, BLOCK_CELLS
            ):
                sums += map(
                    sealed,
                    _sum_leaves_by_payload(
                        shard, views, list(map(unpack, payloads["parcel"][batch_slice]))
                    ),
                )
            return payloads.select(["part", "block", "piece", "ids"]).append_column(
                "sums", pa.array(sums, pa.binary())
            )

        n_tasks = get_task_count(payloads_df, n_groups)
        grouped_payloads, grouped_chunks = (
            side.repartition(n_tasks, "tile").groupBy("tile")
            for side in (payloads_df, chunks_df)
        )
        schema = "part int, block long, piece long, ids binary, sums binary"
        shard_sums = (
            grouped_payloads.cogroup(grouped_chunks)
            .applyInArrow(score_shard, schema)
            .repartition(n_tasks, "part", "block")
        )
        return shard_sums.groupBy("part", "block").applyInArrow(
            _merge_block_sums, "id long, sums array<double>"
        )


def _select_traversal_columns(nodes: DataFrame) -> DataFrame:
    return nodes.drop("gain", "piece", "entry")


def _sum_leaf_values(
    nodes: LinkedNodes,
    views: Sequence[ForestView],
    points: np.ndarray,
    row_idx: np.ndarray,
    start_nodes: np.ndarray,
) -> np.ndarray:
    """Sum leaf values per point and view. In a hyperparameter search, most views have no tree in a given shard."""
    sums = np.zeros((len(points), len(views)))
    trees = distinct(nodes["tree"][start_nodes[run_starts(start_nodes)]])
    for view_sums, view in zip(sums.T, views):
        if (
            (trees >= view.first_tree) & (trees < view.first_tree + view.n_trees)
        ).any():
            view_sums[:] = view.sums(nodes, points, row_idx, start_nodes)
    return sums


def _sum_leaves_by_payload(
    shard: TreeShard,
    views: Sequence[ForestView],
    payloads: Sequence[dict[str, np.ndarray]],
) -> list[np.ndarray]:
    """For each payload, sum the shard's leaf values per row and view."""
    points = [payload["points"][:].T for payload in payloads]
    row_offsets = np.cumsum([0, *map(len, points[:-1])])
    row_idx = np.concatenate(
        [offset + payload["row"] for offset, payload in zip(row_offsets, payloads)]
    )
    roots = shard.firsts[np.argsort(shard["entry"][shard.firsts])]
    start_nodes = roots[
        shard["entry"][roots].searchsorted(
            np.concatenate([payload["entry"] for payload in payloads])
        )
    ]
    return np.split(
        _sum_leaf_values(shard, views, np.concatenate(points), row_idx, start_nodes),
        row_offsets[1:],
    )


def _merge_block_sums(answers: pa.Table) -> pa.Table:
    """Add up the partial sums in shard order, so that the summation order is the same in every block."""
    answers = answers.sort_by("piece")
    ids_by_shard = [np.cumsum(deserialize_payload(deltas)) for deltas in answers["ids"]]
    ids = distinct(np.concatenate(ids_by_shard))
    totals = np.zeros((len(ids), deserialize_payload(answers["sums"][0]).shape[1]))
    for row_ids, sums in zip(ids_by_shard, answers["sums"]):
        totals[ids.searchsorted(row_ids)] += deserialize_payload(sums)
    return pa.table({"id": ids, "sums": to_list_array(totals)})


def _average_over_trees(sums: Column, views: Sequence[ForestView]) -> Column:
    n_trees = expr(sql.literal_array([view.n_trees for view in views], "DOUBLE"))
    return zip_with(sums, n_trees, lambda total, count: total / count)


def _sum_leaves_from_roots(
    broadcast_nodes: Broadcast,
    features: Column | str,
    width: int,
    views: Sequence[ForestView],
) -> Column:
    def traverse_trees(feature_arrays: pa.Array) -> pa.Array:
        nodes = broadcast_nodes.value
        points = to_feature_matrix(feature_arrays, width)
        roots = np.flatnonzero(nodes["depth"] == 0)
        batches = np.split(
            points,
            range(0, len(points), max(1, TRAVERSALS_PER_BATCH // len(roots)))[1:],
        )
        sums = [
            _sum_leaf_values(
                nodes, views, batch, *init_root_traversals(len(batch), roots)
            )
            for batch in batches
        ]
        return to_list_array(np.concatenate(sums))

    return arrow_udf(traverse_trees, "array<double>")(features)


def _route_to_subtrees(
    top_nodes: NodeTable, points: np.ndarray
) -> Iterator[SubtreeRows]:
    for root, row_idx in top_nodes.arrivals(
        np.ascontiguousarray(points.T), top_nodes["piece"] >= 0
    ):
        yield SubtreeRows(
            int(top_nodes["piece"][root]), top_nodes["entry"][root], row_idx
        )


def _count_traversals_by_shard(
    points: DataFrame, broadcast_nodes: Broadcast, width: int
) -> DataFrame:
    """Count, per task, the traversals (``n_walks``) that the broadcast top nodes route to each shard (``piece``)."""

    def count_traversals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(broadcast_nodes.value["piece"].max() + 1, np.int64)
        for block in iter_row_blocks(batches, width, n_trees=1):
            for subtree_rows in _route_to_subtrees(
                broadcast_nodes.value, to_feature_matrix(block["point"], width)
            ):
                counts[subtree_rows.piece] += len(subtree_rows.row)
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "n_walks": counts[counts > 0]}
        )

    return points.select("point").mapInArrow(
        count_traversals, "piece long, n_walks long"
    )


def _build_shard_payloads(
    points: DataFrame, broadcast_nodes: Broadcast, width: int
) -> DataFrame:
    """Build a payload (``parcel``) per row ``block`` and target shard (``piece``). A block's key is its first id."""

    def pack_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_nodes = broadcast_nodes.value
        for block in iter_row_blocks(batches, width, len(top_nodes.roots_above())):
            ids = block["id"].to_numpy()
            matrix = to_feature_matrix(block["point"], width)
            for shard_id, row_idx, payload in pack(
                RankEncodedMatrix.of(matrix), _route_to_subtrees(top_nodes, matrix)
            ):
                header = {
                    "block": [int(ids[0])],
                    "piece": [shard_id],
                    "ids": [sealed(np.diff(ids[row_idx], prepend=0))],
                }
                yield pa.record_batch(
                    header | {"n_rows": [len(row_idx)], "parcel": [payload]}
                )

    schema = "block long, piece long, ids binary, n_rows long, parcel binary"
    return points.select("id", "point").mapInArrow(pack_payloads, schema)
