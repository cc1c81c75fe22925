"""Growing the small subtrees below the top levels of each tree with a single shuffle (Panda et al. 2009).

Aggregating a small node's statistics across the cluster would shuffle more data than its rows contain, and would do so
at every level. Its rows are instead grouped into one task, which applies the same split rules as the top levels and
returns the serialized subtree (see ``pieces``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tabspark.functions.matrices import split_by_size, run_starts
from tabspark.ml.trees.crown import TrainingData
from tabspark.ml.trees.members import (
    ENTRIES_PER_BATCH,
    NodeSamples,
    RowBlock,
    node_seeds,
)
from tabspark.ml.trees.nodes import NODE_MODULUS, NODE_SCHEMA, NodeTable
from tabspark.ml.trees.packed import SplitSearch, PackedRows, SplitConstraints
from tabspark.ml.trees.parcels import TRAVERSALS_PER_BLOCK, SubtreeRows, pack, unpack
from tabspark.ml.trees.pieces import (
    CHUNK_SCHEMA,
    compact_nodes,
    from_chunks,
    to_chunks,
    strip_split_statistics,
)
from tabspark.session import ship_package

# Maximum number of shards that one task processes sequentially.
SHARDS_PER_TASK = 16

# Nodes are split in batches, limited by sample count and by cell count (samples x features).
_MAX_BATCH_ROWS = 2**16
_MAX_BATCH_CELLS = 2**23

# Each row is a node or a chunk. On a shard's first chunk, ``n_packed`` counts its nodes that have no row of their own.
_GROWN_SHARD_SCHEMA = pa.unify_schemas(
    [NODE_SCHEMA, CHUNK_SCHEMA, pa.schema({"n_packed": pa.int64()})]
)


def rows_per_batch(width: int) -> int:
    """Return the sample limit for a batch of nodes. A node above the limit is split almost on its own."""
    return max(1, min(_MAX_BATCH_ROWS, _MAX_BATCH_CELLS // width))


def assign_shards(
    top_nodes: pa.Table, rows_per_shard: int, first_shard_id: int
) -> pa.Array:
    """Return a shard id for each open node in ``top_nodes``, and null for the other nodes.

    A shard only holds subtrees on the same side of a split on the same feature. These have many rows in common, which
    are shuffled once for the whole shard, and rows beyond the outermost threshold belong to none of them.
    """
    roots = np.flatnonzero(top_nodes["is_open"])
    roots = roots[
        np.lexsort(
            [top_nodes[name].to_numpy()[roots] for name in ("node", "tree", "side")]
        )
    ]
    sides, sizes = (top_nodes[name].to_numpy()[roots] for name in ("side", "size"))
    is_shard_start = np.zeros(len(roots), bool)
    is_shard_start[run_starts(sides)] = is_shard_start[
        run_starts((np.cumsum(sizes) - sizes) // rows_per_shard)
    ] = True
    shard_ids = np.full(len(top_nodes), -1, np.int32)
    shard_ids[roots] = first_shard_id + np.cumsum(is_shard_start) - 1
    return pa.array(shard_ids, mask=shard_ids < 0)


def get_task_count(df: DataFrame, n_shards: int) -> int:
    """Return the task count: a multiple of the core count to avoid stragglers, capped at ``n_shards``."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(n_shards, n_cores * math.ceil(n_shards / (n_cores * SHARDS_PER_TASK)))


def grow_subtrees(
    training_data: TrainingData,
    broadcast_nodes: Broadcast,
    n_shards: int,
    random_splits: bool,
    keep_statistics: bool,
) -> DataFrame:
    """Grow the subtrees below the broadcast top nodes and return their roots and chunks. Open nodes need a shard id."""

    def pack_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in RowBlock.read(batches):
            sort_keys = (block.draws >> 32).astype(np.int32)
            for subtree_rows in _route_to_subtrees(broadcast_nodes.value, block):
                for shard_id, _, payload in pack(
                    block.points, subtree_rows, label=block.labels, turn=sort_keys
                ):
                    yield pa.record_batch(
                        {"piece": pa.array([shard_id], pa.int32()), "parcel": [payload]}
                    )

    def grow_shard(payloads: pa.Table) -> pa.Table:
        levels = _grow_levels(
            broadcast_nodes.value, *_unpack_payloads(payloads["parcel"]), random_splits
        )
        return _serialize_shard(payloads["piece"][0].as_py(), levels, keep_statistics)

    payloads_df = training_data.blocks.mapInArrow(
        pack_payloads, "piece int, parcel binary"
    )
    by_shard = payloads_df.repartitionById(
        get_task_count(payloads_df, n_shards), "piece"
    )
    return by_shard.groupBy("piece").applyInArrow(
        grow_shard, from_arrow_schema(_GROWN_SHARD_SCHEMA)
    )


def decode_subtree_nodes(chunks: DataFrame) -> DataFrame:
    """Decode shard chunks into rows of the node table."""

    def decode_shard(shard_chunks: pa.Table) -> pa.Table:
        columns = from_chunks(shard_chunks).completed()
        return pa.table(
            _to_node_batch(
                columns
                | {
                    "piece": np.full(
                        len(columns["tree"]), shard_chunks["piece"][0].as_py()
                    )
                }
            )
        )

    ship_package(chunks.sparkSession)
    return chunks.groupBy("piece").applyInArrow(
        decode_shard, from_arrow_schema(NODE_SCHEMA)
    )


def sum_subtree_gains(chunks: DataFrame) -> DataFrame:
    """Sum each shard's ``gain`` by ``tree`` and ``feature``."""

    def sum_shard_gains(shard_chunks: pa.Table) -> pa.Table:
        columns = from_chunks(shard_chunks).completed()
        splits = pa.table(
            {name: columns[name] for name in ("tree", "feature", "gain")}
        ).filter(columns["gain"] > 0)
        totals = splits.group_by(["tree", "feature"], use_threads=False).aggregate(
            [("gain", "sum")]
        )
        return totals.rename_columns({"gain_sum": "gain"})

    ship_package(chunks.sparkSession)
    return chunks.groupBy("piece").applyInArrow(
        sum_shard_gains, "tree int, feature int, gain double"
    )


def _serialize_shard(
    shard_id: int, levels: Iterable[dict[str, np.ndarray]], keep_statistics: bool
) -> pa.Table:
    """Serialize a grown shard into chunk rows. Subtree roots also get their own rows, for the table of top nodes."""
    root_batches = []

    def record_roots(level: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        if len(roots := np.flatnonzero(level["entry"] >= 0)):
            root_batches.append(
                _to_node_batch({name: column[roots] for name, column in level.items()})
            )
        return level

    columns = compact_nodes(map(record_roots, levels))
    root_nodes = pa.Table.from_batches(root_batches)
    chunks = to_chunks(
        shard_id, columns if keep_statistics else strip_split_statistics(columns)
    )
    n_packed = (np.arange(len(chunks)) == 0) * (len(columns["link"]) - len(root_nodes))
    tables = [
        _GROWN_SHARD_SCHEMA.empty_table(),
        root_nodes,
        chunks.append_column("n_packed", [n_packed]),
    ]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _route_to_subtrees(
    top_nodes: NodeTable, block: RowBlock
) -> Iterator[list[SubtreeRows]]:
    """Route a block's rows to subtrees in batches of trees, so that more trees give more payloads, not smaller ones."""
    subtree_rows, n_traversals = [], 0
    for roots, samples in block.place(
        top_nodes, top_nodes["is_open"], ENTRIES_PER_BATCH
    ):
        for root, start, end in zip(roots, samples.starts, np.cumsum(samples.sizes)):
            subtree_rows.append(
                SubtreeRows(
                    top_nodes["piece"][root],
                    root,
                    samples.row[start:end],
                    samples.weight[start:end],
                )
            )
        if (n_traversals := n_traversals + len(samples.row)) >= TRAVERSALS_PER_BLOCK:
            yield subtree_rows
            subtree_rows, n_traversals = [], 0
    yield subtree_rows


def _unpack_payloads(serialized: pa.ChunkedArray) -> tuple[np.ndarray, NodeSamples]:
    """Return a shard's subtree roots and their samples, ordered by random draw regardless of the source payload."""
    payloads = list(map(unpack, serialized))
    labels, sort_keys, root_idx, weight = (
        np.concatenate([payload[name] for payload in payloads])
        for name in ("label", "turn", "entry", "weight")
    )
    rows = PackedRows.of([payload["points"] for payload in payloads], labels)
    row_offsets = np.cumsum([0, *(len(payload["label"]) for payload in payloads)])
    row_idx = np.concatenate(
        [offset + payload["row"] for payload, offset in zip(payloads, row_offsets)]
    )
    order = np.argsort((root_idx << 32) + sort_keys[row_idx], kind="stable")
    return NodeSamples.gather(rows, row_idx[order], root_idx[order], weight[order])


def _to_node_batch(level: dict[str, np.ndarray]) -> pa.RecordBatch:
    null_masks = dict.fromkeys(
        ("feature", "threshold", "gain"), level["feature"] < 0
    ) | {"entry": level["entry"] < 0}
    return pa.record_batch(
        [pa.array(level[f.name], f.type, null_masks.get(f.name)) for f in NODE_SCHEMA],
        schema=NODE_SCHEMA,
    )


class _PendingNodeQueue:
    """Batches of nodes waiting to be split, each a tuple of their samples followed by per-node columns.

    Batches shrink as a tree gets deeper, and a level with few rows costs almost as much as one with thousands. Small
    batches are therefore buffered and coalesced.
    """

    def __init__(self, batch_size: int) -> None:
        self.at_once = batch_size
        self.large = []
        self.small = []
        self.n_small = 0

    def add(self, samples: NodeSamples, *columns: np.ndarray) -> None:
        """Enqueue nodes in batches. A large batch keeps its parents' rows in memory, so the largest is dequeued last."""
        for node_slice in sorted(
            split_by_size(samples.sizes, self.at_once),
            key=lambda s: -samples.sizes[s].sum(),
        ):
            batch = samples.of_nodes(node_slice)
            batch_columns = [column[node_slice] for column in columns]
            if 4 * len(batch.row) < self.at_once and (self.large or self.small):
                self.small.append(
                    (
                        batch.rows.take(batch.row),
                        batch.weight.copy(),
                        batch.sizes,
                        *batch_columns,
                    )
                )
                self.n_small += len(batch.row)
            else:
                self.large.append((batch, *batch_columns))

    def __iter__(self) -> Iterator[tuple]:
        while self.large or self.small:
            if self.large and self.n_small < self.at_once:
                yield self.large.pop()
                continue
            tables, *other_fields = zip(*self.small)
            weight, sizes, *columns = map(np.concatenate, other_fields)
            words = np.hstack([table.words for table in tables])
            labels = np.hstack([table.labels for table in tables])
            self.small, self.n_small, rows = (
                [],
                0,
                replace(tables[0], words=words, labels=labels),
            )
            yield NodeSamples(rows, np.arange(len(weight)), weight, sizes), *columns


def _grow_levels(
    top_nodes: NodeTable,
    root_idx: np.ndarray,
    samples: NodeSamples,
    random_splits: bool,
) -> Iterator[dict[str, np.ndarray]]:
    """Grow the subtrees rooted at ``root_idx`` in ``top_nodes``, yielding node table columns one batch at a time."""
    pending = _PendingNodeQueue(rows_per_batch(len(samples.rows.mask)))
    n_splits = 0
    root_columns = (
        top_nodes[name][root_idx] for name in ("node", "depth", "parent_rows")
    )
    pending.add(samples, root_idx, *root_columns, np.full(len(root_idx), -1))
    for samples, root_idx, node_id, depth, parent_rows, link in pending:
        n_rows, label_sum, label_min, label_max = samples.label_summary().values()
        value = np.clip(label_sum / n_rows, label_min, label_max)
        label_range = label_max - label_min
        level = {
            "tree": top_nodes["tree"][root_idx],
            "node": node_id,
            "depth": depth,
            "parent_rows": parent_rows,
            "n_rows": n_rows,
            "value": value,
            "feature": np.full(len(root_idx), -1),
            "threshold": np.zeros(len(root_idx)),
            "gain": np.zeros(len(root_idx)),
            "piece": top_nodes["piece"][root_idx],
            "entry": np.where(link < 0, root_idx, -1),
            "link": link,
        }
        can_split = (
            (label_range > 0)
            & (n_rows >= top_nodes["min_split"][root_idx])
            & (depth < top_nodes["max_depth"][root_idx])
        )
        if len(candidates := np.flatnonzero(can_split)):
            sample_idx = samples.places(candidates)
            roots = root_idx[candidates]
            rows = samples.rows.take(samples.row[sample_idx])
            seeds = node_seeds(top_nodes["seed"][roots], node_id[candidates])
            search = SplitSearch(
                NodeSamples(
                    rows,
                    np.arange(len(rows.labels)),
                    samples.weight[sample_idx],
                    samples.sizes[candidates],
                ),
                SplitConstraints(
                    n_rows[candidates],
                    value[candidates],
                    label_range[candidates],
                    top_nodes["min_leaf"][roots],
                    top_nodes["n_drawn"][roots],
                    seeds,
                ),
                random_splits,
            )
            best_splits, thresholds = search.chosen()
            split_nodes = candidates[best_splits.node]
            level["feature"][split_nodes], level["threshold"][split_nodes] = (
                best_splits.feature,
                thresholds,
            )
            level["gain"][split_nodes] = (
                best_splits.gain * label_range[split_nodes] ** 2
            )

            samples = search.children(best_splits)
            parent = np.tile(split_nodes, 2)
            side = np.repeat([0, 1], len(split_nodes))
            node_id = (2 * node_id[parent] + side) % NODE_MODULUS
            link = (
                2
                * np.tile(
                    np.arange(n_splits, n_splits := n_splits + len(split_nodes)), 2
                )
                + side
            )
            pending.add(
                samples,
                root_idx[parent],
                node_id,
                depth[parent] + 1,
                n_rows[parent],
                link,
            )
        yield level
