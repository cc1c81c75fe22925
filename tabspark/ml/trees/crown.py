"""Distributed split finding for nodes that are too large for one task, one level at a time across all trees.

Training rows are never shuffled. Each scan routes them through the upper tree levels built so far (``crown``) and
computes partial aggregates per node. Spark then merges the aggregates, compares the splits and stores the new level.

A branch-and-bound search finds the exact best split without enumerating a large node's values. Each feature's range is
divided into bins. Per-bin sums give the gain at every bin edge and an upper bound for any split inside a bin. Only bins
whose upper bound reaches the best edge's gain are subdivided, until none remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabspark.functions.matrices import split_by_size, concat_ranges, run_starts
from tabspark.ml.trees.members import (
    ENTRIES_PER_BATCH,
    TIE_TOLERANCE,
    NodeSamples,
    RowBlock,
    random_split_fractions,
    feature_priorities,
    node_seeds,
)
from tabspark.ml.trees.nodes import (
    NODE_MODULUS,
    NodeTable,
    iter_parts_by_tree,
    to_feature_matrix,
)
from tabspark.ml.trees.parcels import RankEncodedMatrix, iter_row_blocks, sealed
from tabspark.session import ship_package
from tabspark.storage import checkpoint, pin_columnar

# A range is divided into N_BINS equal-width bins, or into its distinct values once it has at most SMALL_BIN_ROWS rows.
N_BINS = 256
SMALL_BIN_ROWS = 2048

# Number of node samples that a task aggregates per batch.
_SCAN_ROWS = 2**17

_NODE_KEYS = ["tree", "node"]
_NODE_WINDOW = "OVER (PARTITION BY tree, node)"
_SUM_COLUMNS = ("size", "weight", "total")

# Residuals sum to zero, so the gain can be computed from the left child's sums alone.
_GAIN_SQL = """if(
    threshold IS NOT NULL AND least(left_weight, n_rows - left_weight) >= min_leaf,
    left_total * left_total * n_rows / (left_weight * (n_rows - left_weight)), NULL)"""

_Columns = dict[str, np.ndarray]
_Aggregator = Callable[[NodeTable, np.ndarray, NodeSamples, _Columns], _Columns]


@dataclass(frozen=True)
class TrainingData:
    """Checkpointed ``blocks`` for ``RowBlock.read``, holding at most ``n_rows`` rows in total with ``width`` features.

    Every level scans the blocks several times, so they are rank-encoded and compressed once to avoid repeated
    row-by-row conversion.
    """

    blocks: DataFrame
    n_rows: int
    width: int
    mean_label: float

    @classmethod
    def of(
        cls, df: DataFrame, n_rows: int, width: int, mean_label: float
    ) -> TrainingData:
        """Encode and checkpoint rows of ``point``, ``label``, ``weight`` and ``draw``, preserving their partitioning."""

        def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_row_blocks(batches, width, n_trees=1):
                features = RankEncodedMatrix.of(
                    to_feature_matrix(block["point"], width)
                )
                scalar_columns = [
                    np.asarray(block[name]) for name in ("label", "weight", "draw")
                ]
                yield pa.record_batch(
                    {"points": [sealed(features)], "amounts": [sealed(scalar_columns)]}
                )

        ship_package(df.sparkSession)
        return cls(
            checkpoint(df.mapInArrow(to_blocks, "points binary, amounts binary")),
            n_rows,
            width,
            mean_label,
        )


class TreeGroup(NamedTuple):
    """The broadcast upper levels of a contiguous range of trees."""

    nodes: Broadcast
    first_tree: int
    last_tree: int


def grow_level(
    examples: TrainingData,
    crown: DataFrame,
    parts: Sequence[TreeGroup],
    random_splits: bool,
    max_task_rows: int,
) -> DataFrame:
    """Split each ``is_large`` node or make it a leaf. Open children with over ``max_task_rows`` rows are marked large."""
    node_stats = _compute_node_stats(examples, crown.filter("is_large"), parts)
    sampled_features = node_stats.filter("is_drawn").selectExpr(
        *_NODE_KEYS,
        "feature",
        "low",
        "high",
        "fraction",
        "size",
        "n_rows",
        "value",
        "spread",
        "min_leaf",
    )
    splits = (_find_random_splits if random_splits else _find_best_splits)(
        examples, parts, sampled_features
    )
    tie_break_sql = "min(struct(feature, threshold, gain, left_size, left_weight, left_total)) AS cut"
    best_splits = (
        splits.groupBy(*_NODE_KEYS)
        .agg(expr(tie_break_sql))
        .selectExpr(*_NODE_KEYS, "cut.*")
        .hint("merge")
    )
    resolved_nodes = (
        node_stats.filter("coalesce(feature, 0) = 0")
        .drop("feature")
        .join(best_splits, _NODE_KEYS, "left")
    )
    return pin_columnar(
        crown.filter("NOT is_large").union(
            _add_child_nodes(resolved_nodes, crown.columns, max_task_rows)
        )
    )


def _add_child_nodes(
    resolved_nodes: DataFrame, columns: Sequence[str], max_task_rows: int
) -> DataFrame:
    n_rows = "if(child = 0, left_weight, n_rows - left_weight)"
    size = "if(child = 0, left_size, size - left_size)"
    parent_exprs = {
        "gain": "gain * spread * spread",
        "is_open": "false",
        "is_large": "false",
    }
    child_exprs = dict.fromkeys(("feature", "threshold", "gain"), "NULL") | {
        "node": f"(2 * node + child) % {NODE_MODULUS}",
        "depth": "depth + 1",
        "parent_rows": "n_rows",
        "n_rows": n_rows,
        "value": f"value + spread * if(child = 0, left_total, -left_total) / {n_rows}",
        "size": size,
        "side": "2 * feature + child",
        "is_open": "depth + 1 < max_depth",
        "is_large": f"depth + 1 < max_depth AND {size} > {max_task_rows}",
    }
    exploded = resolved_nodes.selectExpr(
        "*", "explode(if(feature IS NULL, array(-1), array(-1, 0, 1))) AS child"
    )
    return exploded.selectExpr(
        *(
            f"if(child < 0, {parent_exprs.get(c, c)}, {child_exprs.get(c, c)}) AS {c}"
            for c in columns
        )
    )


def _compute_node_stats(
    examples: TrainingData, large_nodes: DataFrame, parts: Sequence[TreeGroup]
) -> DataFrame:
    """Return one row per large node and feature: its range, whether it is sampled (``is_drawn``) and the node's sums.

    A tree with an empty sample gets a single row and keeps the global label mean.
    """
    schema = (
        "tree int, node long, size long, n_rows double, label_sum double, lowest double, highest double, "
        "feature int, turn long, fraction double, low double, high double"
    )
    partials = reduce(
        DataFrame.union,
        (
            _aggregate_node_samples(examples, part, None, _partial_node_stats, schema)
            for part in parts
        ),
    )
    merged = _merge_partial_aggregates(
        partials.repartition(*_NODE_KEYS), [*_NODE_KEYS, "feature", "turn", "fraction"]
    )
    node_attributes = large_nodes.drop("size", "n_rows", "feature", "threshold", "gain")
    can_split = (
        "low < high AND lowest < highest AND n_rows >= min_split AND depth < max_depth"
    )
    node_stats = node_attributes.join(
        merged.hint("merge"), _NODE_KEYS, "left"
    ).selectExpr(
        "* EXCEPT (n_rows, value)",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(greatest(lowest, least(highest, label_sum / n_rows)), value) AS value",
        "highest - lowest AS spread",
        f"{can_split} AND turn = min(if(low < high, turn, NULL)) {_NODE_WINDOW} AS is_drawn",
    )
    return checkpoint(node_stats)


def _merge_partial_aggregates(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge per-task aggregates, taking the min or max of range bounds and the sum of all other columns."""
    agg_fns = {"low": "min", "lowest": "min", "high": "max", "highest": "max"}
    return partials.groupBy(*by).agg(
        *(
            expr(f"{agg_fns.get(c, 'sum')}({c}) AS {c}")
            for c in partials.columns
            if c not in by
        )
    )


def _partial_node_stats(
    crown: NodeTable, at: np.ndarray, members: NodeSamples, _: _Columns
) -> _Columns:
    features, (low, high) = np.arange(
        members.rows.points.shape[0], dtype=np.int32
    ), _ranges(members)
    seeds = node_seeds(crown["seed"][at], crown["node"][at])
    node_columns = {
        "tree": crown["tree"][at],
        "node": crown["node"][at],
        "size": members.sizes,
    } | members.label_summary()
    return {
        name: np.repeat(values, len(features)) for name, values in node_columns.items()
    } | {
        "feature": np.tile(features, len(at)),
        "turn": feature_priorities(seeds, crown["n_drawn"][at], len(features)).ravel(),
        "fraction": random_split_fractions(seeds[:, None], features).ravel(),
        "low": low.ravel(),
        "high": high.ravel(),
    }


def _ranges(members: NodeSamples) -> np.ndarray:
    """Return the minimum and maximum value per node and feature."""
    points = members.rows.points
    rank_bounds = np.zeros((2, len(members.sizes), points.shape[0]), np.intp)
    if (members.sizes == points.shape[1]).all():
        rank_bounds[1] = np.diff(points.bounds) - 1
    else:
        for features, bitmasks in members.rows.flags:
            sample_bits = bitmasks.take(members.row)
            all_any_bits = np.array(
                [
                    members.per_node(ufunc, sample_bits)
                    for ufunc in (np.bitwise_and, np.bitwise_or)
                ]
            )
            rank_bounds[:, :, features] = (
                all_any_bits[:, :, None] >> np.arange(len(features)) & 1
            )
        for feature in np.flatnonzero(np.diff(points.bounds) > 2):
            ranks = members.ranks(feature, slice(None))
            rank_bounds[:, :, feature] = [
                members.per_node(ufunc, ranks) for ufunc in (np.minimum, np.maximum)
            ]
    return points.values[rank_bounds + points.bounds[:-1]]


def _find_random_splits(
    examples: TrainingData, parts: Sequence[TreeGroup], drawn: DataFrame
) -> DataFrame:
    """Return each node's best splits, trying one random threshold within the range of each sampled feature."""
    threshold_sql = "(1 - fraction) * low + fraction * high"
    queries = drawn.withColumn(
        "threshold",
        expr(
            f"if({threshold_sql} >= low AND {threshold_sql} < high, {threshold_sql}, low)"
        ),
    )
    key_schema = "tree int, node long, feature int, threshold double, n_rows double, min_leaf double"
    sum_schema = "left_size long, left_weight double, left_total double, error double"
    partials = _run_node_queries(
        examples, parts, queries, _partial_left_sums, f"{key_schema}, {sum_schema}"
    )
    if partials is None:
        partials = examples.blocks.sparkSession.createDataFrame(
            [], f"{key_schema}, {sum_schema}"
        )
    splits = _merge_partial_aggregates(
        partials.repartition(*_NODE_KEYS),
        [*_NODE_KEYS, "feature", "threshold", "n_rows", "min_leaf"],
    )
    return _add_tie_threshold(splits.withColumn("gain", expr(_GAIN_SQL))).filter(
        "gain >= bar"
    )


def _left_sums_for_block(block: RowBlock, asked: _Columns) -> np.ndarray:
    """Return each split's left sums over a whole block, so that non-bootstrapped root nodes share one scan."""
    left_sums = np.empty((3, len(asked["feature"])))
    for feature in np.unique(asked["feature"]):
        query_idx = np.flatnonzero(asked["feature"] == feature)
        n_below = block.points.values_of(feature).searchsorted(
            asked["threshold"][query_idx], "right"
        )
        left_sums[:, query_idx] = block.sums_below[feature][:, n_below]
    left_sums[2] = (
        left_sums[2] + left_sums[1] * (block.centre - asked["value"])
    ) / asked["spread"]
    return left_sums


def _left_sums_for_members(
    members: NodeSamples, node_idx: np.ndarray, asked: _Columns, residuals: np.ndarray
) -> np.ndarray:
    left_sums = np.empty((3, len(node_idx)))
    stats = np.array(
        [np.ones(len(residuals)), members.weight, members.weight * residuals]
    )
    for feature in np.unique(asked["feature"]):
        query_idx = np.flatnonzero(asked["feature"] == feature)
        sample_idx = members.places(node_idx[query_idx])
        sizes = members.sizes[node_idx[query_idx]]
        n_below = members.rows.points.values_of(feature).searchsorted(
            asked["threshold"][query_idx], "right"
        )
        goes_left = members.ranks(feature, sample_idx) < np.repeat(n_below, sizes)
        left_sums[:, query_idx] = np.add.reduceat(
            stats[:, sample_idx] * goes_left, np.cumsum(sizes) - sizes, axis=1
        )
    return left_sums


def _partial_left_sums(
    crown: NodeTable, at: np.ndarray, members: NodeSamples, asked: _Columns
) -> _Columns:
    node_idx = at.searchsorted(asked["place"])
    residuals = _standardized_residuals(members, node_idx, asked)
    if (members.sizes == len(members.rows.labels)).all() and not crown["bootstrap"][
        at
    ].any():
        left_sums = _left_sums_for_block(members.rows, asked)
    else:
        left_sums = _left_sums_for_members(members, node_idx, asked, residuals)
    return {
        name: asked[name]
        for name in ("tree", "node", "feature", "threshold", "n_rows", "min_leaf")
    } | {
        "left_size": left_sums[0].astype(np.int64),
        "left_weight": left_sums[1],
        "left_total": left_sums[2],
        "error": members.per_node(np.add, members.weight * residuals**2)[node_idx],
    }


def _find_best_splits(
    examples: TrainingData, parts: Sequence[TreeGroup], drawn: DataFrame
) -> DataFrame:
    """Return each node's best splits among all thresholds between adjacent values of a sampled feature.

    Each bin has its own sums, the cumulative sums up to its upper edge (``left_``) and the ``threshold`` after it.
    """
    base_cols = [*_NODE_KEYS, "feature", "n_rows", "value", "spread", "min_leaf"]
    bins = drawn.selectExpr(
        *base_cols,
        "low",
        "high",
        "size",
        "n_rows AS weight",
        "0D AS total",
        "size AS left_size",
        "n_rows AS left_weight",
        "0D AS left_total",
        "double(NULL) AS threshold",
        "double(NULL) AS error",
        "double(NULL) AS gain",
        "double('inf') AS ceiling",
        "0D AS bar",
    )
    schema = (
        "tree int, node long, feature int, start double, cell double, "
        "low double, high double, size long, weight double, total double, squares double"
    )
    bin_window = "PARTITION BY tree, node, feature, start ORDER BY cell"
    midpoint = f"high / 2 + lead(low) OVER ({bin_window}) / 2"
    while True:
        bins_to_refine = bins.filter("ceiling >= bar")
        queries = bins_to_refine.selectExpr(
            *_NODE_KEYS, "feature", "low", "high", "size", "value", "spread"
        )
        partials = _run_node_queries(
            examples,
            parts,
            queries,
            _make_bin_aggregator(N_BINS, SMALL_BIN_ROWS),
            schema,
        )
        if partials is None:
            return bins.filter("gain >= bar")
        bin_sums = _merge_partial_aggregates(
            partials, [*_NODE_KEYS, "feature", "start", "cell"]
        )
        prefix_sums = (f"left_{name} - {name} AS _{name}" for name in _SUM_COLUMNS)
        parent_bins = bins_to_refine.selectExpr(
            *base_cols, "low AS start", "threshold", "error", *prefix_sums
        )
        refined_bins = (
            bin_sums.join(parent_bins, [*_NODE_KEYS, "feature", "start"])
            .repartition(*_NODE_KEYS)
            .selectExpr(
                *base_cols,
                "low",
                "high",
                *_SUM_COLUMNS,
                "squares",
                *(
                    f"_{name} + sum({name}) OVER ({bin_window}) AS left_{name}"
                    for name in _SUM_COLUMNS
                ),
                f"""CASE WHEN {midpoint} < lead(low) OVER ({bin_window}) THEN {midpoint}
                WHEN {midpoint} IS NULL THEN threshold ELSE high END AS threshold""",
                f"""coalesce(error, sum(squares) OVER ({bin_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
                AS error""",
            )
        )
        scored_bins = refined_bins.withColumns(
            {"gain": expr(_GAIN_SQL), "ceiling": expr(_gain_upper_bound_sql())}
        ).drop("squares")
        bins = _add_tie_threshold(
            scored_bins.unionByName(
                bins.filter("(ceiling >= bar) IS NOT TRUE").drop("bar")
            )
        )
        bins = checkpoint(bins.filter("gain >= bar OR ceiling >= bar"))


def _gain_upper_bound_sql() -> str:
    """Return SQL for an upper bound on the gain of any split inside a bin; null if no valid split is possible.

    The gain cannot exceed that of predicting every row in the bin perfectly. The Cauchy-Schwarz inequality gives a
    second bound by limiting how far the left total can deviate from the line between its values at the bin edges.
    """
    perfect_fit_bound = """squares + coalesce(try_divide(pow(left_total - total, 2), left_weight - weight), 0)
        + coalesce(try_divide(pow(left_total, 2), n_rows - left_weight), 0)"""
    max_abs_total = "greatest(abs(left_total), abs(left_total - total)) + sqrt(abs(squares * weight - total * total)) / 2"
    min_weight = "greatest(left_weight - weight, min_leaf)"
    max_weight = "least(left_weight, n_rows - min_leaf)"
    min_weight_product = f"least({min_weight} * (n_rows - {min_weight}), {max_weight} * (n_rows - {max_weight}))"
    deviation_bound = (
        f"try_divide(pow({max_abs_total}, 2) * n_rows, {min_weight_product})"
    )
    return f"if(low < high AND {min_weight} <= {max_weight}, least({perfect_fit_bound}, {deviation_bound}), NULL)"


def _add_tie_threshold(splits: DataFrame) -> DataFrame:
    """Add ``bar``, the minimum gain at which a split ties with its node's best split so far."""
    return splits.withColumn(
        "bar", expr(f"coalesce(max(gain) {_NODE_WINDOW}, 0) - {TIE_TOLERANCE}D * error")
    )


def _make_bin_aggregator(n_bins: int, small_bin_rows: int) -> _Aggregator:
    def aggregate_bins(
        _: NodeTable, at: np.ndarray, members: NodeSamples, asked: _Columns
    ) -> _Columns:
        weight = members.weight
        residuals = _standardized_residuals(
            members, at.searchsorted(asked["place"]), asked
        )
        # Pack two statistics into each complex number so that one scatter-add accumulates both.
        stats = np.array([1 + 1j * weight, weight * residuals * (1 + 1j * residuals)])
        order = np.lexsort([asked[name] for name in ("low", "place", "feature")])
        histograms = []
        for feature_queries in np.split(order, run_starts(asked["feature"][order])[1:]):
            bounds = np.append(
                run_starts(asked["place"][feature_queries]), len(feature_queries)
            )
            for nodes in split_by_size(n_bins * np.diff(bounds), ENTRIES_PER_BATCH):
                query_idx = feature_queries[bounds[nodes.start] : bounds[nodes.stop]]
                batch = {name: values[query_idx] for name, values in asked.items()}
                histograms.append(
                    build_histogram(
                        batch,
                        *_aggregate_in_ranges(
                            members, at.searchsorted(batch["place"]), batch, stats
                        ),
                    )
                )
        return {
            name: np.concatenate([histogram[name] for histogram in histograms])
            for name in histograms[0]
        }

    def build_histogram(
        asked: _Columns, stats: np.ndarray, values: np.ndarray, query_idx: np.ndarray
    ) -> _Columns:
        half_range = (asked["high"] / 2 - asked["low"] / 2) * (
            asked["size"] > small_bin_rows
        )
        is_equal_width = half_range > 0
        fraction = (values / 2 - (asked["low"] / 2)[query_idx]) / np.where(
            is_equal_width, half_range, np.inf
        )[query_idx]
        slot = query_idx * (n_bins + 1) + (fraction * n_bins).astype(np.intp)
        slot_to_query = np.repeat(np.arange(len(is_equal_width)), n_bins + 1)
        if not is_equal_width.all():
            exact_idx = np.flatnonzero(~is_equal_width[query_idx])
            ranks = np.unique(values[exact_idx], return_inverse=True)[1]
            keys, key_idx = np.unique(
                query_idx[exact_idx] << 32 | ranks, return_inverse=True
            )
            slot[exact_idx], slot_to_query = len(slot_to_query) + key_idx, np.append(
                slot_to_query, keys >> 32
            )

        low = np.full(len(slot_to_query), np.inf)
        high = np.full(len(slot_to_query), -np.inf)
        size = np.bincount(slot)
        np.minimum.at(low, slot, values)
        np.maximum.at(high, slot, values)
        nonempty = np.flatnonzero(size)
        query_idx, sums = slot_to_query[nonempty], _sum_by_slot(
            stats, slot, len(slot_to_query)
        ).take(nonempty, axis=1)
        return {
            name: asked[name][query_idx] for name in ("tree", "node", "feature")
        } | {
            "start": asked["low"][query_idx],
            "cell": np.where(
                is_equal_width[query_idx], nonempty % (n_bins + 1), low[nonempty]
            ),
            "low": low[nonempty],
            "high": high[nonempty],
            "size": sums[0].real.astype(np.int64),
            "weight": sums[0].imag,
            "total": sums[1].real,
            "squares": sums[1].imag,
        }

    return aggregate_bins


def _sum_by_slot(stats: np.ndarray, slot: np.ndarray, n_slots: int) -> np.ndarray:
    sums = np.zeros((len(stats), n_slots), complex)
    for acc, stat in zip(sums, stats):
        np.add.at(acc, slot, stat)
    return sums


def _aggregate_in_ranges(
    members: NodeSamples, node_idx: np.ndarray, asked: _Columns, stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the statistics, feature value and query index of each sample within a queried range of one feature.

    Ranges must be sorted by node and value. When there are fewer node-value pairs than samples, a node's samples with
    the same value are pre-aggregated into one entry.
    """
    node_starts = run_starts(node_idx)
    feature = asked["feature"][0]
    sample_idx = members.places(node_idx[node_starts])
    distinct_values = members.rows.points.values_of(feature)
    ranks = members.ranks(feature, sample_idx)
    stats = stats[:, sample_idx]
    sizes = members.sizes[node_idx[node_starts]]
    if len(node_starts) * len(distinct_values) < len(ranks):
        offsets = np.arange(len(node_starts) + 1) * len(distinct_values)
        sums = _sum_by_slot(stats, ranks + np.repeat(offsets[:-1], sizes), offsets[-1])
        nonempty = np.flatnonzero(sums[0].real)
        ranks = nonempty % len(distinct_values)
        stats = sums.take(nonempty, axis=1)
        sizes = np.diff(nonempty.searchsorted(offsets))
    values = distinct_values.take(ranks)
    query_idx = np.repeat(node_starts, sizes)
    upper_bounds = np.maximum.reduceat(asked["high"], node_starts)
    if not (
        in_bounds := (values >= asked["low"][query_idx])
        & (values <= np.repeat(upper_bounds, sizes))
    ).all():
        stats = stats.compress(in_bounds, axis=1)
        values = values.compress(in_bounds)
        query_idx = query_idx.compress(in_bounds)
    if len(node_starts) == len(node_idx):
        return stats, values, query_idx
    # Complex numbers sort by real part first, so they serve as composite (node, value) search keys.
    range_keys = (
        np.repeat(node_starts, np.diff(node_starts, append=len(node_idx)))
        + 1j * asked["low"]
    )
    query_idx = range_keys.searchsorted(query_idx + 1j * values, "right") - 1
    in_range = np.flatnonzero(values <= asked["high"][query_idx])
    return stats.take(in_range, axis=1), values[in_range], query_idx[in_range]


def _standardized_residuals(
    members: NodeSamples, node_idx: np.ndarray, asked: _Columns
) -> np.ndarray:
    node_starts = run_starts(node_idx)
    return members.residuals(asked["value"][node_starts], asked["spread"][node_starts])


def _run_node_queries(
    examples: TrainingData,
    parts: Sequence[TreeGroup],
    asked: DataFrame,
    aggregator: _Aggregator,
    schema: str,
) -> DataFrame | None:
    """Return partial aggregates for the node queries in ``asked``, one scan per size-bounded batch; None if it is empty."""
    sc = asked.sparkSession.sparkContext
    scans = [
        _aggregate_node_samples(
            examples, part, sc.broadcast(queries), aggregator, schema
        )
        for part in parts
        for queries in iter_parts_by_tree(
            asked.filter(col("tree").between(part.first_tree, part.last_tree))
        )
    ]
    return reduce(DataFrame.union, scans) if scans else None


def _aggregate_node_samples(
    examples: TrainingData,
    part: TreeGroup,
    broadcast_queries: Broadcast | None,
    aggregator: _Aggregator,
    schema: str,
) -> DataFrame:
    """Aggregate each partition's samples for the queried nodes (by default, all large nodes), a few trees at a time."""
    broadcast_nodes = part.nodes

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        crown = broadcast_nodes.value
        queries = {"place": np.flatnonzero(crown["is_large"])}
        if broadcast_queries is not None:
            table = broadcast_queries.value.sort_by(
                [(name, "ascending") for name in _NODE_KEYS]
            )
            queries = {name: table[name].to_numpy() for name in table.column_names}
            queries["place"] = crown.find(queries["tree"], queries["node"])
        query_counts = np.bincount(queries["place"], minlength=len(crown["node"]))
        query_offsets = np.cumsum(query_counts) - query_counts
        for block in RowBlock.read(batches):
            for at, members in block.place(crown, query_counts > 0, _SCAN_ROWS):
                query_idx = concat_ranges(query_offsets[at], query_counts[at])
                yield pa.record_batch(
                    aggregator(
                        crown,
                        at,
                        members,
                        {n: v[query_idx] for n, v in queries.items()},
                    )
                )

    return examples.blocks.mapInArrow(aggregate_partition, schema)
