"""Quantized vectors stored as Hilbert-ordered Parquet blocks, with exact top-k search within score windows.

Hilbert ordering clusters similar vectors, so a block's zone map (its min and max in each dimension) is a tight bounding
box. Interval arithmetic on that box bounds the inner product of an anchor with any row in the block. A search first
reads only the zone maps, to prune files that overlap no score window. In the remaining files, each block is scored only
against the anchors whose windows it overlaps, and each window narrows as its top rows are found.

Blocks are never shuffled during a search. Anchors are broadcast in batches of bounded size, and only each task's top
rows are shuffled. Unclustered vectors produce wide bounding boxes that prune little, so the search becomes a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tabspark.functions.matrices import (
    rebatch,
    concat_ranges,
    run_starts,
    to_list_array,
    to_matrix,
)
from tabspark.llm.batches import to_binary_array, as_lists, make_arrow_udf
from tabspark.llm.hilbert import hilbert_keys
from tabspark.operators.checks import DataValidationError

# Target number of vector components per block and per file.
BLOCK_CELLS = 2**15
FILE_CELLS = 2**24

# Maximum size of an anchor batch, and maximum number of scores computed at a time.
BATCH_BYTES = 16 * 2**20
_SCORES_AT_ONCE = 2**19

# Approximate size of a Hilbert key in bits. Each dimension gets at least one bit.
_KEY_BITS = 256

# Exclusive upper bound on the absolute value of a score, with enough headroom to compute percentages without overflow.
BEYOND_ALL_SCORES = 2**56

_ZONE_MAP = "low array<int>, high array<int>, low_label long, high_label long"
_BLOCK = f"ids array<long>, labels array<long>, is_anchor array<boolean>, vectors array<int>, {_ZONE_MAP}"


@dataclass(frozen=True)
class VectorBlocks:
    """A table with one row per block, partitioned by ``file``. ``reach`` bounds the absolute value of any score."""

    table: DataFrame
    width: int
    reach: int

    @classmethod
    def write(cls, df: DataFrame, scale: float, folder: str) -> VectorBlocks:
        """Write rows of ``id``, ``label``, ``is_anchor`` and finite ``vector`` as blocks in a new directory.

        Each component x is quantized to floor(scale * x), and shorter vectors are zero-padded.
        """
        spark = df.sparkSession
        n_rows, width, *value_range = df.selectExpr(
            "count(*)",
            "greatest(1, max(size(vector)))",
            "min(array_min(vector))",
            "max(array_max(vector))",
        ).first()
        low, high = (
            math.floor(np.clip(scale * (bound or 0), -(2.0**62), 2.0**62))
            for bound in value_range
        )
        reach = width * max(-low, high) ** 2
        if reach >= BEYOND_ALL_SCORES:
            raise DataValidationError(
                f"components from {value_range[0]} to {value_range[1]} are too large for exact scores at scale {scale}"
            )

        hilbert_key = make_arrow_udf(
            spark, partial(_compute_hilbert_keys, scale, width, low, high), pa.binary()
        )("vector")
        n_files = max(
            math.ceil(n_rows * width / FILE_CELLS),
            spark.sparkContext.defaultParallelism,
        )
        partitioned_df = df.withColumn("position", hilbert_key).repartitionByRange(
            n_files, "position", "id"
        )
        pack_fn = partial(_pack_blocks, scale, width, max(1, BLOCK_CELLS // width))
        blocks_df = (
            partitioned_df.sortWithinPartitions("position", "id")
            .drop("position")
            .mapInArrow(pack_fn, _BLOCK)
        )
        blocks_df.withColumn("file", spark_partition_id()).write.parquet(
            folder, partitionBy="file"
        )
        return cls(
            spark.read.schema(f"{_BLOCK}, file int").parquet(folder), width, reach
        )

    def anchors(self, k: int) -> DataFrame:
        """Return the anchors, each with a score window guaranteed to contain its top ``k`` rows of the same label.

        The lower bound is the k-th best score in the anchor's own block, or unbounded if it has fewer such rows.
        """
        schema = "id long, label long, vector array<int>, lows array<long>, highs array<long>"
        return self.table.mapInArrow(
            partial(_extract_anchors, self.width, self.reach, k), schema
        )

    def best(
        self, anchors: DataFrame, n_windows: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the ``id``, ``score`` and ``rank`` of the top ``k`` rows for each ``anchor`` and ``window``.

        ``anchors`` is a materialized table with the schema returned by :meth:`anchors`, plus a unique integer
        ``anchor``. Each row has up to ``n_windows`` windows with inclusive bounds. A same-label search excludes rows
        with the anchor's own id.
        """
        spark = anchors.sparkSession
        n_anchor_slots = 1 + (anchors.agg(F.max("anchor")).first()[0] or 0)
        n_batches = math.ceil(
            n_anchor_slots
            * (4 * self.width + 16 * n_windows * (k + 1) + 24)
            / BATCH_BYTES
        )
        result_dfs = []
        for batch_idx in range(n_batches):
            batch_df = anchors.filter(
                f"anchor * {n_batches} DIV {n_anchor_slots} = {batch_idx}"
            )
            batch = batch_df.select(
                "anchor", "id", "label", "vector", "lows", "highs"
            ).toArrow()
            windows = _AnchorWindows.of(
                batch, self.width, n_windows, same_label, self.reach
            )
            result_dfs.append(self._search(spark.sparkContext.broadcast(windows), k))
        rank = expr(
            "row_number() OVER (PARTITION BY anchor, window ORDER BY score DESC, id)"
        )
        return (
            reduce(DataFrame.union, result_dfs)
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )

    def _search(self, windows: Broadcast, k: int) -> DataFrame:
        zone_maps_df = self.table.drop("ids", "labels", "is_anchor", "vectors")
        files = {
            row.file
            for row in zone_maps_df.mapInArrow(
                partial(_files_to_read, windows), "file int"
            ).collect()
        }
        blocks_df = self.table.filter(
            f"file IN ({', '.join(map(str, [-1, *files]))})"
        ).drop("is_anchor", "file")
        # A task's output size does not depend on how many blocks it reads, so coalesce to a few tasks per core.
        blocks_df = blocks_df.coalesce(
            2 * blocks_df.sparkSession.sparkContext.defaultParallelism
        )
        return blocks_df.mapInArrow(
            partial(_top_k_in_blocks, windows, k),
            "anchor long, window long, id long, score long",
        )


def _quantize(vectors: pa.Array, scale: float, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int32)
    components = vectors.flatten().to_numpy().astype(float)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = np.floor(
        scale * components
    )
    return matrix


def _compute_hilbert_keys(
    scale: float, width: int, low: int, high: int, vectors: pa.Array
) -> pa.Array:
    n_bits = min(max(1, _KEY_BITS // width), 8)
    cells = (
        (_quantize(vectors, scale, width).clip(low, high) - low)
        / (high - low + 1)
        * 2**n_bits
    )
    keys = hilbert_keys(cells, n_bits)
    return to_binary_array(keys.tobytes(), np.arange(len(keys) + 1) * keys.shape[1])


def _pack_blocks(
    scale: float, width: int, block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch(batches, 16 * block_rows):
        ids, labels, is_anchor, vectors = (
            chunk[c].combine_chunks() for c in ("id", "label", "is_anchor", "vector")
        )
        starts = np.arange(0, len(ids), block_rows)
        vectors = _quantize(vectors, scale, width)
        offsets = np.append(starts, len(ids))
        yield pa.record_batch(
            {
                "ids": as_lists(ids, offsets),
                "labels": as_lists(labels, offsets),
                "is_anchor": as_lists(is_anchor, offsets),
                "vectors": as_lists(vectors.ravel(), offsets * width),
                "low": to_list_array(np.minimum.reduceat(vectors, starts)),
                "high": to_list_array(np.maximum.reduceat(vectors, starts)),
                "low_label": np.minimum.reduceat(labels.to_numpy(), starts),
                "high_label": np.maximum.reduceat(labels.to_numpy(), starts),
            }
        )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in zip(*batch.columns):
            values = (
                (
                    np.asarray(cell.values)
                    if isinstance(cell, pa.ListScalar)
                    else cell.as_py()
                )
                for cell in row
            )
            yield dict(zip(batch.column_names, values))


def _inner_products(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    """Compute exact pairwise inner products of rows, using the fastest dtype that can represent every partial sum."""
    dtype = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


def _extract_anchors(
    width: int, reach: int, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        ids = block["ids"]
        labels = block["labels"]
        vectors = block["vectors"].reshape(-1, width)
        anchor_idx = np.flatnonzero(block["is_anchor"])
        is_eligible = (labels[anchor_idx, None] == labels) & (
            ids[anchor_idx, None] != ids
        )
        scores = np.where(
            is_eligible,
            _inner_products(vectors[anchor_idx], vectors, reach),
            -BEYOND_ALL_SCORES,
        )
        kth_best = np.sort(
            np.pad(scores, [(0, 0), (k, 0)], constant_values=-BEYOND_ALL_SCORES)
        )[:, [-k]]
        window = {
            "lows": to_list_array(kth_best),
            "highs": to_list_array(np.full_like(kth_best, BEYOND_ALL_SCORES)),
        }
        yield pa.record_batch(
            {
                "id": ids[anchor_idx],
                "label": labels[anchor_idx],
                "vector": to_list_array(vectors[anchor_idx]),
                **window,
            }
        )


@dataclass(frozen=True)
class _AnchorWindows:
    """A batch of anchors as NumPy arrays. Anchors with fewer windows than the rest are padded with empty windows."""

    numbers: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool
    reach: int

    @classmethod
    def of(
        cls, batch: pa.Table, width: int, n_windows: int, same_label: bool, reach: int
    ) -> _AnchorWindows:
        bounds = np.full(
            (2, len(batch), n_windows), [[[BEYOND_ALL_SCORES]], [[-BEYOND_ALL_SCORES]]]
        )
        for padded, ragged in zip(
            bounds, (batch[name].combine_chunks() for name in ("lows", "highs"))
        ):
            padded[
                np.arange(n_windows) < ragged.value_lengths().to_numpy()[:, None]
            ] = ragged.flatten()
        columns = (batch[name].to_numpy() for name in ("anchor", "id", "label"))
        return cls(
            *columns, to_matrix(batch["vector"], width), *bounds, same_label, reach
        )

    def reached_by(
        self, zone_map: dict[str, np.ndarray], lows: np.ndarray
    ) -> np.ndarray:
        """Return the indices of anchors for which the block may have a row scoring between ``lows`` and their highs."""
        center = _inner_products(
            self.vectors, zone_map["high"] + zone_map["low"], 2 * self.reach
        )
        radius = _inner_products(
            np.abs(self.vectors), zone_map["high"] - zone_map["low"], 2 * self.reach
        )
        overlaps = (center[:, None] + radius[:, None] >= 2 * lows) & (
            center[:, None] - radius[:, None] <= 2 * self.highs
        )
        may_have_label = (zone_map["low_label"] <= self.labels) & (
            self.labels <= zone_map["high_label"]
        )
        label_mask = (
            may_have_label
            if self.same_label
            else ~may_have_label | (zone_map["low_label"] < zone_map["high_label"])
        )
        return np.flatnonzero(overlaps.any(axis=1) & label_mask)


def _files_to_read(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    windows, files = shared.value, set()
    for zone_map in _iter_blocks(batches):
        if zone_map["file"] not in files and len(
            windows.reached_by(zone_map, windows.lows)
        ):
            files.add(zone_map["file"])
    yield pa.record_batch({"file": pa.array(list(files), pa.int32())})


class _TopK:
    """The running top ``k`` rows of each window. Empty slots hold a sentinel score just below the window."""

    def __init__(self, windows: _AnchorWindows, k: int) -> None:
        self.windows = windows
        self.scores = np.repeat(windows.lows[:, :, None] - 1, k, axis=2)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).min)

    @property
    def lows(self) -> np.ndarray:
        """The minimum score a new row needs to enter each window's top ``k``."""
        return np.maximum(self.scores[:, :, -1], self.windows.lows)

    def offer(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Insert each candidate into those of its anchor's windows where it is in range and outranks the k-th row."""
        _, n_windows, k = self.scores.shape
        kth_score = self.scores[anchor, :, -1].T
        kth_id = self.ids[anchor, :, -1].T
        outranks_kth = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        window, row = np.nonzero(
            outranks_kth & (scores <= self.windows.highs[anchor].T)
        )
        all_scores = self.scores.reshape(-1, k)
        all_ids = self.ids.reshape(-1, k)
        group_ids = anchor[row] * n_windows + window
        updated_groups = np.unique(group_ids)
        group_ids = np.append(group_ids, np.repeat(updated_groups, k))
        scores = np.append(scores[row], all_scores[updated_groups])
        ids = np.append(ids[row], all_ids[updated_groups])
        order = np.lexsort((ids, -scores, group_ids))
        top_idx = order[
            concat_ranges(run_starts(group_ids[order]), np.full(len(updated_groups), k))
        ].reshape(-1, k)
        all_scores[updated_groups], all_ids[updated_groups] = (
            scores[top_idx],
            ids[top_idx],
        )


def _top_k_in_blocks(
    shared: Broadcast, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    windows = shared.value
    top_k = _TopK(windows, k)
    for block in _iter_blocks(batches):
        ids, lows = block["ids"], top_k.lows
        active_anchors = windows.reached_by(block, lows)
        for start in range(
            0, len(active_anchors), chunk_size := max(1, _SCORES_AT_ONCE // len(ids))
        ):
            chunk = active_anchors[start : start + chunk_size]
            scores = _inner_products(
                windows.vectors[chunk],
                block["vectors"].reshape(len(ids), -1),
                windows.reach,
            )
            chunk_pos, row = np.nonzero(
                scores >= lows[chunk].min(axis=1, keepdims=True)
            )
            anchor = chunk[chunk_pos]
            labels_match = windows.labels[anchor] == block["labels"][row]
            is_eligible = (
                labels_match & (windows.ids[anchor] != ids[row])
                if windows.same_label
                else ~labels_match
            )
            top_k.offer(
                anchor[is_eligible],
                ids[row[is_eligible]],
                scores[chunk_pos, row][is_eligible],
            )
    filled_slots = anchor, window, _ = np.nonzero(
        top_k.scores >= windows.lows[:, :, None]
    )
    columns = (
        windows.numbers[anchor],
        window,
        top_k.ids[filled_slots],
        top_k.scores[filled_slots],
    )
    yield pa.record_batch(list(columns), ["anchor", "window", "id", "score"])
