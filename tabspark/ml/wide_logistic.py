"""Logistic regression with weights stored in a DataFrame, for feature spaces too large for a single machine.

MLlib keeps about thirty values per feature on the driver, and collects one from every task on every iteration. Here
each block of rows stores weights only for the features it contains. Gradients of features shared between blocks are
summed in a shuffle, which keeps the weight replicas in sync.

Each iteration takes a Newton step in a small subspace: the diagonally preconditioned gradient, the previous step, the
intercept, and a uniform shift of each feature group. This is a deflated conjugate gradient method (Saad et al. 2000),
so the driver only handles a small matrix. Like boosting, it makes many passes over opaque blocks, and so uses RDDs.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bool_and,
    coalesce,
    col,
    exp,
    expr,
    forall,
    inline,
    lit,
)

from tabspark.functions.missing import is_finite
from tabspark.ml import FEATURES, PREDICTION, PROBABILITY
from tabspark.ml.stage import Option, Stage
from tabspark.ml.vectors import vector_entries
from tabspark.operators.checks import DataValidationError
from tabspark.operators.columns import unique_column_name
from tabspark.operators.joins import lookup_join
from tabspark.session import ship_package
from tabspark.storage import pin_columnar, checkpoint_with_ids, get_checkpoint_dir

# Maximum feature entries per block, and the minimum entries needed to justify the overhead of an extra task.
BLOCK_ENTRIES = 2**21
ENTRIES_PER_TASK = 2**16

# Checkpoint interval. Checkpointing truncates the lineage, so shuffle files from earlier steps can be cleaned up.
STEPS_PER_CHECKPOINT = 10

# Floating-point error allowed in a summed gradient, relative to the corresponding Hessian diagonal entry.
_ROUNDING_TOLERANCE = 1e-13

_WEIGHTS_SCHEMA = "place int, weight double"


class WideLogisticRegression(Stage, Estimator):
    """Minimises the total log loss of a binary label with L2 regularisation. The intercept is not regularised."""

    label = Option("the column to predict")
    penalty = Option("twice the cost of a squared weight; above 0", 1.0)
    groups = Option(
        "the rising first places of runs of features, such as a column's indicators; saves steps",
        (0,),
    )
    tolerance = Option(
        "stop once no weight's slope is above this many times the penalty", 1e-7
    )
    max_steps = Option(
        "fail if the optimum is not reached within this many steps", 2000
    )

    def _fit(self, df: DataFrame) -> WideLogisticModel:
        options, spark = self.options, df.sparkSession
        if options.penalty <= 0:
            raise ValueError(f"the penalty must be above 0, not {options.penalty}")
        rows = df.select(
            col(options.label).cast("double").alias("label"),
            vector_entries(df, FEATURES).alias("entries"),
        )
        rows = rows.filter(is_finite("label")).select(
            "label", "entries.place", "entries.value"
        )
        n_entries, positive_rate, is_valid = rows.agg(
            F.sum(array_size("place")),
            avg("label"),
            bool_and(
                col("label").isin(0, 1) & forall("value", is_finite).eqNullSafe(True)
            ),
        ).first()
        if positive_rate is None:
            raise DataValidationError(f"no row has a {options.label} to learn from")
        if not is_valid:
            raise DataValidationError(
                f"{options.label} must be 0 or 1, and all features must be finite"
            )
        if positive_rate in (0, 1):
            intercept = math.inf if positive_rate else -math.inf
            return WideLogisticModel(
                weights=spark.createDataFrame([], _WEIGHTS_SCHEMA),
                intercept=intercept,
                n_steps=0,
            )

        ship_package(spark)
        get_checkpoint_dir(spark)
        n_tasks = max(
            2, min(spark.sparkContext.defaultParallelism, n_entries // ENTRIES_PER_TASK)
        )
        n_blocks = n_tasks * max(1, math.ceil(n_entries / (n_tasks * BLOCK_ENTRIES)))
        serialized = (
            rows.repartition(n_blocks).mapInArrow(_to_block, "block binary").rdd
        )
        return self._descend(
            spark,
            serialized.mapPartitionsWithIndex(_load_indexed_blocks).partitionBy(
                n_blocks
            ),
            positive_rate,
        )

    def _descend(
        self, spark: SparkSession, blocks: RDD, positive_rate: float
    ) -> WideLogisticModel:
        options = self.options
        groups = np.unique([0, *options.groups])
        step = _Step(
            groups,
            options.penalty,
            np.zeros(len(groups) + 2),
            math.log(positive_rate / (1 - positive_rate)),
        )
        blocks = _update_blocks(
            blocks,
            _aggregate_shared_features(blocks, _feature_presence),
            _feature_presence,
            _with_block_counts,
        )
        best_cost = math.inf
        intercept_delta = 0.0
        backtrack = -0.5
        cached_rdds = [blocks]
        try:
            for step_no in range(options.max_steps):
                totals = _aggregate_shared_features(blocks, step.slopes)
                blocks = _update_blocks(blocks, totals, step.slopes, step.taken)
                cached_rdds.append(blocks)
                if is_checkpoint := (step_no + 1) % STEPS_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                objective = reduce(
                    add, blocks.map(lambda item: item[1].outlook).collect()
                )
                cached_rdds.pop(0).unpersist()
                if is_checkpoint:
                    totals.cleanShuffleDependencies()

                if objective.steepest <= options.tolerance * options.penalty:
                    weights = _build_weight_table(spark, blocks)
                    return WideLogisticModel(
                        weights=weights, intercept=step.intercept, n_steps=step_no
                    )
                if objective.cost > best_cost * (1 + 1e-10):
                    # The step overshot, so backtrack by half of what remains of it.
                    step_sizes, intercept_delta, backtrack = (
                        np.append(np.zeros(len(groups) + 1), backtrack),
                        backtrack * intercept_delta,
                        0.5,
                    )
                else:
                    *step_sizes, intercept_delta = objective.newton_step().tolist()
                    best_cost, backtrack = objective.cost, -0.5
                step = replace(
                    step,
                    amounts=np.array(step_sizes),
                    intercept=step.intercept + intercept_delta,
                )
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        raise DataValidationError(
            f"the weights have not settled after {options.max_steps} steps"
        )


class WideLogisticModel(Stage, Model):
    """Adds ``prediction`` and a two-class ``probability`` vector, like the built-in MLlib classifiers."""

    weights = Option("the table of each learned feature's place and weight")
    intercept = Option(
        "the log odds of a row without features; infinite if training had only one outcome"
    )
    n_steps = Option("the number of steps that fitting took")

    def _transform(self, df: DataFrame) -> DataFrame:
        row_id_col = unique_column_name(df, "row_id")
        total_col = unique_column_name(df, "total")
        rows = checkpoint_with_ids(df, row_id_col)
        entries = lookup_join(
            rows.select(row_id_col, inline(vector_entries(rows, FEATURES))),
            self.options.weights,
            ["place"],
        )
        # Sum in sorted order so that identical rows get bit-identical results.
        dot_product = expr(
            "aggregate(sort_array(collect_list(value * weight)), 0D, (so_far, more) -> so_far + more)"
        )
        scored = rows.join(
            entries.groupBy(row_id_col).agg(dot_product.alias(total_col)),
            row_id_col,
            "left",
        )
        prob = 1 / (1 + exp(-(coalesce(total_col, lit(0.0)) + self.options.intercept)))
        outputs = {
            PROBABILITY: array_to_vector(array(1 - prob, prob)),
            PREDICTION: (prob > 0.5).cast("double"),
        }
        return scored.withColumns(outputs).drop(row_id_col, total_col)


@dataclass(frozen=True)
class _ObjectiveState:
    """The objective value, its gradient and Hessian in the search subspace, and the largest absolute weight gradient."""

    cost: float
    slope: np.ndarray
    curvature: np.ndarray
    steepest_weight: float

    def __add__(self, other: _ObjectiveState) -> _ObjectiveState:
        max_gradient = max(self.steepest_weight, other.steepest_weight)
        return _ObjectiveState(
            self.cost + other.cost,
            self.slope + other.slope,
            self.curvature + other.curvature,
            max_gradient,
        )

    @property
    def steepest(self) -> float:
        """The largest absolute gradient over the weights and the intercept (the last search direction)."""
        return max(
            self.steepest_weight,
            abs(self.slope[-1]) - _ROUNDING_TOLERANCE * self.curvature[-1, -1],
        )

    def newton_step(self) -> np.ndarray:
        """Solve the Newton system for the step size along each search direction."""
        scale = np.sqrt(self.curvature.diagonal())
        scale[scale == 0] = 1
        return (
            np.linalg.lstsq(
                self.curvature / np.outer(scale, scale), -self.slope / scale, 1e-13
            )[0]
            / scale
        )


@dataclass(frozen=True)
class _Block:
    """A sparse block of rows with ``sizes`` entries each. ``feature`` indexes into ``places``, the sorted feature ids.

    For each feature it stores the number of blocks containing it (``holders``), its weight and two search directions.
    """

    labels: np.ndarray
    sizes: np.ndarray
    feature: np.ndarray
    values: np.ndarray | float
    places: np.ndarray
    holders: np.ndarray | None = None
    weights: np.ndarray | float = 0.0
    descent: np.ndarray | float = 0.0
    last_step: np.ndarray | float = 0.0
    outlook: _ObjectiveState | None = None

    def by_row(self, *vectors: np.ndarray) -> list[np.ndarray]:
        """Multiply the block's feature matrix by each vector."""
        row_idx = np.repeat(np.arange(len(self.labels)), self.sizes)
        return [
            np.bincount(
                row_idx, self.values * vector.take(self.feature), len(self.labels)
            )
            for vector in vectors
        ]

    def by_place(self, row_weights: np.ndarray, power: int) -> np.ndarray:
        """Return each feature's sum of ``value ** power``, weighted by ``row_weights``."""
        return np.bincount(
            self.feature,
            self.values**power * np.repeat(row_weights, self.sizes),
            len(self.places),
        )

    def shared(self, n_shards: int) -> list[np.ndarray]:
        """Return the local indices of features that may also occur in other blocks, grouped by shard."""
        local_idx = (
            np.arange(len(self.places))
            if self.holders is None
            else np.flatnonzero(self.holders > 1)
        )
        shard = (self.places[local_idx] % n_shards).astype(np.min_scalar_type(n_shards))
        return np.split(
            local_idx[np.argsort(shard, kind="stable")],
            np.cumsum(np.bincount(shard, minlength=n_shards))[:-1],
        )


@dataclass(frozen=True)
class _Step:
    """An optimiser step and the intercept that results from it.

    ``amounts`` holds the step sizes for each group's shift, the descent direction and the previous step.
    """

    groups: np.ndarray
    penalty: float
    amounts: np.ndarray
    intercept: float

    def _group_of(self, block: _Block) -> np.ndarray:
        return self.groups.searchsorted(block.places, "right") - 1

    def _moved(self, block: _Block) -> tuple[_Block, np.ndarray, np.ndarray]:
        """Return the block with updated weights, along with its per-row margins and probabilities."""
        *_, step_size, momentum = self.amounts
        delta = (
            self.amounts[self._group_of(block)]
            + step_size * block.descent
            + momentum * block.last_step
        )
        block = replace(block, weights=block.weights + delta, last_step=delta)
        margin = self.intercept + block.by_row(block.weights)[0]
        with np.errstate(over="ignore"):
            return block, margin, 1 / (1 + np.exp(-margin))

    def slopes(self, block: _Block) -> np.ndarray:
        """Return the gradient and Hessian diagonal of the block's loss after this step."""
        *_, prob = self._moved(block)
        return np.array(
            [
                block.by_place(prob - block.labels, 1),
                block.by_place(prob * (1 - prob), 2),
            ],
            float,
        )

    def taken(self, block: _Block, totals: np.ndarray) -> _Block:
        """Apply the step and update the descent direction and objective state, given ``slopes`` summed over all blocks."""
        block, margin, prob = self._moved(block)
        gradient = totals[0] + self.penalty * block.weights
        replica_fraction = 1 / block.holders
        descent = -gradient / (totals[1] + self.penalty)
        group_masks = self._group_of(block) == np.arange(len(self.groups))[:, None]
        directions = np.vstack([group_masks, descent, block.last_step])
        projections = np.array([*block.by_row(*directions), np.ones(len(margin))])
        hessian = projections * (prob * (1 - prob)) @ projections.T
        hessian[:-1, :-1] += self.penalty * directions * replica_fraction @ directions.T
        loss = np.logaddexp(0, np.where(block.labels, -margin, margin)).sum()
        objective = _ObjectiveState(
            loss + self.penalty / 2 * replica_fraction @ block.weights**2,
            np.append(
                directions @ (replica_fraction * gradient), (prob - block.labels).sum()
            ),
            hessian,
            (abs(gradient) - _ROUNDING_TOLERANCE * totals[1]).max(initial=0),
        )
        return replace(block, descent=descent, outlook=objective)


def _to_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    labels, feature_ids, values = (
        column.combine_chunks() for column in pa.Table.from_batches(batches).columns
    )
    unique_ids, local_idx = np.unique(
        feature_ids.flatten().to_numpy(), return_inverse=True
    )
    sizes = feature_ids.value_lengths().to_numpy()
    values = values.flatten().to_numpy()
    values = 1.0 if (values == 1).all() else values
    block = _Block(
        labels.to_numpy() > 0, sizes, local_idx.astype(np.int32), values, unique_ids
    )
    yield pa.record_batch({"block": [pickle.dumps(block)]})


def _load_indexed_blocks(
    number: int, rows: Iterable[Row]
) -> Iterator[tuple[int, _Block]]:
    return ((number, pickle.loads(row.block)) for row in rows)


def _feature_presence(block: _Block) -> np.ndarray:
    return np.ones((1, len(block.places)), np.int32)


def _with_block_counts(block: _Block, totals: np.ndarray) -> _Block:
    return replace(block, holders=totals[0])


def _aggregate_shared_features(
    blocks: RDD, stats_fn: Callable[[_Block], np.ndarray]
) -> RDD:
    """Sum ``stats_fn`` across blocks for their shared features, returning the totals by block and shard."""
    n_blocks = blocks.getNumPartitions()

    def emit_shard_stats(item: tuple[int, _Block]) -> Iterator[tuple[int, tuple]]:
        block_id, block = item
        stats = stats_fn(block)
        for shard, local_idx in enumerate(block.shared(n_blocks)):
            if len(local_idx):
                yield shard, (
                    block_id,
                    block.places[local_idx] // n_blocks,
                    stats[:, local_idx],
                )

    return (
        blocks.flatMap(emit_shard_stats)
        .partitionBy(n_blocks)
        .mapPartitionsWithIndex(_reduce_shard)
        .partitionBy(n_blocks)
    )


def _update_blocks(
    blocks: RDD,
    shared_totals: RDD,
    stats_fn: Callable[[_Block], np.ndarray],
    update_fn: Callable[[_Block, np.ndarray], _Block],
) -> RDD:
    """Update each block with the global totals of all its features, shared or not, and persist the result.

    The blocks are not shuffled, because a union of co-partitioned RDDs merges their partitions pairwise.
    """
    n_blocks = blocks.getNumPartitions()

    def update_partition(
        number: int, items: Iterable[tuple]
    ) -> Iterator[tuple[int, _Block]]:
        values = [value for _, value in items]
        for block in (value for value in values if isinstance(value, _Block)):
            totals = stats_fn(block)
            shared_idx = block.shared(n_blocks)
            for shard, shard_totals in (
                value for value in values if value is not block
            ):
                totals[:, shared_idx[shard]] = shard_totals
            yield number, update_fn(block, totals)

    combined = blocks.union(shared_totals).partitionBy(n_blocks)
    return combined.mapPartitionsWithIndex(
        update_partition, preservesPartitioning=True
    ).persist(StorageLevel.MEMORY_AND_DISK)


def _reduce_shard(shard: int, items: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
    """Sum a shard's partial statistics and emit, for each block, the totals of the features it sent."""
    if not (messages := sorted((message for _, message in items), key=itemgetter(0))):
        return
    block_ids, indices, partials = zip(*messages)
    totals = np.zeros(
        (len(partials[0]), max(idx[-1] for idx in indices) + 1), partials[0].dtype
    )
    for idx, partial in zip(indices, partials):
        totals[:, idx] += partial
    yield from (
        (block_id, (shard, totals[:, idx])) for block_id, idx in zip(block_ids, indices)
    )


def _build_weight_table(spark: SparkSession, blocks: RDD) -> DataFrame:
    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(pickle.loads(payload.as_py()))
            for batch in batches
            for payload in batch[0]
        )

    serialized = blocks.values().map(
        lambda block: [pickle.dumps({"place": block.places, "weight": block.weights})]
    )
    replicas = spark.createDataFrame(serialized, "weights binary").mapInArrow(
        deserialize, _WEIGHTS_SCHEMA
    )
    return pin_columnar(replicas.groupBy("place").agg(F.max("weight").alias("weight")))
