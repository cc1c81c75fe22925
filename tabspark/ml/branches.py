"""Stages that connect custom steps and built-in ``pyspark.ml`` estimators to this package's feature arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, lit, size, struct

from tabspark.functions import sql
from tabspark.functions.matrices import map_matrix
from tabspark.ml import FEATURES
from tabspark.ml.chain import ChainModel
from tabspark.ml.stage import Option, Stage
from tabspark.ml.vectors import (
    ENTRIES_TYPE,
    vector_entries,
    shifted,
    vector_size,
    sparse_vector,
)
from tabspark.session import ship_package


class ListToVector(Stage, Transformer):
    """Converts the ``features`` array, which must have no missing values, to a vector for MLlib estimators."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(FEATURES, array_to_vector(FEATURES))


class RandomRotation(Stage, Estimator):
    """Projects the ``features`` array onto a random orthogonal basis, so that all components have similar variance.

    A linear model with an L2 penalty on its unscaled weights makes the same predictions in any such basis. However,
    MLlib's solver divides each feature by its standard deviation, so with a rare, unrotated indicator feature the
    number of iterations grows with the row count.
    """

    output = Option("the new column of vectors", "rotated")
    seed = Option("decides the axes", 0)

    def _fit(self, df: DataFrame) -> RandomRotationModel:
        (n_features,) = df.select(size(FEATURES)).first() or [0]
        axes, _ = np.linalg.qr(
            np.random.default_rng(self.options.seed).normal(
                size=(n_features, n_features)
            )
        )
        return RandomRotationModel(axes=axes, output=self.options.output)


class RandomRotationModel(Stage, Model):
    """Adds the rotated features as a vector column and leaves ``features`` unchanged."""

    axes = Option("an orthogonal matrix with one new axis in each column")
    output = Option("the new column of vectors", "rotated")

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        axes = self.options.axes
        rotated = map_matrix(
            FEATURES, len(axes), partial(_project_onto_axes, axes), "array<double>"
        )
        return df.withColumn(self.options.output, array_to_vector(rotated))


def _project_onto_axes(axes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Project with ``einsum``, whose rounding, unlike ``matmul``'s, does not depend on a row's position in the batch."""
    return np.einsum("ij,jk->ik", points, axes)


class Standardiser(Stage, Estimator):
    """Computes each column's mean and sample standard deviation."""

    columns = Option("the numeric columns to standardise, with their gaps filled")

    def _fit(self, df: DataFrame) -> StandardiserModel:
        columns = self.options.columns
        moment_exprs = (
            f"array(avg({c}), if(min({c}) < max({c}), stddev_samp({c}), NULL))"
            for c in map(sql.quote, columns)
        )
        return StandardiserModel(
            moments=dict(zip(columns, df.selectExpr(*moment_exprs).first()))
        )


class StandardiserModel(Stage, Model):
    """Standardises columns in place. A column whose training standard deviation is null, 0 or non-finite becomes 0."""

    moments = Option("the mean and the standard deviation by column")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: (
                    (col(sql.quote(name)) - mean) / stddev
                    if stddev and math.isfinite(stddev)
                    else lit(0.0)
                )
                for name, (mean, stddev) in self.options.moments.items()
            }
        )


@dataclass(frozen=True)
class Branch:
    """A set of input columns and an optional transformer, estimator or chain to apply to them.

    The branch's features are the array or vector that the step writes to ``output``. If it writes no such column, the
    transformed input columns are used instead. A step must pass through any columns that it does not use.
    """

    columns: Sequence[str]
    step: Estimator | Transformer | None = None
    output: str = FEATURES

    @property
    def assembler(self) -> Transformer | None:
        """The stage of the fitted step that may provide feature names."""
        return self.step.assembler if isinstance(self.step, ChainModel) else self.step

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the fitted step and return a DataFrame with the branch's features in ``output``."""
        result_df = df if self.step is None else self.step.transform(df)
        if self.output in result_df.columns:
            return result_df
        return result_df.withColumn(
            self.output, expr(sql.array(map(sql.quote, self.columns), "DOUBLE"))
        )

    def measure(self, df: DataFrame) -> int:
        """Return the number of features that the fitted branch produces."""
        result_df = self.apply(df.limit(1))
        size_row = result_df.select(vector_size(result_df, self.output)).first()
        return (
            size_row[0]
            if size_row
            else getattr(self.assembler, "width", len(self.columns))
        )

    def names(self, branch_name: str, width: int) -> list[str]:
        """Return the step's feature names or else the column names, or numbered names if the count is not ``width``."""
        names = getattr(self.assembler, "feature_names", None) or self.columns
        return (
            list(names)
            if len(names) == width
            else [f"{branch_name}_{index}" for index in range(width)]
        )

    def name_table(
        self, spark: SparkSession, branch_name: str, width: int
    ) -> DataFrame:
        """Return the feature names as ``feature_no`` and ``name`` rows, without collecting a large vocabulary."""
        if getattr(self.assembler, "width", None) == width:
            return self.assembler.name_table(spark)
        return spark.createDataFrame(
            enumerate(self.names(branch_name, width)), "feature_no long, name string"
        )


class FeatureUnion(Stage, Estimator):
    """Builds ``features`` by concatenating branches, each fitted on its own columns only. Other columns are ignored."""

    branches = Option("the branches by name, in feature order")
    sparse = Option(
        "give a sparse vector for stock learners, not a list; no branch's vector is then expanded",
        False,
    )

    def _fit(self, df: DataFrame) -> FeatureUnionModel:
        fitted, widths = {}, {}
        for name, branch in self.options.branches.items():
            branch_df = df.select(*map(sql.quote, branch.columns))
            fitted[name] = (
                replace(branch, step=branch.step.fit(branch_df))
                if isinstance(branch.step, Estimator)
                else branch
            )
            widths[name] = fitted[name].measure(branch_df)
        return FeatureUnionModel(
            branches=fitted, widths=widths, sparse=self.options.sparse
        )


class FeatureUnionModel(Stage, Model):
    """Adds the ``features`` column. Branches are applied sequentially to the same rows, so no join is needed."""

    branches = Option("the fitted branches by name, in feature order")
    widths = Option("the number of features by branch")
    sparse = Option("give a sparse vector, not a list", False)

    @property
    def width(self) -> int:
        """The total number of features."""
        return sum(self.options.widths.values())

    @property
    def _first_places(self) -> dict[str, int]:
        return dict(
            zip(
                self.options.widths, accumulate(self.options.widths.values(), initial=0)
            )
        )

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in order."""
        branches = self.options.branches
        widths = self.options.widths
        return [
            feature
            for name, branch in branches.items()
            for feature in branch.names(name, widths[name])
        ]

    def name_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with each feature's ``feature_no`` and ``name``. Scales to any number of features."""
        options = self.options
        name_dfs = (
            options.branches[name]
            .name_table(spark, name, options.widths[name])
            .selectExpr(f"feature_no + {offset} AS feature_no", "name")
            for name, offset in self._first_places.items()
        )
        return reduce(DataFrame.union, name_dfs)

    def _transform(self, df: DataFrame) -> DataFrame:
        row_col = f"_row_{self.uid}"
        features_col = f"_features_{self.uid}"
        sparse = self.options.sparse
        result_df = df.select(
            struct("*").alias(row_col),
            array()
            .cast(ENTRIES_TYPE if sparse else "array<double>")
            .alias(features_col),
        )
        for branch, offset in zip(
            self.options.branches.values(), self._first_places.values()
        ):
            result_df = branch.apply(
                result_df.select(
                    row_col,
                    features_col,
                    *(col(row_col)[c].alias(c) for c in branch.columns),
                )
            )
            branch_features = (
                shifted(vector_entries(result_df, branch.output), offset)
                if sparse
                else _to_double_array(result_df, branch.output)
            )
            result_df = result_df.select(
                row_col, concat(features_col, branch_features).alias(features_col)
            )
        features = (
            sparse_vector(self.width, col(features_col))
            if sparse
            else col(features_col)
        )
        return (
            result_df.select(f"{row_col}.*", features_col)
            .withColumn(FEATURES, features)
            .drop(features_col)
        )


def _to_double_array(df: DataFrame, column: str) -> Column:
    is_vector = isinstance(df.schema[column].dataType, VectorUDT)
    return vector_to_array(column) if is_vector else col(column).cast("array<double>")
