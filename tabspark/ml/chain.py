"""A pipeline with named steps and optional row count validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame

from tabspark.ml.stage import Option, Stage
from tabspark.operators.checks import require_row_count
from tabspark.session import map_concurrently


def fit_each(estimator: Estimator, dfs: Sequence[DataFrame]) -> list[Transformer]:
    """Fit one model per DataFrame, using the estimator's ``fit_together`` to share work, or else concurrently."""
    if hasattr(estimator, "fit_together"):
        return estimator.fit_together(dfs)
    return map_concurrently(dfs[0].sparkSession, estimator.fit, dfs)


class Chain(Stage, Estimator):
    """Fits a sequence of ``pyspark.ml`` transformers and estimators, each on the output of the previous step."""

    steps = Option("the steps by name, in order; a step may itself be a chain")
    check_rows = Option(
        "count the rows after every step, and fail if their number changed", False
    )

    def _fit(self, df: DataFrame) -> ChainModel:
        return self.fit_together([df])[0]

    def fit_together(self, dfs: Sequence[DataFrame]) -> list[ChainModel]:
        """Fit one model per DataFrame, step by step, so that each step receives all the DataFrames at once."""
        options, spark = self.options, dfs[0].sparkSession
        expected_counts = [df.count() if options.check_rows else None for df in dfs]
        fitted: dict[str, list[Transformer]] = {}
        for name, step in options.steps.items():
            fitted[name] = (
                fit_each(step, dfs)
                if isinstance(step, Estimator)
                else [step] * len(dfs)
            )
            if options.check_rows or len(fitted) < len(options.steps):
                tasks = [
                    (name, *args) for args in zip(fitted[name], dfs, expected_counts)
                ]
                dfs = map_concurrently(spark, lambda args: _apply_step(*args), tasks)
        return [
            ChainModel(
                steps={name: models[i] for name, models in fitted.items()},
                check_rows=options.check_rows,
            )
            for i in range(len(dfs))
        ]


class ChainModel(Stage, Model):
    """A fitted chain. Use ``model[name]`` to look up a step."""

    steps = Option("the fitted steps by name, in order")
    check_rows = Option(
        "count the rows after every step, and fail if their number changed", False
    )

    def __getitem__(self, name: str) -> Transformer:
        return self.options.steps[name]

    @property
    def assembler(self) -> Transformer | None:
        """The last step that defines ``feature_names``, including steps in nested chains."""
        steps = (
            step.assembler if isinstance(step, ChainModel) else step
            for step in self.options.steps.values()
        )
        return next(
            (
                step
                for step in reversed(list(steps))
                if hasattr(type(step), "feature_names")
            ),
            None,
        )

    @property
    def feature_names(self) -> list[str]:
        """The feature names from ``assembler``, in order, or an empty list if there is no assembler."""
        return [] if self.assembler is None else self.assembler.feature_names

    def _transform(self, df: DataFrame) -> DataFrame:
        expected_count = df.count() if self.options.check_rows else None
        for name, step in self.options.steps.items():
            df = _apply_step(name, step, df, expected_count)
        return df


def _apply_step(
    name: str, step: Transformer, df: DataFrame, expected_count: int | None
) -> DataFrame:
    result_df = step.transform(df)
    if expected_count is not None:
        require_row_count(result_df, expected_count, f"the output of step '{name}'")
    return result_df
