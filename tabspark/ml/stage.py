"""Base class for this package's pipeline stages, with declarative options and persistence.

A stage is an ordinary ``pyspark.ml`` transformer, estimator or model, so it works with the built-in ``Pipeline``,
``ParamGridBuilder`` and ``CrossValidator``. To write one, declare its options::

    class Doubler(Stage, Transformer):
        column = Option("the column to double")

        def _transform(self, df):
            return df.withColumn(self.options.column, 2 * df[self.options.column])

A model's fitted state is also stored in options, and may include arrays, dataclasses and DataFrames.
"""

from __future__ import annotations

from types import SimpleNamespace
from typing import Any

from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)

from tabspark.ml.saving import load_value, save_value

_REQUIRED = object()


class Option(Param):
    """A ``Param`` that takes its name from the attribute it is assigned to."""

    def __init__(self, doc: str, default: Any = _REQUIRED) -> None:
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """A pipeline stage that accepts its options as keyword arguments and can save and load them."""

    def __init__(self, **options: Any) -> None:
        super().__init__()
        defaults = {param.name: param.default for param in self.params}
        unknown = sorted(options.keys() - defaults.keys())
        missing = [
            name
            for name, default in defaults.items()
            if default is _REQUIRED and name not in options
        ]
        if unknown or missing:
            raise TypeError(
                f"{type(self).__name__}: unknown options {unknown}, missing options {missing}"
            )
        self._set(**(defaults | options))

    @property
    def options(self) -> SimpleNamespace:
        """The current value of every option."""
        return SimpleNamespace(
            **{param.name: value for param, value in self.extractParamMap().items()}
        )

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    """Writes the options first, then the metadata that ``pyspark.ml`` uses to identify a stage."""

    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        save_value(self.sparkSession, path, vars(self.stage.options))
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, paramMap={}
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[Stage]) -> None:
        super().__init__()
        self.stage_class = stage_class

    def load(self, path: str) -> Stage:
        return self.stage_class(**load_value(self.sparkSession, path))
