"""Model persistence: primitives, arrays and dataclasses go in one JSON file, DataFrames and stages in subfolders."""

from __future__ import annotations

import dataclasses
import importlib
import itertools
import json
from typing import Any

import numpy as np
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabspark import storage
from tabspark.session import map_concurrently

VALUES_FILE = "values.json"


def save_value(spark: SparkSession, folder: str, obj: Any) -> None:
    """Serialize an arbitrarily nested value to ``folder``, which must not already exist."""
    part_names = (f"part{i}" for i in itertools.count())
    tables = {}

    def encode(value: Any) -> Any:
        if isinstance(value, DataFrame):
            tables[part := next(part_names)] = value
            return {"table": part, "schema": value.schema.jsonValue()}
        if isinstance(value, MLWritable):
            value.save(f"{folder}/{(part := next(part_names))}")
            return {"stage": _class_path(value), "folder": part}
        if isinstance(value, np.ndarray):
            return {
                "array": value.tolist(),
                "dtype": value.dtype.str,
                "shape": value.shape,
            }
        if dataclasses.is_dataclass(value):
            fields = {
                field.name: getattr(value, field.name)
                for field in dataclasses.fields(value)
            }
            return {"dataclass": _class_path(value), "fields": encode(fields)}
        if isinstance(value, dict):
            return {"dict": {key: encode(item) for key, item in value.items()}}
        if isinstance(value, (list, tuple)):
            return list(map(encode, value))
        return value

    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    payload = json.dumps(encode(obj)).encode()
    map_concurrently(
        spark, lambda part: tables[part].write.parquet(f"{folder}/{part}"), tables
    )
    storage.write_bytes(spark, f"{folder}/{VALUES_FILE}", payload)


def load_value(spark: SparkSession, folder: str) -> Any:
    """Load a value written by ``save_value``. Tuples are deserialized as lists."""

    def decode(value: Any) -> Any:
        match value:
            case {"table": part, "schema": schema}:
                return spark.read.schema(StructType.fromJson(schema)).parquet(
                    f"{folder}/{part}"
                )
            case {"table": part}:
                return spark.read.parquet(f"{folder}/{part}")
            case {"stage": class_path, "folder": part}:
                return _resolve_class(class_path).load(f"{folder}/{part}")
            case {"array": items, "dtype": dtype, "shape": shape}:
                return np.array(items, dtype).reshape(shape)
            case {"dataclass": class_path, "fields": fields}:
                return _resolve_class(class_path)(**decode(fields))
            case {"dict": items}:
                return {key: decode(item) for key, item in items.items()}
            case list():
                return list(map(decode, value))
        return value

    return decode(json.loads(storage.read_bytes(spark, f"{folder}/{VALUES_FILE}")))


def _class_path(value: Any) -> str:
    return f"{type(value).__module__}:{type(value).__name__}"


def _resolve_class(path: str) -> type:
    module, name = path.split(":")
    cls = getattr(importlib.import_module(module), name)
    if not (dataclasses.is_dataclass(cls) or issubclass(cls, MLReadable)):
        raise TypeError(f"{path} cannot be part of a saved value")
    return cls
