"""Shared definition of a missing value: null in any column, or NaN in a floating-point column."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StructField

from tabspark.functions.sql import quote


def is_floating(field: StructField) -> bool:
    """Return whether the column is floating-point and can therefore hold NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def value_or_null(field: StructField) -> str:
    """Return a SQL expression for the column with missing values normalized to null."""
    if is_floating(field):
        return f"nanvl({quote(field.name)}, NULL)"
    return quote(field.name)


def is_missing(field: StructField) -> Column:
    """Return true where the column is null or NaN."""
    return expr(f"{value_or_null(field)} IS NULL")


def is_finite(number: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(number) < math.inf
