"""Helpers for building safely escaped Spark SQL fragments.

Operators that touch every column of a wide table write their expressions as SQL: a string takes one JVM call,
whereas the same expression built from Column objects takes thousands.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Render a SQL literal. Strings are hex-encoded so that escape rules and parser settings cannot alter them."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    return f"{value:d}L"


def array(exprs: Iterable[str], element_type: str) -> str:
    """Build an array of SQL expressions that keeps its element type even when empty."""
    elements = ", ".join(f"CAST({expr} AS {element_type})" for expr in exprs)
    return (
        f"array({elements})" if elements else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def literal_array(values: Iterable[str | float | None], element_type: str) -> str:
    """Build a SQL array of literals."""
    return array(map(literal, values), element_type)
