"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tabspark.storage import checkpoint, pin_columnar


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, given edges between integer node ids ``a`` and ``b``.

    Each iteration reorders the nodes and merges every node into the minimum of itself and its neighbours. Even a long
    chain therefore shrinks by a constant fraction, and the iteration count is logarithmic in the graph size. Neighbours
    are aggregated before the shuffle, and both sides of every join are materialised, which lets Spark split the skewed
    partition of a high-degree node. A component is labelled with the id of one of its nodes.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        leader = least(
            _node_priority("a", len(mappings)), _node_priority("b", len(mappings))
        )
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"), leader.alias("leader")
        )
        mapping = checkpoint(
            endpoints.groupBy("node").agg(
                min_by("leader.node", "leader.order").alias("component")
            )
        )
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return checkpoint(components) if mappings else components


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return a node's sort key: its id in the first iteration, and a hash afterwards.

    Ordering by id resolves the common case, a star around its lowest node, in one iteration.
    """
    order = xxhash64(node_col, lit(iteration)) if iteration else col(node_col)
    return struct(order.alias("order"), col(node_col).alias("node"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    # A checkpoint would inherit the joins' size estimate, whose digit count triples each iteration until planning stalls.
    return pin_columnar(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "merged"), column, "left")
    return joined.withColumn(column, coalesce("merged", column)).select(df.columns)
