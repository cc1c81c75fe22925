"""Similarity self-join of a corpus on the Jaccard similarity of word shingles.

Identical texts are collapsed into one node. Nodes that collide in a hot prefix bucket of the LSH forest form a group,
and every other node joins the group of its largest bucket. Groups are hash-partitioned into blocks of bounded size. A
tile compares the shingle sets of two blocks exactly, and returns one row per text: its link count, and one text that it
is connected to. Every pair belongs to one tile, so pairs are counted once and never materialised.

A text is compared with a block of another group only if it has a candidate there, so a long chain costs a few tiles per
text. In a large group, the texts close to the consensus are provably linked, and are not compared with each other.
Deduplication needs the classes (connected components) but no counts, so it skips tiles that are already connected.

Tokenisation ignores case and ASCII punctuation. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tabspark.functions.sql import quote
from tabspark.llm.batches import make_arrow_udf, offsets_to_segment_ids, run_start_mask
from tabspark.llm.columns import content_hash, join_by_content_hash, clean_text
from tabspark.llm.components import connected_components
from tabspark.llm.lsh_forest import LshForest
from tabspark.operators.columns import unique_column_name
from tabspark.operators.joins import lookup_join
from tabspark.storage import checkpoint, pin_columnar

# Approximate limits on the number of texts and bytes of text per block. A tile compares two blocks.
BLOCK_TEXTS = 256
BLOCK_BYTES = 4 * 2**20

# A prefix bucket with more texts than this is considered hot.
CROWD_TEXTS = 64

# Maximum number of cells of the text-by-shingle matrix that a tile multiplies at a time.
_MATRIX_CELLS = 2**22

# Fan-out of the tree formed by a group's blocks. Connected components converge quickly on a shallow tree.
_CHILDREN = 16

_Verifier = Callable[[DataFrame, DataFrame, float], DataFrame]


def jaccard_join(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return the key, ``class_id``, ``class_size`` and ``n_links`` of every row.

    Two rows are linked if their texts are identical or their similarity is at least the forest's threshold.
    ``n_links`` counts a row's links. A class is a connected component of linked rows, and its id is their lowest key.

    Null text is treated as empty. Texts without words link only to identical texts, and long texts are not truncated.
    Repeated rows count as ordinary duplicates. A class whose keys are all null has a null id. Other columns are
    ignored, and empty input gives empty output.
    """
    df = docs.select(col(quote(key)).alias("key"), col(quote(text)).alias("text"))
    linked = _find_linked_texts(df, forest, _count_links).selectExpr(
        "address",
        "class_id",
        "class_size",
        "copies - 1 + coalesce(n_near, 0) AS n_links",
    )
    return join_by_content_hash(df, "text", linked, "linked").select(
        col("key").alias(key),
        coalesce("linked.class_id", "key").alias("class_id"),
        coalesce("linked.class_size", lit(1)).alias("class_size"),
        coalesce("linked.n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep exactly one row of each ``jaccard_join`` class, with all its columns unchanged.

    The row with the lowest key is kept, nulls last. Ties are broken by content, so row order never affects the result.
    """
    df = docs.select(col(quote(key)).alias("key"), col(quote(text)).alias("text"))
    temp_name = unique_column_name(docs, "linked")
    linked_col = col(temp_name)
    classes = _find_linked_texts(df, forest, _find_components).select(
        "address", "class_id", "leads"
    )
    joined = join_by_content_hash(docs, text, classes, temp_name)
    min_key_rows = joined.filter(
        linked_col.leads.isNotNull() & col(quote(key)).eqNullSafe(linked_col.class_id)
    )
    tied_rows = min_key_rows.select(
        linked_col.leads.alias("leads"), struct(*map(quote, docs.columns)).alias("row")
    )
    deduped = tied_rows.groupBy("leads").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return (
        joined.filter(linked_col.isNull())
        .drop(temp_name)
        .union(deduped.select("row.*"))
    )


def _find_linked_texts(
    df: DataFrame, forest: LshForest, verify: _Verifier
) -> DataFrame:
    """Return the linked texts, keyed by ``address``. ``leads`` is the component id on each class's representative."""
    signatures = forest.with_signature(df.withColumn("text", clean_text("text")))
    nodes = pin_columnar(
        signatures.groupBy(
            content_hash(col("text")).alias("address"),
            octet_length("text").alias("bytes"),
        )
        .agg(
            count("*").alias("copies"),
            F.min("key").alias("key"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    collisions = pin_columnar(forest.meetings(nodes.select("node", "signature")))
    texts = _shingle_candidates(df, nodes.join(_groups(collisions), "node"), forest)
    near_duplicates = verify(texts, collisions, forest.threshold)
    linked = checkpoint(
        nodes.join(near_duplicates, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "node"))
        .drop("node", "bytes", "signature")
    )
    summaries = linked.groupBy("component").agg(
        F.min(struct(isnull("key"), "key", "address")).alias("first"),
        F.sum("copies").alias("class_size"),
    )
    leads = when(col("address") == col("first.address"), col("component"))
    return lookup_join(linked, summaries, ["component"]).withColumns(
        {"class_id": col("first.key"), "leads": leads}
    )


def _groups(meetings: DataFrame) -> DataFrame:
    """Assign each candidate ``node`` to a ``group``. All texts in a hot bucket get the same group."""
    hot_groups = connected_components(
        meetings.filter(col("n_met") > CROWD_TEXTS).selectExpr(
            "node AS a", "first AS b"
        )
    )
    largest_buckets = meetings.groupBy("node").agg(
        F.max(struct("n_met", "first")).first.alias("first")
    )
    return largest_buckets.join(hot_groups, "node", "left").select(
        "node", coalesce("component", "first").alias("group")
    )


def _shingle_candidates(
    df: DataFrame, candidates: DataFrame, forest: LshForest
) -> DataFrame:
    """Add each candidate's distinct ``shingles`` and materialise the result."""
    candidates = checkpoint(
        candidates.select("address", "node", "copies", "bytes", "group")
    )
    texts = join_by_content_hash(df, "text", candidates, "candidate").filter(
        "candidate IS NOT NULL"
    )
    distinct_texts = texts.select(
        "candidate.*", clean_text("text").alias("text")
    ).dropDuplicates(["node"])
    shingle_udf = make_arrow_udf(df.sparkSession, forest.shingles, pa.list_(pa.int64()))
    return pin_columnar(
        distinct_texts.withColumn("shingles", array_distinct(shingle_udf("text"))).drop(
            "text"
        )
    )


def _count_links(texts: DataFrame, meetings: DataFrame, threshold: float) -> DataFrame:
    """Return each linked ``node`` with its ``component`` and ``n_near``, its count of similar but not identical rows."""
    cliques = pin_columnar(_find_core_cliques(texts, threshold))
    blocks = _assign_blocks(
        lookup_join(texts, cliques, ["node"]), settled=col("anchor").isNotNull()
    )
    tiles = _tiles_within_groups(blocks, _blocks_to_compare()).union(
        _build_cross_group_tiles(blocks, meetings)
    )
    verified = pin_columnar(_compare_tiles(tiles, threshold).unionByName(cliques))
    components = connected_components(_to_edges(verified))
    return components.join(
        verified.groupBy("node").agg(F.sum("n_links").alias("n_near")), "node"
    )


def _find_core_cliques(texts: DataFrame, threshold: float) -> DataFrame:
    """Return the texts of each large group that provably form a clique, with an ``anchor`` and ``n_links`` within it.

    The consensus is the ``p`` shingles found in a majority of a group's texts, fewer than twice the mean shingle count.
    Two texts with a total of ``m`` missing and ``e`` extra shingles have a similarity of at least ``(p - m) / (p + e)``.
    This bound meets the threshold if it does for each text with its own ``m`` and ``e`` doubled.
    """
    sizes = (
        texts.groupBy("group").agg(count("*").alias("n")).filter(col("n") > BLOCK_TEXTS)
    )
    large_groups = lookup_join(texts, sizes, ["group"]).filter("n IS NOT NULL")
    by_shingle = large_groups.select(
        "group", "n", explode("shingles").alias("shingle")
    ).groupBy("group", "n", "shingle")
    consensus = (
        by_shingle.count()
        .filter("2 * count > n")
        .groupBy("group")
        .agg(collect_list("shingle").alias("consensus"))
    )
    diff_counts = (
        lookup_join(large_groups, consensus, ["group"])
        .filter("consensus IS NOT NULL")
        .selectExpr(
            "node",
            "group",
            "copies",
            "size(consensus) AS p",
            "size(array_except(consensus, shingles)) AS m",
            "size(array_except(shingles, consensus)) AS e",
        )
    )
    members = pin_columnar(diff_counts).filter(
        expr("(p - 2 * m) / (p + 2 * e)") >= threshold
    )
    totals = members.groupBy("group").agg(
        F.min("node").alias("anchor"), F.sum("copies").alias("n_rows")
    )
    return lookup_join(members, totals, ["group"]).selectExpr(
        "node", "anchor", "n_rows - copies AS n_links"
    )


def _find_components(
    texts: DataFrame, meetings: DataFrame, threshold: float
) -> DataFrame:
    """Return the components of ``_count_links`` without counts, at a cost linear in a near-duplicate cluster's size.

    Within a group, the first pass compares each block only with itself and its tree neighbours, which connects nearly
    all of a cluster. The second pass compares only the texts outside the group's largest component with all the others.
    """
    blocks = _assign_blocks(texts, settled=lit(False))
    tiles = _tiles_within_groups(blocks, _neighbouring_blocks()).union(
        _build_cross_group_tiles(blocks, meetings)
    )
    components = connected_components(_to_edges(_compare_tiles(tiles, threshold)))

    large_groups = (
        blocks.filter("n_blocks > 2")
        .select(texts.columns)
        .join(components.toDF("node", "so_far"), "node", "left")
    )
    large_groups = large_groups.withColumn("so_far", coalesce("so_far", "node"))
    by_group = large_groups.groupBy("group", "so_far").count().groupBy("group")
    sizes = by_group.agg(
        count("*").alias("n_classes"),
        F.max(struct("count", "so_far")).so_far.alias("largest"),
    )
    disconnected_groups = checkpoint(sizes.filter("n_classes > 1"))
    if disconnected_groups.isEmpty():
        return components
    unresolved = lookup_join(large_groups, disconnected_groups, ["group"]).filter(
        "largest IS NOT NULL"
    )
    recheck_tiles = _tiles_within_groups(
        _assign_blocks(unresolved, settled=expr("so_far = largest")),
        _blocks_to_compare(),
    )
    return connected_components(
        _to_edges(_compare_tiles(recheck_tiles, threshold)).union(components)
    )


def _to_edges(verified: DataFrame) -> DataFrame:
    return verified.selectExpr("node AS a", "anchor AS b")


def _assign_blocks(texts: DataFrame, settled: Column) -> DataFrame:
    """Hash-partition each ``group`` into ``n_blocks``. The first ``n_open`` hold the texts that are not ``settled``."""

    def count_blocks(cond: Column) -> Column:
        return ceil(
            greatest(
                count_if(cond) / BLOCK_TEXTS,
                F.sum(when(cond, col("bytes"))) / BLOCK_BYTES,
            )
        )

    block_counts = texts.groupBy("group").agg(
        count_blocks(~settled).alias("n_open"),
        (count_blocks(~settled) + count_blocks(settled)).alias("n_blocks"),
    )
    node_hash = xxhash64("node")
    settled_block = col("n_open") + pmod(node_hash, col("n_blocks") - col("n_open"))
    block = when(settled, settled_block).otherwise(pmod(node_hash, "n_open"))
    joined = lookup_join(texts, block_counts, ["group"])
    return joined.select(
        "node",
        "copies",
        "bytes",
        "shingles",
        "group",
        "n_open",
        "n_blocks",
        block.alias("block"),
    )


def _neighbouring_blocks() -> Column:
    """Return the ids of a block, its parent and its children: three on average, and both in a two-block group."""
    children = f"sequence({_CHILDREN} * block + 1, {_CHILDREN} * (block + 1))"
    return expr(
        f"array_union(array(block, (block - 1) DIV {_CHILDREN}), filter({children}, b -> b < n_blocks))"
    )


def _blocks_to_compare() -> Column:
    """Return the group's block ids to compare with: all for an open block, only open ones (if any) for a settled one."""
    return expr(
        "if(n_open = 0, array(), sequence(0, if(block < n_open, n_blocks, n_open) - 1))"
    )


def _tiles_within_groups(blocks: DataFrame, other_blocks: Column) -> DataFrame:
    """Replicate each text to the tiles that pair its block with each block in ``other_blocks``."""
    exploded = blocks.withColumn("other", explode(other_blocks))
    return _assign_tiles(exploded, struct("group", col("other").alias("block")))


def _build_cross_group_tiles(blocks: DataFrame, meetings: DataFrame) -> DataFrame:
    """Replicate each text to the tiles that pair its block with other groups' blocks holding a candidate for it."""
    node_blocks = blocks.select("node", struct("group", "block").alias("home"))
    small_buckets = meetings.filter(col("n_met") <= CROWD_TEXTS).join(
        node_blocks, "node"
    )
    prefixes = small_buckets.groupBy("prefix").agg(
        collect_list("node").alias("met"), collect_set("home").alias("homes")
    )
    cross_group = prefixes.filter("size(array_distinct(homes.group)) > 1").withColumn(
        "other", explode("homes")
    )
    target_blocks = cross_group.select(explode("met").alias("node"), "other").distinct()
    return _assign_tiles(
        blocks.join(target_blocks, "node").filter("other.group != group"), col("other")
    )


def _assign_tiles(texts: DataFrame, other: Column) -> DataFrame:
    own_block = struct("group", "block")
    tile_key = least(own_block, other).alias("low"), greatest(own_block, other).alias(
        "high"
    )
    side = when(own_block < other, -1).when(own_block > other, 1).otherwise(0)
    return texts.select(*tile_key, side.alias("side"), "node", "copies", "shingles")


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Compare texts exactly across each tile's two sides, or all pairs when a block is paired with itself."""
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _compare_tile(threshold, tile),
        "node long, anchor long, n_links long",
    )


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    nodes, sides, copies = (
        tile[name].to_numpy() for name in ("node", "side", "copies")
    )
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy()
    intersections = _intersection_sizes(shingles)
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold
    np.fill_diagonal(adjacency, False)
    adjacency &= sides[:, None] == -sides
    anchors = nodes
    while not np.array_equal(
        anchors,
        min_anchors := np.where(adjacency, anchors, anchors[:, None]).min(axis=1),
    ):
        anchors = min_anchors
    return pa.table(
        {"node": nodes, "anchor": anchors, "n_links": adjacency @ copies}
    ).filter(adjacency.any(axis=1))


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every two different sets, as the incidence matrix times its transpose."""
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = offsets_to_segment_ids(sets.offsets.to_numpy())[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    width = min(_MATRIX_CELLS // len(sets), n_columns := columns.max(initial=0) + 1)
    for start in range(0, n_columns, width):
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
