import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tabspark.llm import jaccard_join as joining
from tabspark.llm.components import connected_components
from tabspark.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tabspark.llm.jobs import near_duplicate_classes
from tabspark.llm.lsh_forest import LshForest
from tabspark.storage import checkpoint
from tests.helpers import collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    make_prose,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
)


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}x{n}" for n in range(start, stop))


def reference_jaccard_clusters(rows):
    tokenized_docs = [split_words((text or "").lower()) for _, text in rows]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else {text or ""}
        )
        for words, (_, text) in zip(tokenized_docs, rows)
    ]
    clusters = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if 5 * overlap >= 4 * (len(shingles[i]) + len(shingles[j]) - overlap):
            degrees[i], degrees[j], merged = (
                degrees[i] + 1,
                degrees[j] + 1,
                clusters[i] | clusters[j],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min((rows[m][0] for m in members if rows[m][0] is not None), default=None)
        for members in clusters
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), cluster_ids, map(len, clusters), degrees)
    )


def make_near_duplicate(seed):
    rng = random.Random(seed)
    words = make_prose("crowd", 150).split()
    for _ in range(rng.randint(0, 4)):
        words[rng.randrange(150)] = f"edit{seed}"
    return " ".join(words)


ROWS = [
    *EDGE_CASE_ROWS,
    (9, LONG_TEXT[5000:]),
    *((100 + n, make_near_duplicate(n)) for n in range(90)),
    *((300 - n, make_numbered_words("chain", 8 * n, 8 * n + 100)) for n in range(40)),
    (400, make_numbered_words("tie", 0, 104)),
    (401, make_numbered_words("tie", 0, 84)),
    (402, make_numbered_words("below", 0, 104)),
    (403, make_numbered_words("below", 0, 83)),
    (404, "Élan VITAL!"),
    (405, "élan, vital"),
    (None, "Élan VITAL!"),
    *((500 + n, f"{make_prose('licence', 60)} {make_prose(n, 60)}") for n in range(30)),
]


def spy_on_row_counts(monkeypatch, func_name):
    """Patch the named function and return a list that records the row count of each DataFrame it returns."""
    original_func = getattr(joining, func_name)
    row_counts = []

    def spy(*args):
        result_df = original_func(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(joining, func_name, spy)
    return row_counts


@pytest.mark.parametrize("crowd_texts", [3, 64])
def test_degrees_and_clusters_match_brute_force_with_tiled_groups(
    spark, monkeypatch, crowd_texts
):
    monkeypatch.setattr(joining, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(joining, "CROWD_TEXTS", crowd_texts)
    result_df = jaccard_join(with_conflicting_columns(table(spark, ROWS)))
    assert sort_rows(collect_rows(result_df)) == sort_rows(
        reference_jaccard_clusters(ROWS)
    )


def test_long_chain_and_dense_cluster_shuffle_few_shingle_sets_per_document(
    spark, monkeypatch
):
    within_counts, across_counts = (
        spy_on_row_counts(monkeypatch, f"_tiles_{scope}_groups")
        for scope in ("within", "across")
    )
    size = 8000
    chain = [(n, make_numbered_words("chain", 8 * n, 8 * n + 100)) for n in range(size)]
    dense_cluster = [
        (size + n, f"{make_numbered_words('alike', 0, 100)} edit{n}")
        for n in range(size)
    ]
    expected = [(n, 0, size, 1 + (0 < n < size - 1)) for n, _ in chain] + [
        (n, size, size, size - 1) for n, _ in dense_cluster
    ]
    assert (
        sorted(collect_rows(jaccard_join(table(spark, chain + dense_cluster))))
        == expected
    )
    assert sum(within_counts + across_counts) < 3 * size


def test_deduplication_keeps_one_row_per_cluster(spark):
    actual = collect_rows(
        drop_near_duplicates(with_conflicting_columns(table(spark, ROWS)))
    )
    representatives = {
        row
        for row, (doc_id, cluster_id, _, _) in zip(
            ROWS, reference_jaccard_clusters(ROWS)
        )
        if doc_id == cluster_id
    }
    assert sort_rows(actual) == sort_rows(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in representatives
    )


def test_deduplicates_dense_cluster_exactly_without_comparing_all_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(joining, "BLOCK_TEXTS", 4)
    shuffled_counts = spy_on_row_counts(monkeypatch, "_tiles_within_groups")
    dense_cluster = [
        (1000 + n, f"{make_prose('alike', 100)} edit{n}") for n in range(300)
    ]
    rows = [*dense_cluster, *ROWS[len(EDGE_CASE_ROWS) + 1 :]]
    representatives = [
        row
        for row, (doc_id, cluster_id, _, _) in zip(
            rows, reference_jaccard_clusters(rows)
        )
        if doc_id == cluster_id
    ]
    assert sort_rows(
        collect_rows(drop_near_duplicates(table(spark, rows)))
    ) == sort_rows(representatives)
    tree_pass_count, unresolved_pass_count = shuffled_counts
    assert tree_pass_count <= 3 * len(rows)
    assert unresolved_pass_count < len(dense_cluster) ** 2 / 4 / 10


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    expected = reference_jaccard_clusters(
        read_rows(small_dir, "documents", "doc_id", "text")
    )
    assert sorted(collect_rows(near_duplicate_classes(spark, small_dir))) == sorted(
        expected
    )


def test_lsh_forest_finds_pairs_at_threshold_and_ignores_shared_boilerplate(spark):
    pairs = [
        (2 * n + side, make_numbered_words(f"p{n}", 0, 54 - 10 * side))
        for n in range(1000)
        for side in (0, 1)
    ]
    boilerplate_rows = [
        (
            5000 + n,
            f"{make_numbered_words('all', 0, 44)} {make_numbered_words(f'own{n}', 0, 60)}",
        )
        for n in range(1000)
    ]
    forest = LshForest()
    signatures_df = checkpoint(
        forest.with_signature(table(spark, pairs + boilerplate_rows)).selectExpr(
            "doc_id AS node", "signature"
        )
    )
    edges = {
        edge
        for edge in collect_rows(forest.meetings(signatures_df).select("node", "first"))
        if edge[0] != edge[1]
    }
    assert edges == {(2 * n + 1, 2 * n) for n in range(1000)}


def test_minhash_collisions_are_independent_and_match_jaccard_similarity():
    texts = [
        make_numbered_words(f"p{n}", 0, 54 - 10 * side)
        for n in range(2000)
        for side in (0, 1)
    ]
    signatures = np.frombuffer(
        b"".join(LshForest()._sign(pa.array(texts)).to_pylist()), "<u4"
    ).reshape(2000, 2, -1)
    collision_rates = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.8, abs=0.003)
    assert collision_rates.std() == pytest.approx(
        (0.8 * 0.2 / signatures.shape[2]) ** 0.5, rel=0.08
    )


def test_min_prefix_length_decreases_with_higher_recall():
    assert [
        LshForest(recall=recall).shortest_prefix for recall in (0.99, 0.9999, 0.999999)
    ] == [8, 6, 4]
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(n_trees=2)


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    edges = spark.range(600).selectExpr(
        "id AS a", "if(id < 300, greatest(id - 1, 0), 599) AS b"
    )
    components = connected_components(edges)
    assert (
        len(str(components._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 100
    )
    summary_df = components.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert sorted(row[1:] for row in collect_rows(summary_df)) == [
        (0, 299, 300),
        (300, 599, 300),
    ]
