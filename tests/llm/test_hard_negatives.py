import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tabspark.llm import vector_blocks
from tabspark.llm.hard_negatives import NegativeMiner
from tabspark.llm.hilbert import hilbert_keys
from tabspark.llm.jobs import hard_negatives
from tabspark.llm.jobs_sql import HARD_NEGATIVES
from tabspark.llm.vector_blocks import VectorBlocks
from tabspark.operators.checks import DataValidationError
from tests.helpers import assert_matches_sql, collect_rows
from tests.llm.corpora import with_conflicting_columns

ANCHOR_FILTER = "vec_id % 10 = 0"


def embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    ).repartition(3)


def reference_hard_negatives(rows):
    valid_rows = [
        (vec_id, [int(np.floor(256 * x)) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and np.isfinite(np.array(vector, float)).all()
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % 10 == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        )
        for positive_score, positive_id in [
            (-s, vec_id)
            for s, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ][:5]:
            negatives = [
                (vec_id, -s)
                for s, vec_id, label in ranked
                if label != anchor_label
                and 50 * positive_score <= -100 * s <= 95 * positive_score
            ]
            yield from (
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(negatives[:3], 1)
            )


@pytest.mark.parametrize(("width", "n_bits"), [(1, 8), (2, 4), (3, 3), (5, 2), (9, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(width, n_bits):
    cells = np.array(list(itertools.product(range(2**n_bits), repeat=width)))
    keys = [bytes(key) for key in hilbert_keys(cells, n_bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "size", [0.01, 1.0, 1e5], ids=["many ties", "ordinary", "beyond doubles"]
)
def test_mining_matches_brute_force_with_small_blocks_and_batches(
    spark, monkeypatch, size
):
    monkeypatch.setattr(vector_blocks, "BLOCK_CELLS", 64)
    monkeypatch.setattr(vector_blocks, "BATCH_BYTES", 12_000)
    rng = np.random.default_rng(0)
    vectors = size * rng.normal(size=(600, 4))
    vectors[::3] = vectors[0]
    rows = [
        (i - 100, vector.tolist(), int(rng.integers(3)))
        for i, vector in enumerate(vectors)
    ]
    rows += [
        (1000, None, 1),
        (1010, [size] * 4, None),
        (None, [size] * 4, 1),
        (1020, [size, None], 1),
        (1030, [np.nan] * 4, 1),
        (1040, [np.inf] * 4, 2),
        (1050, [], 0),
        (1060, [size], 0),
        (1070, [size] * 4, 77),
        (1080, [size] * 4, 88),
        (1081, [-size] * 4, 88),
        rows[10],
        rows[11],
    ]
    negatives_df = NegativeMiner().mine(
        with_conflicting_columns(embeddings(spark, rows)), expr(ANCHOR_FILTER)
    )
    assert sorted(collect_rows(negatives_df)) == sorted(reference_hard_negatives(rows))


def test_zone_maps_prune_most_blocks_and_files_for_structured_vectors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_blocks, "BLOCK_CELLS", 60)
    monkeypatch.setattr(vector_blocks, "FILE_CELLS", 900)
    vectors = np.random.default_rng(1).normal(size=(6000, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [
        (vec_id, 0, vec_id == 0, vector.tolist())
        for vec_id, vector in enumerate(vectors)
    ]
    vectors_df = spark.createDataFrame(
        rows, "id long, label long, is_anchor boolean, vector array<double>"
    )
    blocks = VectorBlocks.write(vectors_df, 256, str(tmp_path / "blocks"))
    anchor_df = blocks.anchors(5).withColumn("anchor", lit(0).cast("long")).checkpoint()

    windows = vector_blocks._AnchorWindows.of(
        anchor_df.toArrow(), 3, 1, True, blocks.reach
    )
    zones = list(vector_blocks._iter_blocks(blocks.table.toArrow().to_batches()))
    candidate_files = [
        zone["file"] for zone in zones if len(windows.reached_by(zone, windows.lows))
    ]
    assert len(candidate_files) < len(zones) / 5
    top_k_df = blocks.best(anchor_df, 1, 5, same_label=True)
    pruned_paths = [
        path
        for path in tmp_path.glob("blocks/file=*/*.parquet")
        if int(path.parent.name[5:]) not in candidate_files
    ]
    assert len(pruned_paths) >= 8
    for path in pruned_paths:
        path.write_text("spoilt on purpose, so that reading it would fail")
    scores = np.floor(256 * vectors[1:]) @ np.floor(256 * vectors[0])
    assert [row.id for row in top_k_df.orderBy("rank").collect()] == list(
        1 + np.argsort(-scores, kind="stable")[:5]
    )


def test_supports_string_labels_custom_columns_and_custom_score_range(spark):
    rows = [
        (1, [4.0], "cat"),
        (2, [5.0], "cat"),
        (3, [5.0], "dog"),
        (4, [4.0], "dog"),
        (5, [3.0], "dog"),
    ]
    df = spark.createDataFrame(rows, "`a.id` int, v array<float>, kind string")
    miner = NegativeMiner(
        n_positives=1, lowest_percent=80, highest_percent=100, scale=1
    )
    negatives_df = miner.mine(
        df, col("`a.id`") == 1, key="a.id", vector="v", label="kind"
    )
    assert sorted(collect_rows(negatives_df)) == [
        (1, 2, 1, 3, 20, 20),
        (1, 2, 2, 4, 20, 16),
    ]


def test_empty_input_returns_no_rows_and_score_overflow_raises(spark):
    assert NegativeMiner().mine(
        embeddings(spark, []), expr(ANCHOR_FILTER)
    ).toArrow().shape == (0, 6)
    with pytest.raises(DataValidationError, match="too large"):
        NegativeMiner().mine(embeddings(spark, [(0, [1e308], 1)]), expr(ANCHOR_FILTER))


def test_job_matches_sql(spark, small_dir):
    assert_matches_sql(hard_negatives(spark, small_dir), small_dir, HARD_NEGATIVES)
