import hashlib
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabspark.llm import decontamination
from tabspark.llm.decontamination import decontaminate, find_passages
from tabspark.llm.fm_index import FmIndex, suffix_array
from tabspark.llm.jobs import benchmark_contamination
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

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
QUESTION = " ".join(f"q{n}" for n in range(20))
BENCHMARK = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Short Ítem"),
    (None, "nameless"),
    (3, None),
    (4, "..."),
    (5, "la " * 13),
    (6, "q18 q19 onward"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, f"𝒳é {QUESTION.upper().replace(' ', ', ')} onward end"),
    (21, QUESTION[: QUESTION.index(" q12")]),
    (22, "short ítem"),
    (23, "x " * 38 + "SHORT-Ítem"),
    (24, "é " * 38 + "(short Ítem) y"),
    (25, "la " * 500),
    (26, f"{LONG_TEXT} {QUESTION}."),
    (27, "a nameless short"),
    (28, "Ítem"),
    (29, make_prose(1, 300)),
]


def reference_contamination(rows, benchmark):
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[tuple(words[start : start + 13])] |= {str(item_id)} - {
                "None"
            }
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(st.sampled_from([-1, 1, 2, 3, 4]), min_size=1, max_size=4),
)
def test_fm_index_matches_brute_force_search(symbols, pattern):
    text = [4, *symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FmIndex(np.array(text))
    length = np.array([len(pattern)])
    (row,), (count,) = index.search(np.array(pattern), length, length)
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 100])
def test_find_passages_matches_reference_for_any_block_size(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    result_df = find_passages(
        with_conflicting_columns(table(spark, ROWS, partitions=1)),
        table(spark, BENCHMARK, ITEM_SCHEMA),
    )
    rows = collect_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )
    assert sort_rows(rows) == sort_rows(reference_contamination(ROWS, BENCHMARK))


def collect_contamination(spark):
    result_df = find_passages(table(spark, ROWS), table(spark, BENCHMARK, ITEM_SCHEMA))
    return sort_rows(
        map(
            tuple,
            result_df.select(
                "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
            ).collect(),
        )
    )


def test_shard_is_indexed_once_for_all_benchmark_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)
    (blocks,) = decontamination._iter_scan_passes(
        spark,
        decontamination._write_benchmark_blocks(
            table(spark, BENCHMARK, ITEM_SCHEMA), 13
        ),
    )
    with mock.patch.object(decontamination, "FmIndex", wraps=FmIndex) as fm_index_spy:
        decontamination._search_shard(
            blocks, decontamination._to_byte_offsets, pa.array(["One short shard."])
        )
    assert len(blocks) >= 3
    assert fm_index_spy.call_count == 1


def test_benchmark_is_not_collected_or_tokenized_on_driver(spark, monkeypatch):
    # These patches only affect the driver, because tasks run in separate worker processes.
    monkeypatch.setattr(decontamination.Words, "of", None)
    monkeypatch.setattr(type(spark.range(0)), "toArrow", None)
    assert collect_contamination(spark) == sort_rows(
        reference_contamination(ROWS, BENCHMARK)
    )


def test_supports_shared_directory_accessible_only_through_spark(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "folder_uri", lambda spark, folder: "viewfs://store/shared"
    )
    assert collect_contamination(spark) == sort_rows(
        reference_contamination(ROWS, BENCHMARK)
    )


def test_drops_contaminated_documents_and_strips_matches_from_others(spark):
    actual = collect_rows(
        decontaminate(
            with_conflicting_columns(table(spark, ROWS)),
            table(spark, BENCHMARK, ITEM_SCHEMA),
        )
    )
    cleaned_texts = {24: "é " * 38 + "() y", 26: f"{LONG_TEXT} ."}
    expected = [
        (doc_id, cleaned_texts.get(doc_id, text))
        for doc_id, text in ROWS
        if doc_id not in (20, 23, 25, 27)
    ]
    assert sort_rows(actual) == sort_rows(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_passages(table(spark, []), table(spark, BENCHMARK, ITEM_SCHEMA)).collect()
        == []
    )
    assert sort_rows(
        collect_rows(decontaminate(table(spark, ROWS), table(spark, [], ITEM_SCHEMA)))
    ) == sort_rows(ROWS)


def test_job_matches_reference(spark, small_dir):
    documents = read_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *id_and_counts, item_ids, contaminated in reference_contamination(
            documents, read_rows(small_dir, "benchmark", *ITEM_SCHEMA.names)
        )
    ]
    assert sorted(
        collect_rows(benchmark_contamination(spark, small_dir).drop("removal_spans"))
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
