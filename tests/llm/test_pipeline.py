"""The password and low-quality text in this module are synthetic test data."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tabspark.storage import pin_columnar
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    read_rows,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
STAGES = dict(corpus_pipeline.STAGES)


def documents(spark, rows):
    return table(
        spark,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def survivors(spark, tiny_dir):
    return sorted(corpus_pipeline.run(spark, tiny_dir).collect())


def test_pipeline_deduplicates_encodes_and_retains_most_high_quality_documents(
    survivors, tiny_dir
):
    labels = dict(read_rows(tiny_dir, "labels", "doc_id", "quality"))
    retained_ids = {row.doc_id for row in survivors}
    assert len(retained_ids) == len({row.text for row in survivors}) == len(survivors)
    assert sum(
        doc_id in retained_ids for doc_id in labels if labels[doc_id]
    ) >= 0.75 * sum(labels.values())
    assert all(
        row.round_trip and row.n_tokens > 0 and row.n_chars == len(row.text)
        for row in survivors
    )


def test_stages_filter_and_redact_expected_documents(spark, survivors, tiny_dir):
    a, b, c, d, *_ = (
        row.text
        for row in survivors
        if 1500 < row.n_chars < 3000 and "[" not in row.text
    )
    benchmark_text = max(
        (text for (text,) in read_rows(tiny_dir, "benchmark", "text")), key=len
    )
    texts = [
        a,
        "!! ".join(b.upper().split()),
        a,
        f"{a} The end.",
        f"{c} {benchmark_text}",
        f"{d} passwd: madeup",
    ]
    docs, ids_per_stage = documents(spark, enumerate(texts, 1)), []
    for stage in STAGES.values():
        docs = pin_columnar(stage(spark, docs, tiny_dir))
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_per_stage == [[1, 3, 4, 5, 6], [1, 5, 6], [1, 6], [1, 6], [1, 6]]
    assert {row.doc_id: row.text for row in docs.collect()} == {
        1: a,
        6: f"{d} passwd: [SECRET]",
    }


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny_dir, name):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result = STAGES[name](spark, docs, tiny_dir)
    assert result.dtypes[: len(docs.dtypes)] == docs.dtypes
    assert (result.columns == docs.columns) == (name != "sentence_pieces")
    assert all(
        row[column] == "mine"
        for row in result.collect()
        for column in CONFLICTING_COLUMNS
    )
    assert STAGES[name](spark, documents(spark, []), tiny_dir).collect() == []
