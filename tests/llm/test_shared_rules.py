"""Contract tests for operators that add columns: output column names and empty input handling."""

import pytest

from tabspark.llm.batches import BATCH_BYTES, configure_session
from tabspark.llm.decontamination import find_passages
from tabspark.llm.fingerprints import Chunker
from tabspark.llm.jaccard_join import drop_near_duplicates
from tabspark.llm.main_text import extract_main_text
from tabspark.llm.personal_data import Sanitiser
from tabspark.llm.pieces import PieceTokenizer
from tabspark.llm.quality import with_statistics
from tabspark.llm.secret_scan import SecretLedger
from tabspark.operators import joins
from tests.helpers import collect_rows
from tests.llm.corpora import sort_rows, table


def passages(docs):
    return find_passages(
        docs, table(docs.sparkSession, [(1, "write to")]).toDF("item_id", "text")
    )


OPERATORS = {
    "main text": (lambda docs: extract_main_text(docs, "text"), []),
    "personal data": (Sanitiser().sanitise, ["spans", "sanitised_text"]),
    "pieces": (
        lambda docs: PieceTokenizer(docs.sparkSession).encode(docs),
        ["token_ids", "round_trip"],
    ),
    "passages": (
        passages,
        ["n_words", "passages", "n_hit", "item_ids", "contaminated"],
    ),
    "secrets": (lambda docs: SecretLedger(docs.sparkSession).scan(docs), ["findings"]),
    "statistics": (with_statistics, ["statistics"]),
    "fingerprint": (Chunker().with_fingerprint, ["fingerprint"]),
    "near duplicates": (drop_near_duplicates, []),
}

# The email address and password are synthetic.
ROWS = [
    (1, "<p>Write to roe@example.org, password=swordfish."),
    (2, "Nothing here."),
    (3, "Nothing here."),
    (4, None),
]


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_output_columns_and_preserves_others_even_without_broadcast(
    spark, monkeypatch, name
):
    operator, output_columns = OPERATORS[name]
    docs = table(spark, ROWS).selectExpr(
        "*", "'mine' AS _salt", "'mine' AS _salts", "'mine' AS _key_hash"
    )
    baseline_df = operator(docs)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    overwritten_df = operator(
        docs.selectExpr("*", *(f"'stale' AS {column}" for column in output_columns))
    )
    assert (
        overwritten_df.columns
        == baseline_df.columns
        == [*docs.columns, *output_columns]
    )
    assert sort_rows(collect_rows(overwritten_df)) == sort_rows(
        collect_rows(baseline_df)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_expected_columns(spark, name):
    operator, output_columns = OPERATORS[name]
    assert operator(table(spark, [])).toArrow().to_pydict() == dict.fromkeys(
        ["doc_id", "text", *output_columns], []
    )


def test_configure_session_preserves_user_batch_size_limit(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure_session(session)
    assert session.conf.get(config_key) == str(BATCH_BYTES)
    session.conf.set(config_key, "1000")
    configure_session(session)
    assert session.conf.get(config_key) == "1000"
