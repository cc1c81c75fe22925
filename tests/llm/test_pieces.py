import os
from itertools import pairwise
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tabspark.llm import merge_dropout
from tabspark.llm.jobs import sentence_pieces
from tabspark.llm.merge_dropout import Vocabulary
from tabspark.llm.pieces import DEFAULT_MODEL, PieceTokenizer
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    make_prose,
    read_rows,
    table,
    with_conflicting_columns,
)

MODEL = SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
)
VOCABULARY = Vocabulary(MODEL)
COMMON_FRAGMENTS = st.sampled_from(
    [" ", "    ", "the", "ing", "a" * 30, "=" * 20, "ción", "\n", "東京", "привет"]
)
RANDOM_FRAGMENTS = st.text(max_size=4).filter(lambda fragment: "▁" not in fragment)
TEXTS = st.lists(
    st.lists(COMMON_FRAGMENTS | RANDOM_FRAGMENTS, max_size=12).map("".join),
    min_size=1,
    max_size=5,
)


def encode(texts, dropout):
    prefixed_texts = pa.array([text and f" {text}" for text in texts])
    return VOCABULARY.encode(
        prefixed_texts, pa.array(range(7, 7 + len(texts))), dropout
    ).to_pylist()


@pytest.fixture(scope="module")
def tokenizer(spark):
    return PieceTokenizer(spark)


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_encoding_without_dropout_matches_sentencepiece(texts):
    assert encode(texts, 0.0) == MODEL.encode(texts, num_threads=1)


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.sampled_from([0.1, 0.5, 1.0]))
def test_vectorised_encoding_matches_heap_encoding_and_round_trips(texts, dropout):
    vectorised_ids = encode(texts, dropout)
    with mock.patch.object(merge_dropout, "LONGEST_IN_STEP", 0):
        assert encode(texts, dropout) == vectorised_ids
    assert [MODEL.decode(ids) if ids else "" for ids in vectorised_ids] == texts


def test_merge_candidates_are_skipped_at_dropout_rate():
    assert len(encode([" ".join("a" * 20_000)], 0.1)[0]) == pytest.approx(
        22_000, abs=150
    )
    assert len(encode(["thinking"], 1.0)[0]) == 9


def test_edge_case_rows_round_trip(spark, tokenizer):
    decoded = tokenizer.decode(
        tokenizer.encode(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    )
    actual = collect_rows(decoded.select("doc_id", "decoded_text", "key"))
    assert sort_rows(actual) == sort_rows(
        (doc_id, text or "", "mine") for doc_id, text in EDGE_CASE_ROWS
    )
    assert tokenizer.decode(tokenizer.encode(table(spark, []))).collect() == []


def test_dropout_depends_on_seed_and_key_but_not_partitioning(spark, tokenizer):
    def encode_duplicates(partitions, seed):
        docs = table(
            spark,
            [(doc_id, make_prose(0, 200)) for doc_id in range(20)],
            partitions=partitions,
        )
        return {
            row.doc_id: tuple(row.token_ids)
            for row in tokenizer.encode(docs, seed=seed).collect()
        }

    assert encode_duplicates(1, 0) == encode_duplicates(5, 0)
    assert (
        len({*encode_duplicates(1, 0).values(), *encode_duplicates(1, 1).values()})
        == 40
    )


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark, tokenizer):
    rows = [
        (None,),
        ([],),
        ([1, *MODEL.encode("hi"), None, 2],),
        ([MODEL.piece_to_id("<0xFF>")],),
    ]
    decoded = tokenizer.decode(spark.createDataFrame(rows, "token_ids array<int>"))
    assert [row.decoded_text for row in decoded.collect()] == ["", "", "hi", "�"]


def test_job_token_ids_decode_with_sentencepiece(spark, tiny_dir):
    rows = collect_rows(sentence_pieces(spark, tiny_dir))
    assert all(
        n_tokens == len(ids) and round_trip_ok
        for _, n_tokens, ids, round_trip_ok in rows
    )
    assert {row[0]: MODEL.decode(row[2]) for row in rows} == dict(
        read_rows(tiny_dir, "documents", "doc_id", "text")
    )


def reference_bpe_encode(text, key, dropout):
    """Encode with naive BPE-dropout: rescan all adjacent pairs each step and merge the best-scoring one not dropped."""

    def is_dropped(byte_offset, piece_id):
        state = key + (byte_offset << 32) ^ piece_id
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state = (state ^ state >> shift) * multiplier % 2**64
        return state >> 32 < int(dropout * 2**32)

    def piece_to_id(piece):
        return MODEL.piece_to_id(piece.replace(" ", "▁"))

    pieces = list(text and f" {text}")
    while candidates := [
        (-MODEL.get_score(merged_id), left)
        for left, merged_id in enumerate(
            piece_to_id(first + second) for first, second in pairwise(pieces)
        )
        if not MODEL.is_unknown(merged_id)
        and not is_dropped(len("".join(pieces[:left]).encode()), merged_id)
    ]:
        left = min(candidates)[1]
        pieces[left : left + 2] = [pieces[left] + pieces[left + 1]]
    with_byte_fallback = (
        (
            [f"<0x{byte:02X}>" for byte in p.encode()]
            if MODEL.is_unknown(piece_to_id(p))
            else [p]
        )
        for p in pieces
    )
    return [piece_to_id(piece) for group in with_byte_fallback for piece in group]


@settings(deadline=None, max_examples=60, derandomize=True)
@given(
    st.lists(COMMON_FRAGMENTS, max_size=10).map("".join), st.sampled_from([0.1, 0.5])
)
def test_encoding_with_dropout_matches_reference(text, dropout):
    texts = [text, make_prose(text, 20)]
    assert encode(texts, dropout) == [
        reference_bpe_encode(doc_text, key, dropout)
        for key, doc_text in enumerate(texts, 7)
    ]
