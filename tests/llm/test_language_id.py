"""Test language identification against a reference Viterbi decoder and held-out documents, using synthetic languages."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tabspark.llm import language_id
from tabspark.llm.jobs import document_languages
from tabspark.llm.language_id import LanguageIdentifier
from tabspark.llm.scripts import ScriptWords
from tabspark.llm.viterbi import decode_spans
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    sort_rows,
    read_rows,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})
SYLLABLES = {
    "north": "th er ing st an wh",
    "south": "ción la os ue ñ an",
    "east": "ко ст ов на ий",
    "isles": "の 東 京 です",
}


def make_text(language, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (language, make_text(language, seed, 200))
        for language in SYLLABLES
        for seed in range(5)
    ]
    return table(
        spark,
        [*rows, (None, "No language."), ("mute", "123 !"), ("north", None), rows[0]],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(lessons):
    return LanguageIdentifier.fit(with_conflicting_columns(lessons))


def predict_languages(spark, identifier, texts, **options):
    rows = (
        identifier.label(table(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        (row.language, row.language_score, list(map(tuple, row.language_spans)))
        for row in rows
    ]


def reference_viterbi(scores, penalty):
    paths = [(0, [])] * scores.shape[1]
    for emission_scores in scores.tolist():
        best_total, best_path = max(paths, key=lambda path: path[0])
        predecessors = (
            max(path, (best_total - penalty, best_path), key=lambda path: path[0])
            for path in paths
        )
        paths = [
            (total + emission_scores[label], [*path, label])
            for label, (total, path) in enumerate(predecessors)
        ]
    return max(paths, key=lambda path: path[0])[1]


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 700), max_size=5),
    st.integers(1, 4),
    st.sampled_from([0, 3, 40, 10_000]),
)
def test_batched_decoding_matches_reference_viterbi(lengths, n_labels, penalty):
    rng = np.random.default_rng(sum(lengths))
    bounds = np.cumsum([0, *lengths])
    scores = rng.integers(-9, 1, (n_labels, 30), np.int32)
    observations = rng.integers(0, 30, bounds[-1])
    starts, ends, labels = decode_spans(scores, observations, bounds, penalty)
    expected = [
        reference_viterbi(scores.T[observations[a:b]], penalty)
        for a, b in itertools.pairwise(bounds)
    ]
    assert list(np.repeat(labels, ends - starts)) == sum(expected, [])
    assert set(bounds) <= {0, *ends}


@settings(deadline=None, max_examples=100, database=None, derandomize=True)
@given(st.lists(st.text("aÉЖ東𠀀́ 1×", max_size=12), min_size=1, max_size=5))
def test_tokenizes_into_single_script_words(texts):
    words = ScriptWords.of(pa.array(texts))
    pattern = "|".join(
        rf"\p{{{script}}}[\p{{{script}}}\p{{M}}]*"
        for script in ("Latin", "Cyrillic", "Han")
    )
    for i, text in enumerate(texts):
        doc_slice, offset = slice(*words.bounds[i : i + 2]), words.offsets[i]
        tokens = [
            "".join(map(chr, words.letters[slice(*words.spelling_bounds[c : c + 2])]))
            for c in words.codes[doc_slice]
        ]
        actual = list(
            zip(
                words.starts[doc_slice] - offset, words.ends[doc_slice] - offset, tokens
            )
        )
        assert actual == [
            (*match.span(), match[0].lower()) for match in regex.finditer(pattern, text)
        ]


def test_splits_mixed_text_at_language_boundaries(spark, identifier):
    parts = [
        ("north", "Thering " + make_text("north", 7, 40) + " sting"),
        ("south", "Ñción " + make_text("south", 8, 15)),
    ]
    parts += [("east", "Кона"), ("isles", make_text("isles", 9, 4))]
    text = "𝟘 " + ". ".join(part for _, part in parts)
    ((language, score, spans),) = predict_languages(spark, identifier, [text])
    assert identifier.languages == sorted(SYLLABLES)
    assert [(label, text[start:end]) for start, end, label in spans] == parts
    letter_counts = [sum(map(str.isalpha, part)) for _, part in parts]
    assert (language, score) == (
        "north",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )


def test_single_foreign_word_switches_language_only_on_known_script_change_or_low_penalty(
    spark, identifier
):
    texts = [
        f"thering sting {word} whing erst" for word in ("ñciónla", "кона", "λόγος")
    ]
    for penalty, expected_switches in (
        (12, [[], ["east"], []]),
        (1, [["south"], ["east"], []]),
    ):
        predictions = predict_languages(
            spark, identifier, texts, switch_penalty=penalty
        )
        assert [
            [span[2] for span in spans if span[2] != "north"]
            for _, _, spans in predictions
        ] == expected_switches
    assert predict_languages(spark, identifier, ["λόγος"]) == [
        ("east", 0.25, [(0, 5, "east")])
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, identifier):
    docs = with_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, (9, "́ 42")])
    ).selectExpr("*", "1 AS language")
    labelled_df = identifier.label(docs)
    rows = labelled_df.toArrow().to_pylist()
    assert labelled_df.columns == [*docs.columns, "language_score", "language_spans"]
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        letter_positions = [
            i for i, char in enumerate(row["text"] or "") if char.isalpha()
        ]
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}
        if letter_positions:
            assert row["language"] in SYLLABLES
            assert 0 < row["language_score"] <= 1
            assert row["language_spans"][0]["start"] == letter_positions[0]
            assert row["language_spans"][-1]["end"] == letter_positions[-1] + 1
        else:
            assert (row["language"], row["language_score"], row["language_spans"]) == (
                "und",
                0,
                [],
            )


def test_handles_empty_inputs_and_labels_without_shuffle(spark, identifier):
    assert predict_languages(
        spark, LanguageIdentifier.fit(table(spark, [], LABELLED_SCHEMA)), ["Words."]
    ) == [("und", 0, [])]
    labelled_df = identifier.label(spark.range(0).selectExpr("string(id) AS text"))
    assert labelled_df.count() == 0
    assert "Exchange" not in get_physical_plan(labelled_df)


def test_merges_buckets_to_limit_model_size(spark, lessons, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_WEIGHTS", 2**12)
    small_model = LanguageIdentifier.fit(lessons)
    assert small_model.weights.size == 2**12
    predictions = predict_languages(
        spark, small_model, [make_text(language, 11, 9) for language in SYLLABLES]
    )
    assert [language for language, _, _ in predictions] == list(SYLLABLES)


def test_job_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    true_labels = dict(read_rows(small_dir, "documents", "doc_id", "lang"))
    rows = collect_rows(document_languages(spark, small_dir))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {doc_id for doc_id, is_held_out, *_ in rows if is_held_out} == held_out_ids
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, _, predicted, *_ in rows
                if doc_id in held_out_ids
            ]
        )
        >= 0.95
    )

    docs = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    masked_labels = [
        [
            "hidden" if doc_id in held_out_ids else language
            for doc_id, language in true_labels.items()
        ]
    ]
    pq.write_table(
        docs.append_column("lang", masked_labels), tmp_path / "documents.parquet"
    )
    assert sort_rows(
        collect_rows(document_languages(spark, str(tmp_path)))
    ) == sort_rows(rows)
