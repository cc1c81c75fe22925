"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import math
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabspark.llm.jobs import personal_data_spans
from tabspark.llm.personal_data import ENTITY_RULES, REDACTION_PLACEHOLDER, Sanitiser
from tests.helpers import collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    sort_rows,
    read_rows,
    table,
    with_conflicting_columns,
    find_word_matches,
    split_words,
)


def passes_luhn(digits):
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + i % 2))))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "é",
    "7",
    "255",
    "256",
    "0001",
    "1.2.3",
    "x@y.z",
    "4111 1111 1111 1111",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_optimised_entity_rules_match_reference(text):
    actual = [
        (rule.kind, *match.span())
        for rule in ENTITY_RULES
        for _, match in rule.matches(pa.array([text]))
    ]
    assert actual == reference_spans(text)


PII_ROWS = [
    (101, "Ask Zyxwell of Harbourne at zw@example.org today."),
    (
        102,
        "The Harbourne office, ZW@example.org, is run by Zyxwell. "
        + "And so on. " * 20
        + "Thanks, Zyxwell!",
    ),
    (103, "Quillon wrote once to 10.0.0.1 today."),
    (104, "Quillon wrote once to 10.0.0.1 today."),
    (105, f"{LONG_TEXT} 𝒳 +1 (555) 555-0100"),
    (106, "Overlap 4111111111111111@example.org ends"),
]
CLEAN_ROWS = [(n, f"The harvest of year {n} is in today.") for n in range(200, 300)]
CORPUS = PII_ROWS + CLEAN_ROWS + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def sanitised(spark):
    result = Sanitiser().sanitise(with_conflicting_columns(table(spark, CORPUS)))
    return collect_rows(result.select("doc_id", "sanitised_text", "spans", "_address"))


def test_revealing_terms_are_generalised_when_safe_and_otherwise_redacted(sanitised):
    texts = {row[0]: row[1] for row in sanitised}
    assert texts[101] == "_ _ of har* _ [EMAIL] today.".replace(
        "_", REDACTION_PLACEHOLDER
    )
    assert texts[102] == (
        "The har* _, [EMAIL], is _ _ _. " + "_ _ on. " * 20 + "tha*, _!"
    ).replace("_", REDACTION_PLACEHOLDER)


def test_redacts_unique_name_next_to_unique_email(spark):
    rows = [(1, "The harvest of Zyxwell (zw@example.org) is in today."), *CLEAN_ROWS]
    texts = dict(
        collect_rows(
            Sanitiser().sanitise(table(spark, rows)).select("doc_id", "sanitised_text")
        )
    )
    assert texts == {
        1: "The harvest of [REMOVED] ([EMAIL]) is in today.",
        **dict(CLEAN_ROWS),
    }


def test_sanitises_duplicates_identically_and_merges_overlapping_entities(sanitised):
    texts = {row[0]: row[1] for row in sanitised}
    assert (
        texts[103]
        == texts[104]
        == "_ _ _ _ [IP] today.".replace("_", REDACTION_PLACEHOLDER)
    )
    # Only "in", "on" and "tha*" also occur outside the two long texts.
    revealing_words = set(split_words(LONG_TEXT)) - {"in", "on"}
    replacements = {
        word: "tha*" if word.startswith("tha") else REDACTION_PLACEHOLDER
        for word in revealing_words
    }
    redacted_text = re.sub(
        r"\w+", lambda match: replacements.get(match[0], match[0]), LONG_TEXT
    )
    assert texts[105].split(" ") == f"{redacted_text} [REMOVED] [PHONE]".split(" ")
    assert texts[106] == "[REMOVED] [EMAIL] [REMOVED]"


def test_clean_and_edge_case_rows_are_not_redacted(sanitised):
    non_pii_rows = [row for row in sanitised if row[0] not in dict(PII_ROWS)]
    assert sort_rows(non_pii_rows) == sort_rows(
        (doc_id, text or "", [], "mine") for doc_id, text in CLEAN_ROWS + EDGE_CASE_ROWS
    )


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    pairs = collect_rows(Sanitiser().disclosures(table(spark, CORPUS)))
    rows_by_term = {row[1]: row for row in pairs if row[0] == "email:zw@example.org"}
    expected_disclosure = math.log(len(CORPUS) / 102) / math.log(len(CORPUS) / 2)
    single_doc_terms = (
        "ask of at today tod* the office off* is run by and so on thanks tha*".split()
    )
    assert rows_by_term.keys() == {
        "zyxwell",
        "zyx*",
        "harbourne",
        "har*",
        *single_doc_terms,
    }
    assert rows_by_term["zyxwell"] == ("email:zw@example.org", "zyxwell", 2, 2, 2, 1.0)
    assert rows_by_term["har*"][2:] == (2, 102, 2, pytest.approx(expected_disclosure))


def test_terms_are_counted_and_redacted_regardless_of_distance_from_entity(spark):
    filler = "The harvest is in today. " * 10
    texts = [
        f"Zyxwell zyxwell@example.org {filler} Quillon",
        f"zyxwell@example.org {filler} Zyxwell Quillon",
    ]
    docs = table(spark, [*enumerate([*texts, "zyxwell@example.org"]), *CLEAN_ROWS])
    stats_by_term = {
        row[1]: row[2:] for row in collect_rows(Sanitiser().disclosures(docs))
    }
    assert stats_by_term["zyxwell"] == stats_by_term["quillon"] == (3, 2, 2, 1.0)
    sanitised_texts = dict(
        collect_rows(Sanitiser().sanitise(docs).select("doc_id", "sanitised_text"))
    )
    assert sanitised_texts[0] == f"[REMOVED] [EMAIL] {filler} [REMOVED]"
    assert sanitised_texts[1] == f"[EMAIL] {filler} [REMOVED] [REMOVED]"


def test_redacts_all_names_in_large_contact_list(spark):
    contact_list = " ".join(f"Name{n}x is user{n}@example.org" for n in range(10_000))
    docs = table(spark, [(1, contact_list), (2, f"{contact_list} today"), *CLEAN_ROWS])
    sanitised_texts = dict(
        collect_rows(Sanitiser().sanitise(docs).select("doc_id", "sanitised_text"))
    )
    assert (
        sanitised_texts[1].split()
        == sanitised_texts[2].split()[:-1]
        == [REDACTION_PLACEHOLDER, "is", "[EMAIL]"] * 10_000
    )


def reference_revealing_spans(rows):
    documents = []
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    for doc_id, text in rows:
        entities, masked_text = set(), text
        for kind, start, end in reference_spans(text):
            entities.add((kind, text[start:end].lower()))
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        terms = set(split_words(masked_text))
        entity_counts.update(entities)
        term_counts.update(terms)
        pair_counts.update(product(entities, terms))
        documents.append((doc_id, entities, find_word_matches(masked_text)))

    def reveals_entity(term, entity):
        information_content = math.log(len(rows) / entity_counts[entity])
        return (
            math.log(pair_counts[entity, term] / term_counts[term])
            + information_content
            >= 0.8 * information_content
        )

    for doc_id, entities, word_matches in documents:
        revealing_matches = (
            match
            for match in word_matches
            if any(reveals_entity(match[0], entity) for entity in entities)
        )
        yield doc_id, [
            f"revealing:{match.start()}:{match.end()}" for match in revealing_matches
        ]


def test_job_revealing_spans_match_brute_force_reference(spark, small_dir):
    expected = dict(
        reference_revealing_spans(read_rows(small_dir, "documents", "doc_id", "text"))
    )
    actual = collect_rows(
        personal_data_spans(spark, small_dir).select("doc_id", "spans")
    )
    assert {
        doc_id: re.findall("revealing[^,]+", spans) for doc_id, spans in actual
    } == expected
    assert any(expected.values())


def test_empty_input_returns_no_rows(spark):
    assert Sanitiser().sanitise(table(spark, [])).collect() == []


def test_job_entity_spans_match_reference(spark, small_dir):
    results_by_id = {
        row[0]: row[1:] for row in collect_rows(personal_data_spans(spark, small_dir))
    }
    for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text"):
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        *counts, digest, spans, _ = results_by_id.pop(doc_id)
        assert counts == [
            expected_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert spans.startswith(expected_spans) and bool(spans) == bool(expected_spans)
    assert not results_by_id
