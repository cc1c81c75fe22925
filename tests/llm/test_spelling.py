"""Test spelling variants against an all-pairs reference. All words, including misspellings, are synthetic."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabspark.llm import spelling
from tabspark.llm.bidirectional_index import BidirectionalIndex
from tabspark.llm.jobs import spelling_variants
from tabspark.llm.spelling import count_words, group_variants
from tests.helpers import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, read_rows, table, with_conflicting_columns


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def extract_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def count_frequent_words(words):
    return {word: n for word, n in Counter(words).items() if n >= 3 and len(word) >= 5}


def reference_canonical_spellings(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    parents = {
        word: candidate
        for word, candidate in top_neighbour.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def vocabulary(spark, rows):
    return spark.createDataFrame(list(rows), "word string, n long").repartition(3)


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    st.lists(
        st.text("abé𝒳", min_size=1, max_size=6), min_size=1, max_size=60, unique=True
    )
)
def test_search_schemes_find_each_one_edit_pair_exactly_once(base_words):
    words = sorted(
        {
            *base_words,
            *(word[:2] + "a" + word[2:] for word in base_words),
            *(word[:-1] + "b" for word in base_words),
        }
    )
    index = BidirectionalIndex(words)
    word_ids = np.arange(len(words))
    lengths = np.array(list(map(len, words)))
    schemes = (lengths // 2, 0 * lengths), (0 * lengths, lengths - lengths // 2)
    pairs = [
        (words[a], words[b])
        for scheme in schemes
        for a, b in index.one_edit_away(word_ids, *scheme).T
    ]
    assert sorted(pairs) == [
        (a, b)
        for a in words
        for b in words
        if len(a) <= len(b) and is_one_edit_apart(a, b)
    ]


def test_group_variants_resolves_ties_and_long_chains(spark):
    chain = {"x" * length: 2**length for length in range(1, 14)}
    counts = chain | {
        "house": 40,
        "mouse": 40,
        "louse": 20,
        "houses": 21,
        "hoüse": 3,
        "alone": 5,
    }
    counts["long" * 499 + "log"] = 1
    edge_cases = [
        ("house", 0),
        (None, 9),
        ("", 9),
        ("nothing", None),
        ("never", 0),
        ("long" * 500, 1),
        ("long" * 500, 2),
    ]
    rows = sorted(
        collect_rows(
            group_variants(
                with_conflicting_columns(
                    vocabulary(spark, [*counts.items(), *edge_cases])
                )
            )
        )
    )
    assert rows == reference_canonical_spellings(counts | {"long" * 500: 3})
    assert {
        ("louse", "house", "house", 20, 2, 40),
        ("x", "xx", "x" * 13, 2, 1, 4),
    } < set(rows)


def test_skewed_buckets_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD_LETTERS", 1500)
    suffixes = (
        "".join(letters)
        for length in (5, 6)
        for letters in itertools.product("abc", repeat=length)
    )
    counts = {f"common{suffix}": 1 + i % 11 for i, suffix in enumerate(suffixes)}
    bucketed_df, _ = spelling._assign_buckets(vocabulary(spark, counts.items()))
    assert (
        bucketed_df.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        <= 1500 / 11
    )
    assert sorted(
        collect_rows(group_variants(vocabulary(spark, counts.items())))
    ) == reference_canonical_spellings(counts)


def test_count_words_matches_reference_on_edge_case_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "ÉCOLE École école ÉCOLE; TWICE 4×4×4÷2 ab×cd ab×cd_ab×cd"),
    ]
    counts = dict(
        collect_rows(count_words(with_conflicting_columns(table(spark, rows))))
    )
    assert counts == count_frequent_words(
        word for _, text in rows for word in extract_letter_runs(text)
    )
    assert (counts["École"], counts["twice"], counts["ab×cd"]) == (3, 3, 3)


def test_group_variants_handles_empty_input_and_rejects_dominance_that_allows_cycles(
    spark,
):
    empty_df = count_words(table(spark, []))
    assert group_variants(empty_df).toArrow().shape == (0, 6)
    with pytest.raises(ValueError, match="dominance"):
        group_variants(empty_df, dominance=1)


def test_job_variants_match_reference(spark, tiny_dir):
    counts = count_frequent_words(
        word
        for (text,) in read_rows(tiny_dir, "documents", "text")
        for word in extract_letter_runs(text)
    )
    assert sorted(
        collect_rows(spelling_variants(spark, tiny_dir))
    ) == reference_canonical_spellings(counts)
