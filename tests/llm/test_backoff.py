import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabspark.llm import backoff
from tabspark.llm.backoff import BackoffScorer
from tabspark.llm.jobs import backoff_scores
from tabspark.storage import pin_columnar
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_prose,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
)

ROWS = (
    EDGE_CASE_ROWS
    + [(20 + n, make_prose(n % 25, 80)) for n in range(30)]
    + [(99, "the " * 300)]
)


def count_ngrams(text, order):
    words = split_words((text or "").lower())
    ngram_counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    return ngram_counts + Counter({(): len(words)})


def reference_backoff_scores(rows, order, corpus=None):
    counts = Counter()
    for _, text in rows if corpus is None else corpus:
        counts.update(count_ngrams(text, order))
    for doc_id, text in rows:
        words = split_words((text or "").lower())
        doc_counts = count_ngrams(text if corpus is None else "", order)
        log_score = 0.0
        matches_by_order = [0] * (order + 1)
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            backoff_weight = 1.0
            while ngram and counts[ngram] == doc_counts[ngram]:
                ngram = ngram[1:]
                backoff_weight = 0.4 * backoff_weight
            count = counts[ngram] - doc_counts[ngram]
            context_count = counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            log_score += math.log10(
                backoff_weight
                * (count / context_count if ngram else 1 / (context_count + 1))
            )
            matches_by_order[len(ngram)] += 1
        per_word_metrics = (
            (log_score / len(words), 10 ** (-log_score / len(words)))
            if words
            else (None, None)
        )
        yield doc_id, len(words), log_score, *per_word_metrics, matches_by_order


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, order):
    scores = BackoffScorer(order, shard_bytes=2**16).score(
        with_conflicting_columns(table(spark, ROWS))
    )
    assert_same_rows(collect_rows(scores), list(reference_backoff_scores(ROWS, order)))


def test_scores_new_documents_with_precomputed_counts(spark):
    corpus = [(1, "a b c a b d"), (2, "b c")]
    rows = [(1, "A b c d z"), (2, None)]
    counts = BackoffScorer().count(table(spark, corpus))
    scores = collect_rows(
        BackoffScorer().score(table(spark, rows), pin_columnar(counts))
    )
    assert_same_rows(scores, list(reference_backoff_scores(rows, 3, corpus)))
    assert 10 ** min(scores)[2] == pytest.approx(
        2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 / 8) * (0.4**3 / 9)
    )


def test_handles_empty_documents_or_counts(spark):
    scorer, rows = BackoffScorer(), [(1, "a b")]
    assert scorer.score(table(spark, [])).collect() == []
    scores = scorer.score(table(spark, rows), scorer.count(table(spark, [])))
    assert_same_rows(collect_rows(scores), list(reference_backoff_scores(rows, 3, [])))


def test_count_returns_one_row_per_ngram(spark):
    expected = sum((count_ngrams(text, 3) for _, text in ROWS), Counter())
    counts = BackoffScorer(shard_bytes=2**10).count(table(spark, ROWS))
    assert counts.columns == ["gram", "count"]
    assert sorted(count for _, count in collect_rows(counts)) == sorted(
        expected.values()
    )


def test_job_matches_reference_and_shuffles_each_range_once(
    spark, tiny_dir, monkeypatch
):
    joins, original_conf = [], dict(spark.conf.getAll)

    def pin_columnar_spy(joined_df):
        joins.append(joined_df)
        return pin_columnar(joined_df)

    monkeypatch.setattr(backoff, "pin_columnar", pin_columnar_spy)
    scores = backoff_scores(spark, tiny_dir)
    expected = reference_backoff_scores(
        read_rows(tiny_dir, "documents", "doc_id", "text"), 3
    )
    assert_same_rows(list(map(tuple, scores.collect())), list(expected))
    assert spark.conf.get(backoff._SHUFFLE_CLEANUP) == original_conf.get(
        backoff._SHUFFLE_CLEANUP, "false"
    )

    joins[0].collect()
    assert "ShuffledHashJoin" in get_physical_plan(joins[0])
    assert get_physical_plan(joins[0]).count("ReusedExchange") == 1


@pytest.mark.parametrize("n_ranges", [1, 3])
def test_shuffles_only_ngrams_with_repeated_prefix_and_suffix(
    spark, monkeypatch, n_ranges
):
    rows = [(1, "a b c d e f"), (2, "a b x b c y"), (3, "c d e f z z z z z")]
    shuffled_counts = Counter()
    original_extended = backoff._extended

    def extended_spy(with_shorter, length, hashes):
        ngrams = original_extended(with_shorter, length, hashes)
        shuffled_counts[length] += ngrams.count()
        return ngrams

    monkeypatch.setattr(backoff, "_extended", extended_spy)
    scores = BackoffScorer(4, shard_bytes=1, n_ranges=n_ranges).score(
        table(spark, rows)
    )
    assert_same_rows(collect_rows(scores), list(reference_backoff_scores(rows, 4)))
    # "c d e" and "d e f" are each shuffled twice; "a b c" and "b c d" are shuffled but turn out to be unique.
    # "c d e f" is the only 4-gram whose trigrams both occur in another document.
    assert shuffled_counts == {3: 6, 4: 2}


@pytest.mark.parametrize("scale", [1, 2**60])
def test_sorts_pairs_whether_or_not_they_fit_in_one_integer(scale):
    major = np.array([3, 0, 3, 1, 0]) * scale
    minor = np.array([90, 7, 2, 0, 5])
    assert list(zip(*backoff._sort_pairs(major, minor))) == sorted(zip(major, minor))


@pytest.mark.parametrize(
    "numbers", [[], [0], [255, 0, 256], [70_000, 1], [5, 2**63 - 1]]
)
def test_pack_ints_round_trips(numbers):
    assert (
        backoff._unpack_ints(backoff._pack_ints(np.array(numbers, np.int64))).tolist()
        == numbers
    )


@pytest.mark.parametrize("last_partition", [1, 2**20, 2**29])
def test_entry_codec_emits_one_row_per_shard_and_preserves_large_counts(
    spark, last_partition
):
    counts = {
        5: [0, 2**63 - 1, 3],
        (last_partition << 33)
        + 2: [2**n - delta for n in range(63) for delta in (0, 1)],
    }
    rows = [
        (shard, slot, count)
        for shard, shard_counts in counts.items()
        for slot, count in enumerate(shard_counts)
    ]
    codec = backoff._EntryCodec.sized_for(max(counts), 5, 2**18)
    counts_df = spark.createDataFrame(rows, "shard long, slot int, count long").select(
        codec.place, "count"
    )
    (batch,) = codec.bundle(codec.of(counts_df).toArrow().to_batches())
    assert len(batch) == 2
    by_shard = pa.table(batch).group_by("shard").aggregate([("entries", "list")])
    packed = pa.Table.from_batches(codec.pack(by_shard.to_batches())).to_pylist()
    assert {
        row["shard"]: backoff._unpack_ints(row["counts"]).tolist() for row in packed
    } == counts
