import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabspark.llm.jobs import quality_scores
from tabspark.llm.quality import QuadraticDiscriminant, with_statistics
from tests.helpers import collect_column_by_id, make_feature_df, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    sort_rows,
    make_prose,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
)

LABELLED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "quality": pa.int32()}
)


def make_low_quality_text(seed):
    """Generate test text with one of three kinds of corruption, selected by the seed."""
    words = make_prose(seed, 40 + seed % 200).split()
    return ["!! ".join(words).upper(), "### ".join(words), f"{words[0]} " * len(words)][
        seed % 3
    ]


def make_labelled_rows(seeds):
    return [
        (
            (n, make_low_quality_text(n), 0)
            if n % 4 == 0
            else (n, make_prose(n, 40 + n % 200), 1)
        )
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, None), (0, make_prose(0, 50), 7)]
    return QuadraticDiscriminant.fit(
        with_statistics(
            table(spark, make_labelled_rows(range(300)) + invalid_rows, LABELLED_SCHEMA)
        )
    )


def test_scores_match_regularised_qda_formula(spark):
    rng = np.random.default_rng(0)
    labels = (np.arange(300) % 3 > 0).astype(int)
    features = (
        rng.normal(size=(300, 3))
        @ rng.normal(size=(3, 3))
        * np.where(labels, 1, 3)[:, None]
        + labels[:, None]
    )
    df = make_feature_df(spark, features, labels)
    qda = QuadraticDiscriminant.fit(df, "y", "features", 3, pooling=0.2, shrinkage=0.1)
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label, prior in enumerate([101, 201]):
        covariance = 0.9 * (
            0.8 * class_covs[label] + 0.2 * (class_covs[0] + 2 * class_covs[1]) / 3
        ) + 0.1 * np.diag(features.var(axis=0))
        centred = features - features[labels == label].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = collect_column_by_id(
        df.withColumn("score", qda.probability("features")), "score"
    )
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_drops_low_quality_documents_and_leaves_others_unchanged(spark, model):
    test_rows = make_labelled_rows(range(1000, 1100)) * 2
    retained_rows = collect_rows(
        model.keep(
            with_conflicting_columns(table(spark, test_rows, LABELLED_SCHEMA)), 0.3
        )
    )
    assert sort_rows(retained_rows) == sort_rows(
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in test_rows if row[2]
    )


def test_edge_case_texts_get_valid_scores(spark, model):
    stats_df = with_statistics(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    scores = collect_rows(stats_df.select("text", model.probability()))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


@pytest.mark.parametrize(
    ("seeds", "expected"), [([], 0.5), ([1, 2, 3], 0.8), ([0, 1], 1.0)]
)
def test_fit_handles_small_or_empty_training_set(spark, seeds, expected):
    qda = QuadraticDiscriminant.fit(
        with_statistics(table(spark, make_labelled_rows(seeds), LABELLED_SCHEMA))
    )
    score = (
        with_statistics(table(spark, make_labelled_rows([1]), LABELLED_SCHEMA))
        .select(qda.probability())
        .first()[0]
    )
    assert score == pytest.approx(expected)


def test_job_is_accurate_on_holdout_set_without_label_leakage(
    spark, small_dir, tmp_path
):
    rows_by_id = {row[0]: row for row in collect_rows(quality_scores(spark, small_dir))}
    labels = dict(read_rows(small_dir, "labels", "doc_id", "quality"))
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_holdout, _, _ in rows_by_id.values()
    )
    assert all(
        predicted == (score >= 0.3) for _, _, score, predicted in rows_by_id.values()
    )
    assert (
        np.mean(
            [
                rows_by_id[doc_id][3] == quality
                for doc_id, quality in labels.items()
                if rows_by_id[doc_id][1]
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": quality ^ rows_by_id[doc_id][1]}
        for doc_id, quality in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    rerun_scores = {
        row[0]: row[2] for row in collect_rows(quality_scores(spark, tmp_path))
    }
    assert rerun_scores == pytest.approx(
        {doc_id: row[2] for doc_id, row in rows_by_id.items()}
    )


def reference_statistics(text):
    """Compute the statistics for a single text, smoothed with pseudo-counts from a typical sentence."""
    words = split_words(text)
    word_lengths = [len(word.encode()) for word in words]
    char_classes = zip(
        ("[A-Z]", "[0-9]", "[.,;:]", "[!?]", r"[#$%&*<>\[-`{-~]", "\n"),
        (2, 0, 2, 0, 0, 0),
    )
    byte_counts = [
        *(
            len(re.findall(pattern, text)) + pseudo_count
            for pattern, pseudo_count in char_classes
        ),
        sum(word_lengths) + 80,
    ]
    word_counts = [
        sum(length <= 3 for length in word_lengths) + 6,
        sum(first == second for first, second in zip(words, words[1:])),
        len(set(words)) + 14,
        len({tuple(words[max(0, end - 2) : end + 1]) for end in range(len(words))})
        + 16,
    ]
    ratios = [
        *np.divide(byte_counts, len(text.encode()) + 100),
        *np.divide(word_counts, len(words) + 16),
    ]
    return [
        *np.log([len(words) + 16, byte_counts[-1] / (len(words) + 16)]),
        *np.arcsin(np.sqrt(ratios)),
    ]


def test_job_scores_match_numpy_reference(spark, small_dir):
    features_by_id = {
        doc_id: reference_statistics(text)
        for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text")
    }
    label_rows = read_rows(small_dir, "labels", "doc_id", "quality")
    train_labels = {
        doc_id: label
        for doc_id, label in label_rows
        if zlib.crc32(str(doc_id).encode()) % 5
    }
    x_train = np.array([features_by_id[doc_id] for doc_id in train_labels])
    y_train = np.array(list(train_labels.values()))
    class_covs = [np.cov(x_train[y_train == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(class_covs, axis=0, weights=np.bincount(y_train))
    log_densities = []
    for label, n_rows in enumerate(np.bincount(y_train)):
        covariance = 0.95 * (
            0.95 * class_covs[label] + 0.05 * pooled_cov
        ) + 0.05 * np.diag(x_train.var(axis=0))
        centred = np.array(list(features_by_id.values())) - x_train[
            y_train == label
        ].mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_densities.append(
            np.log(n_rows + 1) - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    expected = dict(
        zip(features_by_id, np.exp(log_densities[1] - np.logaddexp(*log_densities)))
    )
    assert dict(
        collect_rows(quality_scores(spark, small_dir).select("doc_id", "score"))
    ) == pytest.approx(expected)
