"""Document quality classification by regularised quadratic discriminant analysis (Friedman 1989) on text statistics.

Each class is a Gaussian with its own covariance, which suits data where good text forms a tight cluster and low-quality
text is scattered around it. Fitting is a single aggregation over all labelled rows, and scoring is a column expression.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asin, col, exp, expr, lit, log, sqrt

from tabspark.functions.sql import literal, quote
from tabspark.llm.batches import (
    to_struct_array,
    make_arrow_udf,
    distinct,
    offsets_to_segment_ids,
    to_utf8_buffer,
)
from tabspark.llm.columns import unnest_columns, nest_columns, clean_text
from tabspark.llm.words import Words
from tabspark.operators.columns import unique_column_name

_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*<>[\\]^_`{|}~",
    "line_ends": "\n",
}
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                n
                for n, chars in enumerate(_CHAR_CLASSES.values(), 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_WORD_COUNT_FIELDS = [
    "words",
    "word_bytes",
    "short_words",
    "echoes",
    "distinct_words",
    "distinct_triples",
]
_COUNTS_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("bytes", *_CHAR_CLASSES, *_WORD_COUNT_FIELDS)]
)

# Each ratio feature is a (numerator, denominator) pair of count fields.
_RATIO_FEATURES = [(name, "bytes") for name in (*_CHAR_CLASSES, "word_bytes")]
_RATIO_FEATURES += [
    (name, "words")
    for name in ("short_words", "echoes", "distinct_words", "distinct_triples")
]
N_STATISTICS = len(_RATIO_FEATURES) + 2

# Pseudocounts from a typical sentence, added to every text's counts so that very short texts avoid extreme ratios.
_PRIOR_COUNTS = {
    "bytes": 100,
    "capitals": 2,
    "stops": 2,
    "words": 16,
    "word_bytes": 80,
    "short_words": 6,
}
_PRIOR_COUNTS |= {"distinct_words": 14, "distinct_triples": 16}


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``statistics`` vector of finite features computed only from the full text, treating null as empty.

    Lengths are log-transformed and ratios use the arcsine square root transform, which makes both roughly Gaussian.
    Empty input yields empty output, and an existing ``statistics`` column is overwritten.
    """
    temp_col = unique_column_name(docs, "counts")
    counts_df = docs.withColumn(
        temp_col,
        make_arrow_udf(docs.sparkSession, _compute_text_counts, _COUNTS_TYPE, 2**19)(
            clean_text(text)
        ),
    )

    def smooth_count(field: str) -> Column:
        return col(temp_col)[field] + _PRIOR_COUNTS.get(field, 0)

    lengths = [
        log(smooth_count("words")),
        log(smooth_count("word_bytes") / smooth_count("words")),
    ]
    ratios = [
        asin(sqrt(smooth_count(numer) / smooth_count(denom)))
        for numer, denom in _RATIO_FEATURES
    ]
    return counts_df.withColumn("statistics", array(*lengths, *ratios)).drop(temp_col)


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    (data, offsets), words, n_classes = (
        to_utf8_buffer(texts),
        Words.of(texts),
        len(_CHAR_CLASSES) + 1,
    )
    class_counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_classes + _BYTE_TO_CLASS[data],
        minlength=len(texts) * n_classes,
    )
    word_lengths = words.ends - words.starts

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)).astype(np.int64)

    def count_distinct_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            distinct(words.owners << 40 | values) >> 40, minlength=len(texts)
        )

    return to_struct_array(
        bytes=np.diff(offsets),
        **dict(zip(_CHAR_CLASSES, class_counts.reshape(-1, n_classes).T[1:])),
        words=np.diff(words.bounds),
        word_bytes=sum_per_text(word_lengths),
        short_words=sum_per_text(word_lengths <= 3),
        echoes=sum_per_text(
            (words.codes == np.roll(words.codes, 1)) & (words.places > 0)
        ),
        distinct_words=count_distinct_per_text(words.codes),
        distinct_triples=count_distinct_per_text(
            (words.ngrams(3) >> 24).view(np.int64)
        ),
    )


@dataclass(frozen=True)
class Gaussian:
    """One class's distribution. ``whitening`` is the inverse Cholesky factor of its covariance, computed at fit time."""

    log_prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, vector: str) -> Column:
        """Return log(prior * density) up to a constant: a class term minus half the squared Mahalanobis distance."""
        terms = [
            [
                f"{literal(weight)} * {quote(vector)}[{idx}]"
                for idx, weight in enumerate(row)
                if weight
            ]
            for row in self.whitening
        ]
        whitened_mean = self.whitening @ self.mean
        squares = [
            f"pow({' + '.join(row)} - {literal(centre)}, 2)"
            for row, centre in zip(terms, whitened_mean)
        ]
        return (
            lit(self.log_prior + float(np.log(np.diag(self.whitening)).sum()))
            - expr(" + ".join(squares)) / 2
        )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Binary classifier with a fitted Gaussian for label 0 (``bad``) and label 1 (``good``)."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str = "quality",
        vector: str = "statistics",
        n_features: int = N_STATISTICS,
        pooling: float = 0.05,
        shrinkage: float = 0.05,
    ) -> QuadraticDiscriminant:
        """Fit on all rows with a ``vector`` of ``n_features`` values and a label of 0 or 1, including duplicates.

        Each class covariance is shrunk by ``pooling`` towards the pooled covariance, then by ``shrinkage`` towards the
        overall feature variances, so it has a Cholesky factor even for constant features or a single row. Priors use
        add-one smoothing. If either class has no rows, scores depend only on the priors; empty training data gives 0.5.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
            )
        counts, means, covariances = _compute_class_moments(
            df, label, vector, n_features
        )
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(
                *(
                    Gaussian(float(log_prior), np.zeros(n_features), np.eye(n_features))
                    for log_prior in log_priors
                )
            )
        pooled_cov = np.average(covariances, axis=0, weights=counts)
        variances = np.diag(pooled_cov) + (means[1] - means[0]) ** 2 * math.prod(
            counts / counts.sum()
        )
        shrinkage_target = np.diag(np.where(variances > 1e-12, variances, 1.0))
        regularised_covs = (1 - shrinkage) * (
            (1 - pooling) * covariances + pooling * pooled_cov
        ) + shrinkage * shrinkage_target
        whitening_matrices = np.tril(
            np.linalg.inv(np.linalg.cholesky(regularised_covs))
        )
        return cls(*map(Gaussian, log_priors.tolist(), means, whitening_matrices))

    def probability(self, vector: str = "statistics") -> Column:
        """Return the probability of label 1, in [0, 1]. Identical vectors get identical scores."""
        return 1 / (
            1 + exp(self.bad.log_density(vector) - self.good.log_density(vector))
        )

    def keep(self, docs: DataFrame, min_score: float, text: str = "text") -> DataFrame:
        """Filter to rows whose text scores at least ``min_score``, preserving all input columns regardless of name.

        Null and empty texts are scored like any other, and duplicate rows are either all kept or all dropped.
        """
        return unnest_columns(
            with_statistics(nest_columns(docs, text)).filter(
                self.probability() >= min_score
            ),
            text,
        )


def _compute_class_moments(
    df: DataFrame, label: str, vector: str, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row count, mean and covariance for labels 0 and 1."""
    features = [f"vector[{idx}]" for idx in range(n_features)]
    tril_idx = np.tril_indices(n_features)
    moment_exprs = [
        *features,
        *(f"{features[row]} * {features[column]}" for row, column in zip(*tril_idx)),
    ]
    labelled_df = df.select(
        col(quote(label)).cast("double").alias("label"),
        col(quote(vector)).alias("vector"),
    )
    grouped = labelled_df.filter("label IN (0, 1) AND vector IS NOT NULL").groupBy(
        "label"
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    second_moments = np.zeros((2, n_features, n_features))
    for label_value, count, sums in grouped.agg(
        F.count("*"), array(*(expr(f"sum({x})") for x in moment_exprs))
    ).collect():
        class_idx = int(label_value)
        counts[class_idx], means[class_idx] = count, np.divide(sums[:n_features], count)
        second_moments[class_idx][tril_idx] = second_moments[class_idx].T[tril_idx] = (
            np.divide(sums[n_features:], count)
        )
    return counts, means, second_moments - means[:, :, None] * means[:, None, :]
