"""Language identification for whole texts, and for each span of a mixed-language text.

A word's script narrows the candidates to the languages that are written in it. Each candidate scores the word by its
character n-grams, and the Viterbi algorithm finds the labelling with the best total, less a penalty for every switch.
Training aggregates n-gram counts over all labelled texts into a fixed-size table. Inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tabspark.functions import sql
from tabspark.functions.matrices import run_starts
from tabspark.llm.batches import (
    as_lists,
    to_struct_array,
    make_arrow_udf,
    offsets_to_segment_ids,
    configure_session,
)
from tabspark.llm.columns import clean_text
from tabspark.llm.scripts import N_SCRIPTS, ScriptWords
from tabspark.llm.viterbi import decode_spans
from tabspark.operators.checks import DataValidationError
from tabspark.operators.columns import unique_column_name
from tabspark.storage import pin_columnar

# Language code for a text with no letters.
UNDETERMINED = "und"

# Maximum n-gram length in letters, and the number of hash buckets for n-gram counts.
LONGEST_NGRAM = 4
BUCKETS = 2**17

# Maximum number of float32 weights in the model. With many languages, buckets are merged to stay within this limit.
MOST_WEIGHTS = 2**23
MOST_LANGUAGES = 2**11

# A language is a candidate for a script if at least this fraction of its letters are in that script.
LEAST_SCRIPT_SHARE = 0.02

# Smoothing weight: the fraction of an n-gram's probability that comes from the distribution pooled over all languages.
_POOLED = 0.01

# Fixed-point score units per nat, and the maximum number of nats that one word can count against a candidate.
_PARTS = 256
_MOST_EVIDENCE = 8
_RULED_OUT = -(2**29)

# A task flushes its partial counts once it has buffered this many languages.
_LANGUAGES_AT_ONCE = 32

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64(), "language": pa.string()})
_FOUND = pa.struct(
    {
        "language": pa.string(),
        "language_score": pa.float64(),
        "language_spans": pa.list_(_SPAN),
    }
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Model with n-gram bucket log probabilities and a script mask (``uses``) for each of the sorted ``languages``."""

    languages: list[str]
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, text: str = "text", language: str = "lang"
    ) -> LanguageIdentifier:
        """Train on the full text of every row with a language and at least one letter. Duplicate rows each count."""
        configure_session(docs.sparkSession)
        train_df = docs.select(
            col(sql.quote(language)).cast("string").alias("language"),
            clean_text(text).alias("text"),
        )
        partial_counts = train_df.filter("language IS NOT NULL").mapInArrow(
            _count_by_language, "language string, slot int, n double"
        )
        counts = pin_columnar(
            partial_counts.groupBy("language", "slot").agg(
                F.sum("n").cast("float").alias("n")
            )
        )
        languages = sorted(
            row.language
            for row in counts.select("language").distinct().take(MOST_LANGUAGES + 1)
        )
        if len(languages) > MOST_LANGUAGES:
            raise DataValidationError(
                f"{language} has more than {MOST_LANGUAGES} values, so it cannot be a language"
            )

        n_buckets = min(BUCKETS, MOST_WEIGHTS >> (len(languages) - 1).bit_length())
        row_expr = (
            f"array_position({sql.literal_array(languages, 'STRING')}, language) - 1"
        )
        slot_expr = f"if(slot < {N_SCRIPTS}, slot, {N_SCRIPTS} + (slot - {N_SCRIPTS}) % {n_buckets})"
        flat_index = expr(f"int(({row_expr}) * {N_SCRIPTS + n_buckets} + {slot_expr})")
        indices, sums = (
            counts.groupBy(flat_index).agg(F.sum("n").cast("float")).toArrow().columns
        )
        table = np.zeros((len(languages), N_SCRIPTS + n_buckets), np.float32)
        table.ravel()[indices.to_numpy()] = sums.to_numpy()

        script_probs, ngram_probs = (
            part / part.sum(axis=1, keepdims=True)
            for part in np.hsplit(table, [N_SCRIPTS])
        )
        pooled_probs = (ngram_probs.sum(axis=0) + 1 / n_buckets) / (len(languages) + 1)
        return cls(
            languages,
            np.log((1 - _POOLED) * ngram_probs + _POOLED * pooled_probs),
            script_probs >= LEAST_SCRIPT_SHARE,
        )

    def label(
        self, docs: DataFrame, text: str = "text", switch_penalty: float = 12.0
    ) -> DataFrame:
        """Add ``language``, ``language_score`` and ``language_spans``, replacing any existing columns of those names.

        A span has a ``start``, an exclusive ``end``, both in code points, and a ``language``; together the spans cover
        all words. Each switch costs ``switch_penalty`` nats. The text's language is the one with the most letters, the
        first on a tie. Its score is its share of the letters, each weighted by the probability of its span's label.

        A text that is null, empty or has no letters is ``und`` with score 0 and no spans, as is every text if the model
        is empty. Words in a script that no language uses score the same for all. Texts are processed independently and
        never truncated, so duplicate rows get identical results. Empty input gives empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        temp_name = unique_column_name(docs, "found")
        penalty = min(round(switch_penalty * _PARTS), -_RULED_OUT // 4)
        identify_udf = make_arrow_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value._identify(texts, penalty),
            _FOUND,
            slice_bytes=2**24 // max(16, len(self.languages)),
        )
        predictions = docs.withColumn(temp_name, identify_udf(clean_text(text)))
        return predictions.withColumns(
            {field.name: col(temp_name)[field.name] for field in _FOUND}
        ).drop(temp_name)

    def word_scores(self, words: ScriptWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate languages, and their scores on each distinct word relative to the best candidate."""
        is_known_script = self.uses.any(axis=0)
        allowed = self.uses | ~is_known_script
        candidates = np.flatnonzero(allowed[:, np.unique(words.scripts)].any(axis=1))
        scores = np.zeros((len(candidates), len(words.scripts)))
        for buckets in words.ngrams(LONGEST_NGRAM, self.weights.shape[1]):
            for score_row, language in zip(scores, candidates):
                score_row += np.add.reduceat(
                    self.weights[language, buckets],
                    words.ngram_bounds[:-1],
                    dtype=float,
                )
        allowed = allowed[candidates][:, words.scripts]
        scores = np.where(
            allowed, scores * is_known_script[words.scripts] / LONGEST_NGRAM, -np.inf
        )
        relative_scores = np.rint(
            np.maximum(scores - scores.max(axis=0), -_MOST_EVIDENCE) * _PARTS
        )
        return candidates, np.where(allowed, relative_scores, _RULED_OUT).astype(
            np.int32
        )

    def _identify(self, texts: pa.Array, penalty: int) -> pa.Array:
        words = ScriptWords.of(texts)
        if not (self.languages and len(words.codes)):
            return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _FOUND)
        candidates, scores = self.word_scores(words)
        first_word, end_word, labels = decode_spans(
            scores, words.codes, words.bounds, penalty
        )
        span_bounds = first_word.searchsorted(words.bounds)
        text_ids = offsets_to_segment_ids(span_bounds)
        names = pa.array([*(self.languages[i] for i in candidates), UNDETERMINED])

        span_scores = (
            np.array(
                [
                    np.add.reduceat(row[words.codes], first_word, dtype=np.int64)
                    for row in scores
                ]
            )
            / _PARTS
        )
        odds = np.exp(span_scores - span_scores.max(axis=0))
        n_letters = np.add.reduceat(words.ends - words.starts, first_word)
        weighted_letters = (
            n_letters * odds[labels, np.arange(len(first_word))] / odds.sum(axis=0)
        )
        pairs, pair_ids = np.unique(
            text_ids * len(candidates) + labels, return_inverse=True
        )
        order = np.lexsort(
            (-np.bincount(pair_ids, n_letters), pairs // len(candidates))
        )
        best_pairs = order[run_starts(pairs[order] // len(candidates))]

        language = np.full(len(texts), len(candidates))
        score = np.zeros(len(texts))
        labelled_ids, best_labels = np.divmod(pairs[best_pairs], len(candidates))
        language[labelled_ids] = best_labels
        score[labelled_ids] = (
            np.bincount(pair_ids, weighted_letters)[best_pairs]
            / np.bincount(text_ids, n_letters)[labelled_ids]
        )
        starts = words.starts[first_word] - words.offsets[text_ids]
        ends = words.ends[end_word - 1] - words.offsets[text_ids]
        spans = as_lists(
            to_struct_array(start=starts, end=ends, language=names.take(labels)),
            span_bounds,
        )
        return to_struct_array(
            language=names.take(language), language_score=score, language_spans=spans
        )


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial counts by language. The first slots count letters per script, the rest n-grams."""
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            slots = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(slots)),
                    "slot": slots,
                    "n": counts[slots],
                }
            )

    for batch in batches:
        encoded = batch["language"].dictionary_encode()
        for index, language in enumerate(encoded.dictionary.to_pylist()):
            words = ScriptWords.of(
                batch["text"].filter(encoded.indices.to_numpy() == index)
            )
            counts, word_freqs = totals.setdefault(
                language, np.zeros(N_SCRIPTS + BUCKETS)
            ), np.bincount(words.codes)
            counts[:N_SCRIPTS] += np.bincount(
                words.scripts, word_freqs * np.diff(words.spelling_bounds), N_SCRIPTS
            )
            for buckets in words.ngrams(LONGEST_NGRAM, BUCKETS):
                counts[N_SCRIPTS:] += np.bincount(
                    buckets, np.repeat(word_freqs, np.diff(words.ngram_bounds)), BUCKETS
                )
            if len(totals) >= _LANGUAGES_AT_ONCE:
                yield from flush()
    yield from flush()
