"""Removing personal data, and the words that would give it away (after Sánchez and Batet 2016).

Rules find the protected entities: each particular address or number. Masking one is not enough if a word of the same
document occurs hardly anywhere else, like the surname that goes with a mail address. So the corpus is asked how much
of the entity's information, -log p(entity), each term of its documents carries: their pointwise mutual information.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    least,
    lit,
    log,
    size,
    struct,
    try_divide,
    xxhash64,
)

from tabspark.llm.batches import as_lists, to_struct_array, make_arrow_udf, distinct
from tabspark.llm.columns import content_hash, join_by_content_hash, clean_text
from tabspark.llm.spans import SPAN_FIELDS, Rule, apply_edits
from tabspark.llm.words import WORD_PATTERN, Words, ascii_lower
from tabspark.operators.columns import unique_column_name
from tabspark.operators.joins import lookup_join
from tabspark.storage import pin_columnar

REVEALING_KIND = "revealing"
REDACTION_PLACEHOLDER = "[REMOVED]"

_SPANS_TYPE = pa.list_(pa.struct([*SPAN_FIELDS, ("replacement", pa.string())]))
_REDACTED_TYPE = pa.struct([("spans", _SPANS_TYPE), ("text", pa.string())])
_STRING_LIST_TYPE = pa.list_(pa.string())
_CONTENTS_TYPE = pa.struct(
    [("entities", _STRING_LIST_TYPE), ("terms", _STRING_LIST_TYPE)]
)


def _is_ip_address(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card_number(match: re.Match) -> bool:
    digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: re.Match) -> bool:
    return 9 <= sum(map(str.isdigit, match[0])) <= 15


ENTITY_RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        sign="@",
        skip="[A-Za-z0-9._%+-]+",
    ),
    Rule(
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        _is_ip_address,
        sign=r"(\.[0-9]+){3}",
        skip="[0-9]+",
    ),
    Rule("card", r"[0-9]([ -]?[0-9])+", _is_card_number, sign=r"[0-9]([ -]?[0-9]){12}"),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, sign=r"\+[0-9]"),
)


def truncate(word: str) -> str | None:
    """Generalise a word to its three-character prefix plus a wildcard. Return None if it has three or fewer characters."""
    return f"{word[:3]}*" if len(word) > 3 else None


@dataclass(frozen=True)
class Sanitiser:
    """Redacts the entities matched by ``rules`` and the terms that reveal them.

    A term co-occurs with an entity in every document that contains both, at any distance. It reveals the entity if it
    discloses at least ``threshold`` of the entity's information content. A single co-occurrence is enough, because
    most personal data is mentioned only once. Words inside an entity do not count as terms. ``generalise`` maps a word
    to a broader term (for example from a taxonomy) or to None.
    """

    rules: Sequence[Rule] = ENTITY_RULES
    threshold: float = 0.8
    generalise: Callable[[str], str | None] = truncate

    def sanitise(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``spans`` (kind, start, end, replacement; ordered by rule, then start) and ``sanitised_text`` columns.

        Each entity is replaced by its kind, such as ``[EMAIL]``. In every document that mentions an entity, all
        occurrences of a term that reveals it are replaced by the generalised term, or by ``[REMOVED]`` if that is also
        revealing. These spans are listed last. Documents without an entity are never changed.

        Null and empty texts yield no spans and an empty string. Long texts are not truncated. Every row counts as a
        document, including duplicates, and identical texts get identical results. Spans of different kinds may overlap.
        Empty input yields empty output, and existing columns with the output names are overwritten.
        """
        spark = docs.sparkSession
        temp_col = unique_column_name(docs, "revealing")
        joined_df = join_by_content_hash(
            docs, text, self._revealing_terms(docs, text), temp_col
        )
        redact_udf = make_arrow_udf(
            spark, self._edit, _REDACTED_TYPE, slice_bytes=2**20
        )
        redacted_df = joined_df.withColumn(
            temp_col, redact_udf(clean_text(text), col(temp_col).terms)
        )
        output_cols = {
            "spans": col(temp_col).spans,
            "sanitised_text": coalesce(col(temp_col).text, clean_text(text)),
        }
        return redacted_df.withColumns(output_cols).drop(temp_col)

    def disclosures(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return document counts and the ``disclosure`` risk for each co-occurring ``entity`` and ``term``.

        The risk is 1 if the term never occurs without the entity, 0 if they are independent, and null if the entity
        occurs in every document and so has zero information content.
        """
        texts_df = self._texts(docs, text)
        mentions_df = _explode_entities(texts_df)
        entity_counts_df = mentions_df.groupBy("entity").agg(
            F.sum("copies").alias("n_entity")
        )
        pairs_df = _join_entity_terms(
            lookup_join(mentions_df, entity_counts_df, ["entity"]),
            self._occurrences(docs, text, texts_df),
        )
        return _score_pairs(pairs_df, docs.count())

    def _revealing_terms(self, docs: DataFrame, text: str) -> DataFrame:
        """Return the content hash (``address``) and revealing ``terms`` of each text that has any."""
        texts_df = self._texts(docs, text)
        n_docs = docs.count()
        mentions_df = _explode_entities(texts_df)
        counted_df = lookup_join(
            mentions_df, _select_representative_entities(mentions_df), ["entity"]
        ).filter("n_entity IS NOT NULL")
        # A pair's document count is at most min(n_term, n_entity), so pruning on this bound drops no revealing pair.
        is_candidate = (
            _disclosure_risk(least("n_term", "n_entity"), n_docs) >= self.threshold
        )
        pairs_df = pin_columnar(
            _join_entity_terms(
                counted_df, self._occurrences(docs, text, texts_df)
            ).filter(is_candidate)
        )
        revealing_df = _score_pairs(pairs_df, n_docs).filter(
            col("disclosure") >= self.threshold
        )
        flagged_df = lookup_join(
            pairs_df,
            revealing_df.select("entity", "term", "disclosure"),
            ["entity", "term"],
        )
        return (
            flagged_df.filter("disclosure IS NOT NULL")
            .groupBy("address")
            .agg(collect_set("term").alias("terms"))
        )

    def _texts(self, docs: DataFrame, text: str) -> DataFrame:
        """Deduplicate the texts that contain an entity, returning ``address``, ``copies``, ``entities`` and ``terms``."""
        extract_udf = make_arrow_udf(
            docs.sparkSession, self._find_contents, _CONTENTS_TYPE
        )
        contents_df = docs.select(
            content_hash(clean_text(text)).alias("address"),
            extract_udf(clean_text(text)).alias("contents"),
        )
        return pin_columnar(
            contents_df.filter(size("contents.entities") > 0)
            .groupBy("address")
            .agg(count("*").alias("copies"), first("contents").alias("contents"))
            .select("address", "copies", "contents.*")
        )

    def _occurrences(
        self, docs: DataFrame, text: str, texts_df: DataFrame
    ) -> DataFrame:
        """Return one row per ``address`` and ``term``, with the term's corpus-wide document frequency as ``n_term``."""
        batch_counts_df = docs.select(clean_text(text)).mapInArrow(
            self._count_terms, "term string, n_term long"
        )
        term_counts_df = batch_counts_df.groupBy("term").agg(
            F.sum("n_term").alias("n_term")
        )
        occurrences_df = texts_df.select("address", explode("terms").alias("term"))
        # Avoid a semi join: Spark would push it below the aggregation, where it would process each term once per batch.
        matched_counts_df = term_counts_df.join(
            occurrences_df.select("term").distinct(), "term"
        )
        return lookup_join(occurrences_df, matched_counts_df, ["term"])

    def _entities(self, texts: pa.Array) -> dict[int, list[tuple]]:
        spans = defaultdict(list)
        for rule in self.rules:
            for idx, match in rule.matches(texts):
                spans[idx].append((rule.kind, *match.span(), f"[{rule.kind.upper()}]"))
        return spans

    def _terms(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return all words and generalised terms, plus the text and term indices of each distinct pair, in text order."""
        words = Words.of(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        generalised = [
            self.generalise(word) or word
            for word in vocabulary.to_numpy(zero_copy_only=False)
        ]
        terms = pa.concat_arrays(
            [vocabulary, pa.array(generalised, pa.string())]
        ).dictionary_encode()
        term_ids = terms.indices.to_numpy().reshape(2, len(vocabulary))
        packed_pairs = distinct((words.owners << 32 | term_ids[:, words.codes]).ravel())
        return terms.dictionary, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def _find_contents(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct entities and, if it has any, its distinct terms."""
        entities = [[] for _ in range(len(texts))]
        masked_texts = [""] * len(texts)
        for idx, spans in self._entities(texts).items():
            text = texts[idx].as_py()
            entities[idx] = sorted(
                {f"{kind}:{text[start:end].lower()}" for kind, start, end, _ in spans}
            )
            masked_texts[idx] = _mask_spans(text, spans)
        terms, text_ids, term_ids = self._terms(pa.array(masked_texts, pa.string()))
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return to_struct_array(
            entities=pa.array(entities, _STRING_LIST_TYPE),
            terms=as_lists(terms.take(term_ids), offsets),
        )

    def _count_terms(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the per-batch document frequency of each word and generalised term."""
        for batch in batches:
            masked_texts = batch.column(0).to_pylist()
            for idx, spans in self._entities(batch.column(0)).items():
                masked_texts[idx] = _mask_spans(masked_texts[idx], spans)
            terms, _, term_ids = self._terms(pa.array(masked_texts, pa.string()))
            yield pa.record_batch({"term": terms, "n_term": np.bincount(term_ids)})

    def _edit(self, texts: pa.Array, revealing_terms: pa.Array) -> pa.Array:
        """Return each text's spans and, if it has any, the redacted text."""
        spans = self._entities(texts)
        for idx in np.flatnonzero(revealing_terms.is_valid()).tolist():
            generalised = {
                term: self.generalise(term) for term in revealing_terms[idx].as_py()
            }
            replacements = {
                term: (
                    REDACTION_PLACEHOLDER
                    if broader is None or broader in generalised
                    else broader
                )
                for term, broader in generalised.items()
            }
            words = _find_words_outside_spans(texts[idx].as_py(), spans[idx])
            spans[idx] += [
                (REVEALING_KIND, *word.span(), replacements[word[0]])
                for word in words
                if word[0] in replacements
            ]
        redacted = {
            idx: (
                text_spans,
                apply_edits(texts[idx].as_py(), [s[1:] for s in text_spans]),
            )
            for idx, text_spans in spans.items()
        }
        return pa.array(
            [redacted.get(idx, ([], None)) for idx in range(len(texts))], _REDACTED_TYPE
        )


def _explode_entities(texts_df: DataFrame) -> DataFrame:
    return texts_df.select("address", "copies", explode("entities").alias("entity"))


def _select_representative_entities(mentions_df: DataFrame) -> DataFrame:
    """Return one ``entity``, with its ``n_entity``, per group of entities that occur in exactly the same texts.

    Such entities are revealed by the same terms, so this avoids pairing every address with every name in a document
    such as a directory. Each set of texts is identified by a 128-bit digest.
    """
    digest = struct(*(bit_xor(xxhash64(lit(salt), "address")) for salt in range(2)))
    entities_df = mentions_df.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), digest.alias("texts")
    )
    return (
        entities_df.groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )


def _join_entity_terms(mentions_df: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Return one row per text, entity and term. The hint prevents a broadcast based on pre-explode size estimates."""
    return occurrences_df.join(mentions_df.hint("merge"), "address")


def _disclosure_risk(n_both: Column, n_docs: int) -> Column:
    information_content = log(lit(n_docs) / col("n_entity"))
    return try_divide(
        log(n_both / col("n_term")) + information_content, information_content
    )


def _score_pairs(pairs_df: DataFrame, n_docs: int) -> DataFrame:
    counts_df = pairs_df.groupBy("entity", "term", "n_entity", "n_term").agg(
        F.sum("copies").alias("n_both")
    )
    return counts_df.withColumn("disclosure", _disclosure_risk(col("n_both"), n_docs))


def _mask_spans(text: str, spans: list[tuple]) -> str:
    return apply_edits(text, [(start, end, " ") for _, start, end, _ in spans])


def _find_words_outside_spans(text: str, spans: list[tuple]) -> list[re.Match]:
    lowered, words, cursor = ascii_lower(text), [], 0
    for start, end in sorted((start, end) for _, start, end, _ in spans):
        words += WORD_PATTERN.finditer(lowered, cursor, max(cursor, start))
        cursor = max(cursor, end)
    return [*words, *WORD_PATTERN.finditer(lowered, cursor)]
