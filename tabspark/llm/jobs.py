"""Jobs that run each corpus operator over a full table, given a Spark session and the data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tabspark import storage
from tabspark.llm.backoff import BackoffScorer
from tabspark.llm.decontamination import find_passages
from tabspark.llm.hard_negatives import NegativeMiner
from tabspark.llm.jaccard_join import jaccard_join
from tabspark.llm.language_id import LanguageIdentifier
from tabspark.llm.main_text import extract_main_text
from tabspark.llm.personal_data import ENTITY_RULES, Sanitiser
from tabspark.llm.pieces import PieceTokenizer
from tabspark.llm.quality import QuadraticDiscriminant, with_statistics
from tabspark.llm.secret_scan import BASE_RULES, SecretLedger
from tabspark.llm.spans import Rule, format_spans
from tabspark.llm.spelling import count_words, group_variants
from tabspark.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
)
from tabspark.llm.warc import WebArchive

# Minimum score to classify a document as good. Below 0.5, as dropping a good document costs more than keeping a bad one.
MIN_QUALITY = 0.3

# Negatives are mined for the rows whose id is a multiple of this.
ANCHOR_STEP = 50


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every web page."""
    extracted = extract_main_text(read_pages(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every document's personal data and the words that reveal it, and give its text without them."""
    sanitised = Sanitiser().sanitise(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return sanitised.select(
        "doc_id", *_span_summary_columns(col("spans"), ENTITY_RULES), "sanitised_text"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed web archive, then look up every URL and read its records back."""
    pages = read_pages(spark, data_dir)
    archive = WebArchive(
        spark, output_dir or storage.new_checkpoint_path(spark, "web_archive")
    )
    archive.write(pages)
    return archive.fetch(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its class of near duplicates, and the number of documents that it resembles."""
    return jaccard_join(read_documents(spark, data_dir))


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenise every document with BPE dropout, and report whether decoding restores the text."""
    encoded = PieceTokenizer(spark, model_path).encode(read_documents(spark, data_dir))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document's overlap with the benchmark, and list the passages to remove."""
    overlaps = find_passages(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    passages = transform(
        "passages", lambda passage: concat_ws(":", passage.start, passage.end)
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        array_join(passages, ",").alias("removal_spans"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan every document for credentials. With a persistent ``ledger_dir``, reruns scan only new content."""
    scanned = SecretLedger(spark, ledger_dir).scan(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return scanned.select("doc_id", *_span_summary_columns(col("findings"), BASE_RULES))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using leave-one-out trigram counts."""
    return BackoffScorer().score(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on the labelled documents that are not held out."""
    features = storage.pin_columnar(
        with_statistics(read_documents(spark, data_dir)).select("doc_id", "statistics")
    )
    score = fit_quality(features, read_labels(spark, data_dir)).probability()
    scored = features.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the words in the corpus with much more frequent words at edit distance 1."""
    return group_variants(count_words(read_documents(spark, data_dir)))


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_step: int = ANCHOR_STEP
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from all embeddings."""
    return NegativeMiner().mine(
        read_embeddings(spark, data_dir), col("vec_id") % anchor_step == 0
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and its spans, training on the 75% of documents that are not held out."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=4, remainder=2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).label(docs)
    spans = transform(
        "language_spans",
        lambda span: concat_ws(":", span.language, span.start, span.end),
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
        array_join(spans, ",").alias("spans"),
    )


def fit_quality(features: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on ``statistics``, excluding documents that are held out, unlabelled or have conflicting labels."""
    train_labels = labels.filter(~_is_held_out() & col("quality").isin(0, 1))
    mean_labels = train_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    return QuadraticDiscriminant.fit(
        features.select("doc_id", "statistics").join(mean_labels, "doc_id")
    )


def _is_held_out(one_in: int = 5, remainder: int = 0) -> Column:
    """Flag held-out documents by id hash, so the split is stable as the corpus grows. Null ids are never held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % one_in == remainder, lit(False)
    )


def _span_summary_columns(spans: Column, base_rules: Sequence[Rule]) -> list[Column]:
    """Return columns for the span count of each base rule, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    kinds = [rule.kind for rule in base_rules]
    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    return [
        *counts,
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
