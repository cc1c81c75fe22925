"""From raw documents to training tokens: drop junk, near duplicates and benchmark text, redact secrets, and encode.

Each stage takes the session, the documents that the stage before kept, and the folder of tables. All but the last
return the columns they were given, whatever their names. No stage needs ids to be unique or present; a null text is
read as empty; texts of any length are read whole; and no documents give no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size, when

from tabspark import storage
from tabspark.llm.decontamination import decontaminate
from tabspark.llm.jaccard_join import drop_near_duplicates
from tabspark.llm.jobs import MIN_QUALITY, fit_quality
from tabspark.llm.pieces import PieceTokenizer
from tabspark.llm.quality import with_statistics
from tabspark.llm.secret_scan import SecretLedger
from tabspark.llm.tables import read_benchmark, read_documents, read_labels


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    model = fit_quality(
        with_statistics(read_documents(spark, sf_dir)), read_labels(spark, sf_dir)
    )
    return model.keep(docs, MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages from those with only minor overlap."""
    return _update_n_chars(decontaminate(docs, read_benchmark(spark, sf_dir)))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder, keeping all documents."""
    return _update_n_chars(SecretLedger(spark).redact(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding is lossless)."""
    return (
        PieceTokenizer(spark)
        .encode(docs)
        .withColumn("n_tokens", size("token_ids").cast("long"))
    )


STAGES = [
    ("quality_classifier", drop_junk),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", remove_benchmark_text),
    ("secret_scans", redact_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = storage.pin_columnar(stage(spark, docs, sf_dir))
    return docs


def _update_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after text edits, leaving it unchanged where it or the text is null."""
    if "n_chars" not in docs.columns:
        return docs
    length = when(
        col("n_chars").isNotNull(),
        F.length("text").cast(docs.schema["n_chars"].dataType),
    )
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
