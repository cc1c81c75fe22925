"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.operators.checks import require_columns
from tabspark.sources.tables import table_path
from tabspark.storage import spread


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text`` and any additional columns."""
    return spread(_read_table(spark, data_dir, "documents", "doc_id", "text"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return spread(_read_table(spark, data_dir, "pages", "page_id", "url", "html"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels for a subset of the documents: ``doc_id`` and ``quality`` (1 if good, otherwise 0)."""
    return _read_table(spark, data_dir, "labels", "doc_id", "quality")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
    return _read_table(spark, data_dir, "benchmark", "item_id", "text")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled embeddings: ``vec_id``, ``embedding`` and ``label``."""
    return _read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")


def _read_table(
    spark: SparkSession, data_dir: str, name: str, *required_columns: str
) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, required_columns, name)
    return df
