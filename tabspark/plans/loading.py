"""CSV ingestion and export jobs, with reconciliation checks to detect data loss."""

from __future__ import annotations

from functools import partial

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tabspark.operators.checks import require_row_count
from tabspark.operators.columns import unpivot_columns, stack
from tabspark.operators.profiles import reindex_by_columns
from tabspark.sources import csv_lines
from tabspark.sources.fields import MISSING_TOKENS
from tabspark.sources.outputs import JobOutput
from tabspark.sources.tables import HOUSES, PASSENGERS, TRAIN

# These look like missing values, but in the house data they are valid categories meaning "has none".
HOUSE_NA_LIKE_CATEGORIES = ("NA", "None")


def passenger_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw passenger CSV files into typed rows, keeping every version of each passenger.

    Writes valid rows to ``records``, and malformed lines to ``quarantine`` with the rejection reason.
    """
    output = JobOutput(spark, "passenger_csv_ingest", output_dir)
    records = output.ingest(PASSENGERS.lines(spark, data_dir), PASSENGERS)
    return records.select(*csv_lines.LINE_KEY, "file_kind", *PASSENGERS.schema.names)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values, to show what a read without a schema would produce."""
    datasets = (PASSENGERS, HOUSES)
    return stack(
        {
            d.name: csv_lines.infer_column_types(d.lines(spark, data_dir), d)
            for d in datasets
        },
        "dataset",
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's lines by status, and fail if a file's counts do not reconcile."""
    datasets = (PASSENGERS, HOUSES)
    return stack(
        {d.name: csv_lines.audit_files(d.lines(spark, data_dir), d) for d in datasets},
        "dataset",
    )


def house_csv_na_categories(
    spark: SparkSession,
    data_dir: str,
    missing_tokens: Collection[str] = MISSING_TOKENS,
    kept_tokens: Collection[str] = HOUSE_NA_LIKE_CATEGORIES,
) -> DataFrame:
    """Compare missing and distinct counts per training text feature when 'NA' and 'None' are nulled or kept."""
    lines = csv_lines.distinct_lines(
        HOUSES.lines(spark, data_dir).filter(col("file_kind") == TRAIN)
    )
    records = csv_lines.records(
        csv_lines.parse_lines(lines, HOUSES, missing_tokens, kept_in_text=kept_tokens)
    )
    counts = (
        unpivot_columns(records, HOUSES.text_features, "STRING")
        .groupBy("column_no", "value")
        .count()
    )
    is_null = col("value").isNull()
    is_null_or_token = is_null | col("value").isin(list(missing_tokens))
    aggregates = {
        "n_records": F.sum("count"),
        "missing_default": F.sum(when(is_null_or_token, col("count"))),
        "missing_keeping": F.sum(when(is_null, col("count"))),
        "distinct_default": count_if(~is_null_or_token),
        "distinct_keeping": count_if(~is_null),
    }
    column_stats = counts.groupBy("column_no").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        reindex_by_columns(column_stats, HOUSES.text_features)
        .select("column_name", *aggregates)
        .fillna(0)
    )


def passenger_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training passengers to ``passengers`` as CSV with a header, and return the rows read back."""
    passengers = PASSENGERS.train(spark, data_dir)
    check_row_count = partial(
        require_row_count, expected=passengers.count(), what="the exported CSV"
    )
    return JobOutput(spark, "passenger_csv_export", output_dir).csv(
        "passengers", passengers, check_row_count
    )
