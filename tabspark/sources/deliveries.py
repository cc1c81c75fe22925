"""Ingestion of raw CSV files into the Parquet tables that the jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    lower,
    regexp_replace,
    split,
    when,
    zip_with,
)

from tabspark.operators.checks import require_no_rows
from tabspark.operators.columns import select_columns
from tabspark.operators.ranking import rank_in_groups
from tabspark.sources.csv_lines import get_latest_records
from tabspark.sources.outputs import JobOutput
from tabspark.sources.tables import LINES_SCHEMA, TEST, TRAIN, Dataset
from tabspark.storage import pin_columnar


def read_lines(spark: SparkSession, path: str, file_kind: str) -> DataFrame:
    """Read the text files at ``path`` as one row per line. Large files are read and numbered in parallel.

    ``file_id`` is a hash of the file's path, and ``exported_at`` is its modification time.
    """
    since_epoch = "make_dt_interval(0, 0, 0, unix_millis(_metadata.file_modification_time) * 0.001)"
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch} AS exported_at",
        "value AS raw_line",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS read_as",
    )
    ranked_lines = rank_in_groups(lines, ["block", "read_as"], by=["file_id"])
    numbered_lines = ranked_lines.withColumns(
        {"line_no": col("position") + 1, "file_kind": lit(file_kind)}
    )
    return numbered_lines.select(LINES_SCHEMA.names)


def _validate_header_positions(dataset: Dataset, lines: DataFrame) -> None:
    """Fail if a header has a known column name in the wrong position, ignoring case, spacing and punctuation."""

    def normalize_header(header: Column) -> Column:
        return split(regexp_replace(lower(header), "[^a-z0-9,]", ""), ",")

    train_header, test_header = (
        ",".join(schema.names) for schema in (dataset.schema, dataset.test_schema)
    )
    expected_names = normalize_header(
        when(col("file_kind") == TRAIN, train_header).otherwise(test_header)
    )
    misplaced = zip_with(
        normalize_header(col("raw_line")),
        expected_names,
        lambda actual, expected: array_contains(expected_names, actual)
        & (actual != expected),
    )
    headers = lines.filter("line_no = 1")
    require_no_rows(
        headers.filter(array_contains(misplaced, True)),
        "a header has its columns in another order",
    )


def import_files(
    spark: SparkSession,
    dataset: Dataset,
    train_path: str,
    test_path: str,
    data_dir: str,
) -> None:
    """Import CSV files with headers into three tables: raw lines, latest training records and latest test records.

    Columns are mapped by position, so header names need not match the schema, but a known name in the wrong
    position is rejected. Malformed lines are written to the ``<dataset>_import/quarantine`` subdirectory.
    """
    output = JobOutput(spark, "import", data_dir)
    staged_lines = pin_columnar(
        read_lines(spark, train_path, TRAIN).unionByName(
            read_lines(spark, test_path, TEST)
        )
    )
    _validate_header_positions(dataset, staged_lines)
    lines = output.table(f"{dataset.lines_table}.parquet", staged_lines)
    records = JobOutput(spark, "import", output.path(f"{dataset.name}_import")).ingest(
        lines, dataset
    )
    for file_kind, schema in ((TRAIN, dataset.schema), (TEST, dataset.test_schema)):
        latest_df = get_latest_records(records, dataset).filter(
            col("file_kind") == file_kind
        )
        output.table(
            f"{dataset.name}_{file_kind}.parquet",
            select_columns(latest_df, schema.names),
        )
