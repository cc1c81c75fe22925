"""Strict parsing of raw CSV files, loaded as one row per line.

Spark's CSV reader tolerates stray quotes, pads short lines and supports only one null token. A load that must
account for every line needs exact rules, so this module implements them with built-in string functions. These
run in the JVM and work on both batch and streaming DataFrames.

A field is either unquoted or fully enclosed in double quotes, with embedded quotes doubled. Nothing is trimmed
except one trailing carriage return per line. A 'train' file has all of the dataset's columns; any other file
omits the label.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import NumericType

from tabspark.functions import sql
from tabspark.operators.columns import column_name
from tabspark.operators.corrections import latest_per_key
from tabspark.sources.fields import (
    MISSING_TOKENS,
    infer_types,
    try_cast_sql,
    null_if_missing_sql,
)
from tabspark.sources.tables import LINES_SCHEMA, TRAIN, Dataset

LINE_KEY = ("file_id", "line_no")

# Ordering columns for deduplication: among records with the same id, the one that sorts last is the latest.
RECORD_VERSION = ("exported_at", "file_id", "line_no")

# Line statuses in order of precedence; the first match applies.
HEADER = "header"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"
NO_ID = "no_id"
RECORD = "record"

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,"]*+),'
_WHOLE_LINE = rf"\A(?:{_FIELD_AND_COMMA})++\z"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines. Duplicates match in every column, so streaming state only needs to hold the key."""
    return (
        lines.dropDuplicates(list(LINE_KEY)) if lines.isStreaming else lines.distinct()
    )


def split_lines(
    lines: DataFrame, dataset: Dataset, missing_tokens: Collection[str] = MISSING_TOKENS
) -> DataFrame:
    """Add a ``fields`` array with one string per dataset column, null where missing or absent from the file.

    The array itself is null if the line is null, has invalid quoting or has the wrong number of fields.
    """
    terminated_line = concat(regexp_replace("raw_line", r"\r\z", ""), lit(","))
    raw_fields = when(
        terminated_line.rlike(_WHOLE_LINE),
        regexp_extract_all(terminated_line, lit(_FIELD_AND_COMMA), 1),
    )
    unquoted = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    normalized = f"transform(transform(fields, f -> {unquoted}), f -> {null_if_missing_sql('f', missing_tokens)})"

    n_columns = len(dataset.schema)
    label_index = dataset.schema.names.index(dataset.label)
    aligned = f"""CASE
        WHEN file_kind = '{TRAIN}' THEN if(array_size(fields) = {n_columns}, {normalized}, NULL)
        WHEN array_size(fields) = {n_columns - 1} THEN array_insert({normalized}, {label_index + 1}, string(NULL))
    END"""
    # explode acts as an optimizer barrier: without it, downstream filters would re-split the line per field they read.
    return lines.withColumn("fields", raw_fields).withColumn(
        "fields", explode(array(F.expr(aligned)))
    )


def parse_lines(
    lines: DataFrame,
    dataset: Dataset,
    missing_tokens: Collection[str] = MISSING_TOKENS,
    kept_in_text: Collection[str] = (),
) -> DataFrame:
    """Add each line's ``status`` and the dataset's typed columns, which are only meaningful for valid records.

    Missing tokens listed in ``kept_in_text`` are preserved in string columns but still become null in numeric ones.
    """
    numeric_missing_tokens = [
        token for token in missing_tokens if token in kept_in_text
    ]
    cast_exprs = {}
    numeric_exprs_by_type = defaultdict(list)
    for i, field in enumerate(dataset.schema):
        field_expr = f"fields[{i}]"
        if isinstance(field.dataType, NumericType):
            field_expr = (
                null_if_missing_sql(field_expr, numeric_missing_tokens)
                if numeric_missing_tokens
                else field_expr
            )
            numeric_exprs_by_type[field.dataType].append(field_expr)
        cast_exprs[field.name] = (
            f"try_cast({field_expr} AS {field.dataType.simpleString()})"
        )
    has_invalid_number = " OR ".join(
        f"exists({sql.array(exprs, 'STRING')}, f -> f IS NOT NULL AND {try_cast_sql('f', data_type)} IS NULL)"
        for data_type, exprs in numeric_exprs_by_type.items()
    )
    status = f"""CASE
        WHEN line_no = 1 THEN '{HEADER}'
        WHEN fields IS NULL THEN '{BAD_SHAPE}'
        WHEN {has_invalid_number or "false"} THEN '{BAD_NUMBER}'
        WHEN {cast_exprs[dataset.key]} IS NULL THEN '{NO_ID}'
        ELSE '{RECORD}'
    END"""
    return (
        split_lines(
            lines,
            dataset,
            [token for token in missing_tokens if token not in kept_in_text],
        )
        .selectExpr("*", f"explode(array({status})) AS status")
        .selectExpr(
            "*", *(f"{expr} AS {sql.quote(name)}" for name, expr in cast_exprs.items())
        )
        .drop("fields")
    )


def records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``parse_lines``."""
    return parsed_df.filter(col("status") == RECORD).drop("raw_line", "status")


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed data lines with their source location, raw text and rejection ``reason``."""
    malformed_df = parsed_df.filter(col("status").isin(BAD_SHAPE, BAD_NUMBER, NO_ID))
    return malformed_df.select(*LINES_SCHEMA.names, col("status").alias("reason"))


def get_latest_records(all_versions: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest record for each id, regardless of file kind."""
    return latest_per_key(all_versions, [dataset.key], RECORD_VERSION)


def infer_column_types(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Run ``infer_types`` per file kind and column on all data lines with valid quoting and field count."""
    fields_df = split_lines(distinct_lines(lines.filter("line_no != 1")), dataset)
    cells = fields_df.select(
        "file_kind", posexplode("fields").alias("column_no", "value")
    )
    return (
        infer_types(cells, by=["file_kind", "column_no"])
        .select(
            "file_kind",
            column_name(dataset.schema.names),
            "n_fields",
            "n_missing",
            "n_text",
            "inferred_type",
        )
        .filter((col("file_kind") == TRAIN) | (col("column_name") != dataset.label))
    )


def audit_files(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each file's received rows by outcome. Fails at execution time if the counts do not reconcile.

    ``n_received`` is computed independently of parsing, so any line dropped by the parser is detected.
    """
    status_columns = {
        "n_header": HEADER,
        "n_bad_shape": BAD_SHAPE,
        "n_bad_number": BAD_NUMBER,
        "n_no_id": NO_ID,
        "n_records": RECORD,
    }
    line_counts = lines.groupBy(*LINE_KEY, "file_kind", "raw_line").agg(
        count("*").alias("n_copies")
    )
    status_counts = (
        parse_lines(line_counts, dataset)
        .groupBy("file_id")
        .agg(
            F.sum(col("n_copies") - 1).alias("n_repeated"),
            *(
                count_if(col("status") == status).alias(name)
                for name, status in status_columns.items()
            ),
        )
    )
    received_counts = lines.groupBy("file_id").agg(count("*").alias("n_received"))
    counts_match = F.expr(f"n_received = {' + '.join(['n_repeated', *status_columns])}")
    error_message = format_string(
        f"the line counts of {dataset.name} file %s do not add up", "file_id"
    )
    return received_counts.join(status_counts, "file_id", "full").filter(
        assert_true(counts_match, error_message).isNull()
    )
