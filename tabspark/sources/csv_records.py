"""Parallel reader for CSV files with multiline quoted fields, using one task per file split.

A line break ends a record if and only if an even number of quotes precedes it in the file. The first scan counts the
quotes in each split, and a running sum of those counts shows whether a split starts inside a quoted field. The second
scan merges each split's lines into records, so only fragments at split boundaries need to be merged across splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    collect_list,
    expr,
    sort_array,
    struct,
)

from tabspark.functions import sql
from tabspark.operators.checks import require_no_rows
from tabspark.operators.joins import lookup_join
from tabspark.storage import checkpoint

# A field is either unquoted or fully quoted, with embedded quotes doubled (RFC 4180).
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\r?\z"

_SPLIT_KEYS = ["file", "split"]


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per CSV record, with its source ``file``, raw ``record`` text and an ``is_header`` flag.

    Blank lines between records are skipped, and line breaks inside fields are preserved. An unclosed quote, or a stray
    quote in an unquoted field, is an error because it would shift all subsequent record boundaries.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS text",
        """length(value) - length(replace(value, '"')) AS n_quotes""",
        f"int(value NOT IN ('', {sql.literal(chr(13))})) AS n_filled",
    )
    split_counts = checkpoint(
        lines.groupBy(_SPLIT_KEYS).agg(
            F.sum("n_quotes").alias("n_quotes"), F.sum("n_filled").alias("n_filled")
        )
    )
    unbalanced_files = (
        split_counts.groupBy("file")
        .agg(F.sum("n_quotes").alias("n_quotes"))
        .filter("n_quotes % 2 = 1")
    )
    require_no_rows(unbalanced_files, "a quote is never closed")

    file_window = "PARTITION BY file ORDER BY split"
    split_window = "PARTITION BY file, split ORDER BY place"
    offset_exprs = (
        f"sum({column}) OVER ({file_window}) - {column} AS _{column}"
        for column in ("n_quotes", "n_filled")
    )
    flagged_lines = lookup_join(
        lines, split_counts.selectExpr(*_SPLIT_KEYS, *offset_exprs), _SPLIT_KEYS
    ).selectExpr(
        *_SPLIT_KEYS,
        "place",
        "text",
        f"(_n_quotes + sum(n_quotes) OVER ({split_window}) - n_quotes) % 2 = 1 AS continues",
        f"(_n_quotes + sum(n_quotes) OVER ({split_window})) % 2 = 1 AS goes_on",
        f"n_filled = 1 AND _n_filled + sum(n_filled) OVER ({split_window}) = 1 AS is_header",
    )
    balanced_text = """concat(if(continues, '"', ''), text, if(goes_on, '"', ''))"""
    is_valid = (
        f"NOT (continues OR goes_on) OR {balanced_text} RLIKE {sql.literal(_RECORD)}"
    )
    validated_text = expr(
        f"if({is_valid}, text, raise_error(concat(file, ' has a stray quote in: ', text)))"
    )

    fragments = _merge_continuations(
        flagged_lines.withColumn("text", validated_text), _SPLIT_KEYS, split_window
    )
    boundary_fragments = fragments.filter("continues OR goes_on").withColumn(
        "place", struct("split", "place")
    )
    boundary_records = _merge_continuations(
        boundary_fragments, ["file"], "PARTITION BY file ORDER BY place"
    )
    columns = (
        "file",
        f"regexp_replace(text, {sql.literal(r'\r\z')}, '') AS record",
        "is_header",
    )
    records = (
        fragments.filter("NOT (continues OR goes_on)")
        .selectExpr(*columns)
        .union(boundary_records.selectExpr(*columns))
    )
    return records.filter("record != ''")


def _merge_continuations(
    fragments: DataFrame, partition_keys: list[str], window: str
) -> DataFrame:
    """Concatenate each fragment flagged ``continues`` with the preceding fragments of the same record."""
    numbered = fragments.withColumn(
        "record_no", expr(f"count_if(NOT continues) OVER ({window})")
    )
    return numbered.groupBy(*partition_keys, "record_no").agg(
        F.min("place").alias("place"),
        array_join(sort_array(collect_list(struct("place", "text"))).text, "\n").alias(
            "text"
        ),
        bool_and("continues").alias("continues"),
        bool_and("goes_on").alias("goes_on"),
        bool_or("is_header").alias("is_header"),
    )
