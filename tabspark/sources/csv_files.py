"""Lossless reading and writing of CSV files with headers, using an explicit or inferred schema."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tabspark.functions import sql
from tabspark.operators.checks import require_columns, require_same_keys
from tabspark.operators.columns import unpivot_columns, nan_to_null, select_columns
from tabspark.sources.csv_records import read_multiline_records
from tabspark.sources.fields import (
    ANY_NUMBER_PATTERN,
    MISSING_TOKENS,
    infer_types,
    try_cast_sql,
    null_if_missing_sql,
)
from tabspark.storage import safe_overwrite_writer

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, **options: str) -> None:
    """Write ``df`` to ``folder`` as CSV files with headers, overwriting existing output.

    Null, NaN and the empty string are all written as an empty field. All other values round-trip unchanged.
    """
    safe_overwrite_writer(nan_to_null(df), folder).options(
        **_WRITE_OPTIONS, **options
    ).csv(folder)


def read_output_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. Only empty fields become null, and a header mismatch is an error."""
    options = {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "enforceSchema": False,
    }
    return spark.read.options(**options, mode="FAILFAST").schema(schema).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    key: str | None = None,
    missing_tokens: Collection[str] = MISSING_TOKENS,
    fields_span_lines: bool = False,
) -> DataFrame:
    """Read CSV files with headers. Empty fields and ``missing_tokens`` become null.

    Without a ``schema``, each column's type is inferred from all of its values, which costs an extra scan.
    With one, a value that cannot be cast to its type is an error. A ``key`` column is validated as non-null and
    unique, and is moved to the front. Set ``fields_span_lines`` if quoted fields contain line breaks: large files are
    still read in parallel, at the cost of another scan and a shuffle.
    Reading fails if a file's header differs from the first file's in column names or order.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": fields_span_lines,
        "enforceSchema": False,
    }
    raw = spark.read.options(**options, mode="FAILFAST").csv(path)
    if fields_span_lines:
        raw = _read_multiline_csv(spark, path, raw.columns)
    string_df = raw.selectExpr(
        *(
            f"{null_if_missing_sql(c, missing_tokens)} AS {c}"
            for c in map(sql.quote, raw.columns)
        )
    )
    schema = schema or _infer_schema(string_df)
    require_columns(string_df, schema.names, path)
    typed_df = string_df.selectExpr(*map(_strict_cast_sql, schema))
    if key is None:
        return typed_df
    require_same_keys(typed_df, typed_df.dropna(subset=[key]), [key], path)
    return select_columns(
        typed_df, [key, *(name for name in typed_df.columns if name != key)]
    )


def _read_multiline_csv(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame:
    """Read all fields as strings. Spark's multiLine reader uses one task per file, so it only reads the header here."""
    raw_schema = StructType(
        [StructField(f"_{i}", StringType()) for i in range(len(columns))]
    )
    header = (
        spark.read.options(escape='"', multiLine=True)
        .schema(raw_schema)
        .csv(path)
        .first()
        or ()
    )
    parsed = from_csv("record", raw_schema.toDDL(), {"escape": '"', "mode": "FAILFAST"})
    actual_header = sql.array(
        (f"lower(fields.{name})" for name in raw_schema.names), "STRING"
    )
    header_matches = f"{actual_header} <=> {sql.array((f'lower({sql.literal(name)})' for name in header), 'STRING')}"
    error_sql = "raise_error(concat('the header does not conform to that of the first file: ', file))"
    records = read_multiline_records(spark, path).withColumn("fields", parsed)
    return (
        records.filter(f"if(is_header, if({header_matches}, false, {error_sql}), true)")
        .select("fields.*")
        .toDF(*columns)
    )


def _infer_schema(string_df: DataFrame) -> StructType:
    inferred = infer_types(
        unpivot_columns(string_df, string_df.columns, "STRING"),
        ["column_no"],
        ANY_NUMBER_PATTERN,
    )
    types = {
        row.column_no: DataType.fromDDL(row.inferred_type) for row in inferred.collect()
    }
    return StructType(
        [
            StructField(name, types.get(i, StringType()))
            for i, name in enumerate(string_df.columns)
        ]
    )


def _strict_cast_sql(field: StructField) -> str:
    column = sql.quote(field.name)
    error_prefix = sql.literal(
        f"{field.name} is declared {field.dataType.simpleString()} but holds "
    )
    cast_sql = f"coalesce({try_cast_sql(column, field.dataType, ANY_NUMBER_PATTERN)}, raise_error(concat({error_prefix}, {column})))"
    return f"if({column} IS NULL, NULL, {cast_sql}) AS {column}"
