"""Test helpers for running DuckDB queries over a directory of tables and comparing results."""

import math
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa

from tabspark.streaming.stored_table import VersionedTable


def run_sql(data_dir, query):
    """Run a query with each Parquet table in ``data_dir`` registered as a view, and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def collect_rows(table):
    """Collect the rows of an Arrow table or DataFrame as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, repr(row)


def _is_close(actual, expected):
    if isinstance(expected, (list, tuple)) and actual is not None:
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-20) or repr(
            actual
        ) == repr(expected)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two lists of rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _type_name(arrow_type):
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def make_feature_df(spark, features, labels=None, keys=None, partitions=3):
    """Build a DataFrame with ``id``, ``features`` (NaN as null) and, if labels are given, ``y``."""
    columns = {
        "id": np.arange(len(features)) if keys is None else keys,
        "features": pa.array(list(features), pa.list_(pa.float64()), from_pandas=True),
    }
    if labels is not None:
        columns["y"] = labels
    return spark.createDataFrame(pa.table(columns)).repartition(partitions, "id")


def collect_column_by_id(df, column):
    """Collect a column as a float array ordered by ``id``, with nulls as NaN."""
    return np.array(
        [value for _, value in sorted(collect_rows(df.select("id", column)))], float
    )


def get_latest_submission_files(output_dir):
    """Return the CSV files in the latest complete version of a job's submission."""
    return list(max(output_dir.glob("submission/*/_SUCCESS")).parent.glob("*.csv"))


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def fail_before_batch_commit(table_name):
    """Return a patch that fails a stream after its second batch is written, but before Spark commits the batch."""
    original_add = VersionedTable.add

    def add_and_fail(table, changes_df, batch_id):
        original_add(table, changes_df, batch_id)
        if batch_id == 1 and table.folder.endswith(table_name):
            raise InterruptedError

    return mock.patch.object(VersionedTable, "add", add_and_fail)
