"""Test that streaming results match the equivalent batch query after failures, restarts and new input files."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabspark.plans import inputs_sql
from tabspark.sources.tables import PASSENGERS
from tabspark.streaming import monitors, monitors_sql, passengers, passengers_sql
from tabspark.streaming.stored_table import (
    PART_ROWS_SETTING,
    VersionedTable,
    get_current_paths,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    fail_before_batch_commit,
    collect_rows,
)


def make_counts_table(spark, table_dir):
    return VersionedTable(
        spark,
        str(table_dir),
        ["id"],
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )


def read_current_version(spark, table_dir):
    return spark.read.parquet(*get_current_paths(spark, str(table_dir)))


def test_versioned_table_ignores_replayed_and_incomplete_batches(spark, tmp_path):
    table = make_counts_table(spark, tmp_path)
    counts_df = spark.range(2).withColumn("n", lit(1))
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.add(counts_df, batch_id)
    (tmp_path / "0000000004").mkdir()
    (tmp_path / "0000000004" / "manifest.json").write_text('{"cut sho')
    assert sorted(collect_rows(read_current_version(spark, tmp_path))) == [
        (0, 4),
        (1, 4),
    ]
    table.add(counts_df, 4)
    assert sorted(collect_rows(read_current_version(spark, tmp_path))) == [
        (0, 5),
        (1, 5),
    ]
    assert [Path(path).name for path in table.superseded()] == [
        f"000000000{version}" for version in range(4)
    ]


@pytest.fixture
def parts_of_200_rows(spark):
    spark.conf.set(PART_ROWS_SETTING, "200")
    yield
    spark.conf.unset(PART_ROWS_SETTING)


def test_adjacent_keys_read_and_rewrite_one_bounded_file(
    spark, tmp_path, parts_of_200_rows
):
    table = make_counts_table(spark, tmp_path)
    counts_df = spark.range(-1000, 1000).withColumn("n", lit(1))
    table.add(counts_df.filter("false"), 0)
    assert table.read().collect() == table.joined_to(counts_df).collect() == []
    table.add(counts_df, 1)
    previous_paths = set(get_current_paths(spark, str(tmp_path)))
    table.add(counts_df.filter("id < -960"), 2)
    (rewritten_path,) = set(get_current_paths(spark, str(tmp_path))) - previous_paths
    (parquet_file,) = Path(rewritten_path).glob("*.parquet")
    assert 40 <= pq.read_metadata(parquet_file).num_rows <= 200
    assert sorted(collect_rows(table.read())) == [
        (key, 1 + (key < -960)) for key in range(-1000, 1000)
    ]
    matched_df = table.joined_to(spark.range(7, 8))
    assert (collect_rows(matched_df), len(matched_df.inputFiles())) == ([(7, 1)], 1)


def test_partitions_split_on_growth_but_not_on_updates(
    spark, tmp_path, parts_of_200_rows
):
    key_cols = ["kind", "name"]
    table = VersionedTable(
        spark,
        str(tmp_path),
        key_cols,
        lambda df: df.groupBy(key_cols).agg(F.sum("n").alias("n")),
    )
    counts_df = spark.range(900).selectExpr(
        "id % 3 AS kind", "if(id < 3, NULL, concat('é ', id)) AS name", "1 AS n", "id"
    )
    for batch_id in range(2):
        table.add(counts_df.filter("id < 150").drop("id"), batch_id)
    assert len(get_current_paths(spark, str(tmp_path))) == 1
    table.add(counts_df.filter("id % 2 = 0").drop("id"), 2)
    table.add(counts_df.drop("id"), 3)
    assert all(
        len(pq.read_table(path)) <= 200
        for path in get_current_paths(spark, str(tmp_path))
    )
    expected_df = counts_df.selectExpr(
        *key_cols, "2 * int(id < 150) + int(id % 2 = 0) + 1L"
    )
    assert_same_rows(collect_rows(table.read()), collect_rows(expected_df))


def test_stored_passenger_ids_are_unique_after_stream_failure(
    spark, awkward_dir, tmp_path
):
    with fail_before_batch_commit("passengers"), pytest.raises(StreamingQueryException):
        passengers.stream_passenger_upsert(spark, awkward_dir, tmp_path)
    ids = collect_rows(
        read_current_version(spark, tmp_path / "passengers").select("passenger_id")
    )
    assert 0 < len(ids) == len(set(ids))


@pytest.mark.parametrize(
    ("job", "query", "table"),
    [
        (monitors.stream_daily_missing, monitors_sql.STREAM_DAILY_MISSING, "missing"),
        (
            passengers.stream_family_counts,
            passengers_sql.STREAM_FAMILY_COUNTS,
            "families",
        ),
        (passengers.stream_fix_merge, passengers_sql.STREAM_FIX_MERGE, "corrected"),
    ],
    ids=["daily_missing", "family_counts", "fix_merge"],
)
def test_processes_exactly_once_after_failure_between_write_and_commit(
    spark, awkward_dir, tmp_path, job, query, table
):
    with fail_before_batch_commit(table), pytest.raises(StreamingQueryException):
        job(spark, awkward_dir, tmp_path)
    assert len(list((tmp_path / table).iterdir())) == 2
    assert_matches_sql(job(spark, awkward_dir, tmp_path), awkward_dir, query)
    assert any(tmp_path.glob("progress/state/**/*.changelog")) == (table == "missing")


def test_incremental_run_ingests_new_files_and_deduplicates_quarantine(
    spark, awkward_dir, tmp_path
):
    lines = pq.read_table(f"{awkward_dir}/passenger_csv_lines.parquet").sort_by(
        [("exported_at", "descending")]
    )
    source_dir = tmp_path / "in" / "passenger_csv_lines.parquet"
    source_dir.mkdir(parents=True)
    pq.write_table(lines.slice(0, 200), source_dir / "newest.parquet")
    passengers.stream_passenger_upsert(spark, str(source_dir.parent), tmp_path / "out")

    pq.write_table(lines.slice(200), source_dir / "late.parquet")
    shutil.copy(source_dir / "newest.parquet", source_dir / "again.parquet")
    result_df = passengers.stream_passenger_upsert(
        spark, str(source_dir.parent), tmp_path / "out"
    )
    assert_matches_sql(result_df, awkward_dir, passengers_sql.STREAM_PASSENGER_UPSERT)

    stored_df = read_current_version(spark, tmp_path / "out" / "passengers").select(
        result_df.columns
    )
    assert_matches_sql(stored_df, awkward_dir, passengers_sql.STREAM_PASSENGER_UPSERT)
    quarantine_df = read_current_version(spark, tmp_path / "out" / "quarantine")
    invalid_lines_sql = f"""
        SELECT file_id, line_no, status AS reason FROM {inputs_sql.lines_with_status(PASSENGERS)}
        WHERE status NOT IN ('header', 'record')"""
    assert_matches_sql(
        quarantine_df.select("file_id", "line_no", "reason"),
        awkward_dir,
        invalid_lines_sql,
    )
