"""Tests that files that would be misparsed are rejected and invalid output never replaces existing output."""

from pathlib import Path

import pytest

from tabspark.operators.checks import DataValidationError, require_row_count
from tabspark.sources.csv_files import read_csv, write_csv
from tabspark.sources.deliveries import import_files
from tabspark.sources.outputs import JobOutput
from tabspark.sources.tables import HOUSES, PASSENGERS
from tests.helpers import collect_rows


def contents(directory):
    return {path.name: path.read_bytes() for path in Path(directory).iterdir()}


@pytest.mark.parametrize("fields_span_lines", [False, True])
def test_read_csv_rejects_files_with_inconsistent_column_order(
    spark, tmp_path, fields_span_lines
):
    (tmp_path / "a.csv").write_text("id,age,fare\n1,30,7\n")
    (tmp_path / "b.csv").write_text("id,fare,age\n2,500,40\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), fields_span_lines=fields_span_lines).collect()


def test_import_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "train.csv").write_text(",".join(PASSENGERS.schema.names) + "\n")
    (tmp_path / "test.csv").write_text(
        "PassengerId,Pclass,Name,Sex,Fare,SibSp,Parch,Ticket,Age,Cabin,Embarked\r\n"
    )
    with pytest.raises(DataValidationError, match="another order"):
        import_files(
            spark,
            PASSENGERS,
            str(tmp_path / "train.csv"),
            str(tmp_path / "test.csv"),
            str(tmp_path / "data"),
        )
    assert not (tmp_path / "data").exists()


def test_houses_round_trip_through_csv_without_explicit_schema(
    spark, tiny_dir, tmp_path
):
    houses_df = HOUSES.test(spark, tiny_dir)
    write_csv(houses_df, str(tmp_path))
    loaded_df = read_csv(spark, str(tmp_path), key=HOUSES.key, missing_tokens=["?"])
    assert sorted(collect_rows(loaded_df)) == sorted(collect_rows(houses_df))


def test_invalid_or_failed_submission_preserves_previous_version(spark, tmp_path):
    output = JobOutput(spark, "job", tmp_path)
    valid_df = spark.range(10).selectExpr("id AS passenger_id", "1 AS predicted")
    output.submission(valid_df, valid_df, PASSENGERS)
    original_contents = contents(output.latest("submission"))
    with pytest.raises(DataValidationError, match="wrong keys"):
        output.submission(valid_df.filter("passenger_id < 3"), valid_df, PASSENGERS)
    failing_df = valid_df.selectExpr(
        "passenger_id", "if(passenger_id < 9, 0, raise_error('stopped')) AS predicted"
    )
    with pytest.raises(Exception, match="stopped"):
        output.submission(failing_df, valid_df, PASSENGERS)
    assert contents(output.latest("submission")) == original_contents

    updated_df = output.submission(
        valid_df.selectExpr("passenger_id", "0 AS predicted"), valid_df, PASSENGERS
    )
    assert {row.predicted for row in updated_df.collect()} == {0}
    assert contents(output.latest("submission")) != original_contents


def test_invalid_table_preserves_previous_version(spark, tmp_path):
    output = JobOutput(spark, "job", tmp_path)
    check = lambda df: require_row_count(df, 10, "the table")
    output.table("rows", spark.range(10), check)
    original_contents = contents(output.latest("rows"))
    with pytest.raises(DataValidationError, match="not 10"):
        output.table("rows", spark.range(3), check)
    assert contents(output.latest("rows")) == original_contents
