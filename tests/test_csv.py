"""Tests for reading and writing CSV. All lines, including malformed ones, are synthetic test data."""

import csv
import os
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tabspark import cli
from tabspark.operators.checks import DataValidationError
from tabspark.plans import families, loading, validation
from tabspark.sources import csv_lines
from tabspark.sources.csv_files import read_csv, read_output_csv, write_csv
from tabspark.sources.deliveries import read_lines
from tabspark.sources.tables import LINES_SCHEMA, Dataset
from tests.helpers import get_latest_submission_files, get_physical_plan, collect_rows

PET_SCHEMA = StructType().add("id", "long").add("y", "double").add("name", "string")
PETS = Dataset("pets", "id", "y", "pet_lines", ("Id", "Y"), PET_SCHEMA)


def make_lines_df(spark, raw_lines, kind="train"):
    rows = [
        (1, line_no, kind, datetime(2024, 1, 1), raw_line)
        for line_no, raw_line in enumerate(raw_lines, start=1)
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_parse_lines_assigns_first_matching_status(spark):
    expected = {
        "id,y,name": "header",
        '1,2.5,"a, ""b"""\r': "record",
        '"2",NA,': "record",
        None: "bad_shape",
        "": "bad_shape",
        "3,1,a,extra": "bad_shape",
        '3,1,"open': "bad_shape",
        '3,1,a"b': "bad_shape",
        '3,1,"a" ': "bad_shape",
        "3,1e3,a": "bad_number",
        "3.0,1,a": "bad_number",
        "9223372036854775808,1,a": "bad_number",
        ", 1,a": "bad_number",
        "null,1,a": "no_id",
    }
    parsed = csv_lines.parse_lines(make_lines_df(spark, expected), PETS)
    assert dict(collect_rows(parsed.select("raw_line", "status"))) == expected
    assert collect_rows(csv_lines.records(parsed).select("id", "y", "name")) == [
        (1, 2.5, 'a, "b"'),
        (2, None, None),
    ]


def test_parses_test_split_without_label_column(spark):
    parsed = csv_lines.parse_lines(
        make_lines_df(spark, ["id,name", "7, Rex ", "8,1,Rex"], kind="test"), PETS
    )
    assert collect_rows(csv_lines.records(parsed).select("id", "y", "name")) == [
        (7, None, " Rex ")
    ]


def test_exempt_null_token_is_preserved_only_in_string_columns(spark):
    parsed = csv_lines.parse_lines(
        make_lines_df(spark, ["id,y,name", "1,NaN,NaN", "2,NA,NA"]),
        PETS,
        kept_in_text=["NaN"],
    )
    assert collect_rows(csv_lines.records(parsed).select("y", "name")) == [
        (None, "NaN"),
        (None, None),
    ]


def test_audit_fails_when_parsing_drops_a_line(spark, monkeypatch):
    original_parse = csv_lines.parse_lines
    monkeypatch.setattr(
        csv_lines,
        "parse_lines",
        lambda lines, dataset: original_parse(lines, dataset).filter("line_no != 2"),
    )
    with pytest.raises(PySparkException, match="pets file 1 do not add up"):
        csv_lines.audit_files(
            make_lines_df(spark, ["id,y,name", "1,1,a"]), PETS
        ).collect()


def test_ingest_is_idempotent_and_loads_or_quarantines_each_line(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        records_df = loading.passenger_csv_ingest(spark, awkward_dir, tmp_path)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    source_df = spark.read.parquet(f"{awkward_dir}/passenger_csv_lines.parquet").filter(
        "line_no != 1"
    )
    output_keys = [
        line_key
        for df in (records_df, quarantine_df)
        for line_key in collect_rows(df.select(*csv_lines.LINE_KEY))
    ]
    assert sorted(output_keys) == sorted(
        set(collect_rows(source_df.select(*csv_lines.LINE_KEY)))
    )
    assert {reason for (reason,) in collect_rows(quarantine_df.select("reason"))} == {
        "bad_shape",
        "bad_number",
        "no_id",
    }


def test_random_strings_and_doubles_round_trip(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        *',,""\\\r\n\t #a0',
        "NA",
        "\xa0",
        "\N{GRINNING FACE}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(1, 5)))

    rows = [
        (
            make_random_text(),
            row_id,
            rng.random() * 10.0 ** rng.randint(-300, 300),
            make_random_text(),
        )
        for row_id in range(3000)
    ]
    df = spark.createDataFrame(rows, "first string, id long, x double, last string")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(
        collect_rows(read_output_csv(spark, str(tmp_path / "out"), df.schema))
    ) == sorted(rows)


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'ticket,Id,age,fare.usd,none\r\n007,1,30,1e3,NA\r\n"A ""5""",2,n/a,.5,\r\n'
    )
    df = read_csv(spark, str(tmp_path), key="Id")
    assert df.schema == StructType.fromDDL(
        "Id bigint, ticket string, age double, `fare.usd` double, none double"
    )
    assert collect_rows(df) == [
        (1, "007", 30.0, 1000.0, None),
        (2, 'A "5"', None, 0.5, None),
    ]
    assert collect_rows(
        read_csv(spark, str(tmp_path), missing_tokens=[]).select("none")
    ) == [("NA",), (None,)]


def test_declared_schema_and_key_are_enforced(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,age\n1,30\n1,old\n")
    with pytest.raises(DataValidationError, match="wrong keys"):
        read_csv(spark, str(tmp_path), key="id")
    with pytest.raises(PySparkException, match="age is declared double but holds old"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("age double")).collect()


def test_submission_has_header_and_replaces_previous_submission(
    spark, tiny_dir, awkward_dir, tmp_path
):
    validation.sex_rule_submission(spark, tiny_dir, tmp_path)
    n_rows = validation.sex_rule_submission(spark, awkward_dir, tmp_path).count()
    lines_per_file = [
        path.read_text().splitlines() for path in get_latest_submission_files(tmp_path)
    ]
    assert {lines[0] for lines in lines_per_file} == {"PassengerId,Survived"}
    assert sum(len(lines) - 1 for lines in lines_per_file) == n_rows


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    raw_lines = [f"line {line_no}\r" for line_no in range(1, 2001)]
    (tmp_path / "a.csv").write_bytes("\n".join(raw_lines).encode())
    os.utime(tmp_path / "a.csv", (0, 86_400.5))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    lines_df = read_lines(session, str(tmp_path), "train")
    assert sorted(collect_rows(lines_df.select("line_no", "raw_line"))) == list(
        enumerate(raw_lines, start=1)
    )
    assert lines_df.first().exported_at == datetime(1970, 1, 2, 0, 0, 0, 500_000)


def test_cli_import_creates_tables_readable_by_jobs(spark, tmp_path, monkeypatch):
    (tmp_path / "train.csv").write_text(
        'any header\n1,1,3,"Roe, Miss. Ida",female,22,1,0,007,7.25,,S\n2,0,cut off\n'
    )
    (tmp_path / "test.csv").write_text(
        'any header\r\n3,1,"Roe, Mr. Al",male,,1,0,007,7.25,C1,Q\r\n'
    )
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    file_args = [
        "--train",
        str(tmp_path / "train.csv"),
        "--test",
        str(tmp_path / "test.csv"),
    ]
    cli.main(["import", "passengers", *file_args, "--data", str(tmp_path / "tables")])
    assert collect_rows(families.family_counts(spark, str(tmp_path / "tables"))) == [
        ("Roe", 2, 1)
    ]
    assert (
        spark.read.parquet(str(tmp_path / "tables/passengers_import/quarantine"))
        .first()
        .line_no
        == 3
    )


@pytest.fixture
def splits_of_600_bytes(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "600")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_multiline_fields_are_read_across_partitions(
    spark, tmp_path, splits_of_600_bytes
):
    rng = random.Random(0)
    fragments = ["a", "é", " ", ",", '"', "\n", "\n\n", "\r\n", '","', "7,x,y\n"]
    rows = [
        (
            row_id,
            *("x" + "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in "ab"),
        )
        for row_id in range(400)
    ]
    rows[50] = 50, "a field longer than several splits\n" * 90, None
    for file_name, line_ending, file_rows in (
        ("a.csv", "\n", rows[:300]),
        ("b.csv", "\r\n", rows[300:]),
    ):
        with open(tmp_path / file_name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [("id", "note", "remark"), *file_rows[:9], (), *file_rows[9:]]
            )
    assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 10
    df = read_csv(spark, str(tmp_path), key="id", fields_span_lines=True)
    assert df.dtypes == [("id", "bigint"), ("note", "string"), ("remark", "string")]
    assert "FileScan csv" not in get_physical_plan(df)
    assert sorted(collect_rows(df)) == rows


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('a,b\n1,"open\n2,x\n', "never closed"),
        ('a,b\n1,5" disk\n2,3" disk\n', "stray quote"),
        ("a,b\n1,2,3\n", "MALFORMED"),
    ],
)
def test_multiline_read_rejects_invalid_quoting_and_malformed_records(
    spark, tmp_path, text, complaint
):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), fields_span_lines=True).collect()
