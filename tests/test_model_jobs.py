"""End-to-end tests for model training jobs, checking holdout accuracy and output artifacts."""

import csv
import math
import shutil

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from tabspark.plans import inputs_sql
from tabspark.sources.tables import HOUSES, PASSENGERS
from tabspark.streaming import scoring
from tests.helpers import (
    assert_matches_sql,
    fail_before_batch_commit,
    get_latest_submission_files,
)


def r_squared(actual, predicted):
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


def read_submission(output_dir):
    """Return the distinct headers and sorted rows of the latest submission's CSV files."""
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in get_latest_submission_files(output_dir)
    ]
    return {tuple(lines[0]) for lines in files}, sorted(
        (int(k), float(v)) for lines in files for k, v in lines[1:]
    )


def test_restarted_price_stream_reuses_model_and_scores_each_record_once(
    spark, tiny_dir, tmp_path
):
    with fail_before_batch_commit("predictions"), pytest.raises(
        StreamingQueryException
    ):
        scoring.stream_house_scoring(spark, tiny_dir, tmp_path)
    result_df = scoring.stream_house_scoring(spark, tiny_dir, tmp_path)
    query = f"SELECT file_id, line_no, house_id, sale_price FROM {inputs_sql.records(HOUSES)}"
    assert_matches_sql(result_df.drop("predicted_price"), tiny_dir, query)
    labelled_pdf = result_df.dropna().toPandas()
    assert r_squared(labelled_pdf["sale_price"], labelled_pdf["predicted_price"]) > 0.4
    assert [path.name for path in (tmp_path / "model").iterdir()] == ["v0001"]


def test_survival_stream_scores_latest_record_per_passenger(spark, awkward_dir):
    result_df = scoring.stream_survival_scoring(spark, awkward_dir)
    query = f"SELECT passenger_id, file_id, line_no, survived FROM {inputs_sql.latest_records(PASSENGERS)}"
    assert_matches_sql(
        result_df.where("predicted IN (0, 1)").drop("predicted"), awkward_dir, query
    )
