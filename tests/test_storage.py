"""Tests for the shared checkpoint directory, output directories, input validation and the CLI."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabspark import cli, storage
from tabspark.operators.checks import DataValidationError
from tabspark.plans import families, house_features
from tabspark.sources.outputs import read_report
from tests.helpers import get_physical_plan


def test_checkpoint_truncates_lineage_and_uses_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = storage.checkpoint(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert "Range" not in get_physical_plan(checkpointed_df)
    assert all(
        str(checkpoint_dir) in path
        for path in storage.pin_columnar(spark.range(5)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_local_checkpoint_directory_is_rejected_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage._create_local_checkpoint_dir(master)


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        storage.safe_overwrite_writer(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").read_text() == "mine"


def test_training_set_is_written_with_matching_columns(spark, awkward_dir, tmp_path):
    summary = house_features.house_training_set(spark, awkward_dir, tmp_path).collect()
    train, labels, test = (
        pq.read_table(tmp_path / name)
        for name in ("train_predictors", "train_labels", "test_predictors")
    )
    assert train.column_names == test.column_names
    assert set(train.column_names) == {
        "house_id",
        *(row.column_name for row in summary if row.kept),
    }
    assert labels.column_names == ["house_id", "sale_price"]
    assert (len(train), len(labels), len(test)) == (
        summary[0].train_rows,
        summary[0].train_rows,
        summary[0].test_rows,
    )


def test_rejects_test_table_with_missing_feature_column(spark, awkward_dir, tmp_path):
    shutil.copy(f"{awkward_dir}/houses_train.parquet", tmp_path)
    incomplete_table = pq.read_table(f"{awkward_dir}/houses_test.parquet").drop_columns(
        "street"
    )
    pq.write_table(incomplete_table, tmp_path / "houses_test.parquet")
    with pytest.raises(DataValidationError, match="street is absent"):
        house_features.house_training_set(spark, str(tmp_path))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_physical_plan(families.family_size_survival(spark, tiny_dir))
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*?)>", plan))
    assert read_schemas == {"survived:bigint,full_name:string", "full_name:string"}
    assert "PushedFilters: [IsNotNull(full_name)]" in plan
    assert "Join" not in plan


def test_cli_passes_options_and_writes_result(
    spark, tiny_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "house_one_hot_encode",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--threshold",
            "3",
        ]
    )
    indicator_names = read_report(spark, str(tmp_path))["indicator_names"]
    assert "central_air_Y" in indicator_names
    assert not any(name.startswith("house_style") for name in indicator_names)
    assert set(pq.read_table(tmp_path / "result")["n_indicators"].to_pylist()) == {
        len(indicator_names)
    }
    assert "n_indicators" in capsys.readouterr().out
