"""Writing and publishing a job's output tables, files and report."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabspark import storage
from tabspark.operators.checks import require_no_rows, require_same_keys
from tabspark.sources import csv_lines
from tabspark.sources.csv_files import read_output_csv, write_csv
from tabspark.sources.tables import Dataset

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"

# Prevent Spark from writing the _SUCCESS marker before a version has been validated.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# A callback that raises an error to prevent a table from being published.
OutputValidator = Callable[[DataFrame], None]


class JobOutput:
    """Manages a job's output directory. Each table is a subdirectory that is overwritten on rerun.

    Validated output, such as a submission, is written as a new version within its subdirectory. A version is committed
    only once it is complete and valid, so an interrupted job or failed validation leaves the previous version intact.

    If ``folder`` is omitted, a new directory in the cluster's shared storage is used.
    """

    def __init__(
        self, spark: SparkSession, job: str, folder: str | None = None
    ) -> None:
        self.spark = spark
        self.job = job
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else storage.new_checkpoint_path(spark, job)
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, validator: OutputValidator | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""

        def write(path: str, **options: str) -> DataFrame:
            storage.safe_overwrite_writer(df, path).options(**options).parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        return self._publish(name, write, validator)

    def csv(
        self, name: str, df: DataFrame, validator: OutputValidator | None = None
    ) -> DataFrame:
        """Write a directory of CSV files with headers and return a DataFrame that reads it back."""

        def write(path: str, **options: str) -> DataFrame:
            write_csv(df, path, **options)
            return read_output_csv(self.spark, path, df.schema)

        return self._publish(name, write, validator)

    def _publish(
        self,
        name: str,
        write: Callable[..., DataFrame],
        validator: OutputValidator | None,
    ) -> DataFrame:
        if validator is None:
            return write(self.path(name))
        with storage.new_version(self.spark, self.path(name)) as path:
            written_df = write(path, **_NO_SUCCESS_MARKER_OPTIONS)
            validator(written_df)
        return written_df

    def report(self, **results: Any) -> None:
        """Write the job's results to a JSON report and log them."""
        storage.write_bytes(
            self.spark, self.path(REPORT_FILE), json.dumps(results, indent=2).encode()
        )
        log.info("%s: %s", self.job, json.dumps(results))

    def save_model(self, name: str, model: MLWritable) -> str:
        """Save a fitted stage as the next version under ``name``, and return its path."""
        with storage.new_version(self.spark, self.path(name)) as path:
            model.save(path)
        return path

    def latest(self, name: str) -> str | None:
        """Return the path of the latest committed version of a saved model or validated output, if any."""
        return storage.get_latest_version_path(self.spark, self.path(name))

    def ingest(self, lines: DataFrame, dataset: Dataset) -> DataFrame:
        """Parse raw lines once, write malformed lines to ``quarantine``, and write and return the valid records."""
        with storage.cached(
            csv_lines.parse_lines(csv_lines.distinct_lines(lines), dataset)
        ) as parsed_df:
            self.table("quarantine", csv_lines.get_malformed_lines(parsed_df))
            return self.table("records", csv_lines.records(parsed_df))

    def submission(
        self, predictions: DataFrame, expected: DataFrame, dataset: Dataset
    ) -> DataFrame:
        """Write (key, prediction) rows with the dataset's submission header and return the stored rows.

        Fails, leaving any previous submission intact, unless every row of ``expected`` has exactly one prediction.
        """

        def validate_submission(staged_df: DataFrame) -> None:
            require_same_keys(
                staged_df.toDF(*predictions.columns),
                expected,
                [dataset.key],
                "the submission",
            )
            require_no_rows(
                staged_df.where(staged_df[1].isNull()),
                "the submission has rows without a prediction",
            )

        return self.csv(
            "submission",
            predictions.toDF(*dataset.submission_header),
            validate_submission,
        ).toDF(*predictions.columns)


def read_report(spark: SparkSession, output_dir: str) -> dict[str, Any]:
    """Read the JSON report from a job's output directory."""
    return json.loads(storage.read_bytes(spark, f"{output_dir}/{REPORT_FILE}"))


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from pre-aggregated results on the driver, such as one score per fold."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
