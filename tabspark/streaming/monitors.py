"""Data quality monitors for incoming files. Lines are deduplicated and attributed to their export day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tabspark.operators.columns import unpivot_columns, column_name
from tabspark.operators.profiles import missing_counts
from tabspark.sources.tables import HOUSES, PASSENGERS
from tabspark.storage import checkpoint
from tabspark.streaming.runs import StreamRun


def _with_export_day(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn("export_day", col("exported_at").cast("date"))


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("n_records", "n_missing"))
    return counts.groupBy("export_day", "column_name").agg(*sum_exprs)


def stream_daily_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ``missing`` table of passenger missing-value counts per export day and column."""
    run = StreamRun(spark, "stream_daily_missing", data_dir, output_dir)
    missing_table = run.stored_table(
        "missing", ["export_day", "column_name"], _merge_daily_counts
    )

    def count_missing_values(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = missing_counts(
            _with_export_day(batch_df), PASSENGERS.features, by=["export_day"]
        )
        missing_table.add(counts_df.withColumnRenamed("n_rows", "n_records"), batch_id)

    run.for_each_batch_of_records(PASSENGERS, count_missing_values, each_line_once=True)
    return missing_table.read()


def _merge_unseen_categories(findings: DataFrame) -> DataFrame:
    return findings.groupBy("column_name", "category").agg(
        F.sum("n_records").alias("n_records"), F.min("first_day").alias("first_day")
    )


def stream_unseen_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ``findings`` table of categories that occur in incoming houses but not in the training data."""
    run = StreamRun(spark, "stream_unseen_categories", data_dir, output_dir)
    findings_table = run.stored_table(
        "findings", ["column_name", "category"], _merge_unseen_categories
    )
    columns = HOUSES.text_features
    known_categories_df = checkpoint(
        unpivot_columns(HOUSES.train(spark, data_dir), columns, "STRING").distinct()
    )

    def flag_unseen_categories(batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = (
            unpivot_columns(
                _with_export_day(batch_df), columns, "STRING", keep=["export_day"]
            )
            .filter("value IS NOT NULL")
            .groupBy("column_no", "value")
            .agg(count("*").alias("n_records"), F.min("export_day").alias("first_day"))
            .join(known_categories_df, ["column_no", "value"], "left_anti")
        )
        findings_table.add(
            unseen_df.select(column_name(columns), col("value").alias("category"), "*"),
            batch_id,
        )

    run.for_each_batch_of_records(HOUSES, flag_unseen_categories, each_line_once=True)
    return findings_table.read()
