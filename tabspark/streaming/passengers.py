"""Streaming passenger upserts and counts. Late rows are never dropped, and arrival order does not matter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tabspark.functions.text import surname
from tabspark.operators.columns import nan_to_null
from tabspark.operators.corrections import latest_setting
from tabspark.plans.passenger_tables import FIX_VERSION, FIXABLE_COLUMNS
from tabspark.sources.csv_lines import LINE_KEY, get_latest_records
from tabspark.sources.tables import FIXES_SCHEMA, FIXES_TABLE, PASSENGERS, TRAIN
from tabspark.streaming.runs import StreamRun


def stream_passenger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each passenger's latest record into ``passengers``, handling late, duplicate and revised CSV lines."""
    run = StreamRun(spark, "stream_passenger_upsert", data_dir, output_dir)
    passengers_table = run.stored_table(
        "passengers", [PASSENGERS.key], lambda df: get_latest_records(df, PASSENGERS)
    )
    run.for_each_batch_of_records(
        PASSENGERS, passengers_table.add, each_line_once=False
    )
    return passengers_table.read().select(
        *PASSENGERS.schema.names, "file_kind", *LINE_KEY
    )


def _max_per_passenger(rows: DataFrame) -> DataFrame:
    value_columns = (name for name in rows.columns if name != PASSENGERS.key)
    return rows.groupBy(PASSENGERS.key).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def stream_fix_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a stream of manual corrections to the training passengers, and return the affected passengers.

    ``corrected`` stores each original value alongside its latest fix and that fix's version, so a late-arriving
    older fix cannot overwrite a newer one. The training table is read once into the range-partitioned
    ``own_values`` table, and each batch reads only the partitions that cover its keys.
    """
    run = StreamRun(spark, "stream_fix_merge", data_dir, output_dir)
    corrected_table = run.stored_table(
        "corrected", [PASSENGERS.key], _max_per_passenger
    )
    original_table = run.stored_table("own_values", [PASSENGERS.key], lambda rows: rows)
    original_table.add(
        nan_to_null(
            PASSENGERS.train(spark, data_dir).select(PASSENGERS.key, *FIXABLE_COLUMNS)
        ),
        0,
    )

    def apply_fixes(fixes_df: DataFrame, batch_id: int) -> None:
        latest_fixes_df = fixes_df.groupBy(PASSENGERS.key).agg(
            *(
                latest_setting(fixes_df, name, FIX_VERSION).alias(f"{name}_fix")
                for name in FIXABLE_COLUMNS
            ),
            F.max(struct(*FIX_VERSION)).alias("last_fix"),
        )
        corrected_table.add(original_table.joined_to(latest_fixes_df), batch_id)

    run.for_each_batch(run.arrivals(FIXES_TABLE, FIXES_SCHEMA), apply_fixes)
    corrected_columns = (
        coalesce(f"{name}_fix.value", name).alias(name) for name in FIXABLE_COLUMNS
    )
    return corrected_table.read().select(
        PASSENGERS.key, *corrected_columns, col("last_fix.fix_id").alias("last_fix_id")
    )


def _merge_family_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("surname").agg(
        *(F.sum(name).alias(name) for name in ("n_passengers", "n_survived"))
    )


def stream_family_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain passenger and survivor counts per surname in ``families``, and return families of two or more."""
    run = StreamRun(spark, "stream_family_counts", data_dir, output_dir)
    families_table = run.stored_table("families", ["surname"], _merge_family_counts)
    passengers_df = run.arrivals(
        f"{PASSENGERS.name}_{TRAIN}", PASSENGERS.schema
    ).filter("full_name IS NOT NULL")
    increments_df = passengers_df.select(
        surname("full_name").alias("surname"),
        lit(1).alias("n_passengers"),
        col("survived").eqNullSafe(1).cast("int").alias("n_survived"),
    )
    run.for_each_batch(increments_df, families_table.add)
    return families_table.read().filter("n_passengers > 1")
