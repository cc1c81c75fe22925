"""Streaming model scoring. The model is saved before the stream starts, so a resumed run loads the same one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabspark.ml import PREDICTION
from tabspark.ml.chain import ChainModel
from tabspark.plans.house_prices import fit_boosted_prices
from tabspark.plans.survival import fit_untuned_boosting
from tabspark.session import ship_package
from tabspark.sources.csv_lines import LINE_KEY, RECORD_VERSION, get_latest_records
from tabspark.sources.tables import HOUSES, PASSENGERS
from tabspark.streaming.runs import StreamRun


def _load_or_fit_model(
    run: StreamRun, fit_model: Callable[[SparkSession, str], ChainModel]
) -> ChainModel:
    ship_package(run.spark)
    model_path = run.output.latest("model")
    if model_path:
        return ChainModel.load(model_path)
    model = fit_model(run.spark, run.data_dir)
    run.output.save_model("model", model)
    return model


def stream_house_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming house record once with the boosted price model, appending to ``predictions``."""
    run = StreamRun(spark, "stream_house_scoring", data_dir, output_dir)
    model = _load_or_fit_model(run, fit_boosted_prices)
    predictions_table = run.stored_table("predictions")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        price = col(PREDICTION).alias("predicted_price")
        predictions_table.add(
            model.transform(batch_df).select(
                *LINE_KEY, HOUSES.key, HOUSES.label, price
            ),
            batch_id,
        )

    run.for_each_batch_of_records(HOUSES, score_batch, each_line_once=True)
    return predictions_table.read()


def stream_survival_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the boosted model's prediction for each passenger's latest record into ``predictions``."""
    run = StreamRun(spark, "stream_survival_scoring", data_dir, output_dir)
    model = _load_or_fit_model(run, fit_untuned_boosting)
    predictions_table = run.stored_table(
        "predictions", [PASSENGERS.key], lambda df: get_latest_records(df, PASSENGERS)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.transform(batch_df).withColumnRenamed(PREDICTION, "predicted")
        predictions_table.add(
            scored_df.select(
                PASSENGERS.key, *RECORD_VERSION, PASSENGERS.label, "predicted"
            ),
            batch_id,
        )

    run.for_each_batch_of_records(PASSENGERS, score_batch, each_line_once=False)
    return predictions_table.read().drop("exported_at")
