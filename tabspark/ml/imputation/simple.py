"""Univariate imputation: fill each column's missing values with an exact statistic of its training values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from tabspark.functions import sql
from tabspark.functions.missing import value_or_null
from tabspark.ml.stage import Option, Stage
from tabspark.operators.checks import DataValidationError, require_columns
from tabspark.operators.columns import unpivot_columns, text_columns
from tabspark.operators.profiles import common_numeric_type
from tabspark.operators.quantiles import quantiles

MEDIAN = "median"
MEAN = "mean"
MOST_FREQUENT = "most_frequent"
CONSTANT = "constant"
STRATEGIES = (MEDIAN, MEAN, MOST_FREQUENT, CONSTANT)

FillValue = str | float | None


def compute_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: str
) -> dict[str, FillValue]:
    """Return each column's fill value, or ``None`` if it has no observed values. ``CONSTANT`` always gives 0."""
    if strategy not in STRATEGIES:
        raise ValueError(f"the strategy must be one of {STRATEGIES}, not {strategy!r}")
    require_columns(df, columns)
    text_cols = [name for name in columns if name in text_columns(df)]
    numeric_cols = [name for name in columns if name not in text_cols]
    if text_cols and strategy != MOST_FREQUENT:
        raise DataValidationError(f"the text columns {text_cols} have no {strategy}")
    if strategy == CONSTANT:
        return dict.fromkeys(columns, 0)

    fill_values: dict[str, FillValue] = dict.fromkeys(columns)
    for group, value_type in (
        (numeric_cols, common_numeric_type(df, numeric_cols)),
        (text_cols, "STRING"),
    ):
        if group:
            non_null_df = unpivot_columns(df, group, value_type).filter(
                "value IS NOT NULL"
            )
            fill_values |= {
                group[row.column_no]: row.fill
                for row in _compute_statistic(non_null_df, strategy).collect()
            }
    return fill_values


def _compute_statistic(non_null_df: DataFrame, strategy: str) -> DataFrame:
    if strategy == MEDIAN:
        return quantiles(non_null_df, "value", {"fill": 0.5}, by=["column_no"])
    if strategy == MEAN:
        return non_null_df.groupBy("column_no").agg(avg("value").alias("fill"))
    counts = non_null_df.groupBy("column_no", "value").agg(count("*").alias("n"))
    return counts.groupBy("column_no").agg(
        F.expr("min_by(value, struct(-n, value)) AS fill")
    )


class StatisticImputer(Stage, Estimator):
    """Learns one fill value per column. Ties for the most frequent value resolve to the smallest."""

    columns = Option("the columns to fill")
    strategy = Option(
        f"one of {STRATEGIES}; text columns only have a most frequent value", MEDIAN
    )
    count_column = Option(
        "if given, a new column with the number of cells filled in each row", None
    )

    def _fit(self, df: DataFrame) -> StatisticImputerModel:
        fill_values = compute_fill_values(
            df, self.options.columns, self.options.strategy
        )
        return StatisticImputerModel(
            fills=fill_values, count_column=self.options.count_column
        )


class StatisticImputerModel(Stage, Model):
    """Imputes columns in place. An integer column is widened to double when filled with a median or mean."""

    fills = Option("the fill value by column; gaps stay where it is None")
    count_column = Option(
        "if given, a new column with the number of cells filled in each row", None
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_values = self.options.fills
        require_columns(df, fill_values)
        value_exprs = {name: value_or_null(df.schema[name]) for name in fill_values}
        select_exprs = {name: sql.quote(name) for name in df.columns}
        select_exprs |= {
            name: f"coalesce({value_exprs[name]}, {sql.literal(fill)})"
            for name, fill in fill_values.items()
        }
        if self.options.count_column:
            imputed_flags = (
                f"int({value_exprs[name]} IS NULL)"
                for name, fill in fill_values.items()
                if fill is not None
            )
            select_exprs[self.options.count_column] = " + ".join(["0", *imputed_flags])
        return df.selectExpr(
            *(f"{expr} AS {sql.quote(name)}" for name, expr in select_exprs.items())
        )
