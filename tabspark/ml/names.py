"""Pipeline stages that derive columns from people's names."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tabspark.functions.text import surname
from tabspark.functions.titles import extract_model_title
from tabspark.ml.stage import Option, Stage
from tabspark.operators.frequencies import replace_if_singleton, value_counts
from tabspark.operators.joins import lookup_join
from tabspark.storage import checkpoint

# Family label for people whose surname is not shared.
SINGLE = "Single"


class TitleExtractor(Stage, Transformer):
    """Adds ``title``: the first word in the name that ends in a period, with variants normalized."""

    source = Option("the column of full names", "full_name")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("title", extract_model_title(self.options.source))


class SurnameExtractor(Stage, Transformer):
    """Adds ``surname``."""

    source = Option("the column of full names", "full_name")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("surname", surname(self.options.source))


class FamilyGrouper(Stage, Estimator):
    """Counts the training rows for each ``surname``."""

    def _fit(self, df: DataFrame) -> FamilyGrouperModel:
        return FamilyGrouperModel(
            counts=checkpoint(value_counts(df, "surname", "n_train"))
        )


class FamilyGrouperModel(Stage, Model):
    """Adds ``n_train``, the surname's training count, and ``family``: the surname if ``n_train > 1``, else ``SINGLE``."""

    counts = Option(
        "the table of training rows per surname; it grows with the data and stays on the cluster"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        n_train = when(col("surname").isNotNull(), coalesce("n_train", lit(0)))
        return lookup_join(df, self.options.counts, ["surname"]).select(
            *df.columns,
            n_train.alias("n_train"),
            replace_if_singleton("surname", "n_train", SINGLE).alias("family"),
        )
