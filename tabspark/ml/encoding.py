"""Ordinal encoding, one-hot encoding and feature assembly for string and numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat

from tabspark.functions import sql
from tabspark.functions.missing import value_or_null
from tabspark.ml import FEATURES
from tabspark.ml.imputation.simple import MEDIAN, STRATEGIES, compute_fill_values
from tabspark.ml.stage import Option, Stage
from tabspark.ml.vectors import ENTRIES_TYPE, array_entries, shifted, sparse_vector
from tabspark.ml.vocabulary import UNSEEN, Vocabulary
from tabspark.operators.checks import require_columns
from tabspark.operators.columns import numeric_columns, text_columns
from tabspark.operators.profiles import columns_with_unseen_values, distinct_counts

# Column encodings in the feature array: passthrough, a single ordinal code, or one indicator per category.
NUMERIC = "numeric"
ORDINAL = "ordinal"
ONE_HOT = "one_hot"

# Policies for categories unseen in training: encode as -1, encode as -1 and report them, or raise an error.
MARK, REPORT, FAIL = "mark", "report", "fail"
UNSEEN_VALUES = "unseen_values"


class OrdinalEncoder(Stage, Estimator):
    """Fits an encoding that maps each string value to its index in the sorted training categories."""

    columns = Option("the text columns to encode")
    on_unseen = Option(f"'{MARK}', '{REPORT}' or '{FAIL}'", MARK)

    def _fit(self, df: DataFrame) -> OrdinalEncoderModel:
        if self.options.on_unseen not in (MARK, REPORT, FAIL):
            raise ValueError(f"on_unseen cannot be {self.options.on_unseen!r}")
        return OrdinalEncoderModel(
            vocabulary=Vocabulary.learn(df, self.options.columns), **vars(self.options)
        )


class OrdinalEncoderModel(Stage, Model):
    """Encodes columns in place.

    In report mode, ``unseen_values`` lists each row's unseen (column_name, category) pairs in column order.
    """

    vocabulary = Option("the learned values")
    columns = Option("the text columns to encode")
    on_unseen = Option(f"'{MARK}', '{REPORT}' or '{FAIL}'", MARK)

    def _transform(self, df: DataFrame) -> DataFrame:
        code_cols = _code_column_names(self.options.columns)
        select_exprs = {
            name: code_cols.get(name, sql.quote(name)) for name in df.columns
        }
        if self.options.on_unseen == FAIL:
            select_exprs |= {
                name: f"if({code_cols[name]} = {UNSEEN}, {_unseen_value_error_sql(name)}, {code_cols[name]})"
                for name in code_cols
            }
        if self.options.on_unseen == REPORT:
            unseen_exprs = (
                f"if({code_cols[c]} = {UNSEEN}, struct({sql.literal(c)}, {sql.quote(c)}), NULL)"
                for c in code_cols
            )
            select_exprs[UNSEEN_VALUES] = (
                f"array_compact({sql.array(unseen_exprs, 'STRUCT<column_name: STRING, category: STRING>')})"
            )
        encoded_df = self.options.vocabulary.with_codes(df, code_cols)
        return encoded_df.selectExpr(
            *(f"{expr} AS {sql.quote(name)}" for name, expr in select_exprs.items())
        )


def _code_column_names(columns: Sequence[str]) -> dict[str, str]:
    return {name: f"_code_of_{index}" for index, name in enumerate(columns)}


def _unseen_value_error_sql(column: str) -> str:
    message = sql.literal(f"training never saw this value of {column}: ")
    return (
        f"raise_error(concat({message}, coalesce(string({sql.quote(column)}), 'null')))"
    )


@dataclass(frozen=True)
class Feature:
    """Metadata for one element of the feature array, including its source column."""

    name: str
    kind: str
    column: str
    category: str | None = None


def _one_hot_features(vocabulary: Vocabulary, column: str) -> list[Feature]:
    return [
        Feature(
            f"{column}_{'nan' if category is None else category}",
            ONE_HOT,
            column,
            category,
        )
        for category in vocabulary.categories(column)
    ]


def _one_hot_index_sql(vocabulary: Vocabulary, column: str, code_col: str) -> str:
    """Return SQL for the index of the column's active indicator, or -1 if none is active."""
    return f"coalesce({code_col}, {vocabulary.sizes[column]})"


class SparseOneHotEncoder(Stage, Estimator):
    """Fits one indicator per training category of each column, plus one for null if it occurs in training."""

    columns = Option("the text columns to expand")
    output = Option("the new column", "ones")

    def _fit(self, df: DataFrame) -> SparseOneHotEncoderModel:
        return SparseOneHotEncoderModel(
            vocabulary=Vocabulary.learn(df, self.options.columns), **vars(self.options)
        )


class SparseOneHotEncoderModel(Stage, Model):
    """Outputs the indices of the active indicators in ascending order. Unseen categories activate no indicator."""

    vocabulary = Option("the learned values")
    columns = Option("the text columns to expand")
    output = Option("the new column", "ones")

    @property
    def features(self) -> list[Feature]:
        """The indicator features, in index order."""
        return [
            feature
            for name in self.options.columns
            for feature in _one_hot_features(self.options.vocabulary, name)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        vocabulary = self.options.vocabulary
        code_cols = _code_column_names(self.options.columns)
        index_exprs, offset = [], 0
        for name in self.options.columns:
            index_exprs.append(
                f"{offset} + nullif({_one_hot_index_sql(vocabulary, name, code_cols[name])}, {UNSEEN})"
            )
            offset += vocabulary.n_categories(name)
        active_indices = F.expr(f"array_compact({sql.array(index_exprs, 'INT')})")
        return (
            vocabulary.with_codes(df, code_cols)
            .withColumn(self.options.output, active_indices)
            .drop(*code_cols.values())
        )


def choose_encoding(n_distinct: int, threshold: int) -> str:
    """Choose one-hot encoding if the cardinality is strictly below the threshold, and ordinal encoding otherwise."""
    return ONE_HOT if n_distinct < threshold else ORDINAL


def find_unsafe_ordinal_columns(
    train_df: DataFrame,
    validation_df: DataFrame,
    columns: Sequence[str],
    key: str,
    threshold: int,
) -> list[str]:
    """Return the columns that would be ordinal-encoded but have non-null validation values unseen in training."""
    unseen_cols = columns_with_unseen_values(
        train_df, validation_df, columns, key, null_is_a_value=False
    )
    cardinalities = {
        row.column_name: row.n_distinct
        for row in distinct_counts(train_df, unseen_cols).collect()
    }
    return [
        name
        for name in unseen_cols
        if choose_encoding(cardinalities[name], threshold) == ORDINAL
    ]


class FeatureAssembler(Stage, Estimator):
    """Builds ``features`` from columns with explicitly configured encodings. Other columns are ignored."""

    layout = Option(
        f"each column's kind, in feature order: '{NUMERIC}', '{ORDINAL}' or '{ONE_HOT}'"
    )
    strategy = Option(
        f"how to fill gaps, one of {STRATEGIES}; None leaves them as null", None
    )
    unseen_is_gap = Option(
        "treat an unseen value of an ordinal column as missing, not as -1", False
    )
    sparse = Option(
        "give a sparse vector for stock learners, not a list; any number of indicators then fits",
        False,
    )

    def _fit(self, df: DataFrame) -> FeatureModel:
        categorical_cols = [
            name for name, kind in self.options.layout.items() if kind != NUMERIC
        ]
        return _fit_features(
            df, Vocabulary.learn(df, categorical_cols), **vars(self.options)
        )


class AutoFeatureAssembler(Stage, Estimator):
    """Builds ``features`` with missing values imputed, choosing each column's encoding from its type and cardinality.

    Numeric features come first, then ordinal, then one-hot. Columns that are neither numeric nor string are
    excluded, as are numeric columns with no values to compute a fill value from.
    """

    columns = Option("the candidate columns, in order; leave out the key and the label")
    threshold = Option(
        "text columns with fewer distinct values than this become indicators", 10
    )
    strategy = Option(f"how to fill gaps, one of {STRATEGIES}", MEDIAN)
    codes_in_place = Option(
        "keep ordinal columns in their places among the numeric ones", False
    )
    sparse = Option(
        "give a sparse vector for stock learners, not a list; any number of indicators then fits",
        False,
    )

    def _fit(self, df: DataFrame) -> FeatureModel:
        options = self.options
        require_columns(df, options.columns)
        string_cols = set(text_columns(df))
        numeric_cols = set(numeric_columns(df))
        vocabulary = Vocabulary.learn(
            df, [name for name in options.columns if name in string_cols]
        )
        encodings = {
            name: (
                NUMERIC
                if name in numeric_cols
                else choose_encoding(vocabulary.sizes[name], options.threshold)
            )
            for name in options.columns
            if name in string_cols | numeric_cols
        }
        sort_order = {
            NUMERIC: 0,
            ORDINAL: 0 if options.codes_in_place else 1,
            ONE_HOT: 2,
        }
        layout = dict(sorted(encodings.items(), key=lambda item: sort_order[item[1]]))
        return _fit_features(
            df,
            vocabulary,
            layout,
            options.strategy,
            unseen_is_gap=False,
            sparse=options.sparse,
        )


def _fit_features(
    df: DataFrame,
    vocabulary: Vocabulary,
    layout: dict[str, str],
    strategy: str | None,
    unseen_is_gap: bool,
    sparse: bool,
) -> FeatureModel:
    fill_values = {}
    if strategy is not None:
        numeric_cols = [name for name, kind in layout.items() if kind == NUMERIC]
        ordinal_cols = [name for name, kind in layout.items() if kind == ORDINAL]
        nullable_cols = [
            name for name in ordinal_cols if unseen_is_gap or vocabulary.saw_null[name]
        ]
        encoded_df = vocabulary.with_codes(df, {name: name for name in nullable_cols})
        fill_values = compute_fill_values(
            encoded_df, numeric_cols + nullable_cols, strategy
        )
        layout = {
            name: kind
            for name, kind in layout.items()
            if fill_values.get(name, 0) is not None
        }
    return FeatureModel(
        vocabulary=vocabulary,
        layout=layout,
        fills=fill_values,
        unseen_is_gap=unseen_is_gap,
        sparse=sparse,
    )


class FeatureModel(Stage, Model):
    """Adds ``features`` as an array of doubles or as a sparse vector. Missing values are NaN in the sparse vector.

    This is a single projection, apart from one lookup per large vocabulary.
    """

    vocabulary = Option("the learned values of the text columns")
    layout = Option("each column's kind, in feature order")
    fills = Option("the fill value by column")
    unseen_is_gap = Option(
        "treat an unseen value of an ordinal column as missing, not as -1"
    )
    sparse = Option("give a sparse vector, not a list", False)

    @property
    def first_places(self) -> list[int]:
        """The start offset of each column's features, followed by the total number of features."""
        vocabulary = self.options.vocabulary
        layout = self.options.layout
        return [
            0,
            *accumulate(
                vocabulary.n_categories(name) if layout[name] == ONE_HOT else 1
                for name in layout
            ),
        ]

    @property
    def width(self) -> int:
        """The total number of features."""
        return self.first_places[-1]

    def name_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with each feature's ``feature_no`` and ``name``. Scales to any number of features."""
        options = self.options
        offsets = dict(zip(options.layout, self.first_places))
        scalar_rows = [
            f"({offsets[name]}, {sql.literal(name)})"
            for name, kind in options.layout.items()
            if kind != ONE_HOT
        ]
        one_hot_dfs = (
            options.vocabulary.category_table(spark, name).selectExpr(
                f"{offsets[name]} + place",
                f"concat({sql.literal(name)}, '_', coalesce(category, 'nan'))",
            )
            for name, kind in options.layout.items()
            if kind == ONE_HOT
        )
        scalar_df = spark.sql(
            f"SELECT inline({sql.array(scalar_rows, 'STRUCT<feature_no: BIGINT, name: STRING>')})"
        )
        return reduce(DataFrame.union, one_hot_dfs, scalar_df)

    @property
    def features(self) -> list[Feature]:
        """The metadata of each feature, in order."""
        features = []
        for name, kind in self.options.layout.items():
            features += (
                _one_hot_features(self.options.vocabulary, name)
                if kind == ONE_HOT
                else [Feature(name, kind, name)]
            )
        return features

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in order."""
        return [feature.name for feature in self.features]

    def _transform(self, df: DataFrame) -> DataFrame:
        options = self.options
        require_columns(df, options.layout)
        code_cols = _code_column_names(
            [name for name, kind in options.layout.items() if kind != NUMERIC]
        )
        features = (self._sparse_vector if options.sparse else self._dense_list)(
            df, code_cols
        )
        return (
            options.vocabulary.with_codes(df, code_cols)
            .withColumn(FEATURES, features)
            .drop(*code_cols.values())
        )

    def _runs(self) -> list[tuple[bool, list[str]]]:
        """Group consecutive columns by whether they are one-hot encoded."""
        layout = self.options.layout
        return [
            (is_one_hot, list(names))
            for is_one_hot, names in groupby(
                layout, lambda name: layout[name] == ONE_HOT
            )
        ]

    def _dense_list(self, df: DataFrame, code_cols: dict[str, str]) -> Column:
        vocabulary = self.options.vocabulary
        parts = [sql.array([], "DOUBLE")]
        for is_one_hot, names in self._runs():
            if is_one_hot:
                parts += [
                    _dense_one_hot_sql(vocabulary, name, code_cols[name])
                    for name in names
                ]
            else:
                parts.append(self._filled_values(df, names, code_cols))
        return F.expr(f"concat({', '.join(parts)})")

    def _sparse_vector(self, df: DataFrame, code_cols: dict[str, str]) -> Column:
        vocabulary = self.options.vocabulary
        offsets = dict(zip(self.options.layout, self.first_places))
        parts = [array()]
        for is_one_hot, names in self._runs():
            if is_one_hot:
                index_exprs = {
                    name: f"nullif({_one_hot_index_sql(vocabulary, name, code_cols[name])}, {UNSEEN})"
                    for name in names
                }
                parts.append(
                    F.expr(
                        f"array({', '.join(f'({offsets[name]} + {index_exprs[name]}, 1D)' for name in names)})"
                    )
                )
            else:
                parts.append(
                    shifted(
                        array_entries(
                            F.expr(self._filled_values(df, names, code_cols))
                        ),
                        offsets[names[0]],
                    )
                )
        return sparse_vector(
            self.width, concat(*(part.cast(ENTRIES_TYPE) for part in parts))
        )

    def _filled_values(
        self, df: DataFrame, names: Sequence[str], code_cols: dict[str, str]
    ) -> str:
        """Return SQL for an array of the imputed values of consecutive numeric and ordinal columns.

        The SQL lambda also excludes the projection from whole-stage code generation, which would produce a single
        method too large for the JVM to compile and run four times slower.
        """
        code_template = (
            f"nullif({{}}, {UNSEEN})" if self.options.unseen_is_gap else "{}"
        )
        values = (
            (
                code_template.format(code_cols[name])
                if name in code_cols
                else value_or_null(df.schema[name])
            )
            for name in names
        )
        fill_values = sql.literal_array(map(self.options.fills.get, names), "DOUBLE")
        return f"zip_with({sql.array(values, 'DOUBLE')}, {fill_values}, (_value, _fill) -> coalesce(_value, _fill))"


def _dense_one_hot_sql(vocabulary: Vocabulary, column: str, code_col: str) -> str:
    """Return SQL for a column's dense one-hot array, sliced from a constant array of zeros with a 1 in the middle."""
    width = vocabulary.n_dense_categories(column)
    padded_array = (
        f"concat(array_repeat(0D, {width}), array(1D), array_repeat(0D, {width}))"
    )
    return f"slice({padded_array}, {width + 1} - {_one_hot_index_sql(vocabulary, column, code_col)}, {width})"
