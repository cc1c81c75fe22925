"""Feature encoding and missing-value imputation for the survival models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    count,
    forall,
    inline,
    lit,
    size,
    sqrt,
)

from tabspark.functions.matrices import replace_element
from tabspark.functions.missing import is_finite, is_missing
from tabspark.ml import FEATURES
from tabspark.ml.chain import Chain, ChainModel
from tabspark.ml.encoding import NUMERIC, ONE_HOT, ORDINAL, FeatureAssembler
from tabspark.ml.imputation.custom import CustomImputer
from tabspark.ml.imputation.iterated import (
    IteratedNeighbourImputer,
    IteratedTreeImputer,
)
from tabspark.ml.imputation.neighbours import NeighbourImputer
from tabspark.ml.imputation.regression import RegressionImputer
from tabspark.ml.imputation.summary import (
    ORIGINAL_FEATURES,
    is_gap,
    validate_only_missing_changed,
)
from tabspark.ml.names import TitleExtractor
from tabspark.operators import metrics
from tabspark.operators.neighbours import Search, nearest_neighbours
from tabspark.operators.profiles import unseen_values
from tabspark.operators.quantiles import median
from tabspark.operators.splits import exact_holdout, split_by_flag
from tabspark.plans.inputs import (
    HOLDOUT_SHARE,
    PASSENGER_SPLIT_SEED,
    load_train_and_test,
    is_training,
)
from tabspark.session import map_concurrently
from tabspark.sources.csv_lines import get_latest_records
from tabspark.sources.outputs import JobOutput, create_summary_df
from tabspark.sources.tables import PASSENGERS
from tabspark.storage import (
    get_latest_version_path,
    checkpoint,
    pin_columnar,
    checkpoint_with_ids,
    spread,
)

# Feature order: raw numeric values, ordinal-encoded categories, then one-hot encoded titles.
NUMERIC_FEATURES = ("age", "pclass", "sib_sp", "parch", "fare")
CATEGORICAL_FEATURES = ("sex", "embarked")
MODEL_INPUTS = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "full_name")

_ROW_KEY = ("origin", PASSENGERS.key)


def build_passenger_encoder() -> Chain:
    """Build the pipeline that encodes passengers as ``features``, treating an unseen sex or port as missing."""
    layout = {
        **dict.fromkeys(NUMERIC_FEATURES, NUMERIC),
        **dict.fromkeys(CATEGORICAL_FEATURES, ORDINAL),
        "title": ONE_HOT,
    }
    return Chain(
        steps={
            "title": TitleExtractor(),
            "features": FeatureAssembler(layout=layout, unseen_is_gap=True),
        }
    )


def build_regression_imputer() -> RegressionImputer:
    """Build an iterative regression imputer. Title indicators are never missing, so they are not imputed."""
    return RegressionImputer(n_fillable=len(NUMERIC_FEATURES + CATEGORICAL_FEATURES))


def build_tree_imputer() -> IteratedTreeImputer:
    """Build an iterative imputer that fits 100 fully grown extra trees per feature and round."""
    return IteratedTreeImputer(n_fillable=len(NUMERIC_FEATURES + CATEGORICAL_FEATURES))


def build_knn_imputer() -> IteratedNeighbourImputer:
    """Build an iterative KNN imputer that uses the five nearest training rows."""
    return IteratedNeighbourImputer(
        key=PASSENGERS.key, n_fillable=len(NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    )


def report_unseen_categories(
    output: JobOutput, train_df: DataFrame, test_df: DataFrame
) -> None:
    """Write the sex and port values found in ``test_df`` but not in ``train_df`` to ``unseen_values``."""
    unseen = unseen_values(
        train_df, test_df, CATEGORICAL_FEATURES, PASSENGERS.key
    ).filter("category IS NOT NULL")
    output.table(
        "unseen_values", unseen.withColumnRenamed("first_key", "first_passenger_id")
    )


def _leading_features(code_type: str = "double") -> list[Column]:
    numeric_cols = [
        col(FEATURES)[i].alias(name) for i, name in enumerate(NUMERIC_FEATURES)
    ]
    categoricals = enumerate(CATEGORICAL_FEATURES, start=len(NUMERIC_FEATURES))
    return numeric_cols + [
        col(FEATURES)[i].cast(code_type).alias(f"{name}_code")
        for i, name in categoricals
    ]


def passenger_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode all passengers for the survival models without imputation. Reports feature names and unseen values."""
    train = PASSENGERS.train(spark, data_dir)
    model = build_passenger_encoder().fit(train)
    feature_names = model["features"].feature_names
    output = JobOutput(spark, "passenger_feature_matrix", output_dir)
    output.report(feature_names=feature_names)
    report_unseen_categories(output, train, PASSENGERS.test(spark, data_dir))
    title_flags = (
        F.slice(
            FEATURES,
            len(NUMERIC_FEATURES + CATEGORICAL_FEATURES) + 1,
            len(feature_names),
        )
        .cast("array<int>")
        .alias("title_flags")
    )
    encoded = model.transform(load_train_and_test(spark, data_dir, PASSENGERS))
    return encoded.select(*_ROW_KEY, *_leading_features("int"), title_flags)


def _load_encoded_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    passengers = spread(
        load_train_and_test(spark, data_dir, PASSENGERS).select(
            *_ROW_KEY, *MODEL_INPUTS
        )
    )
    encoded = (
        build_passenger_encoder()
        .fit(passengers.filter(is_training()))
        .transform(passengers)
    )
    n_missing = size(FEATURES) - size(array_compact(FEATURES))
    return checkpoint(encoded.select(*_ROW_KEY, FEATURES, n_missing.alias("n_gaps")))


def _with_original_features(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(ORIGINAL_FEATURES, col(FEATURES))


def _impute_and_validate(
    spark: SparkSession, data_dir: str, imputer: Estimator, output: JobOutput
) -> DataFrame:
    encoded = _load_encoded_passengers(spark, data_dir)
    model = imputer.fit(encoded.filter(is_training()))
    imputed = checkpoint(model.transform(_with_original_features(encoded)))
    validate_only_missing_changed(encoded, imputed, _ROW_KEY)
    output.report(
        rounds_run=len(model.options.changes), largest_changes=model.options.changes
    )
    return imputed.select(*_ROW_KEY, *_leading_features(), "n_gaps")


def passenger_iterative_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values for all passengers by iteratively regressing each feature on the others."""
    output = JobOutput(spark, "passenger_iterative_impute", output_dir)
    return _impute_and_validate(spark, data_dir, build_regression_imputer(), output)


def passenger_tree_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iteratively impute missing values for all passengers using extra trees."""
    return _impute_and_validate(
        spark,
        data_dir,
        build_tree_imputer(),
        JobOutput(spark, "passenger_tree_impute", output_dir),
    )


def passenger_iterative_knn_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iteratively impute missing values for all passengers from the five nearest training rows."""
    output = JobOutput(spark, "passenger_iterative_knn_impute", output_dir)
    return _impute_and_validate(spark, data_dir, build_knn_imputer(), output)


def passenger_custom_impute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rounds: int = 5,
    tolerance: float = 0.01,
) -> DataFrame:
    """List each missing passenger value as imputed by Spark ML's linear regression and decision tree regressors.

    Titles are not used as features. The imputed tables are written as ``by_linear`` and ``by_tree``.
    """
    passengers = spread(
        load_train_and_test(spark, data_dir, PASSENGERS).select(
            *_ROW_KEY, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
        )
    )
    layout = {
        **dict.fromkeys(NUMERIC_FEATURES, NUMERIC),
        **dict.fromkeys(CATEGORICAL_FEATURES, ORDINAL),
    }
    encoder = FeatureAssembler(layout=layout, unseen_is_gap=True).fit(
        passengers.filter(is_training())
    )
    encoded = _with_original_features(
        encoder.transform(passengers).select(*_ROW_KEY, FEATURES)
    )
    output = JobOutput(spark, "passenger_custom_impute", output_dir)
    regressors = {
        "by_linear": LinearRegression(solver="normal"),
        "by_tree": DecisionTreeRegressor(maxDepth=5, seed=0),
    }

    def fit_imputer(regressor: Estimator) -> Model:
        imputer = CustomImputer(
            regressor=regressor,
            max_rounds=max_rounds,
            tolerance=tolerance,
            merge_equal_rows=True,
        )
        return imputer.fit(encoded.filter(is_training()))

    models = dict(
        zip(regressors, map_concurrently(spark, fit_imputer, regressors.values()))
    )
    df = encoded
    for name, model in models.items():
        imputed = checkpoint(model.transform(df))
        validate_only_missing_changed(encoded, imputed, _ROW_KEY)
        output.table(name, imputed.select(*_ROW_KEY, *_leading_features()))
        df = imputed.withColumns(
            {name: col(FEATURES), FEATURES: col(ORIGINAL_FEATURES)}
        )
    output.report(
        largest_changes={name: model.options.changes for name, model in models.items()}
    )

    return _explode_imputed_values(df, _ROW_KEY, list(regressors))


def _explode_imputed_values(
    df: DataFrame, key_cols: Sequence[str], imputed_cols: Sequence[str]
) -> DataFrame:
    feature_names = lit(
        [*NUMERIC_FEATURES, *(f"{name}_code" for name in CATEGORICAL_FEATURES)]
    ).alias("feature")
    exploded = df.select(
        *key_cols, inline(arrays_zip(feature_names, ORIGINAL_FEATURES, *imputed_cols))
    )
    return exploded.filter(is_gap(col(ORIGINAL_FEATURES))).drop(ORIGINAL_FEATURES)


def _load_ingested_passengers(
    spark: SparkSession, data_dir: str, output: JobOutput
) -> DataFrame:
    latest = get_latest_records(
        output.ingest(PASSENGERS.lines(spark, data_dir), PASSENGERS), PASSENGERS
    )
    return pin_columnar(latest.select(PASSENGERS.key, *MODEL_INPUTS))


def _apply_saved_imputer(
    passengers: DataFrame, imputer_path: str, output: JobOutput, table_name: str
) -> DataFrame:
    """Impute, validate and write the passengers to ``table_name``. Returns the imputed and original feature arrays."""
    model = ChainModel.load(imputer_path)
    encoded = checkpoint(
        _with_original_features(
            model["encoding"].transform(passengers).select(PASSENGERS.key, FEATURES)
        )
    )
    imputed = checkpoint(model["filling"].transform(encoded))
    validate_only_missing_changed(encoded, imputed, [PASSENGERS.key])
    output.table(table_name, imputed.select(PASSENGERS.key, *_leading_features()))
    return imputed


def fill_with_saved_imputer(
    spark: SparkSession, data_dir: str, imputer_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a saved imputer to each ingested passenger's latest record, and write the result to ``filled``.

    ``imputer_dir`` is either a specific saved version or the parent directory, in which case the latest is used.
    No model is fitted and no training table is read. Malformed lines are written to ``quarantine``.
    """
    output = JobOutput(spark, "fill_with_saved_imputer", output_dir)
    path = get_latest_version_path(spark, str(imputer_dir)) or str(imputer_dir)
    imputed = _apply_saved_imputer(
        _load_ingested_passengers(spark, data_dir, output), path, output, "filled"
    )
    return imputed.select(PASSENGERS.key, *_leading_features())


def passenger_saved_imputers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the tree and KNN imputers, and list the values each imputes for the ingested passengers.

    Each is saved with its encoder, as ``trees_imputer`` and ``neighbours_imputer``, for ``fill_with_saved_imputer``.
    Imputation uses the reloaded models, and the imputed tables are written as ``by_trees`` and ``by_neighbours``.
    """
    key = PASSENGERS.key
    output = JobOutput(spark, "passenger_saved_imputers", output_dir)
    train = spread(PASSENGERS.train(spark, data_dir).select(key, *MODEL_INPUTS))
    ingested = _load_ingested_passengers(spark, data_dir, output)
    imputers = {"trees": build_tree_imputer(), "neighbours": build_knn_imputer()}
    summaries = {}

    def fit_save_and_impute(name: str) -> DataFrame:
        model = Chain(
            steps={"encoding": build_passenger_encoder(), "filling": imputers[name]}
        ).fit(train)
        path = output.save_model(f"{name}_imputer", model)
        summaries[name] = {
            "imputer": path,
            "largest_changes": model["filling"].options.changes,
        }
        return _apply_saved_imputer(
            ingested, path, output, f"by_{name}"
        ).withColumnRenamed(FEATURES, f"by_{name}")

    tree_imputed, knn_imputed = map_concurrently(spark, fit_save_and_impute, imputers)
    output.report(**summaries)
    return _explode_imputed_values(
        tree_imputed.join(knn_imputed.drop(ORIGINAL_FEATURES), key),
        [key],
        ["by_trees", "by_neighbours"],
    )


def passenger_knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing test value with the mean of the exact five nearest training rows that have that feature."""
    encoded = _load_encoded_passengers(spark, data_dir)
    model = NeighbourImputer(key=PASSENGERS.key).fit(encoded.filter(is_training()))
    return model.transform(encoded.filter(~is_training())).select(
        PASSENGERS.key, *_leading_features()
    )


def approx_knn_impute(
    spark: SparkSession, data_dir: str, k: int = 5, reach: float = 0.25
) -> DataFrame:
    """Impute missing ages from the nearest neighbours by class, relatives aboard and fare, and list the donor IDs.

    A lower ``reach`` trades accuracy for a smaller shuffle; 1 gives an exact search.
    """
    passengers = load_train_and_test(spark, data_dir, PASSENGERS)
    distance_cols = [name for name in NUMERIC_FEATURES if name != "age"]
    point = array(*(col(name).cast("double") for name in distance_cols)).alias("point")
    valid_points = passengers.select(*_ROW_KEY, "age", point).filter(
        forall("point", is_finite)
    )
    donors = valid_points.filter(is_training() & is_finite("age")).selectExpr(
        "passenger_id AS id", "point", "age AS value"
    )
    queries = checkpoint_with_ids(
        valid_points.filter(is_missing(valid_points.schema["age"])), "id"
    )

    search = Search(len(distance_cols), k, decimals=10, reach=reach)
    neighbours = nearest_neighbours(
        queries, donors, search, queries.count(), donors.count()
    )
    return queries.join(neighbours, "id", "left").selectExpr(
        *_ROW_KEY, "coalesce(donor_ids, array()) AS donor_ids", "mean AS filled_age"
    )


def imputer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask 20% of the known training ages and compare five imputers by MAE and RMSE on the masked values."""
    key = PASSENGERS.key
    age_index = NUMERIC_FEATURES.index("age")
    passengers = PASSENGERS.train(spark, data_dir)
    has_age = is_finite("age").eqNullSafe(True)
    train_with_age, holdout = split_by_flag(
        exact_holdout(
            passengers.filter(has_age), key, HOLDOUT_SHARE, PASSENGER_SPLIT_SEED
        )
    )
    train = train_with_age.select(passengers.columns).unionByName(
        passengers.filter(~has_age)
    )

    encoder = build_passenger_encoder().fit(train)
    encoded_train = checkpoint(encoder.transform(train).select(key, FEATURES))
    masked_features = replace_element(FEATURES, age_index, lit(None)).alias(FEATURES)
    masked_holdout = checkpoint(
        encoder.transform(holdout).select(key, "age", masked_features)
    )
    imputers: dict[str, Estimator | None] = {
        "median": None,
        "regression": build_regression_imputer(),
        "trees": build_tree_imputer(),
        "iterated_neighbours": build_knn_imputer(),
        "neighbours": NeighbourImputer(key=key),
    }

    def evaluate_imputer(name: str) -> tuple:
        if imputers[name] is None:
            predictions = masked_holdout.withColumn(
                "estimate", lit(median(train_with_age, "age")).cast("double")
            )
        else:
            imputed = imputers[name].fit(encoded_train).transform(masked_holdout)
            predictions = imputed.withColumn("estimate", col(FEATURES)[age_index])
        errors = metrics.mean_absolute_error("age", "estimate"), sqrt(
            metrics.mean_squared_error("age", "estimate")
        )
        return name, *predictions.agg(count("*"), *errors).first()

    schema = "imputer string, n_held_out bigint, age_mae double, age_rmse double"
    return create_summary_df(
        spark, map_concurrently(spark, evaluate_imputer, imputers), schema
    )
