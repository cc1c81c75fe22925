"""Cleaning, encoding and imputation jobs for the house tables. All estimators are fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, inline, lit, when

from tabspark.functions import sql
from tabspark.ml import FEATURES, encoding
from tabspark.ml.encoding import UNSEEN_VALUES, AutoFeatureAssembler
from tabspark.ml.imputation.simple import MEDIAN, MOST_FREQUENT, StatisticImputer
from tabspark.ml.vocabulary import Vocabulary
from tabspark.operators.checks import require_no_rows
from tabspark.operators.columns import (
    unpivot_columns,
    column_name,
    select_columns,
    split_label,
    stack,
)
from tabspark.operators.profiles import columns_with_unseen_values, missing_counts
from tabspark.operators.splits import split_by_flag, tail_holdout
from tabspark.plans.inputs import HOLDOUT_SHARE, load_train_and_test, load_priced_houses
from tabspark.session import map_concurrently
from tabspark.sources.outputs import JobOutput, create_summary_df
from tabspark.sources.tables import HOUSES, TEST, TRAIN
from tabspark.storage import checkpoint


def house_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop unpriced houses, then features with missing training values, and return a per-feature report.

    Writes ``train_predictors``, ``train_labels`` and ``test_predictors``, all keyed by house_id.
    """
    train = load_priced_houses(spark, data_dir)
    test = HOUSES.test(spark, data_dir)
    train_stats = missing_counts(train, HOUSES.features).toDF(
        "column_name", "train_rows", "train_missing"
    )
    test_stats = missing_counts(test, HOUSES.features).toDF(
        "column_name", "test_rows", "test_missing"
    )
    report = checkpoint(
        train_stats.join(test_stats, "column_name").withColumn(
            "kept", col("train_missing") == 0
        )
    )
    complete_features = {row.column_name for row in report.filter("kept").collect()}
    selected_columns = [
        HOUSES.key,
        *(name for name in HOUSES.features if name in complete_features),
    ]

    predictors, labels = split_label(train, HOUSES.key, HOUSES.label)
    tables = {
        "train_predictors": select_columns(predictors, selected_columns),
        "train_labels": labels,
        "test_predictors": select_columns(test, selected_columns),
    }
    output = JobOutput(spark, "house_training_set", output_dir)
    map_concurrently(spark, lambda name: output.table(name, tables[name]), tables)
    return report.select(
        "column_name",
        "kept",
        "train_rows",
        "train_missing",
        "test_rows",
        "test_missing",
    )


def house_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = 15,
    strategy: str = MEDIAN,
) -> DataFrame:
    """Assemble a numeric feature vector for each priced training house and each test house.

    Saves the fitted model as ``encoder`` for reuse on other tables, and reports the feature names.
    """
    train = load_priced_houses(spark, data_dir)
    model = AutoFeatureAssembler(
        columns=HOUSES.features, threshold=threshold, strategy=strategy
    ).fit(train)
    output = JobOutput(spark, "house_feature_matrix", output_dir)
    output.report(
        feature_names=model.feature_names, encoder=output.save_model("encoder", model)
    )
    houses = stack({TRAIN: train, TEST: HOUSES.test(spark, data_dir)})
    return model.transform(houses).select("origin", HOUSES.key, FEATURES)


def house_feature_names(
    spark: SparkSession, data_dir: str, threshold: int = 15
) -> DataFrame:
    """List the entries of the house feature vector in order, with their source column and category."""
    model = AutoFeatureAssembler(columns=HOUSES.features, threshold=threshold).fit(
        load_priced_houses(spark, data_dir)
    )
    rows = [
        (index, f.name, f.kind, f.column, f.category)
        for index, f in enumerate(model.features)
    ]
    return create_summary_df(
        spark,
        rows,
        "feature_no int, feature string, kind string, column_name string, category string",
    )


def house_split_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = 10,
) -> DataFrame:
    """Build training, validation and test feature vectors, holding out the newest 20% of priced houses for validation.

    High-cardinality categorical features with validation values unseen during fitting are dropped, since their
    ordinal codes would not generalize. Reports the dropped columns and the feature names.
    """
    train, validation = split_by_flag(
        tail_holdout(load_priced_houses(spark, data_dir), HOUSES.key, HOLDOUT_SHARE)
    )
    unsafe_columns = encoding.find_unsafe_ordinal_columns(
        train, validation, HOUSES.text_features, HOUSES.key, threshold
    )
    columns = [name for name in HOUSES.features if name not in unsafe_columns]
    model = AutoFeatureAssembler(
        columns=columns, threshold=threshold, codes_in_place=True
    ).fit(train)
    output = JobOutput(spark, "house_split_matrices", output_dir)
    output.report(dropped_columns=unsafe_columns, feature_names=model.feature_names)
    houses = stack(
        {"fit": train, "valid": validation, TEST: HOUSES.test(spark, data_dir)},
        "subset",
    )
    return model.transform(houses).select("subset", HOUSES.key, FEATURES)


def house_ordinal_encode(
    spark: SparkSession, data_dir: str, threshold: int = 10
) -> DataFrame:
    """Ordinal-encode the test set's high-cardinality categorical features, with -1 for values unseen in training."""
    vocabulary = Vocabulary.learn(HOUSES.train(spark, data_dir), HOUSES.text_features)
    columns = [
        name
        for name, size in vocabulary.sizes.items()
        if encoding.choose_encoding(size, threshold) == encoding.ORDINAL
    ]
    model = encoding.OrdinalEncoderModel(vocabulary=vocabulary, columns=columns)
    encoded = model.transform(
        select_columns(HOUSES.test(spark, data_dir), [HOUSES.key, *columns])
    )
    codes = unpivot_columns(encoded, columns, "INT", keep=[HOUSES.key])
    return codes.select(
        HOUSES.key, column_name(columns), col("value").alias("ordinal_code")
    )


def house_one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = 10,
) -> DataFrame:
    """One-hot encode the test set's low-cardinality categorical features as sparse indicators; report their names."""
    vocabulary = Vocabulary.learn_few_valued(
        HOUSES.train(spark, data_dir), HOUSES.text_features, threshold
    )
    model = encoding.SparseOneHotEncoderModel(
        vocabulary=vocabulary, columns=list(vocabulary.listed)
    )
    indicator_names = [feature.name for feature in model.features]
    JobOutput(spark, "house_one_hot_encode", output_dir).report(
        indicator_names=indicator_names
    )
    encoded = model.transform(HOUSES.test(spark, data_dir))
    return encoded.select(
        HOUSES.key, lit(len(indicator_names)).alias("n_indicators"), "ones"
    )


def house_safe_label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode train and test, keeping only categorical features whose test values were all seen in training."""
    train = HOUSES.train(spark, data_dir)
    test = HOUSES.test(spark, data_dir)
    unsafe_columns = columns_with_unseen_values(
        train, test, HOUSES.text_features, HOUSES.key, null_is_a_value=True
    )
    safe_columns = [name for name in HOUSES.text_features if name not in unsafe_columns]
    JobOutput(spark, "house_safe_label_encode", output_dir).report(
        kept_columns=safe_columns, dropped_columns=unsafe_columns
    )
    model = encoding.OrdinalEncoder(columns=safe_columns).fit(train)
    encoded = model.transform(
        select_columns(
            stack({TRAIN: train, TEST: test}), ["origin", HOUSES.key, *safe_columns]
        )
    )
    return encoded.selectExpr(
        "origin",
        HOUSES.key,
        f"{sql.array(map(sql.quote, safe_columns), 'INT')} AS codes",
    )


def house_strict_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_on_unseen: bool = False,
) -> DataFrame:
    """Ordinal-encode all categorical features of the test set, rejecting rows with a value unseen in training.

    Rejected rows are written to ``quarantine`` with their unseen values. With ``stop_on_unseen``, they fail the job.
    """
    columns = HOUSES.text_features
    model = encoding.OrdinalEncoder(columns=columns, on_unseen=encoding.REPORT).fit(
        HOUSES.train(spark, data_dir)
    )
    encoded = model.transform(
        select_columns(HOUSES.test(spark, data_dir), [HOUSES.key, *columns])
    )
    codes_sql = f"{sql.array(map(sql.quote, columns), 'INT')} AS codes"
    checked = checkpoint(
        encoded.selectExpr(HOUSES.key, codes_sql, UNSEEN_VALUES)
    ).withColumn("n_unseen", F.size(UNSEEN_VALUES))

    output = JobOutput(spark, "house_strict_encode", output_dir)
    rejected = output.table(
        "quarantine", checked.filter("n_unseen > 0").select(HOUSES.key, UNSEEN_VALUES)
    )
    if stop_on_unseen:
        require_no_rows(
            rejected.select(HOUSES.key, inline(UNSEEN_VALUES)),
            "training never saw some values",
        )
    return checked.select(
        HOUSES.key,
        "n_unseen",
        get(UNSEEN_VALUES, 0)["column_name"].alias("first_unseen"),
        when(col("n_unseen") == 0, col("codes")).alias("codes"),
    )


def house_median_impute(
    spark: SparkSession, data_dir: str, strategy: str = MEDIAN
) -> DataFrame:
    """Impute missing numeric features in train and test with a training statistic, by default the median."""
    columns = HOUSES.numeric_features
    imputer = StatisticImputer(
        columns=columns, strategy=strategy, count_column="n_filled"
    )
    imputed = imputer.fit(HOUSES.train(spark, data_dir)).transform(
        load_train_and_test(spark, data_dir, HOUSES)
    )
    return imputed.selectExpr(
        "origin",
        HOUSES.key,
        *(f"double({name}) AS {name}" for name in columns),
        "n_filled",
    )


def house_most_frequent_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing test values with each column's most frequent training value, and return the imputed cells.

    Writes the full imputed table as ``houses``.
    """
    columns = HOUSES.features
    test = HOUSES.test(spark, data_dir)
    model = StatisticImputer(columns=columns, strategy=MOST_FREQUENT).fit(
        HOUSES.train(spark, data_dir)
    )
    JobOutput(spark, "house_most_frequent_impute", output_dir).table(
        "houses", model.transform(test)
    )
    fill_values = sql.literal_array(
        (model.options.fills[name] for name in columns), "STRING"
    )
    missing_cells = unpivot_columns(test, columns, "STRING", keep=[HOUSES.key]).filter(
        "value IS NULL"
    )
    return missing_cells.select(
        HOUSES.key,
        column_name(columns),
        expr(f"{fill_values}[column_no] AS filled_with"),
    )
