"""DuckDB SQL reference queries for the house cleaning, encoding and imputation jobs."""

from tabspark.plans.inputs_sql import (
    ALL_HOUSES,
    PRICED_HOUSES,
    unpivot_sql,
    listed,
    unpivot_numeric_sql,
    unpivot_text_sql,
)
from tabspark.plans.profiling_sql import (
    HOUSE_CATEGORY_COUNTS,
    HOUSE_FILL_STATISTICS,
    UNSEEN_CATEGORIES,
)
from tabspark.sources.tables import HOUSES


def _vocabulary(table: str) -> str:
    """Return SQL listing each category, including null, with its rank (nulls last), code and column cardinality."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) - 1 AS place,
               CASE WHEN value IS NOT NULL THEN place END AS code,
               count(value) OVER (PARTITION BY column_name) AS n_values
        FROM (SELECT DISTINCT column_no, column_name, value FROM {unpivot_text_sql(table)}))"""


def _ordinal_codes_sql(
    table: str, train_table: str, id_columns: str = "house_id"
) -> str:
    """Return SQL that ordinal-encodes each categorical cell: -1 if unseen, and null for a null seen in training."""
    return f"""(
        SELECT c.*, CASE WHEN v.place IS NULL THEN -1 ELSE v.code END::INT AS code
        FROM {unpivot_text_sql(table, id_columns)} c LEFT JOIN {_vocabulary(train_table)} v
            ON c.column_name = v.column_name AND c.value IS NOT DISTINCT FROM v.value)"""


def _feature_entries_sql(train_table: str, threshold: int, ordinal_block: int) -> str:
    """Return SQL listing the feature vector entries, each with its index and its median over the training rows."""
    return f"""(
        WITH vocabulary AS {_vocabulary(train_table)},
        entries AS (
            SELECT 0 AS block, 'numeric' AS kind, column_name, NULL AS category, 0 AS place,
                   median(value::DOUBLE) AS fill
            FROM {unpivot_numeric_sql(train_table)} GROUP BY column_name HAVING count(value) > 0
            UNION ALL
            SELECT {ordinal_block}, 'ordinal', column_name, NULL, 0, median(code::DOUBLE)
            FROM {_ordinal_codes_sql(train_table, train_table)} GROUP BY column_name HAVING count(DISTINCT value) >= {threshold}
            UNION ALL
            SELECT 2, 'one_hot', column_name, value, place, NULL FROM vocabulary WHERE n_values < {threshold})
        SELECT *, (row_number() OVER (
            ORDER BY block, list_position([{listed(HOUSES.features)}], column_name), place) - 1)::INT AS feature_no
        FROM entries)"""


def _feature_matrix_sql(
    split_column: str, threshold: int, ordinal_block: int, kept: str = "true"
) -> str:
    """Return SQL that builds feature vectors for the ``houses`` table, fitted on the ``learned`` table."""
    return f"""
        SELECT {split_column}, house_id, list(CASE kind WHEN 'one_hot' THEN (value IS NOT DISTINCT FROM category)::DOUBLE
                                      ELSE coalesce(code, fill) END ORDER BY feature_no) AS features
        FROM (SELECT * FROM {_ordinal_codes_sql("houses", "learned", f"{split_column}, house_id")} UNION ALL BY NAME
              SELECT * RENAME (value AS code) FROM {unpivot_numeric_sql("houses", f"{split_column}, house_id")})
        JOIN {_feature_entries_sql("learned", threshold, ordinal_block)} USING (column_name)
        WHERE {kept} GROUP BY ALL"""


def _missing(table: str, prefix: str) -> str:
    return f"""(
        SELECT column_name, count(*) AS {prefix}_rows, count(*) - count(value) AS {prefix}_missing
        FROM {unpivot_sql(table, HOUSES.features, "VARCHAR")} GROUP BY column_name)"""


HOUSE_TRAINING_SET = f"""
    SELECT column_name, train_missing = 0 AS kept, train_rows, train_missing, test_rows, test_missing
    FROM {_missing(PRICED_HOUSES, "train")} JOIN {_missing("houses_test", "test")} USING (column_name)"""

HOUSE_FEATURE_MATRIX = f"""
    WITH learned AS {PRICED_HOUSES},
    houses AS (SELECT * FROM {ALL_HOUSES} WHERE origin = 'test' OR NOT isnan(sale_price))
    {_feature_matrix_sql("origin", threshold=15, ordinal_block=1)}"""

HOUSE_FEATURE_NAMES = f"""
    SELECT feature_no, column_name || CASE kind WHEN 'one_hot' THEN '_' || coalesce(category, 'nan') ELSE '' END
               AS feature, kind, column_name, category
    FROM {_feature_entries_sql(PRICED_HOUSES, threshold=15, ordinal_block=1)}"""

HOUSE_SPLIT_MATRICES = f"""
    WITH houses AS (
        SELECT CASE WHEN row_number() OVER (ORDER BY house_id DESC) <= (count(*) OVER () + 4) // 5
                    THEN 'valid' ELSE 'fit' END AS subset, *
        FROM {PRICED_HOUSES} UNION ALL BY NAME SELECT 'test' AS subset, * FROM houses_test),
    learned AS (SELECT * FROM houses WHERE subset = 'fit'),
    with_unseen AS (
        SELECT column_name FROM {_ordinal_codes_sql("houses", "learned", "subset")}
        WHERE subset = 'valid' AND code = -1 AND value IS NOT NULL)
    {_feature_matrix_sql("subset", 10, ordinal_block=0, kept="kind != 'ordinal' OR column_name NOT IN (FROM with_unseen)")}"""

HOUSE_ORDINAL_ENCODE = f"""
    SELECT house_id, column_name, code AS ordinal_code FROM {_ordinal_codes_sql("houses_test", "houses_train")}
    WHERE column_name IN (SELECT column_name FROM {_vocabulary("houses_train")} WHERE n_values >= 10)"""

HOUSE_ONE_HOT_ENCODE = f"""
    WITH indicators AS (
        SELECT *, (row_number() OVER (ORDER BY column_no, place) - 1)::INT AS indicator_no
        FROM {_vocabulary("houses_train")} WHERE n_values < 10)
    SELECT house_id, (SELECT count(*)::INT FROM indicators) AS n_indicators,
           coalesce(list(indicator_no ORDER BY indicator_no) FILTER (indicator_no IS NOT NULL), []) AS ones
    FROM {unpivot_text_sql("houses_test")} c
    LEFT JOIN indicators i ON c.column_name = i.column_name AND c.value IS NOT DISTINCT FROM i.value
    GROUP BY house_id"""

HOUSE_SAFE_LABEL_ENCODE = f"""
    SELECT origin, house_id, coalesce(list(code ORDER BY column_no) FILTER (safe), []) AS codes
    FROM (SELECT *, column_name NOT IN (SELECT column_name FROM ({UNSEEN_CATEGORIES})) AS safe
          FROM {_ordinal_codes_sql(ALL_HOUSES, "houses_train", "origin, house_id")})
    GROUP BY origin, house_id"""

HOUSE_STRICT_ENCODE = f"""
    SELECT house_id, (count(*) FILTER (code = -1))::INT AS n_unseen,
           arg_min(column_name, column_no) FILTER (code = -1) AS first_unseen,
           CASE WHEN n_unseen = 0 THEN list(code ORDER BY column_no) END AS codes
    FROM {_ordinal_codes_sql("houses_test", "houses_train")} GROUP BY house_id"""

_MEDIANS = {
    name: f"(SELECT median({name}::DOUBLE) FROM houses_train)"
    for name in HOUSES.numeric_features
}

HOUSE_MEDIAN_IMPUTE = f"""
    SELECT origin, house_id, {", ".join(f"coalesce(h.{name}, {median}) AS {name}" for name, median in _MEDIANS.items())},
           {" + ".join(f"(h.{name} IS NULL AND {median} IS NOT NULL)::INT" for name, median in _MEDIANS.items())} AS n_filled
    FROM {ALL_HOUSES} h"""

HOUSE_MOST_FREQUENT_IMPUTE = f"""
    SELECT house_id, column_name, filled_with FROM {unpivot_sql("houses_test", HOUSES.features, "VARCHAR")}
    LEFT JOIN (SELECT column_name, category AS filled_with FROM ({HOUSE_CATEGORY_COUNTS}) WHERE place = 1
               UNION ALL SELECT column_name, most_frequent::VARCHAR FROM ({HOUSE_FILL_STATISTICS})) USING (column_name)
    WHERE value IS NULL"""
