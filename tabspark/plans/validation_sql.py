"""DuckDB SQL equivalents of the fold and baseline jobs."""

from tabspark.plans.inputs_sql import (
    HOUSE_FOLDS,
    PASSENGER_FOLDS,
    unpivot_numeric_sql,
    unpivot_text_sql,
)

HOUSE_KFOLD_ASSIGN = f"SELECT house_id, fold FROM {HOUSE_FOLDS}"

PASSENGER_STRATIFIED_FOLDS = (
    f"SELECT passenger_id, survived, fold FROM {PASSENGER_FOLDS}"
)

FOLD_MEDIANS = f"""
    SELECT scored AS fold, column_name, count(value) FILTER (own != scored) AS n_learned,
           median(value::DOUBLE) FILTER (own != scored) AS median_value,
           count(*) FILTER (own = scored AND value IS NULL) AS n_to_fill
    FROM (SELECT *, unnest(range(8))::INT AS scored FROM {unpivot_numeric_sql(HOUSE_FOLDS, "fold AS own")})
    GROUP BY scored, column_name HAVING bool_or(own = scored)"""

FOLD_UNSEEN_CATEGORIES = f"""
    SELECT fold, column_name, count(DISTINCT value) FILTER (only_here) AS n_unseen_values,
           count(value) FILTER (only_here) AS n_rows
    FROM (SELECT *, min(fold) OVER same_value = max(fold) OVER same_value AS only_here
          FROM {unpivot_text_sql(HOUSE_FOLDS, "fold")} WINDOW same_value AS (PARTITION BY column_name, value))
    GROUP BY ALL"""

PRICE_BASELINE_CROSS_VAL = f"""
    WITH houses AS (SELECT fold, neighborhood, sale_price FROM {HOUSE_FOLDS}),
    errors AS (
        SELECT *, sale_price - coalesce(
            (SELECT avg(sale_price) FROM houses o WHERE o.fold != h.fold AND o.neighborhood = h.neighborhood),
            (SELECT avg(sale_price) FROM houses o WHERE o.fold != h.fold)) AS miss
        FROM houses h),
    scores AS (
        SELECT fold, count(*) AS n_rows, avg(abs(miss)) AS mae,
               CASE WHEN count(DISTINCT sale_price) > 1 THEN 1 - avg(miss * miss) / var_pop(sale_price) END AS r2
        FROM errors GROUP BY fold)
    SELECT *, avg(mae) OVER () AS mean_mae, avg(r2) OVER () AS mean_r2 FROM scores"""

SEX_RULE_ACCURACY = """
    SELECT count(*) AS n_rows, count(*) FILTER (female AND survived = 1) AS true_positive,
           count(*) FILTER (female AND survived = 0) AS false_positive,
           count(*) FILTER (NOT female AND survived = 0) AS true_negative,
           count(*) FILTER (NOT female AND survived = 1) AS false_negative,
           avg((female::INT = survived)::INT) AS accuracy
    FROM (SELECT survived, sex IS NOT DISTINCT FROM 'female' AS female FROM passengers_train)
    WHERE survived IN (0, 1)"""

SEX_RULE_SUBMISSION = "SELECT passenger_id, (sex IS NOT DISTINCT FROM 'female')::INT AS survived FROM passengers_test"

_GROUPINGS = (
    "sex",
    "pclass",
    "embarked",
    "sex,pclass",
    "sex,embarked",
    "pclass,embarked",
    "sex,pclass,embarked",
)

_RULE_PREDICTIONS = " UNION ALL ".join(f"""
    SELECT {candidate_no} AS candidate_no, '{columns}' AS grouped_by, fold, survived,
           2 * (sum(survived) OVER (PARTITION BY {columns}) - sum(survived) OVER (PARTITION BY {columns}, fold))
               > count(*) OVER (PARTITION BY {columns}) - count(*) OVER (PARTITION BY {columns}, fold) AS predicted
    FROM passengers""" for candidate_no, columns in enumerate(_GROUPINGS))

SURVIVAL_RULE_SEARCH = f"""
    WITH passengers AS {PASSENGER_FOLDS},
    folds AS (
        SELECT candidate_no, grouped_by, fold, avg((predicted::INT = survived)::INT) AS accuracy
        FROM ({_RULE_PREDICTIONS}) GROUP BY ALL)
    SELECT candidate_no, grouped_by, avg(accuracy) AS mean_accuracy,
           row_number() OVER (ORDER BY round(avg(accuracy), 12) DESC, candidate_no) = 1 AS is_best
    FROM folds GROUP BY candidate_no, grouped_by"""
