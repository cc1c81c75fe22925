"""DuckDB SQL for the exact profiling jobs."""

from tabspark.plans.inputs_sql import (
    unpivot_sql,
    listed,
    unpivot_numeric_sql,
    unpivot_text_sql,
)
from tabspark.sources.tables import HOUSES

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS n_rows, n_missing,
           n_missing > 0 AS has_missing
    FROM (UNPIVOT (
        SELECT count(CASE WHEN COLUMNS(*) IS NULL
                            OR (typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(try_cast(COLUMNS(*) AS DOUBLE))) THEN 1 END)
        FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)"""
    for table in ("passengers_train", "passengers_test", "houses_train", "houses_test")
)

HOUSE_COLUMN_ROLES = f"""
    SELECT column_name, column_no,
           CASE WHEN column_name IN ({listed(HOUSES.text_features)}) THEN 'text' ELSE 'numeric' END AS kind,
           count(DISTINCT value) AS n_distinct,
           CASE WHEN kind = 'numeric' THEN kind WHEN n_distinct < 10 THEN 'one_hot' ELSE 'ordinal' END AS route_10,
           CASE WHEN kind = 'numeric' THEN kind WHEN n_distinct < 15 THEN 'one_hot' ELSE 'ordinal' END AS route_15
    FROM {unpivot_sql("houses_train", HOUSES.features, "VARCHAR")} GROUP BY column_name, column_no"""

HOUSE_CATEGORY_COUNTS = f"""
    SELECT column_name, value AS category, count(*) AS n_rows,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS place
    FROM {unpivot_text_sql("houses_train")} WHERE value IS NOT NULL GROUP BY column_name, value"""

HOUSE_FILL_STATISTICS = f"""
    SELECT column_name, count(value) AS n_present, median(value::DOUBLE) AS median_value, avg(value) AS mean_value,
           first(value ORDER BY n DESC, value) AS most_frequent
    FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS n FROM {unpivot_numeric_sql("houses_train")})
    GROUP BY column_name"""

UNSEEN_CATEGORIES = f"""
    SELECT t.column_name, t.value AS category, count(*) AS n_rows, min(t.house_id) AS first_house_id
    FROM {unpivot_text_sql("houses_test")} t
    ANTI JOIN (SELECT DISTINCT column_name, value FROM {unpivot_text_sql("houses_train")}) k
        ON t.column_name = k.column_name AND t.value IS NOT DISTINCT FROM k.value
    GROUP BY ALL"""
