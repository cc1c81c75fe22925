"""DuckDB SQL for the sparse survival model's one-hot features. Model training cannot be expressed in SQL."""

from tabspark.plans.inputs_sql import SURNAME


def _unpivot_categories_sql(table: str) -> str:
    return f"""(
        SELECT passenger_id, unnest(range(4)) AS column_no,
               unnest(['sex', 'surname', 'ticket', 'cabin']) AS column_name,
               unnest([sex, {SURNAME}, ticket, cabin]) AS value
        FROM {table})"""


_TRAINING_PASSENGERS = "(FROM passengers_train WHERE survived IN (0, 1))"

_INDICATORS = f"""(
    SELECT *, row_number() OVER (ORDER BY column_no, value NULLS LAST) - 1 AS feature_no
    FROM (SELECT DISTINCT column_no, column_name, value FROM {_unpivot_categories_sql(_TRAINING_PASSENGERS)}))"""


def _active_indicators_sql(table: str) -> str:
    return f"""
        SELECT passenger_id, (SELECT count(*) FROM {_INDICATORS}) AS n_indicators,
               coalesce(list(feature_no ORDER BY feature_no) FILTER (feature_no IS NOT NULL), []) AS ones
        FROM {_unpivot_categories_sql(table)} c
            LEFT JOIN {_INDICATORS} i ON c.column_no = i.column_no AND c.value IS NOT DISTINCT FROM i.value
        GROUP BY passenger_id"""


INDICATOR_NAMES = f"SELECT feature_no, column_name || '_' || coalesce(value, 'nan') AS name FROM {_INDICATORS}"
TRAINING_INDICATORS = _active_indicators_sql(_TRAINING_PASSENGERS)
TEST_INDICATORS = _active_indicators_sql("passengers_test")
