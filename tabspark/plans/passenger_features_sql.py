"""DuckDB SQL for the passenger feature matrix."""

from tabspark.plans.inputs_sql import ALL_PASSENGERS, MODELLING_TITLE, number


def _code(column: str) -> str:
    categories = f"(SELECT list(DISTINCT {column} ORDER BY {column}) FROM passengers_train WHERE {column} IS NOT NULL)"
    return f"(list_position({categories}, {column}) - 1)::INT AS {column}_code"


PASSENGER_FEATURE_MATRIX = f"""
    WITH titled AS (SELECT *, {MODELLING_TITLE} AS title FROM {ALL_PASSENGERS}),
    with_titles AS (
        SELECT *, (SELECT list(title ORDER BY title NULLS LAST)
                   FROM (SELECT DISTINCT title FROM titled WHERE origin = 'train')) AS titles
        FROM titled)
    SELECT origin, passenger_id, {number("age")} AS age, pclass::DOUBLE AS pclass, sib_sp::DOUBLE AS sib_sp,
           parch::DOUBLE AS parch, {number("fare")} AS fare, {_code("sex")}, {_code("embarked")},
           list_transform(titles, lambda known: (known IS NOT DISTINCT FROM title)::INT) AS title_flags
    FROM with_titles"""
