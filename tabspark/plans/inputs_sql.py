"""DuckDB SQL fragments shared by the ``_sql`` modules."""

from collections.abc import Sequence

from tabspark.sources.fields import MISSING_TOKENS
from tabspark.sources.tables import HOUSES, Dataset

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(text: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def listed(values: Sequence[str]) -> str:
    """Format the values as comma-separated SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def number(column: str) -> str:
    """Build an expression that converts NaN to null in a double column."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def unpivot_sql(
    table: str, columns: Sequence[str], value_type: str, id_columns: str = "house_id"
) -> str:
    """Build a subquery that unpivots ``columns`` into rows of ``id_columns``, column_no, column_name and value."""
    values = ", ".join(f"{name}::{value_type}" for name in columns)
    return f"""(
        SELECT {id_columns}, unnest(range({len(columns)}))::INT AS column_no,
               unnest([{listed(columns)}]) AS column_name, unnest([{values}]) AS value
        FROM {table})"""


def unpivot_text_sql(table: str, id_columns: str = "house_id") -> str:
    """Build a subquery that unpivots the houses' text features."""
    return unpivot_sql(table, HOUSES.text_features, "VARCHAR", id_columns)


def unpivot_numeric_sql(table: str, id_columns: str = "house_id") -> str:
    """Build a subquery that unpivots the houses' numeric features."""
    return unpivot_sql(table, HOUSES.numeric_features, "BIGINT", id_columns)


SURNAME = strip_whitespace("regexp_extract(full_name, '^[^,]*')")
DECK = (
    "(CASE WHEN length(cabin) > 0 THEN regexp_extract(cabin, '(?s)^.') ELSE 'NaN' END)"
)

GREEDY_TITLE = r"nullif(regexp_extract(full_name, '(?s)^.*,(.*\.)', 1), '')"
TITLE_WORD = r"nullif(regexp_extract(full_name, ' ([A-Za-z]+)\.', 1), '')"
TITLE_PHRASE = (
    rf"regexp_extract_all(full_name, '^[^,]*,{WHITESPACE_PATTERN}*([^.]*)\.', 1)[1]"
)
MODELLING_TITLE = f"""(CASE {TITLE_WORD}
    WHEN 'Mlle' THEN 'Miss' WHEN 'Ms' THEN 'Miss' WHEN 'Mme' THEN 'Mrs' ELSE {TITLE_WORD} END)"""
EXPLORATION_TITLE = f"""list_transform([{strip_whitespace(GREEDY_TITLE)}], lambda t: CASE
    WHEN t IN ('Dona.', 'Lady.', 'the Countess.', 'Capt.', 'Col.', 'Don.', 'Dr.', 'Major.', 'Rev.', 'Sir.',
               'Jonkheer.') THEN 'rare title'
    WHEN t IN ('Mlle.', 'Ms.') THEN 'Miss.'
    WHEN t = 'Mme.' OR starts_with(t, 'Mrs.') THEN 'Mrs.'
    ELSE t END)[1]"""

ALL_PASSENGERS = """(
    SELECT 'train' AS origin, * FROM passengers_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM passengers_test)"""
ALL_HOUSES = """(
    SELECT 'train' AS origin, * FROM houses_train UNION ALL BY NAME SELECT 'test' AS origin, * FROM houses_test)"""
PRICED_HOUSES = "(SELECT * FROM houses_train WHERE NOT isnan(sale_price))"
HOUSE_FOLDS = f"(SELECT *, (ntile(8) OVER (ORDER BY house_id) - 1)::INT AS fold FROM {PRICED_HOUSES})"
PASSENGER_FOLDS = """(
    SELECT *, (ntile(5) OVER (PARTITION BY survived ORDER BY passenger_id) - 1)::INT AS fold
    FROM passengers_train WHERE survived IN (0, 1))"""

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^,"]*),"""


def line_fields(
    dataset: Dataset, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> str:
    """Build a subquery that deduplicates and parses the raw CSV lines.

    Each row has n_copies, well_shaped and one string column per field, with missing values as null.
    """
    test_columns = dataset.test_schema.names
    fields = ", ".join(
        f"CASE WHEN file_kind = 'train' THEN f[{position}] "
        f"ELSE {f'f[{test_columns.index(name) + 1}]' if name in test_columns else 'NULL'} END AS {name}"
        for position, name in enumerate(dataset.schema.names, start=1)
    )
    return rf"""(
        WITH ended AS (
            SELECT file_id, line_no, file_kind, exported_at, count(*) AS n_copies,
                   regexp_replace(raw_line, '\r$', '') || ',' AS line
            FROM {dataset.lines_table} GROUP BY ALL),
        unquoted AS (
            SELECT *, list_transform(regexp_extract_all(line, '{_CSV_FIELD_PATTERN}', 1),
                lambda x: replace(regexp_replace(x, '^"|"$', '', 'g'), '""', '"')) AS texts
            FROM ended),
        present AS MATERIALIZED (
            SELECT *, list_transform(texts, lambda x: CASE WHEN x NOT IN ('', {listed(missing_tokens)}) THEN x END) AS f
            FROM unquoted)
        SELECT file_id, line_no, file_kind, exported_at, n_copies, {fields},
               coalesce(regexp_full_match(line, '({_CSV_FIELD_PATTERN})+')
                        AND len(f) = {len(test_columns)} + (file_kind = 'train')::INT, false) AS well_shaped
        FROM present)"""


def is_integer(text: str) -> str:
    """Build a predicate that checks whether the text is a plain integer that fits in 64 bits."""
    return f"(regexp_full_match({text}, '-?[0-9]+') AND try_cast({text} AS BIGINT) IS NOT NULL)"


def is_number(text: str) -> str:
    """Build a predicate that checks whether the text is a plain integer or decimal."""
    return rf"regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?')"


def lines_with_status(dataset: Dataset) -> str:
    """Build a subquery that adds each line's validation status to ``line_fields``."""
    type_checks = {"bigint": is_integer, "double": is_number}
    has_valid_numbers = " AND ".join(
        f"({field.name} IS NULL OR {type_checks[field.dataType.simpleString()](field.name)})"
        for field in dataset.schema
        if field.dataType.simpleString() in type_checks
    )
    return f"""(
        SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN NOT well_shaped THEN 'bad_shape'
                       WHEN NOT ({has_valid_numbers}) THEN 'bad_number' WHEN {dataset.key} IS NULL THEN 'no_id'
                       ELSE 'record' END AS status
        FROM {line_fields(dataset)})"""


def records(dataset: Dataset) -> str:
    """Build a subquery that casts the valid, deduplicated lines to the dataset's schema."""
    casts = ", ".join(
        f"try_cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in dataset.schema
    )
    return f"""(
        SELECT file_id, line_no, file_kind, exported_at, {casts}
        FROM {lines_with_status(dataset)} WHERE status = 'record')"""


def latest_records(dataset: Dataset) -> str:
    """Build a subquery that selects the latest record for each key."""
    return f"""(
        SELECT * FROM {records(dataset)} QUALIFY
        row_number() OVER (PARTITION BY {dataset.key} ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1)"""
