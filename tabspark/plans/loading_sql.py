"""DuckDB SQL for the CSV ingestion and export jobs."""

from tabspark.plans.inputs_sql import (
    unpivot_sql,
    is_integer,
    is_number,
    line_fields,
    lines_with_status,
    number,
    records,
    unpivot_text_sql,
)
from tabspark.sources.fields import MISSING_TOKENS
from tabspark.sources.tables import HOUSES, PASSENGERS

PASSENGER_CSV_INGEST = f"SELECT * EXCLUDE (exported_at) FROM {records(PASSENGERS)}"

CSV_TYPE_INFERENCE = " UNION ALL ".join(f"""
    SELECT '{dataset.name}' AS dataset, file_kind, column_name, count(*) AS n_fields,
           count(*) - count(value) AS n_missing, count(*) FILTER (NOT {is_number("value")}) AS n_text,
           CASE WHEN n_missing = 0 AND bool_and({is_integer("value")}) THEN 'bigint'
                WHEN n_text = 0 THEN 'double' ELSE 'string' END AS inferred_type
    FROM {unpivot_sql(line_fields(dataset), dataset.schema.names, "VARCHAR", "file_kind, line_no, well_shaped")}
    WHERE well_shaped AND line_no != 1 AND (file_kind = 'train' OR column_name != '{dataset.label}')
    GROUP BY file_kind, column_name""" for dataset in (PASSENGERS, HOUSES))

CSV_LOAD_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{dataset.name}' AS dataset, file_id, sum(n_copies)::BIGINT AS n_received,
           sum(n_copies - 1)::BIGINT AS n_repeated, count(*) FILTER (status = 'header') AS n_header,
           count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
           count(*) FILTER (status = 'bad_number') AS n_bad_number,
           count(*) FILTER (status = 'no_id') AS n_no_id, count(*) FILTER (status = 'record') AS n_records
    FROM {lines_with_status(dataset)} GROUP BY file_id"""
    for dataset in (PASSENGERS, HOUSES)
)

_FIELDS_KEEPING_NA = line_fields(
    HOUSES, [token for token in MISSING_TOKENS if token not in ("NA", "None")]
)

HOUSE_CSV_NA_CATEGORIES = f"""
    SELECT column_name, count(*) AS n_records,
           count(*) - count(d.value) AS missing_default, count(*) - count(k.value) AS missing_keeping,
           count(DISTINCT d.value) AS distinct_default, count(DISTINCT k.value) AS distinct_keeping
    FROM {unpivot_text_sql(records(HOUSES), "file_id, line_no, file_kind")} d
    JOIN {unpivot_text_sql(_FIELDS_KEEPING_NA, "file_id, line_no")} k USING (file_id, line_no, column_name)
    WHERE file_kind = 'train' GROUP BY column_name"""

PASSENGER_CSV_EXPORT = f"""
    SELECT * REPLACE ({number("age")} AS age, {number("fare")} AS fare,
                      {", ".join(f"nullif({name}, '') AS {name}" for name in PASSENGERS.text_features)})
    FROM passengers_train"""
